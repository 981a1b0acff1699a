"""Toxicity scores by weak supervision.

Many small voters look at a text: lexicon voters fire on a word, pattern voters
on a word's beginning, each once it stands there a given number of times. They are chosen from a bounded sample of labelled rows. A
generative label model estimates how often each voter fires on toxic and on
clean texts and which voters merely repeat each other, and so gives every
sampled text a probability of being toxic. A linear classifier trained on these
posterior labels scores all texts.

Defined cases: null and empty texts get the score of a text on which no voter
fires; labels that are null or without a text are not used; without both
classes in the sample every score is the smoothed share of toxic labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.words import BoundedCache

#: Most labelled rows of each class that the model is fitted on.
SAMPLE_PER_CLASS = 8_000
#: Most voters.
VOTERS = 512
#: Lengths of word beginnings that pattern voters look at.
STEMS = range(3, 9)
#: Correlation within a class from which voters share a voice; lesser ones may be chance.
ALIKE = 0.3
#: How often a given label is taken to be right.
TRUST = 0.98
#: How often a term has to stand in a text for its voters to fire.
TIMES = (1, 2, 3)
#: Score from which a text counts as toxic.
THRESHOLD = 0.7


class Voters:
    """The chosen voters: (term, times) fires on texts that hold the term that often."""

    def __init__(self, chosen: list[tuple[str, int]]):
        self.size = len(chosen)
        self.levels: dict[str, list[tuple[int, int]]] = {}
        for i, (term, times) in enumerate(chosen):
            self.levels.setdefault(term, []).append((times, i))
        self.known = BoundedCache(lambda word: tuple(t for t in terms(word) if t in self.levels))

    def fired(self, text: str | None) -> list[int]:
        self.known.trim()
        found: Counter = Counter()
        words = (text or "").lower().split()
        for some in filter(None, map(self.known.__getitem__, words)):
            found.update(some)
        return [i for term, n in found.items() for times, i in self.levels[term] if n >= times]


@dataclass
class ToxicityModel:
    """Voters as (term, times), with the weights of the linear classifier."""

    voters: list[tuple[str, int]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = 0.0

    def scores(self, column: pa.Array, voters: Voters) -> np.ndarray:
        out = np.array([self.bias + self.weights[voters.fired(text.as_py())].sum() for text in column], float)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def terms(word: str) -> list[str]:
    """What voters can fire on: the word without outer signs, and beginnings that it goes beyond."""
    first = next((i for i, c in enumerate(word) if c.isalnum()), len(word))
    last = next((i for i in range(len(word), first, -1) if word[i - 1].isalnum()), first)
    word = word[first:last]
    return [f"={word}", *(f"{word[:n]}*" for n in STEMS if len(word) > n)] if word else []


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each term stands once, twice and so on."""
    counts = {0: Counter(), 1: Counter()}

    def flush() -> pa.RecordBatch:
        names = list(counts[0].keys() | counts[1].keys())
        batch = pa.RecordBatch.from_pydict({
            "term": pa.array([t for t, _ in names], pa.string()),
            "times": pa.array([n for _, n in names], pa.int32()),
            "toxic": pa.array([counts[1][x] for x in names], pa.int64()),
            "clean": pa.array([counts[0][x] for x in names], pa.int64())})
        counts[0].clear()
        counts[1].clear()
        return batch

    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            found: Counter = Counter()
            for word, n in Counter((text.as_py() or "").lower().split()).items():
                for term in terms(word):
                    found[term] += n
            counts[label].update((t, times) for t, n in found.items() for times in TIMES if n >= times)
            if len(counts[0]) + len(counts[1]) > 1_000_000:
                yield flush()
    yield flush()


def _votes(chosen: list[tuple[str, int]]):
    def fired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(chosen)
        for batch in batches:
            rows = [voters.fired(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.int32())), batch.column(1)], ["fired", "label"])
    return fired


def label_sample(labels: DataFrame, id_col: str, label_col: str, per_class: int) -> DataFrame:
    """At most ``per_class`` ids of each class, the same ones on every run."""
    rows = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col)).cast("int").alias("label"))
    )
    order = F.xxhash64(F.lit(17), "id")
    toxic = rows.where("label = 1").orderBy(order, "id").limit(per_class)
    return toxic.unionAll(rows.where("label = 0").orderBy(order, "id").limit(per_class))


def choose_voters(counts: DataFrame, n_toxic: int, n_clean: int, most: int) -> list[tuple[str, int]]:
    """Terms whose presence speaks for toxicity beyond chance, the strongest first.

    A term is left out where a shorter beginning of its word already votes.
    """
    rate = (F.col("toxic") + 0.5) / (n_toxic + 1)
    other = (F.col("clean") + 0.5) / (n_clean + 1)
    strong = (
        counts.groupBy("term", "times").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= 3) & (rate > 6 * other))
        .orderBy(F.desc(F.col("toxic") * F.log(rate / other)), F.length("term"), "term", "times").limit(20 * most)
    )
    chosen: dict[tuple[str, int], None] = {}
    for row in strong.select("term", "times").collect():
        word = row.term.strip("=*")
        if len(chosen) < most and not any((f"{word[:n]}*", row.times) in chosen for n in STEMS if n <= len(word)):
            chosen[row.term, row.times] = None
    return list(chosen)


def label_model(votes: np.ndarray, seen: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Posterior probability of the toxic class, by EM over the voters' rates.

    ``votes`` is texts by voters. The label ``seen`` on a text is one more vote,
    right in ``TRUST`` of all cases. Voters whose
    votes go together within a class share one voice: each counts by one over
    the sum of these correlations.
    """
    belief = np.where(seen == 1, TRUST, 1 - TRUST)
    given = np.log(belief / (1 - belief))
    for _ in range(rounds):
        rates, spread = [], np.zeros((votes.shape[1],) * 2)
        for mass in (belief, 1 - belief):
            rate = (mass @ votes + 0.1) / (mass.sum() + 1)
            rest = (votes - rate) * np.sqrt(mass)[:, None]
            spread += rest.T @ rest
            rates.append(np.clip(rate, 1e-5, 1 - 1e-5))
        deviation = np.sqrt(np.maximum(np.diag(spread), 1e-9))
        together = np.abs(spread / np.outer(deviation, deviation))
        voice = 1 / np.maximum(np.where(together > ALIKE, together, 0).sum(axis=0), 1)
        fires = np.log(rates[0] / rates[1]) * voice
        silent = np.log((1 - rates[0]) / (1 - rates[1])) * voice
        logit = given + votes @ fires + (1 - votes) @ silent
        belief = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return belief


def linear_classifier(votes: np.ndarray, target: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities with a small penalty, by Newton steps."""
    x = np.column_stack([votes, np.ones(len(votes))])
    penalty = np.full(x.shape[1], 0.5)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        bend = (x * np.maximum(guess * (1 - guess), 1e-4)[:, None]).T @ x + np.diag(penalty)
        weights = weights + np.linalg.solve(bend, x.T @ (target - guess) - penalty * weights)
    return weights[:-1], float(weights[-1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic", per_class: int = SAMPLE_PER_CLASS, most_voters: int = VOTERS,
) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled texts of each class.

    The sampled ids are at most twice ``per_class`` numbers, so they are
    broadcast; voters' votes on the sample come to the Spark driver as short
    lists, bounded by the sample and ``most_voters``.
    """
    sample = label_sample(labels, id_col, label_col, per_class)
    texts = docs.join(F.broadcast(sample), F.col(id_col) == F.col("id")).select(
        F.col(text_col).alias("text"), "label").where("text is not null")
    sizes = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    prior = (n_toxic + 1) / (n_toxic + n_clean + 2)
    constant = ToxicityModel(bias=float(np.log(prior / (1 - prior))))
    if not n_toxic or not n_clean:
        return constant
    counts = texts.mapInArrow(_document_counts, "term string, times int, toxic long, clean long")
    voters = choose_voters(counts, n_toxic, n_clean, most_voters)
    if not voters:
        return constant
    rows = texts.mapInArrow(_votes(voters), "fired array<int>, label int").collect()
    votes = np.zeros((len(rows), len(voters)))
    for i, row in enumerate(rows):
        votes[i, row.fired] = 1
    belief = label_model(votes, np.array([r.label for r in rows]))
    weights, bias = linear_classifier(votes, belief)
    return ToxicityModel(voters, weights, bias)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 in column ``name``, replacing one of that name."""
    rest = docs.drop(name)
    place = rest.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(model.voters)
        for batch in batches:
            scores = pa.array(model.scores(batch.column(place), voters), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, name])

    return rest.mapInArrow(score, T.StructType([*rest.schema.fields, T.StructField(name, T.DoubleType())]))
