"""Hard negatives, phrases and source mixes against brute force. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import hard_negatives, mixing, phrases


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 7, 3), (33, 65, 70), (80, 64, 131), (0, 64, 9)])
def test_recursive_product_is_exact(monkeypatch, shape):
    monkeypatch.setattr(hard_negatives, "LEAF", 4)
    rng = np.random.default_rng(3)
    for size in (100, 1 << 28):
        a = rng.integers(-size, size, shape[:2])
        b = rng.integers(-size, size, shape[1:])
        expected = np.array(a.astype(object) @ b.astype(object)) if a.size else np.zeros((0, shape[2]))
        assert (hard_negatives.product(a, b) == expected).all()


def brute_negatives(rows, k=5):
    whole = {i: [math.floor(256 * x) for x in np.array(v, np.float32).astype(float)] for i, v, _ in rows}
    label = {i: n for i, _, n in rows}
    out = set()
    for a in (i for i in whole if i % 100 == 0):
        score = {i: sum(x * y for x, y in zip(whole[a], v)) for i, v in whole.items() if len(v) == len(whole[a]) and i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if label[i] == label[a]][:k]:
            window = [i for i in best if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, r + 1, i, score[p], score[i]) for r, i in enumerate(window[:k])}
    return out


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 70)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 2)
    monkeypatch.setattr(hard_negatives, "LEAF", 2)
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0.1, 0.2) for _ in range(6)], 3 if i % 3 else rng.randrange(5)) for i in range(900)]
    rows += [(i + 900, rows[i][1], rows[i + 1][2]) for i in range(40)]
    rows += [(1000, [0.5, 0.5], 1), (1001, [0.5, 0.4], 1), (1002, [0.4, 0.5], 2)]
    odd = [(1100, None, 1), (1200, [], 1), (1300, [0.1] * 5 + [None], 1), (1400, [math.nan] * 6, 1), (1500, [0.1] * 6, None),
           (None, [9.0] * 6, 3), rows[5]]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, embedding array<float>, label int, id string")
    vectors = hard_negatives.whole_vectors(table)
    found = [tuple(r) for r in hard_negatives.hard_negatives(vectors, vectors.where("id % 100 = 0")).collect()]
    assert set(found) == brute_negatives(rows) and len(found) == len(set(found)) > 100
    none = vectors.where("false")
    assert hard_negatives.hard_negatives(none, none).count() == 0
    assert hard_negatives.hard_negatives(vectors, none).count() == 0


def brute_phrases(rows, kept, least):
    count, total = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                count.update((lang, *words[i : i + n]) for i in range(len(words) - n + 1))
    common = {p: a for p, a in count.items() if a >= least and len(p) > 2}
    covered = set()
    for (lang, *p), a in common.items():
        if len(p) == 3:
            covered |= {(lang, *q) for q in (p[:2], p[1:]) if 100 * a >= 50 * count[(lang, *q)]}
    found = {}
    for (lang, *p), a in common.items():
        if (lang, *p) not in covered:
            cuts = [(10**6 * a * a // (count[(lang, *p[:k])] * count[(lang, *p[k:])]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), count[(lang, *p[:k])], count[(lang, *p[k:])]))
    return {(lang, r + 1, p.decode(), -a, left, right, total[lang], -s)
            for lang, some in found.items() for r, (s, a, p, left, right) in enumerate(sorted(some)[:kept])}


def phrase_rows():
    rng = random.Random(6)
    words = [f"W{i}" for i in range(25)] + ["é", "É", "a-b", "中文", "the", "the", "the"]
    idioms = ["New York City", "once upon a time", "à la carte", "kith and kin", "vice versa"]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words + idioms) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for _ in range(rng.randrange(60)))
        rows.append((i, text, rng.choice(["en", "en", "en", "fr", None])))
    return rows + [(400, None, "en"), (401, "", "de"), (402, "long " * 20000, "de"), rows[3], (403, "x" * 1000000, "fr")]


@pytest.mark.parametrize("kept, width", [(2000, 2), (30, 1), (4, 1)])
def test_collocations_match_brute_force(spark, monkeypatch, kept, width):
    monkeypatch.setattr(phrases, "WIDTH", width)
    monkeypatch.setattr(phrases, "BITS", 1 << 16)
    rows = phrase_rows()
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, n int").repartition(5)
    found = [tuple(r) for r in phrases.collocations(table, kept=kept, least=5).collect()]
    assert set(found) == brute_phrases(rows, kept, 5) and len(found) == len(set(found))
    if kept == 4:
        assert phrases.collocations(table.where("false")).count() == 0


def brute_targets(sizes, weights=(5, 2, 1)):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        share = left / sum(weight[s] for s in free)
        above = {s for s in free if share * weight[s] > 3 * sizes[s]}
        if not above:
            return target | {s: share * weight[s] for s in free}
        target |= {s: 3 * sizes[s] for s in above}
        left -= sum(3 * sizes[s] for s in above)
        free -= above
    return target


def mix_table(spark):
    rng = random.Random(2)
    names = ["a"] * 60 + ["b", "c", "d", "é", "Z", None]
    rows = [(i, None if i % 50 == 7 else "w \t" * rng.randrange(40), rng.choice(names)) for i in range(1500)]
    rows += [(None, "no id", "b"), (2000, "", "empty"), rows[4], rows[4], (2001, "x" * 1000000, "c"), (2002, "y " * 3000, "d")]
    return rows, spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, source string, size string")


def test_mix_meets_targets(spark):
    rows, table = mix_table(spark)
    found = mixing.mixed_sizes(table.repartition(3)).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    expected = brute_targets(sizes)
    taken = Counter()
    for r in found:
        assert math.isclose(r.target, expected[r.source], rel_tol=1e-9) and r.source_size == sizes[r.source]
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert sorted((r.id or -1, r.size) for r in found) == sorted((i or -1, len((t or "").split())) for i, t, _ in rows)
    for source, target in expected.items():
        assert -3 < taken[source] - target <= 1e-6
    again = mixing.mixed_sizes(table.orderBy(F.desc("doc_id")).repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mixing.mixed_sizes(table.where("false")).count() == 0


def test_mixed_texts_hold_what_was_taken(spark):
    _, table = mix_table(spark)
    table = table.where("doc_id < 1000").dropDuplicates()
    taken = {r.id: r.taken for r in mixing.mixed_sizes(table).collect() if r.taken}
    held = Counter()
    for r in mixing.mixed_texts(table).collect():
        held[r.id] += len(r.text.split())
    assert held == taken
