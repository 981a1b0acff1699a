"""Fuzzy deduplication against the sequential greedy rule run in Python."""

from __future__ import annotations

import difflib
import random

from conftest import data_dir, spark_to_pandas
from tablewright.operators import fuzzy
from tablewright.plans import cleaning


def _sequential(texts, window=500, threshold=0.85):
    dropped = [False] * len(texts)
    for i in range(len(texts)):
        if dropped[i]:
            continue
        for j in range(i + 1, min(i + window, len(texts))):
            if not dropped[j] and difflib.SequenceMatcher(None, texts[i], texts[j]).ratio() >= threshold:
                dropped[j] = True
    return dropped


def test_fuzzy_dedup_matches_sequential_rule(spark):
    folder = "sf0.001"
    out = spark_to_pandas(cleaning.fuzzy_dedup_employers(spark, data_dir(folder)))
    raw = spark.read.parquet(f"{data_dir(folder)}/loan_applications.parquet").toPandas()
    raw = raw.sort_values(["loaded_at", "application_id"], kind="stable").reset_index(drop=True)
    nn = raw[raw["employer"].notna()].reset_index(drop=True)
    dropped = _sequential([e.strip().lower() for e in nn["employer"]])
    expected = sorted(list(nn.loc[[not d for d in dropped], "application_id"])
                      + list(raw.loc[raw["employer"].isna(), "application_id"]))
    assert sorted(out["application_id"]) == expected


def test_fuzzy_small_window_and_chains(spark):
    # made-up employer names: a chain where a dropped row must not drop the next one
    rows = [(1, "acme corp"), (2, "acme corp."), (3, "acme corp.."), (4, "zeta ltd"), (5, None), (6, "")]
    df = spark.createDataFrame(rows, "id long, employer string")
    kept = sorted(r["id"] for r in fuzzy.fuzzy_keep(df, "employer", ["id"], 0.85, 3).collect())
    texts = ["acme corp", "acme corp.", "acme corp..", "zeta ltd", ""]
    dropped = _sequential(texts, window=3)
    expected = sorted([i for i, d in zip([1, 2, 3, 4, 6], dropped) if not d] + [5])
    assert kept == expected


def test_blocks_agree_with_one_scan(spark):
    """Made-up names. Long runs of one name carry what a block kept through all later blocks."""
    rng = random.Random(4)
    names = ["acme corp"] * 3 + ["acme corp " * 30] + ["Acme corp." if rng.random() < 0.6 else f"firm {rng.randrange(900) ** 2}" for _ in range(70)] \
        + ["beta"] * 30
    df = spark.createDataFrame(list(enumerate(names)), "id long, employer string").repartition(5)
    dropped = _sequential([n.lower().strip() for n in names], window=7)
    for block in (20, 1000):
        kept = fuzzy.fuzzy_keep(df, "employer", ["id"], 0.85, 7, block)
        assert sorted(r["id"] for r in kept.collect()) == [i for i, d in enumerate(dropped) if not d]
