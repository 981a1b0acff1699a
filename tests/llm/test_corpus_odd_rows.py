"""Any text and any id: long runs of one character, null and repeated ids, short benchmark items, the whole pipeline.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm import decontaminate, lines, near_duplicates, packing, phrases, pseudonyms, sharding, substrings
from tablewright.llm import toxicity, web_archives

LONG = 1_000_000


@pytest.fixture(scope="module")
def runs(spark):
    """One megabyte of a letter, of dashes, of digits and of line ends, beside a plain text."""
    texts = ["x" * LONG, "-" * LONG, "7" * LONG, "\n" * LONG, "one two three four five six"]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).cache()


def test_long_runs_of_one_character(spark, runs):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    benchmark = spark.createDataFrame([(1, "two three four")], "item_id long, text string")
    pages = runs.select(F.col("doc_id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.col("text").alias("html"))
    assert [r.size for r in sharding.equal_shards(runs, 2).orderBy("id").collect()] == [LONG + 1] * 4 + [28]
    assert pseudonyms.with_pseudonyms(runs, b"k").agg(F.sum("n_pseudonyms")).first()[0] == 0
    assert web_archives.read_archives(web_archives.write_archives(pages), with_data=False).where("last").count() == 5
    assert substrings.remove_repeated_windows(runs).count() == 5
    found = {(r.id, r.item_id) for r in decontaminate.benchmark_matches(runs, benchmark).select("id", "item_id").collect()}
    assert found == {(4, 1)}
    assert near_duplicates.near_duplicate_groups(runs).where("kept").count() == 5
    assert lines.drop_repeated_lines(runs).count() == 5
    model = toxicity.ToxicityModel()
    assert toxicity.with_toxicity(runs, model).count() == 5
    assert phrases.collocations(runs.withColumn("lang", F.lit(None).cast("string")), least=1).count() > 0
    assert packing.packed_sequences(runs.where("doc_id in (0, 4)"), tokenizer).where("id = 4").count() >= 1


def test_time_grows_with_the_text_and_not_with_its_square():
    start = time.perf_counter()
    text = "a" * LONG
    assert pseudonyms.pseudonymised(f"{text} b@mail.example.com", b"k")[1] == 1
    assert toxicity.terms("-" * LONG) == [] and toxicity.terms("-" * LONG + "ab" + "-" * LONG) == ["=ab"]
    assert time.perf_counter() - start < 5


def test_long_values_are_replaced_and_restored():
    for name in ("jo" * 100, "a1" * 700):
        text = f"write {name}@mail.example.com or call +18265554081"
        new, count = pseudonyms.pseudonymised(text, b"k")
        assert count == 2 and name not in new and "8265554081" not in new
        assert pseudonyms.pseudonymised(new, b"k", back=True) == (text, 2)
    digits = {"".join(filter(str.isdigit, pseudonyms.pseudonymised(t, b"k")[0])) for t in ("+1 (826) 555-4081", "+18265554081")}
    assert len(digits) == 1
    assert pseudonyms.pseudonymised("at 1700000000123 ms", b"k") == ("at 1700000000123 ms", 0)


def test_short_items_and_repeated_places(spark):
    benchmark = spark.createDataFrame(
        [(1, "What is the capital of France?"), (2, "cat food"), (3, "word " * 200), (4, "Paris")], "item_id long, text string")
    item = "What is the capital of France?"
    docs = spark.createDataFrame([
        (1, f"Quiz. {item} Yes. {item} No."), (2, "concat foods"), (3, "buy Cat food."), (None, f"({item})"), (5, "Paris is clean"),
        (6, "What is the capitol of France?"), (5, f"the same id: {item}"), (7, None)], "doc_id long, text string")
    found = decontaminate.benchmark_matches(docs, benchmark)
    assert sorted((r.id or 0, r.item_id, r.start, r.edits) for r in found.collect()) == [
        (0, 1, 1, 0), (1, 1, 6, 0), (1, 1, 42, 0), (3, 2, 4, 0), (5, 1, 13, 0), (6, 1, 0, 1)]
    kept = decontaminate.drop_contaminated(docs, benchmark).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(2, "concat foods"), (5, "Paris is clean"), (7, "")]


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    rng = random.Random(1)
    a, b, c = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(3))
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (3, c), (3, c), (None, a)], "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r.id or 0, r.component_id or 0, r.kept) for r in groups) == [
        (0, 0, True), (1, 1, True), (2, 1, False), (2, 2, True), (3, 3, False), (3, 3, True)]
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, a), (1, a), (2, b), (3, c)])
    passage = "first\nsecond\nthird"
    docs = spark.createDataFrame(
        [(1, passage), (2, f"own\n{passage}\nend"), (2, "a\nb\nc\nd\ne\nf"), (None, passage)], "doc_id long, text string")
    assert sorted(r.text for r in lines.drop_repeated_lines(docs).collect()) == sorted(["own\nend", "a\nb\nc\nd\ne\nf", passage, passage])


def test_pipeline_keeps_clean_texts_once(spark, scratch_dir):
    rng = random.Random(3)

    def text(n):
        return " ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(400)}" for _ in range(n))

    item, passage = text(30), "\n".join(text(8) for _ in range(4))
    docs = [(i, f"{text(60)} zorkel zorkel" if i % 6 == 0 else text(60)) for i in range(600)]
    clean = [i for i, _ in docs if i % 6]
    docs += [(700, docs[1][1]), (701, f"{text(20)} {item} {text(20)}"), (702, f"{text(9)}\n{passage}"), (703, f"{text(30)}\n{passage}"), (704, None)]
    folder = f"{scratch_dir}/corpus"
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long"
                          ).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 6 == 0)) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in packed}
    assert set(clean) <= kept and {702, 703} <= kept and not kept & {700, 701} and not any(i % 6 == 0 for i in kept if i < 600)
    tokens = {r.doc_id: r.doc_tokens for r in packed}
    assert tokens[703] < tokens[702]
    assert {i: sum(r.length for r in packed if r.doc_id == i) for i in kept} == tokens
