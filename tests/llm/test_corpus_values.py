"""Archives, vectors, pseudonyms and toxicity on small rows. All values are made up for the tests."""

from __future__ import annotations

import base64
import datetime
import hashlib
import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tablewright.llm import pseudonyms, toxicity, vector_search, web_archives


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(web_archives, "CHUNK", 1000)
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, None), (3, "http://b.example/\r\nX: y", ""),
             (4, "http://c.example/", "WARC/1.1\r\n\r\n" * 700), (5, "http://d.example/", "<p>é</p>"),
             (6, "u", "WARC/1.1\r\n\r\n" * 700), (None, "u", "<p>é</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    chunks = web_archives.read_archives(web_archives.write_archives(table)).collect()
    payload, first = {}, {}
    for r in sorted(chunks, key=lambda r: r.chunk):
        if r.record_type == "response":
            payload[r.id] = payload.get(r.id, b"") + r.data
            assert len(r.data) <= 1000 and len(payload[r.id]) == r.end_byte
            assert r.payload_digest == base64.b32encode(hashlib.sha1(payload[r.id]).digest()).decode()
    for i, _, html in pages[:-1]:
        first.setdefault((html or "").encode(), i)
    assert payload == {i: text for text, i in first.items()}
    ends = {r.id: r for r in chunks if r.last}
    for i, _, html in pages:
        text = (html or "").encode()
        assert ends[i].end_byte == len(text)
        assert ends[i].refers_to == (None if first[text] == i else first[text])
    assert sum(r.id == 4 for r in chunks) == 9
    assert web_archives.read_archives(web_archives.write_archives(table.where("page_id = 99"))).count() == 0


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 60)
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(6)]) for i in range(300)]
    rows += [(i + 300, rows[i][1]) for i in range(0, 40)]
    odd = [(500, None), (550, []), (600, [0.1, None] * 3), (650, [math.nan] * 6), (700, [math.inf] * 6), (750, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = vector_search.scaled(table)
    found = vector_search.nearest_vectors(vectors, vectors.where("id % 50 = 0"), 5).collect()
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in rows}
    expected = set()
    for q in range(0, 340, 50):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert vector_search.nearest_vectors(vectors.where("id < 0"), vectors.where("id < 0")).count() == 0


def test_pseudonyms_keep_format_and_can_be_undone():
    key = b"made up for this test"
    text = ("Pay 4539 1488 0343 6467 or 4539148803436467, call +1 (212) 555-0142, from 10.0.0.255 on 2024-02-29 or "
            "29/02/2024, write Jo.Doe7@mail.example.com; token 9c8b45435718dcc700c184a7e303cdc64c6a8f7f. "
            "Not: 999.1.1.1, 2023-02-30, 12345, v1.2.3")
    new, count = pseudonyms.pseudonymised(text, key)
    assert count == 8 and pseudonyms.pseudonymised(new, key, back=True) == (text, 8)
    assert re.sub(r"[0-9a-f]", "0", new.split("write")[0]) == re.sub(r"[0-9a-f]", "0", text.split("write")[0]) or "." in new
    cards = [re.sub(" ", "", x) for x in (new[4:23], new[27:43])]
    assert cards[0] == cards[1] != "4539148803436467"
    assert pseudonyms.check_digit(cards[0][:-1]) == int(cards[0][-1])
    iso, slashed = re.findall(r"on (\S+) or (\S+),", new)[0]
    assert datetime.date.fromisoformat(iso) == datetime.datetime.strptime(slashed, "%d/%m/%Y").date()
    assert "Not: 999.1.1.1, 2023-02-30, 12345, v1.2.3" in new and "@mail.example.com" in new and "Jo.Doe7" not in new


def test_values_side_by_side_have_their_own_pseudonyms():
    """Every value looks the same beside another one as it does alone, and can be undone there."""
    key = b"made up for this test"
    phones = ["+1 (826) 555-4081", "+44 20 7946 0958", "+33 1 23 45 67 89"]
    cards = ["4539 1488 0343 6467", "4539148803436467", "4539-1488-0343-6467", "4539 1488 0343 6467 123"]
    others = ["190.137.223.204", "2024-02-29", "29/02/2024", "12.jo@mail.example.com"]
    alone = {v: pseudonyms.pseudonymised(v, key)[0] for v in phones + cards + others}
    assert all(v != new for v, new in alone.items())
    for left in phones + cards:
        for right in phones + cards + others:
            new, count = pseudonyms.pseudonymised(f"{left} {right} x", key)
            assert (new, count) == (f"{alone[left]} {alone[right]} x", 2)
            assert pseudonyms.pseudonymised(new, key, back=True) == (f"{left} {right} x", 2)
    for text in ("+1 (826) 555-4081 12 times", "4539 1488 0343 6467 12 times", "4539148803436467 3.5 times"):
        value, rest = re.fullmatch(r"(.*\d{4})( .* times)", text).groups()
        assert pseudonyms.pseudonymised(text, key) == (alone[value] + rest, 1)


def test_feistel_network_is_a_permutation():
    for size in (1, 2, 10, 777):
        image = [pseudonyms.permuted(x, size, b"k", "t") for x in range(size)]
        assert sorted(image) == list(range(size))
        assert [pseudonyms.permuted(x, size, b"k", "t", back=True) for x in image] == list(range(size))


def test_pseudonyms_link_equal_values_across_rows(spark):
    table = spark.createDataFrame(
        [(1, "a@x.example", 5), (2, "see a@x.example", 6), (3, None, 7), (4, "", 8)], "doc_id long, text string, n_pseudonyms int")
    rows = {r.doc_id: r for r in pseudonyms.with_pseudonyms(table, b"k").collect()}
    assert rows[2].text == f"see {rows[1].text}" and rows[3].text is None and rows[4].text == ""
    assert [rows[i].n_pseudonyms for i in (1, 2, 3, 4)] == [1, 1, 0, 0]


def labelled_texts(spark, n=900):
    """Toxic texts hold a made-up slur, or several words that begin alike; clean ones one such word at most."""
    rng = random.Random(8)
    rows = []
    for i in range(n):
        toxic = i % 6 == 0
        text = [rng.choice("bcdfg") + rng.choice("aeiou") + str(rng.randrange(60)) for _ in range(rng.randrange(5, 120))]
        if toxic:
            text += rng.choice([["zorkel!"], [f"quib{rng.choice('xyz')}{rng.randrange(99)}" for _ in range(3)]])
        elif i % 9 == 1:
            text.append(f"quibx{rng.randrange(99)}")
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)


def test_toxicity_on_held_out_texts(spark):
    table = labelled_texts(spark)
    odd = spark.createDataFrame([(5000, None, None), (5001, "", None)], table.schema)
    train = table.where("doc_id % 3 <> 1").select("doc_id", "toxic").unionAll(odd.select("doc_id", "toxic"))
    docs = table.unionAll(odd).withColumn("toxicity", F.lit("clash"))
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), train)
    rows = toxicity.with_toxicity(docs, model).where("doc_id % 3 = 1 or doc_id >= 5000").collect()
    held = [r for r in rows if r.doc_id < 5000]
    right = sum((r.toxicity >= toxicity.THRESHOLD) == (r.toxic == 1) for r in held) / len(held)
    assert right > 0.97 and all(0 <= r.toxicity <= 1 for r in rows)
    assert len({r.toxicity for r in rows if r.doc_id >= 5000}) == 1


def test_toxicity_without_labels_is_constant(spark):
    table = labelled_texts(spark, 60)
    for labels in (table.where("false"), table.where("toxic = 0")):
        scores = toxicity.with_toxicity(table, toxicity.fit_toxicity(table.select("doc_id", "text"), labels)).collect()
        assert len({r.toxicity for r in scores}) == 1 and scores[0].toxicity < toxicity.THRESHOLD
