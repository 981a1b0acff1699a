"""Text operators against brute force on small rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import decontaminate, lines, near_duplicates, packing, sharding, substrings
from tablewright.llm.words import window_hashes, word_hashes

SCHEMA = "doc_id long, text string, id string, spans int, row string"


def documents(spark, rows):
    """Documents with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "x", 7, "y") for i, t in rows], SCHEMA).repartition(3)


def prose(rng, n):
    return [rng.choice("abcdefghij") + rng.choice("klmnopq") + str(rng.randrange(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Copies, near copies, shared passages, odd white space, nulls and repeated words."""
    rng = random.Random(4)
    base, passage = prose(rng, 120), prose(rng, 30)
    rows = [(i, " ".join(prose(rng, rng.randrange(1, 90)))) for i in range(60)]
    for i in range(100, 140):
        near = list(base)
        for _ in range(rng.randrange(0, 6)):
            near[rng.randrange(len(near))] = "new" + str(rng.randrange(10**6))
        rows.append((i, " ".join(near)))
    rows += [(200 + i, "\n".join([" ".join(prose(rng, 9)), " ".join(passage), *prose(rng, 4)])) for i in range(25)]
    rows += [(300, None), (301, ""), (302, " \t\n"), (303, "one two"), (304, "ONE\x0btwo"), (305, "la " * 80),
             (306, rows[5][1]), (307, rows[5][1]), (308, "Été   " * 30), (None, "no id here " * 9)]
    return rows


def words(text):
    return (text or "").encode().split()


def test_window_hashes_depend_on_words_alone():
    text = b"x yy  zzz\tx yy zzz q x yy zzz"
    h = window_hashes(word_hashes(text), 3)
    assert h[0] == h[3] == h[7] and len(set(h.tolist())) == len(h) - 2
    assert len(word_hashes(b"")) == len(word_hashes(b" \n")) == 0


def test_repeated_windows_match_brute_force(spark, corpus):
    seen, expected = set(), {}
    for i, text in sorted((r for r in corpus if r[0] is not None), key=lambda r: r[0]):
        own, gone = words(text), set()
        for k in range(len(own) - 19):
            window = tuple(own[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone)
        expected[i] = (len(own), len(gone), hashlib.sha256(kept).hexdigest())
    rows = substrings.digests(substrings.remove_repeated_windows(documents(spark, corpus))).collect()
    assert {r.id: tuple(r)[1:] for r in rows if r.id is not None} == expected
    assert [r.n_removed for r in rows if r.id is None] == [0]
    assert sum(v[1] for v in expected.values()) > 1000


def test_repeated_windows_of_rows_that_share_an_id(spark):
    """Each row is compared with other ids and with itself, whatever else its id holds."""
    rng = random.Random(6)
    first, passage = prose(rng, 60), prose(rng, 25)
    long, short, like = prose(rng, 90), prose(rng, 22), prose(rng, 90)
    rows = [(1, first), (1, passage + short), (2, long + passage), (2, short), (2, first), (2, like),
            (2, like[:5] + passage + long[:30]), (3, like + like), (3, long[:30])]
    gone = [0, 0, 25, 22, 60, 0, 25, 180, 30]
    found = substrings.remove_repeated_windows(documents(spark, [(i, " ".join(own)) for i, own in rows])).collect()
    kept = [long, [], [], like, like[:5] + long[:30], [], []]
    expected = [(i, len(own), n, " ".join(k)) for (i, own), n, k in zip(rows, gone, [first, passage + short, *kept])]
    assert sorted(tuple(r) for r in found) == sorted(expected)


def brute_groups(corpus):
    sets = {}
    for i, text in corpus:
        own = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(len(own) - 4, 1))} if own else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return sets, group


@pytest.mark.parametrize("short_list", [16, 2])
def test_near_duplicate_groups_match_brute_force(spark, corpus, monkeypatch, short_list):
    """With a short list of 2, leaders and blocks have to find what pairs found before."""
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", short_list)
    rows = [r for r in corpus if r[0] is not None]
    sets, group = brute_groups(rows)
    found = near_duplicates.near_duplicate_groups(documents(spark, corpus)).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found if r.id is not None} == {
        i: (len(sets[i]), group[i]) for i in sets}
    assert all(r.kept == (r.id is None or r.id == r.component_id) for r in found)
    assert len(set(group.values())) < len(group) - 20
    kept = near_duplicates.drop_near_duplicates(documents(spark, corpus))
    assert kept.columns == ["doc_id", "text", "id", "spans", "row"]
    assert kept.count() == 1 + len(set(group.values()))


def test_line_windows_match_brute_force(spark):
    rng = random.Random(2)
    lines_of = ["alpha", "beta", "", "gamma delta", "end."]
    rows = [(i, "\n".join(rng.choice(lines_of) for _ in range(rng.randrange(0, 14)))) for i in range(60)]
    rows += [(90, None), (None, rows[3][1])]
    seen, expected = set(), {}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        own, gone = (text or "").split("\n"), set()
        for k in range(len(own) - 2):
            window = tuple(own[k : k + 3])
            if any(window) and window in seen:
                gone.update({k, k + 1, k + 2})
            seen.add(window)
        expected[i] = (None if text is None else "\n".join(x for k, x in enumerate(own) if k not in gone), len(gone))
    # A row without an id stands before all others, so let it share no window.
    found = lines.drop_repeated_lines(documents(spark, rows[:-1])).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in found} == expected
    assert found[0].spans == 7 and found[0].row == "y"


def edit_distance_inside(item, text):
    """Fewest edits between the item and any part of the text."""
    row = [0] * (len(text) + 1)
    for c in item:
        new = [row[0] + 1]
        for j, d in enumerate(text):
            new.append(min(row[j] + (c != d), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_benchmark_matches_up_to_edits(spark):
    rng = random.Random(7)
    items = [(i, " ".join(prose(rng, 25))) for i in range(6)] + [(8, None), (9, "short"), (10, "")]
    rows = [(0, None), (1, ""), (2, " ".join(prose(rng, 300))), (3, items[0][1]), (4, items[0][1][: len(items[0][1]) // 2])]
    for i in range(10, 40):
        item = list(rng.choice(items[:6])[1])
        for _ in range(i // 3):
            at = rng.randrange(len(item))
            item[at : at + 1] = rng.choice([[], ["#"], ["#", item[at]]])
        rows.append((i, f"{' '.join(prose(rng, 40))} {''.join(item).upper()}\n{' '.join(prose(rng, 20))}"))
    found = decontaminate.benchmark_matches(
        documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = {}
    for i, text in rows:
        for k, item in items[:6]:
            least = edit_distance_inside(item, (text or "").lower().replace("\n", " "))
            if least <= int(len(item) * decontaminate.EDITS):
                expected[i, k] = least
    assert {(r.id, r.item_id): r.edits for r in found} == expected
    assert 5 < len(expected) < 31 and len(found) == len(expected)
    exact = next(r for r in found if r.id == 3)
    assert (exact.start, exact.end) == (0, len(items[0][1]))
    clean = decontaminate.drop_contaminated(
        documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in rows} - {i for i, _ in expected}


@pytest.mark.parametrize("share", [0, 0.4])
def test_shards_are_even_and_gapless(spark, share):
    rng = random.Random(3)
    rows = [(i, "copy" * 20 if rng.random() < share else "é" * rng.randrange(200)) for i in range(6000)] + [(None, None)]
    found = sharding.equal_shards(documents(spark, rows), 8).collect()
    assert Counter((r.id, r.size, r.text_crc32) for r in found) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    slots, sizes = defaultdict(list), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and len(sizes) == 8
    assert max(sizes.values()) < 1.03 * min(sizes.values())


def test_packing_covers_every_token_once(spark, corpus):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    special = [(400, "a <|endoftext|> b<|startoftext|>c"), (401, "don't İİ x y " * 50)]
    rows = [r for r in corpus if r[0] is not None] + special
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in rows}
    found = packing.packed_sequences(documents(spark, rows), path, window=128).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.doc_tokens == len(ids[r.id])
        assert r.ids_crc32 == zlib.crc32(ids[r.id][r.start : r.start + r.length].tobytes())
        parts[r.id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces, total in [(parts[i], len(ids[i])) for i in ids] + [(s, None) for s in sequences.values()]:
        at = 0
        for begin, length in sorted(pieces):
            assert begin == at
            at += length
        assert at == total if total else at <= 128
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.1 * sum(map(len, ids.values())) / 128


def test_fullest_leaves_least_room():
    rng = random.Random(1)
    for _ in range(60):
        counts = {rng.randrange(1, 40): rng.randrange(1, 4) for _ in range(6)}
        chosen = packing.fullest(counts, 50)
        assert all(0 < n <= counts[x] for x, n in chosen.items()) and max(counts) in chosen
        sums = {max(counts)}
        for x, n in counts.items():
            for _ in range(n - (x == max(counts))):
                sums |= {s + x for s in sums if s + x <= 50}
        assert sum(x * n for x, n in chosen.items()) == max(sums)


def test_empty_tables(spark):
    none = documents(spark, [(1, "x")]).where(F.lit(False))
    items = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for out in (sharding.equal_shards(none), substrings.remove_repeated_windows(none), lines.drop_repeated_lines(none),
                near_duplicates.near_duplicate_groups(none), decontaminate.benchmark_matches(none, items),
                packing.packed_sequences(none, path)):
        assert out.count() == 0
    assert decontaminate.benchmark_matches(documents(spark, [(1, "x")]), items).count() == 0
