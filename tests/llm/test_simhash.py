"""Fingerprints and groups against plain Python over every pair."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from carrierkpi.llm import simhash

DOCS = "doc_id bigint, text string, component_id string"


def _plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _groups(fps: dict[int, int], bits: int) -> dict[int, int]:
    group = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for i in fps:
            for j in fps:
                if (fps[i] ^ fps[j]).bit_count() <= bits and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def _near_copies(n: int) -> list[str]:
    """Made-up texts: copies with a changed word, and texts on their own."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    out = []
    for _ in range(n):
        base = rng.choices(words, k=rng.randrange(3, 150))
        for _ in range(rng.choice([1, 1, 3])):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    return out


def test_groups_equal_those_of_all_pairs(spark):
    texts = _near_copies(60) + [None, "", " \n", "One", "ONE", "Éa b c d e", "éa b c d e", "a b c"]
    rows = [(i, t, "other column of the same name") for i, t in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    fps = {i: _plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == fps
    assert {r.doc_id: r.component_id for r in got} == _groups(fps, 4)


@pytest.mark.parametrize("entry_rows", [20_000, 3])
def test_links_connect_what_all_pairs_connect(spark, entry_rows):
    rng = random.Random(7)
    fps = {}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):  # a walk, so that groups hold members far apart
            for _ in range(rng.choice([1, 3, 4, 5])):
                value ^= 1 << rng.randrange(64)
            fps[value - (1 << 64) if value >> 63 else value] = value
    frame = spark.createDataFrame([(f,) for f in fps], "fingerprint bigint").repartition(3)
    links = [(r.a, r.b) for r in simhash.fingerprint_links(frame, 4, entry_rows).collect()]
    assert all((fps[a] ^ fps[b]).bit_count() <= 4 for a, b in links)
    group = {f: f for f in fps}
    for _ in fps:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == _groups(fps, 4)


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(7, text, "a"), (3, text, "b"), (3, text, "b"), (None, text, "c"), (9, "other words", "d"),
            (None, "alone", "e"), (None, "alone", "e"), (5, None, None), (6, "", None)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(3, text, "b"), (9, "other words", "d"), (None, "alone", "e"), (5, None, None)}
    assert kept.count() == 4


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.one_of_each_group(docs).count() == 0


def test_very_long_text(spark):
    text = "word " * 200_000 + "end"
    assert simhash.fingerprint(text) == simhash.fingerprint("word " * 300_000)
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string").withColumn("lang", F.lit("en"))
    assert simhash.near_duplicates(docs).first().component_id == 1


@pytest.mark.parametrize("rest", [1, 2, 3])
def test_last_rows_of_a_large_entry_belong_to_it(rest):
    def batch(keys: list[int], fps: list[int]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(keys, pa.int64()), pa.array(fps, pa.int64())], names=["entry", "fingerprint"])

    later = list(range(100, 100 + rest))
    batches = [batch([5] * 6, list(range(6))), batch([5] * rest + [9], [*later, 7])]
    got = [r for part in simhash._entry_links(3, 5)(iter(batches)) for r in part.to_pylist()]
    assert sorted(r["a"] for r in got if r["b"] is None) == [*range(6), *later]
