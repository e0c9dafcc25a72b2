"""Benchmark passages against a plain edit distance over every stretch of a document."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from carrierkpi.llm import decontamination as dc

SYLLABLES = ["ba", "ke", "li", "mo", "nu", "tar", "ves", "on"]


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) for _ in range(n))


def _edited(rng: random.Random, text: str, edits: int) -> str:
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        rng.choice([lambda: chars.pop(at), lambda: chars.insert(at, "x"), lambda: chars.__setitem__(at, "x")])()
    return "".join(chars)


def _least_edits(window: str, text: str) -> int:
    """Edits from the window to the closest stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(window, 1):
        last, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(last[j - 1] + (c != d), last[j] + 1, row[-1] + 1))
    return min(row)


def _plain_items(items: dict[str, str], text: str) -> list[str]:
    found = set()
    for name, item in items.items():
        size = min(dc.WINDOW, len(item))
        for s in {*range(0, len(item) - size, dc.STRIDE), len(item) - size}:
            if _least_edits(item[s : s + size], text) <= int(dc.SHARE * size):
                found.add(name)
    return sorted(found)


def test_same_items_as_plain_edit_distance():
    rng = random.Random(3)
    items = {str(i): _words(rng, 30)[: rng.choice([60, 80, 130])].strip() for i in range(4)}
    texts = []
    for n in range(40):  # made-up leaks with more and more edits, and parts of items
        item = items[str(n % 4)]
        part = item[rng.randrange(20) :] if n % 3 == 0 else item
        texts.append(" ".join((_words(rng, 12) + " " + _edited(rng, part, n % 8) + " " + _words(rng, 9)).split()))
    index = dc.BenchmarkIndex.of(list(items), list(items.values()))
    got = index.items_in(pa.array(texts))
    assert got == [_plain_items(items, t) for t in texts]
    assert 10 < sum(map(bool, got)) < 40


def test_case_and_punctuation_do_not_hide_a_passage_and_texts_do_not_run_together():
    item = _words(random.Random(1), 40)
    shouted = "!! ".join(item.upper().split())
    index = dc.BenchmarkIndex.of(["a", "short", "none"], [item, "ba ke", None])
    half = len(item) // 2
    texts = [shouted, None, "", item[:half][-40:], item[half:][:40], "ba ke", "x " * 300_000 + item]
    assert index.items_in(pa.array(texts)) == [["a"], [], [], [], [], [], ["a"]]


def test_filter_keeps_columns_and_clean_rows(spark):
    item = _words(random.Random(2), 40)
    schema = "doc_id bigint, text string, items string"
    docs = spark.createDataFrame([(1, "so " + item, "x"), (2, "clean", None), (None, None, "y"), (2, "clean", None)], schema)
    benchmark = spark.createDataFrame([(7, item), (None, None), (7, item)], "item_id int, text string")
    kept = dc.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 2]
    assert docs.select(dc.benchmark_items(F.col("text"), benchmark)).first()[0] == ["7"]
    assert dc.without_benchmark(docs, benchmark.limit(0)).count() == 4
    assert dc.without_benchmark(docs.limit(0), benchmark).count() == 0


def test_several_indexes(spark):
    rng = random.Random(4)
    items = [(i, _words(rng, 30)) for i in range(5)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    assert sum(1 for _ in dc.indexes(benchmark, most_bytes=300)) > 1


def test_short_passages_are_found_wherever_they_start():
    rng = random.Random(5)
    item = _words(rng, 40)
    index = dc.BenchmarkIndex.of(["a"], [item])
    size = dc.WINDOW + dc.STRIDE
    texts = [f"{_words(rng, 9)} {item[s : s + size]} {_words(rng, 9)}" for s in range(len(item) - size + 1)]
    assert len(texts) > 100 and index.items_in(pa.array(texts)) == [["a"]] * len(texts)


def test_copies_with_replaced_words(spark):
    rng = random.Random(6)
    item = _words(rng, 45)
    # Made-up copies in which every sixth word is another one, and texts of the same syllables.
    copies = [" ".join("zyx" if i % 6 == k else w for i, w in enumerate(item.split())) for k in range(6)]
    rows = [(k, t) for k, t in enumerate(copies + [_words(rng, 60) for _ in range(20)])]
    benchmark = spark.createDataFrame([(7, item)], "item_id int, text string")
    kept = dc.without_benchmark(spark.createDataFrame(rows, "doc_id int, text string"), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(6, 26))


def test_repetitive_texts_take_bounded_work(monkeypatch):
    words = ["again and ", "na ", "abcdefg"]
    items = {w: (w * 200)[:360] for w in words} | {"plain": _words(random.Random(8), 40)}
    texts = [w * 20_000 for w in words] + ["na no " * 20_000, "na " * 9, items["plain"] + " na" * 20_000]
    want = [["again and "], ["na "], ["abcdefg"], [], [], ["na ", "plain"]]
    crowded, sizes = dc.BenchmarkIndex._crowded, []

    def counted(self, data, offsets, at, low, count):
        sizes.append(int(count.sum()))
        return crowded(self, data, offsets, at, low, count)

    monkeypatch.setattr(dc.BenchmarkIndex, "_crowded", counted)
    monkeypatch.setattr(dc, "_PAIRS", 20_000)
    index = dc.BenchmarkIndex.of(list(items), list(items.values()))
    assert index.items_in(pa.array(texts)) == want
    assert len(sizes) > 10 and max(sizes) < 40_000


def test_passages_across_the_borders_of_counted_parts(monkeypatch):
    rng = random.Random(9)
    items = {str(i): _words(rng, 30) for i in range(5)}
    texts = [" ".join(_words(rng, 5) + " " + items[str(rng.randrange(5))][20:90] for _ in range(3)) for _ in range(30)]
    for edited in (False, True):
        index = dc.BenchmarkIndex.of(list(items), list(items.values()), edited=edited)
        whole = index.items_in(pa.array(texts))
        with monkeypatch.context() as m:
            m.setattr(dc, "_PAIRS", 7)
            assert index.items_in(pa.array(texts)) == whole
        assert edited or all(whole)
