"""Packed sequences against the ids of whole texts."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from carrierkpi.llm import packing
from carrierkpi.llm.tokens import tokenizer_file

# Made up for the test: odd white space, contractions, a special token's text, combining marks, other scripts.
TEXTS = [
    None, "", " ", "\x0b", "Hello world", "It's  DON'T\tstop\nnow\r\n", "a\x1cb \x1d c\x85d e f",
    "x<|endoftext|>y <|endoftext|> z", "é ́ ΑΣ Σ ΟΔΟΣ.", "数字 123 456,7 ½ \U0001f600\U0001f600", "word " * 5000, "ab" * 3000,
]


def test_windows_are_near_equal_and_complete():
    rng = np.random.default_rng(3)
    for n, windows in [(1, 1), (1, 4), (5, 5), (7, 3), (200, 17), (900, 40), (3, 8)]:
        sizes = rng.integers(1, 900, n)
        fullest, window = packing.near_equal(sizes, windows)
        sums = np.bincount(window, sizes, minlength=windows)
        assert len(window) == n and len(sums) == windows and sums.max() == fullest
        if n >= 10 * windows:
            assert sums.max() - sums.min() < 60
    # Worked out by hand: differencing divides 8, 7, 6, 5, 4 into 16 and 14.
    assert packing.near_equal(np.array([8, 7, 6, 5, 4]), 2)[0] == 16


def test_windows_rise_until_all_fit():
    window = packing.windows_of(np.array([60, 60, 60]), 100)
    assert len(set(window.tolist())) == 3


@pytest.mark.parametrize("block", [4096, 3])
def test_every_id_lies_in_one_piece(spark, block):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    texts = TEXTS * 4 + [f"Document {i}: " + "some words, more words. " * (i % 60) for i in range(300)]
    rows = [(i if i % 50 else None, t, "x") for i, t in enumerate(texts)] + [(7, TEXTS[7], "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length string").repartition(3)
    got = packing.pack(docs, packing.word_tokenizer(path), block=block)
    pieces = got.collect()
    want = sorted((i if i is not None else -1, tuple(whole.encode(t or "", add_special_tokens=False).ids) + (1,)) for i, t, _ in rows)
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4 > 0
        by_sequence[p.sequence_id].append((p.offset, p.length))
        by_doc[p.doc_id if p.doc_id is not None else -1].append((p.start, p.doc_tokens, np.frombuffer(p.ids, "<u4").tolist()))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    single = {i: ids for i, ids in want if sum(w[0] == i for w in want) == 1}
    for i, ids in single.items():
        parts = sorted(by_doc[i])
        assert [x for _, _, piece in parts for x in piece] == list(ids)
        assert [start for start, _, _ in parts] == np.cumsum([0] + [len(p[2]) for p in parts])[:-1].tolist()
        assert {tokens for _, tokens, _ in parts} == {len(ids)}
    assert sum(p.length for p in pieces) == sum(len(ids) for _, ids in want)
    joined = {r.sequence_id: (r.length, len(r.ids) // 4) for r in packing.sequences(got).collect()}
    assert joined == {s: (sum(n for _, n in parts),) * 2 for s, parts in by_sequence.items()}


def test_little_padding_in_a_corpus(spark, sf001):
    rows = packing.packed_documents(spark, sf001).toPandas()
    assert list(rows.columns) == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    sums = rows.groupby("sequence_id").length.sum()
    assert sums.max() <= 2048
    assert 1 - sums.sum() / (2048 * len(sums)) < 0.02
    assert rows.groupby("doc_id").size().eq(1).mean() > 0.8


def test_digest_of_a_piece(spark, tmp_path):
    folder = os.path.join(tmp_path, "documents.parquet")
    spark.createDataFrame([(1, None)], "doc_id bigint, text string").write.parquet(folder)
    assert [tuple(r) for r in packing.packed_documents(spark, str(tmp_path)).collect()] == [
        (1, 0, 1, zlib.crc32(bytes([1, 0, 0, 0])), 1, 0, 0)
    ]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack(docs, packing.word_tokenizer(tokenizer_file("word_bpe_49k.json"))).count() == 0
