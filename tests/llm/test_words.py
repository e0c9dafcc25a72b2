"""Words and their hashes against plain Python."""

from __future__ import annotations

import pyarrow as pa
import pytest

from carrierkpi.llm import words


@pytest.mark.parametrize("step", [1 << 19, 7])
def test_words_and_hashes(monkeypatch, step):
    monkeypatch.setattr(words, "STEP", step)
    texts = ["One two\x0btwo", None, "", "joined", "joined up", " É é  x\n", "a" * 50 + " b", "\t", "two"]
    got, codes, stems = [], {}, {}
    for first, after, found in words.words_of(pa.array(texts)):
        assert first < after
        for row, s, e, h, p in zip(found.row, found.start, found.end, found.hashes(), found.hashes(3)):
            word = bytes(found.data[s:e])
            got.append((row, word))
            assert codes.setdefault(word, h) == h
            assert stems.setdefault(word[:3], p) == p
    assert got == [(i, w) for i, t in enumerate(texts) for w in (t or "").encode().lower().split()]
    assert len(set(codes.values())) == len(codes)
    assert len(set(stems.values())) == len(stems)


def test_sliced_column_and_punctuation():
    texts = pa.array(["left out", "a-b. c", "d"]).slice(1)
    got = [(r, bytes(w.data[s:e])) for _, _, w in words.words_of(texts, words.SPACE + words.PUNCTUATION)
           for r, s, e in zip(w.row, w.start, w.end)]
    assert got == [(0, b"a"), (0, b"b"), (0, b"c"), (1, b"d")]
