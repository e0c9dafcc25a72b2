"""Runs against a search over all periods, and suffix trees against sorted suffixes."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from carrierkpi.llm import repetitions
from carrierkpi.llm.suffix_tree import SuffixTree


def _plain_runs(words: list, least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    """All maximal stretches of each period, smallest periods first."""
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end - start >= q:
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, length, q) for (s, length), q in found.items() if length >= max(least_words, least_periods * q))


def _sequences():
    rng = np.random.default_rng(12)
    yield from (rng.integers(1, k + 1, n) for n in (1, 2, 3, 7, 20, 60) for k in (1, 2, 3) for _ in range(15))
    for _ in range(60):
        parts = [np.tile(rng.integers(1, 5, rng.integers(1, 9)), rng.integers(1, 9)) for _ in range(4)]
        yield np.concatenate(parts)
    a, b = [1], [1, 2]
    for _ in range(9):
        a, b = b, b + a
    yield np.array(b)  # a Fibonacci word: as many runs as a text can have, nearly


def test_tree_orders_and_compares_suffixes():
    for text in _sequences():
        tree, n = SuffixTree(text), len(text)
        suffixes = [text[i:].tolist() for i in range(n + 1)]
        assert tree.rank.tolist() == np.argsort(sorted(range(n + 1), key=lambda i: suffixes[i])).tolist()
        assert tree.falling.tolist() == np.argsort(sorted(range(n + 1), key=lambda i: [-x for x in suffixes[i]])).tolist()
        i, j = (x.ravel() for x in np.meshgrid(np.arange(n + 1), np.arange(n + 1)))
        i, j = i[i != j], j[i != j]
        want = [next((k for k, (x, y) in enumerate(zip(suffixes[a], suffixes[b])) if x != y), n - max(a, b)) for a, b in zip(i, j)]
        assert tree.shared(i, j).tolist() == want


@pytest.mark.parametrize("least", [(2, 2), (6, 4)])
def test_runs_equal_a_search_over_all_periods(least):
    for text in _sequences():
        assert [tuple(r) for r in repetitions.runs(text, *least).tolist()] == _plain_runs(text.tolist(), *least)


@pytest.mark.parametrize("least", [(2, 2), (6, 4), (5, 3)])
def test_documents(spark, least):
    rng = np.random.default_rng(4)
    texts = [" ".join("abcdefgh"[x - 1] for x in text) for text in _sequences()]
    for n in (40, 300):
        for _ in range(30):  # one repeated passage between words that do not repeat
            words = [f"w{x}" for x in rng.integers(0, 30, n)]
            at, q = rng.integers(0, n), rng.integers(1, 12)
            words[at:at] = [f"r{x}" for x in rng.integers(0, 4, q)] * rng.integers(2, 8)
            texts.append(" ".join(words))
    texts += [None, "", " \n\x0b", "one", "\tno  no\nno no\x0cno no ", "é é é é é é É", "x\xa0x " * 7, "ha " * 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a " * 6, "x")] * 2, "doc_id long, text string, runs string")
    rows = repetitions.repetitions(docs.repartition(2), *least).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        words = ("a " * 6 if r.doc_id is None else texts[r.doc_id] or "").encode().split()
        want = _plain_runs(words, *least) if len(words) < 10_000 else [(0, 20_000, 1)]
        assert [tuple(x) for x in r.runs] == want, words
        gone = {i for s, length, q in want for i in range(s + q, s + length)}
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_digests(spark):
    text = "a a a a a a b c b c b c b c b c b c"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    digest = {r.doc_id: tuple(r)[1:] for r in repetitions.repetition_digest(docs).collect()}

    def sha(s: str) -> str:
        return hashlib.sha256(s.encode()).hexdigest()

    assert digest == {
        1: (2, 0, 6, 1, 6000, sha("0,6,1\n6,12,2\n"), sha("a b c")),
        2: (0, None, None, None, None, sha(""), sha("")),
    }
