"""Finds stretches of words that repeat with a period, and drops their repeats.

A run is a stretch whose words recur at a fixed distance, as far as it goes to
both sides. The smallest rotation of its period, a Lyndon word, begins
somewhere in it, and is the longest Lyndon word that begins there, by the
natural or by the reverse order of words. So two candidates for each word are
enough: each is extended to the right by the suffix tree of the text and to
the left by that of the reversed text.

Few texts repeat themselves, so the trees are built for the parts of a text
that can hold a run. In a run of period q every three words have come before
at most q words earlier, for as long as it goes on; a part without such a
stretch has no run. This is a property of all runs, so none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .suffix_tree import SuffixTree
from .words import Words, words_of

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place but the last (whose rank is 0, the smallest): the next place with a smaller rank."""
    ranks, out, waiting = rank.tolist(), [0] * (len(rank) - 1), []
    for at, value in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > value:
            out[waiting.pop()] = at
        waiting.append(at)
    return np.array(out, dtype=np.int64)


def runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows ``start, length, period`` of all runs of ``words`` (numbers above 0), by start, then period.

    ``least_periods`` is 2 or more.
    """
    n = len(words)
    if n < 2:
        return np.empty((0, 3), dtype=np.int64)
    ahead, back = SuffixTree(words), SuffixTree(words[::-1])
    found, i = [], np.arange(n)
    for rank in (ahead.rank, ahead.falling):
        j = _next_smaller(rank)
        right = ahead.shared(i, j)
        left = back.shared(n - i, n - j)
        found.append(np.column_stack((i - left, j - i + left + right, j - i)))
    all_ = np.concatenate(found)
    return np.unique(all_[all_[:, 1] >= np.maximum(least_words, least_periods * all_[:, 2])], axis=0)


def _parts(words: Words, least_words: int, least_periods: int) -> list[tuple[int, int]]:
    """Disjoint ranges of word numbers, each within one text, that hold all runs."""
    n = len(words.row)
    if n < least_words:
        return []
    h = words.hashes()
    triples = h[:-2] + h[1:-1] * np.uint64(0x9E3779B97F4A7C15) + h[2:] * np.uint64(0xC2B2AE3D27D4EB4F) if n > 2 else h[:0]
    order = np.argsort(triples, kind="stable")
    same = (triples[order[1:]] == triples[order[:-1]]) & (words.row[order[1:]] == words.row[order[:-1]])
    back = np.full(len(triples), n, dtype=np.int64)
    back[order[1:][same]] = order[1:][same] - order[:-1][same]
    ranges, longest = [], 1
    while longest // 2 + 1 <= n // least_periods:
        periods = np.arange(longest // 2 + 1, longest + 1)
        least = int(np.maximum(least_words - periods, (least_periods - 1) * periods).min()) - 2
        if least < 1:
            # Such short runs need not hold three recurring words: search whole texts.
            cuts = np.flatnonzero(np.diff(words.row, prepend=-1, append=-1))
            return list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
        # A text's first words have no earlier ones, so a stretch never leaves its text.
        edges = np.flatnonzero(np.diff(back <= longest, prepend=False, append=False))
        begin, end = edges[::2], edges[1::2]
        long = end - begin >= least
        # Within the text in which the stretch begins.
        row = words.row[begin[long]]
        ranges += zip(
            np.maximum(begin[long] - longest, np.searchsorted(words.row, row)).tolist(),
            np.minimum(end[long] + 2, np.searchsorted(words.row, row, side="right")).tolist(),
        )
        longest *= 2
    joined: list[tuple[int, int]] = []
    for begin, end in sorted(ranges):
        if joined and begin < joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((begin, end))
    return joined


def _collapsed(texts: pa.Array, least_words: int, least_periods: int) -> pa.RecordBatch:
    """Each text's runs and its words without repeats."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    for row, _, words in words_of(texts, lower=False):
        for begin, end in _parts(words, least_words, least_periods):
            numbers: dict[bytes, int] = {}
            part = [
                numbers.setdefault(words.data[s:e].tobytes(), len(numbers) + 1)
                for s, e in zip(words.start[begin:end].tolist(), words.end[begin:end].tolist())
            ]
            shift = begin - int(np.searchsorted(words.row, words.row[begin]))
            for start, length, period in runs(np.array(part), least_words, least_periods).tolist():
                found.setdefault(int(words.row[begin]), []).append((start + shift, length, period))
    collapsed = []
    for row, text in enumerate(texts.to_pylist()):
        words = (text or "").encode().split()
        if row in found:
            dropped = np.zeros(len(words) + 1, dtype=np.int64)
            for start, length, period in found[row]:
                dropped[start + period] += 1
                dropped[start + length] -= 1
            words = [word for word, times in zip(words, np.cumsum(dropped).tolist()) if not times]
        collapsed.append(b" ".join(words).decode())
    lists = [[dict(zip(("start", "length", "period"), run)) for run in sorted(found.get(row, []), key=lambda r: (r[0], r[2]))]
             for row in range(len(texts))]
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    return pa.RecordBatch.from_arrays([pa.array(lists, run_type), pa.array(collapsed, pa.string())], names=["runs", "collapsed"])


def repetitions(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """``doc_id, runs, collapsed`` for each document with ``doc_id`` and ``text``; other columns are not read.

    ``runs`` lists every run's first word (numbered from 0), length and
    smallest period, in words, by start and period. ``collapsed`` holds the text's
    words joined by single spaces, without those that only repeat: a word is
    dropped if a run contains it after the run's first period. NULL, empty and
    blank texts have no runs and collapse to the empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = _collapsed(batch.column("text"), least_words, least_periods)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *out.columns], names=["doc_id", *out.schema.names])

    schema = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, schema)


def repetition_digest(docs: DataFrame) -> DataFrame:
    """One row per document: the number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first, then the shortest period, is given.
    """
    order = F.expr("""array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period <> b.length * a.period THEN IF(a.length * b.period > b.length * a.period, -1, 1)
        WHEN a.start <> b.start THEN IF(a.start < b.start, -1, 1)
        WHEN a.period <> b.period THEN IF(a.period < b.period, -1, 1) ELSE 0 END)""")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    most = F.get(order, F.lit(0))
    return repetitions(docs).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), *[most[c].alias(c) for c in ("start", "length", "period")],
        F.expr("collapsed"), F.sha2(lines, 256).alias("runs_sha256"),
    ).select(
        "doc_id", "n_runs", "start", "length", "period",
        F.expr("1000 * length div period").alias("exponent_milli"), "runs_sha256",
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
