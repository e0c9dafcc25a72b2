"""Aligns the tokens of two tokenizers on the same text.

Both token lists are read as lists of byte offsets where tokens end. Merging
the two lists visits every pair of overlapping tokens, and wherever both lists
have the same end, a group of tokens is complete: the smallest stretch that
both tokenizers cut out.

The merge is split into pieces of equal work before it starts (merge-path
partitioning): the merge of two lists is a path through a grid, and a binary
search along a diagonal finds where the path crosses it. Each piece merges
``WORK`` ends on its own, emits the overlaps it sees and numbers its groups
from 0; adding the groups that earlier pieces completed stitches groups that
lie across a border. So one text of millions of tokens is as even a load as
many short ones, and numpy advances all pieces together.

How often two tokens are aligned is counted over all documents. The commonest
pairs (at most ``MOST_COMMON``) are sent to every task; the links of all other
pairs, none of which is frequent, are looked up by a join.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_folder
from .tables import read_table
from .tokens import LONGEST_KEPT, WordIds, packed_ids, spellings, tokenizer_file

#: Ends that a piece merges.
WORK = 64

#: Bytes of text aligned at once; longer texts are aligned alone.
STEP = 1 << 20

#: Pairs of which every task gets a copy: 12 bytes each.
MOST_COMMON = 500_000

#: Groups with more links are counted by distinct ids instead of link by link.
SMALL_GROUP = 64


def crossing(a: np.ndarray, b: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """How many of the first ``diagonal`` ends of the merged lists come from ``a`` (of equal ends, ``a``'s is first)."""
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():
        open_ = low < high
        middle = (low + high) // 2
        further = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)])
        low, high = np.where(further, middle + 1, low), np.where(open_ & ~further, middle, high)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping tokens of two token lists with ends ``a`` and ``b``, and the group of each overlap.

    Both lists rise strictly and have the same last end.
    """
    ends = len(a) + len(b)
    first = np.arange(0, ends, work)
    i = crossing(a, b, first)
    j = first - i
    # Beyond a list's last end nothing is taken from it.
    a, b = np.append(a, a[-1] + 1), np.append(b, b[-1] + 1)
    seen = np.zeros((3, work, len(first)), dtype=np.int64)
    real = np.zeros((work, len(first)), dtype=bool)
    for step in range(work):
        end_a, end_b = a[i], b[j]
        take_a = end_a <= end_b
        # Between taking the two halves of an equal end no tokens overlap.
        begun = np.maximum(np.where(i > 0, a[i - 1], 0), np.where(j > 0, b[j - 1], 0))
        seen[0, step], seen[1, step], seen[2, step] = i, j, take_a & (end_a == end_b)
        real[step] = (first + step < ends) & (begun < np.minimum(end_a, end_b))
        i = np.minimum(i + take_a, len(a) - 1)
        j = np.minimum(j + ~take_a, len(b) - 1)
    done = np.cumsum(seen[2], axis=0)
    within = done - seen[2]
    before = np.cumsum(done[-1]) - done[-1]
    keep = real.T
    return seen[0].T[keep], seen[1].T[keep], (within + before).T[keep]


@dataclass
class Tokenizers:
    """Two encoders of words as packed ids, the byte length of each id, and where texts may be cut into words.

    A word stands for a space and what follows it. An encoder gives no ids for
    a word whose tokens do not spell it.
    """

    a: WordIds
    b: WordIds
    length_a: np.ndarray
    length_b: np.ndarray
    cut: re.Pattern


@lru_cache(maxsize=2)
def _decimals(numbers: int) -> np.ndarray:
    """The decimal digits of 0, 1, ... as characters' codes, one number a row, with 0 before the first digit."""
    n, powers = np.arange(numbers)[:, None], 10 ** np.arange(len(str(numbers)) - 1, -1, -1)
    return np.where((n >= powers) | (powers == 1), 48 + n // powers % 10, 0).astype(np.uint8)


def _numbers_text(ids: np.ndarray, mark: np.ndarray, most: int) -> tuple[bytes, np.ndarray]:
    """Each id (below ``most``) in decimal followed by its mark (a code, 0 for none), joined; and each one's length."""
    digits = _decimals(most)
    cells = np.empty((len(ids), digits.shape[1] + 1), dtype=np.uint8)
    cells[:, :-1], cells[:, -1] = digits[ids], mark
    return cells[cells > 0].tobytes(), np.count_nonzero(digits, axis=1)[ids] + (mark > 0)


def _links(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, groups: int):
    """``a id, b id, times, group`` of the links: all pairs of tokens in one group."""
    n_a, n_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    links = n_a * n_b
    small = np.flatnonzero(links <= SMALL_GROUP)
    group = np.repeat(small, links[small])
    turn = np.arange(len(group)) - np.repeat(np.cumsum(links[small]) - links[small], links[small])
    found = [(a[first_a[group] + turn // n_b[group]], b[first_b[group] + turn % n_b[group]], np.ones(len(group), dtype=np.int64), group)]
    for g in np.flatnonzero(links > SMALL_GROUP):
        ids_a, times_a = np.unique(a[first_a[g] : first_a[g] + n_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[first_b[g] : first_b[g] + n_b[g]], return_counts=True)
        found.append((
            np.repeat(ids_a, len(ids_b)), np.tile(ids_b, len(ids_a)), np.outer(times_a, times_b).ravel(),
            np.full(len(ids_a) * len(ids_b), g),
        ))
    return (np.concatenate(part) for part in zip(*found))


def _aligned(texts: list[str | None], tokenizers: Tokenizers) -> list[pa.Array]:
    """Columns of :data:`ALIGNED` but the first, for some texts."""
    a_ids, b_ids = [], []
    for text in texts:
        words = tokenizers.cut.split(text) if text else []
        a, b = tokenizers.a.of(words), tokenizers.b.of(words)
        size = len(text.encode()) + 1 if text else 0
        spelt = all(
            int(length[np.frombuffer(ids, "<u4")].sum()) == size
            for ids, length in ((a, tokenizers.length_a), (b, tokenizers.length_b))
        )
        a_ids.append(a if spelt else b"")
        b_ids.append(b if spelt else b"")
    n = len(texts)
    n_a, n_b = (np.array([len(ids) // 4 for ids in side]) for side in (a_ids, b_ids))
    a, b = (np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in (a_ids, b_ids))
    if not len(a):
        zeros = pa.array(np.zeros(n, dtype=np.int64))
        nothing = pa.array([[]] * n, pa.list_(pa.int64()))
        return [zeros, zeros, zeros, zeros, pa.array([""] * n), nothing, nothing]
    at_a, at_b, group = overlaps(np.cumsum(tokenizers.length_a[a]), np.cumsum(tokenizers.length_b[b]))
    group_a, group_b = np.empty(len(a), dtype=np.int64), np.empty(len(b), dtype=np.int64)
    group_a[at_a], group_b[at_b] = group, group
    groups = int(group[-1]) + 1
    # Texts end at a common end, so each group lies in one text.
    row_of_group = np.empty(groups, dtype=np.int64)
    row_of_group[group_a] = np.repeat(np.arange(n), n_a)

    # A group's text: its ids of both sides, in order.
    order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
    side_group = np.concatenate((2 * group_a, 2 * group_b + 1))[order]
    mark = np.full(len(order), ord(","))
    last = np.append(side_group[1:] != side_group[:-1], True)
    mark[last] = np.where(side_group[last] % 2 == 0, ord("|"), ord(";"))
    rows = row_of_group[side_group // 2]
    mark[np.append(rows[1:] != rows[:-1], True)] = 0
    most = max(len(tokenizers.length_a), len(tokenizers.length_b))
    text, sizes = _numbers_text(np.concatenate((a, b))[order], mark, most)
    offsets = np.concatenate(([0], np.cumsum(np.bincount(rows, sizes, minlength=n)))).astype(np.int64)
    shown = pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())

    link_a, link_b, times, link_group = _links(a, b, group_a, group_b, groups)
    vocabulary = len(tokenizers.length_b)
    space = len(tokenizers.length_a) * vocabulary
    keys = row_of_group[link_group] * space + link_a * vocabulary + link_b
    by_key = np.argsort(keys, kind="stable")
    keys = keys[by_key]
    opens = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    of_row = np.concatenate(([0], np.cumsum(np.bincount(keys[opens] // space, minlength=n)))).astype(np.int32)
    pairs, pair_times = keys[opens] % space, np.add.reduceat(times[by_key], opens)
    return [
        pa.array(n_a), pa.array(n_b), pa.array(np.bincount(row_of_group, minlength=n)),
        pa.array(np.bincount(row_of_group[link_group], times, minlength=n).astype(np.int64)), shown,
        *(pa.ListArray.from_arrays(pa.array(of_row), pa.array(column)) for column in (pairs, pair_times)),
    ]


NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, `groups` string, pairs array<bigint>, times array<bigint>"


def align(docs: DataFrame, tokenizers: Callable[[], Tokenizers]) -> DataFrame:
    """Groups of tokens that cover the same bytes, for each document with ``doc_id`` and ``text``.

    ``groups`` lists each group's ids as ``a1,a2|b1``, joined by ``;``. ``pairs``
    has every distinct pair of linked ids as ``a * (size of b's vocabulary) + b``
    and ``times`` how often it occurs. NULL and empty texts, and texts that the
    tokens of either side do not spell, have no tokens: 0 and empty columns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers()
        for batch in batches:
            texts, ids = batch.column("text").to_pylist(), batch.column("doc_id")
            at = 0
            while at < len(texts):
                to, size = at, 0
                while to < len(texts) and (to == at or size + len(texts[to] or "") <= STEP):
                    size += len(texts[to] or "")
                    to += 1
                yield pa.RecordBatch.from_arrays([ids[at:to], *_aligned(texts[at:to], both)], names=NAMES)
                at = to

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame, vocabulary: int) -> DataFrame:
    """``pair, docs, a``: how many documents link two ids, and the pair's a id."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    return counts.select("pair", "docs", F.expr(f"pair div {vocabulary}").alias("a"))


def link_figures(aligned: DataFrame, vocabulary: int, folder: str) -> DataFrame:
    """``row, n_best, count_sum`` for each ``row`` of ``aligned (row, pairs, times)``.

    ``count_sum`` adds, over a document's links, the number of documents that
    hold the link's pair; ``n_best`` counts links whose pair is the most
    widespread of its a id, ties included. Pairs in more documents than a
    threshold are looked up in each task; the threshold leaves at most
    ``MOST_COMMON`` of them. The links of all others are joined by pair.
    """
    spark = aligned.sparkSession
    pair_counts(aligned, vocabulary).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")
    # One row per a id, so never more than its tokenizer has ids.
    best = counts.groupBy("a").agg(F.max("docs").alias("most"))
    counts = counts.join(best, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    threshold, held = 0, 0
    for docs, pairs in sorted(counts.groupBy("docs").count().collect(), reverse=True):
        held += pairs
        if held > MOST_COMMON:
            threshold = docs
            break
    common = counts.where(F.col("docs") > threshold).orderBy("pair").toArrow()
    table = spark.sparkContext.broadcast(tuple(common.column(i).to_numpy() for i in range(3)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, is_best = table.value
        for batch in batches:
            lists = batch.column("pairs")
            pairs, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            hit = known[at] == pairs if len(known) else np.zeros(len(pairs), dtype=bool)
            at, on, n = at[hit], row[hit], len(lists)
            sums = np.zeros((2, n), dtype=np.int64)
            np.add.at(sums[0], on, times[hit] * is_best[at])
            np.add.at(sums[1], on, times[hit] * docs[at])
            rest = pa.array(np.concatenate(([0], np.cumsum(np.bincount(row[~hit], minlength=n)))).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.array(sums[0]), pa.array(sums[1]),
                pa.ListArray.from_arrays(rest, pa.array(pairs[~hit])), pa.ListArray.from_arrays(rest, pa.array(times[~hit])),
            ], names=["row", "n_best", "count_sum", "pairs", "times"])

    schema = "row bigint, n_best bigint, count_sum bigint, pairs array<bigint>, times array<bigint>"
    aligned.select("row", "pairs", "times").mapInArrow(look_up, schema).write.parquet(f"{folder}/common")
    looked_up = spark.read.parquet(f"{folder}/common")
    rare = looked_up.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    ).join(counts.where(F.col("docs") <= threshold), "pair")
    rare = rare.select("row", F.expr("times * int(best)").alias("n_best"), F.expr("times * docs").alias("count_sum"))
    return looked_up.select("row", "n_best", "count_sum").union(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )


#: A space that follows no white space and is not the last character; neither vocabulary has a token across it.
_CUT = re.compile(r"(?<=[^\s\x1c-\x1f]) (?!$)")

#: A space, letters and ASCII punctuation after them; an apostrophe may belong to the letters after it.
_LETTERS_THEN_MARKS = re.compile(r"( [^\W\d_]+)([!-&(-/:-@\[-`{-~]+)")


def _letters_and_marks(word: str) -> tuple[str, ...]:
    """The parts of a word that byte-level BPE encodes apart."""
    found = _LETTERS_THEN_MARKS.fullmatch(word)
    return found.groups() if found else (word,)


#: How byte-level BPE splits text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _bytes_and_pieces(path_a: str, path_b: str) -> Tokenizers:
    import sentencepiece
    import tiktoken
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(path_a)
    a.encode_special_tokens = True
    special = {token.content for token in a.get_added_tokens_decoder().values()}
    vocabulary = spellings({token: i for token, i in a.get_vocab().items() if token not in special})
    spelling_a = [b""] * a.get_vocab_size()
    for token, i in vocabulary.items():
        spelling_a[i] = token
    # The same merges and the same split of words, faster; its split needs a deep stack for long texts.
    short = tiktoken.Encoding("short", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})

    def encode_a(part: str) -> list[int]:
        return short.encode_ordinary(part) if len(part) <= LONGEST_KEPT else a.encode(part, add_special_tokens=False).ids

    b = sentencepiece.SentencePieceProcessor(model_file=path_b)
    spelling_b = [
        bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        for i in range(b.get_piece_size())
    ]

    def spelt(ids: list[int], spelling: list[bytes], text: str) -> bytes:
        return packed_ids(ids) if b"".join(map(spelling.__getitem__, ids)) == text.encode() else b""

    parts = WordIds(lambda part: spelt(encode_a(part), spelling_a, part), 600_000)
    return Tokenizers(
        WordIds(lambda word: parts.of(_letters_and_marks(" " + word)), 300_000),
        WordIds(lambda word: spelt(b.encode(word), spelling_b, " " + word), 600_000),
        np.array(list(map(len, spelling_a))), np.array(list(map(len, spelling_b))), _CUT,
    )


def bytes_and_pieces(path_a: str, path_b: str) -> Callable[[], Tokenizers]:
    """A byte-level BPE tokenizer (a ``tokenizers`` file) and a SentencePiece model that puts a space before texts."""
    return lambda: _bytes_and_pieces(path_a, path_b)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token groups under two public tokenizers, with how widespread its links are in the corpus."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    folder = new_output_folder(spark, "token_alignment")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    align(read_table(spark, root, "documents"), bytes_and_pieces(*files)).select(
        F.monotonically_increasing_id().alias("row"), *columns, digest, "pairs", "times"
    ).write.parquet(f"{folder}/documents")
    aligned = spark.read.parquet(f"{folder}/documents")
    figures = link_figures(aligned, len(_bytes_and_pieces(*files).length_b), folder)
    return aligned.select("row", *columns, "groups_sha256").join(figures, "row").select(
        *columns, "n_best", "count_sum", "groups_sha256"
    )
