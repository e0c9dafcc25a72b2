"""Packs documents into training sequences of a fixed capacity with little padding.

A document's ids that fill whole sequences are cut off first; what remains of
each document is shorter than a sequence. Blocks of such remainders are divided
by multiway differencing (Karmarkar and Karp): every piece starts as a partial
division of its own, and the two divisions with the largest imbalance are merged
again and again, the fullest windows of one with the emptiest of the other. The
windows come out nearly equal. If the fullest exceeds the capacity, the number
of windows is raised and the block is divided anew.

Differencing needs small pieces to level the windows, so one remainder in
``CUT_EVERY`` is cut into pieces of ``SMALL`` ids; the others stay whole.

Blocks are packed where their documents are read, so nothing is shuffled, and
a task holds one block at a time. A partition's last block is smaller and so
is a little less full.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table
from .tokens import LONGEST_KEPT, WordIds, packed_ids, spellings, tokenizer_file

CAPACITY = 2048

#: Remainders that are divided at once; bounds a task's memory and the work of a merge.
BLOCK = 4096

CUT_EVERY, SMALL = 10, 64

#: Closes every document.
END = 1

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


def near_equal(sizes: np.ndarray, windows: int) -> tuple[int, np.ndarray]:
    """Divide ``sizes`` (all above 0) among ``windows``; returns the fullest one's sum and each size's window.

    Multiway differencing. A partial division lists its windows that are not
    empty by falling sum; each window is a node whose children are the windows
    merged into it, so a merge costs no more than the windows it touches.
    """
    n = len(sizes)
    heap = [(-int(s) if windows > 1 else 0, i, np.array([s]), np.array([i])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    merged: list[tuple[np.ndarray, np.ndarray]] = []
    nodes = turn = n
    while len(heap) > 1:
        (_, _, a, of_a), (_, _, b, of_b) = heapq.heappop(heap), heapq.heappop(heap)
        alone = min(len(a), windows - len(b)), min(len(b), windows - len(a))
        left, right = of_a[alone[0] :], of_b[alone[1] :][::-1]
        merged.append((left, right))
        both = np.arange(nodes, nodes + len(left))
        nodes += len(left)
        sums = np.concatenate((a[: alone[0]], a[alone[0] :] + b[alone[1] :][::-1], b[: alone[1]]))
        of = np.concatenate((of_a[: alone[0]], both, of_b[: alone[1]]))
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        least = sums[-1] if len(sums) == windows else 0
        heapq.heappush(heap, (int(least - sums[0]), turn, sums, of[order]))
        turn += 1
    _, _, sums, of = heap[0]
    window = np.empty(nodes, dtype=np.int64)
    window[of] = np.arange(len(of))
    for left, right in reversed(merged):
        nodes -= len(left)
        window[left] = window[right] = window[nodes : nodes + len(left)]
    return int(sums[0]), window[:n]


def windows_of(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Each size's window, in as few near-equal windows as keep within ``capacity``."""
    total = int(sizes.sum())
    windows = -(-total // capacity)
    while True:
        fullest, window = near_equal(sizes, windows)
        if fullest <= capacity:
            return window
        # The excess over the mean hardly changes with one window more: allow for it at once.
        room = max(capacity - (fullest - total / windows), capacity / 2)
        windows = max(windows + 1, int(np.ceil(total / room)))


def _rows(pieces: list[tuple], sequence: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
    doc_id, start, ids, doc_tokens = zip(*pieces)
    columns = [doc_id, start, [len(i) // 4 for i in ids], ids, doc_tokens, sequence, offset]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)


def _packed(block: list[tuple], capacity: int, first: int) -> tuple[int, pa.RecordBatch]:
    """Divide a block of remainders; returns the next free sequence id and the pieces' rows."""
    pieces = []
    for i, (doc_id, start, ids, doc_tokens) in enumerate(block):
        step = 4 * SMALL if i % CUT_EVERY == 0 else len(ids)
        pieces += [(doc_id, start + at // 4, ids[at : at + step], doc_tokens) for at in range(0, len(ids), step)]
    sizes = np.array([len(p[2]) // 4 for p in pieces])
    window = windows_of(sizes, capacity)
    order = np.argsort(window, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    opens = np.searchsorted(window[order], window[order])
    rows = _rows([pieces[i] for i in order], first + window[order], before - before[opens])
    return first + int(window.max()) + 1, rows


def pack(docs: DataFrame, ids_of: Callable[[], Callable[[str], bytes]], capacity: int = CAPACITY, block: int = BLOCK) -> DataFrame:
    """One row per piece of a document: which ids it holds and where it lies in which sequence.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. ``ids_of``
    is called in each task and returns the function that encodes one text (NULL
    counts as empty) as little-endian unsigned 32-bit ids. ``start`` and
    ``doc_tokens`` count the ids of the piece's document before the piece and in
    all; ``offset`` those before it in its sequence. Every id lies in one piece,
    also those of repeated rows; a text without ids gives no piece.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ids_of()
        # Sequence ids of a partition start far from all others', as in monotonically_increasing_id().
        sequence = TaskContext.get().partitionId() << 33
        whole, held = 4 * capacity, []
        for batch in batches:
            filled = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text or "")
                tokens, full = len(ids) // 4, len(ids) // whole
                filled += [(doc_id, i * capacity, ids[i * whole : (i + 1) * whole], tokens) for i in range(full)]
                if len(ids) > full * whole:
                    held.append((doc_id, full * capacity, ids[full * whole :], tokens))
                if len(held) == block:
                    sequence, rows = _packed(held, capacity, sequence)
                    held = []
                    yield rows
            if filled:
                yield _rows(filled, sequence + np.arange(len(filled)), np.zeros(len(filled), dtype=np.int64))
                sequence += len(filled)
        if held:
            yield _packed(held, capacity, sequence)[1]

    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, schema)


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, length, ids``: the packed sequences themselves, without padding."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


#: Letters that ASCII punctuation follows; an apostrophe may belong to the letters after it.
_LETTERS_THEN_MARKS = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]+)")


def _letters_and_marks(word: bytes) -> tuple[bytes, ...]:
    """The parts of a word that a tokenizer encodes apart that lower-cases letters and never joins them with marks."""
    text = word.decode()
    found = _LETTERS_THEN_MARKS.fullmatch(text)
    letters, *marks = found.groups() if found else (text,)
    return tuple(part.encode() for part in (letters.lower() if letters.isascii() and letters.isalpha() else letters, *marks))


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    vocabulary = {token: i for token, i in tokenizer.get_vocab().items() if token not in special}
    # The same merges, faster, for one normalised run of letters; a zero byte stands for its end.
    letters = tiktoken.Encoding("letters", pat_str=r"[\s\S]+", special_tokens={}, mergeable_ranks=spellings(vocabulary, "</w>", b"\0"))

    def encode(part: bytes) -> bytes:
        text = part.decode()
        if len(part) <= LONGEST_KEPT and text.isalpha() and text == text.lower() and is_normalized("NFC", text):
            return packed_ids(letters.encode_ordinary(text + "\0"))
        return packed_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    parts = WordIds(encode, 1_000_000)
    return WordIds(lambda word: parts.of(_letters_and_marks(word)), 600_000)


def word_tokenizer(path: str) -> Callable[[], Callable[[str], bytes]]:
    """Encodes texts by a tokenizer that drops white space, so that words are encoded apart; ``END`` closes each text."""

    def start() -> Callable[[str], bytes]:
        ids, end = _word_ids(path), packed_ids([END])
        # Unlike str.split(), bytes.split() cuts at ASCII white space only, all of which the tokenizer drops.
        return lambda text: ids.of(text.encode().split()) + end

    return start


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens; each piece's ids are returned as their CRC-32."""
    pieces = pack(read_table(spark, root, "documents"), word_tokenizer(tokenizer_file("word_bpe_49k.json")))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
