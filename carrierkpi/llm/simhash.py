"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority vote of the hashes of the text's
word shingles. Two documents are linked when their fingerprints differ in at
most ``MAX_BITS`` bits.

Searching without comparing all pairs: cut the fingerprint into two halves. Of
four differing bits at most two lie in one of the halves, and two halves that
differ in at most two bits have a value between them that differs from each in
at most one. So every distinct fingerprint is filed, for each half, under all
33 values of the Hamming ball of radius 1 around it; linked fingerprints meet
in at least one of these table entries. Meeting fingerprints are then compared
in full.

An entry that holds n fingerprints gives at most n - 1 links: a search through
the entry finds a spanning forest of its links and stops as soon as every
member is reached, so groups of near copies cost little more than their size.
Entries with more than ``ENTRY_ROWS`` fingerprints are not held in one task.
Their members are filed again under every value within two bits of the whole
fingerprint: any two that meet there are within four bits of each other, and
any two within four bits do meet, so linking each to the smallest is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import component_labels
from ..session import checkpoint_root
from .tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
ENTRY_ROWS = 20_000

#: Shingles whose bits are added up at once; bounds the memory of one long text.
_STEP = 1 << 15


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer (0 without words).

    ASCII letters are lower-cased. Repeated shingles count each time; a text
    shorter than a shingle is one shingle. A bit is 1 if it is set in more than
    half of the shingles' hashes.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(words, len(tokens))
    spans = zip(starts[: len(tokens) - k + 1].tolist(), ends[k - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _STEP):
        part = hashes[at : at + _STEP].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint_of(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Column form of :func:`fingerprint`, computed in Arrow batches."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), words) for t in texts], pa.int64())

    return compute(text)


def _forest(fps: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what the fingerprints' own links connect, as index pairs."""
    left = np.arange(len(fps))
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = np.bitwise_count(fps[left] ^ fps[at]) <= max_bits
            for other in left[near]:
                yield at, other
            frontier.extend(left[near])
            left = left[~near]


def _entry_links(max_bits: int, entry_rows: int):
    """Links within table entries, from rows sorted by entry; ``b`` is NULL for members of large ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps = np.empty(0, np.int64), np.empty(0, np.uint64)
        over: int | None = None  # the entry that turned out to be large

        def links(keys: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
            a: list[int] = []
            b: list[int | None] = []
            cuts = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(keys)]))
            sizes = ends - starts
            # However few rows a large entry has left, they belong to it.
            large = sizes > entry_rows
            if over is not None:
                large |= keys[starts] == over
            two = starts[(sizes == 2) & ~large]
            two = two[np.bitwise_count(fps[two] ^ fps[two + 1]) <= max_bits]
            signed = fps.view(np.int64)
            a += signed[two].tolist()
            b += signed[two + 1].tolist()
            for s, e in zip(starts[large], ends[large]):
                a += signed[s:e].tolist()
                b += [None] * (e - s)
            for s, e in zip(starts[(sizes > 2) & ~large], ends[(sizes > 2) & ~large]):
                for i, j in _forest(fps[s:e], max_bits):
                    a.append(int(signed[s + i]))
                    b.append(int(signed[s + j]))
            return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy(zero_copy_only=False)))
            fps = np.concatenate((fps, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)))
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))  # the entry that may go on in the next batch
            if last:
                yield links(keys[:last], fps[:last])
                keys, fps = keys[last:], fps[last:]
            if len(keys) > entry_rows or keys[0] == over:
                over = int(keys[0])
                rows = pa.array(fps.view(np.int64))
                yield pa.record_batch([rows, pa.nulls(len(rows), pa.int64())], names=["a", "b"])
                keys, fps = keys[:0], fps[:0]
        if len(keys):
            yield links(keys, fps)

    return run


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS, entry_rows: int = ENTRY_ROWS) -> DataFrame:
    """Links ``(a, b)`` among the distinct values of ``fingerprint``.

    They connect exactly the fingerprints that links of up to ``max_bits`` (4
    at most) differing bits connect; links that add nothing are left out.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("balls of radius 1 around two halves find up to 4 differing bits")
    ball = F.array(*[F.lit(x).cast("long") for x in [0, *(1 << i for i in range(32))]])
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    # Entries of the upper half get a 33rd bit, so the halves never meet.
    entries = F.concat(
        F.transform(ball, lambda m: low.bitwiseXOR(m)),
        F.transform(ball, lambda m: high.bitwiseXOR(m).bitwiseOR(F.lit(1 << 32))),
    )
    filed = fps.select("fingerprint").distinct().select(F.explode(entries).alias("entry"), "fingerprint")
    met = filed.repartition("entry").sortWithinPartitions("entry")
    links = met.mapInArrow(_entry_links(max_bits, entry_rows), "a long, b long").distinct().checkpoint()
    near = [sum(1 << i for i in flips) for n in range(3) for flips in combinations(range(64), n)]
    near = [m - (1 << 64) if m >> 63 else m for m in near]
    crowded = links.where("b IS NULL")
    if max_bits < 4 or crowded.isEmpty():
        if not crowded.isEmpty():
            raise ValueError(f"entries above {entry_rows} fingerprints need max_bits = 4")
        return links
    masks = F.from_json(F.lit(str(near)), "array<bigint>")
    between = crowded.select(F.explode(F.transform(masks, lambda m: F.col("a").bitwiseXOR(m))).alias("value"), "a")
    centre = between.groupBy("value").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last")
    stars = between.join(centre, "value").where("a <> b").select("a", "b").distinct()
    return links.where("b IS NOT NULL").union(stars)


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document.

    One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``fingerprint`` (16 lower-case hex digits) and ``component_id``, the
    smallest id of the documents reachable over links. Texts without words
    (NULL too) have fingerprint 0 and form a group like any other. Rows with a
    NULL id take part; their group's id is NULL only if it holds no other id.
    Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint_of(F.col("text"), words).alias("fingerprint")).checkpoint()
    components = grouped_fingerprints(marked, max_bits)
    return marked.join(components, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def grouped_fingerprints(marked: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, component_id`` for each distinct fingerprint of ``marked (doc_id, fingerprint)``."""
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = component_labels(fingerprint_links(firsts, max_bits)).withColumnRenamed("node", "fingerprint")
    known = firsts.join(labels, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return known.join(smallest, "component").select("fingerprint", "component_id", "component")


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near duplicates.

    The document with the smallest id stays (NULL ids last); among rows with
    the same id, the one whose text hashes lowest. All columns are kept as they
    are. Texts without words are near duplicates of each other.
    """
    checkpoint_root(docs.sparkSession)
    # With the text's hash, the id (0 for NULL, told apart by the hash) identifies a row up to exact repeats.
    keyed = docs.withColumns({
        "_row_id": F.coalesce("doc_id", F.lit(0)),
        "_row_hash": F.xxhash64(F.col("doc_id").isNull(), F.coalesce("text", F.lit(""))),
    })
    rows = keyed.select("doc_id", "_row_id", "_row_hash", fingerprint_of(F.col("text"), words).alias("fingerprint"))
    rows = rows.checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "_row_id", "_row_hash")
    best = rows.groupBy("fingerprint").agg(F.min(order).alias("best"))
    components = grouped_fingerprints(rows, max_bits).select("fingerprint", "component")
    kept = best.join(components, "fingerprint").groupBy("component").agg(F.min("best").alias("best"))
    kept = kept.select("best._row_id", "best._row_hash")
    keys = ["_row_id", "_row_hash"]
    return keyed.join(kept, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every row of ``documents``."""
    return near_duplicates(read_table(spark, root, "documents"))
