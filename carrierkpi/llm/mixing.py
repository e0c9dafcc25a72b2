"""Mixing sources to target weights with a low-discrepancy schedule.

Every source's documents are put in a fixed random order and cut into blocks
of ``BLOCK_WORDS`` words. The schedule is a row of slots. Slot ``i`` gets the
point ``i`` times the golden ratio, modulo 1; laid over the sources' shares
side by side, these points visit each source in even steps, so every stretch
of the schedule holds the sources in nearly their target shares. The n-th slot
of a source takes its n-th block, starting over after the last one. What the
points leave a source short of, at most a few slots, follows at the end, and
a source's last slot takes only as many words as the target still needs.

Running sums are taken in two steps, within pieces of bounded size and over
the pieces' totals, so a source that holds most of the rows never has to be
sorted by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .tables import WORD, read_table

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL = 1.5
MOST_REPEATS = 2.0
BLOCK_WORDS = 2048

#: Rows whose running sum is taken by one task.
PIECE_ROWS = 5_000

_GOLDEN = (5**0.5 - 1) / 2


def target_words(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Split ``total`` by weight, giving no source more than ``most`` times its size.

    What is cut off is shared out again among the others by weight, until no
    source is above its limit; if all reach it, the rest of the total lapses.
    """
    limits = most * sizes.astype(float)
    targets = np.zeros(len(sizes))
    open_ = np.ones(len(sizes), dtype=bool)
    while open_.any():
        level = max(0.0, total - targets[~open_].sum()) / weights[open_].sum()
        over = open_ & (level * weights > limits)
        if not over.any():
            targets[open_] = level * weights[open_]
            break
        targets[over] = limits[over]
        open_ &= ~over
    return targets


def _running(rows: DataFrame, group: str, piece: str, order: Sequence[str], value: Column) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over earlier rows of the group.

    Pieces are in order, and rows within them by ``order``.
    """
    totals = rows.groupBy(group, piece).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(group, piece, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy(group, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return rows.join(totals, [group, piece]).withColumn("before", F.col("_earlier") + F.col("_inside")).drop(
        "_earlier", "_inside"
    )


def _schedule(spark: SparkSession, slots: np.ndarray) -> DataFrame:
    """``slot, source_no, turn``: which source each slot draws on, and how often it has had a turn before."""
    total = int(slots.sum())
    bounds = np.cumsum(slots) / max(1, total)

    @F.arrow_udf("int")
    def source_at(points: pa.Array) -> pa.Array:
        found = np.searchsorted(bounds, points.to_numpy(zero_copy_only=False), side="right")
        return pa.array(np.minimum(found, len(bounds) - 1).astype(np.int32))

    drawn = spark.range(total).select(
        F.col("id").alias("slot"), source_at(F.pmod((F.col("id") + 0.5) * _GOLDEN, F.lit(1.0))).alias("source_no"),
        F.floor(F.col("id") / PIECE_ROWS).alias("piece"),
    )
    turns = _running(drawn, "source_no", "piece", ["slot"], F.lit(1)).select(
        "slot", "source_no", F.col("before").alias("turn")
    )
    quota = spark.createDataFrame([(i, int(n)) for i, n in enumerate(slots)], "source_no int, slots long")
    had = turns.groupBy("source_no").agg(F.count(F.lit(1)).alias("had"))
    short = quota.join(had, "source_no", "left").where("slots > coalesce(had, 0)")
    late = short.select("source_no", F.explode(F.sequence(F.coalesce("had", F.lit(0)), F.col("slots") - 1)).alias("turn"))
    late = late.select((F.lit(total) + F.col("turn")).alias("slot"), "source_no", "turn")
    return turns.join(quota, "source_no").where("turn < slots").select("slot", "source_no", "turn").union(late)


def mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL, most: float = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """The schedule of a mix, and the documents with what it takes of them.

    Sources in code point order, NULL last, weigh ``weights``, repeating. The
    mix has ``total`` times the words of all documents; no source and no
    document is taken more than ``most`` times over.

    The schedule has a row for each part of a document that a slot takes:
    ``slot, source, doc_id, first_word, words`` (the slot numbers give the
    order of training). The documents, one row per row of ``docs`` (``doc_id``,
    ``source``, ``text``), have ``doc_id, source, size, source_size, target,
    taken``. Texts without words, NULL too, have size 0 and are never taken.
    Other columns are ignored. The same documents always give the same mix.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size")).checkpoint()
    # One row per source: a short list, whatever the number of documents.
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = np.array([r["size"] for r in found], dtype=np.int64)
    factors = np.array([weights[i % len(weights)] for i in range(len(found))])
    targets = target_words(sizes, factors, total * float(sizes.sum()), most)
    wanted = np.floor(targets + 1e-6).astype(np.int64)
    blocks = -(-sizes // block_words)
    passes, rest = np.divmod(wanted, np.maximum(sizes, 1))
    slots = passes * blocks + -(-rest // block_words)
    sources = spark.createDataFrame(
        [(r["source"], i, int(sizes[i]), float(targets[i]), int(wanted[i]), int(blocks[i])) for i, r in enumerate(found)],
        "source string, source_no int, source_size long, target double, wanted long, blocks long",
    )

    pieces = max(1, sum(r["rows"] for r in found) // PIECE_ROWS)
    order = F.xxhash64(F.lit("order"), "doc_id", "size")
    placed = sized.withColumnRenamed("source", "_source").join(sources, F.col("_source").eqNullSafe(F.col("source")))
    placed = placed.drop("_source").withColumn("draw", order).withColumn("piece", F.pmod("draw", F.lit(pieces)))
    placed = _running(placed, "source_no", "piece", ["draw", "doc_id", "size"], F.col("size"))

    first, last = (F.floor(x / block_words) for x in (F.col("before"), F.col("before") + F.col("size") - 1))
    parts = placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
    begin = F.greatest("before", F.col("block") * block_words)
    end = F.least(F.col("before") + F.col("size"), (F.col("block") + 1) * block_words)
    parts = parts.withColumns({"begin": begin, "end": end})
    turns = _schedule(spark, slots).join(sources.select("source_no", "source_size", "wanted", "blocks"), "source_no")
    turns = turns.select(
        "slot", "source_no", (F.col("turn") % F.col("blocks")).alias("block"),
        # Words of the source, from its first, that this pass over its blocks may take.
        (F.col("wanted") - F.floor(F.col("turn") / F.col("blocks")) * F.col("source_size")).alias("until"),
    )
    used = parts.join(turns, ["source_no", "block"], "left").withColumn(
        "words", F.coalesce(F.greatest(F.lit(0), F.least("end", "until") - F.col("begin")), F.lit(0))
    )
    schedule = used.where("words > 0").select(
        "slot", "source", "doc_id", (F.col("begin") - F.col("before")).alias("first_word"), "words"
    )
    columns = ["doc_id", "source", "size", "source_size", "target"]
    taken = used.groupBy("source_no", "before", *columns).agg(F.sum("words").alias("taken")).select(*columns, "taken")
    empty = placed.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken"))
    return schedule, taken.union(empty)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with all their columns and ``copies``.

    ``copies`` is how often the mix takes a document's words, up to
    ``MOST_REPEATS``; rows that share an id share its mean.
    """
    _, plan = mix(docs)
    copies = plan.where("size > 0").groupBy(F.col("doc_id").alias("_doc_id")).agg(
        (F.sum("taken") / F.sum("size")).alias("_copies")
    )
    # Columns are taken from their own side, so those of docs may have any names.
    joined = docs.join(copies.where("_copies > 0"), docs["doc_id"].eqNullSafe(copies["_doc_id"]))
    return joined.select(*[docs[c] for c in docs.columns if c != "copies"], copies["_copies"].alias("copies"))


def mix_plan(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken, source`` for every row of ``documents``."""
    _, plan = mix(read_table(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")
