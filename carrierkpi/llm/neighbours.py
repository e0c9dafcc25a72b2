"""Approximate nearest neighbours over learned partitions.

A sample of the vectors is joined into a graph of nearest neighbours, and the
graph is cut into partitions of equal size so that few neighbours are parted.
A small classifier learns to tell from a vector alone in which partitions its
neighbours lie. It files every vector under its likeliest partition and sends
a query to the several likeliest ones, where all vectors are compared exactly.
How many partitions a query needs is measured on the sample.

Partitions grow in number with the square root of the vectors, so a query's
share of the work shrinks as the table grows. Large partitions are searched in
blocks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .tables import read_table

NEIGHBOURS = 10
RECALL = 0.94

#: Sampled vectors for each partition; the sample grows with the partitions.
SAMPLED = 128
#: Vectors of a partition that are searched at once.
BLOCK_ROWS = 20_000


def _nearest(rows: np.ndarray, others: np.ndarray, k: int, own: bool = False) -> np.ndarray:
    """Indices of the ``k`` nearest ``others`` of each row (``own``: both are the same, leave out the row)."""
    out = np.empty((len(rows), k), dtype=np.int64)
    norms = (others**2).sum(axis=1)
    for at in range(0, len(rows), 512):
        gap = norms - 2 * rows[at : at + 512] @ others.T
        if own:
            gap[np.arange(len(gap)), at + np.arange(len(gap))] = np.inf
        out[at : at + 512] = np.argpartition(gap, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(rows: np.ndarray, near: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cut the neighbour graph into ``parts`` of equal size (up to a twentieth more).

    Starts from halving the rows again and again along their widest direction,
    then moves rows to where most of their neighbours are while there is room.
    """
    part = np.zeros(len(rows), dtype=np.int64)
    pieces = [(np.arange(len(rows)), 0, parts)]
    while pieces:
        own, first, n = pieces.pop()
        if n == 1 or len(own) < 2:
            part[own] = first
            continue
        centred = rows[own] - rows[own].mean(axis=0)
        axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = own[np.argsort(centred @ axis, kind="stable")]
        left = n // 2
        cut = len(order) * left // n
        pieces += [(order[:cut], first, left), (order[cut:], first + left, n - left)]
    room = int(np.ceil(len(rows) / parts * 1.05))
    sizes = np.bincount(part, minlength=parts)
    linked = np.repeat(np.arange(len(rows)), near.shape[1])
    for _ in range(rounds):
        votes = np.zeros((len(rows), parts), dtype=np.int32)
        np.add.at(votes, (linked, part[near.ravel()]), 1)
        np.add.at(votes, (near.ravel(), part[linked]), 1)
        gain = votes.max(axis=1) - votes[np.arange(len(rows)), part]
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            to = int(votes[i].argmax())
            if sizes[to] < room:
                sizes[part[i]] -= 1
                sizes[to] += 1
                part[i] = to
                moved += 1
        if not moved:
            break
    return part


@dataclass
class Router:
    """A classifier with one hidden layer, and the number of partitions that a query visits."""

    mean: np.ndarray
    scale: float
    first: np.ndarray
    second: np.ndarray
    visits: int

    @property
    def parts(self) -> int:
        return self.second.shape[1]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """A score for each partition; likelier ones are higher."""
        x = np.concatenate([(rows - self.mean) / self.scale, np.ones((len(rows), 1))], axis=1)
        hidden = np.concatenate([np.maximum(x @ self.first, 0), np.ones((len(rows), 1))], axis=1)
        return hidden @ self.second

    @classmethod
    def learn(cls, rows: np.ndarray, parts: int, k: int = NEIGHBOURS, recall: float = RECALL, hidden: int = 128) -> Router:
        """Partition the sample's graph, learn it, and measure how many visits reach ``recall``."""
        rng = np.random.default_rng(3)
        mean = rows.mean(axis=0) if len(rows) else np.zeros(rows.shape[1])
        scale = float(rows.std()) or 1.0 if len(rows) else 1.0
        if parts < 2 or len(rows) <= 2 * k:
            return cls(mean, scale, np.zeros((rows.shape[1] + 1, 1)), np.zeros((2, 1)), 1)
        near = _nearest(rows, rows, k, own=True)
        part = balanced_parts(rows, near, parts)
        aim = np.zeros((len(rows), parts))
        np.add.at(aim, (np.repeat(np.arange(len(rows)), k), part[near.ravel()]), 0.5 / k)
        aim[np.arange(len(rows)), part] += 0.5
        router = cls(
            mean, scale, rng.normal(0, rows.shape[1] ** -0.5, (rows.shape[1] + 1, hidden)),
            rng.normal(0, 0.01, (hidden + 1, parts)), 1,
        )
        x = np.concatenate([(rows - mean) / scale, np.ones((len(rows), 1))], axis=1)
        weights = [router.first, router.second]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for _ in range(max(20, 100_000 // len(rows))):
            for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 256)):
                step += 1
                inside = x[batch] @ router.first
                kept = np.concatenate([np.maximum(inside, 0), np.ones((len(batch), 1))], axis=1)
                out = kept @ router.second
                out = np.exp(out - out.max(axis=1, keepdims=True))
                slope = (out / out.sum(axis=1, keepdims=True) - aim[batch]) / len(batch)
                slopes = [x[batch].T @ ((slope @ router.second[:-1].T) * (inside > 0)), kept.T @ slope]
                for w, s, (m, v) in zip(weights, slopes, moments):
                    m += 0.1 * (s - m)
                    v += 0.01 * (s * s - v)
                    w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        order = np.argsort(-router.scores(rows), axis=1)
        filed = order[:, 0]
        rank = np.argsort(order, axis=1)  # place of each partition in each row's order
        needed = np.sort(rank[np.arange(len(rows))[:, None], filed[near]].ravel())
        router.visits = int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1
        return router


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector``: one vector for each id, without those that cannot be compared.

    Left out are NULL ids and vectors, zero vectors, and vectors with NULL or
    non-finite components. Of different vectors under one id the smallest (in
    array order) counts.
    """
    vector = F.col("embedding").cast("array<double>")
    plain = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col("vec_id").isNotNull() & plain & F.exists(vector, lambda x: x != 0))
    return good.groupBy("vec_id").agg(F.min("embedding").alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding`` (arrays of one length; rows of
    any other length than the most frequent are not comparable and left out).
    ``is_query`` picks the queries, which are candidates for each other, not for
    themselves. ``score`` is the Euclidean distance; ties go to the smaller id.
    With fewer than ``k`` other vectors, all are returned.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    usable = usable_vectors(vectors).withColumn("width", F.size("vector"))
    usable = usable.checkpoint()
    widths = usable.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, n = widths
    usable = usable.where(F.col("width") == width).select("vec_id", "vector")
    parts = max(1, int(n**0.5 / 4))
    scale = 1 << 30
    share = min(1.0, SAMPLED * parts / n)
    draw = F.pmod(F.xxhash64(F.lit("router"), "vec_id"), F.lit(scale)) < int(share * scale)
    sample = _matrix(usable.where(draw).select("vec_id", "vector").toArrow().sort_by("vec_id").column("vector"))
    router = Router.learn(np.unique(sample, axis=0) if len(sample) else np.zeros((0, width)), parts, k, recall)

    @F.arrow_udf("int")
    def own_part(rows: pa.Array) -> pa.Array:
        return pa.array(router.scores(_matrix(rows)).argmax(axis=1).astype(np.int32) if len(rows) else [], pa.int32())

    filed = usable.withColumn("part", own_part(F.col("vector"))).checkpoint()
    # One row per partition.
    sizes = np.zeros(router.parts, dtype=np.int64)
    for r in filed.groupBy("part").count().collect():
        sizes[r["part"]] = r["count"]
    blocks = np.maximum(1, -(-sizes // BLOCK_ROWS))

    @F.arrow_udf("array<struct<part: int, block: int>>")
    def visited(rows: pa.Array) -> pa.Array:
        out = []
        for order in np.argsort(-router.scores(_matrix(rows)), axis=1, kind="stable") if len(rows) else []:
            # Go on until enough vectors are there to fill the answer.
            enough = int(np.searchsorted(np.cumsum(sizes[order]), min(k + 1, n))) + 1
            out.append([{"part": int(p), "block": b} for p in order[: max(router.visits, enough)] for b in range(blocks[p])])
        return pa.array(out, pa.list_(pa.struct([("part", pa.int32()), ("block", pa.int32())])))

    per_part = F.array(*[F.lit(int(b)) for b in blocks])
    stored = filed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.element_at(per_part, F.col("part") + 1)).cast("int"))
    asked = filed.where(is_query).select("vec_id", "vector", F.explode(visited(F.col("vector"))).alias("at"))
    asked = asked.select(F.col("vec_id").alias("query_id"), "vector", "at.part", "at.block")

    def search(stored: pa.Table, asked: pa.Table) -> pa.Table:
        ids, queries = stored.column("vec_id").to_numpy(), asked.column("query_id").to_numpy()
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(ids) and len(queries):
            order = np.argsort(ids)
            ids, rows = ids[order], _matrix(stored.column("vector"))[order]
            for query, at in zip(queries, _matrix(asked.column("vector"))):
                gap = np.sqrt(((rows - at) ** 2).sum(axis=1))
                gap[ids == query] = np.inf
                best = np.argsort(gap, kind="stable")[:k]  # ids are sorted: ties go to the smaller
                best = best[np.isfinite(gap[best])]
                found.append((np.full(len(best), query), ids[best], gap[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        kinds = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["query_id", "vec_id", "score"])

    keys = ["part", "block"]
    near = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth row of ``embeddings``, searched among all."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
