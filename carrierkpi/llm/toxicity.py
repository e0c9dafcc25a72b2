"""Toxic text by non-negative positive-unlabelled learning.

Moderators confirm toxic documents; nobody confirms that the others are clean.
So the classifier learns from two samples: confirmed toxic texts, and texts of
unknown kind, of which the share ``prior`` is toxic too. The risk of calling
clean text toxic is that over the unlabelled sample less ``prior`` times that
over the toxic one. A true risk is never negative: where this difference falls
below zero the model has begun to memorise its sample, and counts it as zero.
The loss of calling a text toxic lies between 0 and 1. An unbounded one would let a
few surely toxic texts outweigh all clean ones wherever ``prior`` is a little high.

The model is linear in which words and word beginnings a text contains (an
insult may carry any ending), hashed to a fixed number of buckets. Buckets that are not clearly more frequent
in toxic texts get no weight, so a long text gathers no score from its many
ordinary words, and of the unlabelled texts only the other buckets are fetched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .tables import fold, read_table
from .words import PUNCTUATION, SPACE, words_of

BITS = 18
BUCKETS = 1 << BITS
FOLDS = 5

#: Lengths in bytes of the word beginnings that count as features beside the words.
STEMS = (6, 4)

#: Most documents that the model is fitted on; scoring covers all.
MOST_TOXIC = 5_000
MOST_UNLABELLED = 20_000


def word_buckets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, next row, row, bucket)`` of the words and word beginnings of groups of texts.

    Case and punctuation do not count. A pair may come more than once.
    """
    for first, after, words in words_of(texts, SPACE + PUNCTUATION):
        codes = [words.hashes(), *(words.hashes(n) for n in STEMS)]
        buckets = np.concatenate([(c >> np.uint64(64 - BITS)).astype(np.int32) for c in codes])
        yield first, after, np.tile(words.row, len(codes)), buckets


def _distinct_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, after, row, bucket in word_buckets(batch.column("text")):
            pairs = np.unique((row - first) << BITS | bucket)
            sizes = np.bincount(pairs >> BITS, minlength=after - first)
            offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
            found = pa.ListArray.from_arrays(offsets, pa.array((pairs & (BUCKETS - 1)).astype(np.int32)))
            sample = batch.column("sample").slice(first, after - first)
            yield pa.record_batch([sample, found], names=["sample", "buckets"])


@dataclass
class ToxicityModel:
    """Weights of word buckets; a text's score is the logistic of their sum and ``bias``."""

    weights: np.ndarray
    bias: float

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """0 to 1, higher where toxic is likelier; empty and NULL texts get the score of no words."""
        total = np.full(len(texts), self.bias)
        for _, _, row, bucket in word_buckets(texts):
            counts = self.weights[bucket] != 0
            pairs = np.unique(row[counts] << BITS | bucket[counts])
            np.add.at(total, pairs >> BITS, self.weights[pairs & (BUCKETS - 1)])
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))

    def score(self, text: Column) -> Column:
        """Column form of :meth:`score_texts`, computed in Arrow batches."""

        @F.arrow_udf("double")
        def compute(texts: pa.Array) -> pa.Array:
            return pa.array(self.score_texts(texts))

        return compute(text)


def _without_near_copies(rows: list[np.ndarray], sketch: int = 16) -> list[np.ndarray]:
    """Rows that share under half of their min-hashes with each row kept before."""
    rng = np.random.default_rng(1)
    factors = rng.integers(1, 1 << 31, sketch, dtype=np.uint64) * 2 + 1
    kept, prints = [], np.zeros((len(rows), sketch), dtype=np.uint64)
    for row in rows:
        if not len(row):
            continue
        mins = ((row.astype(np.uint64) + 1)[:, None] * factors % np.uint64(4_294_967_291)).min(axis=0)
        if not ((prints[: len(kept)] == mins).sum(axis=1) * 2 >= sketch).any():
            prints[len(kept)] = mins
            kept.append(row)
    return kept


def telling_buckets(toxic: list[np.ndarray], unlabelled: np.ndarray, n_u: int) -> np.ndarray:
    """Buckets clearly more frequent in ``toxic`` texts than in ``n_u`` others, which hold them ``unlabelled`` times."""
    n_p, p, u = len(toxic), np.bincount(np.concatenate(toxic), minlength=BUCKETS), unlabelled
    share = (p + u + 1) / (n_p + n_u + 2)
    lift = (p / n_p - u / n_u) / np.sqrt(share * (1 - share) * (1 / n_p + 1 / n_u))
    return np.flatnonzero((lift >= 4) & (p >= 3) & (p * n_u >= 3 * u * n_p))


def fit(
    toxic: list[np.ndarray], unlabelled: list[np.ndarray], chosen: np.ndarray, prior: float, steps: int = 400
) -> ToxicityModel:
    """Minimise the non-negative risk over the ``chosen`` buckets of toxic and unlabelled texts, some of each."""
    weights = np.zeros(BUCKETS, dtype=np.float32)
    n_p, n_u = len(toxic), len(unlabelled)
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))

    def matrix(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(row, feature) of every chosen bucket that a row contains."""
        at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        features = place[np.concatenate(rows)]
        return at[features >= 0], features[features >= 0]

    sides = [(*matrix(toxic), n_p), (*matrix(unlabelled), n_u)]
    theta = np.zeros(len(chosen) + 1)
    moment, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        risks, slopes = [], []
        for rows, features, n in sides:
            z = np.bincount(rows, theta[features], minlength=n) + theta[-1]
            chance = 1 / (1 + np.exp(-z))
            # Loss and its slope for the toxic label, and for the clean one.
            for loss, slope in ((np.logaddexp(0, -z), chance - 1), (chance, chance * (1 - chance))):
                risks.append(loss.mean())
                slopes.append(np.append(np.bincount(features, slope[rows], minlength=len(chosen)), slope.sum()) / n)
        clean = risks[3] - prior * risks[1]
        clean_slope = slopes[3] - prior * slopes[1]
        slope = prior * slopes[0] + (clean_slope if clean > 0 else 0)
        slope[:-1] += 1e-4 * theta[:-1]
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope**2
        theta -= 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        theta[:-1] = np.maximum(theta[:-1], 0)  # all chosen buckets speak for toxic text
    weights[chosen] = theta[:-1]
    return ToxicityModel(weights, float(theta[-1]))


def learn(
    docs: DataFrame, labels: DataFrame, most_toxic: int = MOST_TOXIC, most_unlabelled: int = MOST_UNLABELLED
) -> ToxicityModel:
    """Fit a model from ``labels (doc_id, toxic)`` and the texts of ``docs (doc_id, text)``.

    Rows whose id falls into fold 0 of ``FOLDS`` are held out: neither their
    labels nor their texts are used. Up to ``most_toxic`` confirmed texts and
    ``most_unlabelled`` others are drawn by a hash of the id, so the model can
    be fitted on one machine. The prior is the share of toxic rows among the
    labels of the other folds.
    """
    taught = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), FOLDS) != 0))
    n, n_toxic = taught.agg(F.count(F.lit(1)), F.coalesce(F.sum((F.col("toxic") == 1).cast("int")), F.lit(0))).first()
    n_docs = docs.count()

    def drawn(key: str, most: int, of: int) -> Column:
        scale = 1 << 30
        return F.pmod(F.xxhash64(F.lit(key), "doc_id"), F.lit(scale)) < int(min(1.0, most / max(1, of)) * scale)

    confirmed = taught.where((F.col("toxic") == 1) & drawn("toxic", most_toxic, n_toxic)).select("doc_id").distinct()
    # At most about most_toxic ids, so every task can hold them.
    known = F.broadcast(confirmed.withColumn("toxic", F.lit(True)))
    sample = (
        docs.select("doc_id", "text").where(fold(F.col("doc_id"), FOLDS) != 0).join(known, "doc_id", "left")
        # 1: confirmed toxic, 2: drawn from all texts, 3: both. The second sample must keep the share of toxic texts.
        .select((F.coalesce("toxic", F.lit(False)).cast("int")
                 + 2 * drawn("any", most_unlabelled, n_docs).cast("int")).alias("sample"), "text")
        .where("sample > 0")
    )
    checkpoint_root(docs.sparkSession)
    found = sample.mapInArrow(_distinct_buckets, "sample int, buckets array<int>").checkpoint()

    def fetched(rows: DataFrame) -> list[np.ndarray]:
        return [x.values.to_numpy() for x in rows.select("buckets").toArrow().column(0)]

    toxic = _without_near_copies(fetched(found.where("sample IN (1, 3)")))
    others = found.where("sample >= 2")
    n_others = others.count()
    if not toxic or not n_others:  # every score is 0
        return ToxicityModel(np.zeros(BUCKETS, dtype=np.float32), -50.0)
    counts = others.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().toArrow()
    frequency = np.zeros(BUCKETS, dtype=np.int64)
    frequency[counts.column("bucket").to_numpy()] = counts.column("count").to_numpy()
    chosen = telling_buckets(toxic, frequency, n_others)
    wanted = F.split(F.lit(",".join(map(str, chosen))), ",").cast("array<int>") if len(chosen) else F.array().cast("array<int>")
    unlabelled = fetched(others.select(F.array_intersect("buckets", wanted).alias("buckets")))
    return fit(toxic, unlabelled, chosen, min(0.5, n_toxic / max(1, n)))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    return docs.where(learn(docs, labels).score(F.col("text")) < threshold)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``."""
    docs = read_table(spark, root, "documents")
    model = learn(docs, read_table(spark, root, "labels"))
    scored = docs.select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
