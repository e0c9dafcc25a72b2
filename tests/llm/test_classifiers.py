"""Toxicity and quality on small made-up corpora: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carrierkpi.llm import quality, toxicity
from carrierkpi.llm.tables import fold

DOCS = "doc_id bigint, text string, score string"


def _rows(n: int, marked) -> list[tuple]:
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    return [(i, marked(i, rng.choices(words, k=rng.randrange(20, 80))), None) for i in range(n)]


def _right(scored, label) -> float:
    aside = scored.where(fold(F.col("doc_id"), 5) == 0)
    return aside.select(F.avg(((F.col("p") >= 0.5) == label).cast("double"))).first()[0]


def test_toxic_texts_are_told_from_unlabelled_ones(spark):
    docs = spark.createDataFrame(_rows(900, lambda i, w: " ".join(w + ["GROBIAN!"] * (i % 9 == 0))), DOCS)
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 9 = 0 AS int) AS toxic")
    model = toxicity.learn(docs, labels)
    assert _right(docs.withColumn("p", model.score(F.col("text"))), F.col("doc_id") % 9 == 0) > 0.97
    odd = spark.createDataFrame([(1, None, "x"), (None, "", "x"), (1, None, "x")], DOCS)
    assert toxicity.without_toxic(odd, labels.limit(0)).count() == 3


def test_quality_follows_the_statistics(spark):
    docs = spark.createDataFrame(_rows(600, lambda i, w: "### ".join(w) if i % 4 == 0 else " ".join(w)), DOCS)
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 4 > 0 AS int) AS quality")
    trees = quality.learn(docs, labels)
    assert _right(docs.withColumn("p", trees.score(F.col("text"))), F.col("doc_id") % 4 > 0) > 0.97
    odd = spark.createDataFrame([(1, None, "x"), (None, "", "x")], DOCS)
    assert odd.select(trees.score(F.col("text")).alias("p")).where("p BETWEEN 0 AND 1").count() == 2
    assert quality.learn(docs.limit(0), labels).base == 0


def test_clean_texts_stay_where_the_prior_is_too_high(spark):
    """Moderators marked more of the labelled texts than the corpus holds; calm texts must score low all the same."""
    docs = spark.createDataFrame(_rows(900, lambda i, w: " ".join(w + ["GROBIAN!"] * (i % 9 == 0))), DOCS)
    labels = docs.where("doc_id % 9 < 5").selectExpr("doc_id", "CAST(doc_id % 9 = 0 AS int) AS toxic")
    assert toxicity.without_toxic(docs, labels).where("doc_id % 9 > 0").count() == 800


def test_fit_reaches_the_least_risk():
    """With one bucket, the risk can be minimised by trying all weights and biases on a grid."""
    rng = np.random.default_rng(3)
    toxic = [np.array([7] if x else [], dtype=np.int64) for x in rng.random(200) < 0.8]
    others = [np.array([7] if x else [], dtype=np.int64) for x in rng.random(900) < 0.2]
    prior = 0.2

    def risk(weight, bias):
        def chance(rows):
            return 1 / (1 + np.exp(-(np.array([len(r) for r in rows]) * weight + bias)))

        clean = chance(others).mean() - prior * chance(toxic).mean()
        return -prior * np.log(chance(toxic)).mean() + max(0.0, clean) + 0.5e-4 * weight**2

    model = toxicity.fit(toxic, others, np.array([7]), prior, steps=2000)
    least = min(risk(w, b) for w in np.arange(0, 12, 0.25) for b in np.arange(-10, 4, 0.25))
    assert risk(float(model.weights[7]), model.bias) == pytest.approx(least, abs=0.01)


def test_telling_buckets():
    toxic = [np.array([1, 2, 5])] * 30 + [np.array([2])] * 10
    counts = np.zeros(toxicity.BUCKETS, dtype=np.int64)
    counts[[1, 2, 3]] = 5, 90, 50
    assert toxicity.telling_buckets(toxic, counts, 100).tolist() == [1, 5]
