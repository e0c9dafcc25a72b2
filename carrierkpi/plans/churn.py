"""Churn-risk scoring of live subscribers with Spark ML.

At a cutoff T the population is every account with cover running at T (a row
with ``start < T`` and ``end >= T`` or open) and no cancel request before T.
The label, which the model never sees, is whether the account requests
cancellation in ``[T, T + horizon)``.

Features describe the account as it was known at T: only subscription rows
that had started and been written before T (``start < T``, ``created < T``),
with cancel requests from T on hidden, plus the account and user columns.
The model is trained on the same construction one horizon earlier
(T - horizon), whose labels lie entirely before T, and then scores the
population at T. Features are built with aggregates per account, the model
is a distributed gradient-boosted tree ensemble, and scores come out as a
column; nothing is collected.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import ntz_literal, ntz_seconds_between
from ..session import checkpoint_root
from ..sources.tables import Sources

DAY = 86400.0

# Carrier codes given their own indicator feature.
PARTNER_CODES = ["alpha", "beta", "gamma", "delta"]

FEATURES = [
    "rows", "plans", "last_plan", "last_period_days", "mean_period_days", "tenure_days",
    "days_since_last_start", "open_rows", "recent_rows", "current_rows", "linked", "number_length",
    "placeholder_mail", "no_mail", "access_days", "never_opened", "no_access",
] + [f"partner_{c}" for c in PARTNER_CODES]


def _ts(t: datetime):
    return ntz_literal(t)


def population(subs: DataFrame, cutoff: datetime) -> DataFrame:
    """Accounts with cover running at the cutoff and no cancel request before it."""
    t = _ts(cutoff)
    return subs.groupBy("mpaid").agg(
        F.max(((F.col("start") < t) & (F.col("end").isNull() | (F.col("end") >= t))).cast("int")).alias("live"),
        F.max(F.coalesce((F.col("unsubscribed") < t).cast("int"), F.lit(0))).alias("cancelled_before"),
    ).where((F.col("live") == 1) & (F.col("cancelled_before") == 0)).select("mpaid")


def labels(subs: DataFrame, cutoff: datetime, horizon_days: int = 90) -> DataFrame:
    """1 when some row of the account requests cancellation in [T, T + horizon)."""
    t, h = _ts(cutoff), _ts(cutoff + timedelta(days=horizon_days))
    hit = (F.col("unsubscribed") >= t) & (F.col("unsubscribed") < h)
    return subs.groupBy("mpaid").agg(F.max(F.coalesce(hit.cast("int"), F.lit(0))).cast("double").alias("label"))


def features(src: Sources, cutoff: datetime) -> DataFrame:
    """One feature row per account of the population at ``cutoff``."""
    t = _ts(cutoff)
    subs = src.subscriptions.dropDuplicates(["id"])
    visible = subs.where((F.col("start") < t) & (F.col("created") < t)).withColumn(
        "unsubscribed", F.when(F.col("unsubscribed") < t, F.col("unsubscribed"))
    )
    period_days = ntz_seconds_between("start", "end") / F.lit(DAY)
    per_account = visible.groupBy("mpaid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("provider_plan").alias("plans"),
        F.coalesce(F.max_by("provider_plan", "start"), F.lit(0)).alias("last_plan"),
        F.coalesce(F.max_by(period_days, "start"), F.lit(-1.0)).alias("last_period_days"),
        F.coalesce(F.avg(period_days), F.lit(-1.0)).alias("mean_period_days"),
        (ntz_seconds_between(F.min("start"), t) / F.lit(DAY)).alias("tenure_days"),
        (ntz_seconds_between(F.max("start"), t) / F.lit(DAY)).alias("days_since_last_start"),
        F.sum(F.col("end").isNull().cast("int")).alias("open_rows"),
        F.sum((F.col("start") >= _ts(cutoff - timedelta(days=90))).cast("int")).alias("recent_rows"),
        F.sum(F.coalesce((F.col("current") == 1).cast("int"), F.lit(0))).alias("current_rows"),
    )
    pop = population(subs, cutoff).join(per_account, "mpaid", "left")
    accounts = src.accounts.select(F.col("id").alias("mpaid"), "uid", "msisdn", F.lower("partner").alias("pc"))
    users = src.users.select(F.col("uid").alias("user_uid"), "mail", "access")
    epoch_t = int((cutoff - datetime(1970, 1, 1)).total_seconds())
    rows = pop.join(accounts, "mpaid", "left").join(users, F.col("uid") == F.col("user_uid"), "left")
    return rows.select(
        "mpaid",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in
          ["rows", "plans", "last_plan", "last_period_days", "mean_period_days", "tenure_days",
           "days_since_last_start", "open_rows", "recent_rows", "current_rows"]],
        F.col("uid").isNotNull().cast("double").alias("linked"),
        F.coalesce(F.length("msisdn"), F.lit(0)).cast("double").alias("number_length"),
        F.coalesce(F.lower("mail").contains("placeholder"), F.lit(False)).cast("double").alias("placeholder_mail"),
        F.col("mail").isNull().cast("double").alias("no_mail"),
        F.coalesce((F.lit(epoch_t) - F.col("access")) / F.lit(DAY), F.lit(-1.0)).cast("double").alias("access_days"),
        (F.col("access") == 0).cast("double").alias("never_opened"),
        F.col("access").isNull().cast("double").alias("no_access"),
        *[(F.col("pc") == c).cast("double").alias(f"partner_{c}") for c in PARTNER_CODES],
    ).na.fill(0.0)


def churn_risk_scoring(
    src: Sources, cutoff: datetime, horizon_days: int = 90, seed: int = 11
) -> DataFrame:
    """``mpaid, churn_score`` in [0, 1] for every account of the population at ``cutoff``.

    If no account was live one horizon earlier there is nothing to learn from,
    and all get the same score.
    """
    train_cutoff = cutoff - timedelta(days=horizon_days)
    subs = src.subscriptions.dropDuplicates(["id"])
    train = features(src, train_cutoff).join(labels(subs, train_cutoff, horizon_days), "mpaid", "left").na.fill(
        0.0, ["label"]
    )
    # Fitting reads the rows several times; kept, they are built from the tables only once.
    checkpoint_root(train.sparkSession)
    train = train.checkpoint()
    if train.isEmpty():
        return features(src, cutoff).select("mpaid", F.lit(0.5).alias("churn_score"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed),
        ]
    ).fit(train)
    scored = model.transform(features(src, cutoff))
    return scored.select("mpaid", vector_to_array("probability")[1].cast("double").alias("churn_score"))
