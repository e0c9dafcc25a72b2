"""The orders in which accounts move between plans, and which of them are frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import partner_code
from ..session import checkpoint_root
from ..sources.tables import Sources


def plan_changes(subs: DataFrame) -> DataFrame:
    """``mpaid, start, id, provider_plan`` of the rows with which an account's plan begins or changes.

    An account's days are scanned apart and its last plan is carried from day
    to day, so an account with very many rows is spread over many tasks.
    """
    rows = subs.where("mpaid IS NOT NULL AND start IS NOT NULL AND provider_plan IS NOT NULL").groupBy("mpaid", "start", "id").agg(
        F.max("provider_plan").alias("provider_plan")
    ).select("*", F.to_date("start").alias("day"))
    by_day, order = ["mpaid", "day"], F.struct("start", "id")
    days = rows.groupBy(*by_day).agg(F.max_by("provider_plan", order).alias("last"))
    days = days.select(*by_day, F.lag("last").over(Window.partitionBy("mpaid").orderBy("day")).alias("carried"))
    before = F.lag("provider_plan").over(Window.partitionBy(*by_day).orderBy("start", "id"))
    return rows.select("*", before.alias("before")).join(days, by_day).where(
        ~F.col("provider_plan").eqNullSafe(F.coalesce("before", "carried"))
    ).select("mpaid", "start", "id", "provider_plan")


def journeys(src: Sources) -> DataFrame:
    """``partner_code, plans, accounts``: each distinct journey of two or more plans and how many accounts took it."""
    carriers = src.accounts.where(F.col("partner").isNotNull()).select(F.col("id").alias("mpaid"), partner_code().alias("partner_code"))
    steps = F.sort_array(F.collect_list(F.struct("start", "id", "provider_plan")))
    own = plan_changes(src.subscriptions).groupBy("mpaid").agg(F.transform(steps, lambda s: s["provider_plan"]).alias("plans"))
    return own.where(F.size("plans") > 1).join(carriers, "mpaid").groupBy("partner_code", "plans").agg(
        F.count(F.lit(1)).alias("accounts")
    )


def plan_journeys(src: Sources, percent: int = 1, least: int = 5) -> DataFrame:
    """Frequent patterns: plans that at least ``least`` accounts and ``percent`` in a hundred journeys take in that order.

    Patterns grow by one plan a step. Every journey remembers how far the
    earliest match of a pattern reaches, so a step looks only at what is left of
    it, and only frequent patterns grow on. Equal journeys are one row. The
    steps end with the longest frequent pattern; each is checkpointed.
    """
    spark = src.accounts.sparkSession
    checkpoint_root(spark)
    taken = journeys(src).checkpoint()
    enough = taken.groupBy("partner_code").agg(F.sum("accounts").alias("journeys"))
    open_ = taken.select("partner_code", "plans", "accounts", F.lit("").alias("pattern"))
    found = None
    while True:
        following = F.explode(F.array_distinct("plans")).alias("plan")
        open_ = open_.select("*", following).select(
            "partner_code", "accounts", F.concat_ws(">", F.nullif("pattern", F.lit("")), "plan").alias("pattern"),
            F.expr("slice(plans, array_position(plans, plan) + 1, size(plans))").alias("plans"),
        )
        counts = open_.groupBy("partner_code", "pattern").agg(F.sum("accounts").alias("followers")).join(enough, "partner_code").where(
            (F.col("followers") >= least) & (100 * F.col("followers") >= percent * F.col("journeys"))
        )
        counts = counts.checkpoint()
        longer = counts.where(F.col("pattern").contains(">"))
        found = longer if found is None else found.union(longer)
        if counts.isEmpty():
            break
        # What is left of journeys is often equal again: one row for each rest.
        open_ = open_.join(counts.select("partner_code", "pattern"), ["partner_code", "pattern"]).where(
            F.size("plans") > 0
        ).groupBy("partner_code", "pattern", "plans").agg(F.sum("accounts").alias("accounts")).checkpoint()
    return found.select("partner_code", "pattern", F.col("followers").alias("accounts"), (F.col("followers") / F.col("journeys")).alias("share"))
