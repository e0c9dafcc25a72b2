"""How long accounts stay: the product-limit estimate of the time until a cancel request."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ntz_literal, ntz_seconds_between


def account_ages(subs: DataFrame, as_of: date) -> DataFrame:
    """``first_plan, age, asked`` per account: whole days from its first start to its cancel request or last known day.

    An account without a request from its first start on is censored
    (``asked`` is false) where its cover ends, or at ``as_of`` if it goes on.
    """
    until = ntz_literal(as_of)
    known = subs.where((F.col("start") < until) & F.col("mpaid").isNotNull())
    accounts = known.groupBy("mpaid").agg(
        F.min("start").alias("joined"),
        F.min_by("provider_plan", F.struct("start", "id")).alias("first_plan"),
        F.max(F.coalesce("end", until)).alias("seen"),
    )
    # Few rows carry a request, so this join reads a small part of the table again.
    requests = known.where(F.col("unsubscribed") < until).select("mpaid", "unsubscribed").join(
        accounts.select("mpaid", "joined"), "mpaid"
    ).where("unsubscribed >= joined").groupBy("mpaid").agg(F.min("unsubscribed").alias("asked_at"))
    left = F.coalesce("asked_at", F.greatest("joined", F.least("seen", until)))
    return accounts.join(requests, "mpaid", "left").select(
        "first_plan", F.floor(ntz_seconds_between("joined", left) / 86_400).cast("int").alias("age"),
        F.col("asked_at").isNotNull().alias("asked"),
    )


def cover_survival(subs: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Per first plan and month of ``days`` days: accounts at risk, those that asked to cancel, and the share that stayed.

    The share is the product, over all earlier ages in days, of the part of the
    accounts of that age that did not ask to cancel then. Accounts are counted
    per age before anything is put in order, so a plan's rows are at most as
    many as the days of its oldest account.
    """
    plan, older = Window.partitionBy("first_plan"), F.col("age").desc()
    ages = account_ages(subs, as_of).groupBy("first_plan", "age").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("asked").alias("asked")
    ).select("*", F.sum("accounts").over(plan.orderBy(older)).alias("at_risk"))
    months = ages.groupBy("first_plan", F.expr(f"age div {days}").cast("int").alias("months_after")).agg(
        F.sum("accounts").alias("accounts"), F.sum("asked").alias("cancelled"),
        F.product(1 - F.col("asked") / F.col("at_risk")).alias("stayed"),
    )
    every = months.groupBy("first_plan").agg(F.max("months_after").alias("last")).select(
        "first_plan", F.explode(F.sequence(F.lit(0), "last")).alias("months_after")
    )
    same = every["first_plan"].eqNullSafe(months["first_plan"]) & (every["months_after"] == months["months_after"])
    rows = every.join(months, same, "left").select(
        every["first_plan"], every["months_after"], *[F.coalesce(c, F.lit(0)).alias(c) for c in ("accounts", "cancelled")],
        F.coalesce("stayed", F.lit(1.0)).alias("stayed"),
    )
    before = plan.orderBy("months_after").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(
        "first_plan", "months_after", F.sum("accounts").over(plan.orderBy(F.col("months_after").desc())).alias("at_risk"),
        "cancelled", F.coalesce(F.product("stayed").over(before), F.lit(1.0)).alias("survival"),
    )
