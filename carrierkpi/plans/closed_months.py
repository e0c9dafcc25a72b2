"""Past monthly reports as they read when their month closed.

Today's tables restate the past: rows arrive late, cancel requests come in, and
only the latest access of a user is kept. Here each month is computed from what
existed when it closed. An account's live row is then the latest started one of
those written by that time, so it changes only in months in which a row
appears: the rows are first reduced to one per account and month of appearance,
and each is expanded into the months until the next one takes its place. The
months of a year in which a number counts are then joined as bits, so that no
task holds a number once for every month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import phone_prefix, utc_month
from ..functions.period import MonthColumn, add_months, local_midnight_epoch
from ..functions.predicates import of_partner, plan_is_not
from ..profile import LONG_PROFILE, Profile
from ..sources.tables import Sources
from .metrics import LONG_METRICS, Metric
from .reports import counts_of_marked, stacked


def live_rows_as_closed(subs: DataFrame, accounts: DataFrame, first: date | None, last: date) -> DataFrame:
    """The live subscription row of ``accounts (mpaid, ...)`` in every month from ``first`` (None: the earliest) to ``last``.

    Returns the accounts' columns and ``closed_month, start, end, unsubscribed,
    provider_plan``. A cancel request made after the month closed is not known yet.
    """
    appeared = F.trunc(F.to_date(F.greatest("start", "created")), "month")
    row = F.struct("start", F.col("id").alias("sub_id"), "end", "unsubscribed", "provider_plan")
    latest = (
        subs.where(F.col("start").isNotNull()).select("mpaid", appeared.alias("since"), row.alias("row"))
        .where(F.col("since") <= F.lit(last))
        .groupBy("mpaid", "since").agg(F.max("row").alias("row"))
    )
    own = Window.partitionBy("mpaid").orderBy("since")
    live = latest.select(
        "mpaid", "since", F.max("row").over(own).alias("row"),
        F.add_months(F.lead("since").over(own), -1).alias("until"),
    )
    lo = F.greatest("since", F.lit(first).cast("date"))  # passes over NULL
    hi = F.least("until", F.lit(last))
    months = F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("closed_month")
    spans = live.select("mpaid", "row", lo.alias("lo"), hi.alias("hi")).where("lo <= hi").join(accounts, "mpaid")
    known = F.to_date("row.unsubscribed") < F.add_months("closed_month", 1)
    return spans.select(*accounts.columns, months, "row").select(
        *accounts.columns, "closed_month", "row.start", "row.end",
        F.when(known, F.col("row.unsubscribed")).alias("unsubscribed"), "row.provider_plan",
    )


def _report_rows(src: Sources, first: date | None, last: date, profile: Profile) -> DataFrame:
    accounts = src.accounts.where(of_partner(profile.partner)).select(F.col("id").alias("mpaid"), "uid", "msisdn")
    rows = live_rows_as_closed(src.subscriptions, accounts, first, last)
    return rows if profile.excluded_plan is None else rows.where(plan_is_not(profile.excluded_plan))


def _report(rows: DataFrame, metrics: Sequence[Metric], profile: Profile) -> DataFrame:
    period = MonthColumn("closed_month")
    bit = F.expr("shiftleft(1L, month(closed_month))")
    marked = rows.select(
        *sorted({m.key for m in metrics}), phone_prefix("msisdn", profile.prefix_len).alias("prefix"), F.year("closed_month").alias("year"),
        *[F.when(m.rule(profile, period), bit).otherwise(F.lit(0).cast("bigint")).alias(f"_m{i}") for i, m in enumerate(metrics)],
    ).where(" OR ".join(f"_m{i} > 0" for i in range(len(metrics))))
    months = F.array(*[
        F.struct(F.make_date("year", F.lit(m), F.lit(1)).alias("month"), F.lit(1 << m).cast("bigint").alias("_bit")) for m in range(1, 13)
    ])
    counts = counts_of_marked(marked, ["prefix", "year"], metrics, months).withColumnRenamed("month", "of")
    out = stacked(counts, ["prefix", "of"], metrics, MonthColumn("of"))
    return out.select("month", "prefix", "subscribers", "metric")


def long_report_as_closed(
    src: Sources, log: DataFrame, first: date, last: date, profile: Profile = LONG_PROFILE
) -> DataFrame:
    """The per-prefix report of every month of the range, from what was known when each closed.

    ``log (uid, access)`` is the access log. The report asks only whether a
    user's latest access fell into the month or before it, so each user's
    latest access within a month is enough; without one it counts as 0.
    """
    begin, end = local_midnight_epoch(first), local_midnight_epoch(add_months(last, 1))
    accesses = (
        log.where((F.col("access") >= begin) & (F.col("access") < end))
        .groupBy("uid", utc_month("access").alias("closed_month")).agg(F.max("access").alias("in_month"))
    )
    users = src.users.select("uid", F.lit(True).alias("known"))
    rows = _report_rows(src, first, last, profile).join(users, "uid", "left").join(accesses, ["uid", "closed_month"], "left")
    access = F.when(F.col("known"), F.coalesce("in_month", F.lit(0)))
    return _report(rows.withColumn("access", access), LONG_METRICS, profile)


def chargeable_as_closed(src: Sources, last: date, profile: Profile = LONG_PROFILE) -> DataFrame:
    """``month, prefix, subscribers``: chargeable numbers of every month up to ``last``, as each closed."""
    chargeable = [m for m in LONG_METRICS if m.name == "chargeable"]
    return _report(_report_rows(src, None, last, profile), chargeable, profile).drop("metric")
