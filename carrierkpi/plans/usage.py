"""App use from the access log: active users per month and day, and sessions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import access_date, partner_code


def active_months(log: DataFrame) -> DataFrame:
    """Distinct ``uid, month`` with an access; as in the monthly reports, a month's last day is not counted."""
    days = log.where(F.col("uid").isNotNull() & F.col("access").isNotNull()).select("uid", access_date().alias("day"))
    return days.where(F.col("day") < F.last_day("day")).select("uid", F.trunc("day", "month").alias("month")).distinct()


def carriers_of_users(accounts: DataFrame) -> DataFrame:
    """Distinct ``uid, partner_code`` of all accounts that have both."""
    return accounts.where(F.col("uid").isNotNull() & F.col("partner").isNotNull()).select(
        "uid", partner_code().alias("partner_code")
    ).distinct()


def monthly_active_users(accounts: DataFrame, log: DataFrame, first: date, last: date) -> DataFrame:
    """Active users per month and carrier code: new, retained and returned ones, and those who lapsed.

    A user active in a month is new in their first one, retained if active in
    the month before, else returned; who is not active in the month after one
    lapses then. The log is reduced to one row per user and month before a
    user's months are put in order, so a user with very many accesses is small.
    """
    own = Window.partitionBy("uid").orderBy("month")
    months = active_months(log).select(
        "uid", "month", F.lag("month").over(own).alias("before"), F.lead("month").over(own).alias("after")
    )
    following = F.add_months("month", 1)
    kind = (
        F.when(F.col("before").isNull(), "new")
        .when(F.add_months("before", 1) == F.col("month"), "retained")
        .otherwise("returned")
    )
    lapses = F.col("after").isNull() | (F.col("after") > following)
    events = F.array(F.struct(F.col("month"), kind.alias("kind")), F.struct(
        F.when(lapses, following).alias("month"), F.lit("lapsed").alias("kind")))
    rows = months.select("uid", F.explode(events).alias("e")).select("uid", "e.month", "e.kind").where(
        F.col("month").between(F.lit(first), F.lit(last))
    )
    carriers = carriers_of_users(accounts)

    def users(*kinds: str):
        return F.count(F.when(F.col("kind").isin(*kinds), 1))

    return rows.join(carriers, "uid").groupBy("month", "partner_code").agg(
        users("new", "retained", "returned").alias("active"),
        *[users(k).alias(k) for k in ("new", "retained", "returned", "lapsed")],
    )


def rolling_active_users(
    accounts: DataFrame, log: DataFrame, first: date, last: date, windows: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Exact distinct users per day of the range and carrier code over windows of days that end with the day.

    A day of use counts in a window of ``w`` days from that day until ``w`` days
    later or until the user's next day of use, which then takes over. So a user
    is never counted twice, and each day of use gives one rise and one fall of
    the count, however long the window; the counts are their running sums. The
    log is reduced to one row per user and day first, which bounds the rows of
    the busiest user.
    """
    longest = max(windows)
    days = log.where(F.col("uid").isNotNull() & F.col("access").isNotNull()).select("uid", access_date().alias("day")).where(
        F.col("day").between(F.date_sub(F.lit(first), longest - 1), F.lit(last))
    ).distinct()
    following = F.lead("day").over(Window.partitionBy("uid").orderBy("day"))
    stays = days.select("uid", "day", following.alias("next")).join(carriers_of_users(accounts), "uid")
    changes = F.array(*[
        F.struct(
            F.greatest(day, F.lit(first)).alias("day"),
            *[F.lit(sign if v == w else 0).alias(f"users_{v}") for v in windows],
        )
        for w in windows
        for day, sign in ((F.col("day"), 1), (F.least(F.date_add("day", w), "next"), -1))
    ])
    changes = stays.select("partner_code", F.inline(changes)).where(F.col("day") <= F.lit(last)).groupBy(
        "partner_code", "day"
    ).agg(*[F.sum(f"users_{w}").alias(f"users_{w}") for w in windows])
    every_day = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    quiet = changes.select("partner_code").distinct().select("partner_code", every_day)
    running = Window.partitionBy("partner_code").orderBy("day")
    counts = quiet.join(changes, ["partner_code", "day"], "left").select(
        "day", "partner_code",
        *[F.coalesce(F.sum(f"users_{w}").over(running), F.lit(0)).alias(f"users_{w}_day{'s' if w > 1 else ''}") for w in windows],
    )
    return counts.where(F.col(f"users_{longest}_day{'s' if longest > 1 else ''}") > 0)


def app_sessions(log: DataFrame, idle: int = 1800) -> DataFrame:
    """``uid, started, ended, accesses``: each user's accesses, split wherever ``idle`` seconds pass without one.

    Repeated accesses count once. A user's days are scanned apart and the last
    access and the open session are carried from day to day, so one user with
    very many accesses is spread over many tasks.
    """
    by_day, own_days = ["uid", "day"], Window.partitionBy("uid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    rows = log.where(F.col("uid").isNotNull() & F.col("access").isNotNull()).select("uid", "access").distinct().select(
        "*", access_date().alias("day")
    )
    in_day = Window.partitionBy(*by_day).orderBy("access")
    lasts = rows.groupBy(*by_day).agg(F.max("access").alias("last")).select(*by_day, F.max("last").over(own_days).alias("carried"))
    rows = rows.select("*", F.lag("access").over(in_day).alias("before")).join(lasts, by_day)
    before = F.coalesce("before", "carried")
    rows = rows.select(*by_day, "access", F.when(before.isNull() | (F.col("access") - before >= idle), F.col("access")).alias("opened"))
    opened = rows.groupBy(*by_day).agg(F.max("opened").alias("last")).select(*by_day, F.max("last").over(own_days).alias("carried"))
    rows = rows.select("*", F.max("opened").over(in_day).alias("own")).join(opened, by_day)
    return rows.groupBy("uid", F.coalesce("own", "carried").alias("started")).agg(
        F.max("access").alias("ended"), F.count(F.lit(1)).alias("accesses")
    )
