"""How accounts and app use meet: how far new accounts get, and app use without cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import access_date, ntz_micros, partner_code
from ..operators.intervals import coverage_islands
from ..profile import LONG_PROFILE
from ..sources.tables import Sources

#: Stands for the end of cover that never ends.
NEVER = "9999-12-31 00:00:00"


def signup_funnel(src: Sources, log: DataFrame, days: int = 30, mail_marker: str = LONG_PROFILE.mail_marker) -> DataFrame:
    """New accounts per month of first cover and carrier code, and how many passed each stage and all before it.

    ``linked`` to a user, with a ``confirmed`` mail, ``opened`` the app within
    ``days`` days (1 or more) of the first start, ``renewed`` by a later start.
    The log is reduced to one row per user and day, with the day's first and last
    access, which is enough to tell whether an access falls into a stretch of days.
    """
    starts = src.subscriptions.where(F.col("start").isNotNull()).groupBy("mpaid").agg(
        F.min("start").alias("first"), F.max("start").alias("last")
    )
    accounts = src.accounts.where(F.col("partner").isNotNull()).select("id", "uid", partner_code().alias("partner_code"))
    mails = src.users.where(~F.lower("mail").contains(mail_marker)).select(F.col("uid").alias("user"))
    rows = accounts.join(starts, F.col("id") == F.col("mpaid")).join(mails, F.col("uid") == F.col("user"), "left").select(
        "id", "uid", "partner_code", "first", (F.col("last") > F.col("first")).alias("again"), F.col("user").isNotNull().alias("mailed")
    )
    used = log.groupBy(F.col("uid").alias("user"), access_date().alias("day")).agg(
        (F.min("access") * 1_000_000).alias("low"), (F.max("access") * 1_000_000).alias("high")
    )
    begin = ntz_micros("first")
    opened = rows.where("mailed").select("id", "uid", "first").join(
        used, (F.col("uid") == F.col("user")) & (F.col("high") >= begin) & (F.col("low") < begin + days * 86_400_000_000)
    ).select(F.col("id").alias("opener")).distinct()
    stage = F.col("opener").isNotNull()
    return rows.join(opened, F.col("id") == F.col("opener"), "left").groupBy(
        F.trunc(F.to_date("first"), "month").alias("month"), "partner_code"
    ).agg(
        F.count(F.lit(1)).alias("started"), F.count("uid").alias("linked"), F.count_if("mailed").alias("confirmed"),
        F.count_if(stage).alias("opened"), F.count_if(stage & F.col("again")).alias("renewed"),
    )


def cover_gaps(src: Sources) -> DataFrame:
    """``uid, gap_start, gap_end``: the times without cover of every user with an account, NULL where a gap has no bound.

    A user is covered while any subscription row of any of their accounts runs.
    """
    users = src.accounts.where(F.col("uid").isNotNull()).select("id", "uid")
    rows = src.subscriptions.select(
        F.col("id").alias("sub"), "mpaid", "start", F.coalesce("end", F.lit(NEVER).cast("timestamp_ntz")).alias("end")
    ).where("end > start")
    cover = rows.join(users, F.col("mpaid") == F.col("id")).select(F.col("uid").alias("mpaid"), "start", "end", F.col("sub").alias("id"))
    islands = coverage_islands(cover).select(F.col("mpaid").alias("uid"), "island_start", "island_end")
    order = Window.partitionBy("uid").orderBy("island_start")
    before = islands.select("uid", F.lag("island_end").over(order).alias("gap_start"), F.col("island_start").alias("gap_end"))
    after = islands.groupBy("uid").agg(F.max("island_end").alias("gap_start")).where(
        F.col("gap_start") < F.lit(NEVER).cast("timestamp_ntz")
    ).select("uid", "gap_start", F.lit(None).cast("timestamp_ntz").alias("gap_end"))
    nothing = F.lit(None).cast("timestamp_ntz")
    never = users.select("uid").distinct().join(islands, "uid", "left_anti").select("uid", nothing.alias("gap_start"), nothing.alias("gap_end"))
    return before.union(after).union(never)


def uncovered_app_use(src: Sources, log: DataFrame) -> DataFrame:
    """Distinct accesses per user and gap in their cover, with the first and last of them."""
    at = F.col("access") * 1_000_000
    inside = (F.col("gap_start").isNull() | (ntz_micros("gap_start") <= at)) & (F.col("gap_end").isNull() | (at < ntz_micros("gap_end")))
    return log.select("uid", "access").distinct().join(cover_gaps(src), "uid").where(inside).groupBy("uid", "gap_start", "gap_end").agg(
        F.count(F.lit(1)).alias("accesses"), F.min("access").alias("first_access"), F.max("access").alias("last_access")
    )
