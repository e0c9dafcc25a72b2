"""Merging each account's subscription periods into islands of continuous cover.

A subscription row covers the half-open interval ``[start, end)``. Rows with
a NULL end are open and are not counted; rows with ``end < start`` cover
nothing and are left out too. Rows repeated under one id are exact copies.

Rows of an account that start at the same instant are first reduced to one,
with the largest end and the number of ids; this happens map-side, so neither
copies nor a popular instant reach a single task. What remains is scanned for
the largest end before each row, in two steps: within each day of an account,
and over the days' totals. An account with very many rows is so spread over
its days, and one small row per day is all that comes together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ntz_micros

# NULL accounts form one account of their own; a plain join needs a value for it.
DAY = ["_null_account", "_account", "_day"]


def _scan(subs: DataFrame) -> DataFrame:
    """One row per ``(mpaid, start)`` with what the merge needs.

    ``end`` is the largest counted end (NULL if none counts), ``last_end`` the
    largest end of all, ``ids`` and ``counted`` the distinct ids of all and of
    counted rows, ``prev`` the largest counted end of earlier starts.
    """
    counts = F.col("end") >= F.col("start")
    rows = subs.groupBy("mpaid", "start").agg(
        F.max(F.when(counts, F.col("end"))).alias("end"),
        F.max("end").alias("last_end"),
        F.count_distinct("id").alias("ids"),
        F.count_distinct(F.when(counts, F.col("id"))).alias("counted"),
    ).select(
        "*", F.col("mpaid").isNull().alias("_null_account"), F.coalesce("mpaid", F.lit(0)).alias("_account"),
        F.coalesce(F.to_date("start"), F.lit("0001-01-01").cast("date")).alias("_day"),
    )
    days = rows.groupBy(*DAY).agg(F.max("end").alias("_day_end"))
    earlier_days = Window.partitionBy(*DAY[:2]).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*DAY, F.max("_day_end").over(earlier_days).alias("_carried"))
    in_day = Window.partitionBy(*DAY).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_prev", F.max("end").over(in_day)).join(days, DAY)
    return rows.withColumn("prev", F.greatest("_prev", "_carried")).drop("_prev", "_carried")


def _opens():
    return F.col("end").isNotNull() & (F.col("prev").isNull() | (F.col("start") > F.col("prev")))


def island_openings(subs: DataFrame) -> DataFrame:
    """``mpaid, island_start, previous_end`` for every island after an account's first.

    The row that opens an island is the one whose start exceeds every earlier
    end of its account; that largest earlier end is where the previous island
    stopped, so gaps come straight out of the scan.
    """
    return _scan(subs).where(_opens() & F.col("prev").isNotNull()).select(
        "mpaid", F.col("start").alias("island_start"), F.col("prev").alias("previous_end")
    )


def coverage_islands(subs: DataFrame) -> DataFrame:
    """One row per maximal island: ``mpaid, island_start, island_end, rows``.

    Two intervals are in one island when they overlap or touch (one's end
    equals the other's start), transitively.
    """
    rows = _scan(subs).where(F.col("end").isNotNull()).withColumn("_opened", F.when(_opens(), F.col("start")))
    days = rows.groupBy(*DAY).agg(F.max("_opened").alias("_day_opened"))
    earlier_days = Window.partitionBy(*DAY[:2]).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*DAY, F.max("_day_opened").over(earlier_days).alias("_carried"))
    in_day = Window.partitionBy(*DAY).orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_own", F.max("_opened").over(in_day)).join(days, DAY)
    return rows.groupBy("mpaid", F.coalesce("_own", "_carried").alias("island_start")).agg(
        F.max("end").alias("island_end"), F.sum("counted").alias("rows")
    )


def account_tenure(subs: DataFrame) -> DataFrame:
    """Per account: first start, last end, distinct rows and days covered.

    A row adds the part of its interval that lies after every earlier end, so
    the covered time is a plain sum.
    """
    added = ntz_micros("end") - ntz_micros(F.greatest("start", "prev"))
    return _scan(subs).groupBy("mpaid").agg(
        F.min("start").alias("first_start"),
        F.max("last_end").alias("last_end"),
        F.sum("ids").alias("rows"),
        F.coalesce(F.sum(F.greatest(added, F.lit(0))) / F.lit(86_400_000_000.0), F.lit(0.0)).alias("covered_days"),
    )
