"""Paying numbers that two months have in common, from one small stored summary a month and carrier."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import partner_code
from ..sources.tables import Sources
from .revenue import billable_months

#: A summary keeps up to 2 ** SKETCH_BITS hashes; an overlap is then off by about 0.6% of both audiences together.
SKETCH_BITS = 15


def audience_summaries(src: Sources, first: date, last: date) -> DataFrame:
    """``partner_code, month, numbers``: a theta sketch of the distinct billable numbers of each month of the range.

    Summaries of parts are merged before the shuffle, so a carrier with most of
    the rows costs no more than the others.
    """
    carriers = src.accounts.where(F.col("partner").isNotNull() & F.col("msisdn").isNotNull()).select(
        F.col("id").alias("mpaid"), partner_code().alias("partner_code"), "msisdn"
    )
    months = billable_months(src.subscriptions, last).where(F.col("month").between(F.lit(first), F.lit(last)))
    return months.select("mpaid", "month").join(carriers, "mpaid").groupBy("partner_code", "month").agg(
        F.theta_sketch_agg("msisdn", SKETCH_BITS).alias("numbers")
    )


def audience_overlap(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """Numbers in both, only the earlier and only the later of any two months of the range, per carrier.

    Only the summaries are read. A month without one has no numbers.
    """
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH")))
    every = summaries.select("partner_code").distinct().select("partner_code", months.alias("month"))
    rows = every.join(summaries, ["partner_code", "month"], "left")
    later = rows.select("partner_code", F.col("month").alias("later_month"), F.col("numbers").alias("later_numbers"))
    a, b = F.col("numbers"), F.col("later_numbers")

    def size(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")

    # An operation on a missing summary gives NULL; what the other month has is then all lost or gained.
    return rows.join(later, "partner_code").where((F.col("month") < F.col("later_month")) & (a.isNotNull() | b.isNotNull())).select(
        "partner_code", "month", "later_month", size(F.theta_intersection(a, b)).alias("in_both"),
        size(F.coalesce(F.theta_difference(a, b), a)).alias("lost"), size(F.coalesce(F.theta_difference(b, a), b)).alias("gained"),
    )
