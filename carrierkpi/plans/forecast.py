"""Next month's chargeable numbers per phone prefix.

Each month of a range is forecast as if it were next: from the counts of all
months before it, as they read when they closed. Single prefixes are too small
to show a trend of their own, so all share one growth factor: the weighted
total of the months before M over that of the months before M - 1, in which
every month weighs half as much as the month ``HALF_LIFE`` months later.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.period import months_between
from ..profile import LONG_PROFILE, Profile
from ..sources.tables import Sources
from .closed_months import chargeable_as_closed

HALF_LIFE = 1.0


def forecast_from_series(series: DataFrame, first: date, last: date) -> DataFrame:
    """``month, prefix, last_count, forecast`` for the months of a range from ``series (month, prefix, subscribers)``.

    A prefix is forecast for every month after its first count, and counts 0
    in months without one.
    """
    targets = F.array(*[F.lit(m) for m in months_between(first, last)])
    past = series.select(F.col("month").alias("counted"), "prefix", "subscribers", F.explode(targets).alias("month"))
    age = F.months_between("month", "counted") - 1  # 0 for the month before the one to forecast

    def weighted(months_back: int) -> Column:
        weight = F.pow(F.lit(0.5), (age - months_back) / HALF_LIFE)
        return F.sum(F.when(age >= months_back, F.col("subscribers") * weight))

    sums = past.where("counted < month").groupBy("month", "prefix").agg(
        F.coalesce(F.sum(F.when(age == 0, F.col("subscribers"))), F.lit(0)).alias("last_count"),
        weighted(0).alias("level"), weighted(1).alias("level_before"),
    )
    everyone = Window.partitionBy("month")
    before = F.sum("level_before").over(everyone)
    growth = F.when(before > 0, F.sum("level").over(everyone) / before).otherwise(1.0)
    return sums.select("month", "prefix", "last_count", (F.col("last_count") * growth).alias("forecast"))


def chargeable_forecast(
    src: Sources, history: DataFrame, first: date, last: date, profile: Profile = LONG_PROFILE
) -> DataFrame:
    """``month, prefix, last_count, stored, forecast``.

    ``stored`` is the count that the KPI history holds for the month before,
    shown for comparison only: it may have been loaded from other data.
    """
    forecasts = forecast_from_series(chargeable_as_closed(src, last, profile), first, last)
    stored = (
        history.where(F.col("metric") == "Chargeable Users").distinct()
        .groupBy(
            F.add_months("month", 1).alias("s_month"),
            F.when(F.col("prefix") != "None", F.col("prefix")).alias("s_prefix"),
        )
        .agg(F.sum("subscribers").alias("stored"))
    )
    same = (F.col("month") == F.col("s_month")) & F.col("prefix").eqNullSafe(F.col("s_prefix"))
    return forecasts.join(stored, same, "left").select("month", "prefix", "last_count", "stored", "forecast")
