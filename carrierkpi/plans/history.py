"""Maintenance and analysis of the two stored KPI tables.

The tables are loaded by month and have accumulated repeated loads, missing
months and conflicting reloads. Exact repeated rows always count once here.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.period import Period
from ..sources.schemas import WIDE_COUNTS
from .metrics import LONG_METRICS

PIVOT_COLUMNS = [(m.name, m.label) for m in LONG_METRICS]


def _monthly_values(history: DataFrame) -> DataFrame:
    """Distinct rows summed per (month, prefix, metric); NULL when all are NULL."""
    return history.distinct().groupBy("month", "prefix", "metric").agg(F.sum("subscribers").alias("value"))


def prefix_kpi_pivot(history: DataFrame) -> DataFrame:
    """One row per (month, prefix) with one column per stored metric."""
    labels = [label for _, label in PIVOT_COLUMNS]
    values = _monthly_values(history.where(F.col("metric").isin(*labels)))
    pivoted = values.groupBy("month", "prefix").pivot("metric", labels).agg(F.first("value"))
    return pivoted.select(
        "month", "prefix", *[F.col(f"`{label}`").cast("bigint").alias(name) for name, label in PIVOT_COLUMNS]
    )


def kpi_month_over_month(history: DataFrame) -> DataFrame:
    """Each stored value next to the same prefix and metric one calendar month earlier."""
    cur = _monthly_values(history)
    prev = cur.select(
        F.add_months(F.col("month"), 1).alias("p_month"),
        F.col("prefix").alias("p_prefix"),
        F.col("metric").alias("p_metric"),
        F.col("value").alias("previous"),
    )
    cond = (
        (cur["month"] == prev["p_month"])
        & cur["prefix"].eqNullSafe(prev["p_prefix"])
        & (cur["metric"] == prev["p_metric"])
    )
    joined = cur.join(prev, cond, "left")
    return joined.select(
        "month", "prefix", "metric",
        F.col("value").alias("subscribers"),
        "previous",
        (F.col("value") - F.col("previous")).alias("change"),
    )


def kpi_history_dedup(history: DataFrame) -> DataFrame:
    """Distinct rows of the one-row-per-month table, flagged when their month conflicts."""
    rows = history.distinct()
    per_month = rows.groupBy("month").agg((F.count(F.lit(1)) >= 2).alias("conflict"))
    return rows.join(per_month, "month").select("month", *WIDE_COUNTS, "conflict")


def prefix_history_dedup(history: DataFrame) -> DataFrame:
    """Distinct rows of the per-prefix history, flagged when their (month, prefix, metric) conflicts.

    A group conflicts when it holds two or more distinct rows, i.e. different
    counts for the same month, prefix and label; such rows are kept, flagged.
    """
    rows = history.distinct()
    per_key = rows.groupBy("month", "prefix", "metric").agg((F.count(F.lit(1)) >= 2).alias("conflict")).select(
        F.col("month").alias("k_month"), F.col("prefix").alias("k_prefix"), F.col("metric").alias("k_metric"),
        "conflict",
    )
    cond = (
        (F.col("month") == F.col("k_month"))
        & F.col("prefix").eqNullSafe(F.col("k_prefix"))
        & (F.col("metric") == F.col("k_metric"))
    )
    return rows.join(per_key, cond).select("month", "prefix", "subscribers", "metric", "conflict")


def kpi_history_gaps(wide_history: DataFrame, prefix_history: DataFrame) -> DataFrame:
    """Months missing between each table's first and last stored month."""

    def gaps(name: str, history: DataFrame) -> DataFrame:
        months = history.select(F.trunc("month", "month").alias("month")).distinct()
        span = months.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
        expected = span.select(
            F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
        )
        return expected.join(months, "month", "left_anti").select(F.lit(name).alias("table_name"), "month")

    return gaps("wide_kpi_history", wide_history).unionByName(gaps("prefix_kpi_history", prefix_history))


def kpi_restatement_diff(stored_history: DataFrame, computed: DataFrame, period: Period) -> DataFrame:
    """Every (prefix, metric) where the stored month differs from a recomputation.

    The stored text ``None`` is how a NULL prefix was written to file, so it
    matches a computed NULL prefix.
    """
    stored = (
        stored_history.where(F.col("month") == period.month())
        .distinct()
        .select(
            F.when(F.col("prefix") == "None", F.lit(None).cast("string")).otherwise(F.col("prefix")).alias("s_prefix"),
            F.col("metric").alias("s_metric"),
            "subscribers",
        )
        .groupBy("s_prefix", "s_metric")
        .agg(F.sum("subscribers").alias("stored"), F.lit(True).alias("s_present"))
    )
    comp = computed.select(
        F.col("prefix").alias("c_prefix"),
        F.col("metric").alias("c_metric"),
        F.col("subscribers").alias("computed"),
        F.lit(True).alias("c_present"),
    )
    cond = comp["c_prefix"].eqNullSafe(stored["s_prefix"]) & (comp["c_metric"] == stored["s_metric"])
    joined = comp.join(stored, cond, "full_outer")
    return joined.where(
        F.col("c_present").isNull() | F.col("s_present").isNull() | ~F.col("stored").eqNullSafe(F.col("computed"))
    ).select(
        F.when(F.col("c_present"), F.col("c_prefix")).otherwise(F.col("s_prefix")).alias("prefix"),
        F.coalesce(F.col("c_metric"), F.col("s_metric")).alias("metric"),
        F.col("stored").cast("bigint").alias("stored"),
        F.col("computed").cast("bigint").alias("computed"),
    )


def best_cuts(values: np.ndarray) -> list[int]:
    """Where the runs of the cheapest division of ``values`` begin, but for the first.

    The cost is the sum of squared distances from each run's mean plus, for
    each cut, twice the variance of all values times the logarithm of their
    number. Of equal costs fewer cuts win, then earlier ones.
    """
    n = len(values)
    centred = values - values.mean() if n else values
    squares, sums = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred**2, centred))
    if n < 2 or values.min() == values.max():
        return []
    penalty, equal = 2 * np.log(n) * squares[-1] / n, 1e-9 * squares[-1]
    # Cheapest division of the first i values, for each i: its cost and cuts.
    best: list[tuple[float, list[int]]] = [(-penalty, [])]
    for end in range(1, n + 1):
        begin = np.arange(end)
        within = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - begin)
        costs = np.array([cost for cost, _ in best]) + within + penalty
        ties = np.flatnonzero(costs <= costs.min() + equal)
        cuts = min((best[i][1] + ([int(i)] if i else []) for i in ties), key=lambda c: (len(c), c))
        best.append((float(costs.min()), cuts))
    return best[n][1]


def kpi_change_points(history: DataFrame) -> DataFrame:
    """Months from which a stored series holds another level, with the mean before and after, per prefix and metric.

    A series has one value a month, so each fits a task easily; series are independent.
    """

    def changes(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        values = rows["value"].to_numpy(dtype=float)
        cuts = best_cuts(values)
        levels = [float(run.mean()) for run in np.split(values, cuts)]
        return pd.DataFrame({
            "month": rows["month"].iloc[cuts], "prefix": rows["prefix"].iloc[cuts], "metric": rows["metric"].iloc[cuts],
            "level_before": levels[:-1], "level_after": levels[1:],
        })

    schema = "month date, prefix string, metric string, level_before double, level_after double"
    values = _monthly_values(history).where(F.col("value").isNotNull())
    return values.groupBy("prefix", "metric").applyInPandas(changes, schema)
