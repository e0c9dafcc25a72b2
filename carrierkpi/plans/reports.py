"""The two monthly reports, each computed in one pass.

The reports evaluate all eight metric rules over one scan of each source and
one pair of joins. Each rule becomes a boolean flag column, and each metric is
``count(DISTINCT key) FILTER (WHERE flag)``. Spark rewrites distinct
aggregates with filters into one ``Expand`` per distinct key column (here
``msisdn`` and ``uid``), so each joined row is copied twice, not once per
metric, and the distinct step shuffles on (group, key) so a large prefix is
spread over many tasks.

The per-prefix report keeps a (prefix, metric) row only where at least one
joined row passed that metric's rule (``bool_or`` of the flag), which gives 0
for a prefix whose kept rows all have a NULL key and no row for a prefix with
no kept row, exactly like eight separate ``GROUP BY`` queries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import partner_code, phone_prefix
from ..functions.period import MonthColumn, Period
from ..operators.joins import joined_rows
from ..profile import LONG_PROFILE, WIDE_PROFILE, Profile
from ..sources.tables import Sources
from .metrics import LONG_METRICS, WIDE_METRICS, Metric, base_filter


def _flagged(rows: DataFrame, metrics: Sequence[Metric], profile: Profile, period: Period | MonthColumn) -> DataFrame:
    return rows.select(
        "*", *[m.rule(profile, period).alias(f"_f{i}") for i, m in enumerate(metrics)]
    )


def _distinct_if(key: str, flag: str) -> Column:
    return F.expr(f"count(DISTINCT `{key}`) FILTER (WHERE `{flag}`)")


BASE_COLUMNS = ["uid", "msisdn", "start", "end", "unsubscribed", "mail", "access"]


def report_base(src: Sources, profile: Profile) -> DataFrame:
    """The joined rows a report of ``profile`` reads, for any month.

    Carrier, live-row and plan filters do not depend on the month, so a run
    over many months can store these rows once (a fraction of the sources,
    seven columns) and compute every month from them.
    """
    rows = joined_rows(src.accounts, src.subscriptions, src.users).where(base_filter(profile))
    return rows.select(*BASE_COLUMNS)


def wide_report(src: Sources, period: Period, profile: Profile = WIDE_PROFILE) -> DataFrame:
    """Exactly one row: ``month`` (S) and the eight wide metrics, in order."""
    return wide_report_from_base(report_base(src, profile), period, profile)


def wide_report_from_base(rows: DataFrame, period: Period, profile: Profile = WIDE_PROFILE) -> DataFrame:
    """The one-row report from rows of ``report_base``."""
    flagged = _flagged(rows, WIDE_METRICS, profile, period)
    counts = flagged.agg(*[_distinct_if(m.key, f"_f{i}").alias(m.name) for i, m in enumerate(WIDE_METRICS)])
    return counts.select(period.month().alias("month"), *[F.col(m.name) for m in WIDE_METRICS])


def stacked(grouped: DataFrame, group_cols: Sequence[str], metrics: Sequence[Metric], period: Period | MonthColumn) -> DataFrame:
    """One row per group and metric that any row of the group passed, from the columns of ``long_counts``."""
    args = ", ".join(
        f"'{m.label}', `_c{i}`, `_p{i}`" for i, m in enumerate(metrics)
    )
    stacked = grouped.select(
        *group_cols,
        F.expr(f"stack({len(metrics)}, {args}) AS (metric, subscribers, present)"),
    )
    return stacked.where(F.col("present")).select(
        *group_cols, period.month().alias("month"), "subscribers", "metric"
    )


def long_counts(
    rows: DataFrame, by: Sequence[Column], metrics: Sequence[Metric], profile: Profile, period: Period | MonthColumn
) -> DataFrame:
    """Per group, each metric's distinct count and whether any row passed its rule."""
    flagged = _flagged(rows, metrics, profile, period)
    aggs = []
    for i, m in enumerate(metrics):
        aggs.append(_distinct_if(m.key, f"_f{i}").alias(f"_c{i}"))
        aggs.append(F.coalesce(F.bool_or(F.col(f"_f{i}")), F.lit(False)).alias(f"_p{i}"))
    return flagged.groupBy(*by).agg(*aggs)


def long_report(src: Sources, period: Period, profile: Profile = LONG_PROFILE) -> DataFrame:
    """The eight per-prefix metrics stacked as ``month, prefix, subscribers, metric``."""
    return long_report_from_base(report_base(src, profile), period, profile)


def long_report_from_base(rows: DataFrame, period: Period, profile: Profile = LONG_PROFILE) -> DataFrame:
    """The per-prefix report from rows of ``report_base``."""
    prefix = phone_prefix("msisdn", profile.prefix_len).alias("prefix")
    grouped = long_counts(rows, [prefix], LONG_METRICS, profile, period)
    out = stacked(grouped, ["prefix"], LONG_METRICS, period)
    return out.select("month", "prefix", "subscribers", "metric")


#: Months that one job counts together; longer ranges take several jobs.
MONTHS_AT_ONCE = 24


def counts_by_month(
    rows: DataFrame, by: Sequence[Column], metrics: Sequence[Metric], profile: Profile, periods: Sequence[Period]
) -> DataFrame:
    """The columns of ``long_counts`` for several months at once, with ``month``.

    Every row gets one number per metric, whose bits are the months in which it
    passes the metric's rule. Joining the bits of each counted key, which
    happens before the shuffle as well, leaves one row per key however many
    months it counts in; the months are told apart only after that.
    """
    masks = []
    for m in metrics:
        mask = F.lit(0).cast("bigint")
        for i, period in enumerate(periods):
            mask = mask.bitwiseOR(F.when(m.rule(profile, period), F.lit(1 << i).cast("bigint")).otherwise(F.lit(0).cast("bigint")))
        masks.append(mask)
    groups = [f"_g{i}" for i in range(len(by))]
    marked = rows.select(
        *sorted({m.key for m in metrics}), *[c.alias(g) for c, g in zip(by, groups)],
        *[m.alias(f"_m{i}") for i, m in enumerate(masks)],
    )
    months = F.array(*[F.struct(p.month().alias("month"), F.lit(1 << i).cast("bigint").alias("_bit")) for i, p in enumerate(periods)])
    return counts_of_marked(marked, groups, metrics, months)


def counts_of_marked(marked: DataFrame, groups: Sequence[str], metrics: Sequence[Metric], months: Column) -> DataFrame:
    """The columns of ``long_counts`` per group and month, from rows with one number of month bits per metric (``_m0``, ...).

    ``months`` is an array of ``(month, _bit)``, which may depend on the group.
    """
    copies = F.explode(F.array(*[
        F.struct(
            F.lit(kind).alias("_kind"), F.col(kind).cast("string").alias("_key"),
            *[F.col(f"_m{i}") if m.key == kind else F.lit(0).cast("bigint").alias(f"_m{i}") for i, m in enumerate(metrics)],
        )
        for kind in sorted({m.key for m in metrics})
    ]))
    keys = marked.select(*groups, copies.alias("_copy")).select(*groups, "_copy.*")
    keys = keys.groupBy(*groups, "_kind", "_key").agg(*[F.bit_or(f"_m{i}").alias(f"_m{i}") for i in range(len(metrics))])
    aggs = []
    for i in range(len(metrics)):
        passed = F.col(f"_m{i}").bitwiseAND(F.col("_bit")) > 0
        aggs += [F.count_if(passed & F.col("_key").isNotNull()).alias(f"_c{i}"), F.bool_or(passed).alias(f"_p{i}")]
    return keys.select("*", F.inline(months)).groupBy(*groups, "month").agg(*aggs)


def wide_reports_from_base(rows: DataFrame, periods: Sequence[Period], profile: Profile = WIDE_PROFILE) -> DataFrame:
    """The one-row reports of several months (at most ``MONTHS_AT_ONCE``) from rows of ``report_base``."""
    counts = counts_by_month(rows, [], WIDE_METRICS, profile, periods)
    every = rows.sparkSession.createDataFrame([(p.start,) for p in periods], "month date")
    return every.join(counts, "month", "left").select(
        "month", *[F.coalesce(f"_c{i}", F.lit(0)).alias(m.name) for i, m in enumerate(WIDE_METRICS)]
    )


def long_reports_from_base(rows: DataFrame, periods: Sequence[Period], profile: Profile = LONG_PROFILE) -> DataFrame:
    """The per-prefix reports of several months (at most ``MONTHS_AT_ONCE``) from rows of ``report_base``."""
    counts = counts_by_month(rows, [phone_prefix("msisdn", profile.prefix_len)], LONG_METRICS, profile, periods)
    counts = counts.withColumnsRenamed({"_g0": "prefix", "month": "of"})
    out = stacked(counts, ["prefix", "of"], LONG_METRICS, MonthColumn("of"))
    return out.select("month", "prefix", "subscribers", "metric")


def all_partner_long_report(src: Sources, period: Period, profile: Profile = LONG_PROFILE) -> DataFrame:
    """The per-prefix report for every carrier code at once.

    ``partner_code`` is the lower-cased, untrimmed partner; accounts without a
    partner are left out. One scan and one pair of joins serve all carriers.
    """
    rows = joined_rows(src.accounts, src.subscriptions, src.users).where(
        F.col("partner").isNotNull() & base_filter(profile, partner=False)
    )
    by = [partner_code("partner").alias("partner_code"), phone_prefix("msisdn", profile.prefix_len).alias("prefix")]
    grouped = long_counts(rows, by, LONG_METRICS, profile, period)
    out = stacked(grouped, ["partner_code", "prefix"], LONG_METRICS, period)
    return out.select("partner_code", "month", "prefix", "subscribers", "metric")


def approx_long_report(
    src: Sources, period: Period, profile: Profile = LONG_PROFILE, lg_config_k: int = 14
) -> DataFrame:
    """The per-prefix report with HyperLogLog sketch estimates instead of exact counts.

    Same rows and labels as the exact report; each count is the estimate of
    an HLL sketch with 2^``lg_config_k`` buckets (about 0.8% relative error at
    14; small counts are kept exactly while the sketch is sparse). There is
    no ``Expand`` and no distinct shuffle: compact binary sketches are merged
    map-side and shuffled once per prefix, so repeats never inflate an
    estimate.
    """
    rows = joined_rows(src.accounts, src.subscriptions, src.users).where(base_filter(profile))
    prefix = phone_prefix("msisdn", profile.prefix_len).alias("prefix")
    flagged = _flagged(rows, LONG_METRICS, profile, period)
    aggs = []
    for i, m in enumerate(LONG_METRICS):
        sketch = F.hll_sketch_agg(F.when(F.col(f"_f{i}"), F.col(m.key)), lg_config_k)
        aggs.append(F.hll_sketch_estimate(sketch).cast("double").alias(f"_c{i}"))
        aggs.append(F.coalesce(F.bool_or(F.col(f"_f{i}")), F.lit(False)).alias(f"_p{i}"))
    grouped = flagged.groupBy(prefix).agg(*aggs)
    out = stacked(grouped, ["prefix"], LONG_METRICS, period)
    return out.select("month", "prefix", "metric", F.col("subscribers").alias("subscribers_estimate"))
