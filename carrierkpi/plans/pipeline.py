"""The monthly refresh jobs and their backfills.

A refresh computes one report for a month, publishes it as CSV and replaces
that month in its KPI table. The order is deliberate: the report is computed
and staged before anything is deleted, so a failure while computing leaves
both the file and the table as they were, and every step replaces rather
than appends, so running again (or again after a stop at any point) leaves
the same file and table as one clean run.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.period import Period, month_period, months_between
from ..profile import LONG_PROFILE, WIDE_PROFILE, Profile
from ..sources import schemas
from ..sources.kpi_tables import CATALOG, read_kpi_table, replace_month, stage, write_kpi_table
from ..sources.report_files import publish_report
from ..sources.tables import Sources
from . import reports


log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Target:
    """Where a report goes: its CSV folder root and name, its KPI table, a staging folder."""

    publish_root: str
    name: str
    table_path: str
    staging_path: str


Builder = Callable[[Sources, Period, Profile], DataFrame]


def _refresh(
    spark: SparkSession, src: Sources, as_of: date, target: Target, profile: Profile,
    build: Builder, schema: StructType,
) -> DataFrame:
    p = month_period(as_of, profile.tz)
    staged = stage(spark, build(src, p, profile), f"{target.staging_path}/{p.start.isoformat()}", schema)
    publish_report(staged, target.publish_root, target.name, p.start)
    replace_month(spark, target.table_path, staged, p.start, schema)
    return staged


def wide_monthly_refresh(
    spark: SparkSession, src: Sources, as_of: date, target: Target, profile: Profile = WIDE_PROFILE
) -> DataFrame:
    """Compute the one-row report, publish it and replace its month; returns the row."""
    return _refresh(spark, src, as_of, target, profile, reports.wide_report, schemas.WIDE_REPORT)


def long_monthly_refresh(
    spark: SparkSession, src: Sources, as_of: date, target: Target, profile: Profile = LONG_PROFILE
) -> DataFrame:
    """Compute the per-prefix report, publish it and replace its month; returns the rows."""
    return _refresh(spark, src, as_of, target, profile, reports.long_report, schemas.LONG_REPORT)


REFRESHES = {"wide": wide_monthly_refresh, "long": long_monthly_refresh}


def refresh(
    spark: SparkSession, src: Sources, as_of: date, runs: list[tuple[str, str, Profile, Target]]
) -> DataFrame:
    """Run several refreshes in order, each isolated from the others' failures.

    ``runs`` lists ``(name, kind, profile, target)`` with kind ``wide`` or
    ``long``, so any number of carriers can be refreshed in one session.
    Returns one status row per run: ``report`` (its name), ``month`` and
    ``succeeded``.
    """
    month = month_period(as_of).start
    status = []
    for name, kind, profile, target in runs:
        try:
            REFRESHES[kind](spark, src, as_of, target, profile)
            status.append((name, month, True))
        except Exception:  # one report's failure must not stop the others
            log.exception("refresh of report %s failed for %s", name, month.isoformat())
            status.append((name, month, False))
    return spark.createDataFrame(status, schemas.REFRESH_STATUS)


def monthly_refresh_all(
    spark: SparkSession, src: Sources, as_of: date, wide: Target, long: Target,
    wide_profile: Profile = WIDE_PROFILE, long_profile: Profile = LONG_PROFILE,
) -> DataFrame:
    """Run the wide refresh, then the long refresh, each isolated from the other's failure.

    Returns one status row per refresh: ``report``, ``month`` and ``succeeded``.
    """
    return refresh(
        spark, src, as_of, [("wide", "wide", wide_profile, wide), ("long", "long", long_profile, long)]
    )


RangeBuilder = Callable[[DataFrame, list[Period], Profile], DataFrame]


def _backfill(
    spark: SparkSession, src: Sources, first: date, last: date, target: Target, profile: Profile,
    build: RangeBuilder, schema: StructType,
) -> DataFrame:
    """Compute all months of [first, last] together and replace them in turn, skipping months a stopped run finished.

    Progress is a small Parquet log next to the staging folder, one row per
    finished month of a numbered run: a month is logged only after its
    replacement committed, so a restart redoes at most the month that was in
    flight (and replacing is idempotent anyway). A finished run appends a
    marker row without a month, so the next backfill of the same range is a
    new run that recomputes every month.

    The report's base rows are read once for each ``MONTHS_AT_ONCE`` months.
    Every run stages its reports in a folder of its own, so runs that overlap
    do not replace each other's input.
    """
    months = months_between(first, last)
    log_path = f"{target.staging_path}/_progress/{months[0].isoformat()}_{months[-1].isoformat()}"
    try:
        log = spark.read.parquet(log_path).collect()
    except AnalysisException:
        log = []
    run = sum(1 for r in log if r["month"] is None)
    done = {r["month"] for r in log if r["run"] == run and r["month"] is not None}
    todo = [m for m in months if m not in done]
    folder = f"{target.staging_path}/{uuid.uuid4().hex}"
    for at in range(0, len(todo), reports.MONTHS_AT_ONCE):
        part = todo[at : at + reports.MONTHS_AT_ONCE]
        rows = build(reports.report_base(src, profile), [month_period(m, profile.tz) for m in part], profile)
        staged = stage(spark, rows, f"{folder}/{part[0].isoformat()}", schema)
        for m in part:
            replace_month(spark, target.table_path, staged.where(F.col("month") == F.lit(m)), m, schema)
            spark.createDataFrame([(run, m)], "run int, month date").write.mode("append").parquet(log_path)
    spark.createDataFrame([(run, None)], "run int, month date").write.mode("append").parquet(log_path)
    table = read_kpi_table(spark, target.table_path, schema)
    return table.where((F.col("month") >= F.lit(months[0])) & (F.col("month") <= F.lit(months[-1])))


def wide_report_backfill(
    spark: SparkSession, src: Sources, first: date, last: date, target: Target, profile: Profile = WIDE_PROFILE
) -> DataFrame:
    """Recompute and replace the one-row report for every month of a range."""
    return _backfill(spark, src, first, last, target, profile, reports.wide_reports_from_base, schemas.WIDE_REPORT)


def long_report_backfill(
    spark: SparkSession, src: Sources, first: date, last: date, target: Target, profile: Profile = LONG_PROFILE
) -> DataFrame:
    """Recompute and replace the per-prefix report for every month of a range."""
    return _backfill(spark, src, first, last, target, profile, reports.long_reports_from_base, schemas.LONG_REPORT)


def kpi_warehouse_load(
    spark: SparkSession, src: Sources, first: date, last: date, tables: dict[str, tuple[str, DataFrame]], staging: str
) -> DataFrame:
    """Replace a range's months in the catalog tables of both reports; one log row per report and month.

    ``tables`` maps ``wide`` and ``long`` to a table name and to the rows with
    which a missing table is created. A month whose report fails keeps its old
    rows, and its log row gives the ``reason``; all other months still run.
    """
    kinds = {
        "wide": (WIDE_PROFILE, reports.wide_report_from_base, schemas.WIDE_REPORT),
        "long": (LONG_PROFILE, reports.long_report_from_base, schemas.LONG_REPORT),
    }
    months = months_between(first, last)
    staging = f"{staging}/{uuid.uuid4().hex}"  # runs that overlap keep apart
    status = []
    for kind, (profile, build, schema) in kinds.items():
        name, history = tables[kind]
        rows, reasons = {}, {}
        try:
            table = CATALOG + name
            if not spark.catalog.tableExists(name):
                write_kpi_table(history, table, schema)
            base = None
            for m in months:
                try:
                    if base is None:
                        # Independent of the month, so the sources are joined once for all.
                        reports.report_base(src, profile).write.mode("overwrite").parquet(f"{staging}/{kind}/base")
                        base = spark.read.parquet(f"{staging}/{kind}/base")
                    report = build(base, month_period(m, profile.tz), profile)
                    replace_month(spark, table, stage(spark, report, f"{staging}/{kind}/{m.isoformat()}", schema), m, schema)
                except Exception as error:  # a month's failure must not stop the others
                    log.exception("the %s report failed for %s", kind, m.isoformat())
                    reasons[m] = _reason(error)
            held = read_kpi_table(spark, table, schema).where(F.col("month").between(F.lit(months[0]), F.lit(months[-1])))
            rows = dict(held.groupBy("month").count().collect())
        except Exception as error:  # nor must a table that cannot be created or read stop the other report
            log.exception("the table of the %s report cannot be used", kind)
            reasons = dict.fromkeys(months, _reason(error)) | reasons
        status += [(kind, m, rows.get(m, 0), m not in reasons, reasons.get(m)) for m in months]
    return spark.createDataFrame(status, "report string, month date, rows bigint, succeeded boolean, reason string")


def _reason(error: Exception) -> str:
    return str(error) or type(error).__name__
