"""Monthly refreshes and backfills: compute first, replace safely, resume after a stop."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from carrierkpi.functions.period import month_period
from carrierkpi.plans import pipeline, reports
from carrierkpi.sources import schemas
from carrierkpi.sources.kpi_tables import read_kpi_table, write_kpi_table
from carrierkpi.sources.report_files import report_csv_path
from carrierkpi.sources.tables import load_sources, read_prefix_history, read_wide_history, table_path


def _target(spark, root, kind):
    work = tempfile.mkdtemp(prefix="refresh-")
    if kind == "long":
        path = os.path.join(work, "prefix_kpi_history")
        write_kpi_table(read_prefix_history(spark, table_path(root, "prefix_history")), path, schemas.LONG_REPORT)
        return pipeline.Target(os.path.join(work, "published"), "beta", path, os.path.join(work, "staging"))
    path = os.path.join(work, "wide_kpi_history")
    write_kpi_table(read_wide_history(spark, table_path(root, "wide_history")), path, schemas.WIDE_REPORT)
    return pipeline.Target(os.path.join(work, "published"), "alpha", path, os.path.join(work, "staging"))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_long_refresh_twice_equals_once_and_keeps_other_months(spark, sf001):
    src = load_sources(spark, sf001)
    target = _target(spark, sf001, "long")
    before = read_kpi_table(spark, target.table_path, schemas.LONG_REPORT)
    other = _sorted(before.where(F.col("month") != date(2024, 6, 1)))
    for _ in range(2):
        rows = pipeline.long_monthly_refresh(spark, src, date(2024, 6, 15), target)
    after = read_kpi_table(spark, target.table_path, schemas.LONG_REPORT)
    assert _sorted(after.where(F.col("month") != date(2024, 6, 1))) == other
    assert _sorted(after.where(F.col("month") == date(2024, 6, 1))) == _sorted(rows)
    assert _sorted(rows) == _sorted(reports.long_report(src, month_period(date(2024, 6, 15))))
    folder = report_csv_path(target.publish_root, "beta", date(2024, 6, 1))
    assert len([f for f in os.listdir(folder) if f.startswith("part-")]) == 1


def test_backfill_resumes_after_a_stop(spark, sf001, monkeypatch):
    src = load_sources(spark, sf001)
    first, last = date(2024, 1, 1), date(2024, 4, 1)
    clean = _target(spark, sf001, "wide")
    want = _sorted(pipeline.wide_report_backfill(spark, src, first, last, clean))
    want_table = _sorted(read_kpi_table(spark, clean.table_path, schemas.WIDE_REPORT))

    target = _target(spark, sf001, "wide")
    replaced, built, stop = [], [], True
    real_replace, real_build = pipeline.replace_month, reports.wide_reports_from_base

    def replacing(spark, path, rows, month, schema):
        if stop and month == date(2024, 3, 1):
            raise RuntimeError("stopped")
        replaced.append(month)
        real_replace(spark, path, rows, month, schema)

    def building(rows, periods, profile):
        built.append([p.start.month for p in periods])
        return real_build(rows, periods, profile)

    monkeypatch.setattr(pipeline, "replace_month", replacing)
    monkeypatch.setattr(reports, "wide_reports_from_base", building)
    with pytest.raises(RuntimeError):
        pipeline.wide_report_backfill(spark, src, first, last, target)
    assert [m.month for m in replaced] == [1, 2]
    stop = False
    got = _sorted(pipeline.wide_report_backfill(spark, src, first, last, target))
    assert [m.month for m in replaced] == [1, 2, 3, 4] and built == [[1, 2, 3, 4], [3, 4]]
    assert got == want
    assert _sorted(read_kpi_table(spark, target.table_path, schemas.WIDE_REPORT)) == want_table
    pipeline.wide_report_backfill(spark, src, first, last, target)
    assert built[2:] == [[1, 2, 3, 4]]


@pytest.mark.parametrize("at_once", [24, 2])
def test_months_counted_together_equal_single_reports(spark, odd, monkeypatch, at_once):
    monkeypatch.setattr(reports, "MONTHS_AT_ONCE", at_once)
    src = load_sources(spark, odd)
    first, last = date(2023, 11, 1), date(2024, 4, 1)
    periods = [month_period(m) for m in pipeline.months_between(first, last)]
    for kind, single, run in (("wide", reports.wide_report, pipeline.wide_report_backfill), ("long", reports.long_report, pipeline.long_report_backfill)):
        want = sorted((tuple(r) for p in periods for r in single(src, p).collect()), key=repr)
        assert _sorted(run(spark, src, first, last, _target(spark, odd, kind))) == want
    nothing = reports.report_base(src, pipeline.WIDE_PROFILE).limit(0)
    assert _sorted(reports.wide_reports_from_base(nothing, periods)) == [(p.start, *[0] * 8) for p in periods]
    assert reports.long_reports_from_base(nothing, periods).count() == 0


def test_refresh_all_isolates_a_failure(spark, sf001):
    src = load_sources(spark, sf001)
    long = _target(spark, sf001, "long")
    broken_file = os.path.join(tempfile.mkdtemp(), "not_a_folder")
    with open(broken_file, "w") as f:
        f.write("x")
    wide = pipeline.Target(os.path.join(broken_file, "published"), "alpha", broken_file, os.path.join(broken_file, "s"))
    status = {r.report: r.succeeded for r in pipeline.monthly_refresh_all(spark, src, date(2024, 6, 15), wide, long).collect()}
    assert status == {"wide": False, "long": True}
    june = read_kpi_table(spark, long.table_path, schemas.LONG_REPORT).where(F.col("month") == date(2024, 6, 1))
    assert june.count() == reports.long_report(src, month_period(date(2024, 6, 15))).count()


def test_warehouse_load_logs_a_failed_month_and_keeps_its_rows(spark, sf0001, monkeypatch):
    src = load_sources(spark, sf0001)
    first, last = date(2024, 1, 1), date(2024, 2, 1)
    names = {kind: f"{kind}_{uuid.uuid4().hex}" for kind in ("wide", "long")}
    wide, long = read_wide_history(spark, table_path(sf0001, "wide_history")), read_prefix_history(spark, table_path(sf0001, "prefix_history"))
    tables = {"wide": (names["wide"], wide), "long": (names["long"], long)}
    real = reports.long_report_from_base

    def failing(base, period, profile):
        if period.start == first:
            raise ValueError("no figures")
        return real(base, period, profile)

    def load():
        return _sorted(pipeline.kpi_warehouse_load(spark, src, first, last, tables, tempfile.mkdtemp(prefix="load-")))

    try:
        with monkeypatch.context() as patched:
            patched.setattr(reports, "long_report_from_base", failing)
            status = load()
        january = long.where(F.col("month") == first)
        assert ("long", first, january.count(), False, "no figures") in status
        assert [r[3] for r in status].count(False) == 1 and len(status) == 4
        table = spark.table(names["long"]).select(*long.columns)
        assert _sorted(table.where(F.col("month") == first)) == _sorted(january)
        assert _sorted(table.where(F.col("month") == last)) == _sorted(reports.long_report(src, month_period(last)))
        assert _sorted(table.where(F.col("month") < first)) == _sorted(long.where(F.col("month") < first))
        again = load()
        assert all(r[3] and r[4] is None for r in again) and load() == again
    finally:
        for name in names.values():
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_warehouse_load_goes_on_when_a_table_cannot_be_created(spark, sf0001):
    src, first = load_sources(spark, sf0001), date(2024, 1, 1)
    name = f"long_{uuid.uuid4().hex}"
    wide, long = read_wide_history(spark, table_path(sf0001, "wide_history")), read_prefix_history(spark, table_path(sf0001, "prefix_history"))
    tables = {"wide": ("no_such_database.wide", wide), "long": (name, long)}
    try:
        rows = {r.report: r for r in pipeline.kpi_warehouse_load(spark, src, first, first, tables, tempfile.mkdtemp(prefix="load-")).collect()}
        assert not rows["wide"].succeeded and "no_such_database" in rows["wide"].reason and rows["wide"].rows == 0
        assert rows["long"].succeeded and rows["long"].rows == spark.table(name).where(F.col("month") == first).count() > 0
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
