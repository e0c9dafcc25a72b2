"""KPI-table sinks: month replacement, deletion, CSV publishing and loading."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from carrierkpi.sources import schemas
from carrierkpi.sources.kpi_tables import delete_month, read_kpi_table, replace_month, stage, write_kpi_table
from carrierkpi.sources.report_files import load_report_csv, publish_report, read_report_csv, report_csv_path

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def _rows(spark, rows):
    return spark.createDataFrame(rows, schemas.LONG_REPORT)


def _table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="kpi-"), "t")
    # Made-up history: repeats, a NULL prefix, a NULL count and the text None.
    rows = [
        (MAY, "591", 10, "Active Users"),
        (MAY, "591", 10, "Active Users"),
        (MAY, None, 0, "Active Users"),
        (MAY, "None", None, "Cancelled Users"),
        (JUNE, "591", 3, "Active Users"),
        (JUNE, "502", 4, "Chargeable Users"),
    ]
    write_kpi_table(_rows(spark, rows), path, schemas.LONG_REPORT)
    return path


def _sorted(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_replace_month_keeps_other_months_and_is_idempotent(spark):
    path = _table(spark)
    before_may = _sorted(read_kpi_table(spark, path, schemas.LONG_REPORT).where(F.col("month") == MAY))
    new = _rows(spark, [(JUNE, "595", 7, "Active Users"), (JUNE, None, 0, "Cancelled Users")])
    for _ in range(2):
        replace_month(spark, path, new, JUNE, schemas.LONG_REPORT)
    t = read_kpi_table(spark, path, schemas.LONG_REPORT)
    assert _sorted(t.where(F.col("month") == MAY)) == before_may
    june = _sorted(t.where(F.col("month") == JUNE))
    assert [(r.prefix, r.subscribers, r.metric) for r in june] == [("595", 7, "Active Users"), (None, 0, "Cancelled Users")]


def test_empty_report_clears_only_its_month(spark):
    path = _table(spark)
    replace_month(spark, path, _rows(spark, []), JUNE, schemas.LONG_REPORT)
    t = read_kpi_table(spark, path, schemas.LONG_REPORT)
    assert t.where(F.col("month") == JUNE).count() == 0
    assert t.where(F.col("month") == MAY).count() == 4


def test_delete_month_twice_equals_once_and_missing_month_is_noop(spark):
    path = _table(spark)
    delete_month(spark, path, MAY, schemas.LONG_REPORT)
    delete_month(spark, path, MAY, schemas.LONG_REPORT)
    delete_month(spark, path, date(2020, 1, 1), schemas.LONG_REPORT)
    t = read_kpi_table(spark, path, schemas.LONG_REPORT)
    assert t.count() == 2 and t.where(F.col("month") == MAY).count() == 0
    assert os.path.isdir(path)


def test_failed_computation_keeps_old_rows(spark):
    path = _table(spark)
    broken = _rows(spark, [(JUNE, "591", 1, "Active Users")]).select(
        "month", "prefix", F.assert_true(F.lit(False)).cast("bigint").alias("subscribers"), "metric"
    )
    with pytest.raises(Exception):
        staged = stage(spark, broken, os.path.join(tempfile.mkdtemp(), "s"), schemas.LONG_REPORT)
        replace_month(spark, path, staged, JUNE, schemas.LONG_REPORT)
    assert read_kpi_table(spark, path, schemas.LONG_REPORT).where(F.col("month") == JUNE).count() == 2


def test_publish_writes_headerless_quoted_csv_and_replaces(spark):
    root = tempfile.mkdtemp(prefix="pub-")
    # Made-up report row whose label holds a comma and a quote.
    rows = _rows(
        spark, [(JUNE, None, 5, "Active Users"), (JUNE, "591", 7, 'odd, "label"'), (JUNE, " 59 ", 2, "Active Users")]
    )
    publish_report(rows, root, "beta", JUNE)
    publish_report(rows, root, "beta", JUNE)
    path = report_csv_path(root, "beta", JUNE)
    assert path.endswith("beta_Reporting/beta_report_2024-06-01.csv")
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    lines = sorted(open(parts[0]).read().splitlines())
    assert lines == ["2024-06-01, 59 ,2,Active Users", '2024-06-01,591,7,"odd, ""label"""', "2024-06-01,None,5,Active Users"]
    back = sorted(r.prefix for r in read_report_csv(spark, path).collect())
    assert back == [" 59 ", "591", "None"]


def test_load_appends_by_position_and_keeps_none_text(spark):
    root = tempfile.mkdtemp(prefix="pub-")
    path = _table(spark)
    publish_report(_rows(spark, [(JUNE, None, 5, "Active Users")]), root, "beta", JUNE)
    load_report_csv(spark, report_csv_path(root, "beta", JUNE), path)
    load_report_csv(spark, report_csv_path(root, "beta", JUNE), path)
    t = read_kpi_table(spark, path, schemas.LONG_REPORT)
    assert t.count() == 8
    assert t.where((F.col("prefix") == "None") & (F.col("month") == JUNE)).count() == 2


@pytest.mark.parametrize(
    "line",
    ["2024-06-01,591,5", "2024-06-01,591,5,Active Users,extra", "2024-13-01,591,5,Active Users", "2024-06-01,591,5.5,Active Users"],
)
def test_malformed_file_fails_whole_load(spark, line):
    folder = tempfile.mkdtemp(prefix="bad-")
    with open(os.path.join(folder, "part-00000.csv"), "w") as f:
        f.write("2024-06-01,502,1,Active Users\n" + line + "\n")
    path = _table(spark)
    with pytest.raises(Exception):
        load_report_csv(spark, folder, path)
    assert read_kpi_table(spark, path, schemas.LONG_REPORT).count() == 6
    with pytest.raises(Exception):
        read_report_csv(spark, folder).collect()


def test_date_typed_sources_read_as_midnight(spark):
    from carrierkpi.sources.tables import read_source

    folder = tempfile.mkdtemp(prefix="src-")
    path = os.path.join(folder, "mobile_subscriptions.parquet")
    # Made-up rows whose time columns are stored as plain dates.
    spark.createDataFrame(
        [(1, 2, date(2024, 1, 5), None, date(2024, 2, 1), 1, 1, date(2024, 1, 5))],
        "id bigint, mpaid bigint, start date, end date, unsubscribed date, current int, provider_plan int, created date",
    ).write.parquet(path)
    row = read_source(spark, path, schemas.SUBSCRIPTIONS).first()
    assert str(row.start) == "2024-01-05 00:00:00" and row.end is None
    assert read_source(spark, path, schemas.SUBSCRIPTIONS).schema == schemas.SUBSCRIPTIONS


def test_command_line_run_and_refresh(spark, sf001):
    from carrierkpi.__main__ import main
    from carrierkpi.sources.tables import read_prefix_history, read_wide_history, table_path

    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["run", "long_chargeable", sf001, "--as-of", "2024-06-15", "--output", os.path.join(out, "lc")]) == 0
    assert spark.read.parquet(os.path.join(out, "lc")).columns == ["prefix", "subscribers"]
    wide, long = os.path.join(out, "wide"), os.path.join(out, "long")
    write_kpi_table(read_wide_history(spark, table_path(sf001, "wide_history")), wide, schemas.WIDE_REPORT)
    write_kpi_table(read_prefix_history(spark, table_path(sf001, "prefix_history")), long, schemas.LONG_REPORT)
    code = main(["refresh", sf001, "--as-of", "2024-06-15", "--wide-table", wide, "--long-table", long,
                 "--publish-root", os.path.join(out, "pub")])
    spark.conf.unset("carrierkpi.as_of")
    assert code == 0
    assert os.path.isdir(report_csv_path(os.path.join(out, "pub"), "alpha", JUNE))


def test_catalog_table_source(spark, sf001):
    from carrierkpi.sources.tables import read_source

    spark.read.parquet(os.path.join(sf001, "app_users.parquet")).createOrReplaceTempView("users_snapshot")
    df = read_source(spark, "table:users_snapshot", schemas.USERS)
    assert df.schema == schemas.USERS and df.count() == 12001


@pytest.mark.parametrize("line", ["2024-06-01,591,,Active Users", ",591,5,Active Users", "2024-06-01,591,5,", ""])
def test_empty_fields_and_blank_lines_fail_whole_load(spark, line):
    # Deliberately broken lines.
    folder = tempfile.mkdtemp(prefix="bad-")
    with open(os.path.join(folder, "part-00000.csv"), "w") as f:
        f.write("2024-06-01,502,1,Active Users\n" + line + "\n2024-06-01,503,1,Active Users\n")
    path = _table(spark)
    with pytest.raises(Exception):
        load_report_csv(spark, folder, path)
    assert read_kpi_table(spark, path, schemas.LONG_REPORT).count() == 6


def test_table_without_any_month_left_reads_as_empty(spark):
    path = tempfile.mkdtemp(prefix="kpi-") + "/t"
    write_kpi_table(_rows(spark, [(JUNE, "502", 5, "Active Users")]), path, schemas.LONG_REPORT)
    delete_month(spark, path, JUNE, schemas.LONG_REPORT)
    assert read_kpi_table(spark, path, schemas.LONG_REPORT).count() == 0


def test_rows_of_another_month_are_refused(spark):
    path = _table(spark)
    before = _sorted(read_kpi_table(spark, path, schemas.LONG_REPORT))
    with pytest.raises(ValueError):
        replace_month(spark, path, _rows(spark, [(MAY, "502", 5, "Active Users")]), JUNE, schemas.LONG_REPORT)
    assert _sorted(read_kpi_table(spark, path, schemas.LONG_REPORT)) == before


def test_catalog_table_as_target(spark):
    name = "kpi_catalog_target"
    target = f"table:{name}"
    try:
        write_kpi_table(_rows(spark, [(MAY, "502", 5, "Active Users"), (JUNE, "502", 6, "Active Users")]), target, schemas.LONG_REPORT)
        replace_month(spark, target, _rows(spark, [(JUNE, "503", 7, "Active Users")]), JUNE, schemas.LONG_REPORT)
        assert {(r.month, r.prefix) for r in read_kpi_table(spark, target, schemas.LONG_REPORT).collect()} == {(MAY, "502"), (JUNE, "503")}
        root = tempfile.mkdtemp(prefix="pub-")
        publish_report(_rows(spark, [(JUNE, "504", 5, "Active Users")]), root, "beta", JUNE)
        load_report_csv(spark, report_csv_path(root, "beta", JUNE), target)
        assert read_kpi_table(spark, target, schemas.LONG_REPORT).count() == 3
        delete_month(spark, target, JUNE, schemas.LONG_REPORT)
        assert [r.month for r in read_kpi_table(spark, target, schemas.LONG_REPORT).collect()] == [MAY]
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
