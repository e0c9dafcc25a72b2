"""Past reports as they closed, against the monthly report on tables cut back to that time."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carrierkpi.functions.columns import ntz_literal
from carrierkpi.functions.period import add_months, local_midnight_epoch, month_period
from carrierkpi.plans import closed_months, reports
from carrierkpi.profile import LONG_PROFILE
from carrierkpi.sources import schemas
from carrierkpi.sources.tables import Sources, load_sources, read_source, table_path


def tables_at_close(src, log, month):
    """The source tables as they stood when ``month`` closed."""
    following = add_months(month, 1)
    close = ntz_literal(following)
    begun = F.coalesce(F.col("start") < close, F.lit(False))
    latest = Window.partitionBy("mpaid").orderBy(begun.desc(), F.desc("start"), F.desc("id"))
    subs = (
        src.subscriptions.where(F.col("created") < close).dropDuplicates(["id"])
        .withColumn("current", F.when((F.row_number().over(latest) == 1) & begun, 1).otherwise(0))
        .withColumn("unsubscribed", F.when(F.col("unsubscribed") < close, F.col("unsubscribed")))
    )
    seen = log.where(F.col("access") < local_midnight_epoch(following)).groupBy("uid").agg(F.max("access").alias("access"))
    users = src.users.drop("access").join(seen, "uid", "left").na.fill(0, ["access"])
    return Sources(src.accounts, subs, users)


@pytest.mark.parametrize("where", ["sf0001", "odd"])
def test_equals_the_report_on_the_tables_of_that_time(spark, request, where):
    root = request.getfixturevalue(where)
    src = load_sources(spark, root)
    log = read_source(spark, table_path(root, "app_access_log"), schemas.ACCESS_LOG)
    first, last = date(2023, 11, 1), date(2024, 2, 1)
    got = {tuple(r) for r in closed_months.long_report_as_closed(src, log, first, last).collect()}
    want = set()
    for n in range(4):
        month = add_months(first, n)
        want |= {tuple(r) for r in reports.long_report(tables_at_close(src, log, month), month_period(month)).collect()}
    assert got == want and want


def test_a_number_is_held_once_a_year_and_counted_every_month(spark):
    accounts = spark.createDataFrame([(1, None, "591", "x"), (2, None, "591", "x"), (3, None, None, "x")], schemas.ACCOUNTS)
    accounts = accounts.withColumn("partner", F.lit(LONG_PROFILE.partner))
    begin, end = datetime(2021, 11, 3), datetime(2024, 2, 1)
    rows = [(i, i, begin, end, None, 1, 1, begin) for i in (1, 2, 3)]
    src = Sources(accounts, spark.createDataFrame(rows, schemas.SUBSCRIPTIONS), None)
    got = closed_months.chargeable_as_closed(src, date(2024, 6, 1))
    months = [add_months(date(2021, 11, 1), n) for n in range(28)]
    assert {tuple(r) for r in got.collect()} == {(m, *x) for m in months for x in (("591", 1), (None, 0))}
    assert "hashpartitioning(closed_month" not in got._jdf.queryExecution().toString()
