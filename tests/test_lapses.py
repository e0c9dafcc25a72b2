"""Lapse alerts: any order of arrival, late rows and restarts give the alerts of the whole table."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from carrierkpi.sources import schemas
from carrierkpi.sources.tables import load_sources
from carrierkpi.streaming import lapses
from carrierkpi.streaming.lapses import run_lapse_alerts
from carrierkpi.streaming.lapses_sql import LAPSE_ALERTS

from sqlcheck import assert_same, duck


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_alerts_equal_sql_in_any_order_and_across_a_restart(spark, sf0001, odd, where):
    root = {"sf0.001": sf0001, "odd": odd}[where]
    src, work = load_sources(spark, root), tempfile.mkdtemp(prefix="lapses-")
    landing, sink, checkpoint = (os.path.join(work, x) for x in ("landing", "sink", "checkpoint"))
    parts = src.subscriptions.randomSplit([0.3, 0.4, 0.3], seed=3)
    parts[0].coalesce(1).write.parquet(landing)
    run_lapse_alerts(spark, landing, src.accounts, sink, checkpoint)
    for part in (*parts[1:], parts[0].limit(50)):
        part.coalesce(1).write.mode("append").parquet(landing)
    got = run_lapse_alerts(spark, landing, src.accounts, sink, checkpoint, max_files_per_trigger=1)
    assert got.count() > 0
    assert_same(got, duck(root), LAPSE_ALERTS)
    assert_same(run_lapse_alerts(spark, landing, src.accounts, sink, checkpoint), duck(root), LAPSE_ALERTS)


def test_a_late_renewal_withdraws_an_alert(spark):
    work = tempfile.mkdtemp(prefix="lapses-")
    landing, sink, checkpoint = (os.path.join(work, x) for x in ("landing", "sink", "checkpoint"))
    accounts = spark.createDataFrame([(1, None, "591", None), (2, None, "591", None), (3, None, None, None)], schemas.ACCOUNTS)

    def land(*rows):
        table = [(i, account, None, end, None, None, None, created) for i, account, end, created in rows]
        spark.createDataFrame(table, schemas.SUBSCRIPTIONS).write.mode("append").parquet(landing)
        return {tuple(r) for r in run_lapse_alerts(spark, landing, accounts, sink, checkpoint).collect()}

    def day(n: int) -> datetime:
        return datetime(2024, 1, n, 6)

    first = ("591", day(10), day(13))
    assert land((1, 1, day(10), day(1)), (2, 3, day(10), day(12))) == set()  # not due yet
    assert land((3, 1, day(20), day(13))) == {first}  # written when the alert was due: too late
    assert land((4, 2, day(15), day(12)), (5, 3, None, day(30))) == {("591", day(20), day(23))}  # the other account renewed in time
    assert land((6, 1, None, day(22))) == set()  # cover without an end


def test_changes_of_a_batch_need_no_python_per_number(spark):
    day = lapses.DAY
    ends = [("1", 10 * day, day, 0), ("1", 20 * day, 14 * day, 0), ("1", 15 * day, 12 * day, 1), ("1", 10 * day, day, 1),
            ("2", 10 * day, day, 1), ("3", 10 * day, day, 0), ("3", lapses.OPEN, 5 * day, 1)]
    got = lapses.alert_changes(spark.createDataFrame(ends, "msisdn string, ended bigint, written bigint, batch bigint"), 1, 3 * day)
    assert {tuple(r) for r in got.collect()} == {("1", 10 * day, -1), ("2", 10 * day, 1), ("3", 10 * day, -1)}
    assert "Python" not in got._jdf.queryExecution().toString() and "Pandas" not in got._jdf.queryExecution().toString()
