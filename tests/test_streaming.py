"""Streaming jobs: after all rows have landed the result equals the batch report,
also across a stop and restart and with late and repeated rows."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from carrierkpi import jobs
from carrierkpi.sources import schemas
from carrierkpi.sources.tables import load_sources
from carrierkpi.streaming import subscriptions as streams


def _land(df, folder):
    df.write.mode("append").parquet(folder)


def _sorted(df):
    return sorted(tuple(r) for r in df.fillna("<null>").collect())


def test_long_report_survives_restart_and_repeats(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, sink, ckpt = (os.path.join(work, x) for x in ("landing", "sink", "ckpt"))
    src = load_sources(spark, sf001)
    subs = src.subscriptions
    period = jobs.period(spark)
    median = subs.select(F.percentile_approx(F.col("id"), 0.5)).first()[0]
    early, late = subs.where(F.col("id") <= median), subs.where(F.col("id") > median)
    _land(early, landing)
    first = streams.run_long_report(spark, landing, src.accounts, src.users, period, sink, ckpt)
    first.count()
    # Rows written long after their start arrive in the second batch, some twice.
    _land(late, landing)
    _land(late.limit(200), landing)
    second = streams.run_long_report(spark, landing, src.accounts, src.users, period, sink, ckpt)
    assert _sorted(second) == _sorted(jobs.long_report(spark, sf001))
    again = streams.run_long_report(spark, landing, src.accounts, src.users, period, sink, ckpt)
    assert _sorted(again) == _sorted(second)


def test_command_line_stream_once(spark, sf001):
    from carrierkpi.__main__ import main

    work = tempfile.mkdtemp(prefix="stream-cli-")
    landing, sink = os.path.join(work, "landing"), os.path.join(work, "sink")
    load_sources(spark, sf001).subscriptions.write.parquet(landing)
    args = ["stream", sf001, landing, "--as-of", "2024-06-15", "--sink", sink,
            "--checkpoint", os.path.join(work, "ckpt"), "--once"]
    assert main(args) == 0
    spark.conf.unset("carrierkpi.as_of")
    got = streams.long_report_from_sink(spark, sink, jobs.period(spark))
    assert _sorted(got) == _sorted(jobs.long_report(spark, sf001))


def test_daily_counts_equal_batch(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-")
    src = load_sources(spark, odd)
    landing = os.path.join(work, "landing")
    src.subscriptions.repartition(4).write.parquet(landing)
    got = streams.run_daily(
        spark, landing, src.accounts, "unsubscribed", "requests", os.path.join(work, "sink"),
        os.path.join(work, "ckpt"), max_files_per_trigger=1,
    )
    rows = src.subscriptions.join(src.accounts.where(F.col("partner").isNotNull()), F.col("mpaid") == src.accounts["id"])
    want = (
        rows.where(F.col("unsubscribed").isNotNull())
        .groupBy(F.to_date("unsubscribed").alias("day"), F.lower("partner").alias("partner_code"))
        .agg(F.count_distinct(src.subscriptions["id"]).alias("requests"), F.count_distinct("mpaid").alias("accounts"))
    )
    assert _sorted(got) == _sorted(want.select("day", "partner_code", "requests", "accounts"))


def test_late_and_repeated_rows_add_only_what_is_new_and_nothing_stays_in_memory(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, sink, ckpt = (os.path.join(work, x) for x in ("landing", "sink", "ckpt"))
    accounts = spark.createDataFrame([(1, None, "591", "Beta"), (2, None, "592", "beta"), (3, None, "593", None)], schemas.ACCOUNTS)

    def land(*rows):
        table = [(i, account, start, None, None, None, None, datetime(2024, 5, 1)) for i, account, start in rows]
        _land(spark.createDataFrame(table, schemas.SUBSCRIPTIONS), landing)
        got = streams.run_daily(spark, landing, accounts, "start", "new_rows", sink, ckpt)
        return {(r.day.isoformat(), r.partner_code): (r.new_rows, r.accounts) for r in got.collect()}

    march, april = datetime(2024, 3, 9, 23), datetime(2024, 4, 1)
    assert land((1, 1, march), (1, 1, march), (2, 3, march)) == {("2024-03-09", "beta"): (1, 1)}
    assert land((3, 1, april), (4, 2, None)) == {("2024-03-09", "beta"): (1, 1), ("2024-04-01", "beta"): (1, 1)}
    assert land((1, 1, march), (5, 1, march), (6, 2, march)) == {("2024-03-09", "beta"): (3, 2), ("2024-04-01", "beta"): (1, 1)}
    assert not any(folder.endswith("state") for folder, _, _ in os.walk(ckpt))
