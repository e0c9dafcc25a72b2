"""Report periods, literals and time arithmetic that must not depend on time zones."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from carrierkpi.functions.columns import access_date, ntz_literal, ntz_micros, ntz_seconds_between, utc_month
from carrierkpi.functions.period import add_months, local_midnight_epoch, month_bounds, month_period, months_between


@pytest.mark.parametrize(
    "as_of, first, last",
    [
        (date(2024, 2, 10), date(2024, 2, 1), date(2024, 2, 29)),
        (date(2023, 2, 28), date(2023, 2, 1), date(2023, 2, 28)),
        (date(2024, 12, 31), date(2024, 12, 1), date(2024, 12, 31)),
        (date(2024, 1, 1), date(2024, 1, 1), date(2024, 1, 31)),
    ],
)
def test_month_bounds(as_of, first, last):
    assert month_bounds(as_of) == (first, last)


def test_epochs_and_month_arithmetic():
    p = month_period(date(2024, 1, 15))
    assert (p.start_epoch, p.end_epoch) == (1704067200, 1706659200)
    assert local_midnight_epoch(date(2024, 1, 1), "America/Sao_Paulo") == 1704067200 + 3 * 3600
    assert add_months(date(2024, 11, 30), 2) == date(2025, 1, 1)
    assert months_between(date(2024, 11, 5), date(2025, 2, 1)) == [
        date(2024, 11, 1), date(2024, 12, 1), date(2025, 1, 1), date(2025, 2, 1)
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_wall_clock_arithmetic_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.range(1).select(
            ntz_micros(ntz_literal(datetime(2024, 3, 10, 1, 30, 0, 123456))).alias("m"),
            ntz_seconds_between(ntz_literal(datetime(2024, 3, 10, 1, 30)), ntz_literal(datetime(2024, 3, 10, 3, 30))).alias("d"),
            access_date(F.lit(1706659199)).alias("day"),
            utc_month(F.lit(1706659200)).alias("month"),
            ntz_literal(date(2024, 6, 1)).cast("string").alias("lit"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.m == 1710034200123456
    assert row.d == 7200.0
    assert row.day == date(2024, 1, 30)
    assert row.month == date(2024, 1, 1)
    assert row.lit == "2024-06-01 00:00:00"
