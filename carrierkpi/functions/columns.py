"""Derived columns shared by the reports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def phone_prefix(col: str | Column = "msisdn", n: int = 3) -> Column:
    """First ``n`` characters of the number as stored: its country code.

    NULL stays NULL, so numbers without a value form their own group.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, n)


def partner_code(col: str | Column = "partner") -> Column:
    """Carrier code folded to lower case but not trimmed ('beta ' stays apart)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)


def access_date(col: str | Column = "access") -> Column:
    """Unix seconds as the UTC calendar date, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(c / F.lit(86400)).cast("int"))


def ntz_literal(value: datetime | date) -> Column:
    """A wall-clock ``timestamp_ntz`` literal.

    Built from ISO text: a Python ``datetime`` literal would be converted
    through the Python process's local time zone and then the session's.
    """
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_month(col: str | Column = "access") -> Column:
    """First day of the UTC calendar month of a Unix-seconds column.

    Computed with integer arithmetic on days since the epoch, so the result
    does not depend on the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    days = F.floor(c / F.lit(86400)).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def ntz_micros(col: str | Column) -> Column:
    """Wall-clock microseconds since 1970-01-01 00:00 of a ``timestamp_ntz`` column.

    Built from the date and time fields, so it never passes through a time
    zone: two wall-clock times an hour apart are always 3,600,000,000 apart,
    whatever the session time zone and its daylight-saving rules.
    """
    c = F.col(col) if isinstance(col, str) else col
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (F.hour(c) * 60 + F.minute(c)).cast("long")
    micros = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    return days * F.lit(86_400_000_000) + minutes * F.lit(60_000_000) + micros


def ntz_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Wall-clock seconds from ``start`` to ``end`` (both ``timestamp_ntz``), with fractions."""
    return (ntz_micros(end) - ntz_micros(start)) / F.lit(1_000_000.0)


def ntz_from_micros(col: str | Column) -> Column:
    """The wall-clock time of :func:`ntz_micros`, back as ``timestamp_ntz``."""
    c = F.col(col) if isinstance(col, str) else col
    seconds = c.cast("decimal(20, 0)") / F.lit(1_000_000).cast("decimal(7, 0)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18, 6)"))
