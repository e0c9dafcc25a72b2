"""Report periods.

A report month is described by S, its first day, and E, its last day, both at
00:00. The comparisons in the metrics use these two instants exactly as the
monthly reports always have: ``start < E`` leaves out the month's last day
and ``start <= E`` only admits E's midnight. Latest-access times are Unix
seconds, so each bound is also available as epoch seconds in the profile's
time zone, which lets Spark compare the raw column (and push the bound into
the Parquet scan) instead of converting every row.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import ntz_literal


@dataclass(frozen=True)
class Period:
    """First day ``start`` and last day ``end`` of a report month, and its zone."""

    start: date
    end: date
    tz: str = "UTC"

    @property
    def start_ts(self) -> datetime:
        return datetime(self.start.year, self.start.month, self.start.day)

    @property
    def end_ts(self) -> datetime:
        return datetime(self.end.year, self.end.month, self.end.day)

    @property
    def start_epoch(self) -> int:
        return local_midnight_epoch(self.start, self.tz)

    @property
    def end_epoch(self) -> int:
        return local_midnight_epoch(self.end, self.tz)

    def s(self) -> Column:
        """S as a ``timestamp_ntz`` literal."""
        return ntz_literal(self.start_ts)

    def e(self) -> Column:
        """E as a ``timestamp_ntz`` literal."""
        return ntz_literal(self.end_ts)

    def month(self) -> Column:
        """S as a ``date`` literal, the value stored in the KPI tables."""
        return F.lit(self.start).cast("date")


@dataclass(frozen=True)
class MonthColumn:
    """The bounds of a :class:`Period` in UTC, taken row by row from a column of months' first days."""

    name: str

    def s(self) -> Column:
        return F.col(self.name).cast("timestamp_ntz")

    def e(self) -> Column:
        return F.last_day(self.name).cast("timestamp_ntz")

    @property
    def start_epoch(self) -> Column:
        return F.unix_date(self.name).cast("bigint") * 86_400

    @property
    def end_epoch(self) -> Column:
        return F.unix_date(F.last_day(self.name)).cast("bigint") * 86_400

    def month(self) -> Column:
        return F.col(self.name)


def local_midnight_epoch(day: date, tz: str = "UTC") -> int:
    """Unix seconds of 00:00 on ``day`` in time zone ``tz``."""
    zone = timezone.utc if tz.upper() == "UTC" else ZoneInfo(tz)
    return int(datetime(day.year, day.month, day.day, tzinfo=zone).timestamp())


def month_bounds(as_of: date) -> tuple[date, date]:
    """First and last day of the month that contains ``as_of``."""
    last = calendar.monthrange(as_of.year, as_of.month)[1]
    return as_of.replace(day=1), as_of.replace(day=last)


def month_period(as_of: date, tz: str = "UTC") -> Period:
    """The report period (S, E) of ``as_of``'s month."""
    s, e = month_bounds(as_of)
    return Period(s, e, tz)


def add_months(day: date, n: int) -> date:
    """First day of the month ``n`` months after ``day``'s month."""
    index = day.year * 12 + (day.month - 1) + n
    return date(index // 12, index % 12 + 1, 1)


def months_between(first: date, last: date) -> list[date]:
    """First days of every month from ``first``'s month to ``last``'s, inclusive."""
    start = first.replace(day=1)
    stop = last.replace(day=1)
    out = []
    while start <= stop:
        out.append(start)
        start = add_months(start, 1)
    return out
