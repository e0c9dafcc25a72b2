"""Ad-hoc variants of the per-prefix metrics and the three subscriber rosters.

These are the questions people ask next to the monthly report. Each differs
from its report counterpart on purpose (a linked-only count, an inclusive or
exclusive bound, a non-distinct count) and all use the per-prefix profile's
base filter: carrier, live row, plan exclusion.

Rosters return one detail row per user or number. When a group has several
kept rows the roster takes the row with the latest start, then the latest
end, then the smallest number and user id, NULLs last. The pick is an
aggregate (``first_per_group``), so it is deterministic and safe under skew.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import predicates as P
from ..functions.columns import ntz_literal, phone_prefix
from ..functions.period import Period
from ..operators.aggregates import count_unique, count_values, first_per_group
from ..operators.joins import with_subscriptions
from ..profile import LONG_PROFILE, Profile
from ..sources.tables import Sources
from .metrics import Metric, _all, report_rows

ADHOC_METRICS: list[Metric] = [
    Metric("cumulative_users", "Cumilative Users", "uid",
           lambda pr, p: _all(P.is_linked(True), P.started_by(p, inclusive=True))),
    Metric("confirmed_email", "Confirmed Email", "msisdn",
           lambda pr, p: _all(P.is_linked(True), P.not_cancelled(), P.started_by(p, inclusive=False))),
    Metric("new_subscribers", "New Subscribers", "uid",
           lambda pr, p: _all(P.is_linked(True), P.not_cancelled(), P.started_in(p))),
]
ADHOC = {m.name: m for m in ADHOC_METRICS}


def _prefix(profile: Profile):
    return phone_prefix("msisdn", profile.prefix_len).alias("prefix")


def adhoc_count(src: Sources, name: str, period: Period, profile: Profile = LONG_PROFILE) -> DataFrame:
    """Distinct count per prefix for one of the ad-hoc metrics."""
    m = ADHOC[name]
    rows = report_rows(src, profile, m.needs_users).where(m.rule(profile, period))
    return count_unique(rows, m.key, by=[_prefix(profile)])


def adhoc_cancelled_on_join(src: Sources, period: Period, profile: Profile = LONG_PROFILE) -> DataFrame:
    """Cancellation query whose conditions all sit in the join's ``ON`` clause.

    Every account of every carrier is kept; the conditions only decide which
    subscription columns are attached and nothing reads them. The result is
    therefore the distinct numbers per prefix over all accounts, a NULL prefix
    showing 0. Kept because people still run it; the real count is the
    per-prefix report's cancellation metric.
    """
    cond = P.cancelled_in(period, inclusive=True) & P.of_partner(profile.partner) & P.is_current()
    if profile.excluded_plan is not None:
        cond = cond & P.plan_is_not(profile.excluded_plan)
    joined = with_subscriptions(src.accounts, src.subscriptions, on=cond)
    return count_unique(joined, "msisdn", by=[_prefix(profile)])


def adhoc_unconfirmed_rows(src: Sources, period: Period, profile: Profile = LONG_PROFILE) -> DataFrame:
    """Non-distinct count per prefix of unlinked, uncancelled live rows started before E.

    Every joined row with a number counts, so an account with three such rows
    counts three times and an exact repeated row counts again.
    """
    rows = report_rows(src, profile, needs_users=False).where(
        _all(P.is_linked(False), P.not_cancelled(), P.started_by(period, inclusive=False))
    )
    return count_values(rows, "msisdn", by=[_prefix(profile)])


ROSTER_ORDER = [("start", "ts_desc"), ("end", "ts_desc"), ("msisdn", "asc"), ("uid", "asc")]
ACTIVITY_COLUMNS = ["uid", "msisdn", "start", "end", "unsubscribed", "mail"]
BILLING_COLUMNS = ["uid", "msisdn", "start", "end", "unsubscribed"]


def roster_active(src: Sources, period: Period, profile: Profile = LONG_PROFILE) -> DataFrame:
    """One row per user whose latest access falls in the period, with mail."""
    rows = report_rows(src, profile, needs_users=True).where(
        _all(P.not_cancelled(), P.started_by(period, inclusive=True), P.accessed_in(period))
    )
    return first_per_group(rows, ["uid"], ROSTER_ORDER, ACTIVITY_COLUMNS)


def roster_inactive(src: Sources, period: Period, profile: Profile = LONG_PROFILE) -> DataFrame:
    """One row per user whose latest access is before the period (0 included), with mail."""
    rows = report_rows(src, profile, needs_users=True).where(
        _all(P.not_cancelled(), P.started_by(period, inclusive=True), P.accessed_before(period.start_epoch))
    )
    return first_per_group(rows, ["uid"], ROSTER_ORDER, ACTIVITY_COLUMNS)


def roster_chargeable(
    src: Sources, range_start: datetime, range_end: datetime, profile: Profile = LONG_PROFILE
) -> DataFrame:
    """One row per number with uncancelled live cover overlapping [range_start, range_end]."""
    lo = ntz_literal(range_start)
    hi = ntz_literal(range_end)
    rows = report_rows(src, profile, needs_users=False).where(
        P.not_cancelled() & (F.col("start") < hi) & (F.col("end") >= lo)
    )
    order = [("start", "ts_desc"), ("end", "ts_desc"), ("uid", "asc")]
    return first_per_group(rows, ["msisdn"], order, BILLING_COLUMNS)
