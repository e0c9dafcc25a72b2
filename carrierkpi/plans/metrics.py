"""The sixteen monthly metrics, defined once as data.

A metric is a name, the stored label, the account column whose distinct
non-NULL values it counts (``msisdn`` or ``uid``) and a rule: a predicate
over the joined rows for a profile and a period. The stand-alone queries and
the fused reports evaluate the very same rules, so they cannot drift apart.

The rules reproduce what the monthly reports have always computed, including
their quirks: ``start < E`` drops the month's last day while ``start <= E``
admits only E's midnight; "not opened" tests ``access < E`` and therefore
includes every user who did open the app; the one-row report's access metrics
have no dial-prefix or start test; "confirmed email" means a real mail in the
one-row report but a linked account in the per-prefix report.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from ..functions import predicates as P
from ..functions.columns import phone_prefix
from ..functions.period import Period
from ..operators.aggregates import count_unique
from ..operators.joins import joined_rows
from ..profile import LONG_PROFILE, WIDE_PROFILE, Profile
from ..sources.tables import Sources

Rule = Callable[[Profile, Period], Column]


@dataclass(frozen=True)
class Metric:
    name: str
    label: str
    key: str
    rule: Rule
    needs_users: bool = False


def _all(*cols: Column) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


# One-row report. Every rule also requires a linked account; all but the two
# access metrics require the dial prefix.
def _wide(profile: Profile, *rest: Column, dial: bool = True) -> Column:
    parts = [P.is_linked(True)]
    if dial and profile.dial_prefix is not None:
        parts.append(P.dials(profile.dial_prefix))
    return _all(*parts, *rest)


WIDE_METRICS: list[Metric] = [
    Metric("total_users", "total_users", "uid",
           lambda pr, p: _wide(pr, P.started_by(p, inclusive=True))),
    Metric("confirmed_email", "confirmed_email", "msisdn",
           lambda pr, p: _wide(pr, P.not_cancelled(), P.overlaps(p, inclusive=True),
                               P.real_mail(pr.mail_marker)), needs_users=True),
    Metric("new_users", "new_users", "uid",
           lambda pr, p: _wide(pr, P.started_in(p))),
    Metric("cancelled", "cancelled", "msisdn",
           lambda pr, p: _wide(pr, P.cancelled_in(p))),
    Metric("chargeable", "chargeable", "msisdn",
           lambda pr, p: _wide(pr, P.not_cancelled(), P.overlaps(p, inclusive=False))),
    Metric("placeholder_email", "placeholder_email", "msisdn",
           lambda pr, p: _wide(pr, P.not_cancelled(), P.overlaps(p, inclusive=True),
                               P.placeholder_mail(pr.mail_marker)), needs_users=True),
    Metric("opened_app", "opened_app", "uid",
           lambda pr, p: _wide(pr, P.not_cancelled(), P.real_mail(pr.mail_marker),
                               P.accessed_in(p), dial=False), needs_users=True),
    Metric("not_opened_app", "not_opened_app", "uid",
           lambda pr, p: _wide(pr, P.not_cancelled(), P.real_mail(pr.mail_marker),
                               P.accessed_before(p.end_epoch), dial=False), needs_users=True),
]

# Per-prefix report, with the labels exactly as they are stored in the KPI table.
LONG_METRICS: list[Metric] = [
    Metric("cumulative_users", "Cumilative Users", "msisdn",
           lambda pr, p: P.started_by(p, inclusive=False)),
    Metric("confirmed_email", "Confirmed Email", "msisdn",
           lambda pr, p: _all(P.is_linked(True), P.not_cancelled(), P.started_by(p, inclusive=True))),
    Metric("new_subscribers", "New Subscribers", "uid",
           lambda pr, p: _all(P.not_cancelled(), P.started_in(p))),
    Metric("cancelled", "Cancelled Users", "msisdn",
           lambda pr, p: P.cancelled_in(p)),
    Metric("unconfirmed_email", "Unconfirmed Email Address", "msisdn",
           lambda pr, p: _all(P.is_linked(False), P.not_cancelled(), P.started_by(p, inclusive=False))),
    Metric("active", "Active Users", "msisdn",
           lambda pr, p: _all(P.not_cancelled(), P.started_by(p, inclusive=False), P.accessed_in(p)),
           needs_users=True),
    Metric("inactive", "Inactive/ Not Opened", "msisdn",
           lambda pr, p: _all(P.not_cancelled(), P.started_by(p, inclusive=True),
                              P.accessed_before(p.start_epoch)), needs_users=True),
    Metric("chargeable", "Chargeable Users", "msisdn",
           lambda pr, p: _all(P.not_cancelled(), P.overlaps(p, inclusive=False))),
]

WIDE = {m.name: m for m in WIDE_METRICS}
LONG = {m.name: m for m in LONG_METRICS}


def base_filter(profile: Profile, partner: bool = True) -> Column:
    """Rows of the profile's carrier, live subscription rows, plan exclusion."""
    parts = [P.is_current()]
    if partner:
        parts.insert(0, P.of_partner(profile.partner))
    if profile.excluded_plan is not None:
        parts.append(P.plan_is_not(profile.excluded_plan))
    return _all(*parts)


def report_rows(src: Sources, profile: Profile, needs_users: bool) -> DataFrame:
    """Joined rows that pass the profile's base filter.

    The filter sits above the left joins on purpose: a NULL-padded account
    without subscription rows fails ``current = 1`` and is dropped, exactly
    as in a ``WHERE`` clause, and Catalyst then plans an inner join with the
    filters pushed into both scans.
    """
    rows = joined_rows(src.accounts, src.subscriptions, src.users if needs_users else None)
    return rows.where(base_filter(profile))


def wide_metric(src: Sources, metric: Metric, period: Period, profile: Profile = WIDE_PROFILE) -> DataFrame:
    """One row with one column: the metric's distinct count (0 on empty input)."""
    rows = report_rows(src, profile, metric.needs_users).where(metric.rule(profile, period))
    return count_unique(rows, metric.key, alias=metric.name)


def long_metric(src: Sources, metric: Metric, period: Period, profile: Profile = LONG_PROFILE) -> DataFrame:
    """One row per phone prefix with a kept row: ``prefix, subscribers``."""
    rows = report_rows(src, profile, metric.needs_users).where(metric.rule(profile, period))
    return count_unique(rows, metric.key, by=[phone_prefix("msisdn", profile.prefix_len).alias("prefix")])
