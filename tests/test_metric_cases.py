"""Hand-built one-account cases: which metrics count the account after each change.

The fused reports must agree with the stand-alone metrics, and each change pins
one boundary: inclusive and exclusive bounds, NULL handling, case folding and
the access tests.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from carrierkpi.functions.period import local_midnight_epoch, month_period
from carrierkpi.plans import metrics, reports
from carrierkpi.profile import LONG_PROFILE, WIDE_PROFILE
from carrierkpi.sources import schemas
from carrierkpi.sources.tables import Sources

AS_OF = date(2024, 1, 15)
S, E = datetime(2024, 1, 1), datetime(2024, 1, 31)
BASE = {
    "uid": 10,
    "msisdn": "5511999990000",
    "start": datetime(2023, 12, 10),
    "end": datetime(2024, 3, 1),
    "unsubscribed": None,
    "current": 1,
    "provider_plan": 1,
    # Made-up address for the test.
    "mail": "someone@mail.example",
    "access": local_midnight_epoch(date(2024, 1, 10)),
}

WIDE_IDS = {f"W{i + 1}": m.name for i, m in enumerate(metrics.WIDE_METRICS)}
LONG_IDS = {f"L{i + 1}": m.label for i, m in enumerate(metrics.LONG_METRICS)}

CASES = [
    ({}, "W1 W2 W5 W7 W8 L1 L2 L6 L8"),
    ({"start": S}, "W1 W2 W3 W5 W7 W8 L1 L2 L3 L6 L8"),
    ({"start": E}, "W1 W2 W7 W8 L2"),
    ({"start": datetime(2024, 1, 31, 12)}, "W7 W8"),
    ({"end": None}, "W1 W7 W8 L1 L2 L6"),
    ({"unsubscribed": S}, "W1 W4 L1 L4"),
    ({"unsubscribed": E}, "W1 L1"),
    ({"provider_plan": None}, "W1 W2 W5 W7 W8"),
    ({"current": 0}, ""),
    ({"uid": None}, "L1 L5 L8"),
    ({"mail": None}, "W1 W5 L1 L2 L6 L8"),
    ({"mail": "someone@PLACEHOLDER.example"}, "W1 W5 W6 L1 L2 L6 L8"),
    ({"access": 0}, "W1 W2 W5 W8 L1 L2 L7 L8"),
    ({"access": local_midnight_epoch(date(2024, 1, 31))}, "W1 W2 W5 L1 L2 L8"),
    ({"msisdn": "5011999990000"}, "W7 W8 L1 L2 L6 L8"),
]


def _sources(spark, partner: str, change: dict) -> Sources:
    v = {**BASE, **change}
    accounts = spark.createDataFrame([(1, v["uid"], v["msisdn"], partner)], schemas.ACCOUNTS)
    subs = spark.createDataFrame(
        [(100, 1, v["start"], v["end"], v["unsubscribed"], v["current"], v["provider_plan"], datetime(2023, 12, 10))],
        schemas.SUBSCRIPTIONS,
    )
    users = spark.createDataFrame([(10, v["mail"], v["access"])], schemas.USERS)
    return Sources(accounts, subs, users)


def _counted(spark, change: dict) -> set[str]:
    p = month_period(AS_OF)
    wide = reports.wide_report(_sources(spark, "ALPHA", change), p, WIDE_PROFILE).first()
    out = {wid for wid, name in WIDE_IDS.items() if wide[name] > 0}
    long_rows = reports.long_report(_sources(spark, "beta", change), p, LONG_PROFILE).collect()
    labels = {r.metric for r in long_rows if r.subscribers > 0}
    out |= {lid for lid, label in LONG_IDS.items() if label in labels}
    return out


@pytest.mark.parametrize("change, expected", CASES, ids=[str(c) for c, _ in CASES])
def test_one_account(spark, change, expected):
    assert _counted(spark, change) == set(expected.split())


@pytest.mark.parametrize("change", [{}, {"uid": None}, {"access": 0}], ids=["base", "unlinked", "never_opened"])
def test_fused_equals_standalone(spark, change):
    p = month_period(AS_OF)
    wide_src = _sources(spark, "alpha", change)
    fused = reports.wide_report(wide_src, p, WIDE_PROFILE).first()
    for m in metrics.WIDE_METRICS:
        assert metrics.wide_metric(wide_src, m, p).first()[0] == fused[m.name]
    long_src = _sources(spark, "beta", change)
    fused_long = {(r.prefix, r.metric): r.subscribers for r in reports.long_report(long_src, p).collect()}
    single = {}
    for m in metrics.LONG_METRICS:
        for r in metrics.long_metric(long_src, m, p).collect():
            single[(r.prefix, m.label)] = r.subscribers
    assert fused_long == single


def test_empty_input(spark):
    p = month_period(AS_OF)
    src = Sources(
        spark.createDataFrame([], schemas.ACCOUNTS),
        spark.createDataFrame([], schemas.SUBSCRIPTIONS),
        spark.createDataFrame([], schemas.USERS),
    )
    wide = reports.wide_report(src, p).collect()
    assert len(wide) == 1 and wide[0].month == date(2024, 1, 1)
    assert all(wide[0][c] == 0 for c in schemas.WIDE_COUNTS)
    assert reports.long_report(src, p).count() == 0


def test_null_prefix_with_null_keys_gives_zero(spark):
    p = month_period(AS_OF)
    src = _sources(spark, "beta", {"msisdn": None})
    rows = {r.metric: (r.prefix, r.subscribers) for r in reports.long_report(src, p).collect()}
    assert rows["Chargeable Users"] == (None, 0)
    assert rows["Cumilative Users"] == (None, 0)


def test_repeated_subscription_rows_change_nothing(spark):
    p = month_period(AS_OF)
    src = _sources(spark, "beta", {})
    doubled = Sources(src.accounts, src.subscriptions.unionByName(src.subscriptions), src.users)
    once = sorted(tuple(r) for r in reports.long_report(src, p).collect())
    twice = sorted(tuple(r) for r in reports.long_report(doubled, p).collect())
    assert once == twice


def test_duplicate_subscription_row_changes_only_row_count(spark):
    from carrierkpi.plans import adhoc

    p = month_period(AS_OF)
    src = _sources(spark, "beta", {"uid": None})
    doubled = Sources(src.accounts, src.subscriptions.unionByName(src.subscriptions), src.users)

    def everything(s):
        out = {"long": sorted(map(tuple, reports.long_report(s, p).collect()))}
        for name in ("cumulative_users", "confirmed_email", "new_subscribers"):
            out[name] = sorted(map(tuple, adhoc.adhoc_count(s, name, p).collect()))
        out["cancelled_on_join"] = sorted(map(tuple, adhoc.adhoc_cancelled_on_join(s, p).collect()))
        out["rows"] = sorted(map(tuple, adhoc.adhoc_unconfirmed_rows(s, p).collect()))
        return out

    once, twice = everything(src), everything(doubled)
    assert {k for k in once if once[k] != twice[k]} == {"rows"}
    assert twice["rows"] == [("551", 2)]
