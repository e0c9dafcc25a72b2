"""Interval merging against a brute-force merge, with accounts that are hot on one instant and on many."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from carrierkpi.operators.intervals import account_tenure, coverage_islands, island_openings
from carrierkpi.plans import activity
from carrierkpi.sources import schemas
from carrierkpi.sources.tables import Sources

T0 = datetime(2024, 1, 1)


def _rows():
    rnd = random.Random(5)
    rows, next_id = [], 1
    # Made-up periods: account 1 is hot, with 400 rows starting at one instant
    # (all in one day), so its order must be cut by end and id.
    for _ in range(400):
        rows.append((next_id, 1, T0, T0 + timedelta(hours=rnd.randint(0, 48))))
        next_id += 1
    for _ in range(600):  # account 5 is hot on many instants of few days
        start = T0 + timedelta(minutes=rnd.randint(0, 9000))
        rows.append((next_id, 5, start, start + timedelta(minutes=rnd.randint(0, 25))))
        next_id += 1
    for account in [2, 3, 4, None]:
        t = T0
        for _ in range(rnd.randint(5, 40)):
            gap = rnd.choice([timedelta(0), timedelta(hours=-5), timedelta(days=3), timedelta(seconds=1)])
            start = t + gap
            length = rnd.choice([timedelta(0), timedelta(days=1), timedelta(days=30), timedelta(hours=7)])
            rows.append((next_id, account, start, start + length))
            t = max(t, start + length)
            next_id += 1
    rows.append((next_id, 2, T0, None))  # open period, not counted
    rows.append((next_id + 1, 3, T0 + timedelta(days=5), T0 + timedelta(days=4)))  # ends before it starts
    rows += rows[400:410]  # exact copies
    return rows


def _brute(rows):
    per: dict = {}
    for i, m, s, e in {r for r in rows}:
        if e is None or e < s:
            continue
        per.setdefault(m, []).append((s, e, i))
    islands = {}
    for m, items in per.items():
        items.sort()
        cur = None
        for s, e, i in items:
            if cur and s <= cur[1]:
                cur[1] = max(cur[1], e)
                cur[2].add(i)
            else:
                if cur:
                    islands[(m, cur[0])] = (cur[1], len(cur[2]))
                cur = [s, e, {i}]
        islands[(m, cur[0])] = (cur[1], len(cur[2]))
    return islands


def _frame(spark, rows):
    full = [(i, m, s, e, None, 1, 1, s) for i, m, s, e in rows]
    return spark.createDataFrame(full, schemas.SUBSCRIPTIONS)


def test_islands_match_brute_force(spark):
    rows = _rows()
    got = {
        (r.mpaid, r.island_start): (r.island_end, r.rows)
        for r in coverage_islands(_frame(spark, rows)).collect()
    }
    assert got == _brute(rows)


def test_tenure_and_openings(spark):
    rows = _rows()
    subs = _frame(spark, rows)
    islands = _brute(rows)
    days: dict = {}
    for (m, s), (e, _) in islands.items():
        days[m] = days.get(m, 0.0) + (e - s).total_seconds() / 86400
    got = {r.mpaid: r for r in account_tenure(subs).collect()}
    assert set(got) == {r[1] for r in rows}
    for m, r in got.items():
        assert r.covered_days == pytest.approx(days.get(m, 0.0), abs=1e-9)
        assert r.rows == len({i for i, mm, _, _ in rows if mm == m})
    openings = {
        (r.mpaid, r.island_start) for r in island_openings(subs).collect()
    }
    firsts = {(m, min(s for (mm, s) in islands if mm == m)) for m, _ in islands}
    assert openings == set(islands) - firsts


def test_covered_months_over_many_years(spark):
    spans = [(1, datetime(1969, 11, 5), datetime(1970, 2, 1)), (1, datetime(2019, 12, 31), datetime(2030, 1, 1, 1)),
             (1, datetime(2020, 5, 1), datetime(2020, 7, 1)), (2, datetime(2024, 3, 1), datetime(2024, 3, 1)),
             (3, datetime(2024, 12, 31), datetime(2025, 1, 1))]
    subs = spark.createDataFrame([(i, a, s, e, None, None, None, s) for i, (a, s, e) in enumerate(spans)], schemas.SUBSCRIPTIONS)
    got = activity.account_covered_months(Sources(spark.createDataFrame([], schemas.ACCOUNTS), subs, spark.createDataFrame([], schemas.USERS)))
    assert {tuple(r) for r in got.collect()} == {
        (1, None, date(1969, 11, 1), date(2030, 1, 1), 3 + 122, 723 - 125), (3, None, date(2024, 12, 1), date(2024, 12, 1), 1, 0),
    }
    assert "INTERVAL '1' MONTH" not in got._jdf.queryExecution().toString()  # no row for each month
