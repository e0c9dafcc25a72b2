"""Lifetime value and revenue movement against a month-by-month count over made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta

from carrierkpi.functions.period import add_months, month_period, months_between
from carrierkpi.plans import revenue
from carrierkpi.sources import schemas
from carrierkpi.sources.tables import Sources

MONTHS = months_between(date(2023, 12, 1), date(2024, 6, 1))
PRICES = [
    (1, "BETA", 1, date(2023, 1, 1), 500), (2, "beta", 1, date(2024, 2, 1), 700), (3, "beta", 1, date(2024, 2, 1), 300),
    (4, "beta", 3, date(2024, 1, 15), 40), (5, "alpha", 1, date(2023, 1, 1), None), (6, "alpha", 3, date(2023, 1, 1), 9),
    (7, "alpha", 3, date(2024, 4, 1), 0), (8, "beta", 2, date(2023, 1, 1), 99),
]
ACCOUNTS = [(n, None, None, ("beta", "Beta", "alpha", None, "beta ")[n % 5]) for n in range(1, 16)]


def made_up_rows():
    rng = random.Random(5)
    days = [datetime(2023, 12, 1) + timedelta(days=d) for d in range(200)]
    edges = [datetime.combine(f(m), datetime.min.time()) for m in MONTHS for f in (lambda m: m, lambda m: month_period(m).end)]

    def instant(none=0.1):
        return None if rng.random() < none else rng.choice(days + edges * 6)

    rows = []
    for n in range(90):
        start = instant()
        end = start and start + timedelta(days=rng.choice([-5, 0, 20, 31, 80]))
        rows.append((n, rng.randint(1, 17), start, end, instant(0.7), rng.randint(0, 1), rng.choice([1, 1, 2, 3, 3, None]), days[0]))
    return rows + rows[:20]


def value_of(account, month, rows):
    """(billable, price) of an account's month."""
    s, e = month_period(month).start_ts, month_period(month).end_ts
    due = [r for r in rows if r[1] == account[0] and r[6] not in (2, None) and r[2] and r[3]
           and r[2] < e and r[3] >= s and (r[4] is None or r[4] >= e)]
    if not due:
        return False, None
    plan = max(due, key=lambda r: (r[2], r[0]))[6]
    valid = [p for p in PRICES if account[3] and p[1].lower() == account[3].lower() and p[2] == plan and p[3] <= month]
    return True, max(valid, key=lambda p: (p[3], p[0]))[4] if valid else None


def sources(spark, rows):
    return Sources(spark.createDataFrame(ACCOUNTS, schemas.ACCOUNTS), spark.createDataFrame(rows, schemas.SUBSCRIPTIONS), None)


def test_lifetime_value(spark):
    rows = made_up_rows()
    want = set()
    for account in ACCOUNTS:
        own = [r for r in rows if r[1] == account[0]]
        if own:
            first = min(own, key=lambda r: (r[2] is None, r[2] or datetime.min, r[0]))[6]
            prices = [price for due, price in (value_of(account, m, rows) for m in MONTHS[:-1]) if due]
            want.add((account[0], account[3] and account[3].lower(), first, len(prices), prices.count(None), sum(filter(None, prices))))
    values = revenue.subscriber_lifetime_value(sources(spark, rows), spark.createDataFrame(PRICES, schemas.PLAN_PRICES), date(2024, 5, 9))
    assert {tuple(r) for r in values.collect()} == want
    assert sum(r.lifetime_value for r in revenue.value_by_first_plan(values).collect()) == sum(w[5] for w in want) > 0


def test_revenue_movement(spark):
    rows = made_up_rows()
    first, last = MONTHS[2], MONTHS[-1]
    sums = {}
    for account in ACCOUNTS:
        values = [value_of(account, m, rows)[1] or 0 for m in MONTHS]
        for n, month in enumerate(MONTHS):
            v, p = values[n], values[n - 1] if n else 0
            if first <= month <= last and (v or p):
                kind = ("lost" if not v else "expansion" if v > p > 0 else "contraction" if p > v else "same" if p else
                        "returned" if any(values[:n]) else "new")
                sums.setdefault((month, account[3].lower()), Counter()).update({"opening": p, "closing": v, kind: abs(v - p)})
    names = ["opening", "new", "returned", "expansion", "contraction", "lost", "closing"]
    src, prices = sources(spark, rows), spark.createDataFrame(PRICES, schemas.PLAN_PRICES)
    got = {tuple(r) for r in revenue.revenue_movement(src, prices, first, last).collect()}
    assert got == {(*key, *[c[n] for n in names]) for key, c in sums.items()}
    assert all(any(c[n] for c in sums.values()) for n in names)
    later = revenue.revenue_movement(src, prices, add_months(first, 2), last).collect()
    assert {tuple(r) for r in later} == {g for g in got if g[0] >= add_months(first, 2)}
