"""Frequent journeys, number ranges, level changes and audience overlaps against plain versions on made-up tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from carrierkpi.plans import audience, history, journeys
from carrierkpi.plans.revenue import billable_months
from carrierkpi.sources import schemas
from carrierkpi.sources.tables import Sources, load_sources


def _subscription(i, account, start, plan, days=30):
    return (i, account, start, start and start + timedelta(days=days), None, 1, plan, start or datetime(2024, 1, 1))


def _patterns(plans):
    return {tuple(plans[i] for i in at) for n in range(2, len(plans) + 1) for at in combinations(range(len(plans)), n)}


@pytest.mark.parametrize("percent", [1, 40])
def test_plan_journeys(spark, percent):
    rng = random.Random(percent)
    accounts = [(i, None, None, rng.choice(["Beta", "beta", "alpha", "beta ", None])) for i in range(120)]
    rows, n = [], 0
    for account, *_ in accounts:
        at = datetime(2023, 1, 1)
        for _ in range(rng.randrange(9)):
            # Several rows of one instant are ordered by id; some lack a start or a plan.
            at += timedelta(hours=rng.choice([0, 5, 30]))
            rows.append(_subscription(n, account, rng.choice([at] * 9 + [None]), rng.choice([1, 1, 3, 4, None])))
            n += 1
    rows += rows[::7]
    src = Sources(spark.createDataFrame(accounts, schemas.ACCOUNTS), spark.createDataFrame(rows, schemas.SUBSCRIPTIONS).repartition(5), None)
    own, followers, total = defaultdict(dict), Counter(), Counter()
    for r in rows:
        if r[2] and r[6]:
            own[r[1]][r[2], r[0]] = r[6]
    for account, _, _, partner in accounts:
        plans = [p for _, p in sorted(own[account].items())]
        plans = [p for i, p in enumerate(plans) if i == 0 or plans[i - 1] != p]
        if partner and len(plans) > 1:
            total[partner.lower()] += 1
            followers.update((partner.lower(), ">".join(map(str, p))) for p in _patterns(plans))
    want = {(*key, n, n / total[key[0]]) for key, n in followers.items() if n >= 5 and 100 * n >= percent * total[key[0]]}
    got = [tuple(r) for r in journeys.plan_journeys(src, percent).collect()]
    assert set(got) == want and len(got) == len(want) > 3


def test_cuts_are_the_cheapest_of_all():
    rng = np.random.default_rng(5)
    for n in (1, 2, 3, 6, 9):
        for _ in range(25):
            values = rng.integers(0, 4, n) + 9.0 * (np.arange(n) >= rng.integers(0, n + 1))

            def cost(cuts):
                return sum(((run - run.mean()) ** 2).sum() for run in np.split(values, cuts)) + len(cuts) * 2 * np.log(n) * values.var()

            every = [c for k in range(n) for c in combinations(range(1, n), k)]
            least = min(map(cost, every))
            want = min((c for c in every if cost(c) <= least + 1e-9), key=lambda c: (len(c), c))
            assert history.best_cuts(values) == list(want)


def test_change_points(spark):
    months = [date(2023, m, 1) for m in range(1, 13)]
    rows = [(m, p, 10 if m.month < 7 else 90, "Chargeable Users") for m in months for p in ("591", None)]
    rows += [(m, "592", 5, "Active Users") for m in months] + [(months[0], "593", None, "Active Users")] + rows[:4]
    got = history.kpi_change_points(spark.createDataFrame(rows, schemas.LONG_REPORT)).collect()
    assert {tuple(r) for r in got} == {(date(2023, 7, 1), p, "Chargeable Users", 10.0, 90.0) for p in ("591", None)}


@pytest.mark.parametrize("bits", [15, 7])
def test_audience_overlap(spark, sf001, monkeypatch, bits):
    monkeypatch.setattr(audience, "SKETCH_BITS", bits)
    src, first, last = load_sources(spark, sf001), date(2024, 3, 1), date(2024, 5, 1)
    accounts = {r.id: (r.partner.lower(), r.msisdn) for r in src.accounts.collect() if r.partner and r.msisdn is not None}
    held = defaultdict(set)
    for r in billable_months(src.subscriptions, last).collect():
        if r.mpaid in accounts:
            partner, number = accounts[r.mpaid]
            held[partner, r.month].add(number)
    months = [date(2024, m, 1) for m in (3, 4, 5)]
    want = {(p, a, b): (held[p, a], held[p, b]) for p in {p for p, _ in held} for a, b in combinations(months, 2) if held[p, a] | held[p, b]}
    got = audience.audience_overlap(audience.audience_summaries(src, first, last), first, last).collect()
    assert {tuple(r)[:3] for r in got} == want.keys() and len(got) == len(want)
    for r in got:
        a, b = want[tuple(r)[:3]]
        # A summary of 2 ** bits hashes is off by about one part in the root of that; small sets are exact.
        error = 0 if len(a | b) < 2**bits else 5 * len(a | b) / 2 ** (bits / 2)
        assert all(abs(x - len(y)) <= error for x, y in zip(tuple(r)[3:], (a & b, a - b, b - a)))


def test_a_month_without_audience(spark):
    src = Sources(
        spark.createDataFrame([(1, None, "591", "beta")], schemas.ACCOUNTS),
        spark.createDataFrame([_subscription(1, 1, datetime(2024, 1, 5), 1, 10)], schemas.SUBSCRIPTIONS), None,
    )
    first, last = date(2023, 12, 1), date(2024, 2, 1)
    got = audience.audience_overlap(audience.audience_summaries(src, first, last), first, last).collect()
    assert {tuple(r)[1:] for r in got} == {
        (date(2023, 12, 1), date(2024, 1, 1), 0.0, 0.0, 1.0), (date(2024, 1, 1), date(2024, 2, 1), 0.0, 1.0, 0.0),
    }
