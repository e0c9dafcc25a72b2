"""Invoice corrections against the dues of the tables as they were at each closing."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from carrierkpi import jobs
from carrierkpi.functions.columns import ntz_literal
from carrierkpi.functions.period import add_months, months_between
from carrierkpi.plans import revenue
from carrierkpi.sources.tables import Sources, load_sources


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_corrections_equal_the_difference_of_closings(spark, sf0001, odd, where):
    root = {"sf0.001": sf0001, "odd": odd}[where]
    src, prices = load_sources(spark, root), jobs._plan_prices(spark, root)
    first, last = date(2024, 2, 1), date(2024, 4, 1)
    dues = []
    for closing in months_between(add_months(first, -1), last):
        known = src.subscriptions.where(F.col("created") < ntz_literal(add_months(closing, 1)))
        rows = revenue.priced_months(Sources(src.accounts, known, src.users), prices, closing).where("partner_code IS NOT NULL")
        dues.append({(r.month, r.partner_code, r.mpaid): r.price or 0 for r in rows.collect()})
    want = set()
    for closing, before, now in zip(months_between(first, last), dues, dues[1:]):
        changes, owed = defaultdict(list), defaultdict(int)
        for (month, partner, _), due in now.items():
            owed[month, partner] += due
        for key in before.keys() | now.keys():
            if before.get(key, 0) != now.get(key, 0):
                changes[key[:2]].append(now.get(key, 0) - before.get(key, 0))
        want |= {(closing, *key, len(c), sum(c), owed[key]) for key, c in changes.items()}
    got = [tuple(r) for r in revenue.invoice_corrections(src, prices, first, last).collect()]
    assert set(got) == want and len(got) == len(want) > 3
