"""Invoices and active users on small made-up tables with rows worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timezone

from carrierkpi.functions.period import month_period
from carrierkpi.plans.invoices import partner_invoice
from carrierkpi.plans.usage import monthly_active_users
from carrierkpi.sources import schemas
from carrierkpi.sources.tables import Sources

MAY, JUNE, JULY = datetime(2024, 5, 20), datetime(2024, 6, 10), datetime(2024, 7, 5)


def test_invoice(spark):
    accounts = [(1, None, "591", "Beta"), (2, None, "591", "beta"), (3, None, "592", "beta"), (4, None, None, "beta"),
                (5, None, "593", None), (6, None, "594", "alpha"), (7, None, "595", "beta")]
    subs = [
        (1, 1, MAY, JULY, None, 1, 1, MAY), (2, 2, JUNE, JULY, None, 1, 3, MAY),  # one number: the later row's plan 3
        (2, 2, JUNE, JULY, None, 1, 3, MAY),  # a repeated row
        (3, 3, MAY, JULY, None, 1, 1, MAY), (4, 4, MAY, JULY, None, 1, 1, MAY), (5, 5, MAY, JULY, None, 1, 1, MAY),
        (6, 6, MAY, JULY, None, 1, 4, MAY), (7, 7, MAY, JULY, None, 1, 2, MAY), (8, 7, MAY, JULY, JUNE, 1, 1, MAY),
    ]
    prices = [(1, "BETA", 1, date(2024, 1, 1), 500), (2, "beta", 1, date(2024, 6, 1), 700), (3, "beta", 1, date(2024, 6, 1), 600),
              (4, "beta", 1, date(2024, 6, 2), 900), (5, "beta", 3, date(2024, 1, 1), 40), (6, "alpha", 4, date(2024, 1, 1), None)]
    src = Sources(spark.createDataFrame(accounts, schemas.ACCOUNTS), spark.createDataFrame(subs, schemas.SUBSCRIPTIONS), None)
    table = spark.createDataFrame(prices, schemas.PLAN_PRICES)
    period = month_period(date(2024, 6, 15))
    assert {tuple(r) for r in partner_invoice(src, table, period).collect()} == {
        ("beta", 1, 1, 0, 600), ("beta", 3, 1, 0, 40), ("alpha", 4, 1, 1, 0),
        ("beta", None, 2, 0, 640), ("alpha", None, 1, 1, 0), (None, None, 3, 1, 640),
    }
    nothing = Sources(src.accounts, src.subscriptions.limit(0), None)
    assert [tuple(r) for r in partner_invoice(nothing, table, period).collect()] == [(None, None, 0, 0, 0)]


def test_monthly_active_users(spark):
    def at(month: int, day: int, hour: int = 0) -> int:
        return int(datetime(2024, month, day, hour, tzinfo=timezone.utc).timestamp())

    log = [(1, at(1, 1)), (1, at(1, 1)), (1, at(2, 28, 23)), (1, at(4, 2)), (2, at(2, 29)), (2, at(3, 30, 23)), (3, at(2, 5)), (9, at(2, 5))]
    accounts = [(1, 1, None, "A"), (2, 1, None, "a"), (3, 1, None, "b"), (4, 2, None, "a"), (5, 3, None, None), (6, None, None, "a")]
    frames = spark.createDataFrame(accounts, schemas.ACCOUNTS), spark.createDataFrame(log, schemas.ACCESS_LOG)
    got = monthly_active_users(*frames, date(2024, 2, 1), date(2024, 4, 1)).collect()
    assert {(r.month.month, *r[1:]) for r in got} == {
        (2, "a", 1, 0, 1, 0, 0), (2, "b", 1, 0, 1, 0, 0),
        (3, "a", 1, 1, 0, 0, 1), (3, "b", 0, 0, 0, 0, 1),
        (4, "a", 1, 0, 0, 1, 1), (4, "b", 1, 0, 0, 1, 0),
    }
