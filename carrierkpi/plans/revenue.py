"""What accounts are worth: billable months at their plans' prices, and how monthly revenue moves."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import partner_code
from ..profile import LONG_PROFILE
from ..sources.tables import Sources


def billed_rows(subs: DataFrame, until: date, excluded_plan: int = LONG_PROFILE.excluded_plan) -> DataFrame:
    """``mpaid, month, provider_plan, latest, created`` of every row and month up to ``until``'s that it bills.

    A row bills the months that its cover overlaps and whose last day has come
    before any cancel request; a month's last day itself does not count as
    cover begun. Of an account's rows the one with the greatest ``latest``
    decides the plan. Rows are expanded only into the months they bill.
    """

    def month_of(column: str) -> Column:
        return F.trunc(F.to_date(column), "month")

    def on_last_day(column: str) -> Column:
        return F.to_date(column) == F.last_day(F.to_date(column))

    begun = F.when(on_last_day("start"), F.add_months(month_of("start"), 1)).otherwise(month_of("start"))
    uncancelled = F.when(on_last_day("unsubscribed"), month_of("unsubscribed")).otherwise(
        F.add_months(month_of("unsubscribed"), -1)
    )
    spans = subs.where(
        (F.col("provider_plan") != excluded_plan) & F.col("start").isNotNull() & F.col("end").isNotNull()
    ).select(
        "mpaid", "provider_plan", F.struct("start", "id").alias("latest"), "created", begun.alias("lo"),
        # least() passes over the NULL of a row without a cancel request.
        F.least(month_of("end"), uncancelled, F.lit(until.replace(day=1))).alias("hi"),
    )
    months = F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    return spans.where("lo <= hi").select("mpaid", months, "provider_plan", "latest", "created")


def billable_months(subs: DataFrame, until: date, excluded_plan: int = LONG_PROFILE.excluded_plan) -> DataFrame:
    """``mpaid, month, provider_plan`` for every month up to ``until``'s in which an account is billable."""
    return billed_rows(subs, until, excluded_plan).groupBy("mpaid", "month").agg(
        F.max_by("provider_plan", "latest").alias("provider_plan")
    )


def price_periods(prices: DataFrame) -> DataFrame:
    """``price_partner, price_plan, price, valid_from, valid_to``: each price until the next one's first day.

    Of several prices from one day the last written (largest id) holds.
    """
    keys = ["price_partner", "price_plan"]
    days = prices.groupBy(
        F.lower("partner").alias("price_partner"), F.col("provider_plan").alias("price_plan"), "valid_from"
    ).agg(F.max_by("price", "id").alias("price"))
    following = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from"))
    return days.select(*keys, "price", "valid_from", following.alias("valid_to"))


def with_prices(months: DataFrame, accounts: DataFrame, prices: DataFrame) -> DataFrame:
    """``months (mpaid, month, provider_plan)`` with ``partner_code`` and ``price``, NULL where none is agreed."""
    carriers = accounts.select(F.col("id").alias("mpaid"), partner_code().alias("partner_code"))
    valid = (
        (F.col("partner_code") == F.col("price_partner")) & (F.col("provider_plan") == F.col("price_plan"))
        & (F.col("month") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("month") < F.col("valid_to")))
    )
    return months.join(carriers, "mpaid").join(price_periods(prices), valid, "left").drop(
        "price_partner", "price_plan", "valid_from", "valid_to"
    )


def priced_months(src: Sources, prices: DataFrame, until: date) -> DataFrame:
    """``mpaid, month, partner_code, price`` of all billable months; ``price`` is NULL where none is agreed."""
    months = with_prices(billable_months(src.subscriptions, until), src.accounts, prices)
    return months.select("mpaid", "month", "partner_code", "price")


def subscriber_lifetime_value(src: Sources, prices: DataFrame, as_of: date) -> DataFrame:
    """One row per account with a subscription row: its carrier, first plan, billable months and their worth.

    Months without an agreed price are counted in ``unpriced_months`` and add
    0. Subscription rows of accounts that no longer exist are left out.
    """
    first = F.struct(F.col("start").isNull().alias("open"), "start", "id")
    plans = src.subscriptions.groupBy("mpaid").agg(F.min_by("provider_plan", first).alias("first_plan"))
    carriers = src.accounts.select(F.col("id").alias("mpaid"), partner_code().alias("partner_code"))
    worth = priced_months(src, prices, as_of).groupBy("mpaid").agg(
        F.count(F.lit(1)).alias("billable_months"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("unpriced_months"),
        F.sum("price").alias("lifetime_value"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("billable_months", "unpriced_months", "lifetime_value")]
    return carriers.join(plans, "mpaid").join(worth, "mpaid", "left").select("mpaid", "partner_code", "first_plan", *counts)


def value_by_first_plan(values: DataFrame) -> DataFrame:
    """Accounts and their lifetime value summed up by carrier and first plan."""
    return values.groupBy("partner_code", "first_plan").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("lifetime_value").alias("lifetime_value")
    )


def revenue_movement(src: Sources, prices: DataFrame, first: date, last: date) -> DataFrame:
    """Opening and closing revenue per month and carrier, and the accounts' changes between them.

    Only months in which an account pays count. Each is compared with the
    account's paying month before it, and one that no paying month follows
    directly is lost in the next month. All earlier months are read, so a
    month's row is the same in every range.
    """
    own = Window.partitionBy("mpaid").orderBy("month")
    paid = priced_months(src, prices, last).where("price > 0").select(
        "partner_code", "month", "price",
        F.lag("month").over(own).alias("earlier"), F.lag("price").over(own).alias("earlier_price"),
        F.lead("month").over(own).alias("later"),
    )
    v, nothing, following = F.col("price"), F.lit(0).cast("bigint"), F.add_months("month", 1)
    p = F.when(F.add_months("earlier", 1) == F.col("month"), F.col("earlier_price")).otherwise(nothing)
    gone = F.col("later").isNull() | (F.col("later") > following)
    changes = F.array(
        F.struct(F.col("month"), p.alias("p"), v.alias("v"), F.col("earlier").isNotNull().alias("known")),
        F.struct(F.when(gone, following).alias("month"), v.alias("p"), nothing.alias("v"), F.lit(True).alias("known")),
    )
    rows = paid.select("partner_code", F.inline(changes)).where(F.col("month").between(F.lit(first), F.lit(last)))

    def total(amount: str, condition: str = "true") -> Column:
        return F.coalesce(F.expr(f"sum({amount}) FILTER (WHERE {condition})"), F.lit(0)).cast("bigint")

    return rows.groupBy("month", "partner_code").agg(
        total("p").alias("opening"),
        total("v", "p = 0 AND NOT known").alias("new"),
        total("v", "p = 0 AND known").alias("returned"),
        total("v - p", "v > p AND p > 0").alias("expansion"),
        total("p - v", "p > v AND v > 0").alias("contraction"),
        total("p", "v = 0").alias("lost"),
        total("v").alias("closing"),
    )


def invoice_corrections(src: Sources, prices: DataFrame, first: date, last: date) -> DataFrame:
    """What each closing of the range adds to or takes back from the dues of every month so far, per carrier.

    A month closes with the rows written by its end. A row that bills an
    earlier month enters that month's dues at the first closing that knows it,
    and counts if it starts later than all rows known before. ``owed`` is the sum
    of all amounts so far, so earlier closings are worked out as well. An
    account's rows are reduced to one per month and closing before they are
    put in order.
    """
    keys = ["mpaid", "month"]
    known = F.greatest("month", F.trunc(F.to_date("created"), "month"))
    rows = billed_rows(src.subscriptions, last).select(*keys, known.alias("closing"), F.struct("latest", "provider_plan").alias("row"))
    rows = rows.where(F.col("closing") <= F.lit(last)).groupBy(*keys, "closing").agg(F.max("row").alias("row"))
    order = Window.partitionBy(*keys).orderBy("closing")
    plans = rows.select(*keys, "closing", F.max("row").over(order)["provider_plan"].alias("provider_plan"))
    dues = with_prices(plans, src.accounts, prices).where(F.col("partner_code").isNotNull()).select(
        *keys, "closing", "partner_code", F.coalesce("price", F.lit(0)).alias("due")
    )
    changes = dues.select("*", (F.col("due") - F.coalesce(F.lag("due").over(order), F.lit(0))).alias("change")).where("change <> 0")
    sums = changes.groupBy(F.col("closing").alias("closing_month"), F.col("month").alias("billed_month"), "partner_code").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("change").alias("amount")
    )
    so_far = Window.partitionBy("billed_month", "partner_code").orderBy("closing_month")
    return sums.select("*", F.sum("amount").over(so_far).alias("owed")).where(F.col("closing_month") >= F.lit(first))
