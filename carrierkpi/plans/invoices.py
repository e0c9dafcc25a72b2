"""What carriers owe for a month: chargeable numbers at their plans' prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import partner_code
from ..functions.period import Period
from ..profile import LONG_PROFILE, Profile
from ..sources.tables import Sources
from .activity import billable_rows


def current_prices(prices: DataFrame, period: Period) -> DataFrame:
    """``price_partner, price_plan, price`` valid on the first day of the month.

    Of several prices from one day the last written (largest id) holds.
    """
    return (
        prices.where(F.col("valid_from") <= F.lit(period.start))
        .groupBy(F.lower("partner").alias("price_partner"), F.col("provider_plan").alias("price_plan"))
        .agg(F.max_by("price", F.struct("valid_from", "id")).alias("price"))
    )


def partner_invoice(src: Sources, prices: DataFrame, period: Period, profile: Profile = LONG_PROFILE) -> DataFrame:
    """``partner_code, provider_plan, numbers, unpriced, amount`` with totals.

    Each number of a carrier is billed once, for the plan of its latest
    chargeable row. A total per carrier has a NULL plan; the grand total, there
    even if nothing is billed, has both NULL. Numbers without an agreed price
    are counted in ``unpriced`` and add 0. Only the short table of carriers and
    plans is summed up again for the totals.
    """
    numbers = (
        billable_rows(src, period, profile).where(F.col("msisdn").isNotNull())
        .groupBy(partner_code().alias("partner_code"), "msisdn")
        .agg(F.max_by("provider_plan", F.struct("start", "sub_id")).alias("provider_plan"))
        .groupBy("partner_code", "provider_plan").agg(F.count(F.lit(1)).alias("numbers"))
    )
    valid = current_prices(prices, period)
    same = (F.col("partner_code") == F.col("price_partner")) & (F.col("provider_plan") == F.col("price_plan"))
    lines = numbers.join(valid, same, "left").select(
        "partner_code", "provider_plan", "numbers",
        F.when(F.col("price").isNull(), F.col("numbers")).otherwise(0).cast("bigint").alias("unpriced"),
        (F.coalesce("price", F.lit(0)) * F.col("numbers")).cast("bigint").alias("amount"),
    )
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("numbers", "unpriced", "amount")]
    no_plan = F.lit(None).cast("int").alias("provider_plan")
    carriers = lines.groupBy("partner_code").agg(*sums).select("partner_code", no_plan, "numbers", "unpriced", "amount")
    total = lines.agg(*sums).select(F.lit(None).cast("string").alias("partner_code"), no_plan, "numbers", "unpriced", "amount")
    return lines.union(carriers).union(total)
