"""Subscriber activity over time: retention, churn, billing and account summaries.

Queries over a range of months never cross the rows with a list of months.
Each row is expanded only into the months it can qualify for (the months its
cover spans, the month it started, the month it was cancelled), clipped to the
range, and the exact monthly predicate is then applied, so the work grows with
the data and not with rows x months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import predicates as P
from ..functions.columns import ntz_micros, partner_code, phone_prefix, utc_month
from ..functions.period import Period, months_between
from ..operators.aggregates import count_unique
from ..operators.intervals import account_tenure, island_openings
from ..operators.joins import joined_rows, with_subscriptions
from ..profile import LONG_PROFILE, WIDE_PROFILE, Profile
from ..sources.tables import Sources
from .metrics import WIDE, base_filter


def _month_bounds(month: Column) -> tuple[Column, Column]:
    """S and E of the month starting at ``month`` (a date), as ``timestamp_ntz``."""
    s = month.cast("timestamp_ntz")
    e = F.last_day(month).cast("timestamp_ntz")
    return s, e


def _clip(lo: Column, hi: Column, first: date, last: date) -> Column:
    """Months from ``lo`` to ``hi`` (dates, first days), clipped to [first, last]."""
    a = F.greatest(lo, F.lit(first))
    b = F.least(hi, F.lit(last))
    return F.when(a <= b, F.sequence(a, b, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))


def _tagged(kind: str, months: Column) -> Column:
    return F.transform(months, lambda m: F.struct(F.lit(kind).alias("kind"), m.alias("month")))


def _monthly_events(
    rows: DataFrame, first: date, last: date, presence: bool = False, kinds: str = "cnx"
) -> DataFrame:
    """Rows tagged with each month in [first, last] where they are chargeable, new or cancelling.

    ``kind`` is ``c`` (uncancelled cover overlapping the month, ``start < E``
    and ``end >= S``), ``n`` (``S <= start < E``) or ``x`` (``S <= unsubscribed < E``).
    Each row is expanded once, into the concatenation of its candidate months
    of each kind, so the scan and the join upstream run once. With
    ``presence`` every row also gives one ``p`` event in the first month, so a
    group with rows but no event in the range still appears. ``kinds`` limits
    the events produced.
    """
    first, last = first.replace(day=1), last.replace(day=1)
    start_m = F.trunc("start", "month")
    unsub_m = F.trunc("unsubscribed", "month")
    empty = F.array().cast("array<date>")
    charge = F.when(
        F.col("unsubscribed").isNull() & F.col("end").isNotNull() & F.col("start").isNotNull(),
        _clip(start_m, F.trunc("end", "month"), first, last),
    ).otherwise(empty)
    new = F.when(F.col("start").isNotNull(), _clip(start_m, start_m, first, last)).otherwise(empty)
    cancel = F.when(F.col("unsubscribed").isNotNull(), _clip(unsub_m, unsub_m, first, last)).otherwise(empty)
    tags = [_tagged(k, months) for k, months in (("c", charge), ("n", new), ("x", cancel)) if k in kinds]
    if presence:
        tags.append(_tagged("p", F.array(F.lit(first))))
    candidates = F.concat(*tags)
    events = rows.select("*", F.explode(candidates).alias("_e")).select(
        "*", F.col("_e.kind").alias("kind"), F.col("_e.month").alias("month")
    ).drop("_e")
    s, e = _month_bounds(F.col("month"))
    ok = (
        ((F.col("kind") == "c") & (F.col("start") < e) & (F.col("end") >= s))
        | ((F.col("kind") == "n") & (F.col("start") >= s) & (F.col("start") < e))
        | ((F.col("kind") == "x") & (F.col("unsubscribed") >= s) & (F.col("unsubscribed") < e))
        | (F.col("kind") == "p")
    )
    return events.where(ok)


def _distinct_kind(kind: str) -> Column:
    return F.expr(f"count(DISTINCT msisdn) FILTER (WHERE kind = '{kind}')")


def partner_monthly_summary(src: Sources, first: date, last: date) -> DataFrame:
    """Chargeable, new and cancelling numbers per carrier code and month, all plans.

    Every carrier code with a live row gets a row for every month of the
    range, with zeros where nothing happened. Distinct (month, carrier, kind,
    number) tuples are formed first, shuffled on all four columns so a large
    carrier is spread out, and counted per carrier and month; the small grid of
    carriers and months adds the zeros.
    """
    rows = (
        with_subscriptions(src.accounts, src.subscriptions)
        .where(P.is_current() & F.col("partner").isNotNull())
        .select(partner_code().alias("partner_code"), "msisdn", "start", "end", "unsubscribed")
    )
    tuples = _monthly_events(rows, first, last, presence=True).select(
        "month", "partner_code", "kind", "msisdn"
    ).distinct()
    kinds = [("c", "chargeable"), ("n", "new"), ("x", "cancelling")]
    counts = tuples.groupBy("partner_code", "month").agg(
        *[F.count(F.when(F.col("kind") == k, F.col("msisdn"))).alias(name) for k, name in kinds]
    )
    months = F.array(*[F.lit(m) for m in months_between(first, last)])
    grid = counts.select("partner_code").distinct().select("partner_code", F.explode(months).alias("month"))
    return grid.join(counts, ["partner_code", "month"], "left").select(
        "month", "partner_code", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for _, name in kinds]
    )


def churn_rate_by_prefix(src: Sources, first: date, last: date, profile: Profile = LONG_PROFILE) -> DataFrame:
    """Per month and prefix: cancelled and chargeable numbers of the per-prefix report, and their ratio."""
    rows = joined_rows(src.accounts, src.subscriptions).where(base_filter(profile)).select(
        phone_prefix("msisdn", profile.prefix_len).alias("prefix"), "msisdn", "start", "end", "unsubscribed"
    )
    events = _monthly_events(rows, first, last, kinds="cx")
    out = events.groupBy("month", "prefix").agg(
        _distinct_kind("x").alias("cancelled"), _distinct_kind("c").alias("chargeable")
    )
    return out.select(
        "month", "prefix", "cancelled", "chargeable",
        F.when(F.col("chargeable") > 0, F.col("cancelled") / F.col("chargeable")).cast("double").alias("rate"),
    )


def access_recency_histogram(src: Sources, period: Period) -> DataFrame:
    """Distinct linked users by carrier code and whole calendar months since their latest access."""
    users = src.users.select(F.col("uid").alias("user_uid"), "access")
    pairs = src.accounts.where(F.col("uid").isNotNull() & F.col("partner").isNotNull()).join(
        users, F.col("uid") == F.col("user_uid"), "inner"
    )
    s = period.start
    am = utc_month("access")
    idle = F.when(
        F.col("access").isNotNull() & (F.col("access") != 0),
        F.lit(s.year * 12 + s.month - 1) - (F.year(am) * 12 + F.month(am) - 1),
    ).cast("int")
    return pairs.groupBy(partner_code().alias("partner_code"), idle.alias("months_idle")).agg(
        F.count_distinct("uid").alias("users")
    )


def accounts_by_partner_prefix(accounts: DataFrame, prefix_len: int = 3) -> DataFrame:
    """Accounts, distinct numbers and linked accounts per carrier code and prefix."""
    return accounts.groupBy(
        partner_code().alias("partner_code"), phone_prefix("msisdn", prefix_len).alias("prefix")
    ).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_distinct("msisdn").alias("numbers"),
        F.count("uid").alias("linked"),
    )


def _chargeable_rows(src: Sources, period: Period) -> DataFrame:
    return with_subscriptions(src.accounts, src.subscriptions).where(
        P.is_current() & P.not_cancelled() & P.overlaps(period, inclusive=False)
    )


def plan_mix_by_prefix(src: Sources, period: Period, profile: Profile = LONG_PROFILE) -> DataFrame:
    """Chargeable numbers per prefix and provider plan, the excluded plan included."""
    rows = _chargeable_rows(src, period).where(P.of_partner(profile.partner))
    return count_unique(
        rows, "msisdn", by=[phone_prefix("msisdn", profile.prefix_len).alias("prefix"), "provider_plan"], alias="numbers"
    )


def double_billed_numbers(src: Sources, period: Period) -> DataFrame:
    """Numbers chargeable through two or more distinct subscription rows in the month."""
    rows = _chargeable_rows(src, period).where(F.col("msisdn").isNotNull())
    return (
        rows.groupBy("msisdn")
        .agg(
            F.count_distinct("id").alias("accounts"),
            F.count_distinct("sub_id").alias("rows"),
            F.count_distinct(partner_code()).alias("partners"),
        )
        .where(F.col("rows") >= 2)
    )


def billable_rows(src: Sources, period: Period, profile: Profile = LONG_PROFILE) -> DataFrame:
    """Chargeable account and subscription rows of all carriers, without the excluded plan."""
    rows = _chargeable_rows(src, period).where(F.col("partner").isNotNull())
    if profile.excluded_plan is not None:
        rows = rows.where(P.plan_is_not(profile.excluded_plan))
    return rows


def partner_billing_extract(src: Sources, period: Period, profile: Profile = LONG_PROFILE) -> DataFrame:
    """Every chargeable number per carrier code, with its accounts, rows and first start."""
    return billable_rows(src, period, profile).groupBy(partner_code().alias("partner_code"), "msisdn").agg(
        F.count_distinct("id").alias("accounts"),
        F.count_distinct("sub_id").alias("subscriptions"),
        F.min("start").alias("first_start"),
    )


def write_billing_extract(extract: DataFrame, path: str) -> None:
    """One extract folder per carrier code (``carrier=<code>``), replaced on rerun.

    The code stays a column of the files too, as a folder name cannot hold an
    empty text.

    The extract is written as it comes out of its aggregate, spread over
    (carrier, number), so a carrier with most numbers is written by many
    tasks; sorting each task's rows by carrier keeps one file open at a time.
    """
    keyed = extract.withColumn("carrier", F.col("partner_code"))
    keyed.sortWithinPartitions("carrier").write.mode("overwrite").partitionBy("carrier").parquet(path)


def placeholder_mail_roster(src: Sources, period: Period, profile: Profile = WIDE_PROFILE) -> DataFrame:
    """Covered accounts of the wide profile whose user still has a placeholder email."""
    rule = WIDE["placeholder_email"].rule(profile, period)
    rows = joined_rows(src.accounts, src.subscriptions, src.users).where(base_filter(profile) & rule)
    return rows.select("id", "uid", "msisdn", "mail").dropDuplicates(["id"])


def late_row_restatement(subs: DataFrame) -> DataFrame:
    """Months with subscription rows written after the month had closed."""
    rows = subs.select("id", "mpaid", "created", F.trunc("start", "month").alias("month"))
    late = rows.where(F.col("created") >= F.add_months(F.col("month"), 1).cast("timestamp_ntz"))
    return late.groupBy("month").agg(
        F.count_distinct("id").alias("late_rows"),
        F.count_distinct("mpaid").alias("accounts"),
        F.max("created").alias("last_created"),
    )


def cohort_retention(subs: DataFrame) -> DataFrame:
    """Accounts of each first-subscription month still covered k months later.

    The cohort of an account is the month of its earliest start (open rows
    included). A counted row ``[start, end)`` covers month M when
    ``start < first day of M+1`` and ``end > first day of M``. Months run to
    the month of the table's latest start; retained may be 0.
    """
    last = subs.agg(F.trunc(F.max("start"), "month").alias("last_month"))
    cohorts = subs.where(F.col("mpaid").isNotNull()).groupBy("mpaid").agg(
        F.trunc(F.min("start"), "month").alias("cohort")
    )
    covered = covered_months(subs)
    retained = covered.join(cohorts, "mpaid").groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("retained")
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_month = last.first()["last_month"]
    if last_month is None:
        return sizes.select(
            "cohort", F.lit(0).alias("months_after"), "cohort_size", F.lit(0).cast("bigint").alias("retained")
        ).where(F.lit(False))
    grid = sizes.where(F.col("cohort") <= F.lit(last_month)).select(
        "cohort", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(F.lit(last_month), "cohort").cast("int"))).alias("months_after"),
    ).withColumn("month", F.add_months("cohort", F.col("months_after")))
    out = grid.join(retained, ["cohort", "month"], "left")
    return out.select(
        "cohort", F.col("months_after").cast("int"), "cohort_size",
        F.coalesce(F.col("retained"), F.lit(0)).cast("bigint").alias("retained"),
    )


def approx_tenure_quantiles(src: Sources, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of covered days per account, by carrier code."""
    tenure = account_tenure(src.subscriptions).select(F.col("mpaid"), "covered_days")
    accounts = src.accounts.where(F.col("partner").isNotNull()).select("id", partner_code().alias("partner_code"))
    per_account = accounts.join(tenure, F.col("id") == F.col("mpaid"), "inner")
    q = F.percentile_approx("covered_days", [0.5, 0.9, 0.99], accuracy)
    return per_account.groupBy("partner_code").agg(q.alias("q")).select(
        "partner_code",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_distinct_numbers_by_partner(src: Sources, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct numbers per carrier code among accounts with a subscription row."""
    # De-duplicate the subscribed accounts first: a semi join cannot split a
    # hot key on its right side, but the distinct keys are one row each.
    subscribed_ids = src.subscriptions.select(F.col("mpaid")).distinct()
    subscribed = src.accounts.join(subscribed_ids, F.col("id") == F.col("mpaid"), "left_semi").where(
        F.col("partner").isNotNull()
    )
    return subscribed.groupBy(partner_code().alias("partner_code")).agg(
        F.approx_count_distinct("msisdn", rsd).cast("double").alias("numbers_estimate")
    )


def audit_sample_chargeable(
    src: Sources, period: Period, k: int = 20, seed: int = 7, profile: Profile = LONG_PROFILE, salts: int = 64
) -> DataFrame:
    """A uniform sample of min(k, n) chargeable numbers per prefix.

    Numbers are ranked by a seeded hash, and each prefix keeps its k lowest.
    The top k is found in two rounds: first within (prefix, hash bucket)
    groups, then among the at most ``salts * k`` survivors of each prefix, so
    a prefix holding most numbers is still ranked by many tasks.
    """
    rows = joined_rows(src.accounts, src.subscriptions).where(
        base_filter(profile) & P.not_cancelled() & P.overlaps(period, inclusive=False) & F.col("msisdn").isNotNull()
    )
    population = rows.select(phone_prefix("msisdn", profile.prefix_len).alias("prefix"), "msisdn").distinct()
    ranked = population.select(
        "prefix", "msisdn", F.xxhash64("msisdn", F.lit(seed)).alias("r")
    ).withColumn("salt", F.pmod(F.col("r"), F.lit(salts)))
    w1 = Window.partitionBy("prefix", "salt").orderBy("r", "msisdn")
    first = ranked.withColumn("n1", F.row_number().over(w1)).where(F.col("n1") <= k)
    w2 = Window.partitionBy("prefix").orderBy("r", "msisdn")
    return first.withColumn("n2", F.row_number().over(w2)).where(F.col("n2") <= k).select("prefix", "msisdn")


def reactivations_by_month(src: Sources) -> DataFrame:
    """Accounts whose cover resumed after a real gap, per month of the restart and carrier code.

    Islands are the merged periods of ``coverage_islands``; every island after
    an account's first is a reactivation, its gap the time since the previous
    island ended. One row per (month, partner_code): reactivations, distinct
    accounts and the mean gap in days. Accounts without a partner are left out.
    """
    openings = island_openings(src.subscriptions)
    accounts = src.accounts.where(F.col("partner").isNotNull()).select(
        F.col("id").alias("account_id"), partner_code().alias("partner_code")
    )
    rows = openings.join(accounts, F.col("mpaid") == F.col("account_id"), "inner")
    gap_days = (ntz_micros("island_start") - ntz_micros("previous_end")) / F.lit(86_400_000_000.0)
    return rows.groupBy(F.trunc("island_start", "month").alias("month"), "partner_code").agg(
        F.count(F.lit(1)).alias("reactivations"),
        F.count_distinct("mpaid").alias("accounts"),
        F.avg(gap_days).alias("mean_gap_days"),
    )


# Months that are held as the bits of one number.
BITS = 60


def _cover_spans(subs: DataFrame) -> DataFrame:
    """``mpaid, m0, m1``: the months in which each counted row's cover begins and ends."""
    return subs.where(
        F.col("end").isNotNull() & F.col("start").isNotNull() & F.col("mpaid").isNotNull()
    ).select(
        "mpaid",
        F.trunc("start", "month").alias("m0"),
        F.trunc(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"), "month").alias("m1"),
    )


def covered_months(subs: DataFrame) -> DataFrame:
    """Distinct ``(mpaid, month)`` pairs where a counted row covers the month.

    A row with an end covers month M when ``start < first day of M+1`` and
    ``end > first day of M``: from the month of start to the month of the
    instant just before end. Each row expands only into its own months.
    """
    rows = _cover_spans(subs)
    months = F.when(
        F.col("m0") <= F.col("m1"), F.sequence("m0", "m1", F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))
    return rows.select("mpaid", F.explode(months).alias("month")).distinct()


def _months_with_cover(subs: DataFrame) -> DataFrame:
    """``mpaid, first_month, last_month, covered_months``: :func:`covered_months` counted per account.

    The months of five years are the bits of one number, so an account needs
    one or two small rows instead of a row for each month.
    """
    begin = F.lit("1970-01-01").cast("date")
    spans = _cover_spans(subs).where("m0 <= m1").select(
        "mpaid", "m0", "m1", *[F.months_between(m, begin).cast("bigint").alias(n) for m, n in (("m0", "lo"), ("m1", "hi"))]
    )
    part = F.sequence(F.floor(F.col("lo") / BITS), F.floor(F.col("hi") / BITS))
    parts = spans.select("mpaid", "m0", "m1", "lo", "hi", F.explode(part).alias("part"))
    low = F.greatest(F.col("lo") - F.col("part") * BITS, F.lit(0)).cast("int")
    high = F.least(F.col("hi") - F.col("part") * BITS, F.lit(BITS - 1)).cast("int")
    bits = parts.select("mpaid", "part", "m0", "m1", low.alias("low"), high.alias("high")).withColumn(
        "bits", F.expr("shiftleft(shiftleft(1L, high - low + 1) - 1L, low)")
    )
    return bits.groupBy("mpaid", "part").agg(F.min("m0").alias("m0"), F.max("m1").alias("m1"), F.bit_or("bits").alias("bits")).groupBy(
        "mpaid"
    ).agg(
        F.min("m0").alias("first_month"), F.max("m1").alias("last_month"),
        F.sum(F.bit_count("bits").cast("bigint")).alias("covered_months"),
    )


def account_covered_months(src: Sources) -> DataFrame:
    """Per account: first and last covered month, months with cover and months without inside that span.

    A lifetime view of each carrier account: how long it has been a
    subscriber and how often its cover lapsed. Accounts join their carrier
    code (NULL when the account row is missing or has no partner).
    """
    per_account = _months_with_cover(src.subscriptions)
    accounts = src.accounts.select(F.col("id").alias("account_id"), partner_code().alias("partner_code"))
    joined = per_account.join(accounts, F.col("mpaid") == F.col("account_id"), "left")
    span = F.months_between(F.col("last_month"), F.col("first_month")).cast("bigint") + F.lit(1)
    return joined.select(
        "mpaid", "partner_code", "first_month", "last_month", "covered_months",
        (span - F.col("covered_months")).alias("lapsed_months"),
    )
