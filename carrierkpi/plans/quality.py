"""Source validation: defect counts, orphans, quarantine, de-duplication and shared keys.

These run before the monthly reports to show how much the known defects of
the sources could move a count. All of them are aggregations or anti-joins
that Spark combines map-side; none brings a group to one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Sources

# Carrier codes a clean account may carry, compared after lower-casing.
KNOWN_PARTNERS = ["alpha", "beta", "gamma", "delta"]

DIGITS_ONLY = r"^[0-9]+\z"  # $ would let a final line break pass


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def _long_form(table: str, wide: DataFrame, checks: list[str]) -> DataFrame:
    args = ", ".join(f"'{c}', `{c}`" for c in checks)
    return wide.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(checks)}, {args}) AS (check_name, bad_rows)"),
    )


def distinct_subscriptions(subs: DataFrame) -> DataFrame:
    """One row per subscription id (rows sharing an id are exact copies)."""
    return subs.dropDuplicates(["id"])


ACCOUNT_CHECKS = ["null_msisdn", "msisdn_not_digits", "null_partner", "partner_not_lower_code", "uid_without_user"]
SUBSCRIPTION_CHECKS = ["repeated_ids", "orphan_rows", "null_end", "end_before_start", "null_plan", "late_rows"]
USER_CHECKS = ["null_mail", "placeholder_mail", "zero_access", "null_access"]


def _account_checks(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """One pass over accounts: per-row checks and shared numbers, per number first."""
    known = users.select(F.col("uid").alias("user_uid"), F.lit(True).alias("has_user"))
    rows = accounts.join(known, F.col("uid") == F.col("user_uid"), "left")
    flags = {
        "null_msisdn": F.col("msisdn").isNull(),
        "msisdn_not_digits": F.col("msisdn").isNotNull() & ~F.col("msisdn").rlike(DIGITS_ONLY),
        "null_partner": F.col("partner").isNull(),
        "partner_not_lower_code": F.col("partner").isNotNull() & ~F.col("partner").isin(*KNOWN_PARTNERS),
        "uid_without_user": F.col("uid").isNotNull() & F.col("has_user").isNull(),
    }
    per_number = rows.groupBy("msisdn").agg(
        F.count(F.lit(1)).alias("n"), *[_count_if(cond).alias(name) for name, cond in flags.items()]
    )
    return per_number.agg(
        *[F.sum(name).cast("bigint").alias(name) for name in flags],
        F.sum(F.when(F.col("msisdn").isNotNull() & (F.col("n") >= 2), F.col("n"))).cast("bigint").alias("shared_msisdn"),
    )


def _subscription_checks(subs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Checks over distinct subscription ids (copies counted once)."""
    per_id = subs.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("mpaid").alias("mpaid"),
        F.first("start").alias("start"),
        F.first("end").alias("end"),
        F.first("provider_plan").alias("provider_plan"),
        F.first("created").alias("created"),
    )
    account_ids = accounts.select(F.col("id").alias("account_id"))
    with_account = per_id.join(account_ids, F.col("mpaid") == F.col("account_id"), "left")
    return with_account.agg(
        _count_if(F.col("copies") > 1).alias("repeated_ids"),
        _count_if(F.col("account_id").isNull()).alias("orphan_rows"),
        _count_if(F.col("end").isNull()).alias("null_end"),
        _count_if(F.col("end") < F.col("start")).alias("end_before_start"),
        _count_if(F.col("provider_plan").isNull()).alias("null_plan"),
        _count_if(F.col("created") > F.col("start") + F.expr("INTERVAL 1 DAY")).alias("late_rows"),
    )


def _user_checks(users: DataFrame) -> DataFrame:
    return users.agg(
        _count_if(F.col("mail").isNull()).alias("null_mail"),
        _count_if(F.lower(F.col("mail")).contains("placeholder")).alias("placeholder_mail"),
        _count_if(F.col("access") == 0).alias("zero_access"),
        _count_if(F.col("access").isNull()).alias("null_access"),
    )


def source_quality_report(src: Sources) -> DataFrame:
    """Rows failing each named check, per source table (0 allowed).

    Each table is read once for its own checks; the per-table results are
    turned into rows and stacked.
    """
    accounts = _long_form("mobile_accounts", _account_checks(src.accounts, src.users), ACCOUNT_CHECKS + ["shared_msisdn"])
    subscriptions = _long_form(
        "mobile_subscriptions", _subscription_checks(src.subscriptions, src.accounts), SUBSCRIPTION_CHECKS
    )
    users = _long_form("app_users", _user_checks(src.users), USER_CHECKS)
    return accounts.unionByName(subscriptions).unionByName(users).select(
        "table_name", "check_name", F.coalesce(F.col("bad_rows"), F.lit(0)).cast("bigint").alias("bad_rows")
    )


def orphan_subscriptions(src: Sources) -> DataFrame:
    """Distinct subscription rows whose account does not exist."""
    account_ids = src.accounts.select(F.col("id").alias("account_id"))
    orphans = src.subscriptions.join(account_ids, F.col("mpaid") == F.col("account_id"), "left_anti")
    return distinct_subscriptions(orphans)


def quarantine_reason() -> Column:
    """First failing account check, or NULL for a clean row."""
    n = F.length(F.col("msisdn"))
    bad_number = ~F.col("msisdn").rlike(DIGITS_ONLY) | (n < 8) | (n > 15)
    return (
        F.when(F.col("partner").isNull(), F.lit("null_partner"))
        .when(~F.lower(F.col("partner")).isin(*KNOWN_PARTNERS), F.lit("unknown_partner"))
        .when(F.col("msisdn").isNull(), F.lit("null_msisdn"))
        .when(bad_number, F.lit("bad_msisdn"))
    )


def account_quarantine(accounts: DataFrame) -> DataFrame:
    """Every account with ``reason``: the first failing check, NULL when clean."""
    return accounts.select("id", "uid", "msisdn", "partner", quarantine_reason().alias("reason"))


def write_quarantine(checked: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write clean accounts and quarantined accounts (with reason) to two tables.

    The checks are evaluated once: the checked rows are kept (memory, then
    disk) for the two writes and released afterwards; a lost executor's part
    is recomputed from the scan.
    """
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(accepted_path)
        checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    finally:
        checked.unpersist()


def shared_msisdn_accounts(accounts: DataFrame) -> DataFrame:
    """Numbers (exact text) held by two or more accounts."""
    return (
        accounts.where(F.col("msisdn").isNotNull())
        .groupBy("msisdn")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.count_distinct("uid").alias("users"),
            F.count_distinct(F.lower(F.col("partner"))).alias("partners"),
        )
        .where(F.col("accounts") >= 2)
    )


def shared_uid_accounts(accounts: DataFrame) -> DataFrame:
    """App users linked to two or more carrier accounts."""
    return (
        accounts.where(F.col("uid").isNotNull())
        .groupBy("uid")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.count_distinct("msisdn").alias("numbers"),
            F.count_distinct(F.lower(F.col("partner"))).alias("partners"),
        )
        .where(F.col("accounts") >= 2)
    )


def multiple_current_rows(subs: DataFrame) -> DataFrame:
    """Accounts with two or more distinct live subscription rows."""
    return (
        subs.where(F.col("current") == 1)
        .groupBy("mpaid")
        .agg(
            F.count_distinct("id").alias("current_rows"),
            F.max("start").alias("latest_start"),
            F.count_distinct(F.when(F.col("unsubscribed").isNull(), F.col("id"))).alias("open_rows"),
        )
        .where(F.col("current_rows") >= 2)
    )
