"""Joins of the three source tables.

Every report starts from the same shape: each account joined to each of its
subscription rows (``mpaid = id``) and to its app user (``uid``), both left
joins. The output columns are unambiguous: the subscription's own key becomes
``sub_id`` and the user's key is dropped, so ``uid`` is always the account's.

When a later filter reads a subscription column, Catalyst turns the left join
into an inner join and pushes the filter into the subscription scan. The
account side is unique per ``id`` and the user side per ``uid``, so neither
join fans out beyond the subscription rows; a hot account on the subscription
side is split by adaptive execution's skew-join handling, and no side is
broadcast unless adaptive execution measures it below the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUBSCRIPTION_COLUMNS = [
    "sub_id",
    "mpaid",
    "start",
    "end",
    "unsubscribed",
    "current",
    "provider_plan",
    "created",
]


def _subscriptions(subs: DataFrame) -> DataFrame:
    return subs.withColumnRenamed("id", "sub_id")


def with_subscriptions(
    accounts: DataFrame, subs: DataFrame, on: Column | None = None
) -> DataFrame:
    """Left join of accounts to their subscription rows, optionally with extra ``ON`` terms.

    With ``on`` the extra conditions only decide which subscription columns are
    attached: every account is kept whether or not a row matches.
    """
    s = _subscriptions(subs)
    cond = F.col("mpaid") == F.col("id")
    if on is not None:
        cond = cond & on
    return accounts.join(s, cond, "left")


def with_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Left lookup of the account user's ``mail`` and ``access``."""
    u = users.select(F.col("uid").alias("user_uid"), "mail", "access")
    return df.join(u, F.col("uid") == F.col("user_uid"), "left").drop("user_uid")


def joined_rows(
    accounts: DataFrame, subs: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Accounts x subscriptions (x users): the rows that every report filters."""
    df = with_subscriptions(accounts, subs)
    return with_users(df, users) if users is not None else df


def with_all_subscriptions(accounts: DataFrame, subs: DataFrame) -> DataFrame:
    """The left join of accounts to subscription rows, written so a hot account can be split.

    Adaptive execution can split a skewed key only on the side whose rows an
    outer join preserves, and here the hot side (one account's many rows) is
    the other one. So the join is the inner join, which it can split, plus
    the accounts without any subscription row, found by an anti-join against
    the distinct subscribed ``mpaid`` values and padded with NULLs.
    """
    s = _subscriptions(subs)
    matched = accounts.join(s, F.col("mpaid") == F.col("id"), "inner")
    subscribed = subs.select(F.col("mpaid").alias("_mpaid")).distinct()
    unmatched = accounts.join(subscribed, F.col("id") == F.col("_mpaid"), "left_anti")
    fields = {f.name: f.dataType for f in s.schema.fields}
    padded = unmatched.select(
        *accounts.columns, *[F.lit(None).cast(fields[c]).alias(c) for c in s.columns]
    )
    return matched.unionByName(padded)


def subscriber_joined_view(accounts: DataFrame, subs: DataFrame, users: DataFrame) -> DataFrame:
    """The denormalized account-subscription-user rows, one per joined row.

    An account with no subscription gives one row with NULL subscription
    columns; subscription rows of unknown accounts are absent.
    """
    return with_users(with_all_subscriptions(accounts, subs), users).select(
        "id",
        "uid",
        "msisdn",
        "partner",
        "sub_id",
        "start",
        "end",
        "unsubscribed",
        "current",
        "provider_plan",
        "created",
        "mail",
        "access",
    )
