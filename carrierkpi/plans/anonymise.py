"""Copies of the source tables without personal data, on which all reports still read the same.

Replacements are computed from each value and a secret, so equal values agree in
all tables without a list that would lead back. The secret stays inside the
functions that Spark sends to its workers: it is no literal of the query, which
Spark writes to its event log, and no session setting.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..profile import LONG_PROFILE
from ..sources.tables import Sources

ROUNDS = 4


def user_replacement(secret: str) -> Callable[[int], int]:
    """A secret one-to-one mapping of 64-bit numbers (a Feistel network), so different users stay different."""
    key = blake2b(secret.encode(), digest_size=32).digest()

    def replace(uid: int) -> int:
        left, right = (uid >> 32) & 0xFFFFFFFF, uid & 0xFFFFFFFF
        for turn in range(ROUNDS):
            mixed = blake2b(bytes([turn]) + right.to_bytes(4, "big"), key=key, digest_size=4).digest()
            left, right = right, left ^ int.from_bytes(mixed, "big")
        out = left << 32 | right
        return out - (1 << 64) if out >> 63 else out

    return replace


def number_replacement(secret: str) -> Callable[[str], str]:
    """Keeps a number's first three characters, its country code; texts of up to three characters stay."""
    key = blake2b(secret.encode(), digest_size=32).digest()
    return lambda text: text if len(text) <= 3 else text[:3] + blake2b(text.encode(), key=key, digest_size=16).hexdigest()


def _replaced(column: str, replace: Callable, kind: str) -> Column:
    @F.pandas_udf(kind)
    def compute(values: pd.Series) -> pd.Series:
        return values.map(replace, na_action="ignore")

    # Numbers go as text: a column with NULLs would reach Python as floating-point numbers.
    return compute(F.col(column).cast("string")).alias(column)


def anonymised(src: Sources, log: DataFrame, secret: str, mail_marker: str = LONG_PROFILE.mail_marker) -> dict[str, DataFrame]:
    """The four source tables with users, numbers and mails replaced; all other columns, NULLs and repeated rows stay."""
    by_number = user_replacement(secret)

    def user(text: str) -> str:
        return str(by_number(int(text)))

    def with_users(table: DataFrame) -> DataFrame:
        return table.withColumn("uid", _replaced("uid", user, "string").cast("bigint"))

    mail = F.when(F.lower("mail").contains(mail_marker), f"{mail_marker}@example.org").when(F.col("mail").isNotNull(), "user@example.org")
    return {
        "mobile_accounts": with_users(src.accounts).withColumn("msisdn", _replaced("msisdn", number_replacement(secret), "string")),
        "mobile_subscriptions": src.subscriptions,
        "app_users": with_users(src.users).withColumn("mail", mail),
        "app_access_log": with_users(log),
    }


def anonymised_snapshot(spark: SparkSession, src: Sources, log: DataFrame, secret: str, folder: str) -> DataFrame:
    """Write the four copies as Parquet under ``folder``; returns each account with its replaced user, number and mail."""
    for name, table in anonymised(src, log, secret).items():
        table.write.parquet(f"{folder}/{name}.parquet")
    accounts, users = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("mobile_accounts", "app_users"))
    return accounts.join(users.select("uid", "mail"), "uid", "left").select("id", "uid", "msisdn", "partner", "mail")
