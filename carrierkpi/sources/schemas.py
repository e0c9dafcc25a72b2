"""Declared schemas of the source tables and of the KPI tables.

Sources bind by column name; the two KPI tables bind by position, with
``month`` first as the reports have always written it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ACCOUNTS = StructType(
    [
        StructField("id", LongType()),
        StructField("uid", LongType()),
        StructField("msisdn", StringType()),
        StructField("partner", StringType()),
    ]
)

SUBSCRIPTIONS = StructType(
    [
        StructField("id", LongType()),
        StructField("mpaid", LongType()),
        StructField("start", TimestampNTZType()),
        StructField("end", TimestampNTZType()),
        StructField("unsubscribed", TimestampNTZType()),
        StructField("current", IntegerType()),
        StructField("provider_plan", IntegerType()),
        StructField("created", TimestampNTZType()),
    ]
)

USERS = StructType(
    [
        StructField("uid", LongType()),
        StructField("mail", StringType()),
        StructField("access", LongType()),
    ]
)

ACCESS_LOG = StructType([StructField("uid", LongType()), StructField("access", LongType())])

PLAN_PRICES = StructType(
    [
        StructField("id", LongType()),
        StructField("partner", StringType()),
        StructField("provider_plan", IntegerType()),
        StructField("valid_from", DateType()),
        StructField("price", LongType()),
    ]
)

WIDE_COUNTS = [
    "total_users",
    "confirmed_email",
    "new_users",
    "cancelled",
    "chargeable",
    "placeholder_email",
    "opened_app",
    "not_opened_app",
]

WIDE_REPORT = StructType(
    [StructField("month", DateType())] + [StructField(c, LongType()) for c in WIDE_COUNTS]
)

LONG_REPORT = StructType(
    [
        StructField("month", DateType()),
        StructField("prefix", StringType()),
        StructField("subscribers", LongType()),
        StructField("metric", StringType()),
    ]
)

PREFIX_COUNT = StructType(
    [StructField("prefix", StringType()), StructField("subscribers", LongType())]
)

REFRESH_STATUS = StructType(
    [
        StructField("report", StringType()),
        StructField("month", DateType()),
        StructField("succeeded", BooleanType()),
    ]
)

# Default file names of the tables inside a source folder.
TABLE_FILES = {
    "accounts": "mobile_accounts",
    "subscriptions": "mobile_subscriptions",
    "users": "app_users",
    "wide_history": "wide_kpi_history",
    "prefix_history": "prefix_kpi_history",
}

SOURCE_SCHEMAS = {
    "mobile_accounts": ACCOUNTS,
    "mobile_subscriptions": SUBSCRIPTIONS,
    "app_users": USERS,
}
