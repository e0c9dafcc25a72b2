"""Each query against an independent plain-SQL statement of what it returns.

The statements run in DuckDB over the same Parquet files, at sf0.01 and on
the small tables full of NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

from datetime import date

import pytest

from carrierkpi import jobs
from carrierkpi.functions.period import month_period
from carrierkpi.operators import components_sql, intervals_sql
from carrierkpi.plans import activity_sql, history_sql, metrics_sql, numbers_sql, quality_sql, usage_sql

from sqlcheck import assert_same, duck

CASES = {
    "wide_total_users": metrics_sql.WIDE_TOTAL_USERS,
    "wide_confirmed_email": metrics_sql.WIDE_CONFIRMED_EMAIL,
    "wide_new_users": metrics_sql.WIDE_NEW_USERS,
    "wide_cancelled": metrics_sql.WIDE_CANCELLED,
    "wide_chargeable": metrics_sql.WIDE_CHARGEABLE,
    "wide_placeholder_email": metrics_sql.WIDE_PLACEHOLDER_EMAIL,
    "wide_opened_app": metrics_sql.WIDE_OPENED_APP,
    "wide_not_opened_app": metrics_sql.WIDE_NOT_OPENED_APP,
    "long_cumulative_users": metrics_sql.LONG_CUMULATIVE_USERS,
    "long_confirmed_email": metrics_sql.LONG_CONFIRMED_EMAIL,
    "long_new_subscribers": metrics_sql.LONG_NEW_SUBSCRIBERS,
    "long_cancelled": metrics_sql.LONG_CANCELLED,
    "long_unconfirmed_email": metrics_sql.LONG_UNCONFIRMED_EMAIL,
    "long_active": metrics_sql.LONG_ACTIVE,
    "long_inactive": metrics_sql.LONG_INACTIVE,
    "long_chargeable": metrics_sql.LONG_CHARGEABLE,
    "adhoc_cumulative_users": metrics_sql.ADHOC_CUMULATIVE_USERS,
    "adhoc_confirmed_email": metrics_sql.ADHOC_CONFIRMED_EMAIL,
    "adhoc_new_subscribers": metrics_sql.ADHOC_NEW_SUBSCRIBERS,
    "adhoc_cancelled_on_join": metrics_sql.ADHOC_CANCELLED_ON_JOIN,
    "adhoc_unconfirmed_rows": metrics_sql.ADHOC_UNCONFIRMED_ROWS,
    "roster_active": metrics_sql.ROSTER_ACTIVE,
    "roster_inactive": metrics_sql.ROSTER_INACTIVE,
    "roster_chargeable": metrics_sql.ROSTER_CHARGEABLE,
    "wide_report": metrics_sql.WIDE_REPORT,
    "long_report": metrics_sql.LONG_REPORT,
    "all_partner_long_report": activity_sql.ALL_PARTNER_LONG_REPORT,
    "source_quality_report": quality_sql.SOURCE_QUALITY_REPORT,
    "orphan_subscriptions": quality_sql.ORPHAN_SUBSCRIPTIONS,
    "account_quarantine": quality_sql.ACCOUNT_QUARANTINE,
    "subscription_dedup": quality_sql.SUBSCRIPTION_DEDUP,
    "shared_msisdn_accounts": quality_sql.SHARED_MSISDN_ACCOUNTS,
    "shared_uid_accounts": quality_sql.SHARED_UID_ACCOUNTS,
    "multiple_current_rows": quality_sql.MULTIPLE_CURRENT_ROWS,
    "subscriber_joined_view": quality_sql.SUBSCRIBER_JOINED_VIEW,
    "prefix_kpi_pivot": history_sql.PREFIX_KPI_PIVOT,
    "kpi_month_over_month": history_sql.KPI_MONTH_OVER_MONTH,
    "kpi_history_dedup": history_sql.KPI_HISTORY_DEDUP,
    "kpi_history_gaps": history_sql.KPI_HISTORY_GAPS,
    "kpi_restatement_diff": history_sql.KPI_RESTATEMENT_DIFF,
    "partner_monthly_summary": activity_sql.PARTNER_MONTHLY_SUMMARY,
    "churn_rate_by_prefix": activity_sql.CHURN_RATE_BY_PREFIX,
    "access_recency_histogram": activity_sql.ACCESS_RECENCY_HISTOGRAM,
    "accounts_by_partner_prefix": activity_sql.ACCOUNTS_BY_PARTNER_PREFIX,
    "plan_mix_by_prefix": activity_sql.PLAN_MIX_BY_PREFIX,
    "double_billed_numbers": activity_sql.DOUBLE_BILLED_NUMBERS,
    "partner_billing_extract": activity_sql.PARTNER_BILLING_EXTRACT,
    "placeholder_mail_roster": activity_sql.PLACEHOLDER_MAIL_ROSTER,
    "late_row_restatement": activity_sql.LATE_ROW_RESTATEMENT,
    "cohort_retention": activity_sql.COHORT_RETENTION,
    "account_tenure": intervals_sql.ACCOUNT_TENURE,
    "coverage_islands": intervals_sql.COVERAGE_ISLANDS,
    "subscriber_identity_clusters": components_sql.SUBSCRIBER_IDENTITY_CLUSTERS,
    "prefix_history_dedup": history_sql.PREFIX_HISTORY_DEDUP,
    "reactivations_by_month": intervals_sql.REACTIVATIONS_BY_MONTH,
    "account_covered_months": activity_sql.ACCOUNT_COVERED_MONTHS,
    "rolling_active_users": usage_sql.ROLLING_ACTIVE_USERS,
    "app_sessions": usage_sql.APP_SESSIONS,
    "signup_funnel": usage_sql.SIGNUP_FUNNEL,
    "uncovered_app_use": usage_sql.UNCOVERED_APP_USE,
    "cover_survival": activity_sql.COVER_SURVIVAL,
    "mistyped_numbers": numbers_sql.MISTYPED_NUMBERS,
}


def _render(sql: str, as_of: date) -> str:
    return metrics_sql.render(
        sql, month_period(as_of), FIRST=jobs.DEFAULT_FIRST_MONTH, LAST=jobs.DEFAULT_LAST_MONTH, AS_OF=as_of
    )


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, cons, name, where):
    root, con = cons[where]
    df = getattr(jobs, name)(spark, root)
    assert_same(df, con, _render(CASES[name], jobs.as_of(spark)))


@pytest.mark.parametrize("as_of", [date(2022, 2, 10), date(2024, 2, 29), date(2024, 12, 31)])
@pytest.mark.parametrize("name", ["wide_report", "long_report", "roster_chargeable", "kpi_restatement_diff"])
def test_other_months(spark, cons, name, as_of):
    root, con = cons["sf0.01"]
    spark.conf.set("carrierkpi.as_of", as_of.isoformat())
    try:
        df = getattr(jobs, name)(spark, root)
        assert_same(df, con, _render(CASES[name], as_of))
    finally:
        spark.conf.unset("carrierkpi.as_of")
