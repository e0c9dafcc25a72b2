"""Runnable jobs: one function per query, taking ``(spark, root)``.

``root`` is a folder holding the source tables as Parquet
(``mobile_accounts``, ``mobile_subscriptions``, ``app_users`` and the two KPI
history tables). Each job reads what it needs from there and returns a lazy
DataFrame; nothing is collected.

The report month comes from the Spark setting ``carrierkpi.as_of``
(``yyyy-MM-dd``) when it is set and is ``DEFAULT_AS_OF`` otherwise; month
ranges come from ``carrierkpi.first_month`` and ``carrierkpi.last_month``.
"""

from __future__ import annotations

import os
import secrets
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.period import Period, month_period
from .operators import components, intervals
from .operators.joins import subscriber_joined_view as subscriber_joined_view_of
from .plans import (
    activity, adhoc, anonymise, audience, churn, closed_months, engagement, forecast, history, invoices,
    journeys, metrics, numbers, pipeline, quality, reports, revenue, survival, usage,
)
from .profile import LONG_PROFILE, WIDE_PROFILE
from .session import new_output_folder
from .sources import kpi_tables, report_files, schemas, tables
from .sources.tables import load_sources, read_prefix_history, read_wide_history, table_path

DEFAULT_AS_OF = date(2024, 6, 15)
DEFAULT_FIRST_MONTH = date(2024, 1, 1)
DEFAULT_LAST_MONTH = date(2024, 6, 1)


def _conf_date(spark: SparkSession, key: str, default: date) -> date:
    value = spark.conf.get(key, None)
    return date.fromisoformat(value) if value else default


def as_of(spark: SparkSession) -> date:
    """The report day: the ``carrierkpi.as_of`` setting, else ``DEFAULT_AS_OF``."""
    return _conf_date(spark, "carrierkpi.as_of", DEFAULT_AS_OF)


def month_range(spark: SparkSession) -> tuple[date, date]:
    """First and last month of range queries, from the session settings or the defaults."""
    return (
        _conf_date(spark, "carrierkpi.first_month", DEFAULT_FIRST_MONTH),
        _conf_date(spark, "carrierkpi.last_month", DEFAULT_LAST_MONTH),
    )


def period(spark: SparkSession, tz: str = "UTC") -> Period:
    """The report period (S, E) of the configured month."""
    return month_period(as_of(spark), tz)


def _wide(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return metrics.wide_metric(load_sources(spark, root), metrics.WIDE[name], period(spark), WIDE_PROFILE)

    job.__name__ = f"wide_{name}"
    job.__doc__ = f"The one-row report's {name} count for the configured month."
    return job


def _long(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return metrics.long_metric(load_sources(spark, root), metrics.LONG[name], period(spark), LONG_PROFILE)

    job.__name__ = f"long_{name}"
    job.__doc__ = f"The per-prefix report's {name} counts for the configured month."
    return job


wide_total_users = _wide("total_users")
wide_confirmed_email = _wide("confirmed_email")
wide_new_users = _wide("new_users")
wide_cancelled = _wide("cancelled")
wide_chargeable = _wide("chargeable")
wide_placeholder_email = _wide("placeholder_email")
wide_opened_app = _wide("opened_app")
wide_not_opened_app = _wide("not_opened_app")

long_cumulative_users = _long("cumulative_users")
long_confirmed_email = _long("confirmed_email")
long_new_subscribers = _long("new_subscribers")
long_cancelled = _long("cancelled")
long_unconfirmed_email = _long("unconfirmed_email")
long_active = _long("active")
long_inactive = _long("inactive")
long_chargeable = _long("chargeable")


def wide_report(spark: SparkSession, root: str) -> DataFrame:
    """The one-row monthly report of the wide profile."""
    return reports.wide_report(load_sources(spark, root), period(spark), WIDE_PROFILE)


def long_report(spark: SparkSession, root: str) -> DataFrame:
    """The per-prefix monthly report of the long profile."""
    return reports.long_report(load_sources(spark, root), period(spark), LONG_PROFILE)


def all_partner_long_report(spark: SparkSession, root: str) -> DataFrame:
    """The per-prefix report for every carrier code in one pass."""
    return reports.all_partner_long_report(load_sources(spark, root), period(spark), LONG_PROFILE)


def approx_long_report(spark: SparkSession, root: str) -> DataFrame:
    """The per-prefix report with sketch-based distinct counts."""
    return reports.approx_long_report(load_sources(spark, root), period(spark), LONG_PROFILE)


def adhoc_cumulative_users(spark: SparkSession, root: str) -> DataFrame:
    """Linked users per prefix with a live row started by E's midnight."""
    return adhoc.adhoc_count(load_sources(spark, root), "cumulative_users", period(spark))


def adhoc_confirmed_email(spark: SparkSession, root: str) -> DataFrame:
    """Linked, uncancelled numbers per prefix started before E."""
    return adhoc.adhoc_count(load_sources(spark, root), "confirmed_email", period(spark))


def adhoc_new_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Linked users per prefix whose uncancelled live row started in the month, before E."""
    return adhoc.adhoc_count(load_sources(spark, root), "new_subscribers", period(spark))


def adhoc_cancelled_on_join(spark: SparkSession, root: str) -> DataFrame:
    """Distinct numbers per prefix over all accounts (the conditions sit in the join)."""
    return adhoc.adhoc_cancelled_on_join(load_sources(spark, root), period(spark))


def adhoc_unconfirmed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Joined rows (not distinct) per prefix of unlinked, uncancelled live rows started before E."""
    return adhoc.adhoc_unconfirmed_rows(load_sources(spark, root), period(spark))


def roster_active(spark: SparkSession, root: str) -> DataFrame:
    """One row per user whose latest access falls in the month, with mail."""
    return adhoc.roster_active(load_sources(spark, root), period(spark))


def roster_inactive(spark: SparkSession, root: str) -> DataFrame:
    """One row per user whose latest access is before the month, with mail."""
    return adhoc.roster_inactive(load_sources(spark, root), period(spark))


def roster_chargeable(spark: SparkSession, root: str) -> DataFrame:
    """Billing roster over the configured month's (S, E), or over any other range.

    The settings ``carrierkpi.range_start`` and ``carrierkpi.range_end``
    (``yyyy-MM-dd[ HH:mm:ss]``) replace the range's ends.
    """
    p = period(spark)
    ends = [
        datetime.fromisoformat(value) if (value := spark.conf.get(f"carrierkpi.range_{side}", None)) else default
        for side, default in (("start", p.start_ts), ("end", p.end_ts))
    ]
    return adhoc.roster_chargeable(load_sources(spark, root), *ends)


# --- validation and curated copies -------------------------------------------------

def _stored(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder of the output folder and read it back."""
    path = new_output_folder(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Defect counts per source table and check, stored as the gate's result table."""
    return _stored(spark, quality.source_quality_report(load_sources(spark, root)), "source_quality_report")


def orphan_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct subscription rows whose account does not exist."""
    return quality.orphan_subscriptions(load_sources(spark, root))


def account_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with their first failing check; clean and failing rows are stored apart."""
    checked = quality.account_quarantine(load_sources(spark, root).accounts)
    base = new_output_folder(spark, "account_quarantine")
    quality.write_quarantine(checked, f"{base}/accounts_accepted", f"{base}/accounts_quarantine")
    accepted = spark.read.parquet(f"{base}/accounts_accepted").select(
        "id", "uid", "msisdn", "partner", F.lit(None).cast("string").alias("reason")
    )
    return accepted.unionByName(spark.read.parquet(f"{base}/accounts_quarantine"))


def subscription_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per subscription id, stored as the curated subscription table."""
    subs = load_sources(spark, root).subscriptions
    return _stored(spark, quality.distinct_subscriptions(subs), "mobile_subscriptions_dedup")


def shared_msisdn_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Numbers held by two or more accounts."""
    return quality.shared_msisdn_accounts(load_sources(spark, root).accounts)


def shared_uid_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Users linked to two or more accounts."""
    return quality.shared_uid_accounts(load_sources(spark, root).accounts)


def multiple_current_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with two or more live subscription rows."""
    return quality.multiple_current_rows(load_sources(spark, root).subscriptions)


def subscriber_joined_view(spark: SparkSession, root: str) -> DataFrame:
    """The joined account-subscription-user rows, stored once for reuse."""
    src = load_sources(spark, root)
    view = subscriber_joined_view_of(src.accounts, src.subscriptions, src.users)
    return _stored(spark, view, "subscriber_joined_view")


# --- KPI history ---------------------------------------------------------------------

def _wide_history(spark: SparkSession, root: str) -> DataFrame:
    return read_wide_history(spark, table_path(root, "wide_history"))


def _prefix_history(spark: SparkSession, root: str) -> DataFrame:
    return read_prefix_history(spark, table_path(root, "prefix_history"))


def prefix_kpi_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The per-prefix history as one row per (month, prefix), one column per metric."""
    return history.prefix_kpi_pivot(_prefix_history(spark, root))


def kpi_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Each stored per-prefix value next to the previous calendar month's."""
    return history.kpi_month_over_month(_prefix_history(spark, root))


def kpi_history_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The de-duplicated one-row-per-month history; conflicting months also go to quarantine."""
    flagged = history.kpi_history_dedup(_wide_history(spark, root))
    stored = _stored(spark, flagged, "wide_kpi_history_dedup")
    stored.where(F.col("conflict")).write.mode("overwrite").parquet(new_output_folder(spark, "wide_kpi_history_conflicts"))
    return stored


def kpi_history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months missing inside each history table's span."""
    return history.kpi_history_gaps(_wide_history(spark, root), _prefix_history(spark, root))


def kpi_restatement_diff(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the stored month and a fresh per-prefix report."""
    p = period(spark)
    computed = reports.long_report(load_sources(spark, root), p, LONG_PROFILE)
    return history.kpi_restatement_diff(_prefix_history(spark, root), computed, p)


# --- activity over time --------------------------------------------------------------

def partner_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Chargeable, new and cancelling numbers per carrier code and month of the range."""
    first, last = month_range(spark)
    return activity.partner_monthly_summary(load_sources(spark, root), first, last)


def churn_rate_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled over chargeable numbers per month of the range and prefix."""
    first, last = month_range(spark)
    return activity.churn_rate_by_prefix(load_sources(spark, root), first, last)


def access_recency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Linked users by carrier code and whole months since their latest access."""
    return activity.access_recency_histogram(load_sources(spark, root), period(spark))


def accounts_by_partner_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Accounts, numbers and linked accounts per carrier code and prefix."""
    return activity.accounts_by_partner_prefix(load_sources(spark, root).accounts)


def plan_mix_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Chargeable numbers per prefix and provider plan, the excluded plan included."""
    return activity.plan_mix_by_prefix(load_sources(spark, root), period(spark))


def double_billed_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Numbers chargeable through two or more subscription rows in the month."""
    return activity.double_billed_numbers(load_sources(spark, root), period(spark))


def partner_billing_extract(spark: SparkSession, root: str) -> DataFrame:
    """Chargeable numbers per carrier, stored as one extract folder per carrier code."""
    p = period(spark)
    extract = activity.partner_billing_extract(load_sources(spark, root), p)
    path = new_output_folder(spark, f"partner_billing_extract/{p.start.isoformat()}")
    activity.write_billing_extract(extract, path)
    return spark.read.schema(extract.schema).parquet(path).select(*extract.columns)


def placeholder_mail_roster(spark: SparkSession, root: str) -> DataFrame:
    """Covered wide-profile accounts whose user still has a placeholder email."""
    return activity.placeholder_mail_roster(load_sources(spark, root), period(spark))


def late_row_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Months with subscription rows written after the month had closed."""
    return activity.late_row_restatement(load_sources(spark, root).subscriptions)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of each first-subscription month still covered k months later."""
    return activity.cohort_retention(load_sources(spark, root).subscriptions)


def account_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Per account: first start, last end, rows and days covered."""
    return intervals.account_tenure(load_sources(spark, root).subscriptions)


def coverage_islands(spark: SparkSession, root: str) -> DataFrame:
    """Each account's merged periods of continuous cover."""
    return intervals.coverage_islands(load_sources(spark, root).subscriptions)


def approx_tenure_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of covered days per carrier code."""
    return activity.approx_tenure_quantiles(load_sources(spark, root))


def approx_distinct_numbers_by_partner(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct numbers per carrier code among subscribed accounts."""
    return activity.approx_distinct_numbers_by_partner(load_sources(spark, root))


def audit_sample_chargeable(spark: SparkSession, root: str) -> DataFrame:
    """A seeded uniform sample of up to 20 chargeable numbers per prefix."""
    return activity.audit_sample_chargeable(load_sources(spark, root), period(spark))


# --- snapshots, published files and KPI tables -----------------------------------------

def source_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Store an unchanged snapshot of the three sources; one row count per table."""
    specs = {name: f"{root.rstrip('/')}/{name}.parquet" for name in schemas.SOURCE_SCHEMAS}
    return tables.source_snapshot(spark, specs, new_output_folder(spark, "source_snapshot"))


def _long_target(work: str, table_path: str) -> pipeline.Target:
    return pipeline.Target(f"{work}/published", LONG_PROFILE.partner, table_path, f"{work}/staging/long")


def _wide_target(work: str, table_path: str) -> pipeline.Target:
    return pipeline.Target(f"{work}/published", WIDE_PROFILE.partner, table_path, f"{work}/staging/wide")


def publish_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """Publish the per-prefix report as CSV under the output folder and read the file back as text."""
    work = new_output_folder(spark, "publish_report_csv")
    p = period(spark)
    staged = kpi_tables.stage(
        spark, reports.long_report(load_sources(spark, root), p, LONG_PROFILE),
        f"{work}/staging/long/{p.start.isoformat()}", schemas.LONG_REPORT,
    )
    path = report_files.publish_report(staged, f"{work}/published", LONG_PROFILE.partner, p.start)
    return report_files.read_report_text(spark, path, [f.name for f in schemas.LONG_REPORT.fields])


def load_report_into(spark: SparkSession, root: str, table_path: str, work: str) -> DataFrame:
    """Publish the month's per-prefix report, append the file to the KPI table, return the table."""
    p = period(spark)
    staged = kpi_tables.stage(
        spark, reports.long_report(load_sources(spark, root), p, LONG_PROFILE),
        f"{work}/staging/long/{p.start.isoformat()}", schemas.LONG_REPORT,
    )
    path = report_files.publish_report(staged, f"{work}/published", LONG_PROFILE.partner, p.start)
    report_files.load_report_csv(spark, path, table_path)
    return kpi_tables.read_kpi_table(spark, table_path, schemas.LONG_REPORT)


def delete_month_from(spark: SparkSession, table_path: str) -> DataFrame:
    """Remove the configured month from a per-prefix KPI table and return the table."""
    kpi_tables.delete_month(spark, table_path, period(spark).start, schemas.LONG_REPORT)
    return kpi_tables.read_kpi_table(spark, table_path, schemas.LONG_REPORT)


def replace_month_in(spark: SparkSession, root: str, table_path: str, work: str) -> DataFrame:
    """Replace the configured month of a per-prefix KPI table by a fresh report; return the table."""
    p = period(spark)
    staged = kpi_tables.stage(
        spark, reports.long_report(load_sources(spark, root), p, LONG_PROFILE),
        f"{work}/staging/long/{p.start.isoformat()}", schemas.LONG_REPORT,
    )
    kpi_tables.replace_month(spark, table_path, staged, p.start, schemas.LONG_REPORT)
    return kpi_tables.read_kpi_table(spark, table_path, schemas.LONG_REPORT)


def wide_refresh_into(spark: SparkSession, root: str, table_path: str, work: str) -> DataFrame:
    """The wide monthly refresh against the KPI table at ``table_path``; returns the report row."""
    return pipeline.wide_monthly_refresh(spark, load_sources(spark, root), as_of(spark), _wide_target(work, table_path))


def long_refresh_into(spark: SparkSession, root: str, table_path: str, work: str) -> DataFrame:
    """The long monthly refresh against the KPI table at ``table_path``; returns the report rows."""
    return pipeline.long_monthly_refresh(spark, load_sources(spark, root), as_of(spark), _long_target(work, table_path))


def refresh_all_into(spark: SparkSession, root: str, wide_table: str, long_table: str, work: str) -> DataFrame:
    """Both monthly refreshes in order, each isolated from the other's failure."""
    return pipeline.monthly_refresh_all(
        spark, load_sources(spark, root), as_of(spark), _wide_target(work, wide_table), _long_target(work, long_table)
    )


def wide_backfill_into(spark: SparkSession, root: str, table_path: str, work: str) -> DataFrame:
    """Recompute and replace the one-row report for every month of the configured range."""
    first, last = month_range(spark)
    return pipeline.wide_report_backfill(
        spark, load_sources(spark, root), first, last, _wide_target(work, table_path)
    )


def long_backfill_into(spark: SparkSession, root: str, table_path: str, work: str) -> DataFrame:
    """Recompute and replace the per-prefix report for every month of the configured range."""
    first, last = month_range(spark)
    return pipeline.long_report_backfill(
        spark, load_sources(spark, root), first, last, _long_target(work, table_path)
    )


def warehouse_load_into(spark: SparkSession, root: str, wide_table: str, long_table: str, work: str) -> DataFrame:
    """Load both reports for the configured range into two catalog tables; one log row per report and month."""
    histories = {"wide": (wide_table, _wide_history(spark, root)), "long": (long_table, _prefix_history(spark, root))}
    return pipeline.kpi_warehouse_load(spark, load_sources(spark, root), *month_range(spark), histories, f"{work}/staging")


# --- graphs ------------------------------------------------------------------------------

def subscriber_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Accounts grouped transitively through shared users or numbers."""
    return components.identity_clusters(load_sources(spark, root).accounts)


# --- models ------------------------------------------------------------------------------

DEFAULT_CHURN_CUTOFF = datetime(2024, 7, 1)
DEFAULT_FORECAST_MONTHS = date(2024, 2, 1), date(2024, 12, 1)


def churn_cutoff(spark: SparkSession) -> datetime:
    """The churn cutoff: the ``carrierkpi.churn_cutoff`` setting, else ``DEFAULT_CHURN_CUTOFF``."""
    value = spark.conf.get("carrierkpi.churn_cutoff", None)
    return datetime.fromisoformat(value) if value else DEFAULT_CHURN_CUTOFF


def churn_risk_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Churn scores of live accounts at the configured cutoff (default 2024-07-01)."""
    return churn.churn_risk_scoring(load_sources(spark, root), churn_cutoff(spark))


def chargeable_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Chargeable numbers per prefix, forecast for each month of the range from the months before it."""
    first = _conf_date(spark, "carrierkpi.first_month", DEFAULT_FORECAST_MONTHS[0])
    last = _conf_date(spark, "carrierkpi.last_month", DEFAULT_FORECAST_MONTHS[1])
    return forecast.chargeable_forecast(load_sources(spark, root), _prefix_history(spark, root), first, last)


def prefix_history_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The de-duplicated per-prefix history; conflicting groups also go to quarantine."""
    flagged = history.prefix_history_dedup(_prefix_history(spark, root))
    stored = _stored(spark, flagged, "prefix_kpi_history_dedup")
    stored.where(F.col("conflict")).write.mode("overwrite").parquet(new_output_folder(spark, "prefix_kpi_history_conflicts"))
    return stored


def account_covered_months(spark: SparkSession, root: str) -> DataFrame:
    """Per account: first and last covered month, months covered and months lapsed in between."""
    return activity.account_covered_months(load_sources(spark, root))


def reactivations_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose cover resumed after a gap, per month and carrier code."""
    return activity.reactivations_by_month(load_sources(spark, root))


# --- invoices and app usage --------------------------------------------------------------

def _plan_prices(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_source(spark, table_path(root, "plan_prices"), schemas.PLAN_PRICES)


def _access_log(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_source(spark, table_path(root, "app_access_log"), schemas.ACCESS_LOG)


def partner_invoice(spark: SparkSession, root: str) -> DataFrame:
    """What each carrier owes for the configured month, with totals."""
    return invoices.partner_invoice(load_sources(spark, root), _plan_prices(spark, root), period(spark))


def subscriber_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """What each account has been worth so far; sums by carrier and first plan are stored beside it."""
    values = revenue.subscriber_lifetime_value(load_sources(spark, root), _plan_prices(spark, root), as_of(spark))
    stored = _stored(spark, values, "subscriber_lifetime_value")
    revenue.value_by_first_plan(stored).write.parquet(new_output_folder(spark, "lifetime_value_by_first_plan"))
    return stored


def revenue_movement(spark: SparkSession, root: str) -> DataFrame:
    """Why revenue changed in each month of the range, per carrier."""
    return revenue.revenue_movement(load_sources(spark, root), _plan_prices(spark, root), *month_range(spark))


def invoice_corrections(spark: SparkSession, root: str) -> DataFrame:
    """What late subscription rows change in the invoices of earlier months, at each closing of the range."""
    return revenue.invoice_corrections(load_sources(spark, root), _plan_prices(spark, root), *month_range(spark))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Active, new, retained, returned and lapsed app users per month of the range and carrier code."""
    return usage.monthly_active_users(load_sources(spark, root).accounts, _access_log(spark, root), *month_range(spark))


def long_report_as_closed(spark: SparkSession, root: str) -> DataFrame:
    """The per-prefix report of every month of the range as it read when the month closed."""
    return closed_months.long_report_as_closed(
        load_sources(spark, root), _access_log(spark, root), *month_range(spark), LONG_PROFILE
    )


def day_range(spark: SparkSession) -> tuple[date, date]:
    """First day of the range's first month and last day of its last month."""
    first, last = month_range(spark)
    return first, month_period(last).end


def rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct app users of the last 1, 7 and 30 days, for every day of the range and carrier code."""
    return usage.rolling_active_users(load_sources(spark, root).accounts, _access_log(spark, root), *day_range(spark))


def app_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's sessions: accesses with less than 30 minutes between them."""
    return usage.app_sessions(_access_log(spark, root))


# --- how accounts stay, move and relate --------------------------------------------------

def cover_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of accounts that have not asked to cancel after each month, per first plan."""
    return survival.cover_survival(load_sources(spark, root).subscriptions, as_of(spark))


def plan_journeys(spark: SparkSession, root: str) -> DataFrame:
    """Frequent orders of plans per carrier code, with how many accounts took each."""
    return journeys.plan_journeys(load_sources(spark, root))


def audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Numbers that any two months of the range share, gained and lost, from the stored monthly summaries."""
    first, last = month_range(spark)
    summaries = _stored(spark, audience.audience_summaries(load_sources(spark, root), first, last), "audience_summaries")
    return audience.audience_overlap(summaries, first, last)


def mistyped_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of numbers one typing error apart."""
    return numbers.mistyped_numbers(load_sources(spark, root).accounts)


def prefix_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """The longest prefixes that hold one in a hundred of all numbers."""
    return numbers.prefix_heavy_hitters(load_sources(spark, root).accounts)


def kpi_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a stored per-prefix series moved to a new level."""
    return history.kpi_change_points(_prefix_history(spark, root))


def signup_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How far new accounts get, per month of first cover and carrier code."""
    return engagement.signup_funnel(load_sources(spark, root), _access_log(spark, root))


def uncovered_app_use(spark: SparkSession, root: str) -> DataFrame:
    """App use of users while none of their accounts had cover, per gap."""
    return engagement.uncovered_app_use(load_sources(spark, root), _access_log(spark, root))


def anonymised_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Copies of the source tables without personal data, in a new folder of the output folder.

    The secret is the environment variable ``CARRIERKPI_SECRET`` of the process
    that starts the job; without one each run draws its own and forgets it.
    """
    secret = os.environ.get("CARRIERKPI_SECRET") or secrets.token_hex(32)
    folder = new_output_folder(spark, "anonymised_snapshot")
    return anonymise.anonymised_snapshot(spark, load_sources(spark, root), _access_log(spark, root), secret, folder)
