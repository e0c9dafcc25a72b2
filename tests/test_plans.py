"""Plan shape and invariants: one scan per source, no Python in the plan,
filters reaching the Parquet scans, and relations between metrics."""

from __future__ import annotations

from pyspark.sql import functions as F

from carrierkpi import jobs
from carrierkpi.plans import reports
from carrierkpi.sources.tables import load_sources


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_reports_scan_each_source_once_without_python(spark, sf001):
    src = load_sources(spark, sf001)
    for df in (reports.wide_report(src, jobs.period(spark)), reports.long_report(src, jobs.period(spark))):
        plan = _plan(df)
        for table in ("mobile_accounts", "mobile_subscriptions", "app_users"):
            assert plan.count(f"{table}.parquet") == 1, table
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_reach_the_subscription_scan(spark, sf001):
    plan = _plan(jobs.long_chargeable(spark, sf001))
    assert "EqualTo(current,1)" in plan
    assert "IsNull(unsubscribed)" in plan
    assert "LessThan(start," in plan and "GreaterThanOrEqual(end," in plan
    access = _plan(jobs.long_active(spark, sf001))
    assert "GreaterThanOrEqual(access," in access and "LessThan(access," in access


def test_roster_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.roster_chargeable(spark, sf001))
    assert "created" not in plan.split("mobile_subscriptions.parquet")[1].split("\n")[0]


def test_metric_invariants(spark, sf001, odd):
    for root in (sf001, odd):
        wide = jobs.wide_report(spark, root).first()
        assert wide.opened_app <= wide.not_opened_app
        assert wide.new_users <= wide.total_users
        long = {(r.prefix, r.metric): r.subscribers for r in jobs.long_report(spark, root).collect()}
        h5 = {r.prefix: r.subscribers for r in jobs.adhoc_unconfirmed_rows(spark, root).collect()}
        for (prefix, metric), n in long.items():
            if metric in ("Unconfirmed Email Address", "Active Users", "Chargeable Users"):
                assert n <= long[(prefix, "Cumilative Users")]
            if metric == "Unconfirmed Email Address":
                assert n <= h5[prefix]


def test_results_do_not_depend_on_session_zone(spark, sf001):
    names = ["wide_report", "long_report", "roster_active", "account_tenure", "access_recency_histogram",
             "partner_monthly_summary"]
    def rows(n):
        return sorted((tuple(r) for r in getattr(jobs, n)(spark, sf001).collect()), key=repr)

    base = {n: rows(n) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        other = {n: rows(n) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


def test_placeholder_roster_matches_metric(spark, sf001):
    roster = jobs.placeholder_mail_roster(spark, sf001)
    assert roster.select(F.count_distinct("msisdn")).first()[0] == jobs.wide_placeholder_email(spark, sf001).first()[0]
    assert roster.count() == roster.select("id").distinct().count()


def test_billing_extract_agrees_with_chargeable(spark, sf001):
    extract = jobs.partner_billing_extract(spark, sf001).where(F.col("partner_code") == "beta")
    numbers = extract.where(F.col("msisdn").isNotNull()).select("msisdn").distinct().count()
    assert numbers == jobs.long_chargeable(spark, sf001).agg(F.sum("subscribers")).first()[0]
