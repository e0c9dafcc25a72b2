"""Queries without one exact answer: checked against exact or brute-force versions."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from carrierkpi import jobs
from carrierkpi.functions.period import add_months
from carrierkpi.plans import churn, closed_months, forecast
from carrierkpi.sources.tables import load_sources


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_approx_long_report_within_stated_error(spark, request, where):
    root = request.getfixturevalue(where)
    exact = {(r.prefix, r.metric): r.subscribers for r in jobs.long_report(spark, root).collect()}
    approx = {(r.prefix, r.metric): r.subscribers_estimate for r in jobs.approx_long_report(spark, root).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        bound = 0.05 * n if n >= 100 else 5
        assert abs(approx[k] - n) <= bound, (k, n, approx[k])


def test_approx_distinct_numbers_by_partner(spark, sf001):
    src = load_sources(spark, sf001)
    exact = (
        src.accounts.join(src.subscriptions.select("mpaid"), F.col("id") == F.col("mpaid"), "left_semi")
        .where(F.col("partner").isNotNull())
        .groupBy(F.lower("partner").alias("partner_code"))
        .agg(F.count_distinct("msisdn").alias("n"))
    )
    want = {r.partner_code: r.n for r in exact.collect()}
    got = {r.partner_code: r.numbers_estimate for r in jobs.approx_distinct_numbers_by_partner(spark, sf001).collect()}
    assert set(want) == set(got)
    for k, n in want.items():
        assert abs(got[k] - n) <= (0.05 * n if n >= 100 else 5)


def test_approx_tenure_quantiles_are_actual_values_with_close_rank(spark, sf001):
    tenure = jobs.account_tenure(spark, sf001)
    accounts = load_sources(spark, sf001).accounts.where(F.col("partner").isNotNull())
    per = accounts.join(tenure, F.col("id") == F.col("mpaid")).select(
        F.lower("partner").alias("partner_code"), "covered_days"
    ).toPandas()
    got = jobs.approx_tenure_quantiles(spark, sf001).toPandas().set_index("partner_code")
    for code, grp in per.groupby("partner_code"):
        values = sorted(grp["covered_days"])
        n = len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got.loc[code, col]
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-12, abs_tol=1e-9)]
            assert ranks, (code, col, v)
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_audit_sample_sizes_membership_and_seed(spark, sf001):
    sample = jobs.audit_sample_chargeable(spark, sf001).collect()
    population = jobs.long_chargeable(spark, sf001).where(F.col("prefix").isNotNull())
    sizes = {r.prefix: r.subscribers for r in population.collect()}
    per_prefix: dict[str, set[str]] = {}
    for r in sample:
        per_prefix.setdefault(r.prefix, set()).add(r.msisdn)
        assert r.msisdn.startswith(r.prefix) or r.msisdn[:3] == r.prefix
    assert len(sample) == sum(len(v) for v in per_prefix.values())
    for p, n in sizes.items():
        assert len(per_prefix.get(p, set())) == min(20, n)
    again = jobs.audit_sample_chargeable(spark, sf001).collect()
    assert sorted(sample) == sorted(again)


def test_audit_sample_is_uniform(spark):
    from carrierkpi.plans.activity import audit_sample_chargeable as sample_fn
    from carrierkpi.sources.tables import Sources

    # Made-up population: one prefix with 40 chargeable numbers, sampled 10 at a time.
    accounts = spark.createDataFrame(
        [(i, None, f"591{i:08d}", "beta") for i in range(40)], "id bigint, uid bigint, msisdn string, partner string"
    )
    subs = spark.createDataFrame(
        [(1000 + i, i, datetime(2024, 5, 1), datetime(2024, 8, 1), None, 1, 1, datetime(2024, 5, 1)) for i in range(40)],
        "id bigint, mpaid bigint, start timestamp_ntz, end timestamp_ntz, unsubscribed timestamp_ntz, "
        "current int, provider_plan int, created timestamp_ntz",
    )
    users = spark.createDataFrame([], "uid bigint, mail string, access bigint")
    src = Sources(accounts, subs, users)
    counts: dict[str, int] = {}
    for seed in range(60):
        for r in sample_fn(src, jobs.period(spark), k=10, seed=seed).collect():
            counts[r.msisdn] = counts.get(r.msisdn, 0) + 1
    assert len(counts) == 40
    expected = 60 * 10 / 40
    assert all(abs(c - expected) <= 12 for c in counts.values())


def test_churn_scores_rank_held_out_cancellations(spark, sf001):
    cutoff = jobs.DEFAULT_CHURN_CUTOFF
    scores = jobs.churn_risk_scoring(spark, sf001)
    subs = load_sources(spark, sf001).subscriptions.dropDuplicates(["id"])
    population = churn.population(subs, cutoff)
    assert scores.count() == population.count() == scores.select("mpaid").distinct().count()
    evaluated = scores.join(churn.labels(subs, cutoff), "mpaid", "left").na.fill(0.0, ["label"])
    assert evaluated.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label").evaluate(evaluated)
    assert auc >= 0.62


def test_churn_features_hide_the_future(spark, sf001):
    cutoff = datetime(2024, 7, 1)
    f = churn.features(load_sources(spark, sf001), cutoff)
    assert f.where(F.col("days_since_last_start") < 0).count() == 0


def test_forecast_is_no_worse_than_the_last_count(spark, sf001):
    df = jobs.chargeable_forecast(spark, sf001)
    assert df.columns == ["month", "prefix", "last_count", "stored", "forecast"]
    rows = {(r.month, r.prefix): r for r in df.collect()}
    assert len(rows) == df.count() and all(r.forecast >= 0 for r in rows.values())
    series = closed_months.chargeable_as_closed(load_sources(spark, sf001), date(2024, 12, 1))
    actual = {(r.month, r.prefix): r.subscribers for r in series.collect()}
    assert all(r.last_count == actual.get((add_months(m, -1), p), 0) for (m, p), r in rows.items())
    miss = {side: sum(abs(r[side] - actual.get(key, 0)) for key, r in rows.items()) for side in ("forecast", "last_count")}
    assert miss["forecast"] <= miss["last_count"]


def test_forecast_reads_only_earlier_months(spark):
    months = [date(2024, m, 1) for m in range(1, 5)]
    series = spark.createDataFrame(
        [(m, p, n) for p, n in (("591", 100), (None, 7)) for m in months] + [(months[3], "592", 5)],
        "month date, prefix string, subscribers bigint",
    )
    got = forecast.forecast_from_series(series, months[1], months[3])
    short = forecast.forecast_from_series(series.where(F.col("month") < months[3]), months[1], months[3])
    assert sorted(map(repr, got.collect())) == sorted(map(repr, short.collect()))
    assert {(r.month, r.prefix, r.last_count) for r in got.collect()} == {
        (m, p, n) for m in months[1:] for p, n in (("591", 100), (None, 7))
    }
