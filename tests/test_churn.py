"""Churn scores where there is little or nothing to learn from."""

from __future__ import annotations

from datetime import datetime

import pytest

from carrierkpi.plans.churn import churn_risk_scoring
from carrierkpi.sources import schemas
from carrierkpi.sources.tables import Sources

CUTOFF = datetime(2024, 7, 1)


def _sources(spark, starts):
    accounts = [(i, None, f"59{i}", "beta") for i in range(len(starts))]
    rows = [(i, i, start, None, None, 1, 1, start) for i, start in enumerate(starts)]
    return Sources(
        spark.createDataFrame(accounts, schemas.ACCOUNTS), spark.createDataFrame(rows, schemas.SUBSCRIPTIONS),
        spark.createDataFrame([], schemas.USERS),
    )


@pytest.mark.parametrize("starts", [
    [], [datetime(2024, 5, 2)] * 3,  # nobody was live 90 days before the cutoff
    [datetime(2024, 1, 1)] * 5,  # all training rows have one label
    [datetime(2024, 1, 1)],
])
def test_every_live_account_gets_a_score(spark, starts):
    got = churn_risk_scoring(_sources(spark, starts), CUTOFF).collect()
    assert sorted(r.mpaid for r in got) == list(range(len(starts)))
    assert all(0 <= r.churn_score <= 1 for r in got)
