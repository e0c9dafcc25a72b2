"""Per-group picks and exact counts against plain Python on random rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from carrierkpi.operators.aggregates import count_unique, count_values, first_per_group

SCHEMA = "k bigint, start timestamp_ntz, end timestamp_ntz, msisdn string, uid bigint, note string"


def _random_rows(seed: int, n: int = 300):
    rnd = random.Random(seed)
    t0 = datetime(2024, 1, 1)

    def maybe(v, p=0.2):
        return None if rnd.random() < p else v

    return [
        (
            maybe(rnd.randint(1, 12), 0.1),
            maybe(t0 + timedelta(hours=rnd.randint(0, 5)), 0.25),
            maybe(t0 + timedelta(hours=rnd.randint(0, 5)), 0.25),
            maybe(rnd.choice(["591", "502", "5", "+59"])),
            maybe(rnd.randint(1, 4)),
            f"r{i}",
        )
        for i in range(n)
    ]


def _brute_first(rows):
    def key(r):
        _, start, end, msisdn, uid, note = r
        return (
            start is None, -(start.timestamp()) if start else 0,
            end is None, -(end.timestamp()) if end else 0,
            msisdn is None, msisdn or "",
            uid is None, uid or 0,
            note,
        )

    best = {}
    for r in rows:
        if r[0] not in best or key(r) < key(best[r[0]]):
            best[r[0]] = r
    return best


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_first_per_group_matches_sorting(spark, seed):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    order = [("start", "ts_desc"), ("end", "ts_desc"), ("msisdn", "asc"), ("uid", "asc"), ("note", "asc")]
    got = {r.k: tuple(r) for r in first_per_group(df, ["k"], order, ["k", "start", "end", "msisdn", "uid", "note"]).collect()}
    assert got == _brute_first(rows)


@pytest.mark.parametrize("seed", [5, 6])
def test_counts_match_python(spark, seed):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    distinct = {r.msisdn: r.subscribers for r in count_unique(df, "uid", by=["msisdn"]).collect()}
    values = {r.msisdn: r.subscribers for r in count_values(df, "uid", by=["msisdn"]).collect()}
    groups = {r[3] for r in rows}
    assert set(distinct) == set(values) == groups
    for g in groups:
        uids = [r[4] for r in rows if r[3] == g and r[4] is not None]
        assert distinct[g] == len(set(uids)) and values[g] == len(uids)
    assert count_unique(df.where("false"), "uid").first()[0] == 0
