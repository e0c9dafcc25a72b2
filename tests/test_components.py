"""Identity clusters against a brute-force union-find over the same accounts."""

from __future__ import annotations

import os

import pandas as pd

from carrierkpi.operators.components import component_labels, identity_clusters


def _union_find(accounts: pd.DataFrame) -> dict[int, tuple[int, int]]:
    parent = {int(i): int(i) for i in accounts["id"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for col in ["uid", "msisdn"]:
        first = {}
        for i, v in zip(accounts["id"], accounts[col]):
            if v is None or (isinstance(v, float) and pd.isna(v)):
                continue
            if v in first:
                a, b = find(int(i)), find(first[v])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[v] = int(i)
    comps = {i: find(i) for i in parent}
    members: dict[int, list[int]] = {}
    for i, c in comps.items():
        members.setdefault(c, []).append(i)
    return {i: (min(members[c]), len(members[c])) for i, c in comps.items()}


def test_small_chain_and_singletons(spark):
    # Made-up accounts: 1-2 share a user, 2-3 share a number, 4 alone,
    # 5 and 6 differ only by a leading '+', 7 has nothing to share.
    rows = [
        (1, 10, "5511"), (2, 10, "5522"), (3, None, "5522"), (4, 40, "5544"),
        (5, None, "+5555"), (6, None, "5555"), (7, None, None),
    ]
    df = spark.createDataFrame(rows, "id bigint, uid bigint, msisdn string")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in identity_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1), 7: (7, 1)}


def test_matches_union_find_on_odd_tables(spark, odd):
    df = spark.read.parquet(os.path.join(odd, "mobile_accounts.parquet")).select("id", "uid", "msisdn")
    want = _union_find(df.toPandas().astype(object).where(lambda x: x.notna(), None))
    got = {r.id: (r.cluster_id, r.cluster_size) for r in identity_clusters(df).collect()}
    assert got == want


def test_long_chain_is_one_component(spark):
    # Made-up accounts in a row, each sharing a number with the next.
    n = 5000
    edges = spark.range(n - 1).selectExpr("id AS a", "id + 1 AS b")
    got = component_labels(edges)
    assert got.count() == n
    assert [r[0] for r in got.select("component").distinct().collect()] == [0]


def test_shuffled_chain_is_one_component(spark):
    n = 2000
    edges = spark.range(n - 1).selectExpr("(id * 7919) % 2003 AS a", "((id + 1) * 7919) % 2003 AS b")
    got = component_labels(edges).agg({"node": "count", "component": "max"}).first()
    assert sorted(got) == [0, n]


def test_component_edges_may_repeat_loop_or_lack_an_end(spark):
    # Made-up edges with every odd form.
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 2), (3, None), (5, 4), (5, 4)], "a bigint, b bigint")
    assert sorted(map(tuple, component_labels(edges).collect())) == [(1, 1), (2, 1), (4, 4), (5, 4)]
    assert component_labels(edges.limit(0)).count() == 0
