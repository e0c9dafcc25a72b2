"""Connected components by alternating large-star and small-star steps.

The graph is a table of edges. A large-star step links every node's larger
neighbours to the smallest node in its neighbourhood, a small-star step does
the same for the node and its smaller neighbours. Both keep the components as
they are and flatten them towards stars whose centre is the smallest node;
the number of rounds grows with the logarithm of the longest path, not with
its length, so there is no limit on rounds.

Minima are aggregated map-side before they are shuffled, so a node with very
many neighbours never lands in one task; joining them back is an inner join,
which adaptive execution splits where a key is hot. Every round's edges are
checkpointed to the session's shared checkpoint folder, which keeps the plan
short and lets the job go on after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _towards_minimum(links: DataFrame, keep_self: bool) -> DataFrame:
    """Link each ``v`` of ``(u, v)`` to the smallest of ``u`` and its ``v``s.

    With ``keep_self`` the node ``u`` is linked too; else only ``v > u`` are.
    """
    lowest = links.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
    ends = links if keep_self else links.where("v > u")
    moved = ends.join(lowest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if keep_self:
        moved = moved.union(lowest.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)`` that has a neighbour.

    ``component`` is the smallest node reachable. Edges may be repeated, given
    in either direction or lead from a node to itself; an edge with a NULL end
    links nothing. An empty table gives an empty result.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        large = _towards_minimum(both, keep_self=False)
        down = large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        edges = _towards_minimum(down, keep_self=True).checkpoint()
        # Stars are a fixed point of both steps: the edge set stops changing.
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    children = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return children.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def memberships(accounts: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """``(id, key)`` for every non-NULL key of every account; kinds never collide."""
    parts = [
        accounts.where(col.isNotNull()).select("id", F.concat(F.lit(f"{kind}:"), col.cast("string")).alias("key"))
        for kind, col in keys.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def connected_components(nodes: DataFrame, edges_by_key: DataFrame) -> DataFrame:
    """``id, component``: the smallest node id reachable through shared keys.

    ``nodes`` has one row per ``id``; ``edges_by_key`` has ``(id, key)``. All
    members of a key are linked to its smallest member, so a key held by n
    nodes costs n edges.
    """
    hubs = edges_by_key.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    edges = edges_by_key.join(hubs, "key").select(F.col("id").alias("a"), "b")
    labels = component_labels(edges).withColumnRenamed("node", "id")
    return nodes.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def identity_clusters(accounts: DataFrame) -> DataFrame:
    """Accounts grouped into subscribers through a shared user or a shared number (exact text).

    One row per account: ``id``, ``cluster_id`` (smallest account id in its
    cluster) and ``cluster_size``.
    """
    keys = {"u": F.col("uid"), "m": F.col("msisdn")}
    comp = connected_components(accounts.select("id"), memberships(accounts, keys))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        "id", F.col("component").alias("cluster_id"), "cluster_size"
    )
