"""Exact counts and per-group row picks.

All of these are hash aggregates with a map-side partial step, so a key that
holds a large share of the rows is combined inside each task before the
shuffle instead of being collected into one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import ntz_micros


def count_unique(df: DataFrame, key: str, by: Sequence[str | Column] = (), alias: str = "subscribers") -> DataFrame:
    """Exact number of distinct non-NULL ``key`` values, overall or per ``by``.

    Overall it returns one row even on empty input (0); grouped it returns one
    row per group present, 0 when all the group's keys are NULL.
    """
    agg = F.count_distinct(F.col(key)).alias(alias)
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def count_values(df: DataFrame, key: str, by: Sequence[str | Column], alias: str = "subscribers") -> DataFrame:
    """Number of non-NULL ``key`` values per group, repeats and join fan-out included."""
    return df.groupBy(*by).agg(F.count(F.col(key)).alias(alias))


def _order_fields(order: Sequence[tuple[str, str]]) -> list[Column]:
    fields: list[Column] = []
    for i, (name, kind) in enumerate(order):
        c = F.col(name)
        fields.append(c.isNull().alias(f"_n{i}"))
        if kind == "ts_desc":
            fields.append((-ntz_micros(c)).alias(f"_v{i}"))
        elif kind == "num_desc":
            fields.append((-c).alias(f"_v{i}"))
        elif kind == "asc":
            fields.append(c.alias(f"_v{i}"))
        else:
            raise ValueError(f"unknown order kind {kind!r}")
    return fields


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    columns: Sequence[str],
) -> DataFrame:
    """One row per group of ``keys``: the row that sorts first by ``order``.

    ``order`` lists ``(column, kind)`` with kind ``asc`` (any orderable type),
    ``ts_desc`` (``timestamp_ntz``) or ``num_desc`` (numbers); NULLs always
    sort last. ``columns`` is the output, in order; key columns may appear in
    it. Implemented as ``min`` over a struct whose leading fields encode the
    ordering, which is an ordinary aggregate: it is combined map-side, so a
    group with a third of all rows never lands whole in one task, unlike a
    window ``row_number``. NULL keys form one group.
    """
    carried = [c for c in columns if c not in keys]
    ordered = F.struct(*_order_fields(order), *[F.col(c).alias(c) for c in carried])
    best = df.groupBy(*keys).agg(F.min(ordered).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in columns])
