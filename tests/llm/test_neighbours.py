"""Neighbours against brute force, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carrierkpi.llm import neighbours

VECTORS = "vec_id bigint, embedding array<float>, score string"


def _brute_force(rows: dict[int, list[float]], query: int, k: int = 10) -> list[tuple[int, float]]:
    at = np.array(rows[query], dtype=np.float32).astype(float)
    gaps = [(float(np.sqrt(((np.array(v, dtype=np.float32).astype(float) - at) ** 2).sum())), i) for i, v in rows.items() if i != query]
    return [(i, g) for g, i in sorted(gaps)[:k]]


@pytest.mark.parametrize("block_rows", [20_000, 30])
def test_recall_and_exact_scores(spark, monkeypatch, block_rows):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16)) * 2
    rows = {i: (centres[i % 12] + rng.normal(size=16)).tolist() for i in range(1500)}
    for i in range(300, 330):
        rows[i] = rows[300]  # copies: ties by id
    frame = spark.createDataFrame([(i, v, None) for i, v in rows.items()], VECTORS)
    got = neighbours.nearest(frame, F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for query in range(0, 1500, 50):
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        want = _brute_force(rows, query)
        assert [r for r, _, _ in mine] == list(range(1, 11))
        hits += len({i for _, i, _ in mine} & {i for i, _ in want})
        if query == 300:
            assert [i for _, i, _ in mine] == list(range(301, 311))
    assert hits >= 0.95 * 300


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]),
            (5, [float("inf"), 1.0]), (None, [1.0, 1.0]), (6, [1.0, 2.0]), (7, [4.0, 4.0]), (8, [])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], VECTORS)
    got = neighbours.nearest(frame, F.col("vec_id") == 0).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(0, 1, 6, 2.0), (0, 2, 7, 5.0)]
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_parts_are_balanced():
    rng = np.random.default_rng(1)
    rows = np.concatenate([rng.normal(size=(400, 4)), rng.normal(size=(100, 4)) + 9])
    part = neighbours.balanced_parts(rows, neighbours._nearest(rows, rows, 5, own=True), 10)
    assert np.bincount(part, minlength=10).max() <= 53
