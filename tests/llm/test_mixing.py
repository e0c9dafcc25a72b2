"""Targets, totals and evenness of a mix."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from carrierkpi.llm import mixing

DOCS = "doc_id bigint, source string, text string, size string"


def _docs(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 7}", "w " * (i % 90) + "\x0bx", None) for i in range(600)]
    rows += [(601, None, "a b  c\n", "x"), (602, "s1", None, None), (603, "s1", "", None), (5, "s2", "two words", None),
             (5, "s2", "two words", None), (None, "s3", "no id", None), (700, "long", "word " * 50_000, None)]
    return spark.createDataFrame(rows, DOCS)


def test_target_words():
    got = mixing.target_words(np.array([10, 100, 1000]), np.array([5.0, 2, 1]), 1665, 2)
    assert got.tolist() == [20, 200, 1445]
    assert mixing.target_words(np.array([0, 3]), np.array([1.0, 1]), 100, 2).tolist() == [0, 6]
    assert mixing.target_words(np.array([50, 50]), np.array([3.0, 1]), 40, 2).tolist() == [30, 10]


@pytest.mark.parametrize("piece_rows", [50_000, 40])
def test_sources_get_their_targets(spark, monkeypatch, piece_rows):
    monkeypatch.setattr(mixing, "PIECE_ROWS", piece_rows)
    docs = _docs(spark)
    schedule, plan = mixing.mix(docs, block_words=64)
    rows = plan.collect()
    given = docs.collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((d.doc_id, len((d.text or "").split())) for d in given)
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken <= 2 * r.size
    assert all(r.source_size == sizes[r.source] for r in rows)
    assert all(r.target - 1 <= taken[r.source] <= r.target + 1e-6 for r in rows)
    parts = schedule.collect()
    assert Counter({k: v for k, v in taken.items() if v}) == sum((Counter({p.source: p.words}) for p in parts), Counter())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(5), block_words=64)[1].collect()))


def test_every_stretch_of_the_schedule_has_the_shares(spark):
    slots = np.array([500, 300, 199, 1])
    rows = sorted(mixing._schedule(spark, slots).collect())
    assert Counter(r.source_no for r in rows) == dict(enumerate(slots))
    assert all(sorted(r.turn for r in rows if r.source_no == s) == list(range(n)) for s, n in enumerate(slots))
    for at in range(0, 900, 100):
        part = Counter(r.source_no for r in rows[at : at + 100])
        assert abs(part[0] - 50) <= 3 and abs(part[1] - 30) <= 3


def test_taken_documents_keep_their_columns(spark):
    docs = _docs(spark)
    kept = mixing.mixed_documents(docs)
    assert kept.columns == [*docs.columns, "copies"]
    assert 0 < kept.count() <= docs.count() - 2
    assert kept.selectExpr("max(copies)").first()[0] <= 2


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    schedule, plan = mixing.mix(empty)
    assert schedule.count() == plan.count() == mixing.mixed_documents(empty).count() == 0


def test_mixed_documents_keep_columns_of_any_name(spark):
    docs = _docs(spark).selectExpr("*", "'x' AS _doc_id", "'x' AS _copies", "'x' AS taken", "'x' AS copies")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.where("_doc_id = 'x' AND _copies = 'x' AND copies > 0").count() == mixed.count() > 0
