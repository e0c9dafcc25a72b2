"""Counts and scores against plain Python, and whether the model beats counts on unseen texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carrierkpi.llm import language_model as lm

DOCS = "doc_id bigint, text string, score string"


def _texts(n: int) -> list[str | None]:
    """Made-up texts in two made-up languages, with rare words built from their syllables."""
    rng = random.Random(6)
    syllables = [["ka", "to", "mi", "ru", "sen"], ["bel", "ung", "tch", "ork", "wy"]]
    common = [[f"{a}{b}" for a in s[:3] for b in s] for s in syllables]
    out: list[str | None] = [None, "", "ONLY\x0bonce"]
    for i in range(n):
        kind = i % 2
        out.append(" ".join(
            rng.choice(common[kind]) if rng.random() < 0.7 else "".join(rng.choices(syllables[kind], k=5))
            for _ in range(rng.randrange(1, 60))))
    return out


def test_counts_and_scores(spark, monkeypatch):
    monkeypatch.setattr(lm, "DICTIONARY", 40)
    rows = [(i, t, "x") for i, t in enumerate(_texts(500))] + [(None, "no id", None), (3, "same id", None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    train = docs.where("doc_id % 5 > 0")
    model = lm.learn(train)
    counted = Counter(w for i, t, _ in rows if i and i % 5 for w in [*(t or "").lower().split(), "<end>"])
    total, distinct = sum(counted.values()), len(counted)
    assert (model.tokens, model.distinct) == (total, distinct)
    assert len(model.vocabulary.word) <= 40
    got = model.score(docs).collect()
    assert len(got) == len(rows)
    want = {}
    for i, t, _ in rows:
        words = [*(t or "").lower().split(), "<end>"]
        base = sum(math.log10((counted[w] + 1) / (total + distinct + 1)) for w in words)
        want.setdefault(i, []).append((len(words), sum(w in counted for w in words), pytest.approx(base)))
    for r in got:
        assert (r.n_tokens, r.n_known, r.base_score) in want[r.doc_id]
    unseen = [r for r in got if r.doc_id is not None and r.doc_id % 5 == 0]
    assert sum(r.score for r in unseen) > 0.97 * sum(r.base_score for r in unseen)


def test_chances_of_all_words_add_up_to_one(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", 4095)
    docs = spark.createDataFrame([(i, "aa bb cc xa ya" if i % 2 else "aa za") for i in range(30)], "doc_id bigint, text string")
    model = lm.learn(docs)
    # A text of one word has the chance of the word and then the end; take the end's out.
    net, vocabulary = model.network, model.vocabulary
    state = net.step(np.zeros((1, net.hidden), np.float32), np.array([len(net.into) - 1]))[0]
    ids = np.arange(lm.FREQUENT + 1 + lm.ENDINGS)
    assert np.exp(net.outputs(np.repeat(state, len(ids), axis=0), ids)).sum() == pytest.approx(1, abs=1e-4)
    assert vocabulary.group_total.min() == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([(1, "a word"), (2, None)], "doc_id bigint, text string")
    model = lm.learn(docs.limit(0))
    got = {r.doc_id: r for r in model.score(docs).collect()}
    assert got[1].n_tokens == 3 and got[1].n_known == got[2].n_known == 0
    assert model.score(docs.limit(0)).count() == 0


@pytest.mark.parametrize("task", [250_000, 5000])
def test_network_learns_from_all_texts(spark, monkeypatch, task):
    monkeypatch.setattr(lm, "TASK_TOKENS", task)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(_texts(2500))], "doc_id bigint, text string").repartition(3)
    model = lm.learn(docs.where("doc_id % 5 > 0"))
    assert model.trained == model.tokens > 50_000
    unseen = model.score(docs.where("doc_id % 5 = 0")).collect()
    assert sum(r.score for r in unseen) > 0.97 * sum(r.base_score for r in unseen)


def test_parameters_are_averaged_by_tokens():
    def copy(tokens: int, value: float) -> pa.RecordBatch:
        weights = np.full(3, value, np.float32).tobytes()
        return pa.record_batch([pa.array([7], pa.int32()), pa.array([tokens]), pa.array([weights])], names=["slice", "tokens", "weights"])

    mean = next(lm._averaged(iter([copy(1, 4.0), copy(3, 0.0)])))
    assert np.frombuffer(mean["weights"][0].as_py(), np.float32).tolist() == [1, 1, 1]
    assert mean["tokens"].to_pylist() == [4]
