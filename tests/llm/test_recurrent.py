"""The network's gradients, probabilities and what it learns."""

from __future__ import annotations

import numpy as np
import pytest

from carrierkpi.llm import recurrent
from carrierkpi.llm.recurrent import GatedNetwork


def _network(hidden=5) -> GatedNetwork:
    net = GatedNetwork.start(np.arange(1, 9.0), size=3, hidden=hidden)
    for name in ("into", "across", "classes", "members"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    return net


def test_gradients_equal_differences():
    net, rng = _network(), np.random.default_rng(0)
    read, wanted = rng.integers(0, 8, (6, 4)), rng.integers(0, 8, (6, 4))
    fresh = rng.random((6, 4)) < 0.3
    read[fresh] = 8
    state = rng.normal(size=(4, 5))
    _, _, slopes = net.gradients(state, read, wanted, fresh)
    for p, slope in zip(net.parameters, slopes):
        for _ in range(25):
            at = tuple(rng.integers(0, n) for n in p.shape)
            old, losses = p[at], []
            for step in (1e-5, -1e-5):
                p[at] = old + step
                losses.append(net.gradients(state, read, wanted, fresh)[0])
            p[at] = old
            assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(slope[at], abs=2e-6)


def test_probabilities_add_up_to_one():
    net = _network()
    states = np.repeat(np.random.default_rng(1).normal(size=(1, 5)), 8, axis=0)
    assert np.exp(net.outputs(states, np.arange(8))).sum() == pytest.approx(1)


@pytest.mark.parametrize("window", [64, 3])
def test_whole_texts_in_lanes_equal_one_at_a_time(monkeypatch, window):
    monkeypatch.setattr(recurrent, "_WINDOW", window)
    monkeypatch.setattr(recurrent, "LANES", 4)
    net, rng = _network(), np.random.default_rng(2)
    texts = [rng.integers(0, 8, n) for n in (1, 30, 2, 7, 7, 1, 12, 5, 90)]
    begins = np.cumsum([0, *map(len, texts[:-1])])
    got = net.log_likelihoods(np.concatenate(texts), begins)
    for text, value in zip(texts, got):
        state, total, last = np.zeros((1, 5)), 0.0, 8
        for i in text:
            state = net.step(state, np.array([last]))[0]
            total += net.outputs(state, np.array([i]))[0]
            last = i
        assert value == pytest.approx(total)
    assert len(net.log_likelihoods(np.empty(0, int), np.empty(0, int))) == 0


def test_learns_an_order():
    texts = [np.array([1, 2, 3, 4, 5, 6, 0] * 3) for _ in range(400)]
    net = GatedNetwork.start(np.ones(8), size=3, hidden=16)
    losses = net.train(texts, lanes=8, rate=0.02)
    assert losses[0] > 1.8 and losses[-1] < 0.2
