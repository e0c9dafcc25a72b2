"""Document quality by gradient-boosted trees over text statistics.

Each text becomes a short row of statistics: how long its words are, how much
repeats, how much is punctuation, digits or capitals. The values are cut into
up to ``BINS`` bins, so the best split of a node comes from one histogram per
statistic. The fitted trees are flattened into arrays, and a whole batch of
texts walks down all trees at once, one level per numpy step.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import fold, labelled, read_table

FOLDS = 5

#: Most documents that the trees are fitted on; scoring covers all.
MOST_LABELLED = 20_000

BINS = 64
STATISTICS = (
    "bytes", "words", "word_length", "distinct_words", "top_word", "repeated_next", "lines", "distinct_lines",
    "capitals", "digits", "punctuation", "symbols", "stops", "ends_in_stop", "spaces", "beyond_ascii",
)

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SPACES = b" \t\n\r\x0b\x0c"
_ORDINARY = b".,;:'\"!?()-"
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _ORDINARY)


def statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for a whole text (all 0 for an empty or NULL one)."""
    data = text.encode("utf-8", "surrogatepass") if text else b""
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, w = len(data), len(words)
    counts = Counter(words)
    lines = data.split(b"\n")

    def share(of: bytes) -> float:
        return (n - len(data.translate(None, of))) / n

    stops = data.count(b".")
    return [
        float(np.log1p(n)), float(np.log1p(w)), n / w, len(counts) / w, max(counts.values()) / w,
        sum(map(eq, words, words[1:])) / w, len(lines) / w, len(set(lines)) / len(lines),
        share(_UPPER), share(_DIGITS), share(_ORDINARY), share(_SYMBOLS),
        stops / w, float(data.rstrip().endswith(b".")), share(_SPACES), share(bytes(range(128, 256))),
    ]


@dataclass
class Trees:
    """Complete binary trees of one depth, a row of ``feature``, ``cut`` and ``leaf`` for each tree.

    Node ``i`` sends a row to ``2 i + 1`` where its value is at most ``cut``,
    else to ``2 i + 2``.
    """

    base: float
    depth: int
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of statistics."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), dtype=np.int64)
        at = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            right = rows[at, self.feature[trees, node]] > self.cut[trees, node]
            node = 2 * node + 1 + right
        total = self.base + self.leaf[trees, node - (2**self.depth - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-total))

    def score(self, text: Column) -> Column:
        """The chance of label 1 for each text, computed in Arrow batches."""

        @F.arrow_udf("double")
        def compute(texts: pa.Array) -> pa.Array:
            rows = np.array([statistics(t.as_py()) for t in texts], dtype=np.float64).reshape(-1, len(STATISTICS))
            parts = [self.chance(rows[i : i + 2048]) for i in range(0, len(rows), 2048)]
            return pa.array(np.concatenate([np.empty(0), *parts]), pa.float64())

        return compute(text)


def fit(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.1, least: float = 5.0
) -> Trees:
    """Boost ``trees`` trees on the logistic loss; ``least`` is the least weight (Hessian sum) of a leaf.

    With no rows, or one label only, the score is constant.
    """
    n = len(rows)
    inner, leaves = 2**depth - 1, 2**depth
    feature = np.zeros((trees, inner), dtype=np.int64)
    cut = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, leaves))
    mean = (labels.sum() + 1) / (n + 2)
    model = Trees(float(np.log(mean / (1 - mean))), depth, feature, cut, leaf)
    if not n:
        return model
    n_features = rows.shape[1]
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(n_features)]
    binned = np.stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)], axis=1)
    slots = binned + np.arange(n_features) * BINS
    total = np.full(n, model.base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            keys = ((node - first)[:, None] * (n_features * BINS) + slots).ravel()
            shape = (width, n_features, BINS)
            g, h = (
                np.bincount(keys, np.repeat(x, n_features), minlength=int(np.prod(shape))).reshape(shape).cumsum(axis=2)
                for x in (slope, weight)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < least) | (all_h - h < least)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            best_feature, best_bin = best // BINS, best % BINS
            for k in range(width):
                f, b = best_feature[k], best_bin[k]
                if gain[k, f, b] > 1e-6 and b < len(edges[f]):
                    feature[t, first + k], cut[t, first + k] = f, edges[f][b]
            right = rows[np.arange(n), feature[t, node]] > cut[t, node]
            node = 2 * node + 1 + right
        at = node - inner
        step = rate * np.bincount(at, slope, minlength=leaves) / (np.bincount(at, weight, minlength=leaves) + 1)
        leaf[t] = step
        total += step[at]
    return model


def learn(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Trees:
    """Fit trees on ``labels (doc_id, quality)`` and the texts of ``docs (doc_id, text)``.

    Rows whose id falls into fold 0 of ``FOLDS`` are held out. ``most`` bounds
    the labelled texts that are used; only their statistics reach the driver.
    """
    taught = labels.where(fold(F.col("doc_id"), FOLDS) != 0)
    sample = labelled(docs, taught, "quality", most)

    def measure(batches):
        for batch in batches:
            rows = pa.array([statistics(t.as_py()) for t in batch.column("text")], pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("label"), rows], names=["label", "row"])

    found = sample.select("text", "label").mapInArrow(measure, "label int, row array<double>").toArrow()
    rows = np.array(found.column("row").to_pylist(), dtype=np.float64).reshape(-1, len(STATISTICS))
    marks = np.array(found.column("label").to_pylist(), dtype=np.float64)
    order = np.lexsort((*rows.T, marks))  # tasks end in any order; sums of floats should not depend on it
    return fit(rows[order], marks[order])


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``."""
    docs = read_table(spark, root, "documents")
    model = learn(docs, read_table(spark, root, "labels"))
    scored = docs.select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
