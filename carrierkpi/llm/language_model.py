"""Log-likelihood of whole documents under a recurrent language model.

Words are counted over all documents of the learning part. The most frequent
``FREQUENT`` words are predicted one by one by a gated recurrent network. All
other words are predicted by their ending: the network gives the chance of
each group of endings, which mostly tells the language and the word form, and
within a group a word's chance is its share of the group's counts. One word
that was never counted has its place in every group, so the chances of all
words add up to one.

The ``DICTIONARY`` most frequent words travel to the tasks with their counts.
The few tokens outside it are joined with the full table of counts, so no
word's count is cut off, however many words the corpus has.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .recurrent import GatedNetwork, Moments
from .tables import fold, read_table
from .words import words_of

CLASSES, CLASS_SIZE = 64, 64
FREQUENT = CLASSES * CLASS_SIZE - 1  # one place is the end of a text
ENDINGS = 64
DICTIONARY = 1 << 18

#: The corpus is read once, in rounds: the share of the texts in each, and the rate of learning.
#: The first is short, so that the tasks of later ones start from a network that already has its direction.
ROUNDS = ((0.1, 0.004), (0.2, 0.004), (0.3, 0.002), (0.4, 0.001))
#: Tokens for which a round starts another task.
TASK_TOKENS = 250_000

#: Tokens that a task trains on at a time, the most streams they are read in, and the least steps.
_TRAIN, _TRAIN_LANES, _STEPS = 1_000_000, 256, 60
#: Parts in which the tasks' parameters are averaged.
_SLICES = 128

#: Tokens of texts that are scored side by side.
_CHUNK = 2_000_000
_END = 0  # the id of the end of a text


def _endings(words) -> np.ndarray:
    """The last two bytes of each word as a number (one byte: that byte)."""
    last = words.data[words.end - 1].astype(np.int32)
    before = words.data[np.maximum(words.end - 2, 0)].astype(np.int32)
    return np.where(words.end - words.start > 1, before << 8, 0) | last


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words within some texts at a time."""

    def total(codes: list[np.ndarray], endings: list[np.ndarray]) -> pa.RecordBatch:
        codes_, endings_ = np.concatenate(codes), np.concatenate(endings)
        word, at, n = np.unique(codes_, return_index=True, return_counts=True)
        columns = [pa.array(word.view(np.int64)), pa.array(endings_[at]), pa.array(n)]
        return pa.record_batch(columns, names=["word", "ending", "n"])

    codes: list[np.ndarray] = []
    endings: list[np.ndarray] = []
    for batch in batches:
        for _, _, words in words_of(batch.column(0)):
            codes.append(words.hashes())
            endings.append(_endings(words))
            if sum(map(len, codes)) > _CHUNK:
                yield total(codes, endings)
                codes, endings = [], []
    if codes:
        yield total(codes, endings)


@dataclass
class Vocabulary:
    """The dictionary's words, sorted, with their counts and network ids, and the groups of endings."""

    word: np.ndarray
    count: np.ndarray
    id: np.ndarray  # -1 for words predicted by their ending
    group: np.ndarray  # by ending
    group_total: np.ndarray  # counts of a group's words, each and the uncounted one plus 1

    @classmethod
    def of(cls, word: np.ndarray, ending: np.ndarray, count: np.ndarray, all_endings: list[tuple[int, int, int]]) -> Vocabulary:
        """From the dictionary, and ``(ending, words, tokens)`` over all counted words."""
        order = np.argsort(word)
        word, ending, count = word[order], ending[order], count[order]
        ids = np.full(len(word), -1, dtype=np.int32)
        frequent = np.lexsort((word, -count))[:FREQUENT]
        ids[frequent] = np.arange(1, len(frequent) + 1)
        mass = np.zeros(1 << 16, dtype=np.int64)
        for e, words, tokens in all_endings:
            mass[e] = words + tokens
        np.subtract.at(mass, ending[frequent], count[frequent] + 1)
        group = np.full(1 << 16, ENDINGS - 1, dtype=np.int32)
        group[np.argsort(-mass, kind="stable")[: ENDINGS - 1]] = np.arange(ENDINGS - 1)
        return cls(word, count, ids, group, np.bincount(group, mass, minlength=ENDINGS) + 1)

    def id_counts(self, texts: int) -> np.ndarray:
        """How often each network id occurs in ``texts`` texts."""
        counts = np.zeros(FREQUENT + 1 + ENDINGS)
        counts[_END] = texts
        counts[self.id[self.id > 0]] = self.count[self.id > 0]
        counts[FREQUENT + 1 :] = self.group_total - 1
        return counts

    def read(self, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each word: its hash, its count (-1 outside the dictionary) and its network id."""
        codes = words.hashes().view(np.int64)
        by_ending = self.group[_endings(words)] + FREQUENT + 1
        if not len(self.word):
            return codes, np.full(len(codes), -1), by_ending
        at = np.minimum(np.searchsorted(self.word, codes), len(self.word) - 1)
        known = self.word[at] == codes
        ids = np.where(known, self.id[at], -1)
        return codes, np.where(known, self.count[at], -1), np.where(ids < 0, by_ending, ids)


@dataclass
class LanguageModel:
    """A vocabulary, a trained network and the full table ``word, n`` of counts."""

    vocabulary: Vocabulary
    network: GatedNetwork
    counts: DataFrame
    tokens: int
    distinct: int
    texts: int
    trained: int  # tokens that the network has learned from

    def score(self, docs: DataFrame, **extra: Column) -> DataFrame:
        """``doc_id``, ``extra`` columns, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row.

        The end of a text is a token. ``n_known`` are tokens that were counted
        in learning. ``base_score`` is the log10-probability by counts alone
        (each plus 1), ``score`` that of the model. NULL is an empty text.
        """
        spark = docs.sparkSession
        checkpoint_root(spark)
        shared = spark.sparkContext.broadcast((self.vocabulary, self.network))
        texts = self.texts

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary, network = shared.value
            for batch in batches:
                yield from _scored(batch, vocabulary, network, texts)

        inner = docs.select("doc_id", *(c.alias(k) for k, c in extra.items()), "text")
        kept = [f for f in inner.schema.fields if f.name != "text"]
        shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
        shape += ", n_tokens long, n_known long, logs double, model double, rare array<struct<word: long, times: long>>"
        part = inner.mapInArrow(run, shape).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
        rare = part.select("_row", F.explode("rare").alias("rare")).select("_row", "rare.word", "rare.times")
        found = rare.join(self.counts.select("word", "n"), "word").groupBy("_row").agg(
            F.sum("times").alias("_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("_logs")
        )
        more = F.coalesce("_logs", F.lit(0.0))
        norm = float(np.log10(self.tokens + self.distinct + 1))
        return part.join(found, "_row", "left").select(
            *(f.name for f in kept), "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
            (F.col("logs") + more - F.col("n_tokens") * norm).alias("base_score"),
            (F.col("model") + more).alias("score"),
        )


def _with_ends(ids: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of ``n`` texts with an end after each, and where each text begins."""
    sizes = np.bincount(rows, minlength=n) + 1
    begins = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    out = np.full(int(sizes.sum()), _END, dtype=np.int32)
    out[np.arange(len(ids)) + rows] = ids
    return out, begins


def _scored(batch: pa.RecordBatch, vocabulary: Vocabulary, network: GatedNetwork, texts: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``batch`` with ``text`` replaced by sums over its tokens."""
    column = batch.schema.get_field_index("text")
    group_logs = np.log10(vocabulary.group_total)

    def finish(first: int, after: int, parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        n = after - first
        rows, codes, counts, ids = (np.concatenate(x) for x in zip(*parts))
        rows = rows - first
        known = counts >= 0
        logs = np.log10(np.maximum(counts, 0) + 1)
        by_ending = ids > FREQUENT
        net = network.log_likelihoods(*_with_ends(ids, rows, n)) / np.log(10)
        inside = np.where(by_ending, logs, 0)
        inside[by_ending] -= group_logs[ids[by_ending] - FREQUENT - 1]
        left = np.flatnonzero(~known)
        order = left[np.lexsort((codes[left], rows[left]))]
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = (np.diff(rows[order]) != 0) | (np.diff(codes[order]) != 0)
        starts = np.flatnonzero(fresh)
        times = np.diff(np.append(starts, len(order)))
        rare = pa.StructArray.from_arrays([pa.array(codes[order][starts]), pa.array(times.astype(np.int64))], ["word", "times"])
        offsets = np.searchsorted(rows[order][starts], np.arange(n + 1)).astype(np.int32)
        columns = [batch.column(i).slice(first, n) for i in range(batch.num_columns) if i != column]
        names = [name for name in batch.schema.names if name != "text"]
        sums = {
            "n_tokens": np.bincount(rows, minlength=n) + 1,
            "n_known": np.bincount(rows[known], minlength=n) + (texts > 0),
            "logs": np.bincount(rows, logs, minlength=n) + np.log10(texts + 1),
            "model": np.bincount(rows, inside, minlength=n) + net,
        }
        arrays = [*columns, *map(pa.array, sums.values()), pa.ListArray.from_arrays(pa.array(offsets), rare)]
        return pa.record_batch(arrays, names=[*names, *sums, "rare"])

    parts: list[tuple[np.ndarray, ...]] = []
    begin = 0
    for _, after, words in words_of(batch.column(column)):
        parts.append((words.row, *vocabulary.read(words)))
        if sum(len(p[0]) for p in parts) > _CHUNK or after == batch.num_rows:
            yield finish(begin, after, parts)
            begin, parts = after, []


def _trained(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, network: GatedNetwork, rate: float
) -> Iterator[pa.RecordBatch]:
    """Parameters of ``network`` after training on all texts of a task, in slices, with the number of tokens."""
    network = deepcopy(network)
    moments = Moments.of(network.parameters)
    texts: list[np.ndarray] = []
    waiting = tokens = 0

    for batch in batches:
        for first, after, found in words_of(batch.column(0)):
            ids, begins = _with_ends(vocabulary.read(found)[2], found.row - first, after - first)
            texts += np.split(ids, begins[1:])
            waiting += len(ids)
            tokens += len(ids)
            if waiting > 2 * _TRAIN:  # what is left for the end is never a short rest
                cut = int(np.searchsorted(np.cumsum([len(t) for t in texts]), waiting - _TRAIN)) + 1
                network.train(texts[:cut], _TRAIN_LANES, rate=rate, falls=False, moments=moments, least_steps=_STEPS)
                texts = texts[cut:]
                waiting = sum(map(len, texts))
    if tokens:
        network.train(texts, _TRAIN_LANES, rate=rate, falls=False, moments=moments, least_steps=_STEPS)
        parts = np.array_split(np.concatenate([p.ravel() for p in network.parameters]), _SLICES)
        columns = [pa.array(range(_SLICES), pa.int32()), pa.array([tokens] * _SLICES), pa.array([p.tobytes() for p in parts])]
        yield pa.record_batch(columns, names=["slice", "tokens", "weights"])


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of each slice over all tasks, weighted by their tokens."""
    sums: dict[int, np.ndarray] = {}
    tokens: Counter[int] = Counter()
    for batch in batches:
        for part, n, weights in zip(*(c.to_pylist() for c in batch.columns)):
            sums[part] = sums.get(part, 0) + np.frombuffer(weights, np.float32) * float(n)
            tokens[part] += n
    means = [(sums[k] / tokens[k]).astype(np.float32).tobytes() for k in sums]
    columns = [pa.array(list(sums), pa.int32()), pa.array([tokens[k] for k in sums], pa.int64()), pa.array(means, pa.binary())]
    yield pa.record_batch(columns, names=["slice", "tokens", "weights"])


def _train(docs: DataFrame, vocabulary: Vocabulary, network: GatedNetwork, tokens: int) -> int:
    """Train ``network`` on all texts of ``docs``, which have ``tokens`` tokens; returns how many were read.

    In each round every task trains a copy on its own texts; the next round starts from the mean of the copies.
    """
    sc = docs.sparkSession.sparkContext
    words = sc.broadcast(vocabulary)
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit("network"), "doc_id"), F.lit(scale))
    shape = "slice int, tokens long, weights binary"
    begin, seen = 0.0, 0
    for share, rate in ROUNDS:
        after = begin + share
        part = docs.where((draw >= round(begin * scale)) & (draw < round(after * scale))).select("text")
        start = sc.broadcast(network)

        def run(batches: Iterator[pa.RecordBatch], start=start, rate=rate) -> Iterator[pa.RecordBatch]:
            return _trained(batches, words.value, start.value, rate)

        copies = part.coalesce(max(1, int(tokens * share) // TASK_TOKENS)).mapInArrow(run, shape)
        means = copies.repartition("slice").mapInArrow(_averaged, shape).toArrow().sort_by("slice")
        if means.num_rows:
            flat = np.frombuffer(b"".join(means.column("weights").to_pylist()), np.float32)
            for p, values in zip(network.parameters, np.split(flat, np.cumsum([p.size for p in network.parameters])[:-1])):
                p[...] = values.reshape(p.shape)
            seen += means.column("tokens")[0].as_py()
        begin = after
    return seen


def learn(docs: DataFrame) -> LanguageModel:
    """Count all words of ``docs (doc_id, text)`` and train the network on all texts.

    An empty table gives a model that knows no word.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.count()
    found = docs.select("text").mapInArrow(_counted, "word long, ending int, n long")
    counts = found.groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n")).checkpoint()
    endings = counts.groupBy("ending").agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("tokens")).collect()
    words, tokens = sum(r.words for r in endings), sum(r.tokens for r in endings)

    # The lowest count at which the words fit the dictionary, from how many words have each count.
    least, room = 1, DICTIONARY
    for r in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        room -= r["count"]
        if room < 0:
            least = r["n"] + 1
            break
    top = counts.where(F.col("n") >= least).toArrow()
    vocabulary = Vocabulary.of(
        *(top.column(c).to_numpy() for c in ("word", "ending", "n")), [(r.ending, r.words, r.tokens) for r in endings]
    )

    network = GatedNetwork.start(vocabulary.id_counts(texts), CLASS_SIZE)
    trained = _train(docs, vocabulary, network, tokens + texts)
    return LanguageModel(vocabulary, network, counts, tokens + texts, words + (texts > 0), texts, trained)


def language_model_scores(spark: SparkSession, root: str, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Log10-probabilities of every row of ``documents``, learned without the held-out fold."""
    docs = read_table(spark, root, "documents")
    aside = fold(F.col("doc_id"), folds) == held_out
    model = learn(docs.where(~aside))
    return model.score(docs, held_out=aside).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
