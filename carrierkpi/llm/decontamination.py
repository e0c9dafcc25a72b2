"""Documents that contain passages of benchmark items, found with the q-gram lemma.

Texts are compared in lower case with runs of white space and punctuation as
one space. Every benchmark item is cut into windows of ``WINDOW`` bytes, one
every ``STRIDE`` (an item shorter than that is one window). A document is
contaminated if some stretch of it becomes a window with at most ``share`` of
the window's length in edits; so a copied passage of ``WINDOW + STRIDE`` bytes
is always covered, wherever it starts in the item.

If a window of length w matches with e edits, both sides share at least
``w + 1 - q (e + 1)`` of their q-grams, and the shared ones lie on at most
``e + 1`` neighbouring diagonals (position in the document less position in
the item). So shared q-grams are counted per window in overlapping bands of
diagonals, and only bands that reach the bound are aligned, within the band.

Copies with many words replaced have no such window. They are found with longer
windows (``EDITED_WINDOW``) that allow ``EDITED_SHARE`` of edits. Replaced words
are edits side by side, which spoil far fewer q-grams than scattered ones, so
there a fixed share of the q-grams is asked for instead of the lemma's bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table
from .words import PUNCTUATION, SPACE, words_of

Q = 12
WINDOW = 50
STRIDE = 5
SHARE = 0.05

#: Windows for copies with replaced words; items under ``EDITED_LEAST`` bytes have none.
EDITED_WINDOW = 160
EDITED_STRIDE = 40
EDITED_SHARE = 0.25
EDITED_LEAST = 80
#: The part of such a window's length that it must share in q-grams.
_EDITED_GRAMS = 0.2

#: Benchmark text that one index holds; larger benchmarks get several.
INDEX_BYTES = 4_000_000

#: Diagonals by which neighbouring bands are apart, at least.
_BAND = 16
#: Regions that are aligned at once, and pairs of equal q-grams that are counted at once.
_ALIGN = 4096
_PAIRS = 1_000_000
_FILTER_BITS = 22


def _plain(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, next row, bytes, offsets)``: texts with each run of breaks as one space."""
    for first, after, words in words_of(texts, SPACE + PUNCTUATION):
        solid = words.data != 32
        keep = solid.copy()
        keep[1:] |= solid[:-1]
        lengths = np.zeros(after - first, dtype=np.int64)
        places = np.concatenate(([0], np.cumsum(keep)))
        if len(words.row):
            cuts = np.searchsorted(words.row, np.arange(first, after + 1))
            filled = cuts[1:] > cuts[:-1]
            begins = places[words.start[cuts[:-1][filled]]]
            lengths[filled] = places[words.end[cuts[1:][filled] - 1]] - begins
            starts = np.zeros(after - first, dtype=np.int64)
            starts[filled] = begins
        else:
            starts = lengths.copy()
        yield first, after, words.data[keep], np.stack([starts, starts + lengths])


def _grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for the ``Q`` bytes from each position on."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    head = np.ndarray(n, dtype="<u8", buffer=data, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    tail = np.ndarray(n, dtype="<u4", buffer=data, offset=8, strides=(1,)).astype(np.uint64)
    code = (head ^ (head >> np.uint64(29))) + tail * np.uint64(0xBF58476D1CE4E5B9)
    return (code ^ (code >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


@dataclass
class BenchmarkIndex:
    """Where each q-gram of the benchmark stands, and the windows around it."""

    data: np.ndarray
    ids: np.ndarray  # of items, as text
    window_item: np.ndarray
    window_start: np.ndarray  # in data
    window_size: np.ndarray
    window_edits: np.ndarray
    window_grams: np.ndarray  # q-grams that a match shares at least
    band: int  # diagonals by which neighbouring bands are apart
    code: np.ndarray  # sorted, repeated for each place
    place: np.ndarray  # in data
    first_window: np.ndarray  # of the windows that hold the gram at a place
    after_window: np.ndarray
    known: np.ndarray  # by the top bits of codes

    @classmethod
    def of(cls, ids: list[str], texts: list[str | None], share: float = SHARE, edited: bool = False) -> BenchmarkIndex:
        """Windows for passages with up to ``share`` of edits, or those for ``edited`` copies."""
        longest, stride, least = (EDITED_WINDOW, EDITED_STRIDE, EDITED_LEAST) if edited else (WINDOW, STRIDE, Q)
        parts, windows, at = [], [], 0
        for first, _, data, offsets in _plain(pa.array(texts, pa.string())):
            for item, (s, e) in enumerate(offsets.T.tolist(), first):
                size = min(longest, e - s)
                if size >= least:
                    begins = [*range(0, e - s - size, stride), e - s - size]
                    if edited:
                        edits, grams = int(EDITED_SHARE * size), int(_EDITED_GRAMS * size)
                    else:
                        edits = max(0, min(int(share * size), size // Q - 1))
                        grams = size + 1 - Q * (edits + 1)
                    text = data[s:e].tobytes()
                    # Windows of a repetitive item are alike; the first of them finds all that the others would.
                    distinct = {text[b : b + size]: b for b in reversed(begins)}
                    windows += [(item, at + s + b, size, edits, grams) for b in sorted(distinct.values())]
            parts.append(data)
            at += len(data)
        data = np.concatenate([*parts, np.zeros(0, np.uint8)])
        item, start, size, edits, grams = np.array(windows, dtype=np.int64).reshape(-1, 5).T
        codes = _grams(data)
        place = np.arange(len(codes))
        # Windows are sorted by start and end: those that hold a gram are neighbours.
        low, high = np.searchsorted(start + size, place + Q), np.searchsorted(start, place, side="right")
        place = place[low < high]
        order = place[np.argsort(codes[place], kind="stable")]
        known = np.zeros(1 << _FILTER_BITS, dtype=bool)
        known[codes[order] >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(data, np.array(ids, dtype=object), item, start, size, edits, grams,
                   max(_BAND, int(edits.max(initial=0))), codes[order], order, low[order], high[order], known)

    def _regions(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """(row, window, band) of the bands that share enough q-grams with a window; some come twice."""
        codes = _grams(data)
        at = np.flatnonzero(self.known[codes >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(self.code, codes[at], side=s) for s in ("left", "right"))
        at, low, count = at[low < high], low[low < high], (high - low)[low < high]
        # All pairs of a window and a band lie within so many bytes of the text.
        reach = int(self.window_size.max() + self.window_edits.max()) + self.band
        pairs = np.cumsum(count)
        begin = 0
        while begin < len(at):
            after = max(begin + 1, int(np.searchsorted(pairs, pairs[begin] - count[begin] + _PAIRS, side="right")))
            end = int(np.searchsorted(at, at[after - 1] + reach, side="right"))
            yield self._crowded(data, offsets, at[begin:end], low[begin:end], count[begin:end])
            begin = after if end < len(at) else end

    def _crowded(
        self, data: np.ndarray, offsets: np.ndarray, at: np.ndarray, low: np.ndarray, count: np.ndarray
    ) -> np.ndarray:
        """Regions among the q-grams at ``at``, each of which has ``count`` entries in the index from ``low`` on."""
        spread = np.repeat(np.arange(len(at)), count)
        entry = low[spread] + np.arange(len(spread)) - (np.cumsum(count) - count)[spread]
        at = at[spread]
        filled = np.flatnonzero(offsets[1] > offsets[0])
        row = filled[np.searchsorted(offsets[0][filled], at, side="right") - 1]
        diagonal = at - self.place[entry] + len(self.data)  # never negative
        slack = int(self.window_edits.max())
        band = diagonal // self.band
        again = np.flatnonzero((diagonal % self.band < slack) & (band > 0))  # where bands overlap
        row, entry = np.append(row, row[again]), np.append(entry, entry[again])
        band = np.append(band, band[again] - 1)
        # Most shared grams stand alone: leave them out before looking at single windows.
        bound = self.window_grams
        item = self.window_item[self.first_window[entry]]
        bands = (len(data) + len(self.data)) // self.band + 1
        _, group, sizes = np.unique((row * len(self.ids) + item) * bands + band, return_inverse=True, return_counts=True)
        often = np.flatnonzero(sizes[group] >= bound.min())
        row, entry, band = row[often], entry[often], band[often]
        windows = self.after_window[entry] - self.first_window[entry]
        spread = np.repeat(np.arange(len(entry)), windows)
        window = self.first_window[entry][spread] + np.arange(len(spread)) - (np.cumsum(windows) - windows)[spread]
        found, shared = np.unique((row[spread] * len(bound) + window) * bands + band[spread], return_counts=True)
        found, band = np.divmod(found, bands)
        row, window = np.divmod(found, len(bound))
        return np.stack([row, window, band], axis=1)[shared >= bound[window]]

    def _matches(self, data: np.ndarray, offsets: np.ndarray, regions: np.ndarray) -> np.ndarray:
        """Which regions hold their window within its edits, by alignment inside the band."""
        row, window, band = regions.T
        slack = int(self.window_edits.max())
        lanes = np.arange(self.band + slack)
        size, edits = self.window_size[window], self.window_edits[window]
        start = self.window_start[window]
        doc = (start + band * self.band - len(self.data))[:, None] + lanes
        low, high = offsets[0][row][:, None], offsets[1][row][:, None]
        cost = np.zeros(doc.shape, dtype=np.int16)
        best = np.full(len(regions), np.iinfo(np.int16).max, dtype=np.int16)
        for i in range(int(size.max())):
            place = doc + i
            inside = (place >= low) & (place < high)
            char = np.where(inside, data[np.clip(place, 0, len(data) - 1)], 0)
            wanted = self.data[np.minimum(start + i, len(self.data) - 1)][:, None]
            new = cost + (char != wanted)
            new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)  # a byte of the item is missing
            cost = np.minimum.accumulate(new - lanes, axis=1) + lanes  # bytes of the document are extra
            done = size == i + 1
            best[done] = cost[done].min(axis=1)
        return best <= edits

    def items_in(self, texts: pa.Array) -> list[list[str]]:
        """The ids of the items whose passages each text contains, sorted."""
        found: list[set[str]] = [set() for _ in range(len(texts))]
        if len(self.code):
            for first, _, data, offsets in _plain(texts):
                known = np.empty(0, dtype=np.int64)  # pairs of row and item that need no further look
                for regions in self._regions(data, offsets):
                    tries = 4  # regions of a pair to look at: most pairs are settled by the first ones
                    while len(regions):
                        pairs = regions[:, 0] * len(self.ids) + self.window_item[regions[:, 1]]
                        unsettled = ~np.isin(pairs, known)
                        regions, pairs = regions[unsettled], pairs[unsettled]
                        _, begins, sizes = np.unique(pairs, return_index=True, return_counts=True)
                        part = np.flatnonzero(np.arange(len(pairs)) - np.repeat(begins, sizes) < tries)[:_ALIGN]
                        if len(part):
                            hits = np.unique(pairs[part][self._matches(data, offsets, regions[part])])
                            for row, item in zip(*divmod(hits, len(self.ids))):
                                found[first + row].add(self.ids[item])
                            known, regions = np.append(known, hits), np.delete(regions, part, axis=0)
                        tries *= 4
        return [sorted(x) for x in found]


def indexes(benchmark: DataFrame, most_bytes: int = INDEX_BYTES) -> Iterator[BenchmarkIndex]:
    """Indexes over ``benchmark (item_id, text)``, two for every ``most_bytes`` of text or one item.

    The first finds passages, the second copies with replaced words.
    """
    ids, texts, size = [], [], 0

    def both() -> Iterator[BenchmarkIndex]:
        return (BenchmarkIndex.of(ids, texts, edited=edited) for edited in (False, True))

    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        length = len(row[1] or "")
        if texts and size + length > most_bytes:
            yield from both()
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += length
    if texts:
        yield from both()


def benchmark_items(text: Column, benchmark: DataFrame) -> Column:
    """A column with the ids (as text) of the benchmark items that a text has passages of.

    Empty for empty and NULL texts and for an empty benchmark. Items under
    ``Q`` bytes are too short to tell from ordinary text and match nothing.
    """
    sc = benchmark.sparkSession.sparkContext

    def search(shared: Broadcast) -> Column:
        @F.arrow_udf("array<string>")
        def compute(texts: pa.Array) -> pa.Array:
            return pa.array(shared.value.items_in(texts), pa.list_(pa.string()))

        return compute(text)

    found = [search(sc.broadcast(index)) for index in indexes(benchmark)]
    return F.array_distinct(F.concat(F.array().cast("array<string>"), *found))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns."""
    return docs.where(F.size(benchmark_items(F.col("text"), benchmark)) == 0)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, items`` of the rows of ``documents`` that contain passages of ``benchmark`` items."""
    items = benchmark_items(F.col("text"), read_table(spark, root, "benchmark"))
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", items.alias("items")).where(F.size("items") > 0)
