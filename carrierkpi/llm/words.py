"""Words of many texts at once, as numpy arrays.

An Arrow column of texts is one run of UTF-8 bytes with offsets. Words are
found and hashed on that run directly, without a Python object for each word.
A word's hash is a polynomial in its bytes modulo 2**64, taken from running
sums, so hashing costs the same for words of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that are worked on at once; bounds memory to a few dozen times as much.
STEP = 1 << 19

SPACE = b" \t\n\r\x0b\x0c"
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base % (1 << 64), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, STEP), _powers(pow(_BASE, -1, 1 << 64), STEP)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread differences over all bits (the low bits of a polynomial modulo 2**64 are weak)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of some consecutive texts, in order: the row of each and where its bytes lie in ``data``."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def hashes(self, beginning: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``beginning`` bytes."""
        out = np.empty(len(self.row), dtype=np.uint64)
        end = self.end if beginning is None else np.minimum(self.end, self.start + beginning)
        at = 0
        while at < len(out):
            base = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.end, base + STEP, side="right")))
            s, e = self.start[at:to] - base, end[at:to] - base
            size = int(e[-1]) if beginning is None else int(e.max())
            up, down = (_UP, _DOWN) if size <= STEP else (
                _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), int(s[-1]))
            )
            sums = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(_VALUES[self.data[base : base + size]] * up[:size], out=sums[1:])
            out[at:to] = (sums[e] - sums[s]) * down[s]
            at = to
        return _mixed(out + (np.uint64(0) if beginning is None else np.uint64(beginning)))


def words_of(texts: pa.Array, breaks: bytes = SPACE, lower: bool = True) -> Iterator[tuple[int, int, Words]]:
    """``(first row, next row, words)`` for consecutive groups of texts.

    Words are runs of bytes outside ``breaks`` (ASCII characters); ASCII
    letters are lower-cased if ``lower``. A group holds whole texts: as many as
    fit ``STEP`` bytes, or one longer text. NULL and empty texts have no words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    whole = texts.buffers()[2]
    table = bytes(32 if c in breaks else c + 32 if lower and 65 <= c <= 90 else c for c in range(256))
    row = 0
    while row < n:
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + STEP, side="right")) - 1)
        low, high = int(offsets[row]), int(offsets[to])
        raw = whole[low:high].to_pybytes().translate(table) if high > low else b""
        data = np.frombuffer(raw, dtype=np.uint8)
        solid = np.zeros(len(data) + 2, dtype=bool)
        solid[1:-1] = data != 32
        cuts = np.unique(offsets[row : to + 1] - low)  # words end with their text
        start = solid[1:] & ~solid[:-1]
        end = solid[:-1] & ~solid[1:]
        inner = cuts[(cuts > 0) & (cuts < len(data))]
        start[inner] = solid[inner + 1]
        end[inner] = solid[inner]
        starts, ends = np.flatnonzero(start), np.flatnonzero(end)
        rows = row + np.searchsorted(offsets[row + 1 : to + 1] - low, starts, side="right")
        yield row, to, Words(data, rows, starts, ends)
        row = to
