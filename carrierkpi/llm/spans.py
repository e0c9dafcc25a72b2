"""Which characters of a text given spans cover."""

from __future__ import annotations

from collections.abc import Iterable


def covered(text: str, spans: Iterable[tuple[int, int]]) -> bytearray:
    """One byte per character, 1 where a span (start, end) covers it; so an overlap costs no more than its length."""
    out = bytearray(len(text))
    for start, end in spans:
        out[start:end] = b"\1" * (end - start)
    return out
