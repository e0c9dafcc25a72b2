"""Token ids of texts by public tokenizers, with each word encoded once.

Where a tokenizer never joins characters across a boundary, the ids of a text
are those of its parts in order. Texts repeat their words, so the parts' ids
are kept and a text costs one look-up a word.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from typing import AnyStr

import numpy as np

#: Longer words seldom repeat and are encoded anew each time.
LONGEST_KEPT = 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_ids(ids: Sequence[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return np.array(ids, dtype="<u4").tobytes()


def spellings(vocabulary: dict[str, int], word_end: str = "", stands_for: bytes = b"") -> dict[bytes, int]:
    """A byte-level vocabulary by its tokens' bytes; the text ``word_end`` that closes some tokens becomes ``stands_for``.

    Such vocabularies write each byte as one character: printable ones as
    themselves, the others, in order, as the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(c): bytes([c]) for c in plain}
    byte |= {chr(256 + i): bytes([c]) for i, c in enumerate(c for c in range(256) if c not in plain)}
    out = {}
    for token, i in vocabulary.items():
        closes = bool(word_end) and token.endswith(word_end)
        out[b"".join(byte[c] for c in (token[: -len(word_end)] if closes else token)) + (stands_for if closes else b"")] = i
    return out


class WordIds(dict):
    """Maps a word to its packed ids; unknown words are encoded on demand.

    Once ``most`` words are held all are forgotten, which costs time only.
    """

    def __init__(self, encode: Callable[[AnyStr], bytes], most: int):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, word: AnyStr) -> bytes:
        ids = self.encode(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids

    def of(self, words: Iterable[AnyStr]) -> bytes:
        """The ids of all ``words`` in order."""
        return b"".join(map(self.__getitem__, words))
