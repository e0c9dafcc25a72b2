"""Token alignment against a merge by sets of ends, and against whole texts' ids."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from carrierkpi.llm import alignment
from carrierkpi.llm.tokens import tokenizer_file

PATHS = [tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")]

# Made up for the test: odd white space, contractions, special tokens' text, other scripts, a piece's own space mark.
TEXTS = [
    None, "", " ", "  ", "Hello, world!", "It's  DON'T\tstop\n now \r\n", " two  spaces  ", "a\x1c b \x1d c\x85 d  e",
    "x<|endoftext|>y </s> <s> <|endoftext|>", "é ́ été 数字 123 456,7 ½", "a ▁ b", "\U0001f600 \U0001f600\U0001f600",
    "hahaha" * 400, "word, " * 3000, "#### ----; {\r\n}\r", "nul \x00 byte", "0.5% of $12;\r x",
]


def _plain(text: str | None, a, b, spell_a, spell_b):
    """Groups of one text from whole-text ids: cut wherever both sides have an end."""
    if not text:
        return []
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    spelt = [[s[i] for i in side] for s, side in zip((spell_a, spell_b), ids)]
    if any(b"".join(side) != b" " + text.encode() for side in spelt):
        return []
    ends = [np.cumsum([len(x) for x in side]).tolist() for side in spelt]
    groups, at = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        to = [side.index(end, start) + 1 for side, start in zip(ends, at)]
        groups.append((ids[0][at[0] : to[0]], ids[1][at[1] : to[1]]))
        at = to
    return groups


@pytest.fixture(scope="module")
def sides():
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(PATHS[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    table = {v: k for k, v in _byte_characters().items()}
    spell_a = {i: bytes(table[c] for c in t) for t, i in a.get_vocab().items() if t != "<|endoftext|>"}
    spell_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in enumerate(map(b.id_to_piece, range(b.get_piece_size())))]
    return a, b, spell_a, spell_b


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [c for c in range(256) if c not in shown]
    return {c: chr(c) for c in shown} | {c: chr(256 + i) for i, c in enumerate(hidden)}


@pytest.mark.parametrize("work", [1, 5, 64])
def test_pieces_of_the_merge_join_up(work):
    rng = np.random.default_rng(work)
    for size in (1, 2, 30, 700):
        cuts = [np.unique(np.append(rng.integers(1, 3 * size + 1, size), 3 * size + 1)) for _ in "ab"]
        i, j, group = alignment.overlaps(*cuts, work)
        starts = [np.append(0, side[:-1]) for side in cuts]
        want = [(x, y) for x in range(len(cuts[0])) for y in range(len(cuts[1]))
                if max(starts[0][x], starts[1][y]) < min(cuts[0][x], cuts[1][y])] if size < 100 else None
        common = np.intersect1d(*cuts)
        assert want is None or list(zip(i, j)) == want
        assert group.tolist() == np.searchsorted(common, cuts[0][i]).tolist()


@pytest.mark.parametrize("most_common", [500_000, 20, 0])
def test_groups_and_links_equal_a_plain_alignment(spark, tmp_path, monkeypatch, sides, most_common):
    texts = TEXTS + [f"Text {i}: some words, {i * 7919} and more words." for i in range(40)] + TEXTS[4:6] * 3
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0)], "doc_id long, text string, pairs int")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.conf.set("carrierkpi.output_root", f"{tmp_path}/out")
    monkeypatch.setattr(alignment, "MOST_COMMON", most_common)
    try:
        rows = {r.doc_id: r for r in alignment.aligned_documents(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.unset("carrierkpi.output_root")
    plain = {i: _plain(t, *sides) for i, t in [*enumerate(texts), (None, "no id")]}
    links = {i: Counter((x, y) for a, b in groups for x in a for y in b) for i, groups in plain.items()}
    widespread = Counter(pair for found in links.values() for pair in found)
    best = defaultdict(int)
    for (x, _), n in widespread.items():
        best[x] = max(best[x], n)
    assert rows.keys() == plain.keys()
    assert plain[10] == [] and plain[4] and plain[9] and plain[13]
    for i, groups in plain.items():
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert tuple(rows[i]) == (
            i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links[i].values()),
            sum(n for pair, n in links[i].items() if widespread[pair] == best[pair[0]]),
            sum(n * widespread[pair] for pair, n in links[i].items()),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        ), repr(texts[i] if i is not None else None)[:80]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.aligned_documents(spark, str(tmp_path)).count() == 0
