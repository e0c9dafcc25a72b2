"""Fixed patterns against plain regular expressions, and the votes on looser spans.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np

from carrierkpi.llm import personal_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD = "4539 1488 0343 6467"


def _plain_spans(text: str) -> list[tuple[int, int, int]]:
    def keeps(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
            return 16 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [(k, *m.span()) for k, name in enumerate(PLAIN) for m in re.finditer(PLAIN[name], text) if keeps(name, m[0])]


def test_fixed_spans_equal_plain_patterns():
    rng = random.Random(9)
    parts = ["jo@x.org", "@", "a.b", ".", "..", "1.2.3.4", "300.1.1.1.2", "+1 (702) 555-0742", "+", CARD, "4539148803436467",
             " ", " ", "-", "%", "é", "12", "0", "x", "@a.b@c.d-", "007.08.9.1", "1234567890123456789012", "(", ")"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 9)))
        assert pd_.fixed_spans(text) == _plain_spans(text), text


def test_long_runs_are_searched_in_linear_time():
    for char in "a1+@.- (":
        pd_.all_spans("jo@x.org " + char * 1_000_000, frozenset())
        list(pd_.candidates(char * 1_000_000 + " dot "))


def test_many_spans_take_linear_time():
    # Made-up addresses and numbers; comparing every two of them would take minutes.
    text = "write to 10.20.30.40 or call 0171 555 01 23 today. " * 40_000
    accepted = frozenset(code for _, code in pd_.candidates(text[:51]))
    fixed, spans = pd_.all_spans(text, accepted)
    assert len(fixed) == 40_000 and len(spans) == 40_000 * len(pd_.all_spans(text[:51], accepted)[1]) > 40_000


def test_unreliable_labeler_is_found():
    rng = np.random.default_rng(2)
    truth = rng.random(5000) < 0.4
    right = np.array([0.9, 0.85, 0.8, 0.5])
    votes = np.where(rng.random((5000, 4)) < right, truth[:, None], ~truth[:, None]) * 2
    likely, chance = pd_.reliabilities(votes, np.ones(5000))
    assert ((likely > 0.5) == truth).mean() > 0.9
    assert np.abs(chance[1, :, 2] - right).max() < 0.06


def _loose(spark):
    rows = [(i, f"Please call (702) 555-{i:04d} today") for i in range(60)]
    rows += [(100 + i, f"order {i:02d} 12 2024 33 x{i}") for i in range(60)]
    rows += [(200, "Contact jo dot or mail jo at mail dot com now, or jo@x.org"), (201, None), (202, ""), (None, f"card {CARD}")]
    return spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "5L AS n_chars", "'a' AS spans")


def test_votes_add_loose_spans_and_keep_fixed_ones(spark):
    docs = _loose(spark)
    out = pd_.without_personal_data(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r for r in out.collect()}
    assert got[3].text == "Please call <phone> today" and got[3].n_chars == 25
    assert got[103].text == "order 03 12 2024 33 x3"
    assert got[200].text.endswith("or <email>")
    assert (got[201].text, got[202].text, got[None].text) == (None, "", "card <card>")
    assert pd_.without_personal_data(docs.limit(0)).count() == 0


def test_digest_of_a_folder(spark, tmp_path):
    _loose(spark).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in pd_.personal_data(spark, str(tmp_path)).collect()}
    assert len(got) == 124
    assert got[201].base_sha256 == got[3].base_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert got[3].spans == "phone:12:26" and got[3].n_phone == 0
    assert got[None].spans == "card:5:24" and got[None].n_card == 1
