"""Fixed patterns against plain regular expressions, and guess costs. All credentials are made up."""

from __future__ import annotations

import random
import re

import pytest

from carrierkpi.llm import secrets

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _plain_spans(text: str) -> list[tuple[int, int, int]]:
    spans = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(spans + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_fixed_spans_equal_plain_patterns():
    rng = random.Random(4)
    parts = ["token", "Api_Key", "to\u212aen", "password", " ", "=", ":", '"', "'", "AKIA", "ABCDEFG1234567", "0123456789abcdef",
             "deadbeef", "x", "é", "/+", "hunter2hunter2"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 10)))
        assert secrets.fixed_spans(text) == _plain_spans(text), text


@pytest.mark.parametrize("easy", ["password123", "qwertyuiop", "aaaaaaaaaaaaaaaa", "your_api_key", "Summer2024", "p4ssw0rd", "19991231", "abcabcabcabc"])
def test_spelled_values_are_cheap(easy):
    assert secrets.guess_bits(easy) < secrets.SECRET_BITS <= secrets.guess_bits("kV9#xTq2Lw")


def test_cost_never_exceeds_trying_characters():
    assert secrets.guess_bits("x7") == pytest.approx(secrets._character_bits("x") + secrets._character_bits("7"))
    assert secrets.guess_bits("") == 0


def test_query_columns(spark):
    rows = [(1, "pwd: kV9#xTq2Lw, and pwd: password123"), (2, None), (3, ""), (3, "token = abcdefabcdefabcdef"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS spans")
    got = secrets.find_secrets(docs).collect()
    assert sorted((r.doc_id or 0, r.n_assign, r.n_hex, r.spans) for r in got) == [
        (0, 0, 0, ""), (1, 0, 0, "value:5:15"), (2, 0, 0, ""), (3, 0, 0, ""), (3, 1, 1, "assign:0:26,hex:8:26")]
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_many_spans_take_linear_time():
    # Made-up values; comparing every two spans would take minutes.
    text = "pwd: kV9#xTq2Lw! and 0123456789abcdef0123 " * 30_000
    fixed, spans = secrets.all_spans(text)
    assert len(fixed) == 30_000 and len(spans) == 60_000


def test_any_number_of_spaces_before_a_value():
    for spaces in (0, 1, 7, 500_000):
        text = "password" + " " * spaces + ":" + " " * spaces + "kV9#xTq2Lw"  # a made-up value
        assert [s for s in secrets.all_spans(text)[1] if s[2] == len(text)], spaces


def test_long_texts():
    for part in ("a", "pwd: ", "token=", "=", "0"):
        secrets.all_spans(part * 200_000)


@pytest.mark.parametrize("before", [
    "password: ", "passwd=", "my secret = '", "token: ", "api-key: ", '{"dbPassword": "', "password is ", "DB_PWD=", "SECRET_KEY=",
    "AWS_SECRET_ACCESS_KEY=", "CLIENT_KEY: ", "Authorization: Bearer ", "authorization: Basic ", "token: access_key: "])
def test_hard_values_after_every_credential_name(before):
    # Made-up values: one has under 12 plain characters before a symbol, one is a long token.
    long = "".join(random.Random(5).choices("kV9xTq2LwZ7#rB~", k=700))
    for value in ("kV9#xTq2Lw", "q#" + long):
        text = f"x {before}{value} and more"
        assert secrets.all_spans(text)[1] == [(2 + len(before), 3, 2 + len(before) + len(value))]


def test_quoted_values_keep_their_last_signs_and_plain_words_are_no_secrets():
    assert secrets.all_spans("password: 'kV9#xTq2Lw!'")[1] == [(11, 3, 22)]  # made up
    assert secrets.all_spans("The secret is patience. Password: changeme")[1] == []


def test_reading_part_of_a_long_value_does_not_change_the_verdict():
    rng = random.Random(8)
    parts = ["a" * 90, "password", "abab" * 30, "qwertyuiop", "x9#", "K", "2024-06-15", "zz"]
    for _ in range(200):
        value = "".join(rng.choices(parts, k=rng.randrange(1, 9)))
        assert (secrets.guess_bits(value, 36) >= 36) == (secrets.guess_bits(value) >= 36)
