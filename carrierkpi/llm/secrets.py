"""Secrets in texts: fixed patterns, and values that would be hard to guess.

Assignments to credential names, access keys and long hexadecimal runs are
found by fixed patterns. Values with other characters ("password: x#...") and
other credential wording ("pwd: ...", "login is ...", "Authorization: Bearer ...")
may as well be harmless words and placeholders. There the value decides:
a dynamic program finds the cheapest way to spell it as known words, dates,
repeats, keyboard walks and characters tried one by one. A value that costs at
least ``SECRET_BITS`` bits that way is a secret.
"""

from __future__ import annotations

import re
from collections import Counter
from math import inf, log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .spans import covered
from .tables import read_table

#: Kinds in the order in which spans with one start are listed; the last is added by guess cost.
KINDS = ("assign", "access", "hex", "value")
SECRET_BITS = 36.0

Span = tuple[int, int, int]  # start, kind, end

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_SIGN = re.compile(r"[:=]|\bis\b")
_VALUE = re.compile(
    r"""(?:(?P<main>password|passwd|secret(?:[_ -]?access)?(?:[_ -]?key)?|token|api[_ -]?key)"""
    r"""|(?<![^\W_])(?:pwd|pass|passphrase|passcode|pin|credentials?|auth|authorization|bearer|private[_ -]?key"""
    r"""|access[_ -]?key|client[_ -]?key|login|passwort|kennwort|contraseña|mot de passe))"""
    r"""["']?\x20*(?:[:=]|(?P<is>\bis\b))\x20*(?P<quote>["']?)(?:(?:bearer|basic)\x20+)?"""
    r"""(?![\w-]{1,40}[:=]\s)(?P<value>[^\s"'<>]{6,})""", re.I)
#: What follows "the secret is" in ordinary sentences.
_PLAIN_WORD = re.compile(r"[^\W\d_][a-zß-ÿ-]*")

#: Words that people put into passwords and placeholders, most common first.
COMMON_WORDS = """
password the your secret token key api example test admin user pass word love my here change me letmein welcome login
monkey dragon master shadow sunshine princess football baseball superman batman hello freedom whatever trust ninja
access default demo sample dummy placeholder value string none null true false database server service account private
public client root guest temp summer winter spring autumn january february march april may june july august september
october november december monday friday sunday john michael daniel jordan thomas george jessica ashley hunter soccer
hockey killer pepper cookie flower cheese computer internet google home house family money happy angel baby star blue
red green black white
""".split()
_BITS = {w: log2(i + 2) for i, w in reversed(list(enumerate(COMMON_WORDS)))}
_LONGEST = max(map(len, _BITS))

#: Rows of common keyboards and the alphabet; a walk may go either way.
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "qwertzuiop", "azertyuiop", "1234567890", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {a + b for row in WALKS for line in (row, row[::-1]) for a, b in zip(line, line[1:])}
_DATE = re.compile(r"(?:19|20)[0-9]{2}(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12][0-9]|3[01]))?)?"
                   r"|(?:0[1-9]|[12][0-9]|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?[0-9]{2}")
_LEET = str.maketrans("4301$5@7", "aeoissat")
#: Characters back to which a part of a value may begin, unless it is one run or walk.
_REACH = 64


def _character_bits(c: str) -> float:
    return log2(10 if c.isdigit() else 26 if c.islower() else 52 if c.isalpha() else 33)


def guess_bits(value: str, enough: float = inf) -> float:
    """The base-2 logarithm of the guesses that the cheapest spelling of ``value`` takes.

    Long values are read only until every spelling takes ``enough``.
    """
    lower = "".join(c.lower()[0] for c in value)  # one character for each, so that positions agree
    plain = lower.translate(_LEET)
    best = [0.0]
    run = walk = 0  # where the current repeats of one character and the current walk began
    for end in range(1, len(value) + 1):
        c = value[end - 1]
        if end > 1 and value[end - 2] != c:
            run = end - 1
        if end > 1 and lower[end - 2 : end] not in _NEXT:
            walk = end - 1
        cost = best[end - 1] + _character_bits(c)
        for start in range(max(0, end - _LONGEST), end - 1):
            part = lower[start:end]
            bits = _BITS.get(part)
            if bits is None and (bits := _BITS.get(plain[start:end])) is not None:
                bits += 2  # letters written as digits or signs
            if bits is not None:
                cost = min(cost, best[start] + bits + (value[start:end] != part))
        if end - run > 2:  # the same character over and over
            cost = min(cost, best[run] + _character_bits(c) + log2(end - run))
        if end - walk > 2:
            for begin in (walk, *range(max(walk + 1, end - _REACH), end - 2)):
                cost = min(cost, best[begin] + log2(len(WALKS) * 20) + log2(end - begin))
        for start in range(max(0, end - 10), end - 3):
            if _DATE.fullmatch(value, start, end):
                cost = min(cost, best[start] + log2(366 * 120 if end - start > 4 else 120))
        for size in range(2, end // 2 + 1 if end <= 64 else 33):  # a part said twice
            if value[end - 2 * size : end - size] == value[end - size : end]:
                cost = min(cost, best[end - size] + log2(size) + 1)
        best.append(cost)
        # Later parts begin at one of these places.
        if end % _REACH == 0 and min(best[run], best[walk], *best[-_REACH - 1 :]) >= enough:
            break
    return best[-1]


def fixed_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and kind."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def all_spans(text: str | None, least_bits: float = SECRET_BITS) -> tuple[list[Span], list[Span]]:
    """The fixed spans, and those with hard-to-guess values added that overlap none of them."""
    if not text:
        return [], []
    fixed = fixed_spans(text)
    added = []
    if _SIGN.search(text):
        taken = covered(text, [(s, e) for s, _, e in fixed])
        for m in _VALUE.finditer(text):
            start, end = m.span("value")
            if not m["quote"] or text[end : end + 1] != m["quote"]:
                end = start + len(m["value"].rstrip(".,;:!?)]}|*#$%&"))
            if m["main"] and m["is"] and _PLAIN_WORD.fullmatch(text, start, end):
                continue
            if 1 not in taken[start:end] and guess_bits(text[start:end], least_bits) >= least_bits:
                added.append((start, len(KINDS) - 1, end))
    return fixed, sorted(fixed + added)


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas; positions count code points."""
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every row of ``docs (doc_id, text)``; NULL is an empty text, other columns are ignored.

    ``doc_id``; ``n_assign``, ``n_access``, ``n_hex`` and ``base_sha256`` cover
    the fixed patterns, ``spans`` has all.
    """
    fields = [pa.field(f"n_{k}", pa.int64()) for k in KINDS[:3]] + [pa.field("fixed", pa.string()), pa.field("spans", pa.string())]

    @F.arrow_udf("n_assign long, n_access long, n_hex long, fixed string, spans string")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            fixed, spans = all_spans(text.as_py())
            kinds = Counter(k for _, k, _ in fixed)
            rows.append((kinds[0], kinds[1], kinds[2], listed(fixed), listed(spans)))
        columns = zip(*rows) if rows else [[] for _ in fields]
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)

    found = docs.select("doc_id", find(F.col("text")).alias("found"))
    return found.select(
        "doc_id", "found.n_assign", "found.n_access", "found.n_hex",
        F.sha2(F.col("found.fixed").cast("binary"), 256).alias("base_sha256"), "found.spans",
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every row of ``documents``."""
    return find_secrets(read_table(spark, root, "documents"))
