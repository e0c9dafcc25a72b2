"""Personal data in texts: fixed patterns, and further spans by weak supervision.

Four kinds are found by fixed patterns alone: e-mail addresses, IP addresses,
payment cards and phone numbers in international form. The same data is also
written loosely ("jo at mail dot com", a phone number without a plus sign), and
no labelled examples exist of that. So looser patterns collect candidates, and
several labelers vote on each: its format, lists of known values, the words
before it, its neighbours and its digits. None of them is right all the time.

Expectation-maximisation over all candidates estimates how reliable each
labeler is and how likely each combination of votes is personal data. A
logistic classifier then learns those likelihoods from the votes, kind and
length, and decides on the spans. Votes take few values, so Spark only counts
the combinations; nothing of a text reaches the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .spans import covered
from .tables import read_table

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int, int]  # kind, start, end

_LOCAL = "".join(c for c in map(chr, range(128)) if c.isalnum() or c in "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run is tried from its first digit only: starting later could match no more.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT_OR_AT = re.compile(r"[0-9@]")


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = [d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2])]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses, leftmost first. Every one has a single ``@``, so the search goes from one to the next."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = done + len(text[done:at].rstrip(_LOCAL))
        if domain and start < at:
            done = domain.end()
            yield 0, start, done
        else:  # nothing up to this sign can belong to a later address
            done = at + 1
        at = text.find("@", max(done, at + 1))


def fixed_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and start."""
    spans = list(_emails(text))
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


# Looser forms, by kind. Bounded repeats keep the search linear in the text.
_LOOSE: tuple[tuple[int, re.Pattern[str]], ...] = (
    (0, re.compile(
        r"[A-Za-z0-9_%+-]{1,64}(?: ?(?:\(at\)|\[at\]|\{at\}) ?| at )"
        r"[A-Za-z0-9-]{1,63}(?:(?: ?(?:\(dot\)|\[dot\]|\{dot\}) ?| dot |\.)[A-Za-z0-9-]{1,63}){1,4}", re.I)),
    (2, re.compile(r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){3}(?![0-9])")),
    (3, re.compile(r"(?<![0-9])(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[\x20./-]{1,2}[0-9]{2,5}){2,4}(?![0-9])")),
)
_OBFUSCATED = re.compile(r"[(\[{]at[)\]}]| dot ", re.I)

#: Endings of common mail domains.
DOMAINS = frozenset("com org net edu gov info io co uk de fr es it nl eu us ca au jp br mx pl se ch at".split())
#: First digits of the large card issuers' numbers.
ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35", "22", "23", "24", "25", "26", "27")
#: Words that announce personal data, and words that announce other numbers.
ANNOUNCE = re.compile(
    r"\b(?:e-?mail|contact|write to|reach|call|phone|tel|telephone|mobile|cell|fax|whatsapp|sms|card|visa|mastercard"
    r"|credit|debit|telefon|telefono|teléfono|téléphone|correo|courriel|karte|tarjeta|carte)\b", re.I)
OTHER = re.compile(
    r"\b(?:isbn|issn|version|v|order|invoice|ref|reference|page|pages|no|nr|id|serial|article|section|doi|date)\b", re.I)


def _format(kind: int, span: str, text: str, start: int, end: int) -> int:
    if kind == 0:
        return 1 if _OBFUSCATED.search(span) else -1
    if kind == 2:
        return 1 if re.fullmatch(r"[0-9]{16}|[0-9]{4}( [0-9]{4}){3}|[0-9]{4}(-[0-9]{4}){3}", span) else -1
    return 1 if re.fullmatch(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}", span) else 0


def _known(kind: int, span: str, text: str, start: int, end: int) -> int:
    if kind == 0:
        return 1 if re.split(r"[^a-z0-9-]+", span.lower())[-1] in DOMAINS else -1
    if kind == 2:
        return 1 if span.startswith(ISSUERS) else -1
    return 1 if span.startswith(("(", "0")) else 0


def _context(kind: int, span: str, text: str, start: int, end: int) -> int:
    before = text[max(0, start - 30) : start]
    return bool(ANNOUNCE.search(before)) - bool(OTHER.search(before))


def _neighbours(kind: int, span: str, text: str, start: int, end: int) -> int:
    around = text[max(0, start - 1) : start] + text[end : end + 1]
    return -1 if any(c.isalnum() or c in "=/_#" for c in around) else 0


def _digit_sum(kind: int, span: str, text: str, start: int, end: int) -> int:
    digits = _digits(span)
    if kind == 2:
        return 1 if passes_luhn(digits) else -1
    return 0 if kind == 0 else (1 if 9 <= len(digits) <= 12 else -1)


LABELERS: tuple[Callable[[int, str, str, int, int], int], ...] = (_format, _known, _context, _neighbours, _digit_sum)


def candidates(text: str) -> Iterator[tuple[Span, int]]:
    """Looser spans, each with a code for its kind, length (in steps of 8, up to 3) and votes."""
    for kind, pattern in _LOOSE:
        if kind == 0 and not _OBFUSCATED.search(text):
            continue
        for m in pattern.finditer(text):
            votes = [label(kind, m[0], text, *m.span()) + 1 for label in LABELERS]
            code = reduce(lambda total, vote: total * 3 + vote, votes, kind * 4 + min(3, len(m[0]) // 8))
            yield (kind, *m.span()), code


def _decoded(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kind, length and votes (0 to 2) of candidate codes."""
    votes = np.stack([codes // 3**i % 3 for i in reversed(range(len(LABELERS)))], axis=1)
    rest = codes // 3 ** len(LABELERS)
    return rest // 4, rest % 4, votes


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over combinations of votes that occur ``counts`` times.

    Returns the likelihood that each combination is personal data, and
    ``chance[truth, labeler, vote]``: how often each labeler gives each vote.
    """
    likely = 1 / (1 + np.exp(-(votes - 1.0).sum(axis=1)))  # at first, the majority is right
    chance = np.zeros((2, votes.shape[1], 3))
    for _ in range(rounds):
        for truth, share in enumerate((1 - likely, likely)):
            for j in range(votes.shape[1]):
                seen = np.bincount(votes[:, j], share * counts, minlength=3) + 1
                chance[truth, j] = seen / seen.sum()
        prior = ((likely * counts).sum() + 1) / (counts.sum() + 2)
        logs = np.log(chance)[:, np.arange(votes.shape[1]), votes].sum(axis=2)
        likely = 1 / (1 + np.exp(np.clip(logs[0] - logs[1] + np.log((1 - prior) / prior), -500, 500)))
    return likely, chance


def accepted_codes(codes: np.ndarray, counts: np.ndarray, threshold: float = 0.9) -> frozenset[int]:
    """The candidate codes that the final classifier takes for personal data.

    A combination also needs more votes for than against: where every
    candidate is alike, the likelihoods alone cannot tell which class is which.
    """
    if not len(codes):
        return frozenset()
    kind, length, votes = _decoded(codes)
    likely, _ = reliabilities(votes, counts)
    ones = [np.eye(4)[kind], np.eye(4)[length], *(np.eye(3)[votes[:, j]] for j in range(votes.shape[1]))]
    rows = np.concatenate(ones, axis=1)
    weight = counts / counts.sum()
    theta = np.zeros(rows.shape[1])
    for _ in range(2000):
        chance = 1 / (1 + np.exp(-rows @ theta))
        theta -= 1.0 * (rows.T @ (weight * (chance - likely)) + 1e-4 * theta)
    sure = (1 / (1 + np.exp(-rows @ theta)) >= threshold) & ((votes - 1).sum(axis=1) > 0)
    return frozenset(codes[sure].tolist())


def learn(docs: DataFrame) -> frozenset[int]:
    """Count the candidates of all texts by code and decide which codes are personal data."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(code for _, code in candidates(text.as_py() or ""))
        yield pa.record_batch([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], names=["code", "n"])

    # At most 16 * 3 ** len(LABELERS) codes exist.
    rows = docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
    rows.sort()
    return accepted_codes(np.array([r.code for r in rows], dtype=np.int64), np.array([r.n for r in rows], dtype=np.float64))


def all_spans(text: str | None, accepted: frozenset[int]) -> tuple[list[Span], list[Span]]:
    """The fixed spans, and those with accepted candidates added that overlap nothing found before."""
    if not text or not (_DIGIT_OR_AT.search(text) or _OBFUSCATED.search(text)):
        return [], []
    fixed = fixed_spans(text)
    spans = list(fixed)
    if accepted:
        taken = covered(text, [(s, e) for _, s, e in fixed])
        for span, code in candidates(text):
            _, start, end = span
            if code in accepted and 1 not in taken[start:end]:
                spans.append(span)
                taken[start:end] = b"\1" * (end - start)
    return fixed, sorted(spans)


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas; positions count code points."""
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def redacted(text: Column, accepted: frozenset[int]) -> Column:
    """The text with every span replaced by its kind in angle brackets; NULL stays NULL."""

    def redact(value: str | None) -> str | None:
        parts, done = [], 0
        for kind, start, end in sorted(all_spans(value, accepted)[1], key=lambda s: (s[1], -s[2])):
            if end > done:  # spans of different kinds may overlap
                parts += [value[done:start], f"<{KINDS[kind]}>" if start >= done else ""]
                done = end
        return "".join([*parts, value[done:]]) if parts else value

    @F.arrow_udf("string")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py()) for t in texts], pa.string())

    return compute(text)


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; ``n_chars``, if there, follows the new text."""
    out = docs.withColumn("text", redacted(F.col("text"), learn(docs)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every row of ``documents``.

    ``doc_id``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and
    ``base_sha256`` cover the fixed patterns, ``spans`` has all.
    """
    docs = read_table(spark, root, "documents")
    accepted = learn(docs)
    fields = [pa.field(f"n_{k}", pa.int64()) for k in KINDS] + [pa.field("fixed", pa.string()), pa.field("spans", pa.string())]

    @F.arrow_udf("n_email long, n_ip long, n_card long, n_phone long, fixed string, spans string")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            fixed, spans = all_spans(text.as_py(), accepted)
            kinds = Counter(k for k, _, _ in fixed)
            rows.append((*(kinds[i] for i in range(len(KINDS))), listed(fixed), listed(spans)))
        columns = zip(*rows) if rows else [[] for _ in fields]
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)

    found = docs.select("doc_id", find(F.col("text")).alias("found"))
    return found.select(
        "doc_id", *(f"found.n_{k}" for k in KINDS), F.sha2(F.col("found.fixed").cast("binary"), 256).alias("base_sha256"),
        "found.spans",
    )
