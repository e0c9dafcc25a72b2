"""Allowing or blocking URLs by host rules and by mined combinations of URL tokens.

Host rules decide on the URLs that they cover. These verdicts are also the
labels from which combinations of URL tokens (top-level domain, site, parts of
the path, ...) that go with one verdict are mined. Combinations with enough
support and confidence become rules for all other URLs, unless a smaller
combination says the same at least as surely. An inverted index from
tokens to rules finds those that a URL fulfils; the surest decides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .tables import read_table

SUPPORT = 0.002
CONFIDENCE = 0.9

#: Verdicts of the page crawl, by host and beginning of the path.
HOST_RULES = (
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
    ("net/fr/", "block"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case, and then up to ``?`` or ``#``.

    Both are empty for NULL and for URLs without ``://``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def host_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = HOST_RULES) -> tuple[Column, Column]:
    """The longest rule that covers a URL, and its verdict; both NULL if there is none.

    A rule covers its host and all subdomains where the path starts with its own.
    """
    rule = verdict = F.lit(None).cast("string")
    for name, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):  # longer ones are asked first
        site, slash, start = name.partition("/")
        covers = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        rule, verdict = F.when(covers, name).otherwise(rule), F.when(covers, says).otherwise(verdict)
    return rule, verdict


def url_tokens(url: str | None) -> list[str]:
    """The distinct tokens that describe a URL, from all its parts; numbers count as one token."""
    scheme, sign, rest = (url or "").partition("://")
    if not sign:
        return []
    rest, _, fragment = rest.partition("#")
    rest, _, query = rest.partition("?")
    host, _, path = rest.partition("/")
    labels = host.lower().split(".")
    parts = [re.sub(r"[0-9]+", "0", p) for p in path.split("/") if p]
    tokens = [f"scheme={scheme.lower()}", f"top={labels[-1]}"]
    tokens += [f"domain={labels[-2]}"] if len(labels) > 1 else []
    tokens += [f"site={s}" for s in labels[:-2]]
    tokens += [f"path{i}={p}" for i, p in enumerate(parts)]
    tokens += [f"query={q.partition('=')[0]}" for q in query.split("&") if q]
    tokens += ["fragment"] if fragment else []
    return list(dict.fromkeys(tokens))


@dataclass
class TokenRules:
    """Mined rules ``(tokens, verdict)``, surest first, and an index from each rule's rarest token."""

    rules: list[tuple[frozenset[str], str]]
    default: str = "allow"
    index: dict[str, list[int]] = field(default_factory=lambda: defaultdict(list))

    def __post_init__(self) -> None:
        uses: dict[str, int] = defaultdict(int)
        for tokens, _ in self.rules:
            for t in tokens:
                uses[t] += 1
        for i, (tokens, _) in enumerate(self.rules):
            self.index[min(tokens, key=lambda t: (uses[t], t))].append(i)

    def verdict(self, url: str | None) -> str:
        """The verdict of the surest rule that a URL fulfils, else the default."""
        tokens = set(url_tokens(url))
        found = [i for t in tokens for i in self.index.get(t, ()) if self.rules[i][0] <= tokens]
        return self.rules[min(found)][1] if found else self.default

    def verdict_of(self, url: Column) -> Column:
        """Column form of :meth:`verdict`, computed in Arrow batches."""

        @F.arrow_udf("string")
        def compute(urls: pa.Array) -> pa.Array:
            return pa.array([self.verdict(u.as_py()) for u in urls], pa.string())

        return compute(url)


def pruned(found: Sequence[tuple[frozenset[str], str, float, float]]) -> list[tuple[frozenset[str], str]]:
    """Rules ``(tokens, verdict, confidence, support)`` without those that a smaller one makes needless."""
    kept: list[tuple[frozenset[str], str, float]] = []
    by_token: dict[str, list[int]] = defaultdict(list)
    order = sorted(found, key=lambda r: (len(r[0]), sorted(r[0]), r[1]))
    for tokens, says, confidence, support in order:
        smaller = {i for t in tokens for i in by_token.get(t, ())}
        if any(kept[i][1] == says and kept[i][2] >= confidence and kept[i][0] <= tokens for i in smaller):
            continue
        by_token[min(tokens)].append(len(kept))
        kept.append((tokens, says, confidence))
    support_of = {(t, v): s for t, v, _, s in found}
    kept.sort(key=lambda r: (-r[2], -support_of[r[0], r[1]], len(r[0]), sorted(r[0]), r[1]))
    return [(tokens, says) for tokens, says, _ in kept]


def combinations(baskets: DataFrame, least: float) -> DataFrame:
    """``tokens, urls, by_verdict``: combinations of two and more tokens that can say more than smaller ones.

    ``baskets (tokens, verdict, urls)`` has sorted tokens and the number of URLs
    with them. Combinations grow by one token a step. One is left out, with all
    that contain it, if no verdict has ``least`` of its URLs, or if a part of it
    has the same URLs or only URLs of one verdict: the part is then as sure and
    has as much support. So tokens that always come together end a step, and
    URLs may have any number of them.
    """
    checkpoint_root(baskets.sparkSession)
    found = None
    parts = None
    grown = baskets.select("verdict", "urls", F.array().cast("array<string>").alias("tokens"), F.col("tokens").alias("rest"))
    while True:
        grown = grown.select("*", F.posexplode("rest").alias("at", "token")).select(
            "verdict", "urls", F.concat("tokens", F.array("token")).alias("tokens"),
            F.expr("slice(rest, at + 2, size(rest))").alias("rest"),
        )
        counts = grown.groupBy("tokens", "verdict").agg(F.sum("urls").alias("n")).groupBy("tokens").agg(
            F.sum("n").alias("urls"), F.max("n").alias("most"),
            F.map_from_entries(F.collect_list(F.struct("verdict", "n"))).alias("by_verdict"),
        ).where(F.col("most") >= least)
        if parts is not None:
            # Each combination with one token left out must be among those of the step before, with more URLs.
            without = F.explode(F.transform("tokens", lambda t: F.array_remove("tokens", t))).alias("part")
            fewer = counts.select("tokens", "urls", without).join(parts, "part").where("urls < part_urls")
            whole = fewer.groupBy("tokens").agg(F.count(F.lit(1)).alias("parts")).where(F.col("parts") == F.size("tokens"))
            counts = counts.join(whole.select("tokens"), "tokens")
        counts = counts.checkpoint()
        if parts is not None:
            found = counts if found is None else found.union(counts)
        mixed = counts.where("most < urls")
        if found is not None and mixed.isEmpty():
            return found.select("tokens", "urls", "by_verdict")
        parts = mixed.select(F.col("tokens").alias("part"), F.col("urls").alias("part_urls"))
        # What is left of URLs is often equal: one row for each rest.
        grown = grown.where(F.size("rest") > 0).join(mixed.select("tokens"), "tokens", "left_semi").groupBy(
            "verdict", "tokens", "rest"
        ).agg(F.sum("urls").alias("urls")).checkpoint()


def learn(labels: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> TokenRules:
    """Mine token rules from ``labels (url, verdict)``.

    Each distinct URL counts once. Spark first counts every token with every
    verdict. This gives all rules of one token, and says which tokens can be
    part of larger ones: rare tokens can't, and those that all URLs have or that
    always go with one verdict add nothing. All others are mined for
    :func:`combinations`. The default verdict is ``allow``, also where nothing
    could be mined.
    """

    @F.arrow_udf("array<string>")
    def tokens(urls: pa.Array) -> pa.Array:
        return pa.array([url_tokens(u.as_py()) for u in urls], pa.list_(pa.string()))

    known = labels.where("url IS NOT NULL AND verdict IS NOT NULL").groupBy("url").agg(F.min("verdict").alias("verdict"))
    urls = known.count()
    parts = known.select("verdict", tokens(F.col("url")).alias("tokens"))
    counted = parts.select("verdict", F.explode("tokens").alias("token")).groupBy("token", "verdict").count()
    often = counted.groupBy("token").agg(
        F.sum("count").alias("n"), F.map_from_entries(F.collect_list(F.struct("verdict", "count"))).alias("by_verdict")
    ).where(F.array_max(F.map_values("by_verdict")) >= support * urls).collect()

    def rules(some: frozenset[str], n: int, by_verdict: dict[str, int]) -> list[tuple[frozenset[str], str, float, float]]:
        return [(some, v, c / n, c / urls) for v, c in by_verdict.items() if c >= support * urls and c / n >= confidence]

    found = [x for r in often for x in rules(frozenset([r.token]), r.n, r.by_verdict)]
    mixed = {r.token for r in often if max(r.by_verdict.values()) < r.n < urls}
    if len(mixed) > 1:

        @F.arrow_udf("array<string>")
        def combined(lists: pa.Array) -> pa.Array:
            return pa.array([sorted(mixed.intersection(x.as_py())) for x in lists], pa.list_(pa.string()))

        baskets = parts.select("verdict", combined(F.col("tokens")).alias("tokens")).groupBy("tokens", "verdict").agg(
            F.count(F.lit(1)).alias("urls")
        )
        sure = F.array_max(F.map_values("by_verdict")) / F.col("urls") >= confidence
        for r in combinations(baskets, support * urls).where(sure).collect():
            found += rules(frozenset(r.tokens), r.urls, r.by_verdict)
    return TokenRules(pruned(found))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = HOST_RULES, **limits: float) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages (page_id, url)``.

    ``rule`` is NULL where no host rule covers the URL; mined rules then give
    the verdict. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = host_rule(F.col("host"), F.col("path"), rules)
    covered = split.withColumns({"rule": rule, "verdict": verdict})
    mined = learn(covered.select("url", "verdict"), **limits)
    return covered.select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", mined.verdict_of(F.col("url"))).alias("verdict")
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """A verdict on the URL of every row of ``pages``."""
    return judge(read_table(spark, root, "pages"))
