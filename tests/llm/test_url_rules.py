"""URL parts, host rules and mined rules on made-up URLs."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from carrierkpi.llm import url_rules


def test_parts_and_longest_rule(spark):
    cases = {
        "http://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "https://a.net/es": ("a.net", "/es", None, "allow"),
        "x://com/a://b": ("com", "/a://b", "com/", "allow"),
        "http://a.com?q=/": ("a.com", "", None, "allow"),
        "http://telecom/": ("telecom", "/", None, "allow"),
        "no scheme.com/": ("", "", None, "allow"),
        "http://É.com/Ä": ("É.com", "/Ä", "com/", "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u) for i, u in enumerate([*cases, "http://a.com?q=/"])]
    pages = spark.createDataFrame(rows, "page_id bigint, url string").withColumn("rule", F.lit(1))
    got = url_rules.judge(pages, support=1.0).collect()  # nothing is in all URLs
    assert len(got) == len(rows)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == cases[rows[r.page_id][1]], r
    assert url_rules.judge(pages.limit(0)).count() == 0


def test_combination_is_learned_and_pruned(spark):
    labels = [(f"http://s{i}.shop.org/{a}/{b}", "block" if (a, b) == ("buy", "pills") else "allow")
              for i in range(40) for a in ("buy", "see") for b in ("pills", "books")]
    rules = url_rules.learn(spark.createDataFrame(labels, "url string, verdict string"), support=0.05)
    assert rules.verdict("https://new.site.net/buy/pills") == "block"
    assert rules.verdict("https://new.site.net/see/pills") == rules.verdict("https://new.site.net/buy/books") == "allow"
    assert rules.verdict("https://new.site.net/") == "allow"
    assert [sorted(t) for t, v in rules.rules if v == "block"] == [["path0=buy", "path1=pills"]]


def test_parts_far_into_a_url_are_learned(spark):
    labels = [(f"http://a{i}.b.c.shop.org/x/y/z/{p}/{i}?a=1&b=2&c=3&{q}=4", "block" if "bad" in (p, q) else "allow")
              for i in range(30) for p in ("bad", "good", "fair") for q in ("bad", "d", "e")]
    rules = url_rules.learn(spark.createDataFrame(labels, "url string, verdict string"), support=0.05)
    assert rules.verdict("http://new.net/k/l/m/bad") == rules.verdict("http://new.net/?k=1&l=2&m=3&bad=4") == "block"
    assert rules.verdict("http://new.net/k/l/m/good") == "allow"


def test_every_token_of_a_long_url_can_be_combined(spark):
    # Either part of the path alone says nothing; each of the fourteen query keys says a little.
    keys = "&".join(f"{k}=1" for k in "abcdefghijklmn")
    labels = []
    for i in range(200):
        buy, pills = i % 2 == 0, i // 2 % 2 == 0
        query = keys if buy != pills or i % 5 < 3 else ""
        url = f"http://s{i}.shop.org/{'buy' if buy else 'see'}/{'pills' if pills else 'books'}?{query}"
        labels.append((url, "block" if buy == pills else "allow"))
    rules = url_rules.learn(spark.createDataFrame(labels, "url string, verdict string"), support=0.15)
    assert len(rules.rules) == 4
    assert rules.verdict(f"https://new.net/buy/pills?{keys}") == rules.verdict(f"https://new.net/see/books?{keys}") == "block"
    assert rules.verdict("https://new.net/buy/books") == "allow"


def test_rules_equal_counting_every_combination(spark):
    labels = {f"http://{a}.{b}.org/{c}/{d}": "block" if (a, c) == ("m", "p") or d == "7x" and i % 3 else "allow"
              for i, (a, b, c, d) in enumerate((a, b, c, d) for a in "mn" for b in "stu" for c in "pqr" for d in ("7x", "y", "z"))}
    support, confidence = 0.08, 0.6
    sets, pairs = Counter(), Counter()
    for url, verdict in labels.items():
        tokens = sorted(url_rules.url_tokens(url))
        for k in range(1, len(tokens) + 1):
            for some in combinations(tokens, k):
                sets[frozenset(some)] += 1
                pairs[frozenset(some), verdict] += 1
    every = [(t, v, n / sets[t], n / len(labels)) for (t, v), n in pairs.items()
             if n >= support * len(labels) and n >= confidence * sets[t]]
    rows = [*labels.items(), *list(labels.items())[:5], (None, "block"), ("http://no.verdict/", None)]
    got = url_rules.learn(spark.createDataFrame(rows, "url string, verdict string"), support, confidence)
    assert len(every) > 20
    assert got.rules == url_rules.pruned(every)
