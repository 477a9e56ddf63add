"""Wildcard rules against regular expressions, and verdicts against a plain search."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from crashlens.llm.url_filters import SITE_RULES, UrlRule, WildcardAutomaton, judge_urls

WILDCARDS = {"**": "(?s:.*)", "*": "[^/]*", "?": "[^/]"}


def as_regex(pattern: str) -> re.Pattern:
    parts = re.findall(r"\\.|\*\*|\*|.", pattern, re.DOTALL)
    return re.compile("".join(WILDCARDS.get(part, re.escape(part[-1])) for part in parts))


def test_automaton_agrees_with_regular_expressions():
    made_up = random.Random(2)
    pieces = ["a", "b", "/", "é", "*", "**", "?", "\\*", "ab", "日"]
    patterns = ["", "*", "**", "a**b", "?" * 70, "**" + "ab" * 50] + [
        "".join(made_up.choices(pieces, k=made_up.randint(1, 9))) for _ in range(150)
    ]
    texts = ["", "é", "ab" * 50, "x/" + "ab" * 50, "a" * 70, "/" * 70] + [
        "".join(made_up.choices(["a", "b", "/", "é", "*", "日", "\n"], k=made_up.randint(0, 12))) for _ in range(400)
    ]
    expected = [[bool(as_regex(pattern).fullmatch(text)) for text in texts] for pattern in patterns]
    found = [matched.tolist() for matched in WildcardAutomaton(patterns).matches(pa.array(texts))]
    assert found == expected
    assert sum(map(sum, expected)) > 1000


def plain_verdict(url, rules, otherwise):
    host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "").groups() if "://" in (url or "") else ("", "")
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else otherwise


def test_longest_rule_decides(spark):
    urls = [
        None, "", "no scheme.net/", "http://net/", "http://net", "HTTP://A.Example.NET/en/x?u=http://b.org/fr/",
        "http://example.net/en", "http://notexample.net/en/", "http://anet/", "http://x.org/fr/", "http://x.org/FR/",
        "http://x.org#/fr/", "http://ÉCOLE.example.com/de/é", "http://example.com./de/", "http://u@example.com:80/de/",
        "://org/fr/", "http://a.com/b.net/x", "http://x.net/" + "long/" * 3000, "http://" + "a." * 3000 + "net/", "http://a.net/\n*",
    ]
    rules = [*SITE_RULES, UrlRule("allow", "a.net", "/*"), UrlRule("block", "a.net", "/\n")]
    rows = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls * 2)], "page_id long, url string, host string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(rows.repartition(3), rules, otherwise="block").collect()}
    assert found == {i: plain_verdict(url, rules, "block") for i, url in enumerate(urls * 2)}
    assert judge_urls(rows.limit(0)).collect() == []
    assert {r.verdict for r in judge_urls(rows, rules=[]).collect()} == {"allow"}
