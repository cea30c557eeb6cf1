"""URL rules against plain Python, and models that learn from what the rules decide."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from trackflow.llm.urls import UrlRule, fit_models, judge_urls

RULES = [UrlRule("net", "/", False), UrlRule("b.net", "/en/", True), UrlRule("b.com", "/de/", False),
         UrlRule("org", "", True)]
ODD = [None, "", "no address", "://", "http://", "http://net", "http://net/", "HTTP://A.B.NET/en/x?y#z",
       "http://a.b.net/EN/x", "http://ab.net/en/", "http://b.com/de", "http://b.com/de/", "http://xb.com/de/",
       "x://A.ORG?http://b.net/en/", "http://b.net#/en/", "http://Ü.B.Net/en/\nä", "a://b.net/x://b.com/de/",
       "http://net.example/", "http://" + "a." * 3000 + "net/" + "x/" * 3000]


def by_hand(url):
    host, path = re.search(r"(?s)://([^/?#]*)([^?#]*)", url or "").groups() if "://" in (url or "") else ("", "")
    host = re.sub("[A-Z]", lambda sign: sign[0].lower(), host)
    fitting = [rule for rule in RULES if (host == rule.host or host.endswith("." + rule.host))
               and path.startswith(rule.path)]
    best = max(fitting, key=lambda rule: len(rule.host + rule.path), default=None)
    return host, path, best and best.host + best.path, best and ("allow" if best.allow else "block")


def test_rules_decide_odd_addresses(spark):
    pages = spark.createDataFrame([(i, url, 1) for i, url in enumerate(ODD + ODD)],
                                  "page_id int, url string, site int")
    found = judge_urls(pages, RULES).collect()
    assert len(found) == 2 * len(ODD)
    for row in found:
        host, path, rule, verdict = by_hand((ODD + ODD)[row["page_id"]])
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if rule else row["verdict"] in ("allow", "block")
        assert host or row["verdict"] == "allow"
    assert judge_urls(pages.limit(0), RULES).collect() == []
    assert {row["verdict"] for row in judge_urls(pages, []).collect()} == {"allow"}


def test_other_addresses_are_judged_by_what_the_rules_decide(spark):
    draw = random.Random(4)

    def site(parts):
        return "-".join(draw.sample(parts, 2)) + str(draw.randrange(10))

    # made-up site names: one kind is blocked under .net, the other allowed under .org
    bad, good = ["casino", "jackpot", "poker", "slots"], ["garden", "library", "museum", "school"]
    urls = [f"http://{site(bad)}.example.net/p{i}" for i in range(80)]
    urls += [f"http://{site(good)}.example.org/p{i}" for i in range(80)]
    new_bad = [f"http://{site(bad)}.example.com/p{i}" for i in range(20)]
    new_good = [f"http://{site(good)}.example.com/p{i}" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls + new_bad + new_good)), "page_id int, url string")
    rules = [UrlRule("example.net", "/", False), UrlRule("example.org", "/", True)]
    found = [row["verdict"] for row in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found[160:180].count("block") >= 18 and found[180:].count("allow") >= 18


def test_models_equal_smoothing_by_hand(spark):
    signs = "?abcdefghijklmnopqrstuvwxyz0./-|"
    examples = [("abcab/", 1, True), ("cab.b", 2, True), ("cab.b", 3, False), ("bb", 4, False)]
    table = spark.createDataFrame(examples, "rest string, site bigint, rule_allows boolean")
    weights = fit_models(table).first()["weights"]
    assert len(weights) == 32 ** 4

    def chance(allows, before, sign):
        grams = {(site, f"|||{text}|"[at - 3:at + 1]) for text, site, allowed in examples
                 if allowed == allows for at in range(3, len(text) + 4)}
        value = 1 / 32
        for order in range(4):
            after = Counter(gram[3] for _, gram in grams if gram[3 - order:3] == before[3 - order:])
            if after:
                value = (after[sign] + len(after) * value) / (after.total() + len(after))
        return value

    draw = random.Random(5)
    for gram in ["|||a", "cab.", "ab.b", "zzzz", "?cab"] + ["".join(draw.choices("abc./|", k=4)) for _ in range(40)]:
        number = sum(signs.index(sign) * 32 ** (3 - at) for at, sign in enumerate(gram))
        expected = math.log(chance(False, gram[:3], gram[3]) / chance(True, gram[:3], gram[3]))
        assert math.isclose(weights[number], expected, abs_tol=1e-5), gram
