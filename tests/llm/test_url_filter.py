"""Verdicts on addresses against a direct reading of the rules, and exactness of the filters."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import url_filter
from tests.oracle import assert_same_rows


def expected(url, rules):
    rest = (url or "").partition("://")[2]
    rest = rest.split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    best = None
    for rule, block in rules:
        of, slash, start = rule.partition("/")
        fits = (host == of or host.endswith("." + of)) and path.startswith(slash + start)
        if fits and (best is None or len(rule) > len(best[0]) or rule == best[0] and block):
            best = rule, block
    return host, path, best and best[0], bool(best and best[1])


@pytest.mark.parametrize("limits", [{}, {"most_shapes": 1}, {"largest_filter": 1}])
def test_longest_rule_wins(spark, limits):
    rules = [("net/", True), ("a.net/en/", False), ("a.net/en/x", True), ("com/de/", True), ("com/de/", False), ("b.com", True)]
    hosts = ["a.net", "A.NET", "x.a.net", "xa.net", "net", "b.com", "c.b.com", "com", "a..net", "", "é.net", "net:80"]
    paths = ["", "/", "/en/", "/en", "/en/x/y", "/de/", "/DE/", "/de/?q=/en/", "#/de/", "?a://b.net/", "/a\nb"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "net/", "://", "x://y://a.net/", "http:/a.net/"]
    urls += ["http://a.net/en/" + "z" * 5000] * 3
    pages = spark.createDataFrame([(u, i, "r") for i, u in enumerate(urls)], "url string, host long, rule string")
    got = url_filter.judge(pages, spark.createDataFrame([*rules, (None, True), ("org/", None)], "rule string, block boolean"), **limits)
    assert got.columns == ["row", "host", "path", "rule", "blocked"]
    rows = {r.row.host: (r.host, r.path, r.rule, r.blocked) for r in got.collect()}
    assert rows == {i: expected(u, rules) for i, u in enumerate(urls)}


def test_cascade_is_exact_for_its_universe(spark):
    rng = random.Random(3)
    listed = [(f"k{rng.randrange(10**6)}",) for _ in range(2000)]
    universe = [(f"k{i}",) for i in range(0, 10**6, 7)] + listed[:1500]
    listed_df = spark.createDataFrame([*listed, *listed[:9], (None,)], "key string")
    universe_df = spark.createDataFrame(universe, "key string")
    cascade = url_filter.Cascade.build(listed_df, universe_df)
    assert len(cascade.levels) > 1
    found = universe_df.where(cascade.holds(F.col("key"))).distinct().collect()
    assert {r.key for r in found} == {k for k, in listed} & {k for k, in universe}


def test_no_pages_or_no_rules(spark):
    rules = spark.createDataFrame([("net/", True)], "rule string, block boolean")
    pages = spark.createDataFrame([("http://a.net/",)], "url string")
    assert url_filter.judge(pages.limit(0), rules).count() == 0
    assert url_filter.judge(pages, rules.limit(0)).select("rule", "blocked").collect() == [(None, False)]


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_pages_match_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert assert_same_rows(url_filter.page_verdicts(spark, folder), folder, url_filter.PAGE_VERDICTS_SQL)
