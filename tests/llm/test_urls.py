"""URL rules against a plain version that tries every rule, and cascades against exact membership."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from civicmood.llm.urls import RULES, build_cascade, is_listed, judge_urls

ODD = [None, "", "no scheme", "http://", "http://com", "http://com/", "HTTP://A.COM/x", "https://example.com/en", "https://example.com/en/",
       "https://www.example.com/en/a?b#c", "https://www.example.com?/en/", "http://a.b.example.com/en/x", "http://notexample.com/en/x",
       "http://x.net/es/1", "http://x.net/es", "http://net/fr/", "http://x.org/en/", "http://x.com/\nnext", "x://y://com/", "http://.com/",
       "http://" + "a." * 3000 + "com/" + "long/" * 3000, "http://x.com//en/"]


def judged(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest, maxsplit=1)[0]
        path = re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), v == "block", h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def check(spark, urls, rules):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumns({"host": F.lit(1), "keys": F.lit(2), "rule": F.lit(3)})
    found = judge_urls(pages.union(pages.limit(3)), spark.createDataFrame(rules, "host string, path string, verdict string"))
    rows = found.collect()
    assert len(rows) == len(urls) + 3
    assert {tuple(r) for r in rows} == {(i, *judged(u, rules)) for i, u in enumerate(urls)}


def test_the_longest_rule_decides(spark):
    check(spark, ODD, RULES)


def test_rules_of_many_lengths(spark):
    pick = random.Random(3)
    hosts = [".".join(pick.choices("abc", k=pick.randint(1, 4))) for _ in range(60)]
    paths = ["/" + "/".join(pick.choices(["x", "yy", ""], k=pick.randint(0, 3))) for _ in range(60)]
    # A third of all URLs share one host.
    urls = [f"http://{pick.choice(hosts) if i % 3 else 'a.b'}{pick.choice(paths)}" for i in range(400)]
    rules = list({(h, p[:pick.randint(0, 4)]): (h, p[:pick.randint(0, 4)], pick.choice(["allow", "block"])) for h, p in zip(hosts[:40], paths)}.values())
    rules = list({(h, p): (h, p, v) for h, p, v in rules}.values())
    check(spark, urls, rules)


def test_no_rules_and_no_pages(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, none).collect()] == [(1, "a.com", "/", None, "allow")]
    assert judge_urls(pages.limit(0), spark.createDataFrame(RULES, none.schema)).count() == 0


def test_a_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(30_000).select(F.concat(F.lit("key "), F.col("id").cast("string")).alias("key"))
    listed = universe.where(F.xxhash64("key") % 7 == 0)
    cascade = build_cascade(listed.union(listed.limit(9)), universe)
    assert len(cascade) > 2
    found = universe.where(is_listed(cascade, F.col("key")))
    assert found.exceptAll(listed).count() == listed.exceptAll(found).count() == 0
