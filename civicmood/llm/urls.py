"""URL rules by host and path, looked up in a cascade of Bloom filters instead of a join.

The first filter holds the listed keys. The corpus tells all keys that will ever be
looked up, so the keys that pass it wrongly are known; the second filter holds these, the
third the listed keys that pass the second, and so on until nothing passes wrongly. Over
that universe of keys the answer is exact. The filters are constants of the plan: some
1.5 * log2(universe / listed) bits for each listed key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmood.llm.common import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Rules of the job: ways into a site, by host and start of the path.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("net", "/fr/", "block")]


@dataclass(frozen=True)
class Filter:
    """A Bloom filter: its bits as 64-bit words, the number of places a key sets, and a salt of its own."""

    words: np.ndarray
    places: int
    salt: int

    @staticmethod
    def bits_of(key: Column, places: int, salt: int, size: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(salt * 64 + i)), F.lit(size)) for i in range(places)]

    @classmethod
    def of(cls, keys: DataFrame, places: int, salt: int, count: int) -> Filter:
        size = 64 * math.ceil(count * places / math.log(2) / 64)
        bit = keys.select(F.explode(F.array(*cls.bits_of(F.col("key"), places, salt, size))).alias("bit"))
        rows = bit.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("bits")).collect()
        words = np.zeros(size // 64, np.int64)
        words[[r["word"] for r in rows]] = [r["bits"] for r in rows]
        return cls(words, places, salt)

    def has(self, key: Column) -> Column:
        # The text is turned into an array once, when the plan is optimized.
        words = F.split(F.lit(",".join(map(str, self.words.tolist()))), ",").cast("array<bigint>")
        found = F.lit(True)
        for bit in self.bits_of(key, self.places, self.salt, 64 * len(self.words)):
            word = F.get(words, F.shiftright(bit, 6).cast("int"))
            found = found & (F.getbit(word, (bit % 64).cast("int")) == 1)
        return found


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Filter]:
    """Filters that tell for each ``key`` of ``universe`` whether it is one of ``listed``.

    Both are tables of one string column ``key``; NULL keys and repeats do not matter. No
    filters means that nothing is listed.
    """
    inside = staged(listed.where("key IS NOT NULL").select("key").distinct(), "listed-keys")
    count, total = inside.count(), universe.count()
    if not count:
        return []
    # So many places leave about as many wrong keys as there are listed ones.
    filters = [Filter.of(inside, max(1, math.ceil(math.log2(max(2.0, total / count)))), 0, count)]
    passed = universe.where(filters[0].has(F.col("key"))).select("key").distinct()
    outside = staged(passed.join(inside, "key", "left_anti"), "wrong-keys")
    while count := outside.count():
        filters.append(Filter.of(outside, 3, len(filters), count))
        inside, outside = outside, staged(inside.where(filters[-1].has(F.col("key"))), "wrong-keys")
    return filters


def is_listed(cascade: list[Filter], key: Column) -> Column:
    """Whether a key of the universe is listed: levels in turn speak for and against it."""
    found = F.lit(False)
    for level in reversed(cascade):
        found = level.has(key) & ~found
    return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of a URL; both empty if it is NULL or has no ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def candidate_keys(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """Every rule that could fit: the last 1 to ``labels`` labels of the host, each with the path's starts of given lengths."""
    parts = F.split(host, r"\.")
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.left(path, F.lit(n))) for n in lengths]), lambda p: p.isNotNull())
    ends = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
                       lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."))
    return F.flatten(F.transform(ends, lambda h: F.transform(starts, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row (id, host, path, rule, verdict) per page: the verdict of the longest rule that fits its URL.

    ``rules`` has host, path and verdict ("allow" or "block"). A rule fits its host and all
    subdomains where the URL's path starts with the rule's; of two rules alike the
    blocking one counts. A URL that no rule fits, such as a NULL one, is allowed, with a
    NULL rule. Other columns are ignored, and repeated pages are judged each.
    """
    known = rules.where("host IS NOT NULL").select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    # Numbers about the rules, not the rules themselves.
    shape = known.agg(F.max(F.size(F.split("host", r"\."))), F.sort_array(F.collect_set(F.length("path")))).first()
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    if not shape[0]:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    urls = urls.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), shape[0], shape[1]))
    universe = staged(urls.select(F.explode("keys").alias("key")).distinct(), "url-keys")

    def fitting(verdict: str) -> Column:
        cascade = build_cascade(known.where(F.col("verdict") == verdict).select(F.concat("host", "path").alias("key")), universe)
        listed = F.filter("keys", lambda k: is_listed(cascade, k))
        return F.transform(listed, lambda k: F.struct(F.length(k).alias("size"), F.lit(verdict).alias("verdict"), k.alias("rule")))

    best = urls.withColumn("best", F.array_max(F.concat(fitting("allow"), fitting("block"))))
    return best.select("id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def judge_urls_job(spark, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules).withColumnRenamed("id", "page_id")
