"""Keyword tokens of post and comment texts and what they say about mood.

Tokens are extracted in the JVM (``regexp_extract_all``); counting explodes
them, drops stopwords with a hash-set test per row, and aggregates by keyword,
with partial aggregation before the shuffle so a very common word is counted
per task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmood.functions.numeric import mean_of_thousandths, thousandths
from civicmood.functions.text import is_stopword, keyword_runs, keyword_tokens
from civicmood.operators.common import broadcast_if_small, top_k

DEFAULT_KEYWORDS = 40


def tokens(df: DataFrame, key: str, column: str, stopwords: list[str] | None = None) -> DataFrame:
    """(key, tokens): the keyword tokens of ``column`` in order, repeats kept."""
    return df.select(key, keyword_tokens(F.col(column), stopwords).alias("tokens"))


def top_keywords(df: DataFrame, column: str, n: int = DEFAULT_KEYWORDS,
                 stopwords: list[str] | None = None) -> DataFrame:
    """The ``n`` most frequent tokens (occurrences, not documents), ties alphabetical."""
    words = df.select(F.explode(keyword_runs(F.col(column))).alias("keyword"))
    counts = words.where(~is_stopword(F.col("keyword"), stopwords)) \
        .groupBy("keyword").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.col("count").desc(), F.col("keyword").asc()], n) \
        .select("keyword", "count", "rank")


def keyword_sentiment(posts: DataFrame, stopwords: list[str] | None = None) -> DataFrame:
    """Per keyword: posts using it, occurrences, and the mean compound of those posts.

    ``post_id`` is unique, so a post's repeats of a word are told apart inside its row: in
    sorted order, a word that equals the one before it repeats it. Only counts by keyword
    are shuffled.
    """
    ordered = posts.select(thousandths(F.col("compound")).alias("_c"), F.array_sort(keyword_runs(F.col("full_text"))).alias("_w"))
    before = F.concat(F.array(F.lit(None).cast("string")), F.slice("_w", 1, F.greatest(F.size("_w") - 1, F.lit(0))))
    words = ordered.where(F.size("_w") > 0).select("_c", F.explode(F.arrays_zip(F.col("_w").alias("keyword"), before.alias("last"))).alias("_t")) \
        .select("_c", "_t.keyword", (~F.col("_t.keyword").eqNullSafe(F.col("_t.last"))).alias("_first"))
    agg = words.where(~is_stopword(F.col("keyword"), stopwords)).groupBy("keyword").agg(
        F.count_if("_first").alias("posts"), F.count(F.lit(1)).alias("occurrences"),
        F.sum(F.when(F.col("_first"), F.col("_c"))).alias("_c_sum"), F.count(F.when(F.col("_first"), F.col("_c"))).alias("_c_n"))
    return agg.select("keyword", "posts", F.col("occurrences").cast("long"),
                      mean_of_thousandths(F.col("_c_sum"), F.col("_c_n")).alias("avg_compound"))


def trending_keywords(posts: DataFrame, n: int = 10, weeks: int = 4, stopwords: list[str] | None = None) -> DataFrame:
    """Per community and week, the ``n`` words whose share of posts rose most against the ``weeks`` before.

    A post counts once per word. Weeks start on Monday; one without any post in the
    weeks before it is left out. Rises are compared as exact fractions: within a
    community and week both denominators are the same for all words, so whole numbers do.
    """
    week = F.date_trunc("week", "created_utc").cast("date").alias("week")
    dated = posts.where(F.col("created_utc").isNotNull())
    before = Window.partitionBy("subreddit").orderBy(F.unix_date("week")).rangeBetween(-7 * weeks, -1)
    totals = dated.groupBy("subreddit", week).agg(F.count(F.lit(1)).alias("_all")) \
        .withColumn("_all_before", F.sum("_all").over(before)).where(F.col("_all_before") > 0)
    words = dated.select("subreddit", week, F.explode(F.array_distinct(keyword_runs(F.col("full_text")))).alias("keyword")) \
        .where(~is_stopword(F.col("keyword"), stopwords)).groupBy("subreddit", "week", "keyword").agg(F.count(F.lit(1)).alias("posts"))
    same_word = Window.partitionBy("subreddit", "keyword").orderBy(F.unix_date("week")).rangeBetween(-7 * weeks, -1)
    words = words.withColumn("_before", F.coalesce(F.sum("posts").over(same_word), F.lit(0)))
    # One row per community and week: a small table beside the words.
    joined = words.join(broadcast_if_small(totals), ["subreddit", "week"])
    wide = "decimal(38,0)"
    gain = F.col("posts").cast("decimal(19,0)") * F.col("_all_before").cast("decimal(18,0)") \
        - F.col("_before").cast("decimal(19,0)") * F.col("_all").cast("decimal(18,0)")
    best = Window.partitionBy("subreddit", "week").orderBy(F.col("_gain").desc(), "keyword")
    top = joined.withColumn("_gain", gain.cast(wide)).where("_gain > 0") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    share, earlier = F.col("posts") / F.col("_all"), F.col("_before") / F.col("_all_before")
    return top.select("subreddit", "week", F.col("rank").cast("long"), "keyword", "posts", share.alias("share"),
                      earlier.alias("before"), (share - earlier).alias("rise"))
