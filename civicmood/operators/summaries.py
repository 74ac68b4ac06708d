"""Sentiment summaries: overall, per community and per city, labels and buckets.

Each summary is a single hash aggregate (partial before the shuffle, final
after), so a community holding a third of the rows costs no more than others.
Means of stored three-decimal scores are summed as integer thousandths, which
makes them independent of summation order and partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicmood.functions.labels import BUCKET_ORDER, mood_of
from civicmood.functions.numeric import (exact_score, half_even_round, mean_of_thousandths, percent,
                                         python_round, thousandths)
from civicmood.operators.filters import backfill_bucket, with_city


def _label_counts():
    return [F.count_if(F.col("sentiment") == label).alias(f"{label.lower()}_count")
            for label in ("Positive", "Neutral", "Negative")]


def _label_pcts(round_to: int | None):
    out = []
    for label in ("positive", "neutral", "negative"):
        pct = percent(F.col(f"{label}_count"), F.col("total_posts"))
        out.append((python_round(pct, round_to) if round_to is not None else pct).alias(f"{label}_pct"))
    return out


def sentiment_summary(posts: DataFrame) -> DataFrame:
    """Counts, shares (1 decimal), mean compound (3) and mean score (1) of a posts table.

    A NULL mean becomes 0. An empty table gives no row.
    """
    agg = posts.agg(F.count(F.lit(1)).alias("total_posts"), *_label_counts(),
                    F.sum(thousandths(F.col("compound"))).alias("_c_sum"), F.count("compound").alias("_c_n"),
                    F.sum("score").alias("_s_sum"), F.count("score").alias("_s_n"))
    avg_c = F.coalesce(python_round(mean_of_thousandths(F.col("_c_sum"), F.col("_c_n")), 3), F.lit(0.0))
    avg_s = F.when(F.col("_s_n") > 0, F.col("_s_sum").cast("double") / F.col("_s_n").cast("double"))
    avg_s = F.coalesce(python_round(avg_s, 1), F.lit(0.0))
    return agg.where("total_posts > 0").select(
        "total_posts", "positive_count", "neutral_count", "negative_count", *_label_pcts(1),
        (avg_c + 0.0).alias("avg_compound"), (avg_s + 0.0).alias("avg_score"))


def batch_summary(scored: DataFrame, by: tuple = ()) -> DataFrame:
    """The collector's batch summary, optionally per group such as ``subreddit``.

    ``avg_compound_score`` is the compound sum (NULL as 0) over all rows, to 3
    decimals. Empty input gives no rows.
    """
    agg = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("total_posts"), *_label_counts(),
                                  F.sum(F.coalesce(thousandths(F.col("compound")), F.lit(0))).alias("_c_sum"))
    avg = python_round(mean_of_thousandths(F.col("_c_sum"), F.col("total_posts")), 3)
    return agg.select(*by, "total_posts", "positive_count", "neutral_count", "negative_count",
                      *_label_pcts(1), avg.alias("avg_compound_score"))


def city_summary(posts: DataFrame) -> DataFrame:
    """``batch_summary`` per community (a NULL community is its own row)."""
    return batch_summary(posts, by=("subreddit",))


def overall_sentiment(posts: DataFrame) -> DataFrame:
    """Total and the count and unrounded share of each label; zeros when empty."""
    agg = posts.agg(F.count(F.lit(1)).alias("total_posts"), *_label_counts())
    pcts = [F.coalesce(percent(F.col(f"{l}_count"), F.col("total_posts")), F.lit(0.0)).alias(f"{l}_pct")
            for l in ("positive", "negative", "neutral")]
    return agg.select("total_posts", "positive_count", "negative_count", "neutral_count", *pcts)


def city_sentiment_share(posts: DataFrame, cities: DataFrame) -> DataFrame:
    """Share of each label within each city, for observed (city, label) pairs.

    The per-city total (NULL labels included) is a second aggregate over the
    small pair counts, so the rows are scanned once.
    """
    pairs = with_city(posts, cities).groupBy("city", "sentiment").agg(F.count(F.lit(1)).alias("count"))
    totals = pairs.groupBy("city").agg(F.sum("count").alias("total"))
    out = pairs.where(F.col("sentiment").isNotNull()).join(totals, "city")
    pct = half_even_round(F.col("count").cast("double") * 100.0 / F.col("total").cast("double"), 1)
    return out.select("city", "sentiment", "count", F.col("total").cast("long").alias("total"),
                      pct.alias("percentage"))


def city_means(posts: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city: posts, label counts, and compound sum and count in thousandths."""
    return with_city(posts, cities).groupBy("city").agg(
        F.count(F.lit(1)).alias("posts"), *_label_counts(),
        F.sum(thousandths(F.col("compound"))).alias("_c_sum"), F.count("compound").alias("_c_n"))


def city_ranking(posts: DataFrame, cities: DataFrame) -> DataFrame:
    """Cities by mean compound, descending (NULL last, ties by city), with a mood."""
    means = city_means(posts, cities).select(
        "city", mean_of_thousandths(F.col("_c_sum"), F.col("_c_n")).alias("compound"))
    # One row per city here, so ranking them in one window is cheap.
    order = Window.orderBy(F.col("compound").desc_nulls_last(), F.col("city").asc())
    return means.select("city", "compound", mood_of(F.col("compound")).alias("mood"),
                        F.row_number().over(order).cast("long").alias("rank"))


def label_counts(df: DataFrame) -> DataFrame:
    """Rows per non-NULL label."""
    return df.where(F.col("sentiment").isNotNull()).groupBy("sentiment") \
        .agg(F.count(F.lit(1)).alias("count"))


def bucket_breakdown(posts: DataFrame) -> DataFrame:
    """Exactly five rows, Very Negative to Very Positive, zero-filled."""
    spark: SparkSession = posts.sparkSession
    buckets = spark.createDataFrame([(b, i) for i, b in enumerate(BUCKET_ORDER)], "bucket string, ordinal int")
    counts = backfill_bucket(posts).groupBy(F.col("sentiment_bucket").alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("count"))
    return F.broadcast(buckets).join(counts, "bucket", "left") \
        .select("bucket", "ordinal", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def component_means(posts: DataFrame) -> DataFrame:
    """Mean positive, neutral and negative share; NULL counts as 0; NULL when empty."""
    comps = ("positive", "neutral", "negative")
    agg = posts.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.sum(F.coalesce(thousandths(F.col(c)), F.lit(0))).alias(c) for c in comps])
    means = agg.select(*[mean_of_thousandths(F.col(c), F.col("_n")).alias(c) for c in comps])
    return means.unpivot([], list(comps), "component", "avg")


def source_sentiment(posts: DataFrame) -> DataFrame:
    """Label counts per listing source and each label's share of its source."""
    pairs = posts.groupBy("source", "sentiment").agg(F.count(F.lit(1)).alias("posts"))
    per_source = Window.partitionBy("source")
    return pairs.withColumn("share", F.col("posts").cast("double") * 100.0
                            / F.sum("posts").over(per_source).cast("double"))


def comments_per_post(comments: DataFrame) -> DataFrame:
    """Per post_id: comment count and compound sum and count in thousandths.

    Aggregating before any join keeps a hot thread from landing whole in one
    join task: its comments collapse to one row per task before the shuffle.
    """
    return comments.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("comments"), F.sum(thousandths(F.col("compound"))).alias("_cc_sum"),
        F.count("compound").alias("_cc_n"))


def city_scorecard(posts: DataFrame, comments: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per city: volume, label shares, post and comment sentiment, rank."""
    kept = with_city(posts, cities)
    per_post = comments_per_post(comments)
    threads = kept.select("post_id", "city").join(per_post, "post_id").groupBy("city").agg(
        F.sum("comments").alias("comments"), F.sum("_cc_sum").alias("_cc_sum"), F.sum("_cc_n").alias("_cc_n"))
    means = kept.groupBy("city").agg(
        F.count(F.lit(1)).alias("posts"), *_label_counts(),
        F.sum(thousandths(F.col("compound"))).alias("_c_sum"), F.count("compound").alias("_c_n"))
    out = means.join(threads, "city", "left").select(
        "city", "posts",
        percent(F.col("positive_count"), F.col("posts")).alias("positive_pct"),
        percent(F.col("negative_count"), F.col("posts")).alias("negative_pct"),
        mean_of_thousandths(F.col("_c_sum"), F.col("_c_n")).alias("avg_compound"),
        F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
        mean_of_thousandths(F.col("_cc_sum"), F.col("_cc_n")).alias("avg_comment_compound"))
    # One row per city here, so ranking them in one window is cheap.
    order = Window.orderBy(F.col("avg_compound").desc_nulls_last(), F.col("city").asc())
    return out.withColumn("rank", F.row_number().over(order).cast("long"))


def thread_sentiment(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Each post with stored comments: its compound against their mean, and the gap."""
    per_post = comments_per_post(comments)
    joined = posts.select("post_id", "subreddit", "compound").join(per_post, "post_id")
    avg = mean_of_thousandths(F.col("_cc_sum"), F.col("_cc_n"))
    return joined.select("post_id", "subreddit", "compound", F.col("comments").cast("long"),
                         avg.alias("avg_comment_compound"),
                         (avg - F.col("compound")).alias("gap"))


def depth_sentiment(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Comments and their mean compound by community and reply depth; a missing depth counts as 0.

    The community is that of the comment's post, or its own if the post is not stored.
    Comments are counted per post and depth before the join, so a hot thread is a few
    rows there.
    """
    per_post = comments.groupBy("post_id", "subreddit", F.coalesce("depth", F.lit(0)).alias("depth")).agg(
        F.count(F.lit(1)).alias("_comments"), F.sum(exact_score(F.col("compound"))).alias("_sum"), F.count("compound").alias("_n"))
    parents = posts.select("post_id", F.col("subreddit").alias("_parent"))
    return per_post.join(parents, "post_id", "left").groupBy(F.coalesce("_parent", "subreddit").alias("subreddit"), "depth").agg(
        F.sum("_comments").cast("long").alias("comments"),
        F.try_divide(F.sum("_sum").cast("double"), F.sum("_n").cast("double")).alias("avg_compound"))
