"""Upkeep of the stored tables: scoring anew, removing old records, importing unscored feeds.

Each job changes the Parquet tables at the given paths through ``replace_dates``: only
the dates that change are rewritten, and a job stopped halfway is completed by the
next change of the table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicmood.operators import ingest
from civicmood.operators.common import broadcast_if_small, timestamp_literal, utc_datetime
from civicmood.operators.filters import resolve_cities
from civicmood.operators.sentiment import SENTIMENT_COLUMNS, analyze_sentiment
from civicmood.operators.tables import (clustered_by_date, finish_replacement, newest_version, persist_merge, replace_dates,
                                        table_key)
from civicmood.plans.collect import accepted_posts, stage
from civicmood.schemas import COMMENTS, POSTS
from civicmood.session import new_output_dir
from civicmood.sources.files import ensure_table
from civicmood.sources.stores import apply_defaults

DEFAULT_KEEP_DAYS = 30
# Comments whose time is missing are stored at this time.
NO_TIME = "1970-01-01T00:00:00"


def score_distinct_texts(rows: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """``rows`` with the seven sentiment columns renewed from ``text_col``, scoring each different text once.

    Texts are told apart by their SHA-256, so only one copy of each is shuffled and
    scored; the scores come back by a join on the digest. A text that many rows
    share makes a skewed join partition, which adaptive execution splits.
    """
    digest = F.sha2(F.coalesce(text_col, F.lit("")), 256)
    texts = rows.select(digest.alias("_text_id"), F.coalesce(text_col, F.lit("")).alias("_text")) \
        .dropDuplicates(["_text_id"]).persist(StorageLevel.MEMORY_AND_DISK)
    scored = analyze_sentiment(texts, "_text", ["_text_id"], lexicon).drop("_text")
    scores = stage(rows.sparkSession, scored, "text-scores")
    texts.unpersist()
    plain = rows.drop(*SENTIMENT_COLUMNS).withColumn("_text_id", digest)
    out = plain.join(broadcast_if_small(scores), "_text_id", "left")
    return out.select(*[c for c in rows.columns if c not in SENTIMENT_COLUMNS], *SENTIMENT_COLUMNS)


def rescore_table(spark: SparkSession, path: str, schema: StructType, text_col: str, lexicon: DataFrame,
                  written_at) -> DataFrame:
    """Scores every row of the table at ``path`` anew and writes it back; returns how each row moved.

    One row (id, old_compound, compound, old_sentiment, sentiment) per stored row. Only
    the sentiment columns and ``updated_at`` change.
    """
    finish_replacement(spark, path)
    current = ensure_table(spark, path, schema)
    key = table_key(current)
    before = current.withColumns({"_old_compound": F.col("compound"), "_old_sentiment": F.col("sentiment")})
    renewed = score_distinct_texts(before, text_col, lexicon).withColumn("updated_at", timestamp_literal(written_at))
    staged = new_output_dir(spark, "rescored")
    clustered_by_date(renewed).write.partitionBy("created_date").parquet(staged)
    dates = [r[0] for r in current.select("created_date").distinct().collect()]
    replace_dates(spark, path, staged, schema, current, dates)
    return spark.read.schema(renewed.schema).parquet(staged).select(
        F.col(key).alias("id"), F.col("_old_compound").alias("old_compound"), "compound",
        F.col("_old_sentiment").alias("old_sentiment"), "sentiment")


def rescore_stores(spark: SparkSession, posts_path: str, comments_path: str, lexicon: DataFrame, written_at) -> DataFrame:
    """Scores all stored posts and comments anew, as after a change of the lexicon; returns how each one's score moved."""
    posts = rescore_table(spark, posts_path, POSTS, "full_text", lexicon, written_at)
    comments = rescore_table(spark, comments_path, COMMENTS, "body", lexicon, written_at)
    return posts.select(F.lit("post").alias("kind"), "*").union(comments.select(F.lit("comment").alias("kind"), "*"))


def outdated_records(posts: DataFrame, comments: DataFrame, keep_days: float, as_of) -> DataFrame:
    """(kind, id, created_utc, created_date) of the records older than ``keep_days`` before ``as_of``.

    A comment goes with its post; one whose post is not stored goes by its own age,
    and stays if its time is missing.
    """
    cutoff = timestamp_literal(utc_datetime(as_of) - timedelta(days=keep_days))
    old = F.coalesce(F.col("created_utc") < cutoff, F.lit(False))
    parents = posts.select("post_id", old.alias("_post_goes"))
    goes = F.coalesce("_post_goes", old & (F.col("created_utc") != timestamp_literal(NO_TIME)))
    orphaned = comments.select("post_id", "comment_id", "created_utc", "created_date").join(parents, "post_id", "left").where(goes)
    columns = ["created_utc", "created_date"]
    return posts.where(old).select(F.lit("post").alias("kind"), F.col("post_id").alias("id"), *columns) \
        .union(orphaned.select(F.lit("comment").alias("kind"), F.col("comment_id").alias("id"), *columns))


def prune_stores(spark: SparkSession, posts_path: str, comments_path: str, keep_days: float = DEFAULT_KEEP_DAYS,
                 as_of=None) -> DataFrame:
    """Removes old posts with their comments from both tables; returns (kind, id, created_utc) of what went.

    ``as_of`` defaults to the newest post's time; without any time nothing is removed.
    Comments are removed first: after a stop in between, their posts are still there to
    decide about the rest. Dates without any old record are neither read nor written
    again, and dates left empty lose their partition.
    """
    paths = {"comment": (comments_path, COMMENTS), "post": (posts_path, POSTS)}
    for path, _ in paths.values():
        finish_replacement(spark, path)
    posts, comments = ensure_table(spark, posts_path, POSTS), ensure_table(spark, comments_path, COMMENTS)
    as_of = as_of or posts.agg(F.date_format(F.max("created_utc"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")).first()[0]
    if as_of is None:
        return spark.createDataFrame([], "kind string, id string, created_utc timestamp")
    removed = stage(spark, outdated_records(posts, comments, keep_days, as_of), "outdated")
    for kind, (path, schema) in paths.items():
        gone = removed.where(F.col("kind") == kind)
        # Calendar dates, so a short list; as a literal filter it selects the partitions to read.
        dates = [r[0] for r in gone.select("created_date").distinct().collect()]
        if not dates:
            continue
        touched = ensure_table(spark, path, schema).where(
            F.col("created_date").isin([d for d in dates if d]) | (F.col("created_date").isNull() & F.lit(None in dates)))
        key = table_key(touched)
        left = touched.join(gone.select(F.col("id").alias(key)), key, "left_anti").select(schema.names)
        staged = new_output_dir(spark, "remaining")
        clustered_by_date(left).write.partitionBy("created_date").parquet(staged)
        replace_dates(spark, path, staged, schema, touched, dates)
    return removed.select("kind", "id", "created_utc")


def import_feeds(spark: SparkSession, hot: DataFrame, new: DataFrame, top: DataFrame, cities: DataFrame, posts_path: str,
                 quarantine_path: str, written_at, names: list[str] | None = None, **params) -> DataFrame:
    """Merges separately landed feeds of chosen cities into the posts table, unscored; returns the rows written.

    ``names`` are display names (default: all ``cities``); an unknown one stands for a
    community of that name in lower case. Fields that the feeds lack get the store's
    defaults, so the posts read as Neutral until the table is scored anew. Rejected rows
    go to ``quarantine_path`` with a reason. ``params`` are those of ``accepted_posts``.
    """
    chosen = cities.select("city") if names is None else spark.createDataFrame([(n,) for n in names], "city string")
    communities = resolve_cities(chosen, cities).select("subreddit").distinct()
    feeds = ingest.union_listings(hot, new, top)
    feeds = feeds.join(broadcast_if_small(communities), "subreddit", "left_semi").select(feeds.columns)
    found = accepted_posts(feeds, **params)
    batch = apply_defaults(newest_version(found.rows, "post_id"), "posts")
    batch = stage(spark, batch.withColumn("created_date", F.to_date("created_utc")), "feeds-batch")
    found.rejected.write.mode("append").parquet(quarantine_path)
    found.release()
    return persist_merge(spark, posts_path, batch, "post_id", POSTS, written_at, batch_is_staged=True)
