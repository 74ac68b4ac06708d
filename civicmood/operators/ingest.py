"""Collection steps from raw listing and comment rows to normalized rows.

Per run, the collector asks each community for its ``hot``, ``new`` and
``top`` listings, keeps the first ``limit // 3`` entries of each, keeps the
first sighting of every post (which decides its ``source``), and drops posts
whose text is too short. For accepted posts it keeps the ``n`` best-scored
long-enough comments. ``run_id`` and ``position`` carry the order the
original got from its loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmood.functions.text import strip_ws
from civicmood.schemas import COMMENT_FIELDS, POST_FIELDS, RAW_COMMENTS, RAW_LISTINGS

LISTING_ORDER = ["hot", "new", "top"]
DEFAULT_LIMIT = 100
DEFAULT_MIN_LENGTH = 10
DEFAULT_COMMENTS_PER_POST = 50
# Site prefix that makes the relative permalinks of the landed rows absolute.
DEFAULT_BASE_URL = "https://reddit.com"

LISTING_COLUMNS = [f.name for f in RAW_LISTINGS.fields]
COMMENT_RAW_COLUMNS = [f.name for f in RAW_COMMENTS.fields]


def union_listings(hot: DataFrame, new: DataFrame, top: DataFrame) -> DataFrame:
    """Bag union of three listings, each row tagged with the listing it came from."""
    tagged = [df.withColumn("source", F.lit(name)) for name, df in
              (("hot", hot), ("new", new), ("top", top))]
    out = tagged[0].unionByName(tagged[1], allowMissingColumns=True)
    return out.unionByName(tagged[2], allowMissingColumns=True).select(LISTING_COLUMNS)


def cap_listings(raw: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Rows within the first ``limit // 3`` positions of their listing; copies kept.

    ``position`` is the 1-based upstream rank, so the cap is a filter that
    Parquet can push down; no window or shuffle is needed.
    """
    return raw.where(F.col("position") <= F.lit(limit // 3))


def dedup_listings(raw: DataFrame) -> DataFrame:
    """One row per (run_id, subreddit, id): hot before new before top, then lowest position.

    Rows with a NULL id are left out. Exact copies share their order key, so
    whichever copy is kept, the row is the same. ``row_number() == 1`` lets
    Spark cut each key to one row before the shuffle (window group limit).
    """
    prio = F.array_position(F.array(*[F.lit(s) for s in LISTING_ORDER]), F.col("source"))
    prio = F.when(prio == 0, F.lit(len(LISTING_ORDER) + 1)).otherwise(prio)
    w = Window.partitionBy("run_id", "subreddit", "id").orderBy(prio.asc_nulls_last(), F.col("position").asc_nulls_last())
    return (raw.where(F.col("id").isNotNull())
            .withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1").drop("_rn"))


def gate_post_length(raw: DataFrame, min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """Keep posts whose body, or title when there is no body, has ``min_length`` code points.

    Nothing is stripped: ten spaces pass, a long title with the body 'ok' fails.
    """
    tested = F.when(F.col("selftext").isNull() | (F.col("selftext") == ""), F.col("title")) \
        .otherwise(F.col("selftext"))
    return raw.where(F.coalesce(F.length(tested) >= min_length, F.lit(False)))


def normalize_posts(raw: DataFrame, base_url: str = DEFAULT_BASE_URL, keep: tuple = ()) -> DataFrame:
    """Raw listing rows as stored post fields, one output row per input row.

    ``keep`` names extra input columns to carry along unchanged.
    """
    body = F.coalesce(F.col("selftext"), F.lit(""))
    full = F.when(body == "", F.col("title")).otherwise(F.concat(F.col("title"), F.lit(". "), body))
    return raw.select(
        "run_id", F.col("id").alias("post_id"), "subreddit", "title", body.alias("text"),
        full.alias("full_text"), F.coalesce("author", F.lit("[deleted]")).alias("author"),
        epoch_to_timestamp(F.col("created_utc")).alias("created_utc"),
        "score", "upvote_ratio", "num_comments", "url",
        F.concat(F.lit(base_url), F.col("permalink")).alias("permalink"), "source", "fetched_at", *keep,
    ).select([F.col(f.name).cast(f.dataType) for f in POST_FIELDS.fields] + list(keep))


def epoch_to_timestamp(seconds):
    """Epoch seconds (double) to a UTC timestamp, to the microsecond."""
    return F.timestamp_micros(F.round(seconds * 1_000_000).cast("long"))


def gate_comment_length(raw: DataFrame, min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """Keep comments whose stripped body (NULL as '') has ``min_length`` code points.

    '[deleted]' and '[removed]' have nine and fail; the body itself is not changed.
    """
    return raw.where(F.length(strip_ws(F.coalesce(F.col("body"), F.lit("")))) >= min_length)


def top_comments_per_post(comments: DataFrame, n: int = DEFAULT_COMMENTS_PER_POST) -> DataFrame:
    """The ``n`` highest-scored comments per (run_id, post_id), NULL score as 0, ties to lower position.

    Exact copies share (run_id, post_id, position) and their order key, so
    ``dense_rank`` gives them one slot; they are then dropped within the same
    partitioning. The rank filter lets Spark keep at most ``n`` per key in
    each task before the shuffle, which bounds a megathread's share.
    """
    w = Window.partitionBy("run_id", "post_id").orderBy(
        F.coalesce(F.col("score"), F.lit(0)).desc(), F.col("position").asc())
    ranked = comments.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= n)
    return ranked.dropDuplicates(["run_id", "post_id", "position"]).drop("_rank")


def newest_fetch_per_comment(comments: DataFrame) -> DataFrame:
    """One row per (run_id, comment_id): the latest fetch, ties to the lower position, then the lower post_id.

    Collectors working on the same run can list one comment twice, at two
    positions or under two posts, with different counters.
    """
    w = Window.partitionBy("run_id", "comment_id").orderBy(F.col("fetched_at").desc_nulls_last(), "position", "post_id")
    return comments.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def accepted_posts(posts: DataFrame) -> DataFrame:
    """(run_id, post_id) pairs of accepted posts; NULL or empty ids match nothing."""
    return posts.select("run_id", "post_id").where(
        F.col("post_id").isNotNull() & (F.col("post_id") != ""))


def comments_for_posts(raw_comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Raw comments whose (run_id, post_id) is an accepted post of the same run."""
    return raw_comments.join(accepted_posts(posts), ["run_id", "post_id"], "left_semi") \
        .select(raw_comments.columns)


def normalize_comments(raw: DataFrame, base_url: str = DEFAULT_BASE_URL, keep: tuple = ()) -> DataFrame:
    """Raw comment rows as stored comment fields with their own community.

    ``keep`` names extra input columns to carry along unchanged.

    Missing score and depth become 0 and a missing time 1970-01-01 00:00.
    """
    return raw.select(
        "run_id", F.col("id").alias("comment_id"), "post_id", "subreddit",
        F.coalesce("author", F.lit("[deleted]")).alias("author"),
        F.coalesce("body", F.lit("")).alias("body"),
        F.coalesce("score", F.lit(0)).alias("score"),
        F.coalesce(epoch_to_timestamp(F.col("created_utc")), F.timestamp_micros(F.lit(0))).alias("created_utc"),
        F.concat(F.lit(base_url), F.col("permalink")).alias("permalink"),
        F.coalesce("depth", F.lit(0)).alias("depth"), "fetched_at", *keep,
    ).select([F.col(f.name).cast(f.dataType) for f in COMMENT_FIELDS.fields] + list(keep))


POST_REQUIRED = ("post_id", "subreddit", "title")
COMMENT_REQUIRED = ("comment_id", "post_id", "subreddit")


def _reject_reason(required) -> F.Column:
    reason = F.lit(None).cast("string")
    for name in reversed(required):
        reason = F.when(F.col(name).isNull(), F.lit(name)).otherwise(reason)
    return reason


def split_rejects(rows: DataFrame, required=POST_REQUIRED) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): a row missing a required field is set aside with a reason.

    The reason names the first NULL field in ``required`` order. Both outputs
    come from one tagged frame, so together they are exactly the input.
    """
    tagged = rows.withColumn("reason", _reject_reason(required))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def split_post_rejects(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalized posts split into (valid, rejected-with-reason)."""
    return split_rejects(posts, POST_REQUIRED)


def split_comment_rejects(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalized comments split into (valid, rejected-with-reason)."""
    return split_rejects(comments, COMMENT_REQUIRED)
