"""Top-k lists of posts and comments as preview rows.

Each list is a take-ordered plan: every task keeps its own best ``k`` and only
those meet in the final merge, so no full sort happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmood.operators.common import top_k

DEFAULT_K = 10
TITLE_PREVIEW = 80
TEXT_PREVIEW = 300
COMMENT_PREVIEW = 180


def post_previews(top: DataFrame) -> DataFrame:
    """Preview rows: title cut to 80 characters and non-empty text to 300, each with '...'."""
    text = F.col("text")
    return top.select(
        "rank", "post_id",
        F.concat(F.substring("title", 1, TITLE_PREVIEW), F.lit("...")).alias("title_preview"),
        F.when(text != "", F.concat(F.substring(text, 1, TEXT_PREVIEW), F.lit("..."))).alias("text_preview"),
        "score", "sentiment", "compound", "author", "created_utc", "num_comments", "permalink")


def _newest_then_id(key: str):
    return [F.col("created_utc").desc_nulls_last(), F.col(key).asc()]


def most_positive_posts(posts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` highest-compound posts labelled Positive."""
    cand = posts.where((F.col("sentiment") == "Positive") & F.col("compound").isNotNull())
    return post_previews(top_k(cand, [F.col("compound").desc(), *_newest_then_id("post_id")], k))


def most_negative_posts(posts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` lowest-compound posts labelled Negative."""
    cand = posts.where((F.col("sentiment") == "Negative") & F.col("compound").isNotNull())
    return post_previews(top_k(cand, [F.col("compound").asc(), *_newest_then_id("post_id")], k))


def most_popular_posts(posts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` posts with the highest vote score, any label."""
    cand = posts.where(F.col("score").isNotNull())
    return post_previews(top_k(cand, [F.col("score").desc(), *_newest_then_id("post_id")], k))


def most_negative_comments(comments: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` lowest-compound comments with no label filter, as previews.

    The body is cut to 180 characters, newlines become spaces, and '…' follows.
    """
    cand = comments.where(F.col("compound").isNotNull())
    return comment_previews(top_k(cand, [F.col("compound").asc(), *_newest_then_id("comment_id")], k))


def comment_previews(top: DataFrame) -> DataFrame:
    """Preview rows for comments: body cut to 180 characters, newlines as spaces, then '…'."""
    body = F.substring(F.coalesce("body", F.lit("")), 1, COMMENT_PREVIEW)
    return top.select("rank", "comment_id", "compound",
                      F.concat(F.translate(body, "\n", " "), F.lit("…")).alias("preview"), "permalink")
