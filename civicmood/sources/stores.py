"""Bring stored tables to the current schema.

The legacy tables lack ``run_id`` and ``created_date`` and, for rows written
before buckets existed, hold a NULL ``sentiment_bucket``. Alignment adds the
columns, fills the bucket from the label, and is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicmood.schemas import COMMENTS, POSTS


def align_table(df: DataFrame, target: StructType) -> DataFrame:
    """Add missing target columns as NULL, derive ``created_date``, backfill buckets."""
    present = set(df.columns)
    cols = []
    for field in target.fields:
        if field.name == "created_date":
            cols.append(F.to_date("created_utc").alias("created_date"))
        elif field.name == "sentiment_bucket":
            cols.append(F.coalesce(*[F.col(c) for c in ("sentiment_bucket", "sentiment") if c in present],
                                   F.lit(None).cast("string")).alias("sentiment_bucket"))
        elif field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(cols)


def align_post_store(post_store: DataFrame) -> DataFrame:
    """The legacy posts table in the current posts schema."""
    return align_table(post_store, POSTS)


def align_comment_store(comment_store: DataFrame) -> DataFrame:
    """The legacy comments table in the current comments schema.

    Comments stored without a time sit at 1970-01-01, so that is their date.
    """
    return align_table(comment_store, COMMENTS)


def as_current(store: DataFrame, target: StructType) -> DataFrame:
    """A stored table as merge input: aligned columns, but buckets left as stored."""
    present = set(store.columns)
    cols = []
    for field in target.fields:
        if field.name == "created_date":
            cols.append(F.to_date("created_utc").alias("created_date") if "created_date" not in present
                        else F.col("created_date"))
        elif field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return store.select(cols)


# Values for fields a batch does not carry at all (not for NULL values).
SENTIMENT_DEFAULTS = {"positive": 0.0, "neutral": 0.0, "negative": 0.0, "compound": 0.0,
                      "sentiment": "Neutral", "sentiment_bucket": "Neutral", "text_length": 0}
POST_DEFAULTS = {"text": ""}
COMMENT_DEFAULTS = {"author": "[deleted]", "body": "", "permalink": "", "score": 0, "depth": 0}


def apply_defaults(df: DataFrame, kind: str) -> DataFrame:
    """Adds absent columns with their defaults; columns present keep their NULLs.

    ``kind`` is "posts" or "comments". Unscored rows thus read as neutral 0,
    unlike a blank text scored by the analyzer (neutral 1).
    """
    defaults = dict(SENTIMENT_DEFAULTS)
    defaults.update(POST_DEFAULTS if kind == "posts" else COMMENT_DEFAULTS)
    target = POSTS if kind == "posts" else COMMENTS
    types = {f.name: f.dataType for f in target.fields}
    missing = {k: F.lit(v).cast(types[k]) for k, v in defaults.items() if k not in df.columns}
    return df.withColumns(missing) if missing else df
