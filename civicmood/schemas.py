"""Declared schemas of the landed files and the keyed tables.

Files are always read with these schemas, never with inference.
"""

from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampType)


def schema_of(spec: str) -> StructType:
    """A schema from "name type" pairs."""
    types = {"bigint": LongType(), "string": StringType(), "double": DoubleType(),
             "timestamp": TimestampType(), "date": DateType(), "boolean": BooleanType()}
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


RAW_LISTINGS = schema_of(
    "run_id bigint, subreddit string, source string, position bigint, id string, title string,"
    " selftext string, author string, created_utc double, score bigint, upvote_ratio double,"
    " num_comments bigint, url string, permalink string, fetched_at timestamp")

RAW_COMMENTS = schema_of(
    "run_id bigint, subreddit string, post_id string, position bigint, id string, author string,"
    " body string, score bigint, created_utc double, permalink string, depth bigint,"
    " fetched_at timestamp")

# Normalized rows, before scoring.
POST_FIELDS = schema_of(
    "run_id bigint, post_id string, subreddit string, title string, text string, full_text string,"
    " author string, created_utc timestamp, score bigint, upvote_ratio double, num_comments bigint,"
    " url string, permalink string, source string, fetched_at timestamp")

COMMENT_FIELDS = schema_of(
    "run_id bigint, comment_id string, post_id string, subreddit string, author string, body string,"
    " score bigint, created_utc timestamp, permalink string, depth bigint, fetched_at timestamp")

SENTIMENT_FIELDS = schema_of(
    "positive double, neutral double, negative double, compound double, sentiment string,"
    " sentiment_bucket string, text_length bigint")

# Stored tables as the legacy collector wrote them.
POST_STORE = schema_of(
    "post_id string, subreddit string, title string, text string, full_text string, author string,"
    " created_utc timestamp, score bigint, upvote_ratio double, num_comments bigint, url string,"
    " permalink string, source string, fetched_at timestamp, positive double, neutral double,"
    " negative double, compound double, sentiment string, sentiment_bucket string,"
    " text_length bigint, created_at timestamp, updated_at timestamp")

COMMENT_STORE = schema_of(
    "comment_id string, post_id string, subreddit string, author string, body string, score bigint,"
    " created_utc timestamp, permalink string, depth bigint, fetched_at timestamp, positive double,"
    " neutral double, negative double, compound double, sentiment string, sentiment_bucket string,"
    " text_length bigint, created_at timestamp, updated_at timestamp")

# Current keyed tables: the stored columns plus the run that wrote a row and
# the partition column.
_VERSION = schema_of("run_id bigint, created_date date")
POSTS = StructType(POST_STORE.fields + _VERSION.fields)
COMMENTS = StructType(COMMENT_STORE.fields + _VERSION.fields)

CITIES = schema_of("city string, subreddit string")
LEXICON = schema_of("term string, valence double")

POST_COLUMNS = [f.name for f in POSTS.fields]
COMMENT_COLUMNS = [f.name for f in COMMENTS.fields]
POST_STORE_COLUMNS = [f.name for f in POST_STORE.fields]
COMMENT_STORE_COLUMNS = [f.name for f in COMMENT_STORE.fields]
