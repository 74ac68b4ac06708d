"""Who comments, and how: sittings of each person and mergeable counts of different people.

Deleted accounts share one name, which is no person; their comments are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmood.functions.numeric import mean_score
from civicmood.operators.common import timestamp_literal

NOBODY = "[deleted]"
# log2 of a sketch's slots: a standard error of 0.8 %, in at most some 8 KB.
SKETCH_LOG_SLOTS = 14


def is_person(author: str = "author") -> Column:
    """Whether a row names an existing account."""
    return F.col(author).isNotNull() & (F.col(author) != NOBODY)


def author_sessions(comments: DataFrame, gap_minutes: int = 60, no_time="1970-01-01T00:00:00") -> DataFrame:
    """One row per sitting: comments of a person that follow each other within less than ``gap_minutes``.

    ``drift`` is the compound of the last comment minus that of the first. Session windows
    are merged within each task before the shuffle when
    ``spark.sql.sessionWindow.merge.sessions.in.local.partition`` is set.
    """
    timed = comments.where(is_person() & F.col("created_utc").isNotNull() & (F.col("created_utc") != timestamp_literal(no_time)))
    # A session window also takes in an event exactly one gap later, which starts a new sitting here.
    gap = f"{gap_minutes * 60_000_000 - 1} microseconds"
    place = F.struct("created_utc", "comment_id")
    ends = F.struct(place.alias("at"), "compound")
    sittings = timed.groupBy("author", F.session_window("created_utc", gap)).agg(
        F.min("created_utc").alias("started_at"), F.max("created_utc").alias("ended_at"), F.count(F.lit(1)).alias("comments"),
        F.size(F.collect_set("post_id")).cast("long").alias("posts"), mean_score(F.col("compound")).alias("avg_compound"),
        F.min(ends).alias("_first"), F.max(ends).alias("_last"))
    return sittings.select("author", "started_at", "ended_at", "comments", "posts", "avg_compound",
                           (F.col("_last.compound") - F.col("_first.compound")).alias("drift"))


def commenter_sketches(comments: DataFrame, time: Column) -> DataFrame:
    """One small sketch of the different people per community and day, (subreddit, day, people).

    Sketches of any days merge without reading the comments again, and a person in
    several of them counts once.
    """
    known = comments.where(is_person() & time.isNotNull())
    return known.groupBy("subreddit", F.to_date(time).alias("day")).agg(F.hll_sketch_agg("author", F.lit(SKETCH_LOG_SLOTS)).alias("people"))


def active_commenters(sketches: DataFrame, periods: tuple = (1, 7, 30)) -> DataFrame:
    """Different people per community on each day and in the periods that end with it, from the sketches alone.

    Every day from a community's first to its last sketch has a row.
    """
    spans = sketches.groupBy("subreddit").agg(F.min("day").alias("_from"), F.max("day").alias("_to"))
    out = spans.select("subreddit", F.explode(F.sequence("_from", "_to")).alias("day"))
    last = spans.select("subreddit", "_to")
    for days in periods:
        until = F.least(F.date_add("day", days - 1), F.col("_to"))
        spread = sketches.join(last, "subreddit").select("subreddit", F.explode(F.sequence("day", until)).alias("day"), "people")
        merged = spread.groupBy("subreddit", "day").agg(F.hll_sketch_estimate(F.hll_union_agg("people")).cast("double").alias("_n"))
        out = out.join(merged, ["subreddit", "day"], "left").withColumn(f"people_{days}d", F.coalesce("_n", F.lit(0.0))).drop("_n")
    return out
