"""Collection jobs: raw runs to scored rows, merged into the keyed tables.

All communities and all runs go through one plan per table, with ``run_id``
and ``subreddit`` as columns rather than loops. The shuffles are the listing
dedup (by run, community and post), the comment top-N (by run and post), and
the merges (by key). Scoring reuses the partitioning of the step before it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmood.operators import ingest
from civicmood.operators.common import broadcast_if_small
from civicmood.operators.sentiment import analyze_sentiment
from civicmood.operators.tables import newest_version, persist_merge
from civicmood.schemas import COMMENTS, POSTS
from civicmood.session import new_output_dir


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back.

    Cuts the lineage of a frame that several later steps read, so its work
    (here: scoring) runs once and survives the loss of an executor.
    """
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass
class Ingested:
    """Scored rows ready to merge, rows set aside with a reason, the pre-reject count base, and every run's accepted rows."""

    rows: DataFrame
    rejected: DataFrame
    fetched: DataFrame | None = None
    cached: list = field(default_factory=list)
    accepted: DataFrame | None = None

    def release(self) -> None:
        """Drop the cached scorer input once the scored rows have been written."""
        for df in self.cached:
            df.unpersist()
        self.cached = []


def _scorer_input(df: DataFrame) -> DataFrame:
    # The normalized rows feed the scorer twice (texts, and the rows they join
    # back to), the reject split and the report. Persisting keeps the upstream
    # shuffle (dedup or top-N) from running more than once; the cached rows
    # keep their key partitioning, so the scorer's join back does not shuffle.
    # Lost blocks are recomputed from lineage.
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def accepted_posts(raw_listings: DataFrame, limit: int = ingest.DEFAULT_LIMIT,
                   min_length: int = ingest.DEFAULT_MIN_LENGTH,
                   base_url: str = ingest.DEFAULT_BASE_URL, reuse: bool = True) -> Ingested:
    """Normalized, valid post rows of each run, before scoring.

    ``reuse`` keeps the rows for several readers until ``release``; a caller that reads
    them once sets it to False.

    Cap, then set aside rows without an id, keep the first sighting per post,
    gate on length, normalize, set aside rows without a title.
    """
    capped = ingest.cap_listings(raw_listings, limit)
    has_id = F.col("id").isNotNull() & (F.col("id") != "")
    no_id = ingest.normalize_posts(capped.where(~F.coalesce(has_id, F.lit(False))).dropDuplicates(), base_url) \
        .withColumn("reason", F.lit("post_id"))
    fetched = ingest.gate_post_length(ingest.dedup_listings(capped.where(has_id)), min_length)
    normalized = ingest.normalize_posts(fetched, base_url)
    normalized = _scorer_input(normalized) if reuse else normalized
    valid, no_title = ingest.split_post_rejects(normalized)
    return Ingested(valid, no_id.unionByName(no_title), normalized, [normalized] if reuse else [])


def ingest_posts(raw_listings: DataFrame, lexicon: DataFrame, limit: int = ingest.DEFAULT_LIMIT,
                 min_length: int = ingest.DEFAULT_MIN_LENGTH,
                 base_url: str = ingest.DEFAULT_BASE_URL, newest_only: bool = False) -> Ingested:
    """Each run's listing rows as scored post rows, one per accepted post per run.

    The scorer is keyed like the dedup window, so it adds no shuffle of texts.
    With ``newest_only``, for rows that go into a merge, a post seen in several runs
    is scored once, in its newest version.
    """
    acc = accepted_posts(raw_listings, limit, min_length, base_url)
    rows, key, cached = acc.rows, ["run_id", "subreddit", "post_id"], acc.cached
    if newest_only:
        rows, key = _scorer_input(newest_version(rows, "post_id")), ["post_id"]
        cached = [*cached, rows]
    scored = analyze_sentiment(rows, "full_text", key, lexicon)
    scored = scored.withColumn("created_date", F.to_date("created_utc"))
    return Ingested(scored, acc.rejected, acc.fetched, cached, acc.rows)


def ingest_comments(raw_comments: DataFrame, accepted: DataFrame, lexicon: DataFrame,
                    n: int = ingest.DEFAULT_COMMENTS_PER_POST, min_length: int = ingest.DEFAULT_MIN_LENGTH,
                    base_url: str = ingest.DEFAULT_BASE_URL, newest_only: bool = False) -> Ingested:
    """Each run's comments of accepted posts as scored rows, at most ``n`` per post.

    ``newest_only`` scores one version of each comment, as for posts.

    The top-N comes before the semi join to accepted posts: it keeps whole
    groups or none, so the result is the same, and its window keeps at most
    ``n`` rows per post in each task before the shuffle. A comment listed twice in
    one run keeps its latest fetch, so (run_id, comment_id) is unique; the scorer is
    keyed like that step and adds no shuffle.
    """
    top = ingest.top_comments_per_post(ingest.gate_comment_length(raw_comments, min_length), n)
    kept = ingest.comments_for_posts(top, accepted)
    normalized = _scorer_input(ingest.normalize_comments(kept, base_url, keep=("position",)))
    valid, rejected = ingest.split_comment_rejects(normalized)
    if newest_only:
        valid, key = newest_version(valid, "comment_id", ties=("position", "post_id")), ["comment_id"]
    else:
        valid, key = ingest.newest_fetch_per_comment(valid), ["run_id", "comment_id"]
    valid = _scorer_input(valid)
    scored = analyze_sentiment(valid, "body", key, lexicon).drop("position")
    scored = scored.withColumn("created_date", F.to_date("created_utc"))
    return Ingested(scored, rejected.drop("position"), cached=[normalized, valid])


def only_communities(df: DataFrame, communities: DataFrame) -> DataFrame:
    """Rows whose ``subreddit`` is one of ``communities`` (a small configured list)."""
    return df.join(broadcast_if_small(communities.select("subreddit").distinct()), "subreddit", "left_semi") \
        .select(df.columns)


@dataclass
class Collected:
    posts: DataFrame
    comments: DataFrame
    report: DataFrame


def collect(spark: SparkSession, raw_listings: DataFrame, raw_comments: DataFrame, lexicon: DataFrame,
            posts_path: str, comments_path: str, quarantine_path: str, written_at,
            communities: DataFrame, quarantine_mode: str = "append", **params) -> Collected:
    """Ingest the given runs of ``communities`` and merge them into the tables at the paths.

    Rejected rows go to ``quarantine_path`` (``kind=posts`` and ``kind=comments``), by
    default beside earlier ones. Returns the merged tables and the collection report.
    """
    post_params = {k: params[k] for k in ("limit", "min_length", "base_url") if k in params}
    comment_params = {k: params[k] for k in ("n", "min_length", "base_url") if k in params}
    posts = ingest_posts(only_communities(raw_listings, communities), lexicon, newest_only=True, **post_params)
    posts.rows = stage(spark, posts.rows, "posts-batch")
    fetched = stage(spark, posts.fetched.select("subreddit"), "posts-fetched")
    accepted = stage(spark, posts.accepted.select("run_id", "post_id"), "posts-accepted")
    posts.rejected.write.mode(quarantine_mode).parquet(quarantine_path + "/kind=posts")
    posts.release()
    comments = ingest_comments(only_communities(raw_comments, communities), accepted, lexicon, newest_only=True, **comment_params)
    comments.rows = stage(spark, comments.rows, "comments-batch")
    comments.rejected.write.mode(quarantine_mode).parquet(quarantine_path + "/kind=comments")
    comments.release()

    stored_posts = persist_merge(spark, posts_path, posts.rows, "post_id", POSTS, written_at, batch_is_staged=True)
    stored_comments = persist_merge(spark, comments_path, comments.rows, "comment_id", COMMENTS, written_at,
                                    batch_is_staged=True)
    report = collection_report(communities, fetched, stored_posts, stored_comments)
    return Collected(spark.read.schema(POSTS).parquet(posts_path),
                     spark.read.schema(COMMENTS).parquet(comments_path), report)


def collection_report(communities: DataFrame, fetched: DataFrame, stored_posts: DataFrame,
                      stored_comments: DataFrame) -> DataFrame:
    """Per community and in total: posts fetched, post rows and comment rows written.

    Communities with nothing show zeros; the total row has a NULL ``subreddit``.
    """
    tagged = (fetched.select("subreddit", F.lit(0).alias("_k"))
              .unionByName(stored_posts.select("subreddit", F.lit(1).alias("_k")))
              .unionByName(stored_comments.select("subreddit", F.lit(2).alias("_k"))))
    counts = tagged.groupBy("subreddit").agg(*[F.count_if(F.col("_k") == i).alias(name) for i, name in
                                               enumerate(("posts_fetched", "posts_stored", "comments_stored"))])
    base = communities.select("subreddit").distinct().join(counts, "subreddit", "left")
    cols = ["posts_fetched", "posts_stored", "comments_stored"]
    base = base.select("subreddit", *[F.coalesce(c, F.lit(0)).alias(c) for c in cols])
    return base.rollup("subreddit").agg(*[F.sum(c).cast("long").alias(c) for c in cols]) \
        .select("subreddit", *cols)
