"""Named jobs over a folder of landed tables, each returning a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
file or folder per table: ``raw_listings``, ``raw_comments``, ``post_store``,
``comment_store``, ``cities`` and ``lexicon``. Jobs read whole tables; their
parameters (the as-of time, windows, k) are the module constants below.
Jobs that write tables write under the shared folder of ``spark.checkpoint.dir``.
Dates, weekdays and hours are UTC: every job sets the session time zone to UTC.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmood.operators import filters, ingest, keywords, people, runs, summaries, tables, toplists, topics, trends
from civicmood.operators.common import recent
from civicmood.operators.filters import FilterSpec
from civicmood.operators.sentiment import analyze_sentiment, score_text
from civicmood.plans import collect as collecting
from civicmood.plans import maintenance
from civicmood.plans.dashboard import dashboard_panels, panel_rows
from civicmood.schemas import (CITIES, COMMENT_STORE, COMMENTS, LEXICON, POST_STORE, POSTS,
                               POST_COLUMNS, COMMENT_COLUMNS)
from civicmood.session import ensure_utc, new_output_dir
from civicmood.sources import exports, files, stores
from civicmood.streaming import ingest_stream, rates
from civicmood.functions.text import clean_text_expr

# The stored tables hold the state as of this time; recent-window jobs look back from it.
AS_OF = datetime(2024, 3, 1, tzinfo=timezone.utc)
# Window of the jobs about a time frame and of the filter jobs (the dashboard default).
WINDOW_DAYS = 7
# Analyses of the stored tables cover all time, so they read every row.
ANALYSIS_DAYS = None
# Write time stamped on merged rows, fixed so that reruns give identical tables.
WRITTEN_AT = datetime(2024, 6, 1, tzinfo=timezone.utc)
# The community collected on its own by the single-community job (the largest one).
COMMUNITY = "harborview"
# Regular expression of the search job: words about housing and transit.
SEARCH_PATTERN = r"rent(al|ing)?|landlord|metro|tram|bus(es)?"
# Filter setting of the coverage job: a month, posts with at least one vote.
COVERAGE_SPEC = FilterSpec(as_of=AS_OF, days=30, min_score=1)


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return files.load_listings(spark, _path(data_dir, "raw_listings"))


def raw_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return files.load_comments(spark, _path(data_dir, "raw_comments"))


def post_store(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return files.read_table(spark, _path(data_dir, "post_store"), POST_STORE)


def comment_store(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return files.read_table(spark, _path(data_dir, "comment_store"), COMMENT_STORE)


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_table(spark, _path(data_dir, "cities"), CITIES)


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_table(spark, _path(data_dir, "lexicon"), LEXICON)


def _recent_posts(spark, data_dir, days=ANALYSIS_DAYS):
    return recent(post_store(spark, data_dir), AS_OF, days)


def _recent_comments(spark, data_dir, days=ANALYSIS_DAYS):
    return recent(comment_store(spark, data_dir), AS_OF, days)


def _write_and_read(spark: SparkSession, df: DataFrame, name: str, schema, partitioned: bool = True) -> DataFrame:
    path = new_output_dir(spark, name)
    if partitioned:
        tables.write_table(df, path)
    else:
        df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


# Collection steps -----------------------------------------------------------------------

def cap_listings_job(spark, data_dir):
    """Listing rows within the first limit // 3 positions, copies kept."""
    return ingest.cap_listings(raw_listings(spark, data_dir))


def dedup_listings_job(spark, data_dir):
    """First sighting of each post per run and community."""
    return ingest.dedup_listings(raw_listings(spark, data_dir))


def gate_post_length_job(spark, data_dir):
    """Listing rows with enough text to analyse."""
    return ingest.gate_post_length(raw_listings(spark, data_dir))


def normalize_posts_job(spark, data_dir):
    """Listing rows as stored post fields."""
    return ingest.normalize_posts(raw_listings(spark, data_dir))


def comments_for_posts_job(spark, data_dir):
    """Raw comments of posts accepted in the same run."""
    accepted = collecting.accepted_posts(raw_listings(spark, data_dir), reuse=False).rows
    return ingest.comments_for_posts(raw_comments(spark, data_dir), accepted)


def gate_comment_length_job(spark, data_dir):
    """Raw comments whose stripped body is long enough."""
    return ingest.gate_comment_length(raw_comments(spark, data_dir))


def top_comments_per_post_job(spark, data_dir):
    """The 50 best long-enough comments per post and run."""
    return ingest.top_comments_per_post(ingest.gate_comment_length(raw_comments(spark, data_dir)))


def normalize_comments_job(spark, data_dir):
    """Raw comments as stored comment fields."""
    return ingest.normalize_comments(raw_comments(spark, data_dir))


def split_post_rejects_job(spark, data_dir):
    """Normalized listing rows the posts table cannot accept, with a reason; the valid rows are written beside."""
    valid, rejected = ingest.split_post_rejects(ingest.normalize_posts(raw_listings(spark, data_dir)))
    valid.write.parquet(new_output_dir(spark, "posts-valid"))
    return rejected


def split_comment_rejects_job(spark, data_dir):
    """Normalized comments the comments table cannot accept, with a reason; the valid rows are written beside."""
    valid, rejected = ingest.split_comment_rejects(ingest.normalize_comments(raw_comments(spark, data_dir)))
    valid.write.parquet(new_output_dir(spark, "comments-valid"))
    return rejected


def _quarantine(spark, rejected: DataFrame, name: str) -> None:
    rejected.write.parquet(new_output_dir(spark, name + "-rejected"))


def _ingested_posts(spark, data_dir, newest_only=False):
    out = collecting.ingest_posts(raw_listings(spark, data_dir), lexicon(spark, data_dir), newest_only=newest_only)
    rows = collecting.stage(spark, out.rows, "posts-batch")
    _quarantine(spark, out.rejected, "posts")
    out.release()
    return rows


def ingest_posts_job(spark, data_dir):
    """Scored post rows, one per accepted post per run; rejected rows quarantined."""
    return _ingested_posts(spark, data_dir)


def _ingested_comments(spark, data_dir, newest_only=False):
    posts = collecting.accepted_posts(raw_listings(spark, data_dir), reuse=False)
    out = collecting.ingest_comments(raw_comments(spark, data_dir), posts.rows, lexicon(spark, data_dir), newest_only=newest_only)
    rows = collecting.stage(spark, out.rows, "comments-batch")
    _quarantine(spark, out.rejected, "comments")
    out.release()
    return rows


def ingest_comments_job(spark, data_dir):
    """Scored comment rows of accepted posts, at most 50 per post; rejects quarantined."""
    return _ingested_comments(spark, data_dir)


def _new_table(spark, store: DataFrame, target, name: str) -> str:
    path = new_output_dir(spark, name)
    tables.write_table(stores.as_current(store, target), path)
    return path


def batch_city_summary_job(spark, data_dir):
    """The collector's summary of each run's freshly scored posts, per run and community."""
    return summaries.batch_summary(_ingested_posts(spark, data_dir), by=("run_id", "subreddit"))


def _report_written(written: DataFrame, name: str) -> None:
    """Writes the number of batch rows that a merge stored, beside the merged table."""
    written.groupBy().count().withColumnRenamed("count", "rows_written").write.parquet(
        new_output_dir(written.sparkSession, name + "-written"))


def upsert_posts_job(spark, data_dir):
    """post_store merged with every run's scored posts; the merged table as written."""
    path = _new_table(spark, post_store(spark, data_dir), POSTS, "posts")
    batch = _ingested_posts(spark, data_dir, newest_only=True)
    written = tables.persist_merge(spark, path, batch, "post_id", POSTS, WRITTEN_AT, batch_is_staged=True)
    _report_written(written, "posts")
    return spark.read.schema(POSTS).parquet(path).select(POST_COLUMNS)


def upsert_comments_job(spark, data_dir):
    """comment_store merged with every run's scored comments; the merged table as written."""
    path = _new_table(spark, comment_store(spark, data_dir), COMMENTS, "comments")
    batch = _ingested_comments(spark, data_dir, newest_only=True)
    written = tables.persist_merge(spark, path, batch, "comment_id", COMMENTS, WRITTEN_AT, batch_is_staged=True)
    _report_written(written, "comments")
    return spark.read.schema(COMMENTS).parquet(path).select(COMMENT_COLUMNS)


def _collect(spark, data_dir, communities: DataFrame):
    posts_path = _new_table(spark, post_store(spark, data_dir), POSTS, "posts")
    comments_path = _new_table(spark, comment_store(spark, data_dir), COMMENTS, "comments")
    return collecting.collect(spark, raw_listings(spark, data_dir), raw_comments(spark, data_dir),
                              lexicon(spark, data_dir), posts_path, comments_path,
                              new_output_dir(spark, "quarantine"), WRITTEN_AT, communities)


def collect_community_job(spark, data_dir):
    """One community end to end; returns the merged posts table."""
    one = spark.createDataFrame([(COMMUNITY,)], "subreddit string")
    return _collect(spark, data_dir, one).posts.select(POST_COLUMNS)


def collect_all_cities_job(spark, data_dir):
    """Every configured community in one job; returns the collection report."""
    return _collect(spark, data_dir, cities(spark, data_dir)).report


def ingest_stream_job(spark, data_dir):
    """The streaming collection over the landed files; returns the posts table when caught up."""
    posts_path = _new_table(spark, post_store(spark, data_dir), POSTS, "posts")
    comments_path = _new_table(spark, comment_store(spark, data_dir), COMMENTS, "comments")
    root = new_output_dir(spark, "stream")
    # A stream watches a folder or a glob; a glob also covers a single landed file.
    *_, merger = ingest_stream(
        spark, _path(data_dir, "raw_listings") + "*", _path(data_dir, "raw_comments") + "*", posts_path, comments_path,
        root + "/landed", root + "/quarantine", root + "/checkpoint",
        cities(spark, data_dir), lexicon(spark, data_dir), written_at=WRITTEN_AT)
    merger.awaitTermination()
    return spark.read.schema(POSTS).parquet(posts_path).select(POST_COLUMNS)


def live_comment_rates_job(spark, data_dir):
    """Comments per community and hour, counted by a stream over the landed comments."""
    root = new_output_dir(spark, "comment-rates")
    landed = files.load_comments(spark, _path(data_dir, "raw_comments") + "*", stream=True)
    rates.count_comments(landed, root, root + "-checkpoint").awaitTermination()
    rates.late_comments(spark, root).write.parquet(root + "-late")
    return rates.comment_rates(spark, root)


def load_listings_job(spark, data_dir):
    """Landed listing rows with the declared schema."""
    return raw_listings(spark, data_dir)


def load_comments_job(spark, data_dir):
    """Landed comment rows with the declared schema."""
    return raw_comments(spark, data_dir)


# Stored tables --------------------------------------------------------------------------

def store_stats_report_job(spark, data_dir):
    """Sizes and time range of the stored tables in one row."""
    return tables.table_stats(post_store(spark, data_dir), comment_store(spark, data_dir))


def align_post_store_job(spark, data_dir):
    """The legacy posts table in the current schema, written partitioned by date."""
    return _write_and_read(spark, stores.align_post_store(post_store(spark, data_dir)), "posts-aligned", POSTS) \
        .select(POST_COLUMNS)


def align_comment_store_job(spark, data_dir):
    """The legacy comments table in the current schema, written partitioned by date."""
    return _write_and_read(spark, stores.align_comment_store(comment_store(spark, data_dir)),
                           "comments-aligned", COMMENTS).select(COMMENT_COLUMNS)


def repair_comment_communities_job(spark, data_dir):
    """Legacy comments with their parent post's community, written."""
    fixed = tables.repair_comment_communities(comment_store(spark, data_dir), post_store(spark, data_dir))
    return _write_and_read(spark, fixed, "comments-repaired", COMMENT_STORE, partitioned=False)


def latest_posts_job(spark, data_dir):
    """Every stored post, newest first, with its rank."""
    return tables.scan_posts(post_store(spark, data_dir))


def latest_comments_job(spark, data_dir):
    """Every stored comment, newest first, with its rank."""
    return tables.scan_comments(comment_store(spark, data_dir))


def posts_in_timeframe_job(spark, data_dir):
    """Posts of the last week before the as-of time, newest first."""
    return tables.posts_by_timeframe(post_store(spark, data_dir), AS_OF, WINDOW_DAYS)


def comments_in_timeframe_job(spark, data_dir):
    """Comments of the last week before the as-of time, newest first."""
    return tables.comments_by_timeframe(comment_store(spark, data_dir), AS_OF, WINDOW_DAYS)


# Filters ----------------------------------------------------------------------------------

def filter_posts_job(spark, data_dir):
    """The dashboard's post filter with its default controls."""
    return filters.filter_posts(post_store(spark, data_dir), cities(spark, data_dir),
                                FilterSpec(as_of=AS_OF, days=WINDOW_DAYS))


def filter_comments_job(spark, data_dir):
    """The dashboard's comment filter with its default controls."""
    return filters.filter_comments(comment_store(spark, data_dir), FilterSpec(as_of=AS_OF, days=WINDOW_DAYS))


def search_posts_job(spark, data_dir):
    """Posts about housing or transit, by regular expression."""
    return filters.search_posts(post_store(spark, data_dir), SEARCH_PATTERN)


def filter_coverage_job(spark, data_dir):
    """Rows shown against rows of the first filter pass."""
    return filters.filter_coverage(post_store(spark, data_dir), cities(spark, data_dir), COVERAGE_SPEC)


def available_cities_job(spark, data_dir):
    """Communities of the whole posts table with display names."""
    return filters.available_cities(post_store(spark, data_dir), cities(spark, data_dir))


def available_sources_job(spark, data_dir):
    """Listing sources present among the posts of the time window."""
    return filters.available_sources(_recent_posts(spark, data_dir))


# Summaries --------------------------------------------------------------------------------

def sentiment_summary_job(spark, data_dir):
    """Counts, shares and means of the whole posts table."""
    return summaries.sentiment_summary(post_store(spark, data_dir))


def city_summary_job(spark, data_dir):
    """The batch summary per community."""
    return summaries.city_summary(post_store(spark, data_dir))


def overall_sentiment_job(spark, data_dir):
    """Headline label counts and shares."""
    return summaries.overall_sentiment(_recent_posts(spark, data_dir))


def city_sentiment_share_job(spark, data_dir):
    """Label shares within each city."""
    return summaries.city_sentiment_share(_recent_posts(spark, data_dir), cities(spark, data_dir))


def city_ranking_job(spark, data_dir):
    """Cities ranked by mean compound, with moods."""
    return summaries.city_ranking(_recent_posts(spark, data_dir), cities(spark, data_dir))


def post_label_counts_job(spark, data_dir):
    """Posts per label."""
    return summaries.label_counts(_recent_posts(spark, data_dir))


def comment_label_counts_job(spark, data_dir):
    """Comments per label."""
    return summaries.label_counts(_recent_comments(spark, data_dir))


def bucket_breakdown_job(spark, data_dir):
    """Posts per sentiment bucket, zero-filled."""
    return summaries.bucket_breakdown(_recent_posts(spark, data_dir))


def component_means_job(spark, data_dir):
    """Mean positive, neutral and negative shares."""
    return summaries.component_means(_recent_posts(spark, data_dir))


def source_sentiment_job(spark, data_dir):
    """Label counts per listing source."""
    return summaries.source_sentiment(_recent_posts(spark, data_dir))


def city_scorecard_job(spark, data_dir):
    """One comparison row per city, with its comments' mood."""
    return summaries.city_scorecard(_recent_posts(spark, data_dir), comment_store(spark, data_dir),
                                    cities(spark, data_dir))


def thread_sentiment_job(spark, data_dir):
    """Each post's compound against its comments' mean."""
    return summaries.thread_sentiment(post_store(spark, data_dir), comment_store(spark, data_dir))


# Text and scoring -------------------------------------------------------------------------

def clean_text_job(spark, data_dir):
    """Post texts without links and surplus white space."""
    posts = post_store(spark, data_dir)
    return posts.select("post_id", clean_text_expr(F.col("full_text")).alias("clean_text"))


def score_text_job(spark, data_dir):
    """Lexicon-and-rules scores of every stored post's cleaned full text."""
    # Spread the texts by the scoring key once and keep them: the scorer's
    # join back needs this partitioning anyway, and the text work then runs
    # in parallel even when a large file is a single split.
    posts = post_store(spark, data_dir).repartition("post_id") \
        .select("post_id", clean_text_expr(F.col("full_text")).alias("text")).persist(StorageLevel.MEMORY_AND_DISK)
    scored = score_text(posts, "text", ["post_id"], lexicon(spark, data_dir))
    out = collecting.stage(spark, scored.select("post_id", F.col("pos").alias("positive"), F.col("neu").alias("neutral"),
                                                F.col("neg").alias("negative"), "compound"), "scores")
    posts.unpersist()
    return out


def _scored_once(spark, rows: DataFrame, text_col: str, key: list, lex: DataFrame, name: str) -> DataFrame:
    # The rows are kept after their shuffle so that both sides of the scorer
    # read them once; the scores are written, then the cache is dropped.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    out = collecting.stage(spark, analyze_sentiment(rows, text_col, key, lex), name)
    rows.unpersist()
    return out


def analyze_post_sentiment_job(spark, data_dir):
    """The seven sentiment columns of every run's deduplicated posts."""
    posts = ingest.normalize_posts(ingest.dedup_listings(raw_listings(spark, data_dir)))
    return _scored_once(spark, posts, "full_text", ["run_id", "subreddit", "post_id"], lexicon(spark, data_dir),
                        "post-sentiment")


def analyze_comment_sentiment_job(spark, data_dir):
    """The seven sentiment columns of every run's comments (copies once)."""
    raw = raw_comments(spark, data_dir).dropDuplicates(["run_id", "post_id", "position"])
    comments = ingest.normalize_comments(raw, keep=("position",))
    return _scored_once(spark, comments, "body", ["run_id", "post_id", "position"], lexicon(spark, data_dir),
                        "comment-sentiment").drop("position")


def post_tokens_job(spark, data_dir):
    """Keyword tokens of every stored post."""
    return keywords.tokens(post_store(spark, data_dir), "post_id", "full_text")


def top_post_keywords_job(spark, data_dir):
    """The 40 most frequent post keywords."""
    return keywords.top_keywords(_recent_posts(spark, data_dir), "full_text")


def top_comment_keywords_job(spark, data_dir):
    """The 40 most frequent comment keywords."""
    return keywords.top_keywords(_recent_comments(spark, data_dir), "body")


def keyword_sentiment_job(spark, data_dir):
    """Mean compound of the posts using each keyword."""
    return keywords.keyword_sentiment(_recent_posts(spark, data_dir))


# Trends, distributions and top lists -------------------------------------------------------

def post_engagement_job(spark, data_dir):
    """Engagement of every stored post."""
    return trends.engagement(post_store(spark, data_dir))


def daily_label_counts_job(spark, data_dir):
    """Posts per day and label."""
    return trends.daily_label_counts(_recent_posts(spark, data_dir))


def daily_trend_job(spark, data_dir):
    """Daily volume and mean compound, gaps filled."""
    return trends.daily_trend(_recent_posts(spark, data_dir))


def rolling_sentiment_job(spark, data_dir):
    """The daily series with its seven-day rolling mean."""
    return trends.rolling_sentiment(trends.daily_trend(_recent_posts(spark, data_dir)))


def city_daily_trend_job(spark, data_dir):
    """Per city daily series with rolling mean."""
    posts = filters.with_city(_recent_posts(spark, data_dir), cities(spark, data_dir))
    return trends.city_daily_trend(posts)


def weekday_hour_heatmap_job(spark, data_dir):
    """Mean compound by weekday and hour."""
    return trends.weekday_hour_heatmap(_recent_posts(spark, data_dir))


def post_compound_histogram_job(spark, data_dir):
    """Posts per compound bin and label."""
    return trends.compound_histogram(_recent_posts(spark, data_dir))


def comment_compound_histogram_job(spark, data_dir):
    """Comments per compound bin and label."""
    return trends.compound_histogram(_recent_comments(spark, data_dir))


def engagement_histogram_job(spark, data_dir):
    """Posts per engagement bin."""
    return trends.engagement_histogram(_recent_posts(spark, data_dir))


def most_positive_posts_job(spark, data_dir):
    """The ten most positive posts."""
    return toplists.most_positive_posts(_recent_posts(spark, data_dir))


def most_negative_posts_job(spark, data_dir):
    """The ten most negative posts."""
    return toplists.most_negative_posts(_recent_posts(spark, data_dir))


def most_popular_posts_job(spark, data_dir):
    """The ten highest-voted posts."""
    return toplists.most_popular_posts(_recent_posts(spark, data_dir))


def most_negative_comments_job(spark, data_dir):
    """The ten lowest-compound comments."""
    return toplists.most_negative_comments(_recent_comments(spark, data_dir))


def dashboard_refresh_job(spark, data_dir):
    """Every dashboard panel for a one-month filter; returns the rows of all panels."""
    spec = FilterSpec(as_of=AS_OF, days=30)
    panels = dashboard_panels(post_store(spark, data_dir), comment_store(spark, data_dir),
                              cities(spark, data_dir), spec)
    sizes = collecting.stage(spark, panel_rows(panels), "dashboard-panels")
    panels["posts"].unpersist()
    panels["comments"].unpersist()
    return sizes


def sentiment_spikes_job(spark, data_dir):
    """Days on which a city's mood jumped away from its usual level."""
    return trends.sentiment_spikes(post_store(spark, data_dir), cities(spark, data_dir))


def mood_at_comment_job(spark, data_dir):
    """Each comment against the mood of its community in the week before it."""
    return trends.mood_at_comment(comment_store(spark, data_dir), post_store(spark, data_dir))


def depth_sentiment_job(spark, data_dir):
    """Comment sentiment by community and reply depth."""
    return summaries.depth_sentiment(comment_store(spark, data_dir), post_store(spark, data_dir))


def trending_keywords_job(spark, data_dir):
    """Words that each community suddenly writes about, week by week."""
    return keywords.trending_keywords(post_store(spark, data_dir))


def discover_topics_job(spark, data_dir):
    """Every stored post with its topic, and the topic's words, size and mood."""
    return topics.discover_topics(post_store(spark, data_dir))


# People and runs ----------------------------------------------------------------------------

def author_sessions_job(spark, data_dir):
    """Each person's comments split into sittings."""
    return people.author_sessions(comment_store(spark, data_dir))


def active_commenters_job(spark, data_dir):
    """Different people commenting per community on each day, week and month, from stored daily summaries."""
    comments = raw_comments(spark, data_dir)
    sketches = people.commenter_sketches(comments, ingest.epoch_to_timestamp(F.col("created_utc")))
    return people.active_commenters(collecting.stage(spark, sketches, "commenters"))


def listing_movement_job(spark, data_dir):
    """How posts moved through the listings from run to run."""
    return runs.listing_movement(raw_listings(spark, data_dir))


def post_history_job(spark, data_dir):
    """Every version of each collected post, written as the history table."""
    return collecting.stage(spark, runs.post_history(raw_listings(spark, data_dir)), "post-history")


def audit_collection_job(spark, data_dir):
    """What landed of each run for each configured community."""
    return runs.audit_collection(raw_listings(spark, data_dir), raw_comments(spark, data_dir), cities(spark, data_dir))


# Upkeep of the stored tables ------------------------------------------------------------------

def _stored_copies(spark, data_dir) -> tuple[str, str]:
    return (_new_table(spark, post_store(spark, data_dir), POSTS, "posts"),
            _new_table(spark, comment_store(spark, data_dir), COMMENTS, "comments"))


def rescore_stores_job(spark, data_dir):
    """Every stored post and comment scored anew; how each one's sentiment moved."""
    return maintenance.rescore_stores(spark, *_stored_copies(spark, data_dir), lexicon(spark, data_dir), WRITTEN_AT)


def prune_stores_job(spark, data_dir):
    """Records older than a month before the newest post removed from both tables; what was removed."""
    return maintenance.prune_stores(spark, *_stored_copies(spark, data_dir))


def import_feeds_job(spark, data_dir):
    """The hot, new and top feeds of all configured cities merged into the posts table, unscored."""
    raw = raw_listings(spark, data_dir)
    hot, new, top = (raw.where(F.col("source") == name).drop("source") for name in ingest.LISTING_ORDER)
    path = _new_table(spark, post_store(spark, data_dir), POSTS, "posts")
    written = maintenance.import_feeds(spark, hot, new, top, cities(spark, data_dir), path,
                                       new_output_dir(spark, "feeds-rejected"), WRITTEN_AT)
    _report_written(written, "feeds")
    return spark.read.schema(POSTS).parquet(path).select(POST_COLUMNS)


def export_stores_job(spark, data_dir):
    """Both stored tables as CSV and JSON files; the posts as read back from their CSV export."""
    path = new_output_dir(spark, "export")
    exports.export_stores(post_store(spark, data_dir), comment_store(spark, data_dir), path)
    return exports.read_export(spark, f"{path}/posts_csv", "csv", POST_STORE)
