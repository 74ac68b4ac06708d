"""Plan shapes: no Python evaluation, a broadcast lexicon, pushed-down filters, pre-shuffle limits."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicmood.operators import filters, tables
from civicmood.operators.filters import FilterSpec
from civicmood.plans import collect as collecting
from civicmood.plans import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_without_python_and_broadcasts_the_lexicon(spark):
    d = data_dir("sf0.001")
    out = collecting.ingest_posts(jobs.raw_listings(spark, d), jobs.lexicon(spark, d))
    plan = _plan(out.rows)
    out.release()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastHashJoin" in plan
    assert "LessThanOrEqual(position,33)" in plan


def test_dedup_and_top_n_limit_rows_before_the_shuffle(spark):
    d = data_dir("sf0.001")
    assert "WindowGroupLimit" in _plan(jobs.dedup_listings_job(spark, d))
    assert "WindowGroupLimit" in _plan(jobs.top_comments_per_post_job(spark, d))


def test_time_window_is_pushed_to_the_scan(spark):
    d = data_dir("sf0.001")
    plan = _plan(jobs.filter_posts_job(spark, d))
    assert "GreaterThanOrEqual(created_utc" in plan


def test_filter_conditions_are_pushed_to_the_scan(spark):
    d = data_dir("sf0.001")
    spec = FilterSpec(as_of=jobs.AS_OF, subreddits=("harborview", "x"), min_score=5, labels=("Positive", "Neutral"), sources=())
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(filters.filter_posts(jobs.post_store(spark, d), jobs.cities(spark, d), spec))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters"):]
    for part in ("In(subreddit, [", "GreaterThanOrEqual(score,5)", "In(sentiment, ["):
        assert part in pushed


def test_rank_sorts_only_time_and_key(spark):
    plan = _plan(jobs.latest_posts_job(spark, data_dir("sf0.001")))
    assert "rangepartitioning" not in plan


def test_column_pruning_reaches_the_scan(spark):
    d = data_dir("sf0.001")
    plan = _plan(jobs.city_ranking_job(spark, d))
    assert "ReadSchema: struct<subreddit:string,compound:double>" in plan


def test_date_writes_compute_their_rows_once(spark):
    # Range partitioning would run the rows' plan a second time to sample them.
    rows = spark.range(20).withColumn("created_date", F.when(F.col("id") % 4 > 0, F.date_add(F.lit("2024-01-01"), (F.col("id") % 4).cast("int"))))
    clustered = tables.clustered_by_date(rows)
    plan = _plan(clustered)
    assert "rangepartitioning" not in plan and "REBALANCE" in plan
    assert clustered.exceptAll(rows).isEmpty() and clustered.count() == 20
