"""Sittings of a person, estimated numbers of people, and single rules of the analyses across runs and days."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from civicmood.operators import ingest, people, runs, trends
from civicmood.plans import jobs
from tests.conftest import data_dir, duck


def test_people_estimates_are_within_five_percent(spark):
    data = data_dir("sf0.1")
    exact = duck("sf0.1").execute("""
        WITH c AS (SELECT DISTINCT subreddit, author, CAST(make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS DATE) AS day
                   FROM raw_comments WHERE author <> '[deleted]' AND created_utc IS NOT NULL),
        spans AS (SELECT subreddit, min(day) AS a, max(day) AS b FROM c GROUP BY 1),
        days AS (SELECT subreddit, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
        SELECT d.subreddit, d.day, count(DISTINCT author) FILTER (WHERE c.day = d.day),
               count(DISTINCT author) FILTER (WHERE c.day > d.day - 7), count(DISTINCT author)
        FROM days d LEFT JOIN c ON c.subreddit = d.subreddit AND c.day BETWEEN d.day - 29 AND d.day GROUP BY 1, 2""").fetchall()
    found = {(r.subreddit, r.day): r[2:] for r in jobs.active_commenters_job(spark, data).collect()}
    assert len(found) == len(exact)
    for community, day, *numbers in exact:
        for estimate, number in zip(found[community, day], numbers):
            assert abs(estimate - number) <= 0.05 * number


def test_sketches_of_parts_merge_to_those_of_the_whole(spark):
    # Made up for the test: 20,000 people, each in two overlapping halves of the rows.
    rows = spark.range(40_000).select(F.lit("a").alias("subreddit"), (F.col("id") % 20_000).cast("string").alias("author"),
                                      F.to_timestamp(F.lit("2024-01-01 10:00:00")).alias("t"), "id")
    parts = people.commenter_sketches(rows.where("id < 30000"), F.col("t")).union(people.commenter_sketches(rows.where("id >= 10000"), F.col("t")))
    estimate = people.active_commenters(parts).first()
    assert abs(estimate.people_1d - 20_000) < 1000 and estimate.people_1d == estimate.people_30d


def test_a_comment_one_gap_later_starts_a_new_sitting(spark):
    start = datetime(2024, 1, 1, 10)
    minutes = [0, 59, 118, 178, 179]
    rows = [("ann", f"c{i}", "p", start + timedelta(minutes=m), s) for i, (m, s) in enumerate(zip(minutes, (0.5, None, -0.25, None, 0.1)))]
    # A tie in time goes by comment id.
    rows += [("bob", "b", "p", start, 0.5), ("bob", "a", "q", start, 0.25), ("[deleted]", "x", "p", start, 0.1), (None, "y", "p", start, 0.1),
             ("cay", "z", "p", datetime(1970, 1, 1), 0.1)]
    df = spark.createDataFrame(rows, "author string, comment_id string, post_id string, created_utc timestamp, compound double")
    found = sorted(tuple(r) for r in people.author_sessions(df).collect())
    at = lambda m: start + timedelta(minutes=m)
    assert found == [("ann", at(0), at(118), 3, 1, 0.125, -0.75), ("ann", at(178), at(179), 2, 1, 0.1, None), ("bob", at(0), at(0), 2, 2, 0.375, 0.25)]


@pytest.mark.parametrize("last,spikes", [(-0.1, 1), (0.2, 0)])
def test_a_spike_leaves_the_usual_level(spark, last, spikes):
    daily = [0, 0.1, 0.1, 0.1, 0.1, 0.1, 0.2, last]
    rows = [("ash_hollow", datetime(2024, 1, 1 + i), float(v)) for i, v in enumerate(daily)]
    posts = spark.createDataFrame(rows, "subreddit string, created_utc timestamp, compound double")
    found = trends.sentiment_spikes(posts, spark.createDataFrame([("A", "a")], "city string, subreddit string")).collect()
    assert len(found) == spikes
    if spikes:
        assert (found[0].city, found[0].day) == ("Ash_Hollow", date(2024, 1, 8))
        assert found[0].deviation == pytest.approx(-0.2) and found[0].spread == pytest.approx(0.0577, abs=1e-4)


def test_a_post_enters_rises_leaves_and_returns(spark):
    # (run, id, position, score); run 3 lists only another post.
    seen = [(1, "a", 5, 1), (1, "b", 1, 1), (2, "a", 3, None), (2, "a", 4, 9), (3, "b", 1, 4), (5, "a", 2, 7), (5, None, 1, 1), (5, "", 2, 1)]
    raw = spark.createDataFrame([("c", "hot", *r) for r in seen], "subreddit string, source string, run_id long, id string, position long, score long")
    found = sorted((r.run_id, r.id, r.previous_run_id, r.state, r.votes) for r in runs.listing_movement(raw.union(raw)).collect())
    assert found == [(2, "a", 1, "rose", None), (2, "b", 1, "left", None), (3, "a", 2, "left", None), (3, "b", 2, "entered", None),
                     (5, "a", 3, "entered", None), (5, "b", 3, "left", None)]


def test_history_does_not_depend_on_copies_or_arrival(spark):
    raw = jobs.raw_listings(spark, data_dir("sf0.001"))
    once = runs.post_history(raw)
    twice = runs.post_history(raw.union(raw).repartition(7, ingest.epoch_to_timestamp(F.col("created_utc"))))
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0
    total = once.agg(F.sum("sightings")).first()[0]
    assert total == raw.where("id <> ''").select("run_id", "id").distinct().count()
