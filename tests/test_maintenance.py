"""Upkeep of the stored tables: scoring anew, pruning, unscored feeds and exports."""

from __future__ import annotations

import csv
import glob
import json
import os
import tempfile
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from civicmood.operators import ingest, tables
from civicmood.plans import jobs, maintenance
from civicmood.schemas import COMMENTS, POST_STORE, POST_STORE_COLUMNS, POSTS
from civicmood.sources import exports, stores
from tests.conftest import data_dir

WRITTEN = datetime(2024, 6, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def d():
    return data_dir("odd")


@pytest.fixture
def paths(spark, d):
    root = tempfile.mkdtemp(prefix="civicmood-test-")
    tables.write_table(stores.as_current(jobs.post_store(spark, d), POSTS), root + "/posts")
    tables.write_table(stores.as_current(jobs.comment_store(spark, d), COMMENTS), root + "/comments")
    return root + "/posts", root + "/comments"


def rows(spark, path, schema, without=()):
    table = spark.read.schema(schema).parquet(path)
    return sorted((tuple(r) for r in table.select(*[c for c in schema.names if c not in without]).collect()), key=str)


SCORES = ("positive", "neutral", "negative", "compound", "sentiment", "sentiment_bucket", "text_length", "updated_at")


def test_rescoring_keeps_all_rows_and_repeats_its_scores(spark, d, paths):
    lexicon = jobs.lexicon(spark, d)
    before = [rows(spark, p, s, SCORES) for p, s in zip(paths, (POSTS, COMMENTS))]
    moved = maintenance.rescore_stores(spark, *paths, lexicon, WRITTEN).collect()
    assert [rows(spark, p, s, SCORES) for p, s in zip(paths, (POSTS, COMMENTS))] == before
    assert len(moved) == sum(map(len, before)) == len({(r.kind, r.id) for r in moved})
    again = {(r.kind, r.id): r for r in maintenance.rescore_stores(spark, *paths, lexicon, WRITTEN).collect()}
    assert all(again[r.kind, r.id].old_compound == again[r.kind, r.id].compound == r.compound for r in moved)
    assert all(again[r.kind, r.id].old_sentiment == again[r.kind, r.id].sentiment == r.sentiment for r in moved)
    # A text scored once for all its copies has the score of a row scored on its own.
    alone = maintenance.analyze_sentiment(jobs.post_store(spark, d), "full_text", ["post_id"], lexicon)
    assert {r.post_id: r.compound for r in alone.collect()} == {r.id: r.compound for r in moved if r.kind == "post"}


def test_a_replacement_stopped_halfway_is_completed(spark, d, paths):
    path, _ = paths
    table = spark.read.schema(POSTS).parquet(path)
    before = rows(spark, path, POSTS)
    staged = tempfile.mkdtemp(prefix="civicmood-test-") + "/staged"
    tables.clustered_by_date(table.withColumn("score", F.lit(5).cast("long"))).write.partitionBy("created_date").parquet(staged)
    # As a stop leaves it: the change is noted, one date is missing, the others are still old.
    tables._write_note(spark, path, {"staged": staged, "schema": POSTS.jsonValue(), "emptied": []})
    day = next(n for n in sorted(os.listdir(path)) if n.startswith("created_date=2"))
    os.rename(f"{path}/{day}", f"{path}/_{day[:7]}")
    assert len(rows(spark, path, POSTS)) < len(before)
    tables.persist_merge(spark, path, table.limit(0), "post_id", POSTS, WRITTEN)
    after = spark.read.schema(POSTS).parquet(path)
    assert after.count() == len(before) and after.where("score = 5").count() == len(before)


def test_pruning_leaves_no_orphans_and_no_empty_dates(spark, d, paths):
    posts, comments = paths
    all_posts, all_comments = rows(spark, posts, POSTS), rows(spark, comments, COMMENTS)
    had_parent = {c[0] for c in all_comments if c[1] in {p[0] for p in all_posts}}
    removed = maintenance.prune_stores(spark, posts, comments, as_of="2024-03-01T00:00:00").collect()
    left_posts, left_comments = rows(spark, posts, POSTS), rows(spark, comments, COMMENTS)
    gone = {(r.kind, r.id) for r in removed}
    assert left_posts == [p for p in all_posts if ("post", p[0]) not in gone] and len(left_posts) < len(all_posts)
    assert left_comments == [c for c in all_comments if ("comment", c[0]) not in gone]
    kept = {p[0] for p in left_posts}
    assert all(c[1] in kept for c in left_comments if c[0] in had_parent)
    dated = {str(p[-1]) for p in left_posts}
    assert {n.split("=")[1] for n in os.listdir(posts) if "=" in n} == {x.replace("None", "__HIVE_DEFAULT_PARTITION__") for x in dated}
    assert maintenance.prune_stores(spark, posts, comments, as_of="2024-03-01T00:00:00").count() == 0


def test_pruning_keeps_the_exact_bound_and_missing_times(spark, d):
    posts = spark.createDataFrame([("new", datetime(2024, 2, 1)), ("edge", datetime(2024, 1, 2)), ("old", datetime(2024, 1, 1, 23, 59, 59)),
                                   ("never", None)], "post_id string, created_utc timestamp").withColumn("created_date", F.to_date("created_utc"))
    comments = spark.createDataFrame(
        [("with old", "old", datetime(2024, 2, 1)), ("with edge", "edge", datetime(2020, 1, 1)), ("alone old", "x", datetime(2023, 1, 1)),
         ("alone, no time", "x", datetime(1970, 1, 1)), ("alone null", "x", None)],
        "comment_id string, post_id string, created_utc timestamp").withColumn("created_date", F.to_date("created_utc"))
    gone = maintenance.outdated_records(posts, comments, 30, "2024-02-01T00:00:00").collect()
    assert {(r.kind, r.id) for r in gone} == {("post", "old"), ("comment", "with old"), ("comment", "alone old")}


def test_feeds_are_imported_unscored_with_defaults(spark, d, paths):
    raw = jobs.raw_listings(spark, d)
    feeds = [raw.where(F.col("source") == s).drop("source") for s in ingest.LISTING_ORDER]
    rejected = tempfile.mkdtemp(prefix="civicmood-test-") + "/rejected"
    cities = jobs.cities(spark, d)
    names = ["Harborview", "Harborview", "OAKHAVEN", "Nowhere"]
    written = maintenance.import_feeds(spark, *feeds, cities, paths[0], rejected, WRITTEN, names)
    rows_ = written.collect()
    assert {r.subreddit for r in rows_} == {"harborview", "oakhaven"}
    assert all((r.compound, r.text_length, r.sentiment, r.sentiment_bucket) == (0.0, 0, "Neutral", "Neutral") for r in rows_)
    stored = spark.read.schema(POSTS).parquet(paths[0])
    assert stored.count() == stored.select("post_id").distinct().count()
    assert "reason" in spark.read.parquet(rejected).columns


def test_imported_posts_equal_the_collected_ones_before_scoring(spark, d):
    # All columns that scoring does not touch are those of a scored merge.
    drop = list(SCORES)
    imported = jobs.import_feeds_job(spark, data_dir("sf0.001")).drop(*drop)
    assert imported.count() > 0
    merged = jobs._collect(spark, data_dir("sf0.001"), jobs.cities(spark, data_dir("sf0.001"))).posts.select(imported.columns)
    assert imported.exceptAll(merged).count() == merged.exceptAll(imported).count() == 0


# Made up for the test: texts that a careless writer or reader would change.
HARD = [None, "", " ", ' outer "quotes", commas ', "back\\slash\\", '\\"', '"', '""', "line\nbreak", "\r\n", "\r", "\ttab\t", "#no comment",
        "null", "NULL", "é à ü 漢字 😀", " ", "\u0001", "a" * 40_000]


@pytest.fixture(scope="module")
def hard(spark, d):
    first = jobs.post_store(spark, d).limit(1).collect()[0].asDict()
    made = [first | {"post_id": str(i), "title": t or "", "text": t, "author": t, "created_utc": datetime(2024, 1, 1, 2, 3, 4, i), "score": None,
                     "compound": 0.1 + 0.2 * i, "upvote_ratio": 1e-9 * i} for i, t in enumerate(HARD)]
    return spark.createDataFrame([tuple(r[c] for c in POST_STORE_COLUMNS) for r in made], POST_STORE)


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_exports_read_back_unchanged_and_replace_earlier_ones(spark, d, hard, fmt):
    path = tempfile.mkdtemp(prefix="civicmood-test-") + "/export"
    exports.export_table(jobs.post_store(spark, d), path, fmt)
    exports.export_table(hard, path, fmt, rows_per_file=7)
    back = exports.read_export(spark, path, fmt, POST_STORE)
    assert sorted(map(str, back.collect())) == sorted(map(str, hard.collect()))


def test_other_tools_read_the_exports(spark, hard):
    path = tempfile.mkdtemp(prefix="civicmood-test-")
    exports.export_stores(hard, hard.limit(3), path)
    lines = [json.loads(line) for f in glob.glob(path + "/posts_json/part*") for line in open(f, encoding="utf-8", newline="\n")]
    assert {r["post_id"]: r["text"] for r in lines} == dict(zip(map(str, range(len(HARD))), HARD))
    assert {r["compound"] for r in lines} == {r.compound for r in hard.collect()}
    read = {}
    for f in glob.glob(path + "/posts_csv/part*"):
        with open(f, encoding="utf-8", newline="") as file:
            read |= {r["post_id"]: r["text"] for r in csv.DictReader(file)}
    assert read == {str(i): t or "" for i, t in enumerate(HARD)}
    times = duckdb.connect().execute(f"SELECT min(created_utc), count(*) FROM read_json('{path}/posts_json/part*')").fetchone()
    assert times[1] == len(HARD) and len(glob.glob(path + "/comments_*/part*")) >= 2
