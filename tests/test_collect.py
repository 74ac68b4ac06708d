"""Collection, merge and streaming jobs: brute-force checks, round trips and replays."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from civicmood.functions.text import clean_text_expr
from civicmood.operators import tables
from civicmood.operators.sentiment import analyze_sentiment
from civicmood.plans import collect as collecting
from civicmood.plans import jobs
from civicmood.schemas import COMMENTS, POSTS, POST_COLUMNS, COMMENT_COLUMNS, RAW_COMMENTS, RAW_LISTINGS
from civicmood.sources import files, stores
from civicmood.streaming import ingest_stream
from tests.bruteforce_scorer import analyze
from tests.conftest import data_dir, duck

WRITTEN = datetime(2024, 6, 1, tzinfo=timezone.utc)
SENTIMENT = ("positive", "neutral", "negative", "compound", "sentiment", "sentiment_bucket", "text_length")


def _scratch():
    return tempfile.mkdtemp(prefix="civicmood-test-")


@pytest.fixture(scope="module")
def d():
    return data_dir("sf0.01")


def test_ingest_posts_keys_and_scores(spark, d):
    lex = jobs.lexicon(spark, d)
    lexd = {r.term: r.valence for r in lex.collect()}
    out = collecting.ingest_posts(jobs.raw_listings(spark, d), lex)
    rows = out.rows.withColumn("cleaned", clean_text_expr(F.col("full_text"))).collect()
    out.release()
    con = duck("sf0.01")
    from civicmood.plans.jobs_sql import _accepted_ctes
    want = {(r[0], r[1]) for r in con.execute(f"WITH {_accepted_ctes()} SELECT run_id, post_id FROM accepted").fetchall()}
    assert {(r.run_id, r.post_id) for r in rows} == want and len(rows) == len(want)
    for r in rows:
        expect = analyze(r.full_text, r.cleaned, lexd)
        expect["text_length"] = len(r.full_text)
        assert {k: getattr(r, k) for k in SENTIMENT} == expect, r.post_id
        assert r.created_date == (r.created_utc.date() if r.created_utc else None)


def test_ingest_comments_are_capped_and_scored(spark, d):
    lex = jobs.lexicon(spark, d)
    lexd = {r.term: r.valence for r in lex.collect()}
    posts = collecting.ingest_posts(jobs.raw_listings(spark, d), lex)
    out = collecting.ingest_comments(jobs.raw_comments(spark, d), posts.rows, lex)
    rows = out.rows.withColumn("cleaned", clean_text_expr(F.col("body"))).collect()
    out.release()
    posts.release()
    per_post = {}
    for r in rows:
        per_post[(r.run_id, r.post_id)] = per_post.get((r.run_id, r.post_id), 0) + 1
        assert {k: getattr(r, k) for k in SENTIMENT[:5]} == {k: v for k, v in analyze(r.body, r.cleaned, lexd).items()
                                                            if k in SENTIMENT[:5]}
    assert max(per_post.values()) <= 50
    assert len({(r.run_id, r.comment_id) for r in rows}) == len(rows)


def _table(spark, store, target, key):
    path = os.path.join(_scratch(), "t")
    tables.write_table(stores.as_current(store, target), path)
    return path


def test_merge_is_idempotent_and_empty_batch_changes_nothing(spark, d):
    path = _table(spark, jobs.post_store(spark, d), POSTS, "post_id")
    batch = jobs._ingested_posts(spark, d)
    tables.persist_merge(spark, path, batch, "post_id", POSTS, WRITTEN)
    once = spark.read.schema(POSTS).parquet(path).select(POST_COLUMNS).collect()
    tables.persist_merge(spark, path, batch, "post_id", POSTS, WRITTEN)
    tables.persist_merge(spark, path, batch.limit(0), "post_id", POSTS, WRITTEN)
    twice = spark.read.schema(POSTS).parquet(path).select(POST_COLUMNS).collect()
    assert sorted(map(tuple, once), key=str) == sorted(map(tuple, twice), key=str)
    assert len({r.post_id for r in twice}) == len(twice)
    # The persisted merge equals the pure merge.
    pure = tables.upsert_posts(stores.as_current(jobs.post_store(spark, d), POSTS), batch, WRITTEN)
    assert pure.select(POST_COLUMNS).exceptAll(spark.createDataFrame(twice, POSTS)).count() == 0


def test_newest_version_wins_and_replay_of_older_run_is_ignored(spark, d):
    path = _table(spark, jobs.post_store(spark, d).limit(0), POSTS, "post_id")
    batch = jobs._ingested_posts(spark, d)
    newest = batch.groupBy("post_id").agg(F.max("fetched_at").alias("fetched_at"))
    runs = sorted(r.run_id for r in batch.select("run_id").distinct().collect())
    for run in reversed(runs):
        tables.persist_merge(spark, path, batch.where(F.col("run_id") == run), "post_id", POSTS, WRITTEN)
    got = spark.read.schema(POSTS).parquet(path)
    assert got.join(newest, ["post_id", "fetched_at"], "left_anti").count() == 0


def test_comment_moving_date_leaves_no_stale_partition(spark, d):
    path = os.path.join(_scratch(), "c")
    cs = stores.as_current(jobs.comment_store(spark, d), COMMENTS).limit(20)
    tables.write_table(cs, path)
    first = cs.limit(1).collect()[0]
    moved = spark.createDataFrame([first], COMMENTS).withColumn("created_utc", F.lit(datetime(2030, 1, 1, tzinfo=timezone.utc))) \
        .withColumn("created_date", F.to_date("created_utc")) \
        .withColumn("fetched_at", F.lit(datetime(2031, 1, 1, tzinfo=timezone.utc))) \
        .withColumn("run_id", F.lit(99).cast("long"))
    tables.persist_merge(spark, path, moved, "comment_id", COMMENTS, WRITTEN)
    out = spark.read.schema(COMMENTS).parquet(path)
    assert out.count() == 20 and out.where(F.col("comment_id") == first.comment_id).count() == 1
    assert out.where(F.col("comment_id") == first.comment_id).first().created_date.year == 2030


def test_stream_equals_batch_and_survives_restart_and_replay(spark, d):
    root = _scratch()
    listings_dir, comments_dir = root + "/landing/listings", root + "/landing/comments"
    raw_l, raw_c = jobs.raw_listings(spark, d), jobs.raw_comments(spark, d)
    runs = sorted(r.run_id for r in raw_l.select("run_id").distinct().collect())
    # Land run by run, late runs last; comments of the first run come after its listings were merged.
    for run in runs[1:]:
        raw_c.where(F.col("run_id") == run).coalesce(1).write.mode("append").parquet(comments_dir)
    cities, lex = jobs.cities(spark, d), jobs.lexicon(spark, d)
    posts_path = _table(spark, jobs.post_store(spark, d), POSTS, "post_id")
    comments_path = _table(spark, jobs.comment_store(spark, d), COMMENTS, "comment_id")
    paths = dict(listings_path=listings_dir, comments_path=comments_dir, posts_path=posts_path,
                 comments_table_path=comments_path, landing_path=root + "/landed", quarantine_path=root + "/q",
                 checkpoint=root + "/ckpt")
    half = len(runs) // 2
    for run in runs[:half]:
        raw_l.where(F.col("run_id") == run).coalesce(1).write.mode("append").parquet(listings_dir)
    *_, q = ingest_stream(spark, communities=cities, lexicon=lex, written_at=WRITTEN, max_files_per_trigger=1, **paths)
    q.awaitTermination()
    raw_c.where(F.col("run_id") == runs[0]).coalesce(1).write.mode("append").parquet(comments_dir)
    # A restart picks up only what landed since, including a replay of an early run.
    for run in runs[half:] + runs[:1]:
        raw_l.where(F.col("run_id") == run).coalesce(1).write.mode("append").parquet(listings_dir)
    *_, q = ingest_stream(spark, communities=cities, lexicon=lex, written_at=WRITTEN, max_files_per_trigger=1, **paths)
    q.awaitTermination()
    streamed_posts = spark.read.schema(POSTS).parquet(posts_path).select(POST_COLUMNS)
    streamed_comments = spark.read.schema(COMMENTS).parquet(comments_path).select(COMMENT_COLUMNS)

    batch = jobs._collect(spark, d, cities)
    assert batch.posts.select(POST_COLUMNS).exceptAll(streamed_posts).count() == 0
    assert streamed_posts.exceptAll(batch.posts.select(POST_COLUMNS)).count() == 0
    assert batch.comments.select(COMMENT_COLUMNS).exceptAll(streamed_comments).count() == 0
    assert streamed_comments.exceptAll(batch.comments.select(COMMENT_COLUMNS)).count() == 0


def test_many_runs_land_in_few_files(spark, d):
    root, runs = _scratch(), 80
    # Made up for the test: one post with one comment in each of many runs.
    ids = spark.range(runs).select(F.col("id").alias("run_id"), F.lit("harborview").alias("subreddit"), F.lit(1).alias("position"),
                                   F.concat(F.lit("p"), "id").alias("post_id"), F.lit(5).alias("score"), F.lit(1.7e9).alias("created_utc"),
                                   F.lit(WRITTEN).alias("fetched_at"))
    posts = ids.withColumns({"id": F.col("post_id"), "title": F.lit("A good day at the harbor"), "source": F.lit("hot")})
    comments = ids.withColumns({"id": F.concat(F.lit("c"), "run_id"), "body": F.lit("What a good day it was")})
    for name, rows, schema in (("listings", posts, RAW_LISTINGS), ("comments", comments, RAW_COMMENTS)):
        rows.select([(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]) \
            .coalesce(1).write.parquet(f"{root}/in/{name}")
    posts_path = _table(spark, spark.createDataFrame([], POSTS), POSTS, "post_id")
    comments_path = _table(spark, spark.createDataFrame([], COMMENTS), COMMENTS, "comment_id")
    *_, q = ingest_stream(spark, root + "/in/listings", root + "/in/comments", posts_path, comments_path, root + "/landed", root + "/q",
                          root + "/ckpt", jobs.cities(spark, d), jobs.lexicon(spark, d), written_at=WRITTEN)
    q.awaitTermination()
    assert spark.read.schema(POSTS).parquet(posts_path).count() == spark.read.schema(COMMENTS).parquet(comments_path).count() == runs
    for name in ("listings", "comments"):
        assert len(spark.read.parquet(f"{root}/landed/{name}").inputFiles()) < runs / 2


def test_load_enforces_declared_schema(spark, d):
    root = _scratch()
    # Deliberately corrupted copy for the test: run ids stored as text.
    bad = jobs.raw_listings(spark, d).withColumn("run_id", F.concat(F.lit("r"), F.col("run_id").cast("string")))
    bad.write.parquet(root + "/bad")
    with pytest.raises(Exception):
        files.load_listings(spark, root + "/bad").collect()
    bad.write.json(root + "/badjson")
    with pytest.raises(Exception):
        files.load_listings(spark, root + "/badjson", "json").collect()
    good = jobs.raw_comments(spark, d)
    good.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(root + "/json")
    back = files.load_comments(spark, root + "/json", "json")
    assert back.schema == good.schema and back.exceptAll(good).count() == 0


def test_load_stream_has_the_same_rows(spark, d):
    root = _scratch()
    jobs.raw_listings(spark, d).write.parquet(root + "/in")
    stream = files.load_listings(spark, root + "/in", stream=True)
    q = stream.writeStream.format("parquet").option("path", root + "/out") \
        .option("checkpointLocation", root + "/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    out = spark.read.schema(stream.schema).parquet(root + "/out")
    assert out.exceptAll(jobs.raw_listings(spark, d)).count() == 0 and out.count() == jobs.raw_listings(spark, d).count()


def test_batch_city_summary_adds_up(spark, d):
    out = jobs.batch_city_summary_job(spark, d).collect()
    batch = jobs._ingested_posts(spark, d)
    assert sum(r.total_posts for r in out) == batch.count()
    for r in out:
        assert r.positive_count + r.neutral_count + r.negative_count == r.total_posts
        assert -1 <= r.avg_compound_score <= 1


def test_csv_round_trip_keeps_bodies_and_nulls(spark, d):
    root = _scratch()
    good = jobs.raw_comments(spark, d)
    good.write.option("header", True).option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(root + "/csv")
    back = files.load_comments(spark, root + "/csv", "csv")
    assert back.schema == good.schema
    assert back.exceptAll(good).count() == 0 and good.exceptAll(back).count() == 0


def test_lexicon_from_tab_separated_file(spark):
    root = _scratch()
    # A made-up word list in the published layout: term, mean, spread, ratings.
    with open(root + "/lex.txt", "w", encoding="utf-8") as f:
        f.write("Good\t1.9\t0.9\t[2, 2]\n:)\t2.0\t1.1\t[2, 3]\nbad\t-2.5\t0.7\t[-3, -2]\n")
    lex = files.load_lexicon_tsv(spark, root + "/lex.txt")
    assert sorted((r.term, r.valence) for r in lex.collect()) == [(":)", 2.0), ("bad", -2.5), ("good", 1.9)]


def test_first_merge_creates_the_table(spark, d):
    path = os.path.join(_scratch(), "new")
    assert files.ensure_table(spark, path, POSTS).count() == 0
    batch = jobs._ingested_posts(spark, d)
    tables.persist_merge(spark, path, batch, "post_id", POSTS, WRITTEN, batch_is_staged=True)
    out = files.ensure_table(spark, path, POSTS)
    assert out.count() == batch.select("post_id").distinct().count()


def test_json_lines_stream_has_the_same_rows(spark, d):
    root = _scratch()
    src = jobs.raw_comments(spark, d)
    src.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(root + "/in")
    stream = files.load_comments(spark, root + "/in", "json", stream=True)
    q = stream.writeStream.format("parquet").option("path", root + "/out") \
        .option("checkpointLocation", root + "/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    out = spark.read.schema(stream.schema).parquet(root + "/out")
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0


def test_comments_without_an_id_all_reach_the_rejects(spark, d):
    raw = jobs.raw_comments(spark, d).where("id is not null and length(trim(body)) > 20")
    post = raw.select("run_id", "post_id", "subreddit").first()
    one = raw.where((F.col("run_id") == post.run_id) & (F.col("post_id") == post.post_id)).limit(1)
    lost = one.withColumn("id", F.lit(None).cast("string"))
    rows = one.union(lost.withColumn("position", F.lit(901).cast("long"))).union(lost.withColumn("position", F.lit(902).cast("long")))
    out = collecting.ingest_comments(rows.union(rows), one.select("run_id", "post_id"), jobs.lexicon(spark, d))
    assert out.rejected.count() == 2
    assert out.rows.count() == 1
    out.release()


def test_csv_keeps_empty_text_apart_from_null(spark, d):
    root = _scratch()
    good = jobs.raw_listings(spark, d)
    good.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").option("escape", '"').option("header", "true") \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(root + "/csv")
    back = files.load_listings(spark, root + "/csv", "csv")
    assert back.where("selftext = ''").count() == good.where("selftext = ''").count() > 0
    assert back.exceptAll(good).count() == 0


def test_a_file_without_a_declared_column_fails(spark, d):
    root = _scratch()
    jobs.raw_listings(spark, d).drop("score").write.parquet(root + "/in")
    with pytest.raises(ValueError, match="score"):
        files.load_listings(spark, root + "/in")


def test_a_moved_row_empties_its_old_date_only(spark, d):
    store = stores.as_current(jobs.comment_store(spark, d), COMMENTS).limit(40).cache()
    path = _scratch() + "/t"
    moved = store.orderBy("comment_id").limit(1).withColumns(
        {"created_utc": F.to_timestamp(F.lit("1999-01-01 00:00:00")), "created_date": F.to_date(F.lit("1999-01-01"))})
    tables.write_table(store.join(moved.select("comment_id"), "comment_id", "left_anti").select(store.columns).union(moved.select(store.columns)), path)
    batch = store.orderBy("comment_id").limit(1).withColumn("fetched_at", F.to_timestamp(F.lit("2030-01-01 00:00:00")))
    written = tables.persist_merge(spark, path, batch, "comment_id", COMMENTS, WRITTEN)
    after = spark.read.schema(COMMENTS).parquet(path)
    assert written.count() == 1
    assert after.count() == store.count() == after.select("comment_id").distinct().count()
    assert after.where("created_date = '1999-01-01'").count() == 0
    assert not any("1999" in name for name in os.listdir(path))


def test_a_comment_listed_under_two_posts_counts_once(spark, d):
    one = jobs.raw_comments(spark, d).where("length(trim(body)) > 20 and fetched_at is not null").limit(1)
    again = one.withColumn("post_id", F.concat("post_id", F.lit("0"))).withColumn("score", F.lit(7).cast("long"))
    both = one.union(again)
    kept = sorted(r.post_id for r in both.collect())[0]
    for newest_only in (False, True):
        out = collecting.ingest_comments(both, both.select("run_id", "post_id"), jobs.lexicon(spark, d), newest_only=newest_only)
        assert [r.post_id for r in out.rows.collect()] == [kept]
        out.release()


def test_blank_text_has_length_zero(spark, d):
    rows = spark.createDataFrame([(1, " \n" * 8), (2, None), (3, " ok ")], "k int, t string")
    found = {r.k: r.text_length for r in analyze_sentiment(rows, "t", ["k"], jobs.lexicon(spark, d)).collect()}
    assert found == {1: 0, 2: 0, 3: 4}
