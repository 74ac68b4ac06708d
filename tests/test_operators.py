"""Edge cases of the operators on small frames built here (all rows are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from civicmood.functions.numeric import python_round
from civicmood.functions.text import clean_text_expr, keyword_tokens, title_case
from civicmood.operators import filters, ingest, summaries, tables, toplists, trends
from civicmood.operators.common import global_rank
from civicmood.operators.filters import FilterSpec
from civicmood.schemas import COMMENT_STORE, POST_STORE, RAW_COMMENTS, RAW_LISTINGS

UTC = timezone.utc


def listing(run=1, sub="nyc", source="hot", pos=1, id="a", title="Hello", selftext="long enough body", **kw):
    row = dict(run_id=run, subreddit=sub, source=source, position=pos, id=id, title=title, selftext=selftext,
               author=None, created_utc=1704067200.0, score=1, upvote_ratio=0.9, num_comments=3,
               url="u", permalink="/r/x/", fetched_at=datetime(2024, 1, 31, tzinfo=UTC))
    row.update(kw)
    return tuple(row[f.name] for f in RAW_LISTINGS.fields)


def comment(run=1, post="a", pos=1, id="c1", body="ten letters", score=1, **kw):
    row = dict(run_id=run, subreddit="nyc", post_id=post, position=pos, id=id, author=None, body=body,
               score=score, created_utc=None, permalink="/c/", depth=None,
               fetched_at=datetime(2024, 1, 31, tzinfo=UTC))
    row.update(kw)
    return tuple(row[f.name] for f in RAW_COMMENTS.fields)


def post(pid="p1", sub="nyc", compound=0.1, sentiment="Positive", bucket="Positive", created=None, score=1,
         num_comments=1, source="hot", text="body", title="Title", **kw):
    row = {f.name: None for f in POST_STORE.fields}
    row.update(post_id=pid, subreddit=sub, title=title, text=text, full_text=f"{title}. {text}", compound=compound,
               sentiment=sentiment, sentiment_bucket=bucket, score=score, num_comments=num_comments, source=source,
               created_utc=created or datetime(2024, 1, 1, 9, tzinfo=UTC), positive=0.1, neutral=0.8, negative=0.1)
    row.update(kw)
    return tuple(row[f.name] for f in POST_STORE.fields)


def test_python_round_matches_python(spark):
    values = [i / 10000 for i in range(-10000, 10001, 7)] + [0.0005, 0.0015, 0.0025, -0.0005, 2.675, 0.125, 6.25]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(python_round(F.col("x"), 3).alias("r")).collect()]
    assert got == [round(v, 3) + 0.0 for v in values]


def test_cap_listings(spark):
    df = spark.createDataFrame([listing(pos=p, id=str(p)) for p in range(1, 6)], RAW_LISTINGS)
    assert ingest.cap_listings(df, 10).count() == 3
    assert ingest.cap_listings(df, 2).count() == 0


def test_dedup_prefers_listing_order(spark):
    df = spark.createDataFrame([listing(source="top", pos=1), listing(source="new", pos=5),
                                listing(source="new", pos=5)], RAW_LISTINGS)
    rows = ingest.dedup_listings(df).collect()
    assert [(r.source, r.position) for r in rows] == [("new", 5)]


def test_post_length_gate(spark):
    df = spark.createDataFrame([listing(id="a", title="A very long title indeed", selftext="ok"),
                                listing(id="b", title="A very long title indeed", selftext=""),
                                listing(id="c", title="t", selftext=" " * 10)], RAW_LISTINGS)
    assert sorted(r.id for r in ingest.gate_post_length(df).collect()) == ["b", "c"]


def test_normalize_posts(spark):
    df = spark.createDataFrame([listing(title="Hello", selftext="long enough")], RAW_LISTINGS)
    r = ingest.normalize_posts(df).first()
    assert (r.full_text, r.author, r.permalink) == ("Hello. long enough", "[deleted]", "https://reddit.com/r/x/")
    assert r.created_utc.astimezone(UTC) == datetime(2024, 1, 1, tzinfo=UTC)


def test_comment_gate_and_top_n(spark):
    df = spark.createDataFrame([comment(pos=1, id="s", body="short", score=9), comment(pos=2, id="x", score=5),
                                comment(pos=3, id="y", score=5), comment(pos=3, id="y", score=5),
                                comment(pos=4, id="z", score=5), comment(pos=5, id="d", body="[deleted]"),
                                comment(pos=6, id="w", body=" " * 12)], RAW_COMMENTS)
    gated = ingest.gate_comment_length(df)
    assert sorted(r.id for r in gated.collect()) == ["x", "y", "y", "z"]
    top = ingest.top_comments_per_post(gated, 2)
    assert sorted(r.id for r in top.collect()) == ["x", "y"]


def test_normalize_comments_keeps_own_community(spark):
    df = spark.createDataFrame([comment(subreddit="nyc")], RAW_COMMENTS)
    r = ingest.normalize_comments(df).first()
    assert (r.subreddit, r.score, r.depth, r.author) == ("nyc", 1, 0, "[deleted]")
    assert r.created_utc.year == 1970


def test_split_rejects_is_exact_partition(spark):
    df = ingest.normalize_posts(spark.createDataFrame(
        [listing(id="a"), listing(id="b", title=None), listing(id="c")], RAW_LISTINGS))
    valid, rejected = ingest.split_post_rejects(df)
    assert valid.count() == 2 and [r.reason for r in rejected.collect()] == ["title"]


def test_clean_text_and_tokens(spark):
    df = spark.createDataFrame([("awwww so cute",), ("Don't dont café 東京 the NYC",), (None,)], "t string")
    rows = df.select(clean_text_expr(F.col("t")).alias("c"), keyword_tokens(F.col("t")).alias("k")).collect()
    assert rows[0].c == "aw cute"
    assert rows[1].k == ["don't", "caf", "nyc"]
    assert rows[2].c is None and rows[2].k == []


def test_title_case(spark):
    df = spark.createDataFrame([("ash_hollow",), ("rivermark2go",), ("san_jose",)], "s string")
    assert [r.c for r in df.select(title_case(F.col("s")).alias("c")).collect()] == \
        ["Ash_Hollow", "Rivermark2Go", "San_Jose"]


def test_filters(spark):
    cities = spark.createDataFrame([("New York", "nyc")], "city string, subreddit string")
    as_of = datetime(2024, 1, 8, tzinfo=UTC)
    df = spark.createDataFrame([
        post("a", created=datetime(2024, 1, 1, tzinfo=UTC), score=-1),
        post("b", created=datetime(2024, 1, 1, tzinfo=UTC), score=0, bucket=None),
        post("c", created=datetime(2023, 12, 31, 23, 59, 59, tzinfo=UTC), score=None),
        post("d", sub="san_jose", created=datetime(2024, 2, 1, tzinfo=UTC), score=None, title="CAT"),
    ], POST_STORE)
    out = filters.filter_posts(df, cities, FilterSpec(as_of=as_of, days=7))
    assert sorted((r.post_id, r.city, r.sentiment_bucket) for r in out.collect()) == \
        [("b", "New York", "Positive"), ("d", "San_Jose", "Positive")]
    assert filters.filter_posts(df, cities, FilterSpec(as_of=as_of, days=7, labels=())).count() == 0
    assert filters.filter_posts(df, cities, FilterSpec(as_of=as_of, days=None, keyword=" c.t ")).count() == 1
    cov = filters.filter_coverage(df, cities, FilterSpec(as_of=as_of, days=7)).first()
    assert (cov.shown, cov.considered) == (2, 3)


def test_summaries_on_empty_and_small(spark):
    empty = spark.createDataFrame([], POST_STORE)
    assert summaries.sentiment_summary(empty).count() == 0
    assert summaries.city_summary(empty).count() == 0
    assert summaries.overall_sentiment(empty).first().asDict() == {
        "total_posts": 0, "positive_count": 0, "negative_count": 0, "neutral_count": 0,
        "positive_pct": 0.0, "negative_pct": 0.0, "neutral_pct": 0.0}
    cities = spark.createDataFrame([("New York", "nyc")], "city string, subreddit string")
    sixteen = spark.createDataFrame([post(f"p{i}", sentiment="Positive" if i == 0 else "Negative")
                                     for i in range(16)], POST_STORE)
    share = {r.sentiment: r.percentage for r in summaries.city_sentiment_share(sixteen, cities).collect()}
    assert share["Positive"] == 6.2
    mood = summaries.city_ranking(spark.createDataFrame([post("x", compound=0.05)], POST_STORE), cities).first()
    assert mood.mood == "neutral"
    neutral = spark.createDataFrame([post("n", sentiment="Neutral", bucket="Neutral")], POST_STORE)
    assert [r["count"] for r in summaries.bucket_breakdown(neutral).orderBy("ordinal").collect()] == [0, 0, 1, 0, 0]
    comps = spark.createDataFrame([post("a", positive=0.4), post("b", positive=None)], POST_STORE)
    assert {r.component: r.avg for r in summaries.component_means(comps).collect()}["positive"] == pytest.approx(0.2)


def test_histograms_and_engagement(spark):
    values = [-1.0, -0.934, -0.933, 0.0, 0.2, 1.0]
    df = spark.createDataFrame([post(f"p{i}", compound=v) for i, v in enumerate(values)], POST_STORE)
    bins = sorted(r.bin for r in trends.compound_histogram(df).collect() for _ in range(r["count"]))
    assert bins == [0, 0, 1, 15, 18, 29]
    e = trends.engagement(spark.createDataFrame([post("a", score=None, num_comments=3)], POST_STORE)).first()
    assert e.engagement == 6
    same = spark.createDataFrame([post("a", score=1), post("b", score=1)], POST_STORE)
    assert [(r.bin, r["count"]) for r in trends.engagement_histogram(same).collect()] == [(0, 2)]


def test_gap_filled_daily_trend_and_rolling(spark):
    rows = [post("a", compound=0.2, created=datetime(2024, 1, 1, tzinfo=UTC)),
            post("b", compound=0.6, created=datetime(2024, 1, 1, 5, tzinfo=UTC)),
            post("c", compound=-0.2, created=datetime(2024, 1, 2, tzinfo=UTC)),
            post("d", compound=0.9, created=datetime(2024, 1, 11, tzinfo=UTC))]
    out = trends.rolling_sentiment(trends.daily_trend(spark.createDataFrame(rows, POST_STORE))).orderBy("day").collect()
    assert [r.posts for r in out] == [2, 1, 0, 0, 0, 0, 0, 0, 0, 0, 1]
    rolling = [None if r.rolling_7d is None else round(r.rolling_7d, 6) for r in out]
    assert rolling == [0.4, 0.1, 0.1, 0.1, 0.1, 0.1, 0.1, -0.2, None, None, 0.9]


def test_heatmap_one_post(spark):
    df = spark.createDataFrame([post("a", compound=0.5, created=datetime(2024, 1, 1, 9, tzinfo=UTC))], POST_STORE)
    grid = trends.weekday_hour_heatmap(df).orderBy("weekday").collect()
    assert len(grid) == 7 and grid[0].dow == "Monday" and grid[0].h9 == 0.5
    assert sum(1 for r in grid for h in range(24) if r[f"h{h}"] is not None) == 1


def test_top_lists(spark):
    df = spark.createDataFrame([post("a", compound=0.9), post("b", compound=0.3)], POST_STORE)
    assert toplists.most_negative_posts(df).count() == 0
    best = toplists.most_positive_posts(df, 1).first()
    assert (best.rank, best.post_id, best.title_preview, best.text_preview) == (1, "a", "Title...", "body...")
    comments = spark.createDataFrame(
        [(f"c{i}", "p", "nyc", None, "line\nbreak", 1, None, "/c", 0, None, 0.1, 0.8, 0.1, v, "Positive",
          "Positive", 10, None, None) for i, v in enumerate([0.5, 0.2])], COMMENT_STORE)
    worst = toplists.most_negative_comments(comments).collect()
    assert [r.comment_id for r in worst] == ["c1", "c0"] and worst[0].preview == "line break…"


def test_global_rank_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), F.col("id").alias("b")).repartition(5)
    ranked = global_rank(df, ["a", "b"], [F.col("a").desc(), F.col("b").asc()])
    got = sorted((r.rank, r.a, r.b) for r in ranked.collect())
    want = sorted(((a, b) for a, b in ((i % 97, i) for i in range(5000))), key=lambda t: (-t[0], t[1]))
    assert got == [(i + 1, a, b) for i, (a, b) in enumerate(want)]


def test_global_rank_places_repeated_and_null_keys(spark):
    df = spark.createDataFrame([(3, "x", "p"), (3, "x", "q"), (None, "y", "r"), (None, None, "s"), (5, "z", "t"), (3, "x", "p")],
                               "a int, b string, c string")
    ranked = global_rank(df, ["a", "b"], [F.col("a").desc_nulls_last(), F.col("b").asc()]).collect()
    assert sorted(r.rank for r in ranked) == [1, 2, 3, 4, 5, 6]
    assert {r.rank: r.c for r in ranked if r.a != 3} == {1: "t", 5: "s", 6: "r"}


def test_table_stats_empty(spark):
    r = tables.table_stats(spark.createDataFrame([], POST_STORE), spark.createDataFrame([], COMMENT_STORE)).first()
    assert (r.total_posts, r.total_comments, r.earliest_post, r.subreddit_count) == (0, 0, None, 0)


def test_apply_defaults_fills_only_absent_fields(spark):
    from civicmood.sources.stores import apply_defaults
    df = spark.createDataFrame([("c1", None)], "comment_id string, body string")
    r = apply_defaults(df, "comments").first()
    assert r.body is None and r.author == "[deleted]" and r.neutral == 0.0 and r.sentiment == "Neutral"


def test_single_filters(spark):
    df = spark.createDataFrame([post("a", score=-1, source=None, bucket=None), post("b", score=None, source="new"),
                                post("c", sub="x", sentiment="Negative", bucket="Very Negative", source="top")],
                               POST_STORE)
    assert filters.filter_communities(df, []).count() == 3
    assert filters.filter_communities(df, ["x"]).count() == 1
    assert sorted(r.post_id for r in filters.filter_thresholds(df).collect()) == ["b", "c"]
    assert filters.filter_sentiment(df, labels=[]).count() == 0
    assert filters.filter_sentiment(df, buckets=["Positive"]).count() == 2
    assert filters.filter_source(df).count() == 2 and filters.filter_source(df, []).count() == 3
    assert filters.filter_keyword(df, "  TITLE ").count() == 3


def test_resolve_cities(spark):
    cities = spark.createDataFrame([("New York", "nyc")], "city string, subreddit string")
    names = spark.createDataFrame([("New York",), ("Lake Orrin",)], "city string")
    got = {r.city: r.subreddit for r in filters.resolve_cities(names, cities).collect()}
    assert got == {"New York": "nyc", "Lake Orrin": "lake orrin"}


def test_counts_add_up_on_whole_tables(spark):
    from civicmood.plans import jobs
    from tests.conftest import data_dir
    d = data_dir("sf0.01")
    posts = jobs.post_store(spark, d)
    known = posts.where(F.coalesce("sentiment_bucket", "sentiment").isin(
        "Very Negative", "Negative", "Neutral", "Positive", "Very Positive")).count()
    assert sum(r["count"] for r in summaries.bucket_breakdown(posts).collect()) == known
    assert sum(r["count"] for r in trends.compound_histogram(posts).collect()) == \
        posts.where(F.col("compound").isNotNull()).count()
    assert sum(r["count"] for r in trends.engagement_histogram(posts).collect()) == posts.count()
    daily = trends.daily_trend(posts).collect()
    assert sum(r.posts for r in daily) == posts.where(F.col("created_utc").isNotNull()).count()


def test_analytics_do_not_depend_on_partitioning(spark):
    from civicmood.plans import jobs
    from tests.conftest import data_dir
    d = data_dir("sf0.01")
    posts = jobs.post_store(spark, d)
    cities = jobs.cities(spark, d)
    a = summaries.city_scorecard(posts.repartition(1), jobs.comment_store(spark, d).repartition(1), cities)
    b = summaries.city_scorecard(posts.repartition(9, "title"), jobs.comment_store(spark, d).repartition(7), cities)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_empty_tables_give_the_documented_shapes(spark):
    from civicmood.operators import keywords
    e = spark.createDataFrame([], POST_STORE)
    c = spark.createDataFrame([], COMMENT_STORE)
    cities = spark.createDataFrame([("A", "a")], "city string, subreddit string")
    spec = FilterSpec(as_of="2024-03-01", days=7)
    expected = {
        tables.scan_posts(e): 0, trends.rolling_sentiment(trends.daily_trend(e)): 0,
        trends.weekday_hour_heatmap(e): 7, trends.engagement_histogram(e): 0,
        trends.city_daily_trend(filters.with_city(e, cities)): 0, keywords.top_keywords(e, "full_text"): 0,
        keywords.keyword_sentiment(e): 0, summaries.bucket_breakdown(e): 5, summaries.component_means(e): 3,
        summaries.city_scorecard(e, c, cities): 0, filters.filter_coverage(e, cities, spec): 1,
        filters.filter_posts(e, cities, spec): 0, toplists.most_popular_posts(e): 0,
    }
    assert [df.count() for df in expected] == list(expected.values())
