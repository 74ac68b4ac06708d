"""The dashboard's filters as one immutable spec applied to the stored tables.

Every test is a plain predicate on stored columns, so Catalyst fuses them into
one filter and pushes the time bound and memberships into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmood.functions.text import title_case, unicode_keyword_match
from civicmood.operators.common import broadcast_if_small, recent

DEFAULT_SELECTION_SIZE = 3


@dataclass(frozen=True)
class FilterSpec:
    """One setting of the dashboard controls.

    ``days=None`` means all time. ``subreddits`` None or empty means every
    community. ``labels``/``buckets`` None means all, an empty list nothing.
    ``sources`` None means every non-NULL source present after the other
    filters, an empty list means all rows. ``keyword`` is a Java regular
    expression searched case-insensitively; blank means no keyword filter.
    """

    as_of: object = None
    days: float | None = 7
    subreddits: tuple | None = None
    min_score: int = 0
    min_comments: int = 0
    keyword: str = ""
    labels: tuple | None = None
    buckets: tuple | None = None
    sources: tuple | None = None

    def with_(self, **changes) -> "FilterSpec":
        return replace(self, **changes)


def with_city(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Adds ``city``: the configured display name, else the community name title-cased."""
    names = broadcast_if_small(cities.select("subreddit", F.col("city").alias("_city")))
    out = df.join(names, "subreddit", "left")
    return out.withColumn("city", F.coalesce("_city", title_case(F.col("subreddit")))) \
        .select(*df.columns, "city")


def resolve_cities(names: DataFrame, cities: DataFrame) -> DataFrame:
    """Display names (column ``city``) back to communities; unknown names are lower-cased."""
    lookup = broadcast_if_small(cities.select("city", F.col("subreddit").alias("_sub")))
    return names.join(lookup, "city", "left") \
        .select("city", F.coalesce("_sub", F.lower("city")).alias("subreddit"))


def backfill_bucket(df: DataFrame) -> DataFrame:
    """Rows written before buckets existed take their label as bucket."""
    return df.withColumn("sentiment_bucket", F.coalesce("sentiment_bucket", "sentiment"))


def _at_least(col: str, n: int) -> Column:
    # NULL counts as 0. Written without coalesce so that Parquet can use it.
    c = F.col(col)
    return (c >= n) | c.isNull() if n <= 0 else c >= n


def _member(col: str, values) -> Column:
    return F.col(col).isin(list(values)) if values else F.lit(False)


def _keyword(spec: FilterSpec) -> str:
    return (spec.keyword or "").strip()


def _post_tests(spec: FilterSpec, conditional: bool) -> list[Column]:
    """Post tests besides time and source.

    ``conditional`` gives the first pass, where a test applies only when its
    control is set (non-empty lists, thresholds above 0).
    """
    tests = []
    if spec.subreddits:
        tests.append(F.col("subreddit").isin(list(spec.subreddits)))
    if not conditional or spec.min_score > 0:
        tests.append(_at_least("score", spec.min_score))
    if not conditional or spec.min_comments > 0:
        tests.append(_at_least("num_comments", spec.min_comments))
    if _keyword(spec):
        tests.append(unicode_keyword_match(F.col("full_text"), _keyword(spec)))
    if spec.labels is not None and (not conditional or spec.labels):
        tests.append(_member("sentiment", spec.labels))
    if spec.buckets is not None and (not conditional or spec.buckets):
        tests.append(_member("sentiment_bucket", spec.buckets))
    return tests


def filter_communities(df: DataFrame, subreddits) -> DataFrame:
    """Rows of the listed communities; None or an empty list means no filter."""
    return df.where(F.col("subreddit").isin(list(subreddits))) if subreddits else df


def filter_thresholds(posts: DataFrame, min_score: int = 0, min_comments: int = 0) -> DataFrame:
    """Score and comment count at least the bounds (inclusive, NULL as 0)."""
    return posts.where(_at_least("score", min_score) & _at_least("num_comments", min_comments))


def filter_keyword(df: DataFrame, pattern: str, column: str = "full_text") -> DataFrame:
    """Rows whose ``column`` contains a case-insensitive match; blank means no filter."""
    p = (pattern or "").strip()
    return df.where(unicode_keyword_match(F.col(column), p)) if p else df


def filter_sentiment(posts: DataFrame, labels=None, buckets=None) -> DataFrame:
    """Label and (backfilled) bucket must be listed; None means all, empty means none."""
    df = backfill_bucket(posts)
    tests = []
    if labels is not None:
        tests.append(_member("sentiment", labels))
    if buckets is not None:
        tests.append(_member("sentiment_bucket", buckets))
    return df.where(_all(tests))


def filter_source(posts: DataFrame, sources=None) -> DataFrame:
    """Listed sources; empty means all; None means every non-NULL source present."""
    return posts.where(_source_test(posts, FilterSpec(sources=None if sources is None else tuple(sources))))


def _all(tests: list[Column]) -> Column:
    # Plain conditions, so that Parquet can use them; where() drops NULL results.
    out = F.lit(True)
    for t in tests:
        out = out & t
    return out


def _source_test(df: DataFrame, spec: FilterSpec) -> Column:
    if spec.sources is None:
        # Every non-NULL source present: rows with a source pass; if no row has
        # one, the list of choices is empty and no source filter applies.
        # Evaluated once as a scalar subquery that stops at the first such row.
        any_source = df.select("source").where(F.col("source").isNotNull()).limit(1).agg(F.count("source") > 0).scalar()
        return F.col("source").isNotNull() | ~any_source
    if len(spec.sources) == 0:
        return F.lit(True)
    return F.col("source").isin(list(spec.sources))


def filter_posts(posts: DataFrame, cities: DataFrame, spec: FilterSpec) -> DataFrame:
    """Posts passing every control, with backfilled bucket and ``city``."""
    df = backfill_bucket(recent(posts, spec.as_of, spec.days))
    passed = df.where(_all(_post_tests(spec, conditional=False)))
    passed = passed.where(_source_test(passed, spec))
    return with_city(passed, cities)


def filter_comments(comments: DataFrame, spec: FilterSpec) -> DataFrame:
    """Comments by their own time, community, bucket and keyword in ``body``.

    Label, score and source are not tested, and the parent post is not consulted.
    """
    df = backfill_bucket(recent(comments, spec.as_of, spec.days))
    tests = []
    if spec.subreddits:
        tests.append(F.col("subreddit").isin(list(spec.subreddits)))
    if spec.buckets is not None:
        tests.append(_member("sentiment_bucket", spec.buckets))
    if _keyword(spec):
        tests.append(unicode_keyword_match(F.col("body"), _keyword(spec)))
    return df.where(_all(tests))


def search_posts(posts: DataFrame, pattern: str) -> DataFrame:
    """Posts whose ``full_text`` contains a match of ``pattern``, ignoring case.

    The pattern is a Java regular expression, stripped of surrounding white
    space; blank returns every row.
    """
    return filter_keyword(posts, pattern, "full_text")


def filter_coverage(posts: DataFrame, cities: DataFrame, spec: FilterSpec) -> DataFrame:
    """One row: ``shown`` (rows of ``filter_posts``) and ``considered`` (first pass).

    The first pass applies each control only when it is set and ignores
    sources. Both counts come from one aggregate; only the default source
    choice looks at the table once more, for a first row with a source.
    """
    df = backfill_bucket(recent(posts, spec.as_of, spec.days))
    first = df.where(_all(_post_tests(spec, conditional=True)))
    flagged = first.withColumn("_full", F.coalesce(_all(_post_tests(spec, conditional=False)), F.lit(False)))
    passed = flagged.where("_full")
    flagged = flagged.withColumn("_shown", F.col("_full") & F.coalesce(_source_test(passed, spec), F.lit(False)))
    return flagged.agg(F.count_if("_shown").alias("shown"), F.count(F.lit(1)).alias("considered"))


def available_cities(posts: DataFrame, cities: DataFrame,
                     selection_size: int = DEFAULT_SELECTION_SIZE) -> DataFrame:
    """Distinct communities of the whole table, ordered, with the default selection."""
    subs = posts.select("subreddit").where(F.col("subreddit").isNotNull()).distinct()
    named = with_city(subs, cities)
    # One row per community: numbering them in one window is cheap.
    ordinal = F.row_number().over(Window.orderBy(F.col("subreddit").asc())).cast("long")
    return named.withColumn("ordinal", ordinal) \
        .withColumn("default_selected", F.col("ordinal") <= selection_size) \
        .select("subreddit", "city", "ordinal", "default_selected")


def available_sources(posts: DataFrame) -> DataFrame:
    """Distinct non-NULL sources of ``posts`` (the rows the other controls kept), ordered."""
    # A handful of listing names after the distinct, numbered in one window.
    srcs = posts.select("source").where(F.col("source").isNotNull()).distinct()
    return srcs.withColumn("ordinal", F.row_number().over(Window.orderBy("source")).cast("long"))
