"""One dashboard refresh: every panel for one filter setting.

The filtered posts and comments are the input of every panel, so they are
persisted once and each panel is a small aggregate or top-k over them.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmood.operators import filters, keywords, summaries, toplists, trends
from civicmood.operators.tables import table_stats
from civicmood.operators.filters import FilterSpec


def dashboard_panels(posts: DataFrame, comments: DataFrame, cities: DataFrame, spec: FilterSpec,
                     top_k: int = toplists.DEFAULT_K, keyword_count: int = keywords.DEFAULT_KEYWORDS,
                     bins: int = trends.DEFAULT_BINS) -> dict[str, DataFrame]:
    """Every panel of the dashboard for ``spec``, as lazy DataFrames.

    The filtered frames are persisted (memory and disk); call ``unpersist``
    on ``panels["posts"]`` and ``panels["comments"]`` when done.
    """
    fp = filters.filter_posts(posts, cities, spec).persist(StorageLevel.MEMORY_AND_DISK)
    fc = filters.filter_comments(comments, spec).persist(StorageLevel.MEMORY_AND_DISK)
    daily = trends.daily_trend(fp)
    return {
        "posts": fp,
        "comments": fc,
        "available_cities": filters.available_cities(posts, cities),
        "store_stats": table_stats(posts, comments),
        "coverage": filters.filter_coverage(posts, cities, spec),
        "source_choices": filters.available_sources(filters.filter_posts(posts, cities, spec.with_(sources=()))),
        "overall": summaries.overall_sentiment(fp),
        "city_share": summaries.city_sentiment_share(fp, cities),
        "city_ranking": summaries.city_ranking(fp, cities),
        "post_labels": summaries.label_counts(fp),
        "comment_labels": summaries.label_counts(fc),
        "buckets": summaries.bucket_breakdown(fp),
        "components": summaries.component_means(fp),
        "post_histogram": trends.compound_histogram(fp, bins),
        "comment_histogram": trends.compound_histogram(fc, bins),
        "daily_labels": trends.daily_label_counts(fp),
        "daily_trend": trends.rolling_sentiment(daily),
        "heatmap": trends.weekday_hour_heatmap(fp),
        "engagement": trends.engagement(fp),
        "engagement_histogram": trends.engagement_histogram(fp, bins),
        "post_keywords": keywords.top_keywords(fp, "full_text", keyword_count),
        "comment_keywords": keywords.top_keywords(fc, "body", keyword_count),
        "most_positive": toplists.most_positive_posts(fp, top_k),
        "most_negative": toplists.most_negative_posts(fp, top_k),
        "most_popular": toplists.most_popular_posts(fp, top_k),
        "most_negative_comments": toplists.most_negative_comments(fc, top_k),
    }


def panel_rows(panels: dict[str, DataFrame]) -> DataFrame:
    """(panel, values): every row of every panel, its columns as JSON.

    The filtered posts and comments themselves, which the panels are made from, are left out.
    """
    rows = [df.select(F.lit(name).alias("panel"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("values"))
            for name, df in panels.items() if name not in ("posts", "comments")]
    return reduce(DataFrame.unionByName, rows)
