"""Time series and distributions: daily trends, rolling means, heatmap, histograms.

Rows are first reduced by a hash aggregate (per day, per city-day, per
weekday-hour or per bin); only those small results are gap-filled, windowed or
pivoted. Windows over the daily series are partitioned by city where a city
exists; the overall series has one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmood.functions.numeric import exact_score, mean_of_thousandths, thousandths
from civicmood.operators.common import timestamp_literal
from civicmood.operators.filters import with_city

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
DEFAULT_BINS = 30
DEFAULT_COMMENT_WEIGHT = 2
ROLLING_DAYS = 7


def daily_label_counts(posts: DataFrame) -> DataFrame:
    """(date, label, count) for observed pairs; empty days have no rows."""
    return posts.where(F.col("sentiment").isNotNull() & F.col("created_utc").isNotNull()) \
        .groupBy(F.to_date("created_utc").alias("date"), "sentiment") \
        .agg(F.count(F.lit(1)).alias("count"))


def _daily(posts: DataFrame, by: list[str]) -> DataFrame:
    """Per (group, day): posts, and compound sum and count in thousandths."""
    return posts.where(F.col("created_utc").isNotNull()).groupBy(*by, F.to_date("created_utc").alias("day")) \
        .agg(F.count(F.lit(1)).alias("posts"), F.sum(thousandths(F.col("compound"))).alias("_c_sum"),
             F.count("compound").alias("_c_n"))


def _gap_filled(daily: DataFrame, by: list[str]) -> DataFrame:
    """Every day from each group's first to last day, empty days with 0 posts."""
    spans = daily.groupBy(*by).agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    spine = spans.select(*by, F.explode(F.sequence("_lo", "_hi")).alias("day"))
    out = spine.join(daily, [*by, "day"], "left")
    return out.select(*by, "day", F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
                      mean_of_thousandths(F.col("_c_sum"), F.col("_c_n")).alias("avg_compound"))


def daily_trend(posts: DataFrame) -> DataFrame:
    """Daily posts and mean compound from the first to the last day, gaps filled."""
    return _gap_filled(_daily(posts, []), [])


def _rolling_mean(value: str, by: list[str], days: int = ROLLING_DAYS) -> Column:
    """Mean of the non-NULL values of this row and the ``days - 1`` before it.

    Summed in a fixed order (this day first), so the result does not depend
    on how an engine orders a window frame.
    """
    # The series has one row per day (per city), so even the overall series
    # in one window is small.
    w = Window.partitionBy(*by).orderBy("day") if by else Window.orderBy("day")
    vals = [F.col(value) if i == 0 else F.lag(value, i).over(w) for i in range(days)]
    total = F.lit(0.0)
    count = F.lit(0)
    for v in vals:
        total = total + F.coalesce(v, F.lit(0.0))
        count = count + F.when(v.isNotNull(), 1).otherwise(0)
    return F.when(count > 0, total / count)


def rolling_sentiment(daily: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Adds ``rolling_7d`` to a gap-filled daily series (``day``, ``avg_compound``)."""
    return daily.withColumn("rolling_7d", _rolling_mean("avg_compound", [], days))


def city_daily_trend(posts_with_city: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Per city: the gap-filled daily series over its own span, with the rolling mean."""
    series = _gap_filled(_daily(posts_with_city, ["city"]), ["city"])
    return series.withColumn("rolling_7d", _rolling_mean("avg_compound", ["city"], days))


def weekday_hour_heatmap(posts: DataFrame) -> DataFrame:
    """Mean compound by weekday (rows, Monday first) and hour (columns h0..h23).

    Always seven rows and 24 hour columns; empty cells are NULL.
    """
    cells = posts.where(F.col("created_utc").isNotNull()).select(
        F.weekday("created_utc").alias("weekday"), F.hour("created_utc").alias("hour"),
        thousandths(F.col("compound")).alias("_c"))
    grid = cells.groupBy("weekday").pivot("hour", list(range(24))).agg(
        (F.sum("_c").cast("double") / F.count("_c").cast("double") / 1000.0))
    days = posts.sparkSession.range(7).select(F.col("id").cast("int").alias("weekday"))
    names = F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("weekday") + 1)
    out = F.broadcast(days).join(grid, "weekday", "left")
    return out.select("weekday", names.alias("dow"),
                      *[F.col(str(h)).cast("double").alias(f"h{h}") for h in range(24)])


def compound_histogram(df: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Rows per (compound bin, label); bins split [-1, 1] evenly on thousandths."""
    v = F.round(F.col("compound") * 1000.0).cast("long")
    b = F.least(F.lit(bins - 1), F.floor((v + 1000) * bins / 2000.0)).cast("int")
    return df.where(F.col("compound").isNotNull()).groupBy(b.alias("bin"), "sentiment") \
        .agg(F.count(F.lit(1)).alias("count"))


def engagement(posts: DataFrame, comment_weight: int = DEFAULT_COMMENT_WEIGHT) -> DataFrame:
    """``score + comment_weight * num_comments`` (NULLs as 0) with the scatter fields."""
    e = F.coalesce("score", F.lit(0)) + F.lit(comment_weight) * F.coalesce("num_comments", F.lit(0))
    return posts.select("post_id", e.cast("long").alias("engagement"), "compound", "score",
                        "num_comments", "sentiment", "title")


def engagement_histogram(posts: DataFrame, bins: int = DEFAULT_BINS,
                         comment_weight: int = DEFAULT_COMMENT_WEIGHT) -> DataFrame:
    """Posts per equal-width engagement bin between the minimum and maximum.

    The bounds come from one global aggregate evaluated as scalar subqueries;
    bins use integer arithmetic, and all rows fall in bin 0 when lo = hi.
    """
    e = engagement(posts, comment_weight).select("engagement")
    # Counted per distinct engagement value first (partial aggregation), so
    # the bins and the bounds are computed over that small set.
    per_value = e.groupBy("engagement").agg(F.count(F.lit(1)).alias("n"))
    bounds = per_value.select(F.struct(F.min("engagement").alias("lo"), F.max("engagement").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    width = hi - lo
    b = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.lit(bins - 1), F.floor((F.col("engagement") - lo) * bins / width.cast("double"))))
    binned = per_value.withColumns({"bin": b.cast("int"), "lo": lo.cast("long"), "hi": hi.cast("long")})
    return binned.groupBy("bin", "lo", "hi").agg(F.sum("n").alias("count")).select("bin", "count", "lo", "hi")


def sentiment_spikes(posts: DataFrame, cities: DataFrame, z: float = 2.0, days: int = 30, least_days: int = 7) -> DataFrame:
    """Days on which a city's mean compound left its usual level by more than ``z`` standard deviations.

    The usual level is the unweighted mean of the city's daily means on the ``days``
    calendar days before; days without a score do not count, and at least ``least_days``
    are needed. The window runs over one row per city and day.
    """
    daily = posts.where(F.col("created_utc").isNotNull()).groupBy("subreddit", F.to_date("created_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum(exact_score(F.col("compound"))).alias("_sum"), F.count("compound").alias("_n"))
    # Several communities can show under one name.
    daily = with_city(daily, cities).groupBy("city", "day").agg(
        F.sum("posts").cast("long").alias("posts"),
        F.try_divide(F.sum("_sum").cast("double"), F.sum("_n").cast("double")).alias("avg_compound"))
    before = Window.partitionBy("city").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    level = daily.withColumns({"baseline": F.avg("avg_compound").over(before), "spread": F.stddev_samp("avg_compound").over(before),
                               "_known": F.count("avg_compound").over(before)})
    level = level.withColumn("deviation", F.col("avg_compound") - F.col("baseline"))
    # The small surplus keeps a day at exactly z deviations out, whatever the rounding of doubles.
    spike = (F.col("_known") >= least_days) & (F.abs("deviation") > z * F.col("spread") + 1e-6)
    return level.where(spike).drop("_known")


def mood_at_comment(comments: DataFrame, posts: DataFrame, days: float = 7, no_time="1970-01-01T00:00:00") -> DataFrame:
    """Each comment against the mean compound of its community's posts of the ``days`` up to it.

    The community is that of the comment's post, or its own if the post is not stored. A
    comment asks twice for the running count and sum of posts: up to its time, and
    before the window begins. Questions and posts meet in one window per community and
    hour, and the totals of earlier hours are added from a small table, so that a busy
    community is spread over its hours. Sums are exact, so their difference is too.
    """
    parent = posts.select("post_id", F.col("subreddit").alias("_parent"))
    asked = comments.select("comment_id", "post_id", F.col("subreddit").alias("_own"), "created_utc", "compound") \
        .join(parent, "post_id", "left") \
        .select("comment_id", F.coalesce("_parent", "_own").alias("subreddit"), "created_utc", "compound")
    known = F.col("created_utc").isNotNull() & (F.col("created_utc") != timestamp_literal(no_time))
    start = F.col("created_utc") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(days * 86400.0).cast("decimal(18,6)"))
    # Order at one instant: the window's start comes before the posts (it leaves them in), its end after them.
    probe = F.explode(F.when(known, F.array(F.struct(start.alias("at"), F.lit(0).alias("turn")),
                                            F.struct(F.col("created_utc").alias("at"), F.lit(2).alias("turn"))))
                      .otherwise(F.array(F.struct(F.lit(None).cast("timestamp").alias("at"), F.lit(2).alias("turn")))))
    score = exact_score(F.col("compound"))
    questions = asked.select("subreddit", probe.alias("_p"), "comment_id", "compound") \
        .select("subreddit", "_p.at", "_p.turn", "comment_id", "compound", score.alias("_c"))
    scored = posts.where(F.col("compound").isNotNull() & F.col("created_utc").isNotNull()).select(
        "subreddit", F.col("created_utc").alias("at"), F.lit(1).alias("turn"), F.lit(None).cast("string").alias("comment_id"),
        "compound", score.alias("_c"))
    hour = F.date_trunc("hour", "at").alias("hour")
    is_post = F.col("turn") == 1

    by_hour = scored.groupBy("subreddit", hour).agg(F.count(F.lit(1)).alias("_n"), F.sum("_c").alias("_s"))
    hours = by_hour.unionByName(questions.where(F.col("at").isNotNull()).select("subreddit", hour).distinct(), allowMissingColumns=True) \
        .groupBy("subreddit", "hour").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_n"), F.coalesce(F.sum("_s"), F.lit(0)).alias("_s"))
    earlier = Window.partitionBy("subreddit").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    totals = hours.select("subreddit", "hour", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n0"),
                          F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_s0"))

    within = Window.partitionBy("subreddit", "hour").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    events = questions.unionByName(scored).select("*", hour)
    seen = events.select("*", F.count(F.when(is_post, 1)).over(within).alias("_n1"),
                         F.coalesce(F.sum(F.when(is_post, F.col("_c"))).over(within), F.lit(0)).alias("_s1"))
    sign = F.when(F.col("turn") == 2, 1).otherwise(-1)
    answers = seen.where(~is_post).join(totals, ["subreddit", "hour"], "left") \
        .select("comment_id", "subreddit", "compound", (sign * (F.col("_n0") + F.col("_n1"))).alias("_n"),
                (sign * (F.col("_s0") + F.col("_s1"))).alias("_s"))
    out = answers.groupBy("comment_id").agg(
        F.first("subreddit").alias("subreddit"), F.first("compound").alias("compound"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("posts"), F.sum("_s").cast("double").alias("_s"))
    mood = F.when(F.col("posts") > 0, F.try_divide(F.col("_s"), F.col("posts").cast("double")))
    return out.withColumn("mood", mood).select("comment_id", "subreddit", "compound", "posts", "mood",
                                               (F.col("compound") - F.col("mood")).alias("gap"))
