"""What changed from collection run to collection run: listings, posts, and runs that came incomplete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmood.operators.common import broadcast_if_small
from civicmood.operators.ingest import LISTING_ORDER

VERSION_COLUMNS = ["subreddit", "title", "selftext", "author", "score", "upvote_ratio", "num_comments"]


def has_id() -> Column:
    return F.coalesce(F.col("id") != "", F.lit(False))


def listing_movement(raw: DataFrame) -> DataFrame:
    """How each post moved in each listing from one run to the next: entered, left, rose, fell or stayed.

    Runs of a listing follow each other by ``run_id``. Every sighting speaks for its own
    run and for the one after it, so both meet in one aggregate without a self-join.
    """
    listing = ["subreddit", "source"]
    sightings = raw.where(has_id()).groupBy(*listing, "run_id", "id").agg(F.min(F.struct("position", "score")).alias("_seen"))
    order = Window.partitionBy(*listing).orderBy("run_id")
    # One row per listing and run: small beside the sightings.
    runs = raw.where(has_id()).select(*listing, "run_id").distinct().select(
        *listing, "run_id", F.lag("run_id").over(order).alias("_previous"), F.lead("run_id").over(order).alias("_next"))
    side = F.explode(F.array(
        F.struct(F.col("run_id").alias("run"), F.col("_previous").alias("before"), F.col("_seen").alias("now"), F.lit(None).alias("then")),
        F.struct(F.col("_next").alias("run"), F.col("run_id").alias("before"), F.lit(None).alias("now"), F.col("_seen").alias("then"))))
    both = sightings.join(broadcast_if_small(runs), [*listing, "run_id"]).select(*listing, "id", side.alias("s")) \
        .where("s.run IS NOT NULL AND s.before IS NOT NULL") \
        .groupBy(*listing, F.col("s.run").alias("run_id"), "id").agg(
            F.max("s.before").alias("previous_run_id"), F.max("s.now").alias("now"), F.max("s.then").alias("then"))
    now, then = F.col("now.position"), F.col("then.position")
    state = (F.when(F.col("then").isNull(), "entered").when(F.col("now").isNull(), "left")
             .when(now < then, "rose").when(now > then, "fell").otherwise("stayed"))
    return both.select(*listing, "run_id", "id", "previous_run_id", state.alias("state"), now.alias("position"),
                       then.alias("previous_position"), (F.col("now.score") - F.col("then.score")).alias("votes"))


def post_history(raw: DataFrame) -> DataFrame:
    """Every version of each collected post with the time from which, and until which, it stood.

    Of the sightings in one run the first listing's best place counts. A version lasts
    while text, community, author and counters stay the same; values that return
    later make a new one.
    """
    source = F.array_position(F.array(*[F.lit(s) for s in LISTING_ORDER]), F.col("source"))
    best = Window.partitionBy("id", "run_id").orderBy(F.when(source == 0, len(LISTING_ORDER) + 1).otherwise(source), "position", "subreddit")
    sightings = raw.where(has_id()).withColumn("_rn", F.row_number().over(best)).where("_rn = 1")
    order = Window.partitionBy("id").orderBy("fetched_at", "run_id")
    values = F.struct(*VERSION_COLUMNS)
    changed = ~F.lag(values).over(order).eqNullSafe(values)
    versions = sightings.withColumn("_changed", changed.cast("int")) \
        .withColumn("version", F.sum("_changed").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    # The columns of a version are equal in all its rows.
    spans = versions.groupBy("id", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("sightings"), F.first(values).alias("_v"))
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return spans.select(F.col("id").alias("post_id"), "version", "valid_from", until.alias("valid_to"), "sightings", "_v.*")


def _copies(raw: DataFrame) -> DataFrame:
    """Each different row once, as (run_id, subreddit, id, source, rows), told apart by a 128-bit hash of all columns."""
    # A NULL leaves a hash as it was, so whether a value is NULL is hashed beside it.
    columns = [F.col(c) for c in raw.columns] + [F.col(c).isNull() for c in raw.columns]
    source = F.col("source") if "source" in raw.columns else F.lit(None).cast("string")
    return raw.groupBy("run_id", "subreddit", "id", source.alias("source"), F.xxhash64(*columns).alias("_h1"),
                       F.xxhash64(F.lit(1), *columns).alias("_h2")).agg(F.count(F.lit(1)).alias("rows"))


def audit_collection(listings: DataFrame, comments: DataFrame, cities: DataFrame) -> DataFrame:
    """What landed of each run for each configured community; a gap shows as missing listings and zeros.

    Rows of other communities only make their run known.
    """
    kinds = [(_copies(listings), True), (_copies(comments), False)]
    landed = kinds[0][0].withColumn("_post", F.lit(True)).unionByName(kinds[1][0].withColumn("_post", F.lit(False)))
    post, known = F.col("_post"), has_id()
    # Ids are counted once per run and community: first each id on its own, then their numbers.
    per_id = landed.groupBy("run_id", "subreddit", "_post", "id").agg(
        F.collect_set("source").alias("_sources"), F.count(F.lit(1)).alias("_different"), F.sum("rows").alias("_rows"))
    counts = per_id.groupBy("run_id", "subreddit").agg(
        F.array_distinct(F.flatten(F.collect_set("_sources"))).alias("_sources"),
        F.count(F.when(post & known, 1)).alias("posts"), F.count(F.when(~post & known, 1)).alias("comments"),
        F.sum(F.when(post & ~known, F.col("_different"))).alias("no_id"), F.sum(F.col("_rows") - F.col("_different")).alias("copies"))
    runs = listings.select("run_id").union(comments.select("run_id")).distinct()
    # The configured communities are a short list, set against every run.
    names = [r[0] for r in cities.select("subreddit").distinct().collect()]
    frame = runs.select("run_id", F.explode(F.array(*[F.lit(n) for n in names]).cast("array<string>")).alias("subreddit"))
    whole = F.array(*[F.lit(s) for s in LISTING_ORDER])
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("posts", "comments", "no_id", "copies")]
    return frame.join(counts, ["run_id", "subreddit"], "left").select(
        "run_id", "subreddit", F.array_except(whole, F.coalesce("_sources", F.array().cast("array<string>"))).alias("missing"), *zero)
