"""Comments per community and hour, counted while collection runs land.

A comment comes back in every run that fetches its post, and counts once, in the hour of the
earliest creation time seen for it. The stream's state holds that time for every comment,
so runs may land late, twice or in pieces. Each micro-batch writes how many comments it adds
to (or takes from) each hour, in a folder named by its number: one that is repeated after
a stop overwrites its own folder, and nothing counts twice. Counts are the sums of these
small tables.

No watermark drops late comments; those fetched long after they were written are listed
apart. The state grows with the number of comments: for large tables use the RocksDB state
store (``spark.sql.streaming.stateStore.providerClass``), which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicmood.operators.common import broadcast_if_small
from civicmood.operators.ingest import epoch_to_timestamp
from civicmood.schemas import schema_of
from civicmood.sources.files import ensure_table
from civicmood.streaming.ingest import trigger_options

COUNTED = schema_of("subreddit string, id string, created_utc timestamp, fetched_at timestamp, batch bigint")
CHANGES = schema_of("subreddit string, hour timestamp, comments bigint, batch bigint")


def count_comments(comments: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Starts counting the streamed raw comments into tables under ``path``; read them with ``comment_rates``.

    ``trigger`` is None (process what has landed, then stop) or an interval.
    """
    landed = F.current_timestamp()  # one value for each micro-batch, also when it is repeated
    dated = comments.where(F.col("created_utc").isNotNull()).select(
        "subreddit", "id", "fetched_at", F.struct(epoch_to_timestamp(F.col("created_utc")).alias("created_utc"), landed.alias("landed")).alias("seen"))
    state = dated.groupBy("subreddit", "id").agg(
        F.min("seen").alias("first"), F.min("seen.landed").alias("known_since"), F.min("fetched_at").alias("fetched_at"))
    changed = state.where(F.col("first.landed") == landed).select(
        "subreddit", "id", F.col("first.created_utc").alias("created_utc"), "fetched_at", (F.col("known_since") == landed).alias("is_new"))

    return changed.writeStream.outputMode("update").foreachBatch(lambda batch, number: write_changes(batch, number, path)) \
        .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start()


def write_changes(batch: DataFrame, number: int, path: str) -> None:
    """Adds the comments that are new, or turned out older, in one micro-batch to the tables under ``path``."""
    spark = batch.sparkSession
    own = f"batch={number}"
    batch.write.mode("overwrite").parquet(f"{path}/counted/{own}")
    batch = spark.read.schema(batch.schema).parquet(f"{path}/counted/{own}")
    added = batch.select("subreddit", "created_utc", F.lit(1).alias("n"))
    older = batch.where("NOT is_new").select("subreddit", "id")
    if not older.isEmpty():
        # Rare: a comment already counted shows an earlier time, and leaves its old hour.
        before = ensure_table(spark, f"{path}/counted", COUNTED).where(F.col("batch") < number) \
            .join(broadcast_if_small(older), ["subreddit", "id"]).groupBy("subreddit", "id").agg(F.min("created_utc").alias("created_utc"))
        added = added.union(before.select("subreddit", "created_utc", F.lit(-1)))
    added.groupBy("subreddit", F.date_trunc("hour", "created_utc").alias("hour")).agg(F.sum("n").alias("comments")) \
        .write.mode("overwrite").parquet(f"{path}/changes/{own}")


def comment_rates(spark: SparkSession, path: str) -> DataFrame:
    """(subreddit, hour, comments) of all that has been counted, for hours with a comment."""
    return ensure_table(spark, f"{path}/changes", CHANGES).groupBy("subreddit", "hour") \
        .agg(F.sum("comments").cast("bigint").alias("comments")).where("comments > 0")


def late_comments(spark: SparkSession, path: str, late_hours: float = 24) -> DataFrame:
    """Comments first fetched more than ``late_hours`` after they were written; they count like any other."""
    delay = F.unix_micros("fetched_at") - F.unix_micros("created_utc")
    return ensure_table(spark, f"{path}/counted", COUNTED).where(delay > int(late_hours * 3_600_000_000))
