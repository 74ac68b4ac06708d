"""Keep the posts and comments tables current as collection runs land.

File streams with checkpoints in the shared folder:

1. Listing files and comment files are appended, unchanged, to landing tables
   partitioned by groups of runs (exactly-once file sinks), so that the number of
   files does not grow with the number of runs.
2. New rows in either landing table name their runs, and ``foreachBatch`` runs the
   batch collection job for these runs, always over all that has landed of them.

So a run whose comments come after its listings, or whose files are split over
several micro-batches, is merged again as a whole once the rest is there.

No watermark: a run may land late or twice and the tables still converge,
because each key keeps the version with the newest ``fetched_at``. A
micro-batch replayed after a failure merges the same rows again, which
changes nothing, and a log of merged micro-batches beside the checkpoint
keeps a restart from merging a finished one again. Analyses read the merged
tables; nothing is summed on the stream, since a re-fetched post would
otherwise count twice.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from civicmood.plans.collect import collect
from civicmood.schemas import RAW_COMMENTS, RAW_LISTINGS
from civicmood.sources.files import ensure_table, load_comments, load_listings

# Log of merged micro-batches and their runs, kept beside the stream checkpoint.
APPLIED = StructType([StructField("batch_id", LongType()), StructField("run_ids", ArrayType(LongType()))])

RUN_GROUPS = 16  # partitions of a landing table


def trigger_options(trigger: str | None) -> dict:
    """What starts a micro-batch: None for all that has landed, then stop, else an interval."""
    if trigger is None or trigger == "availableNow":
        return {"availableNow": True}
    return {"processingTime": trigger}


def ingest_stream(spark: SparkSession, listings_path: str, comments_path: str, posts_path: str,
                  comments_table_path: str, landing_path: str, quarantine_path: str, checkpoint: str,
                  communities: DataFrame, lexicon: DataFrame, fmt: str = "parquet", trigger=None,
                  written_at=None, max_files_per_trigger: int | None = None,
                  **params) -> tuple[StreamingQuery, StreamingQuery, StreamingQuery]:
    """Start the two landing streams and the merge stream.

    ``trigger`` is None or "availableNow" (process what has landed, then stop)
    or a processing-time interval such as "6 hours". ``written_at`` fixes the
    write time of merged rows; by default each micro-batch uses its own start
    time. Both tables at the paths must exist (see ``write_table``). The
    source paths are landing folders or glob patterns.
    Returns (comments query, listings query, merge query).
    """
    opts = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    landed = {"comments": (load_comments, comments_path, RAW_COMMENTS), "listings": (load_listings, listings_path, RAW_LISTINGS)}
    landing = []
    for name, (load, path, _) in landed.items():
        target = f"{landing_path}/{name}"
        _make_folder(spark, target)
        rows = load(spark, path, fmt, stream=True, options=opts).withColumn("run_group", run_group())
        landing.append(rows.writeStream.format("parquet").option("path", target)
                       .partitionBy("run_group").option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append")
                       .trigger(**trigger_options(trigger)).start())
    if trigger is None or trigger == "availableNow":
        for query in landing:
            query.awaitTermination()

    applied_log = checkpoint + "/applied"

    def merge_runs(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch that was merged before a stop is not merged again on
        # restart: its id is logged once its tables are written.
        applied = ensure_table(spark, applied_log, APPLIED)
        if not applied.where(F.col("batch_id") == batch_id).isEmpty():
            return
        runs = [r[0] for r in batch.select("run_id").distinct().collect()]
        if runs:
            whole = {name: rows_of_runs(ensure_table(spark, f"{landing_path}/{name}", _grouped(schema)), runs).select(schema.names)
                     for name, (_, _, schema) in landed.items()}
            stamp = written_at or datetime.now(timezone.utc)
            collect(spark, whole["listings"], whole["comments"], lexicon, posts_path, comments_table_path,
                    f"{quarantine_path}/batch={batch_id}", stamp, communities, quarantine_mode="overwrite", **params)
        spark.createDataFrame([(batch_id, runs)], APPLIED).write.mode("append").parquet(applied_log)

    changed = [spark.readStream.schema(_grouped(schema)).parquet(f"{landing_path}/{name}").select("run_id")
               for name, (_, _, schema) in landed.items()]
    merger = (changed[0].union(changed[1]).writeStream.foreachBatch(merge_runs)
              .option("checkpointLocation", checkpoint + "/merges")
              .trigger(**trigger_options(trigger)).start())
    return *landing, merger


def run_group():
    """The landing partition of a row's run."""
    return F.pmod(F.xxhash64("run_id"), F.lit(RUN_GROUPS)).cast("int")


def _grouped(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("run_group", IntegerType())])


def rows_of_runs(landed: DataFrame, runs: list) -> DataFrame:
    """The landed rows of the given runs.

    Their groups prune the partitions of the table, and their range of ids lets Parquet
    skip what other micro-batches landed there.
    """
    known = [r for r in runs if r is not None]
    wanted = landed.sparkSession.createDataFrame([(r,) for r in known], "run_id long")
    groups = [r[0] for r in wanted.select(run_group()).distinct().collect()]
    near = landed.where(F.col("run_group").isin(groups))
    if known:
        near = near.where(F.col("run_id").between(min(known), max(known)))
    return near.join(F.broadcast(wanted), "run_id", "left_semi")


def _make_folder(spark: SparkSession, path: str) -> None:
    """A stream can only watch a folder that exists, be it empty."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
