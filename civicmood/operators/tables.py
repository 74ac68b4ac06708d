"""Keyed tables: merge batches, persist by date partition, scan, repair, report.

A stored table holds one row per natural key, its current state. A batch of
newly scored rows is merged so that each key keeps the version with the
latest ``fetched_at`` (ties: larger ``run_id``, then the batch row). Merging is
a pure function of the table and the batch, so replaying a batch, or merging
runs in any order, gives the same table.

Tables are Parquet partitioned by ``created_date``. Changing a table rewrites
only the dates it touches: their new rows are staged in the shared folder, noted
beside the table, and then put in place (see ``replace_dates``). A change that was
stopped halfway is completed by the next one. One writer at a time.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from civicmood.operators.common import (broadcast_if_small, global_rank, newest_first, recent, timestamp_literal,
                                       top_k)
from civicmood.schemas import COMMENTS, POSTS
from civicmood.session import checkpoint_root
from civicmood.sources.files import ensure_table


def stamp_batch(batch: DataFrame, target: StructType, written_at) -> DataFrame:
    """Batch rows in the table schema, written at ``written_at``."""
    ts = timestamp_literal(written_at)
    cols = []
    for f in target.fields:
        if f.name in ("created_at", "updated_at"):
            cols.append(ts.alias(f.name))
        elif f.name == "created_date" and "created_date" not in batch.columns:
            cols.append(F.to_date("created_utc").alias("created_date"))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return batch.select(cols)


def newest_version(rows: DataFrame, key: str, ties: tuple = ()) -> DataFrame:
    """The row of each key that a merge of ``rows`` would keep, so that only it needs scoring.

    Rows of one fetch and run go by the lowest values of the columns ``ties``.
    """
    w = Window.partitionBy(key).orderBy(F.col("fetched_at").desc_nulls_last(), F.col("run_id").desc_nulls_last(),
                                        *ties, F.xxhash64(*rows.columns).desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def merge_keyed(current: DataFrame, batch: DataFrame, key: str, target: StructType,
                written_at, keep_origin: bool = False) -> DataFrame:
    """One row per key of either input, from its newest version.

    Newest means latest ``fetched_at`` (NULL oldest), then larger ``run_id``
    (NULL smallest), then a batch row over a current row. Rows kept from the
    current table are unchanged; rows from the batch are stamped ``written_at``.
    """
    names = [f.name for f in target.fields]
    cur = current.select(names).withColumn("_from_batch", F.lit(0))
    new = stamp_batch(batch, target, written_at).withColumn("_from_batch", F.lit(1))
    both = cur.unionByName(new)
    # The row hash only settles exact ties (two fetches in one run at the same
    # instant), so that the result never depends on partitioning.
    w = Window.partitionBy(key).orderBy(F.col("fetched_at").desc_nulls_last(),
                                        F.col("run_id").desc_nulls_last(), F.col("_from_batch").desc(),
                                        F.xxhash64(*names).desc())
    out = both.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return out if keep_origin else out.drop("_from_batch")


def upsert_posts(current: DataFrame, batch: DataFrame, written_at) -> DataFrame:
    """The posts table after merging ``batch`` (scored post rows) by ``post_id``."""
    return merge_keyed(current, batch, "post_id", POSTS, written_at)


def upsert_comments(current: DataFrame, batch: DataFrame, written_at) -> DataFrame:
    """The comments table after merging ``batch`` by ``comment_id``.

    Comments that fall out of a later run's top N stay; a comment whose time
    moves takes its new ``created_date``.
    """
    return merge_keyed(current, batch, "comment_id", COMMENTS, written_at)


def _staging_dir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/staging/{name}-{uuid.uuid4().hex[:12]}"


def clustered_by_date(df: DataFrame) -> DataFrame:
    """Rows of each ``created_date`` brought together for a date-partitioned write.

    A write then makes about one file per date rather than one per task and date.
    Adaptive execution joins small dates in one task and splits a date that holds a
    large share of the rows over several. Range partitioning would do the same, but it
    first computes ``df`` once more to sample it.
    """
    return df.hint("rebalance", "created_date")


def table_key(df: DataFrame) -> str | None:
    return next((k for k in ("comment_id", "post_id") if k in df.columns), None)


def write_table(df: DataFrame, path: str) -> None:
    """Write a whole keyed table, partitioned by ``created_date``."""
    clustered_by_date(df).write.mode("overwrite").partitionBy("created_date").parquet(path)


def persist_merge(spark: SparkSession, path: str, batch: DataFrame, key: str, target: StructType,
                  written_at, batch_is_staged: bool = False) -> DataFrame:
    """Merge ``batch`` into the table at ``path``; returns the batch rows written.

    The returned rows are read from the staged merge, so counting them runs
    no part of the merge again. ``batch_is_staged`` says the batch is already
    a written table, so it is not staged again.

    Only dates that hold a row of the batch, or the current row of one of its
    keys, are read and rewritten. A date whose last row moved to another date
    loses its partition.
    """
    finish_replacement(spark, path)
    names = [f.name for f in target.fields]
    stamped = stamp_batch(batch, target, written_at)
    if not batch_is_staged:
        staged_batch = _staging_dir(spark, "batch")
        stamped.write.parquet(staged_batch)
        stamped = spark.read.schema(target).parquet(staged_batch)

    current = ensure_table(spark, path, target)
    # Dates of the batch and the current dates of its keys (a key's date moves
    # only when its time was unknown before). The key probe reads two columns
    # and broadcasts the batch keys when they are few enough.
    old_dates = current.select(key, "created_date") \
        .join(broadcast_if_small(stamped.select(key).distinct()), key, "left_semi").select("created_date")
    dates = stamped.select("created_date").union(old_dates).distinct()
    # A list of calendar dates, bounded by the days a batch spans: as a
    # literal filter it prunes the table's partitions at planning time.
    touched_dates = [r[0] for r in dates.collect()]
    touched = current.where(_date_filter(touched_dates))

    merged = merge_keyed(touched, stamped, key, target, written_at, keep_origin=True)
    staged = _staging_dir(spark, "merged")
    clustered_by_date(merged).write.partitionBy("created_date").parquet(staged)
    merged = spark.read.schema(StructType(target.fields + [StructField("_from_batch", IntegerType())])).parquet(staged)
    replace_dates(spark, path, staged, target, touched, touched_dates)
    return merged.where("_from_batch = 1").select(names)


def replace_dates(spark: SparkSession, path: str, staged: str, schema: StructType, current: DataFrame, dates: list) -> None:
    """Puts the staged rows in place of all rows that the table at ``path`` has on ``dates``.

    ``staged`` is a folder written by ``created_date``, and ``current`` the table's
    rows on these dates. The change is noted beside the table before it starts, so
    that ``finish_replacement`` can complete it after a stop halfway: no row is
    lost, as the staged folder holds them all. Dates left without rows lose their
    partition, after the new rows are in place.
    """
    kept = {r[0] for r in spark.read.schema(schema).parquet(staged).select("created_date").distinct().collect()}
    emptied = []
    if not set(dates) <= kept:
        emptied = [r[0] for r in current.select("created_date").distinct().collect() if r[0] not in kept]
    _write_note(spark, path, {"staged": staged, "schema": schema.jsonValue(), "emptied": [d and d.isoformat() for d in emptied]})
    finish_replacement(spark, path)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Completes the change noted beside the table, if one has not been completed yet."""
    note = _read_note(spark, path)
    if not note:
        return
    schema = StructType.fromJson(note["schema"])
    spark.read.schema(schema).parquet(note["staged"]).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("created_date").parquet(path)
    nothing = spark.createDataFrame([], StructType([f for f in schema.fields if f.name != "created_date"]))

    def drop(day: str | None) -> None:
        # Overwriting leaves a folder that holds only the files of this empty write; they and the folder then go.
        folder = f"{path}/created_date={day or '__HIVE_DEFAULT_PARTITION__'}"
        nothing.write.mode("overwrite").parquet(folder)
        files, place = _file_system(spark, folder)
        for entry in files.listStatus(place):
            files.delete(entry.getPath(), False)
        files.delete(place, False)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(drop, note["emptied"]))
    _write_note(spark, path, {})


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _write_note(spark: SparkSession, path: str, note: dict) -> None:
    # Readers of the table skip names that start with an underscore.
    files, place = _file_system(spark, f"{path}/_replacement.json")
    out = files.create(place, True)
    out.write(json.dumps(note).encode())
    out.close()


def _read_note(spark: SparkSession, path: str) -> dict:
    files, place = _file_system(spark, f"{path}/_replacement.json")
    if not files.exists(place):
        return {}
    source = files.open(place)
    text = spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    source.close()
    return json.loads(text)


def _date_filter(dates: list):
    known = [d for d in dates if d is not None]
    cond = F.col("created_date").isin(known) if known else F.lit(False)
    return cond | F.col("created_date").isNull() if None in dates else cond


def scan_newest(df: DataFrame, key: str, limit: int | None = None) -> DataFrame:
    """Rows newest first with ``rank``; ``limit`` None or 0 means every row.

    A limit is a take-ordered plan; without one the rank is computed across
    range partitions, never in a single task.
    """
    order = newest_first(key)
    if limit:
        return top_k(df, order, limit)
    return global_rank(df, ["created_utc", key], order)


def repair_comment_communities(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Comments take the community of their stored parent post; orphans keep theirs.

    ``post_id`` is unique in ``posts``. A hot thread's comments meet one post
    row; adaptive execution splits such a skewed join partition.
    """
    parents = posts.select("post_id", F.col("subreddit").alias("_parent_subreddit"))
    joined = comments.join(parents, "post_id", "left")
    cols = [F.coalesce("_parent_subreddit", "subreddit").alias("subreddit") if c == "subreddit" else F.col(c)
            for c in comments.columns]
    return joined.select(cols)


def table_stats(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """One row: sizes of both tables, time range of posts, distinct communities.

    Both tables feed one global aggregate through a tagged union of the few
    columns it needs, so there is one row even when both are empty.
    """
    p = posts.select(F.lit(True).alias("_post"), "created_utc", "subreddit")
    c = comments.select(F.lit(False).alias("_post"), F.lit(None).cast("timestamp").alias("created_utc"),
                        F.lit(None).cast("string").alias("subreddit"))
    return p.unionByName(c).agg(
        F.count_if("_post").alias("total_posts"), F.count_if(~F.col("_post")).alias("total_comments"),
        F.min("created_utc").alias("earliest_post"), F.max("created_utc").alias("latest_post"),
        F.count_distinct("subreddit").alias("subreddit_count"))


def scan_posts(posts: DataFrame, limit: int | None = None) -> DataFrame:
    """Stored posts newest first with ``rank``; ``limit`` None or 0 means all."""
    return scan_newest(posts, "post_id", limit)


def scan_comments(comments: DataFrame, limit: int | None = None) -> DataFrame:
    """Stored comments newest first with ``rank``; ``limit`` None or 0 means all."""
    return scan_newest(comments, "comment_id", limit)


def posts_by_timeframe(posts: DataFrame, as_of, days: float | None = 7) -> DataFrame:
    """Posts created at or after ``as_of - days`` (no upper bound), newest first with ``rank``."""
    return scan_newest(recent(posts, as_of, days), "post_id")


def comments_by_timeframe(comments: DataFrame, as_of, days: float | None = 7) -> DataFrame:
    """Comments by their own creation time, as ``posts_by_timeframe``."""
    return scan_newest(recent(comments, as_of, days), "comment_id")
