"""Helpers shared by the operators: time windows, ranks, size-checked broadcasts."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmood.session import new_output_dir

# Dimension tables (cities, lexicon) are broadcast only below this many rows;
# above it the join falls back to a shuffle.
MAX_BROADCAST_ROWS = 200_000


def utc_datetime(value) -> datetime:
    """A timezone-aware UTC datetime from a datetime (naive means UTC) or an ISO string."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def timestamp_literal(value) -> Column:
    """A timestamp literal that does not depend on the session time zone."""
    dt = utc_datetime(value)
    micros = (dt - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def recent(df: DataFrame, as_of, days: float | None = 7, column: str = "created_utc") -> DataFrame:
    """Rows created at or after ``as_of - days * 24 h``; no upper bound.

    ``days=None`` means all time (rows with a NULL time then stay). The bound is
    a literal, so Parquet and partition pruning can use it.
    """
    if days is None:
        return df
    if as_of is None:
        raise ValueError("as_of is required when days is set")
    cutoff = utc_datetime(as_of) - timedelta(days=days)
    return df.where(F.col(column) >= timestamp_literal(cutoff))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank (a take-ordered plan)."""
    head = df.orderBy(*order).limit(k)
    # Only the k rows of the head are ranked in one window.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def global_rank(df: DataFrame, keys: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its 1-based place in ``order``, without a single-partition window.

    ``order`` reads only the columns ``keys``, and only these are sorted: they are
    range-partitioned, and a place is the offset within its partition plus the
    sizes of the partitions before it. The sorted keys are written to the shared
    folder, so that every pass sees the same partitions. Rows then take their
    place by a join on the keys; rows of equal keys share out neighbouring places.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = (df.select(*keys).repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .select(F.struct(*keys).alias("_at"), F.monotonically_increasing_id().alias("_rid")))
    path = new_output_dir(spark, "places")
    places.write.parquet(path)
    places = spark.read.schema(places.schema).parquet(path).withColumn("_part", F.shiftright("_rid", 33))
    # One row per partition: the offsets are a running sum over a tiny frame,
    # broadcast back with a bound of the partition count.
    sizes = places.groupBy("_part").count()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_offset") + F.col("_rid").bitwiseAND((1 << 33) - 1)
    first = places.join(F.broadcast(offsets), "_part").groupBy("_at").agg(F.min(place).alias("_first"))
    copy = F.row_number().over(Window.partitionBy("_at").orderBy(F.xxhash64(*df.columns)))
    ranked = df.withColumn("_at", F.struct(*keys)).withColumn("_copy", copy).join(first, "_at")
    return ranked.select(*df.columns, (F.col("_first") + F.col("_copy")).cast("long").alias(rank_col))


def newest_first(key: str) -> list[Column]:
    """Newest first by creation time (NULL last), ties by the key ascending."""
    return [F.col("created_utc").desc_nulls_last(), F.col(key).asc()]
