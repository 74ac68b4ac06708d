"""Reproducible shuffle of a corpus into shards of equal row counts.

Rows get global numbers 0 to n - 1 in an order that only their content decides. A
Feistel network permutes the numbers, and the permuted number p tells shard p mod k and
slot p div k. So any row's place can be computed from its number, and shard counts
differ by one row at most.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmood.llm.common import staged

BUCKETS = 4096  # parts in which rows are numbered side by side; the counts of the parts fit in one task


def numbered(df: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """Adds ``row_number`` from 0 without gaps, the same for the same rows however they are partitioned.

    Returns the ``keys`` columns, one row per input row, and the number of rows.
    Rows with equal keys are counted first and spread again after numbering, so a
    key that fills a third of the table costs one row in its task.
    """
    counts = staged(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "bucket", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")), "row_counts")
    sums = counts.groupBy("bucket").agg(F.sum("copies").alias("rows"))
    before = sums.select("bucket", (F.sum("rows").over(Window.orderBy("bucket")) - F.col("rows")).alias("before"))
    total = counts.agg(F.sum("copies")).first()[0] or 0
    earlier = F.sum("copies").over(Window.partitionBy("bucket").orderBy(*keys)) - F.col("copies")
    placed = counts.withColumn("earlier", earlier).join(F.broadcast(before), "bucket")
    copy = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))
    return placed.select(*keys, (F.col("before") + F.col("earlier")).alias("first"), copy.alias("copy")).select(
        *keys, (F.col("first") + F.col("copy")).alias("row_number")), total


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """A seeded permutation of 0 .. rows - 1, by a Feistel network with cycle walking.

    The network permutes the smallest square side * side >= rows. A number that
    lands at or beyond ``rows`` is permuted again until it is below. At most
    2 * side numbers lie beyond, which bounds the walk.
    """
    side = max(1, isqrt(max(rows - 1, 0)) + 1)

    def once(x: Column) -> Column:
        left, right = F.floor(x / side), x % side
        for turn in range(4):
            left, right = right, (left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(turn)), F.lit(side))) % side
        return left * side + right

    walk = F.aggregate(F.sequence(F.lit(0), F.lit(side * side - rows)), once(number),
                       lambda x, _: F.when(x < rows, x).otherwise(once(x)))
    return F.when(once(number) < rows, once(number)).otherwise(walk)


def assign_shards(df: DataFrame, keys: list[str], shards: int = 8, seed: int = 0) -> DataFrame:
    """The ``keys`` of every row with its ``shard`` (0 to shards - 1) and ``slot`` (from 0 without gaps).

    Null keys are keys like any other, repeated rows take a place each, and an
    empty table gives none. Columns beside the keys play no part.
    """
    rows, total = numbered(df, keys)
    place = rows.withColumn("place", permuted(F.col("row_number"), total, seed))
    return place.select(*keys, (F.col("place") % shards).cast("int").alias("shard"),
                        F.floor(F.col("place") / shards).cast("long").alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Shard and slot of every document, with its size in bytes plus 1 and the CRC-32 of its text."""
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    found = assign_shards(sized, ["doc_id", "size", "text_crc32"], shards, seed)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def shard_documents_job(spark, data_dir: str) -> DataFrame:
    """All documents in 8 shards whose row counts differ by one at most."""
    return shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
