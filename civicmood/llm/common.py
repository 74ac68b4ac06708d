"""Staged tables, bounded Arrow slices and connected components for the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from civicmood.session import new_output_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 500  # texts sent to a Python worker at once


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Cuts lineage, so that losing an executor repeats one job at most, and lets
    several readers share one computation. The shuffle files of the write go when it
    ends, as nothing reads them again. Python workers get their rows in small batches:
    whole texts add up, and executor and worker each hold a batch.
    """
    spark = df.sparkSession
    path, cleanup, rows = new_output_dir(spark, name), spark.conf.get(SHUFFLE_CLEANUP), spark.conf.get(ARROW_ROWS)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    spark.conf.set(ARROW_ROWS, str(min(int(rows), BATCH_ROWS) if int(rows) > 0 else BATCH_ROWS))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, cleanup)
        spark.conf.set(ARROW_ROWS, rows)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], weight, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into zero-copy slices of about ``limit`` weight each.

    ``weight(batch)`` gives one number per row, such as bytes of text. A single
    row over the limit forms a slice of its own, so every row stays whole.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        part = np.cumsum(weight(batch)) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Bytes of each value of a string or binary column; 0 for null."""
    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the concatenated ranges ``starts[i] .. starts[i] + lengths[i]``."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def connected_components(edges: DataFrame) -> DataFrame:
    """Distributed union-find: (a, b) links to (node, root), one root per component.

    Every round each node joins its smallest neighbour (or stays, if it is the
    smallest), then links are rewritten between the joined nodes and repeats
    dropped. Rounds alternate between the order of the nodes, which finishes
    stars at once, and a hashed order, under which a chain shrinks by a third in
    expectation; so a component of n nodes needs O(log n) rounds. Only links
    shrink from round to round; nothing is collected. Nodes without a link are
    not returned. The root is a node of the component, not always the smallest.
    """
    links = staged(edges.select("a", "b").where("a <> b").distinct(), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        hashed, salt = len(steps) % 2 == 1, len(steps)

        def ranked(node):
            rank = F.xxhash64(node, F.lit(salt)) if hashed else F.lit(0).cast("long")
            return F.struct(rank.alias("rank"), F.col(node).alias("node"))

        nearest = links.union(links.select("b", "a")).groupBy("a").agg(F.min(ranked("b")).alias("near"))
        step = staged(nearest.select(F.col("a").alias("node"), F.least(ranked("a"), "near")["node"].alias("root")),
                      "joined")
        steps.append(step)
        left = step.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        right = step.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        moved = links.join(left, "a").join(right, "b").where("ra <> rb")
        links = staged(moved.select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(),
                       "links")
    found = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    for i, step in enumerate(steps):
        after = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
        found = found.join(after, "root", "left").select("node", F.coalesce("next", "root").alias("root")) if i else step
    return found


SMALL_ROWS = 1_000_000  # rows of a few numbers each that every executor can hold


def join_keys(df: DataFrame, found: DataFrame, on: str, how: str) -> DataFrame:
    """Join a wide table to a staged table of keys and numbers, without moving the wide one if the other is small.

    Lists count too: every eight values in them as one more row.
    """
    lists = [F.size(f.name) for f in found.schema if isinstance(f.dataType, ArrayType)]
    rows = found.select(F.sum(F.lit(1) + sum(lists, F.lit(0)) / 8)).first()[0] or 0
    return df.join(F.broadcast(found) if rows <= SMALL_ROWS else found, on, how)
