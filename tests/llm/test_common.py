"""Staged tables of the corpus operators."""

from __future__ import annotations

import glob

import pyarrow as pa
from pyspark.sql import functions as F

from civicmood.llm.common import ARROW_ROWS, BATCH_ROWS, staged


def test_a_staged_write_leaves_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def files():
        return {f for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*.data")}

    before = files()
    counts = staged(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count().groupBy("count").agg(F.sum("k").alias("k")), "counts")
    assert [tuple(r) for r in counts.collect()] == [(100, 45)]
    assert not files() - before


def test_a_staged_write_sends_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    before = spark.conf.get(ARROW_ROWS)
    got = [r["n"] for r in staged(spark.range(0, 3000, 1, 1).mapInArrow(sizes, "n long"), "sizes").collect()]
    assert sum(got) == 3000
    assert max(got) <= BATCH_ROWS
    assert spark.conf.get(ARROW_ROWS) == before
