"""Shards hold every row once, evenly, and in the same place on every run."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from civicmood.llm import sharding


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 17, 100, 1001])
def test_permutation_is_one_to_one(spark, rows):
    got = spark.range(rows).select(sharding.permuted(F.col("id"), rows, 7).alias("p")).collect()
    assert sorted(r["p"] for r in got) == list(range(rows))


def test_every_row_has_one_place(spark):
    rows = [(i, f"text é {i}", i) for i in range(300)] + [(None, None, 1), (None, "", 2)] + [(5, "copy", 3)] * 200
    df = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    first = sharding.shard_documents(df).collect()
    again = sharding.shard_documents(df.repartition(7)).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert len(first) == len(rows)
    by_shard = {}
    for r in first:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    assert set(by_shard) == set(range(8))
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    want = sorted(str((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()))) for i, t, _ in rows)
    assert sorted(str((r["doc_id"], r["size"], r["text_crc32"])) for r in first) == want


def test_neighbours_are_spread(spark):
    got = spark.range(4000).select(F.col("id"), sharding.permuted(F.col("id"), 4000).alias("p")).collect()
    kept = sum(abs(r["p"] - r["id"]) < 40 for r in got)
    assert kept < 200


def test_empty_table(spark):
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
