"""Live comment counts equal a count over everything that landed, however it landed."""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import datetime, timedelta

from civicmood.schemas import RAW_COMMENTS
from civicmood.sources.files import load_comments
from civicmood.streaming import rates

START = datetime(2024, 3, 1)


def land(spark, path, rows):
    """Lands one file of made-up comments (id, hours after the start or None, hours until fetched)."""
    full = [(1, "c", "p", i, name, None, None, None, hour if hour is None else 1709251200.0 + 3600 * hour, "", 0, START + timedelta(hours=fetched))
            for i, (name, hour, fetched) in enumerate(rows)]
    spark.createDataFrame(full, RAW_COMMENTS).coalesce(1).write.mode("append").parquet(path)


def counted(spark, path):
    return {(r.hour - START).total_seconds() / 3600: r.comments for r in rates.comment_rates(spark, path).collect()}


def test_counts_survive_stops_repeats_and_earlier_times(spark):
    root = tempfile.mkdtemp(prefix="civicmood-test-")
    landing, out, checkpoint = root + "/in", root + "/out", root + "/checkpoint"
    steps = [[("a", 1.2, 2), ("b", None, 2), ("c", 5, 6)],
             [("a", 1.2, 9), ("b", 1.9, 9), ("d", 5.5, 60)],
             # The same again, and two comments with an earlier time than known.
             [("a", 1.2, 9), ("b", 1.9, 9), ("c", 3.1, 9), ("c", 5, 9), ("d", 5.25, 60)],
             [("c", 4, 9), ("e", 3, 4)]]
    first = {}
    for rows in steps:
        land(spark, landing, rows)
        for name, hour, _ in rows:
            if hour is not None:
                first[name] = min(hour, first.get(name, hour))
        # Every start resumes from the checkpoint; the second one finds nothing new.
        for _ in range(2):
            rates.count_comments(load_comments(spark, landing, stream=True), out, checkpoint).awaitTermination()
        assert counted(spark, out) == Counter(float(int(h)) for h in first.values())
    assert {r.id for r in rates.late_comments(spark, out).collect()} == {"d"}


def test_a_repeated_micro_batch_counts_once(spark):
    path = tempfile.mkdtemp(prefix="civicmood-test-")
    batch = spark.createDataFrame([("c", "a", START, START, True)], "subreddit string, id string, created_utc timestamp, fetched_at timestamp, is_new boolean")
    for _ in range(2):
        rates.write_changes(batch, 0, path)
    older = batch.selectExpr("subreddit", "id", "created_utc - INTERVAL 2 HOURS AS created_utc", "fetched_at", "false AS is_new")
    for _ in range(2):
        rates.write_changes(older, 1, path)
    assert counted(spark, path) == {-2.0: 1}
