"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from civicmood.llm import simhash
from civicmood.llm.common import connected_components


def slow_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}é" for i in range(300)]
    texts = [" ".join(rng.choice(words, 120)) for _ in range(40)]
    for base in texts[:12]:
        for _ in range(6):
            changed = base.split(" ")
            changed[rng.integers(len(changed))] = "Changed"
            texts.append(" ".join(changed))
    texts += [None, "", " \n\t", "one two", "ONE two", "one two ", texts[0], texts[0]]
    rows = [(i * 3, t, "x", i) for i, t in enumerate(texts)] + [(None, texts[0], None, 1), (None, "lonely text of no id", None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fp string, id long")
    got = simhash.near_duplicates(df).select("id", "fp", "component").collect()
    prints = [slow_fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(rows))]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    want = [(rows[i][0], prints[i], least[group[i]]) for i in range(len(rows))]
    assert sorted(map(str, want)) == sorted(str((r[0], r[1] % 2**64, r[2])) for r in got)
    assert len({g for g in group}) < len(rows) - 30


def test_anchors_meet_within_five_bits():
    rng = np.random.default_rng(1)
    values = rng.integers(-2**63, 2**63 - 1, 400)
    for bits in range(6):
        for value in values:
            flips = rng.choice(64, bits, replace=False)
            other = np.uint64(value.view(np.uint64) ^ np.uint64(sum(1 << int(b) for b in flips))).view(np.int64)
            _, a = simhash.anchors_of(np.array([value]))
            _, b = simhash.anchors_of(np.array([other]))
            assert set(a) & set(b)


def test_spanning_links_stay_below_the_group_size():
    fps = np.repeat(np.array([1, 2, 4, 8, 16, 1 << 40]), 1)
    a, b = simhash.spanning_links(np.zeros(6, np.int64), fps, 2)
    assert len(a) == 5


def test_crowded_anchor_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 4)
    fps = spark.createDataFrame([(1 << i,) for i in range(20)], "fp long")
    roots = connected_components(simhash.fingerprint_links(fps, 2))
    assert roots.count() == 20
    assert roots.select("root").distinct().count() == 1


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(1000, i) for i in range(900, 960)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    sizes = sorted(r["count"] for r in found.groupBy("root").count().collect())
    assert sizes == [60, 61]
    assert connected_components(found.select(F.col("node").alias("a"), F.col("node").alias("b"))).count() == 0


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
