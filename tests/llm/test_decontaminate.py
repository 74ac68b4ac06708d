"""Test items inside documents against a plain count of shared shingles."""

from __future__ import annotations

import re

import numpy as np

from civicmood.llm import decontaminate


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_found_items_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    vocabulary = [f"w{i}" for i in range(500)]
    items = [" ".join(rng.choice(vocabulary, n)) for n in (3, 12, 20, 60, 400)] + [None, "", "..."]
    docs = [" ".join(rng.choice(vocabulary, 3000)) for _ in range(6)]
    docs += [docs[0][:500] + " " + items[1].upper() + ", " + docs[0][500:], items[3] + "!", items[0], "x " + items[0], None, "",
             docs[1] + "\n" + " ".join(items[4].split()[:340]), " ".join(items[2].split()[:10]), docs[2] + " " + items[2] + " " + items[1]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)] + [(7, items[3] + "!", "x"), (None, items[2], "x")], "doc_id long, text string, item_id string")
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = sorted(str((r["doc_id"], r["item_id"], round(r["containment"], 9))) for r in decontaminate.find_items(docs, rows).collect())
    want = []
    for d in docs.collect():
        for i, item in enumerate(items):
            own = shingles(item)
            if own and len(own & shingles(d["text"])) >= 0.8 * len(own):
                want.append(str((d["doc_id"], i, round(len(own & shingles(d["text"])) / len(own), 9))))
    assert got == sorted(want) and len(want) >= 7
    kept = decontaminate.remove_contaminated(docs, rows)
    assert kept.columns == docs.columns
    assert kept.count() == docs.count() - len({w.split(",")[0] for w in want}) - 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words to keep in here")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.remove_contaminated(docs, items).count() == 1
    assert decontaminate.find_items(docs.limit(0), items).count() == 0


def test_columns_with_clashing_names_stay(spark):
    item = "which river runs through the old town of the two bridges"
    docs = spark.createDataFrame([(1, item, "a", "b"), (2, "nothing of the kind", "c", None)], "doc_id long, text string, row_key string, doc string")
    left = decontaminate.remove_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.columns == docs.columns and [tuple(r) for r in left.collect()] == [(2, "nothing of the kind", "c", None)]
