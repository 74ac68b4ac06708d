"""Ranked search against a version that scores every document for every query."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from civicmood.llm import search
from civicmood.llm.search import TERM, lower_ascii, rank_documents


def brute_force(docs, queries, k):
    counts = [(i, Counter(TERM.findall(lower_ascii(t or "")))) for i, t in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    out = {}
    for query, text in queries:
        scores = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in set(TERM.findall(lower_ascii(text or ""))) if c[w])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out[query] = [(rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return {q: rows for q, rows in out.items() if rows}


def found(docs, queries, k):
    out = {}
    for r in rank_documents(docs, queries, k).collect():
        out.setdefault(r["query"], []).append((r["rank"], r["id"], r["score"]))
    return {q: sorted(rows) for q, rows in out.items()}


@pytest.fixture(scope="module")
def tables():
    pick = random.Random(1)
    words = [f"w{int(pick.paretovariate(0.6))}" for _ in range(4000)]
    docs = [(i, " ".join(pick.choices(words, k=pick.randint(0, 60)))) for i in range(900)]
    # A third of the documents are copies; the rest of the list are odd texts.
    docs += [(1000 + i, docs[5][1]) for i in range(450)]
    docs += [(2000, None), (2001, ""), (2002, " .,;\n"), (2003, "É漢字 W1\u00a0w2-W3"), (2004, "w7 " * 50_000), (None, "w1 w2 w3"), (2005, "x" * 300_000)]
    queries = [(i, " ".join(pick.choices(words, k=12))) for i in range(25)] + [(30, None), (31, "unknown"), (32, "É漢字 w2 w2"), (33, docs[5][1])]
    return docs, queries


@pytest.mark.parametrize("block", [5000, 7])
def test_ranks_and_scores_equal_brute_force(spark, tables, monkeypatch, block):
    docs, queries = tables
    monkeypatch.setattr(search, "QUERY_BLOCK", block)
    got = found(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                spark.createDataFrame(queries, "item_id long, text string"), 10)
    assert got == brute_force(docs, queries, 10)


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0][:3], "doc_id long, text string")
    queries = spark.createDataFrame(tables[1][:3], "item_id long, text string")
    assert rank_documents(docs.limit(0), queries).count() == rank_documents(docs, queries.limit(0)).count() == 0


def test_long_texts_are_taken_apart_in_steps(monkeypatch):
    text = "one two,three  Four" * 40
    data = np.frombuffer((text + text).encode(), np.uint8)
    bounds = np.array([0, 0, len(text), 2 * len(text)])
    whole = list(search.find_terms(data, bounds))
    monkeypatch.setattr(search, "TEXT_BYTES", 16)
    steps = list(search.find_terms(data, bounds))
    assert len(steps) > 50 and len(whole) == 1
    for i in (0, 1):
        assert np.array_equal(np.concatenate([s[i] for s in steps]), whole[0][i])
    assert len(whole[0][0]) == 2 * len(TERM.findall(text)) and set(whole[0][0]) == {1, 2}
