"""Toxic spans and scores on small invented texts; marginals against all labelings."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest

from civicmood.llm import toxicity
from civicmood.llm.words import Words


def prose(rng, words, toxic=0):
    """Made up for the test: syllables, with words starting in 'gruft' or equal to 'blarg' standing for insults."""
    out = ["".join(rng.choice(["ka", "lo", "mi", "tu", "re", "na"], rng.integers(1, 4))) for _ in range(words)]
    for at in rng.choice(words, toxic, replace=False):
        out[at] = rng.choice(["blarg", "gruft" + rng.choice(["a", "on", "eli", "ium"])])
    return " ".join(out)


def rows(n=600):
    rng = np.random.default_rng(0)
    labels = (rng.random(n) < 0.2).astype(int)
    return [(i, prose(rng, int(rng.integers(20, 80)), int(rng.integers(1, 4)) if y else 0), int(y)) for i, y in enumerate(labels)]


def test_marginals_equal_sums_over_all_labelings():
    rng = np.random.default_rng(1)
    evidence, move, counts = rng.normal(size=9), rng.normal(size=(2, 2)), np.array([4, 0, 5])
    ahead, behind = toxicity.forward_backward(evidence, counts, move)
    got, start = ahead * behind / (1 + ahead * behind), 0
    for n in counts:
        mass = np.zeros(n + 1)
        for path in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(sum(evidence[start + i] * s for i, s in enumerate(path)) + sum(move[a, b] for a, b in itertools.pairwise(path)))
            mass += weight * np.array([*path, 1])
        assert got[start:start + n] == pytest.approx(mass[:n] / mass[n])
        start += n


def test_words_and_offsets():
    texts = ["Ünder_ das, 12ab\n", None, "", "Éa b"]
    words = Words(pa.array(texts))
    assert words.counts.tolist() == [3, 0, 0, 2]
    bounds = list(zip((words.starts - words.begin).tolist(), (words.ends - words.begin).tolist()))
    assert [t[a:b] for t, (a, b) in zip([texts[0]] * 3 + [texts[3]] * 2, bounds)] == ["Ünder", "das", "ab", "Éa", "b"]


def test_held_out_texts_and_spans(spark):
    data = rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in data], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y, 1) for i, _, y in data if i % 3], "doc_id long, toxic int, quality int")
    got = toxicity.score_toxicity(docs, labels).collect()
    assert len(got) == len(data)
    held = [r for r in got if r["held_out"]]
    assert 100 < len(held) < 200
    assert sum(r["predicted"] == data[r["doc_id"]][2] for r in held) >= 0.98 * len(held)
    model = toxicity.fit_toxicity(docs, labels)
    odd = [(1, "kalo BLARG blarg, mitu gruftium. na"), (2, None), (3, ""), (None, "... 12"), (3, "kalo mi")]
    found = {(r["id"], str(r["spans"])): r for r in toxicity.tag_toxicity(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert len(found) == len(odd) - 1 or len(found) == len(odd)
    spans = next(r["spans"] for r in found.values() if r["id"] == 1)
    assert [odd[0][1][s["start"]:s["end"]] for s in spans] == ["BLARG blarg", "gruftium"]
    assert all(0 <= r["score"] < 0.3 for r in found.values() if r["id"] != 1)


def test_no_labels_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["predicted"] for r in toxicity.score_toxicity(docs, labels).collect()] == [0]
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
