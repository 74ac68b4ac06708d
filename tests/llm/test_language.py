"""Language spans on small invented languages, and held-out accuracy."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from civicmood.llm import language

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ber"], "cc": ["жа", "по", "ли", "ту"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(0)
    langs = [lang for lang in SYLLABLES for _ in range(20)]
    return language.LanguageModel([prose(rng, lang, 60) for lang in langs], langs)


def test_best_path_equals_trying_every_path():
    rng = np.random.default_rng(2)
    counts = np.array([5, 0, 1, 4])
    scores = np.round(rng.normal(size=(10, 3)) * 4).astype(np.float32)
    got = language.best_path(scores, counts, 2.5)
    start = 0
    for n in counts:
        part = scores[start:start + n]

        def value(path):
            return sum(part[i, s] for i, s in enumerate(path)) - 2.5 * sum(a != b for a, b in itertools.pairwise(path))

        best = max(map(value, itertools.product(range(3), repeat=int(n))), default=0)
        assert value(got[start:start + n]) == pytest.approx(best)
        start += n


def test_mixed_texts_and_odd_rows(spark, model):
    rng = np.random.default_rng(1)
    mixed = prose(rng, "aa", 40) + " " + prose(rng, "cc", 15) + " " + prose(rng, "bb", 12)
    rows = [(1, mixed, "bb"), (2, None, "aa"), (3, "", None), (4, "12 !? 34", None), (None, prose(rng, "bb", 9), None), (1, "漢字", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, language string")
    got = {(r["id"], i): r for i, r in enumerate(language.tag_languages(df, model).coalesce(1).collect())}
    assert len(got) == len(rows)
    long = next(r for r in got.values() if r["id"] == 1 and len(r["spans"]) > 1)
    assert [(s["language"], s["words"]) for s in long["spans"]] == [("aa", 40), ("cc", 15), ("bb", 12)]
    assert long["language"] == "aa"
    for r in got.values():
        if r["id"] in (2, 3, 4):
            assert (r["language"], r["share"], r["spans"]) == ("und", 0.0, [])
    assert next(r for r in got.values() if r["id"] is None)["language"] == "bb"


def test_held_out_accuracy(spark):
    rng = np.random.default_rng(4)
    rows = [(i, prose(rng, lang, int(rng.integers(3, 60))), lang, "s") for i, lang in enumerate(rng.choice(list(SYLLABLES), 400).tolist())]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = language.predict_languages(df).collect()
    held = [r for r in got if r["held_out"]]
    assert len(got) == 400 and 50 < len(held) < 150
    assert sum(r["lang_pred"] == rows[r["doc_id"]][2] for r in held) >= 0.97 * len(held)


def test_no_labels_and_empty_table(spark):
    df = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert [(r["lang_pred"], r["score"]) for r in language.predict_languages(df).collect()] == [("und", 0.0)]
    assert language.predict_languages(df.limit(0)).count() == 0
