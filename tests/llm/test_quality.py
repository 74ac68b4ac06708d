"""Counts against plain Python, and verdicts on invented outliers."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from civicmood.llm import quality

WORD = "[^\x20\x09-\x0d]+"


def counts(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}))


def test_counts_equal_plain_python(spark):
    rng = np.random.default_rng(0)
    texts = [None, "", " \t\n\n", "one", "a b c d e", "a b c d e a b c d e", "x " * 30, "é # $ x\ny\ny\n \n \n", "a b c d e f a b c d e g a b c d e"]
    texts += ["".join(rng.choice(list("ab#<é \n\t"), n)) for n in rng.integers(1, 300, 60)]
    df = spark.createDataFrame([(i, t, None, None, 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, kept int")
    got = quality.judge_quality(df).orderBy("doc_id").collect()
    for text, r in zip(texts, got):
        want = counts(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, repr(text)
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r["kept"] in (True, False) and not (r["base_failed"] and r["kept"])


def test_outliers_are_rejected_and_clean_texts_kept(spark):
    rng = np.random.default_rng(1)
    vocabulary = ["".join(rng.choice(["ka", "lo", "mi", "tu", "re"], rng.integers(1, 4))) for _ in range(400)]
    rows = [(i, " ".join(rng.choice(vocabulary, rng.integers(40, 400))) + ".", "aa", "s") for i in range(400)]
    rows += [(1000 + i, " ".join(w + "$%&#" for w in rng.choice(vocabulary, 200)), "aa", "s") for i in range(20)]
    got = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(got) == len(rows)
    assert not any(r["kept"] for r in got if r["doc_id"] >= 1000)
    assert sum(r["kept"] for r in got if r["doc_id"] < 1000) >= 396


def test_small_groups_are_judged_too(spark):
    rng = np.random.default_rng(2)
    vocabulary = ["".join(rng.choice(["ka", "lo", "mi", "tu", "re"], rng.integers(1, 4))) for _ in range(400)]

    def rows(first, count, lang, source):
        texts = [" ".join(rng.choice(vocabulary, rng.integers(40, 400))) for _ in range(count)]
        return [(first + i, text, lang, source) for i, text in enumerate(texts)] + [
            (first + 10_000, " ".join(w + "$%&#" for w in rng.choice(vocabulary, 200)), lang, source)]

    # Small sources of a large language and a small language; then a table that is small as a whole.
    large = [row for i in range(12) for row in rows(100 * i, 15, "aa", f"s{i}")] + rows(5000, 15, "bb", None)
    for table in (large, rows(0, 8, None, None)):
        got = quality.judge_quality(spark.createDataFrame(table, "doc_id long, text string, lang string, source string")).collect()
        assert len(got) == len(table) and all(r["distance"] is not None for r in got)
        assert not any(r["kept"] for r in got if r["doc_id"] >= 10_000)
        assert sum(not r["kept"] for r in got if r["doc_id"] < 10_000) <= 2


def test_empty_table(spark):
    assert quality.judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
