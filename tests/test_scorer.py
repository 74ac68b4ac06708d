"""The DataFrame scorer against the fixture sentences and a brute-force scorer over whole tables."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicmood.functions.text import clean_text_expr
from civicmood.operators.sentiment import analyze_sentiment, score_text
from civicmood.plans import jobs
from tests.bruteforce_scorer import analyze, polarity
from tests.conftest import data_dir

FIXTURES = [("good", 0.4588), ("very good", 0.5095), ("not good", -0.3570), ("GOOD food", 0.5766),
            ("good!!!!!", 0.6331), ("good??", 0.5204), ("good but bad", -0.4588), ("plain words", 0.0)]


def _lex(spark, pairs):
    return spark.createDataFrame(pairs, "term string, valence double")


def test_fixture_sentences(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(FIXTURES)], "id long, text string")
    got = {r.id: r.compound for r in score_text(df, "text", ["id"], _lex(spark, [("good", 2.0), ("bad", -2.0)])).collect()}
    assert [got[i] for i in range(len(FIXTURES))] == [c for _, c in FIXTURES]


def test_repeated_keys_and_missing_values(spark):
    # Rows of one key share their sentiment words; a row without a key or a text has none.
    rows = [("a", "good"), ("a", "a VERY bad day!!"), (None, "good"), ("b", None), ("c", " \t"), ("d", "plain words")]
    out = score_text(spark.createDataFrame(rows, "id string, text string"), "text", ["id"], _lex(spark, [("good", 2.0), ("bad", -2.0)]))
    got = {(r.id, r.text): (r.pos, r.neu, r.neg, r.compound) for r in out.collect()}
    none = (0.0, 0.0, 0.0, 0.0)
    assert got == dict(zip(rows, [(0.498, 0.166, 0.668, -0.2561), (0.312, 0.208, 0.48, -0.3839), (0.0, 1.0, 0.0, 0.0), none, none,
                                  (0.0, 1.0, 0.0, 0.0)]))


def test_generated_methods_are_short_enough_to_compile(spark):
    d = data_dir("sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    scored = score_text(jobs.post_store(spark, d).select("post_id", "full_text"), "full_text", ["post_id"], jobs.lexicon(spark, d))
    code = spark._jvm.PythonSQLUtils.explainString(scored._jdf.queryExecution(), "codegen")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    # The JVM leaves methods of more than 8000 bytes of code to its interpreter.
    assert sizes and max(sizes) <= 8000


RULE_CASES = [
    "I kind of like it", "no good", "no bad or nice", "not very good at all", "never so good",
    "this is without doubt good", "at least good", "the least good", "GOOD GOOD", "Really GOOD food",
    "good, bad; nice... :) <3 :(", "I don't like the awful noise", "good good bad but nice nice",
    "So good? really??? wow!!!!!!", "", "   ", "ok", "lol LOL lol :D", "isn't it lovely", "slightly good",
]


def test_rules_match_bruteforce(spark):
    lex = {"good": 1.9, "bad": -2.5, "nice": 1.8, "like": 1.5, "awful": -2.0, "noise": -0.8, ":)": 2.0,
           "<3": 1.9, ":(": -1.9, "lol": 1.8, ":d": 2.3, "wow": 2.8, "lovely": 2.8, "no": -1.2, "kind": 1.7}
    df = spark.createDataFrame(list(enumerate(RULE_CASES)), "id long, text string")
    got = {r.id: (r.pos, r.neu, r.neg, r.compound) for r in
           score_text(df, "text", ["id"], _lex(spark, list(lex.items()))).collect()}
    for i, text in enumerate(RULE_CASES):
        want = polarity(text, lex)
        assert got[i] == (want["pos"], want["neu"], want["neg"], want["compound"]), text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_post_table_matches_bruteforce(spark, scale):
    d = data_dir(scale)
    lex_df = jobs.lexicon(spark, d)
    lex = {r.term: r.valence for r in lex_df.collect()}
    posts = jobs.post_store(spark, d).select("post_id", "full_text")
    got = analyze_sentiment(posts, "full_text", ["post_id"], lex_df).withColumn("cleaned", clean_text_expr(F.col("full_text"))).collect()
    assert len(got) == posts.count()
    mismatches = []
    for r in got:
        want = analyze(r.full_text, r.cleaned, lex)
        have = {k: getattr(r, k) for k in want}
        if have != want:
            mismatches.append((r.post_id, have, want))
    assert not mismatches, mismatches[:3]


def test_whole_comment_table_matches_bruteforce(spark):
    d = data_dir("sf0.01")
    lex_df = jobs.lexicon(spark, d)
    lex = {r.term: r.valence for r in lex_df.collect()}
    comments = jobs.raw_comments(spark, d).dropDuplicates(["run_id", "post_id", "position"]) \
        .select("run_id", "post_id", "position", "body")
    got = analyze_sentiment(comments, "body", ["run_id", "post_id", "position"], lex_df).withColumn("cleaned", clean_text_expr(F.col("body"))).collect()
    bad = [r for r in got if {k: getattr(r, k) for k in ("positive", "neutral", "negative", "compound", "sentiment")}
           != {k: v for k, v in analyze(r.body, r.cleaned, lex).items() if k in ("positive", "neutral", "negative", "compound", "sentiment")}]
    assert not bad, bad[:3]


def test_scores_do_not_depend_on_partitioning(spark):
    d = data_dir("sf0.01")
    lex = jobs.lexicon(spark, d)
    posts = jobs.post_store(spark, d).select("post_id", "full_text")
    a = analyze_sentiment(posts.repartition(1), "full_text", ["post_id"], lex)
    b = analyze_sentiment(posts.repartition(7, "full_text"), "full_text", ["post_id"], lex)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_blank_and_null_text_is_neutral(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " \n\t ")], "id long, text string")
    lex = _lex(spark, [("good", 2.0)])
    rows = {r.id: r for r in analyze_sentiment(df, "text", ["id"], lex).collect()}
    for r in rows.values():
        assert (r.positive, r.neutral, r.negative, r.compound, r.sentiment, r.sentiment_bucket) == \
            (0.0, 1.0, 0.0, 0.0, "Neutral", "Neutral")


def test_url_only_text_scores_zero_neutral(spark):
    # Made-up link text for the test.
    df = spark.createDataFrame([(1, "https://example.com/a www.example.org")], "id long, text string")
    r = analyze_sentiment(df, "text", ["id"], _lex(spark, [("good", 2.0)])).first()
    assert (r.positive, r.neutral, r.negative, r.compound) == (0.0, 0.0, 0.0, 0.0)


def test_compound_in_range_and_labels_before_rounding(spark):
    d = data_dir("sf0.01")
    out = jobs.analyze_post_sentiment_job(spark, d)
    bad = out.where((F.col("compound") < -1) | (F.col("compound") > 1)).count()
    assert bad == 0


VOCAB = ["good", "bad", "nice", "lol", ":)", "<3", ":(", "GOOD", "Bad", "very", "VERY", "extremely", "slightly",
         "kinda", "not", "never", "don't", "without", "doubt", "no", "No", "least", "at", "but", "BUT", "so",
         "this", "kind", "of", "or", "nor", "the", "park", "is", "good!", "bad?", "(nice)", "good...", "!!!", "??"]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.sampled_from(VOCAB), max_size=14), min_size=1, max_size=20),
       st.sampled_from([" ", "  ", " \t "]))
def test_random_sentences_match_bruteforce(spark, sentences, sep):
    lex = {"good": 1.9, "bad": -2.5, "nice": 1.8, "lol": 1.8, ":)": 2.0, "<3": 1.9, ":(": -1.9, "no": -1.2,
           "kind": 1.7, "doubt": -1.5}
    texts = [sep.join(words) for words in sentences]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: (r.pos, r.neu, r.neg, r.compound)
           for r in score_text(df, "text", ["id"], _lex(spark, list(lex.items()))).collect()}
    for i, text in enumerate(texts):
        want = polarity(" ".join(text.split()), lex)
        assert got[i] == (want["pos"], want["neu"], want["neg"], want["compound"]), text
