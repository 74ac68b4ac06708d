"""Text and rounding expressions give the same results as the Python they stand for.

Inputs are random strings from hypothesis, including white space outside ASCII,
control characters, accents and emoji; each example is one DataFrame.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicmood.functions.numeric import python_round
from civicmood.functions.text import clean_text_expr, keyword_tokens, strip_ws, title_case

ALPHABET = st.sampled_from(list("abcXYZ é_-2 .:)!?'") + ["\t", "\n", "\x1c", "\x1f", "\x85", "\xa0", " ",
                                                        "　", "http", "www", "東", "🙂", "NYC", "don't"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(TEXTS)
def test_strip_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    rows = df.select("i", strip_ws(F.col("t")).alias("s")).orderBy("i").collect()
    assert [r.s for r in rows] == [t.strip() for t in texts]


# Text, what is left of it after cleaning, and its keywords.
EXAMPLES = [
    ("Great  park\tnear https://city.example/park?a=1 today", "Great park near today", ["great", "park", "near", "today"]),
    ("  see www.city.example\n\nnow ", "see now", ["see", "now"]),
    ("Don't miss NYC's caf\u00e9 :)", "Don't miss NYC's caf\u00e9 :)", ["don't", "miss", "nyc's", "caf"]),
    ("http", "http", ["http"]),
    ("ok a1b 12", "ok a1b 12", []),
    ("\u6771 \U0001f642\u00a0x", "\u6771 \U0001f642 x", []),
    ("", "", []),
]


def test_cleaned_text_and_keywords(spark):
    df = spark.createDataFrame([(i, e[0]) for i, e in enumerate(EXAMPLES)], "i long, t string")
    rows = df.select("i", clean_text_expr(F.col("t")).alias("c"), keyword_tokens(F.col("t")).alias("k")).orderBy("i").collect()
    assert [(r.c, r.k) for r in rows] == [e[1:] for e in EXAMPLES]


@SETTINGS
@given(st.lists(st.text(alphabet="abzAZ_29- .'ÉéΣσς\u00df東", max_size=12), min_size=1, max_size=25))
def test_title_case_matches_python(spark, names):
    # Community names are usually ASCII; the alphabet also probes Python's
    # context-sensitive casing (final sigma, sharp s) and uncased letters.
    df = spark.createDataFrame([(i, t) for i, t in enumerate(names)], "i long, t string")
    got = [r.c for r in df.select("i", title_case(F.col("t")).alias("c")).orderBy("i").collect()]
    assert got == [n.title() for n in names]


@SETTINGS
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40),
       st.sampled_from([0, 1, 3, 4]))
def test_python_round_matches_python(spark, values, digits):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, x double")
    got = [r.r for r in df.select("i", python_round(F.col("x"), digits).alias("r")).orderBy("i").collect()]
    assert got == [round(v, digits) + 0.0 for v in values]
