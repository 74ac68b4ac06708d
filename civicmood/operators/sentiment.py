"""Lexicon-and-rules sentiment scoring as DataFrame operations.

The method is the rule-based one of Hutto and Gilbert (ICWSM 2014): each token
found in a word-valence lexicon contributes its valence, adjusted by capitals,
degree words, negations, "least", and the contrast word "but"; the sum gains
emphasis from exclamation and question marks and is squashed into [-1, 1].
Positive, negative and neutral proportions come from the same contributions.

Plan: every text becomes a token array; ``transform`` pairs each token with the
three before it and the one after it, so that one ``explode`` gives each token
its context without a window. Only tokens found in the lexicon (a size-checked
broadcast join) go on to the rules and to a per-text aggregate, which is joined
back on the caller's key. When the input is already partitioned by that key
(as after the collection dedup), neither the aggregate nor the join shuffles.
No Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmood.functions.labels import VERY_NEGATIVE, VERY_POSITIVE, bucket_of, label_of
from civicmood.functions.numeric import python_round
from civicmood.functions.text import WS_RUN, clean_text_expr, strip_ws
from civicmood.operators.common import broadcast_if_small

# Degree words that raise the magnitude of the sentiment word after them.
BOOSTERS_UP = (
    "absolutely amazingly awfully completely considerable considerably decidedly deeply effing "
    "enormous enormously entirely especially exceptional exceptionally extreme extremely fabulously "
    "flipping flippin frackin fracking fricking frickin frigging friggin fully fuckin fucking fuggin "
    "fugging greatly hella highly hugely incredible incredibly intensely major majorly more most "
    "particularly purely quite really remarkably so substantially thoroughly total totally tremendous "
    "tremendously uber unbelievably unusually utter utterly very").split()

# Degree words that lower it.
BOOSTERS_DOWN = (
    "almost barely hardly kinda kindof kind-of less little marginal marginally occasional "
    "occasionally partly scarce scarcely slight slightly somewhat sorta sortof sort-of").split()

# Negation words; any word containing "n't" also negates.
NEGATIONS = (
    "aint arent cannot cant couldnt darent didnt doesnt ain't aren't can't couldn't daren't didn't "
    "doesn't dont hadnt hasnt havent isnt mightnt mustnt neither don't hadn't hasn't haven't isn't "
    "mightn't mustn't neednt needn't never none nope nor not nothing nowhere oughtnt shant shouldnt "
    "uhuh wasnt werent oughtn't shan't shouldn't uh-uh wasn't weren't without wont wouldnt won't "
    "wouldn't rarely seldom despite").split()


@dataclass(frozen=True)
class ScoringRules:
    """Constants of the scoring rules, kept together so they can be tuned."""

    booster_step: float = 0.293        # degree word effect
    caps_step: float = 0.733           # all-caps sentiment word, when only some words are all-caps
    negation_scalar: float = -0.74     # a negation within three words flips and damps
    distance_damping: tuple = (1.0, 0.95, 0.9)  # degree word 1, 2 or 3 words back
    but_before: float = 0.5            # words before the first "but"
    but_after: float = 1.5             # words after it
    never_so: float = 1.25             # "never so good", "so good"
    exclamation_step: float = 0.292
    exclamation_max: int = 4
    question_step: float = 0.18
    question_max: float = 0.96
    alpha: float = 15.0                # compound = s / sqrt(s * s + alpha)
    boosters_up: tuple = field(default=tuple(BOOSTERS_UP))
    boosters_down: tuple = field(default=tuple(BOOSTERS_DOWN))
    negations: tuple = field(default=tuple(NEGATIONS))


DEFAULT_RULES = ScoringRules()


def _is_upper(word: str, lowered: str) -> Column:
    """Python ``str.isupper()`` of a word given with its lower-case form: some cased character and none lower-case."""
    return (F.upper(word) == F.col(word)) & (F.col(lowered) != F.col(word))


# A token loses its leading and trailing ASCII punctuation when at least three
# characters remain, else it stays whole (this keeps ':)' and '<3'). Applied to
# the whole space-separated text at once: the core must start and end with a
# non-punctuation character and be three or more characters long.
STRIP_PUNCTUATION = r"(?<=^| )\p{Punct}*+([^ \p{Punct}][^ ]+?[^ \p{Punct}])\p{Punct}*+(?= |$)"
# An all-caps token: an upper-case letter and no lower-case or title-case one.
ALL_CAPS_TOKEN = r"(?<=^| )[^ \p{Ll}\p{Lt}]*\p{Lu}[^ \p{Ll}\p{Lt}]*(?= |$)"


def _in_list(col: str, words) -> Column:
    quoted = ", ".join("'" + w.replace("'", "''") + "'" for w in words)
    return F.expr(f"`{col}` IN ({quoted})")


def _booster(col: str, rules: ScoringRules) -> Column:
    """The degree-word step of a word, NULL if it is not a degree word (hash-set lookups)."""
    return (F.when(_in_list(col, rules.boosters_up), F.lit(rules.booster_step))
            .when(_in_list(col, rules.boosters_down), F.lit(-rules.booster_step)))


def _shifted(arr: str, k: int) -> Column:
    """Element i is ``arr[i - k]``; the first k are NULL, and the last k stand past the end of ``arr``."""
    return F.concat(F.array_repeat(F.lit(None).cast("string"), k), F.col(arr))


def tokenize_for_scoring(df: DataFrame, text_col: str) -> DataFrame:
    """Adds the per-text columns the rules need: words, counts, capitals, "but", punctuation.

    Every step is a whole-text expression that stays in generated code.
    """
    text = F.col(text_col)
    stripped = F.regexp_replace(F.trim(F.regexp_replace(text, WS_RUN, " ")), STRIP_PUNCTUATION, "$1")
    empty = F.array().cast("array<string>")
    st = F.col("_stripped")
    out = df.withColumn("_stripped", stripped).withColumns({
        "_words": F.when(st.isNull() | (st == ""), empty).otherwise(F.split(st, " ")),
        "_lower": F.when(st.isNull() | (st == ""), empty).otherwise(F.split(F.lower(st), " ")),
        "_caps": F.coalesce(F.size(F.regexp_extract_all(st, F.lit(ALL_CAPS_TOKEN), 0)), F.lit(0)),
        "_excl": F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))), F.lit(0)),
        "_qm": F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("?"), F.lit(""))), F.lit(0)),
    })
    out = out.withColumns({
        "_n": F.size("_words"),
        "_but": F.array_position("_lower", "but") - 1,
    })
    return out.withColumn("_cap_diff", (F.col("_caps") > 0) & (F.col("_caps") < F.col("_n"))).drop("_stripped")


def _token_contexts() -> Column:
    """Each token with the three words before it and the one after it.

    Zipping fills short arrays with NULL, so up to three elements without a token follow the last one.
    """
    nxt = F.slice("_lower", 2, F.size("_lower"))
    return F.arrays_zip(F.col("_words").alias("raw"), F.col("_lower").alias("w"),
                        _shifted("_lower", 1).alias("p1"), _shifted("_lower", 2).alias("p2"),
                        _shifted("_lower", 3).alias("p3"), _shifted("_words", 1).alias("r1"),
                        _shifted("_words", 2).alias("r2"), _shifted("_words", 3).alias("r3"),
                        nxt.alias("n1"))


def _negated(word: str, rules: ScoringRules) -> Column:
    return _in_list(word, rules.negations) | F.col(word).contains("n't")


def _caps_step(word: str, lowered: str, rules: ScoringRules) -> Column:
    """What an all-caps word adds to the size of ``_v``, when only some words are all-caps."""
    away = F.when(F.col("_v") > 0, F.lit(rules.caps_step)).otherwise(F.lit(-rules.caps_step))
    return F.when(F.col("_cap_diff") & _is_upper(word, lowered), away).otherwise(F.lit(0.0))


def _rule_valences(hits: DataFrame, rules: ScoringRules) -> DataFrame:
    """Apply the word-level rules to lexicon hits; adds the final ``_v``."""
    n = rules.negation_scalar
    p1, p2, p3 = F.col("p1"), F.col("p2"), F.col("p3")
    val = F.col("valence")

    # "no" before another lexicon word negates that word instead of scoring itself.
    v = F.when((F.col("w") == "no") & F.col("n1_in"), F.lit(0.0)).otherwise(val)
    no_before = F.coalesce((p1 == "no") | (p2 == "no") | ((p3 == "no") & p1.isin("or", "nor")), F.lit(False))
    hits = hits.withColumn("_v", F.when(no_before, val * n).otherwise(v))
    hits = hits.withColumn("_v", F.col("_v") + _caps_step("raw", "w", rules))

    prev = [("p1", "r1", F.col("p1_in")), ("p2", "r2", F.col("p2_in")), ("p3", "r3", F.col("p3_in"))]
    for k, (p_name, r, p_in) in enumerate(prev):
        p = F.col(p_name)
        cur = F.col("_v")
        # Each part stands once in the expression: copies in every branch would make the
        # generated method too long for the JVM to compile.
        sign = F.when(cur < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
        step = F.coalesce(_booster(p_name, rules) * sign + _caps_step(r, p_name, rules), F.lit(0.0))
        if k:
            step = step * rules.distance_damping[k]
        if k == 0:
            factor = F.when(_negated("p1", rules), n)
        elif k == 1:
            factor = (F.when((p2 == "never") & p1.isin("so", "this"), rules.never_so)
                      .when((p2 == "without") & (p1 == "doubt"), 1.0)
                      .when(_negated("p2", rules), n))
        else:
            factor = (F.when(((p3 == "never") & p2.isin("so", "this")) | p1.isin("so", "this"), rules.never_so)
                      .when((p3 == "without") & ((p2 == "doubt") | (p1 == "doubt")), 1.0)
                      .when(_negated("p3", rules), n))
        hits = hits.withColumn("_v", F.when(p.isNotNull() & ~p_in, (cur + step) * factor.otherwise(1.0)).otherwise(cur))

    least = (p1 == "least") & ~F.col("p1_in") & ~F.coalesce(p2.isin("at", "very"), F.lit(False))
    but = F.col("_but")
    return hits.withColumn("_v", F.col("_v") * F.when(least, n).otherwise(1.0)
                           * F.when((but >= 0) & (F.col("pos") < but), rules.but_before)
                           .when((but >= 0) & (F.col("pos") > but), rules.but_after).otherwise(1.0))


def score_text(df: DataFrame, text_col: str, key: list[str], lexicon: DataFrame,
               rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Adds ``pos``, ``neu``, ``neg`` (3 decimals) and ``compound`` (4 decimals).

    ``key`` must identify rows uniquely. Texts are split on white space;
    a text without tokens scores 0 on all four.
    """
    prepared = tokenize_for_scoring(df, text_col)
    # One size check; every lookup below reads the same (reused) broadcast.
    checked = broadcast_if_small(lexicon.select("term", "valence"))
    lex = checked.select(F.col("term").alias("w"), "valence")

    tokens = prepared.select(*key, "_cap_diff", "_but", F.posexplode(_token_contexts()).alias("pos", "t")) \
        .select(*key, "_cap_diff", "_but", "pos", "t.*")
    degree_words = list(rules.boosters_up) + list(rules.boosters_down)
    kind_of = (F.col("w") == "kind") & F.coalesce(F.col("n1") == "of", F.lit(False))
    tokens = tokens.where(F.col("w").isNotNull() & ~_in_list("w", degree_words) & ~kind_of)
    hits = tokens.join(lex, "w")
    for col_name in ("p1", "p2", "p3", "n1"):
        flag = checked.select(F.col("term").alias(col_name), F.lit(True).alias(col_name + "_found"))
        hits = hits.join(flag, col_name, "left")
    hits = hits.withColumns({c + "_in": F.col(c + "_found").isNotNull() for c in ("p1", "p2", "p3", "n1")})
    hits = _rule_valences(hits, rules)

    per_text = hits.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("pos", "_v"))).alias("_vs"))
    vs = F.col("_vs")
    per_text = per_text.select(
        *key,
        F.aggregate(vs, F.lit(0.0), lambda acc, x: acc + x["_v"]).alias("_sum"),
        F.aggregate(vs, F.lit(0.0), lambda acc, x: acc + F.when(x["_v"] > 0, x["_v"] + 1.0).otherwise(0.0)).alias("_pos_sum"),
        F.aggregate(vs, F.lit(0.0), lambda acc, x: acc + F.when(x["_v"] < 0, x["_v"] - 1.0).otherwise(0.0)).alias("_neg_sum"),
        F.size(F.filter(vs, lambda x: x["_v"] != 0)).alias("_polar"))

    out = prepared.join(per_text, key, "left")
    punct = (F.least(F.col("_excl"), F.lit(rules.exclamation_max)) * rules.exclamation_step
             + F.when(F.col("_qm") > 1, F.when(F.col("_qm") <= 3, F.col("_qm") * rules.question_step)
                      .otherwise(F.lit(rules.question_max))).otherwise(F.lit(0.0)))
    out = out.withColumns({"_punct": punct} | {c: F.coalesce(c, F.lit(0.0)) for c in ("_sum", "_pos_sum", "_neg_sum")})
    s, ps, ns, punct = F.col("_sum"), F.col("_pos_sum"), F.col("_neg_sum"), F.col("_punct")
    out = out.withColumns({
        "_s": F.when(s > 0, s + punct).when(s < 0, s - punct).otherwise(s),
        "_ps": F.when(ps > F.abs(ns), ps + punct).otherwise(ps),
        "_ns": F.when(ps < F.abs(ns), ns - punct).otherwise(ns),
        "_neu": (F.col("_n") - F.coalesce(F.col("_polar"), F.lit(0))).cast("double")})
    s = F.col("_s")
    out = out.withColumns({"_compound": F.greatest(F.lit(-1.0), F.least(F.lit(1.0), s / F.sqrt(s * s + rules.alpha))),
                           "_total": F.col("_ps") + F.abs(F.col("_ns")) + F.col("_neu")})
    has = F.col("_n") > 0
    out = out.withColumns({c: F.when(has, F.abs(F.col(c) / F.col("_total"))) for c in ("_ps", "_neu", "_ns")})
    out = out.withColumns({
        "pos": F.when(has, python_round(F.col("_ps"), 3)).otherwise(0.0),
        "neu": F.when(has, python_round(F.col("_neu"), 3)).otherwise(0.0),
        "neg": F.when(has, python_round(F.col("_ns"), 3)).otherwise(0.0),
        "compound": F.when(has, python_round(F.col("_compound"), 4)).otherwise(0.0)})
    helper = [c for c in out.columns if c.startswith("_") and c not in df.columns]
    return out.drop(*helper)


SENTIMENT_COLUMNS = ["positive", "neutral", "negative", "compound", "sentiment",
                     "sentiment_bucket", "text_length"]


def analyze_sentiment(df: DataFrame, text_col: str, key: list[str], lexicon: DataFrame,
                      very_positive: float = VERY_POSITIVE, very_negative: float = VERY_NEGATIVE,
                      rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Adds (or replaces) the seven sentiment columns, scoring ``text_col``.

    The text is cleaned of links and surplus white space first. Labels and
    buckets use the 4-decimal compound, before it is rounded to 3 for storage,
    so a stored 0.05 can be Neutral. NULL or blank text scores neutral 1 and
    Neutral. ``text_length`` counts code points of the uncleaned text, 0 if it is blank.
    """
    base = df.drop(*[c for c in SENTIMENT_COLUMNS if c in df.columns])
    text = F.col(text_col)
    blank = text.isNull() | (strip_ws(text) == "")
    scored = score_text(base.withColumn("_clean", clean_text_expr(text)), "_clean", key, lexicon, rules)
    c4 = F.col("compound")
    return scored.select(
        *base.columns,
        F.when(blank, 0.0).otherwise(F.col("pos")).alias("positive"),
        F.when(blank, 1.0).otherwise(F.col("neu")).alias("neutral"),
        F.when(blank, 0.0).otherwise(F.col("neg")).alias("negative"),
        F.when(blank, 0.0).otherwise(python_round(c4, 3)).alias("compound"),
        F.when(blank, "Neutral").otherwise(label_of(c4)).alias("sentiment"),
        F.when(blank, "Neutral").otherwise(bucket_of(c4, very_positive, very_negative)).alias("sentiment_bucket"),
        F.when(blank, 0).otherwise(F.length(text)).cast("long").alias("text_length"))
