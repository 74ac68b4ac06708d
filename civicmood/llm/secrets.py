"""Secrets in documents: broad candidates, and a random forest that removes false positives.

Any run of 16 or more key characters with a digit is a candidate. The forest judges it
by length, character make-up and transitions, the share covered by dictionary words,
whether it lies in a path, and its neighbouring words, as learned from labelled findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmood.llm.common import staged

VALUE = r"[A-Za-z0-9_+/-]{16,}"
LAST_WORD = r"(?<!\p{L})(\p{L}++)[^\p{L}]*+$"
NUMBERS = ["length", "digits", "capitals", "changes", "different", "covered", "path"]


def find_candidates(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, place, value, before, after): candidates with their word number and neighbouring words.

    ``before`` is the nearest run of letters ahead of the value, be it in the same word
    (``password=...``) or one of the two before. A word without spaces inside, such as
    a link or minified JSON, has a candidate for each of its runs. Null texts have none.
    """
    words = docs.select("doc_id", F.split("text", r"\s+").alias("words"))
    word = F.col("words")
    hits = F.filter(F.sequence(F.lit(0), F.size(word) - 1), lambda i: (F.length(F.get(word, i)) >= 16) & F.get(word, i).rlike(r"\d") & F.get(word, i).rlike(VALUE))
    near = F.transform(hits, lambda i: F.struct(i.alias("place"), F.get(word, i).alias("own"), F.concat_ws(
        " ", F.when(i > 1, F.get(word, F.greatest(i - 2, F.lit(0)))), F.when(i > 0, F.get(word, F.greatest(i - 1, F.lit(0))))).alias("ahead"), F.get(word, i + 1).alias("next")))
    found = words.select("doc_id", F.explode(near).alias("c")).select(
        "doc_id", "c.*", F.regexp_extract_all("c.own", F.lit(f"({VALUE})"), F.lit(1)).alias("runs"), F.split("c.own", VALUE).alias("gaps"))
    # The last letters of the run before and the gap after it; where these have none, those of an earlier run.
    names = F.transform("runs", lambda _, i: F.regexp_extract(F.concat(F.coalesce(F.get("runs", i - 1), F.lit("")), F.get("gaps", i)), LAST_WORD, 1))
    found = found.withColumn("names", names)
    earlier = F.get(F.reverse(F.filter(F.slice("names", 1, F.col("i") + 1), lambda name: name != "")), F.lit(0))
    own = F.get("names", F.col("i"))
    found = found.select("*", F.posexplode("runs").alias("i", "value")).where(F.col("value").rlike(r"\d"))
    before = F.when(own != "", own).otherwise(F.coalesce(earlier, F.regexp_extract("ahead", LAST_WORD, 1)))
    return found.select("doc_id", "place", "value", F.lower(before).alias("before"),
                        F.lower(F.regexp_extract(F.coalesce("next", F.lit("")), r"(\p{L}+)", 1)).alias("after"))


def common_words(docs: DataFrame, least: int = 20) -> DataFrame:
    """The dictionary: lower-case words of 4 or more ASCII letters that occur ``least`` times in the corpus."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[a-z]{4,}"), F.lit(0))).alias("word"))
    return words.groupBy("word").count().where(F.col("count") >= least).select("word")


def _share(value: str, pattern: str) -> Column:
    return 1 - F.length(F.regexp_replace(value, pattern, "")) / F.length(value)


def describe(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Adds the numbers that the forest reads to rows with value, before and after."""
    values = found.select("value").distinct()
    parts = values.select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit(r"[a-z]{4,}"), F.lit(0))).alias("word"))
    covered = parts.join(dictionary, "word", "left_semi").groupBy("value").agg(F.sum(F.length("word")).alias("known"))
    return found.join(covered, "value", "left").withColumns({
        "length": F.length("value").cast("double"), "digits": _share("value", r"\d"), "capitals": _share("value", r"[A-Z]"),
        "changes": F.size(F.regexp_extract_all("value", F.lit(r"\d+|[a-z]+|[A-Z]+|[_+/-]+"), F.lit(0))) / F.length("value"),
        "different": F.size(F.array_distinct(F.split("value", ""))) / F.length("value"),
        "covered": F.coalesce(F.col("known") / F.length("value"), F.lit(0.0)), "path": F.col("value").rlike("/").cast("double")}).drop("known")


def train_filter(findings: DataFrame, dictionary: DataFrame, trees: int = 40, most_findings: int = 20_000, seed: int = 7) -> PipelineModel:
    """A forest fitted on labelled findings: value, before, after and label (1 for a secret), both labels present.

    At most about ``most_findings`` rows, picked by a hash of the value, take part.
    """
    total = max(findings.count(), 1)
    share = F.pmod(F.xxhash64("value", "before"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most_findings / total))
    rows = staged(describe(findings.where(share), dictionary).withColumn("label", F.col("label").cast("double")), "findings")
    hasher = FeatureHasher(inputCols=["before", "after"], outputCol="words", numFeatures=256)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed, featureSubsetStrategy="onethird", minInstancesPerNode=2)
    return Pipeline(stages=[hasher, VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features"), forest]).fit(rows)


def find_secrets(docs: DataFrame, findings: DataFrame, dictionary: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Every candidate of every document with its ``score`` and whether it is a ``secret``.

    The dictionary is taken from ``docs`` unless given. Repeated rows each return theirs.
    """
    dictionary = staged(common_words(docs) if dictionary is None else dictionary, "dictionary")
    found = staged(find_candidates(docs), "candidates")
    model = train_filter(findings, dictionary)
    scored = model.transform(describe(found, dictionary)).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "place", "value", "before", "after", "score", (F.col("score") >= threshold).alias("secret"))
