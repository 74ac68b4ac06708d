"""Document quality: counting rules, then robust multivariate outliers per language and source.

Texts that pass the counting rules are described by a vector of transformed statistics.
Per language and source, the minimum covariance determinant is approached by
concentration steps: estimate center and covariance from the closest three quarters of
the documents, measure distances anew, repeat. Documents too far from the center by
their Mahalanobis distance are rejected. Small groups are measured by their language's
estimates, or else by those of all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmood.llm.common import SMALL_ROWS, staged

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
FEATURES = 4
CORE = 0.75  # share of a group that the estimates rest on
STEPS = 3
LEAST_ROWS = 100  # smaller groups have no reliable covariance of their own
SPREAD = (1.0, 0.05, 0.03, 0.05)  # usual deviations of x0 .. x3, for what a table of fewer rows cannot tell
MEDIAN = 3.357  # median of the chi-square distribution with 4 degrees of freedom
CUTOFF = 150.0  # squared distance, far beyond its 0.999999 quantile, as text statistics have long tails
RIDGE = 0.01
PRIOR = 60  # ordinary words added to each text's shares, so that one number in a short text is no outlier


def windows_of(words: str) -> Column:
    """Hashes of all 5-word windows, given the name of a column of words."""
    word = F.col(words)
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(word) - 5, F.lit(0))),
                       lambda i: F.xxhash64(*[F.get(word, i + k) for k in range(5)]))


def _covered(windows: Column) -> Column:
    """Words covered by repeated windows, from the windows' hashes in order."""
    order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def places(pairs: Column) -> Column:
        def again(x, k):
            return (F.get(pairs, k + 1)["h"].eqNullSafe(x["h"])) | ((k > 0) & (F.get(pairs, F.greatest(k - 1, F.lit(0)))["h"] == x["h"]))

        return F.sort_array(F.transform(F.filter(pairs, again), lambda x: x["i"]))

    def width(found: Column) -> Column:
        steps = F.transform(found, lambda p, k: F.least(F.lit(5), F.coalesce(F.get(found, k + 1) - p, F.lit(5))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    return F.get(F.transform(F.transform(F.array(order), places), width), F.lit(0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, the counts of each text and its vector x0 .. x3; a null text counts as empty.

    Words are runs of characters other than ASCII white space.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    words = docs.select("doc_id", "lang", "source", F.array_remove(F.split(F.translate(text, SPACES[1:], " " * 5), " "), "").alias("words"),
                        F.length(F.translate(text, SPACES, "")).alias("word_chars"),
                        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
                        F.length(F.regexp_replace(text, r"[\p{L}\s]+", "")).alias("others"), lines.alias("lines"))
    windows = words.withColumns({"n_words": F.size("words"), "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
                                 "different": F.size(F.array_distinct("words")),
                                 "windows": F.when(F.size("words") > 5, windows_of("words"))}).drop("words", "lines")
    repeated = F.size("windows") > F.size(F.array_distinct("windows"))
    count = F.greatest("n_words", F.lit(1))
    return windows.select(
        "doc_id", "lang", "source", F.col("n_words").cast("long").alias("n_words"), F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"), F.col("n_dup_lines").cast("long").alias("n_dup_lines"),
        F.when(repeated, _covered(F.col("windows"))).otherwise(0).cast("long").alias("n_repeat_words"),
        F.log1p(F.col("n_words").cast("double")).alias("x0"),
        F.log((F.col("word_chars") + 5 * PRIOR) / (count + PRIOR)).alias("x1"),
        (F.log1p(F.col("different").cast("double")) / F.log1p(count.cast("double"))).alias("x2"),
        F.sqrt((F.col("others") + PRIOR / 5) / (F.col("word_chars") + 5 * PRIOR)).alias("x3"))


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance ``d`` of z0 .. z3 by each group's estimates."""
    parts = [sum(F.col(f"w{i}{j}") * (F.col(f"z{j}") - F.col(f"m{j}")) for j in range(i + 1)) for i in range(FEATURES)]
    joined = rows.join(estimates, "group").withColumn("d", sum(p * p for p in parts))
    return joined.select(*rows.columns, "d")


def _whitened(moments: DataFrame) -> DataFrame:
    """Means m and the inverse w of the covariance's Cholesky factor, from means m and covariances c."""
    out = moments
    for i in range(FEATURES):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") + (RIDGE if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(RIDGE))) if i == j else rest / F.col(f"l{j}{j}"))
    for j in range(FEATURES):
        out = out.withColumn(f"w{j}{j}", 1 / F.col(f"l{j}{j}"))
        for i in range(j + 1, FEATURES):
            rest = sum(F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i))
            out = out.withColumn(f"w{i}{j}", -rest / F.col(f"l{i}{i}"))
    return out.select("group", *[f"m{i}" for i in range(FEATURES)], *[f"w{i}{j}" for i in range(FEATURES) for j in range(i + 1)])


def _measures(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which group's estimates judge each row, as (groups, group), and which rows each of them rests on, as (groups, group, own).

    Rows are judged by the first of their groups that has ``LEAST_ROWS`` rows, or else by
    the last one. ``own`` is the weight of its data, below 1 if it is small as well.
    """
    sizes = staged(rows.groupBy("groups").count(), "group_sizes")
    members = sizes.select("groups", "count", F.posexplode("groups").alias("level", "group"))
    totals = members.groupBy("group").agg(F.least(F.sum("count") / LEAST_ROWS, F.lit(1.0)).alias("own"))
    members = members.join(totals, "group")
    fit = (F.col("own") == 1) | (F.col("level") == F.size("groups") - 1)
    judges = staged(members.where(fit).groupBy("groups").agg(F.min_by("group", "level").alias("group")), "judging_groups")
    return judges, staged(members.join(judges.select("group").distinct(), "group", "left_semi").select("groups", "group", "own"), "resting_groups")


def robust_distances(rows: DataFrame) -> DataFrame:
    """Adds ``distance`` to rows of (groups, x0 .. x3): squared, scaled so that a group's median is that of a normal one.

    ``groups`` names the groups of a row from the narrowest to the one that holds all rows.
    """
    judges, rests = _measures(rows)
    few = judges.count() <= SMALL_ROWS

    def held(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if few else table

    x, z = [f"x{i}" for i in range(FEATURES)], [f"z{i}" for i in range(FEATURES)]
    known = rows.select("groups", *x).join(held(rests), "groups").drop("groups")
    quartiles = known.groupBy("group").agg(F.first("own").alias("own"), *[
        F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(f"q{i}") for i, c in enumerate(x)])
    scales = staged(quartiles.select("group", *[F.col(f"q{i}")[1].alias(f"q{i}") for i in range(FEATURES)], *[
        F.greatest(F.col("own") * (F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349 + (1 - F.col("own")) * SPREAD[i], F.lit(1e-3)).alias(f"s{i}")
        for i in range(FEATURES)]), "scales")
    scaled = [((F.col(f"x{i}") - F.col(f"q{i}")) / F.col(f"s{i}")).alias(f"z{i}") for i in range(FEATURES)]
    known = known.join(held(scales), "group").select("group", "own", *scaled)
    estimates = scales.select("group", *[F.lit(0.0).alias(f"m{i}") for i in range(FEATURES)], *[
        F.lit(float(i == j)).alias(f"w{i}{j}") for i in range(FEATURES) for j in range(i + 1)])
    own = F.first("own")
    for _ in range(STEPS):
        measured = _distance(known, held(estimates))
        edges = measured.groupBy("group").agg(F.percentile_approx("d", CORE).alias("edge"))
        core = measured.join(held(edges), "group").where(F.col("d") <= F.col("edge"))
        moments = core.groupBy("group").agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(z)], *[
            (own * F.covar_pop(z[i], z[j]) + (1 - own) * float(i == j)).alias(f"c{i}{j}") for i in range(FEATURES) for j in range(i + 1)])
        estimates = staged(_whitened(moments), "estimates")
    middle = _distance(known, held(estimates)).groupBy("group").agg(
        F.greatest(own * F.percentile_approx("d", 0.5) + (1 - own) * MEDIAN, F.lit(1e-6)).alias("middle"))
    last = staged(judges.join(estimates, "group").join(middle, "group").join(scales, "group").drop("group"), "estimates")
    judged = rows.join(held(last), "groups").select(*rows.columns, "middle", *scaled, *[c for c in last.columns if c[0] in "mw" and c != "middle"])
    parts = [sum(F.col(f"w{i}{j}") * (F.col(f"z{j}") - F.col(f"m{j}")) for j in range(i + 1)) for i in range(FEATURES)]
    return judged.select(*rows.columns, (sum(p * p for p in parts) * MEDIAN / F.col("middle")).alias("distance"))


def judge_quality(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed`` marks texts of fewer than 10 words or with over 20 % of their words
    in repeated windows; they are never kept and take no part in the estimates. Other
    documents are kept unless their distance exceeds ``cutoff``. Null languages and
    sources form groups of their own.
    """
    stats = text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    groups = F.array(F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang", F.lit("").alias("any"))), F.lit(""))
    stats = staged(stats.withColumn("groups", groups), "text_statistics")
    passed = robust_distances(stats.where(~F.col("base_failed")))
    judged = passed.withColumn("kept", F.col("distance") <= cutoff).unionByName(
        stats.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)}))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def judge_quality_job(spark, data_dir: str) -> DataFrame:
    """Quality verdict of every document."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
