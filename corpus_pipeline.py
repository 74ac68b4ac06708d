"""Prepares a corpus of documents for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir), where ``docs`` has the columns of ``documents``
and ``data_dir`` holds the labels and benchmark tables. All but the last return the
columns of ``documents``; the last returns the tokens. Null and empty texts pass all
stages but count as copies of each other; further columns are dropped by the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmood.llm import bpe, decontaminate, lines, simhash, toxicity
from civicmood.llm.common import join_keys, staged

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without toxic words, by a model learned from the labelled ones."""
    whole = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = toxicity.fit_toxicity(whole, spark.read.parquet(f"{data_dir}/labels.parquet"))
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    toxic = toxicity.tag_toxicity(keyed, model, id_col="row_key").where("score >= 0.3").select(F.col("id").alias("row_key")).distinct()
    return join_keys(keyed, staged(toxic, "toxic"), "row_key", "left_anti").select(*COLUMNS)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with one line kept of each group of similar lines; those left without any text go."""
    left = lines.remove_repeated_lines(docs)
    return left.where((F.col("removed_lines") == 0) | (F.trim("text") != "")).select(*COLUMNS)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    found = simhash.near_duplicates(keyed.withColumn("own", F.struct("doc_id", "row_key")), id_col="own")
    others = staged(found.where("id <> component").select("id.row_key").distinct(), "near_duplicates")
    return join_keys(keyed, others, "row_key", "left_anti").dropDuplicates(["row_key"]).select(*COLUMNS)


def remove_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and a digest of the text that they decode to; none for a null or empty text.

    The ids are written before they are decoded, so that a task needs one Python worker
    at a time, and the result is written too, as staged writes keep the workers' batches small.
    """
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = bpe.decode(staged(bpe.encode(docs, ranks), "token_ids"), ranks)
    return staged(decoded.select(F.col("id").alias("doc_id"), "ids", F.size("ids").alias("n_tokens"),
                                 F.sha2("decoded", 256).alias("decoded_sha256")), "tokens")


STAGES = [("toxicity", reject_toxic), ("line dedup", remove_repeated_lines), ("near duplicates", remove_near_duplicates),
          ("decontamination", remove_contaminated), ("tokens", tokenize)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
