"""Test items inside training documents, by a MinHash containment search.

An item is found where a document contains 80 % or more of its 5-word shingles. The
Jaccard similarity of a short item and a long document is near zero whatever the
containment, so signatures of whole documents are of no use. Only the item is sketched:
its shingles with the smallest hashes. Items are partitioned by size, and the smallest
ones keep all shingles. A document that holds none of an item's sketch contains 80 % of
it with a probability under 0.2 ** 8. Documents that hold some are verified on the
shingles' own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmood.llm.common import join_keys, staged

SHINGLE_WORDS = 5
SKETCH = 8  # shingles kept of an item; twice as many for items of over 256 shingles


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles_of(words: str, join) -> Column:
    """``join`` of every 5 neighbouring words, or of all words where there are fewer; none without words."""
    word = F.col(words)
    return F.when(F.size(word) > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(word) - SHINGLE_WORDS, F.lit(0))),
        lambda i: join(*[F.get(word, i + k) for k in range(SHINGLE_WORDS)])))


def _joined(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Rows (doc_id, row_key, item_id, containment) for each document and item it contains.

    ``row_key`` hashes the document's id and text. An item of fewer than 5 words is
    found only in documents of the same words. Null or wordless texts and items are
    never found, and repeated rows each return theirs.
    """
    own = items.select("item_id", words_of(F.col("text")).alias("words")).select(
        "item_id", F.array_distinct(shingles_of("words", _joined)).alias("item_shingles"),
        F.sort_array(F.array_distinct(shingles_of("words", F.xxhash64))).alias("hashes")).where(F.size("hashes") > 0)
    own = staged(own.distinct(), "items")
    size = F.size("hashes")
    kept = F.when(size > 256, 2 * SKETCH).otherwise(SKETCH)
    sketch = staged(own.select("item_id", size.alias("size"), F.explode(F.slice("hashes", F.lit(1), kept)).alias("hash")), "sketches")
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text").where(F.col("text").isNotNull())
    windows = keyed.select("row_key", words_of(F.col("text")).alias("words")).select(
        "row_key", F.size("words").alias("n_words"), F.explode(shingles_of("words", F.xxhash64)).alias("hash"))
    met = windows.join(sketch, "hash").where(F.greatest(F.col("n_words") - SHINGLE_WORDS + 1, F.lit(1)) >= threshold * F.col("size"))
    candidates = staged(met.select("row_key", "item_id").distinct(), "candidates")
    texts = join_keys(keyed, staged(candidates.select("row_key").distinct(), "candidate_rows"), "row_key", "left_semi")
    texts = staged(texts.select("doc_id", "row_key", words_of(F.col("text")).alias("words")).select(
        "doc_id", "row_key", F.array_distinct(shingles_of("words", _joined)).alias("shingles")), "candidate_texts")
    share = F.size(F.array_intersect("item_shingles", "shingles")) / F.size("item_shingles")
    return texts.join(candidates, "row_key").join(own, "item_id").select(
        "doc_id", "row_key", "item_id", share.alias("containment")).where(F.col("containment") >= threshold)


def remove_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that contain no item, unchanged."""
    found = staged(find_items(docs, items, threshold).select("row_key").distinct(), "contaminated")
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))
    return join_keys(keyed, found, "row_key", "left_anti").select("doc.*")


def find_items_job(spark, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")).select(
        "doc_id", "item_id", "containment")
