"""Ranked lexical search: the best documents for each of many queries, by rare shared terms.

Documents are scored where they lie. Each task takes its documents term by term for one
query after the other, the rarest term first, and keeps a running score for every document
met. Once the terms that are left could not lift a new document to the k-th best score
seen so far, only the documents already met are updated, so the scores returned are exact.
What the tasks find is small, k rows a query, and is ranked over all tasks at the end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmood.llm.common import ragged, slices, staged

# A term is a run of ASCII letters, digits and all characters beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
QUERY_BLOCK = 5000  # queries that a pass over the documents answers
TEXT_BYTES = 4 << 20  # text taken apart at once
SLICE_POSTINGS = 1 << 20  # terms of documents that are scored together
MERGE_PARTS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_TERM = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])
_BASE, _MIX = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def lower_ascii(text: str) -> str:
    """Only A to Z in lower case."""
    return text.translate({c: c + 32 for c in range(65, 91)})


def term_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the terms at the given places of UTF-8 bytes."""
    lengths = ends - starts
    if not len(lengths):
        return np.empty(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    letters = _LOWER[data[ragged(starts, lengths)]].astype(np.uint64) + np.uint64(1)
    mixed = np.add.reduceat(letters * powers[place], first) * _MIX
    return (mixed ^ mixed >> np.uint64(29)) * _MIX


def find_terms(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, hash) of every term of texts that lie end to end in ``data``, some megabytes at a time."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_TERM[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True  # a term ends with its text
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    part = np.concatenate(([0], np.flatnonzero(np.diff(ends // TEXT_BYTES)) + 1, [len(ends)]))
    for a, b in zip(part[:-1], part[1:]):
        yield np.searchsorted(bounds, starts[a:b], side="right") - 1, term_hashes(data, starts[a:b], ends[a:b])


def read_terms(docs: DataFrame, vocabulary: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """(id, size, terms, counts): each document's number of terms, and how often it holds those of the sorted ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, lambda b: pc.fill_null(pc.binary_length(b.column(1)), 0).to_numpy(zero_copy_only=False), TEXT_BYTES):
            texts = pc.fill_null(batch.column(1), "").cast(pa.large_string())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
            size, pairs = np.zeros(len(texts), np.int64), []
            for text, found in find_terms(data, offsets - offsets[0]):
                size += np.bincount(text, minlength=len(texts))
                at = np.minimum(np.searchsorted(vocabulary, found), max(0, len(vocabulary) - 1))
                known = vocabulary[at] == found if len(vocabulary) else np.zeros(len(found), bool)
                pairs.append(text[known] * np.int64(len(vocabulary)) + at[known])
            pairs, counts = np.unique(np.concatenate(pairs or [np.empty(0, np.int64)]), return_counts=True)
            text, term = np.divmod(pairs, max(1, len(vocabulary)))
            ends = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size), pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["id", "size", "terms", "counts"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id bigint, size bigint, terms array<int>, counts array<int>")


def document_frequencies(found: DataFrame, terms: int) -> np.ndarray:
    """The number of documents holding each term; each task counts its own documents first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["term", "n"])

    out = np.zeros(terms, np.int64)
    for row in found.select("terms").mapInArrow(run, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return out


class Best:
    """The ``k`` best documents of each query that a task has seen, equal scores by smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.ids = [np.empty(0, np.int64) for _ in range(queries)]
        self.scores = [np.empty(0, np.int64) for _ in range(queries)]

    def least(self, query: int) -> int:
        """The score that a new document has to reach to matter."""
        return int(self.scores[query][-1]) if len(self.scores[query]) == self.k else 1

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least(query)
        if good.any():
            ids, scores = np.concatenate((self.ids[query], ids[good])), np.concatenate((self.scores[query], scores[good]))
            order = np.lexsort((ids, -scores))[:self.k]
            self.ids[query], self.scores[query] = ids[order], scores[order]


def score_slice(ids: np.ndarray, lists: dict[int, tuple[np.ndarray, np.ndarray]], queries: list[np.ndarray], best: Best) -> None:
    """Scores some documents for all queries, term at a time.

    ``lists`` has, by term, the documents holding it and what it adds to each of their
    scores. The terms of a query come with the rarest first.
    """
    most = {term: int(gain.max()) for term, (_, gain) in lists.items()}
    for query, terms in enumerate(queries):
        terms = [t for t in terms.tolist() if t in lists]
        left = sum(most[t] for t in terms)
        scores, met = np.zeros(len(ids), np.int64), None
        for term in terms:
            docs, gain = lists[term]
            if met is None:
                # A new document can still get what is left, this term included.
                bar = best.least(query)
                if left >= bar and np.count_nonzero(scores) >= best.k:
                    bar = max(bar, int(np.partition(scores, -best.k)[-best.k]))
                if left < bar:
                    met = scores > 0
            if met is None:
                scores[docs] += gain
            else:
                known = met[docs]
                scores[docs[known]] += gain[known]
            left -= most[term]
        found = np.flatnonzero(scores)
        best.add(query, ids[found], scores[found])


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: (query, rank, id, score).

    Document ids are whole numbers. A document without an id counts in the statistics but is
    not returned; repeated ids are documents of their own. Queries with one id are one query
    with all their terms; a query without a term has no rows. A NULL text has no terms.
    Queries are answered in blocks of ``QUERY_BLOCK``, each in a pass over the documents.
    """
    spark = docs.sparkSession
    kind = queries.schema[query_id].dataType.simpleString()
    asked = queries.groupBy(query_id).agg(F.concat_ws(" ", F.collect_list(query_text)).alias("text")).orderBy(query_id).toLocalIterator()
    out = spark.createDataFrame([], f"query {kind}, rank int, id bigint, score bigint")
    while block := list(islice(asked, QUERY_BLOCK)):
        names = spark.createDataFrame([(i, r[0]) for i, r in enumerate(block)], f"number int, query {kind}")
        found = _rank_block(docs, [sorted(set(TERM.findall(lower_ascii(r["text"])))) for r in block], k, id_col, text_col)
        out = out.union(found.join(F.broadcast(names), "number").select("query", "rank", "id", "score"))
    return out


def _rank_block(docs: DataFrame, queries: list[list[str]], k: int, id_col: str, text_col: str) -> DataFrame:
    words = sorted({t for terms in queries for t in terms})
    encoded = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in encoded], dtype=np.int64)
    hashes = term_hashes(np.frombuffer(b"".join(encoded), np.uint8), ends - [len(w) for w in encoded], ends)
    vocabulary = np.sort(hashes)
    place = dict(zip(words, np.searchsorted(vocabulary, hashes).tolist()))

    found = staged(read_terms(docs, vocabulary, id_col, text_col), "document-terms")
    n, length = found.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    held = document_frequencies(found, len(vocabulary))
    weights = np.floor(1000 * np.log((2 * n + 2) / (2 * held + 1))).astype(np.int64)
    lists = [np.array(sorted((place[t] for t in terms), key=lambda t: (held[t], t)), np.int64) for terms in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(lists), k)
        for batch in slices(batches, lambda b: pc.list_value_length(b.column(2)).to_numpy(zero_copy_only=False) + 1, SLICE_POSTINGS):
            batch = batch.filter(pc.is_valid(batch.column(0)))
            counts = pc.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False)
            doc = np.repeat(np.arange(len(batch)), counts)
            term, tf = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            size = 50 + 50 * batch.column(1).to_numpy() * n // max(1, length or 0)
            gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * size[doc]))
            order = np.argsort(term, kind="stable")
            cuts = np.flatnonzero(np.diff(term[order])) + 1
            parts = zip(np.split(doc[order], cuts), np.split(gain[order], cuts))
            by_term = dict(zip(term[order][np.concatenate(([0], cuts))].tolist(), parts)) if len(term) else {}
            score_slice(batch.column(0).to_numpy(), by_term, lists, best)
        sizes = [len(x) for x in best.ids]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(lists)), sizes), pa.int32()), pa.array(np.concatenate(best.ids or [np.empty(0, np.int64)])),
             pa.array(np.concatenate(best.scores or [np.empty(0, np.int64)]))], ["number", "id", "score"])

    part = F.pmod(F.xxhash64("id"), F.lit(MERGE_PARTS))
    order = [F.col("score").desc(), F.col("id")]
    rows = found.select("id", "size", "terms", "counts").mapInArrow(run, "number int, id bigint, score bigint")
    # Parts of a query are cut to k rows each before they meet, however many tasks there were.
    rows = rows.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("number", "part").orderBy(*order))).where(F.col("rank") <= k)
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(*order))).where(F.col("rank") <= k).drop("part")


def search_documents_job(spark, data_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    found = rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
