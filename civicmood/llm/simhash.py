"""Near-duplicate documents by SimHash fingerprints and a covering code.

Two fingerprints that differ in at most ``max_bits`` of 64 bits are linked.
Comparing every pair does not scale, so fingerprints meet at anchors, the code
words of a covering code:

* A pair within 5 bits differs in at most 2 bits in one of the two 32-bit halves,
  so some value lies within 1 bit of both halves.
* The binary Golay code covers every 23-bit value within radius 3, and the other 9
  bits of a half are kept as they are. Each half goes to the anchor of every value
  within 1 bit of it, that is, to all anchors within the radius plus that 1 bit.
  Every linked pair therefore shares an anchor: the search is exact.
* Each half has 2**21 anchors. A fingerprint goes to about 15 of them a half.

Fingerprints at an anchor are compared in blocks, and a block returns a spanning
forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmood.llm.common import byte_lengths, connected_components, slices, staged

GOLAY = 0b101011100011  # generator polynomial of the perfect (23, 12) code
BLOCK_ROWS = 4096  # fingerprints of one anchor that one block compares with one more block
BATCH_ROWS = 200_000


def fingerprint(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """SimHash of one text's word shingles, repeats included; 0 for no words.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.
    A text with fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts.tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in spans], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """One row (id, fp) per document, fp a 64-bit fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, lambda b: byte_lengths(b.column(1)), 16 << 20):
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in part.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(fps.view(np.int64))], ["id", "fp"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        run, f"id {id_type}, fp long")


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each single bit, and the error pattern of weight 0 to 3 for each remainder."""
    bits = []
    for i in range(23):
        value = 1 << i
        for j in range(22, 10, -1):
            if value >> j & 1:
                value ^= GOLAY << (j - 11)
        bits.append(value)
    errors = np.zeros(2048, np.int64)
    for i in range(23):
        for j in range(i, 23):
            for k in range(j, 23):
                errors[bits[i] ^ bits[j] ^ bits[k]] = 1 << i ^ 1 << j ^ 1 << k
    errors[0] = 0
    return np.array(bits), errors


def nearest_codeword(values: np.ndarray) -> np.ndarray:
    """The Golay code word within 3 bits of each 23-bit value."""
    bits, errors = _golay_tables()
    remainder = np.zeros(values.shape, np.int64)
    for i, rest in enumerate(bits):
        remainder ^= (values >> i & 1) * rest
    return values ^ errors[remainder]


def anchors_of(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of each fingerprint: (index of the fingerprint, anchor), without repeats."""
    flips = np.array([0] + [1 << i for i in range(32)])[:, None]
    rows, anchors = [], []
    for half in (0, 1):
        near = (fps >> (32 * half) & 0xFFFFFFFF)[None, :] ^ flips
        code = np.sort((near >> 23 << 23) | nearest_codeword(near & 0x7FFFFF), axis=0)
        new = np.ones(code.shape, bool)
        new[1:] = code[1:] != code[:-1]
        rows.append(np.nonzero(new)[1])
        anchors.append(code[new] | half << 32)
    return np.concatenate(rows), np.concatenate(anchors)


def spanning_links(groups: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same group within ``max_bits``, as a star forest.

    Rows are sorted by group. Each row is compared with every later row of its
    group; rows already in one tree add nothing.
    """
    root = np.arange(len(fps))
    first, step = np.arange(len(fps)), 1
    while len(first := first[first + step < len(fps)]) and len(first := first[groups[first] == groups[first + step]]):
        close = first[np.bitwise_count((fps[first] ^ fps[first + step]).view(np.uint64)) <= max_bits]
        a, b = root[close], root[close + step]
        while len(apart := np.flatnonzero(a != b)):
            low, high = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
            np.minimum.at(root, high, low)
            while not np.array_equal(up := root[root], root):
                root = up
            a, b = root[low], root[high]
        step += 1
    leaves = np.flatnonzero(root != np.arange(len(fps)))
    return fps[root[leaves]], fps[leaves]


def fingerprint_links(fps: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other."""
    if not 0 <= max_bits <= 5:
        raise ValueError("the anchors cover differences of 0 to 5 bits")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            rows, anchors = anchors_of(values)
            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(values[rows])], ["anchor", "fp"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 4), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)])
            if len(held) >= BATCH_ROWS:
                whole = np.flatnonzero((held[:, :3] != held[-1, :3]).any(axis=1))
                cut = whole[-1] + 1 if len(whole) else 0
                yield links(held[:cut])
                held = held[cut:]
        yield links(held)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        group = np.cumsum(np.concatenate(([0], (rows[1:, :3] != rows[:-1, :3]).any(axis=1)))) if len(rows) else rows[:, 0]
        a, b = spanning_links(group[: len(rows)], np.ascontiguousarray(rows[:, 3]), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    placed = fps.mapInArrow(place, "anchor long, fp long")
    # An anchor with many fingerprints is cut into blocks, and each pair of blocks is a group of its own.
    crowded = placed.groupBy("anchor").count().where(F.col("count") > BLOCK_ROWS).select(
        "anchor", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.coalesce("blocks", F.lit(1)))
    blocks = placed.join(crowded, "anchor", "left").select(
        "anchor", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)).alias("other"), "fp")
    blocks = blocks.select("anchor", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp")
    return blocks.repartition("anchor", "i", "j").sortWithinPartitions("anchor", "i", "j").mapInArrow(
        compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """One row per document: id, fp (signed long) and component, the smallest id reachable.

    Every row of ``docs`` returns one row. Null and blank texts have fingerprint 0
    and are linked like any other. Equal fingerprints are compared once, so groups
    of copies cost no more than one text. A null id keeps its row and never names
    a component that has another id; other columns of ``docs`` are ignored.
    """
    prints = staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = staged(prints.groupBy("fp").agg(F.min("id").alias("first")), "classes")
    roots = connected_components(fingerprint_links(classes.select("fp"), max_bits))
    classes = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = classes.groupBy("root").agg(F.min("first").alias("component"))
    return prints.join(classes.select("fp", "root").join(least, "root").select("fp", "component"), "fp").select(
        "id", "fp", "component")


def near_duplicates_job(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint in hex, component_id."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
