"""Byte-level BPE encoding and decoding with a published rank file.

Every batch of texts is split into pieces; only pieces not seen before by the worker
are encoded. They lie in padded matrices by length. In each round every row merges its
leftmost pair of minimum rank, rows without a pair left leave the matrix, and the
merged row closes its gap.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmood.llm.common import byte_lengths, ragged, slices

# The published split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)  # rank of a pair that never merges
SLICE_BYTES, SLICE_TOKENS = 1 << 20, 1 << 18
CACHED_PIECES = 150_000  # pieces a worker remembers; it starts anew beyond
MATRIX_CELLS = 1 << 21
LONG_PIECE = 512  # bytes from which a piece is merged by a queue, as rounds over a row cost its length squared


def read_ranks(path: str) -> bytes:
    """The rank file: one base64 token and its rank a line. Read on the driver, under 1 MB."""
    with open(path, "rb") as file:
        return file.read()


class Vocabulary:
    """Tokens by rank, and a hashed table of the pairs that merge."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.rank = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.size = max(self.rank.values()) + 1
        tokens = [b""] * self.size
        for token, rank in self.rank.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.single = np.array([self.rank[bytes([b])] for b in range(256)], np.int32)
        merges = {self.rank[t[:i]] * self.size + self.rank[t[i:]]: rank for t, rank in self.rank.items()
                  for i in range(1, len(t)) if t[:i] in self.rank and t[i:] in self.rank}
        keys, values = (np.fromiter(x, np.int64, len(merges)) for x in (merges.keys(), merges.values()))
        self.shift = np.uint64(64 - max(4, int(4 * len(merges)).bit_length()))
        self.keys = np.full((1 << 64 - int(self.shift)) + 1, -1, np.int64)
        self.values = np.full(len(self.keys), NONE, np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == -1)
            self.keys[slot[free]] = keys[free]
            put = self.keys[slot] == keys
            self.values[slot[put]] = values[put]
            keys, values, slot = keys[~put], values[~put], (slot[~put] + 1) % (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges to; NONE where it does not merge or a side is padding (-1)."""
        keys = np.where((left < 0) | (right < 0), -2, left.astype(np.int64) * self.size + right)
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.values[slot], NONE)
        open_ = np.nonzero((found != keys) & (found != -1) & (keys >= 0))
        keys, slot = keys[open_], slot[open_]
        while len(keys):
            slot = (slot + 1) % (len(self.keys) - 1)
            found = self.keys[slot]
            hit = found == keys
            out[tuple(x[hit] for x in open_)] = self.values[slot[hit]]
            on = ~hit & (found != -1)
            open_, keys, slot = tuple(x[on] for x in open_), keys[on], slot[on]
        return out

    def merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge rows of token ids padded with -1; yields (row numbers, finished rows)."""
        rows, ranks = np.arange(len(ids)), self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            done = best == NONE
            if done.any():
                yield rows[done], ids[done]
                rows, ids, ranks, at, best = rows[~done], ids[~done], ranks[~done], at[~done], best[~done]
                if not len(rows):
                    return
            width = np.arange(ids.shape[1] - 1)
            each = np.arange(len(rows))
            closed = np.take_along_axis(ids, width + (width > at[:, None]), axis=1)
            closed[each, at] = best
            if closed.shape[1] == 1:
                yield rows, closed
                return
            gap = width[:-1] + (width[:-1] >= at[:, None])
            ranks = np.take_along_axis(ranks, gap, axis=1)
            for side in (-1, 0):
                near = np.flatnonzero((at + side >= 0) & (at + side < ranks.shape[1]))
                where = at[near] + side
                ranks[near, where] = self.pair_ranks(closed[near, where], closed[near, where + 1])
            ids = closed

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, its pairs in a queue by rank and place."""
        ids = self.single[np.frombuffer(piece, np.uint8)]
        after, before = np.arange(1, len(ids) + 1).tolist(), np.arange(-1, len(ids) - 1).tolist()
        queue = [(r, i) for i, r in enumerate(self.pair_ranks(ids[:-1], ids[1:]).tolist()) if r != NONE]
        tokens, size = ids.tolist(), len(ids)
        heapify(queue)

        def rank(i: int) -> int | None:
            j = after[i]
            if tokens[i] < 0 or j >= size:
                return None
            start, stop = self.starts[tokens[i]], self.starts[tokens[j]]
            return self.rank.get(self.bytes[start:start + self.lengths[tokens[i]]].tobytes()
                                 + self.bytes[stop:stop + self.lengths[tokens[j]]].tobytes())

        while queue:
            best, i = heappop(queue)
            if rank(i) != best:
                continue
            j = after[i]
            tokens[i], tokens[j], after[i] = best, -1, after[j]
            if after[i] < size:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (new := rank(k)) is not None:
                    heappush(queue, (new, k))
        return np.array([t for t in tokens if t >= 0], np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and the number of ids of each piece."""
        found: list[np.ndarray | None] = [None] * len(pieces)
        whole = [self.rank.get(p) for p in pieces]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        lengths[[r is not None for r in whole]] = 0
        for i in np.flatnonzero(lengths > LONG_PIECE):
            found[i] = self.merge_long(pieces[i])
        low = 1
        while low < LONG_PIECE:
            bucket = np.flatnonzero((lengths > low) & (lengths <= 2 * low))
            low *= 2
            for start in range(0, len(bucket), MATRIX_CELLS // low):
                part = bucket[start:start + MATRIX_CELLS // low]
                ids = np.full((len(part), low), -1, np.int32)
                ids[np.arange(low) < lengths[part, None]] = self.single[
                    np.frombuffer(b"".join([pieces[i] for i in part]), np.uint8)]
                for rows, merged in self.merge_rows(ids):
                    for i, row, n in zip(part[rows].tolist(), merged, (merged >= 0).sum(axis=1).tolist()):
                        found[i] = row[:n]
        found = [np.array([r], np.int32) if r is not None else f for r, f in zip(whole, found)]
        return (np.concatenate(found) if found else np.empty(0, np.int32)), np.fromiter(map(len, found), np.int64, len(found))


@lru_cache(maxsize=1)
def _vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


class _Pieces:
    """Encoded pieces that a worker remembers from batch to batch."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.split = vocabulary, regex.compile(PATTERN).findall
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.counts = np.empty(0, np.int32), np.empty(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        split = [self.split(t) if t else [] for t in texts]
        if len(self.place) > CACHED_PIECES:
            self.forget()
        new = list({p for pieces in split for p in pieces}.difference(self.place))
        ids, counts = self.vocabulary.encode_pieces([p.encode() for p in new])
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        total = sum(map(len, split))
        at = np.fromiter((self.place[p] for pieces in split for p in pieces), np.int64, total)
        each = np.concatenate(([0], np.cumsum(self.counts[at])))
        ends = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))
        starts = np.cumsum(self.counts) - self.counts
        return self.ids[ragged(starts[at], self.counts[at])], np.diff(each[np.concatenate(([0], ends))])


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, ids array<int>) per document: its token ids, without special tokens.

    Null and empty texts give an empty array. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _Pieces(_vocabulary(ranks))
        for part in slices(batches, lambda b: byte_lengths(b.column(1)), SLICE_BYTES):
            ids, counts = pieces.encode(part.column(1).to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], ["id", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, ids array<int>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that the ids stand for, to rows of (id, ids); a null array gives no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabulary(ranks)
        for part in slices(batches, lambda b: b.column(1).value_lengths().fill_null(0).to_numpy(zero_copy_only=False), SLICE_TOKENS):
            lists = part.column(1)
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            text = words.bytes[ragged(words.starts[ids], words.lengths[ids])]
            ends = np.concatenate(([0], np.cumsum(words.lengths[ids])))[np.concatenate(([0], np.cumsum(counts)))]
            decoded = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text)])
            yield pa.RecordBatch.from_arrays([part.column(0), lists, decoded], ["id", "ids", "decoded"])

    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "ids").mapInArrow(run, f"id {kind}, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document its number of tokens and digests of its ids and of the text decoded from them."""
    found = decode(encode(docs, ranks), ranks)
    return found.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests_job(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes and decodes all documents with the multilingual vocabulary in ``tokenizer_dir`` (or TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken")))
