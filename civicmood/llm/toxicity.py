"""Toxic spans by a linear-chain conditional random field over words.

The field has two states, clean and toxic. Labels exist for documents only, so the
labelled tokens it learns from are found first: a word start that occurs again and
again in toxic documents, in many different surroundings, and almost never in clean
ones marks its tokens. Forward-backward marginals then give each word a probability;
a document scores as its most probable toxic word, and words at 0.5 or more form the
spans returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmood.llm.common import byte_lengths, ragged, slices
from civicmood.llm.words import MIX, Sequences, Words

SLOTS = 1 << 17  # hashed word features
SLICE_BYTES, PIECE_BYTES = 4 << 20, 1 << 20  # text tagged together, and text split into words together
SEGMENT = 256  # training texts are cut into sequences of this many words
FIT_SEGMENTS = 1000  # sequences that the field is fitted to, picked evenly from the training texts
STEPS = 40
CLEAN_PER_TOXIC = 4


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each different word (itself, its first 3 to 6 letters, its last 3), and which of them each word is."""
    whole, picked, same = np.unique(words.hashes(), return_index=True, return_inverse=True)
    return np.stack([whole, *words.heads(6, picked)[2:], words.heads(3, picked, back=True)[2]], axis=1), same


def slots(hashes: np.ndarray) -> np.ndarray:
    """Places of hashed features in the table of weights."""
    return (hashes * MIX >> np.uint64(47)).astype(np.int32)


def forward_backward(evidence: np.ndarray, counts: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of the toxic state at each word: given the words up to it, and from the words after it.

    Their product is the odds of the word's marginal. ``evidence`` is each word's own
    score for toxic, that for clean being 0; ``move[i, j]`` scores going from state i to j.
    """
    paths, step = Sequences(counts), np.exp(move)
    own = np.exp(np.clip(evidence, -30, 30))
    ahead, behind = np.empty(len(own)), np.empty(len(own))
    state = None
    for at in paths.forward():
        if state is not None:
            state = state[: len(at)]
            state = own[at] * (step[0, 1] + state * step[1, 1]) / (step[0, 0] + state * step[1, 0])
        else:
            state = own[at]
        ahead[at] = state
    state = np.ones(len(counts))
    for at in paths.backward():
        behind[at] = now = state[: len(at)]
        now = own[at] * now
        state[: len(at)] = (step[1, 0] + now * step[1, 1]) / (step[0, 0] + now * step[0, 1])
    return ahead, behind


def marked_words(words: Words, toxic: np.ndarray, least_places: int = 8, least_docs: int = 3,
                 most_clean: float = 0.01) -> np.ndarray:
    """Which words their start, or the whole word, marks as toxic, given the label of each text.

    A start of 4 to 6 letters counts one place for each different word before it, so a
    passage copied from text to text counts once.
    """
    text = np.repeat(np.arange(len(toxic)), words.counts)
    starts, same = features(words)
    before = np.concatenate(([0], same[:-1]))
    clean = max(1, (toxic == 0).sum()) / max(1, toxic.sum())
    marked = np.zeros(len(words), bool)
    for column in (0, 2, 3, 4):
        names, part = np.unique(starts[:, column], return_inverse=True)
        part, size = part[same], len(names)
        places = np.unique((part * np.int64(len(starts)) + before)[toxic[text] == 1]) // len(starts)
        pairs = np.unique(part * np.int64(len(toxic)) + text)
        in_toxic = np.bincount(pairs // len(toxic), toxic[pairs % len(toxic)], size)
        in_clean = np.bincount(pairs // len(toxic), 1 - toxic[pairs % len(toxic)], size)
        good = (np.bincount(places, minlength=size) >= least_places) & (in_toxic >= least_docs) & (in_clean <= most_clean * clean * in_toxic)
        marked |= good[part]
    return marked & (toxic[text] == 1)


class ToxicityModel:
    """Feature weights and moves between the two states, fitted to labelled texts."""

    def __init__(self, texts: list[str], toxic: list[int]):
        self.weights, self.bias, self.move = np.zeros(SLOTS), -3.0, np.zeros((2, 2))
        words = Words(pa.array(texts, pa.string()))
        if not len(words):
            return
        state = marked_words(words, np.array(toxic, np.int64))
        counts = np.array([min(SEGMENT, n - at) for n in words.counts.tolist() for at in range(0, n, SEGMENT)], np.int64)
        picked = np.arange(0, len(counts), -(-len(counts) // FIT_SEGMENTS))
        used = ragged((np.cumsum(counts) - counts)[picked], counts[picked])
        table, same = features(words)
        self._fit(slots(table)[same[used]], counts[picked], state[used])

    def _fit(self, table: np.ndarray, counts: np.ndarray, state: np.ndarray) -> None:
        """Gradient ascent on the likelihood of the labelled sequences, with a step size for each weight."""
        inner = np.ones(len(table), bool)
        inner[np.cumsum(counts) - counts] = False
        inner = np.flatnonzero(inner)
        seen = np.bincount(2 * state[inner - 1] + state[inner], minlength=4).reshape(2, 2)
        squares, square_bias, square_move = np.full(SLOTS, 1e-2), 1e-2, np.full((2, 2), 1e-2)
        for _ in range(STEPS):
            evidence = self.weights[table].sum(axis=1) + self.bias
            ahead, behind = forward_backward(evidence, counts, self.move)
            odds = ahead * behind
            surplus = state - odds / (1 + odds)
            slope = np.bincount(table.ravel(), np.repeat(surplus, table.shape[1]), SLOTS) - 0.02 * self.weights
            before, after = ahead[inner - 1], np.exp(np.clip(evidence[inner], -30, 30)) * behind[inner]
            joint = np.exp(self.move).reshape(4, 1) * np.stack([np.ones(len(inner)), after, before, before * after])
            slope_move = seen - (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2) - 0.02 * self.move
            squares, square_bias, square_move = squares + slope**2, square_bias + surplus.sum() ** 2, square_move + slope_move**2
            self.weights += 0.5 * slope / np.sqrt(squares)
            self.bias += 0.5 * surplus.sum() / np.sqrt(square_bias)
            self.move += 0.5 * slope_move / np.sqrt(square_move)
        self.weights = self.weights.astype(np.float32)

    def evidence(self, words: Words) -> np.ndarray:
        """Each word's own log odds of toxic."""
        table, same = features(words)
        return (self.weights[slots(table)].sum(axis=1, dtype=np.float64) + self.bias)[same]


def tag_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, score, spans) per document.

    ``score`` is the highest probability of a word being toxic, 0 for a text without
    words. ``spans`` lists (start, end) character offsets of runs of words at 0.5 or
    more. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, lambda b: byte_lengths(b.column(1)), SLICE_BYTES):
            own, counts, bounds = [], [], []
            for piece in slices([part], lambda b: byte_lengths(b.column(1)), PIECE_BYTES):
                words = Words(piece.column(1))
                own.append(model.evidence(words))
                counts.append(words.counts)
                bounds.append(np.stack([words.starts - words.begin, words.ends - words.begin], axis=1))
            own, counts, bounds = map(np.concatenate, (own, counts, bounds))
            ahead, behind = forward_backward(own, counts, model.move)
            chance = ahead * behind / (1 + ahead * behind)
            score, full = np.zeros(len(counts)), np.flatnonzero(counts)
            score[full] = np.maximum.reduceat(chance, (np.cumsum(counts) - counts)[full]) if len(full) else 0
            toxic, text = np.flatnonzero(chance >= 0.5), np.repeat(np.arange(len(counts)), counts)
            new = np.ones(len(toxic), bool)
            new[1:] = (np.diff(toxic) > 1) | (np.diff(text[toxic]) > 0)
            first, last = toxic[new], toxic[np.append(new[1:], True)[: len(new)]]
            spans = pa.StructArray.from_arrays([pa.array(bounds[first, 0], pa.int32()), pa.array(bounds[last, 1], pa.int32())], ["start", "end"])
            ends = np.concatenate(([0], np.cumsum(np.bincount(text[first], minlength=len(counts)))))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(score), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)], ["id", "score", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, score double, spans array<struct<start:int,end:int>>")


def held_out(doc_id="doc_id"):
    """Whether a document is kept out of learning: its id's CRC-32 leaves 2 modulo 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_texts: int = 600) -> ToxicityModel:
    """Fits a model on up to ``toxic_texts`` toxic texts and four times as many clean ones, picked by a hash of the id."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = known.where("toxic = 1").orderBy(*order).limit(toxic_texts).union(
        known.where("toxic = 0").orderBy(*order).limit(CLEAN_PER_TOXIC * toxic_texts))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where(F.col("text").isNotNull()).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return ToxicityModel([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, labels: DataFrame, toxic_texts: int = 600, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold``) of every document."""
    found = tag_toxicity(docs, fit_toxicity(docs, labels, toxic_texts)).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_toxicity_job(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    return score_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
