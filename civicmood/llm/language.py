"""Language of each stretch of a text, by Viterbi decoding over word scores.

A word's script leaves the languages that were seen in that script. Character n-gram
frequencies score the word in each of them. The best path through all words pays a
penalty for every change of language, so single odd words do not break a stretch, and a
quoted passage in another language does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmood.llm.common import byte_lengths, ragged, slices
from civicmood.llm.words import BASE, MIX, Sequences, Words, sum_by_text

# First code points of script ranges in rising order, by Unicode blocks.
SCRIPTS = [(0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
           (0x0600, "Arabic"), (0x0780, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other"),
           (0x0B80, "Tamil"), (0x0C00, "other"), (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"),
           (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
           (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other")]
STARTS = np.array([start for start, _ in SCRIPTS])
NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_OF = np.array([NAMES.index(name) for _, name in SCRIPTS])
SLOTS = 1 << 17  # hashed n-grams
FLOOR = -8.0  # the most that one word can speak against a language
SWITCH = 12.0  # penalty for a change of language, in the same natural-log units
SLICE_BYTES, PIECE_BYTES = 16 << 20, 4 << 20  # text decoded together, and text split into words together


def ngrams(words: Words, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character 2- to 4-grams of the picked words with their edges, and the number of each one's word."""
    lengths = (words.ends - words.starts)[picked] + 2
    ends = np.cumsum(lengths)
    codes = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    inner = np.ones(len(codes), bool)
    inner[ends - 1] = inner[ends - lengths] = False
    codes[inner] = words.codes[ragged(words.starts[picked], lengths - 2)]
    owner = np.repeat(np.arange(len(picked)), lengths)
    slots, owners, value = [], [], np.zeros(len(codes), np.uint64)
    for n in range(1, 5):
        value = value[: max(0, len(codes) - n + 1)] * BASE + codes[n - 1:]
        if n == 1:
            continue
        own = owner[: len(value)] == owner[n - 1:]
        slots.append(((value[own] + np.uint64(n)) * MIX >> np.uint64(47)).astype(np.int32))
        owners.append(owner[: len(value)][own])
    return np.concatenate(slots), np.concatenate(owners)


class LanguageModel:
    """N-gram log frequencies and scripts by language, from texts with their languages."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.languages = sorted(set(languages))
        counts = np.full((SLOTS, len(self.languages)), 0.5)
        scripts = np.zeros((len(NAMES), len(self.languages)))
        for text, language in zip(texts, languages):
            words, i = Words(pa.array([text], pa.string())), self.languages.index(language)
            counts[:, i] += np.bincount(ngrams(words, np.arange(len(words)))[0], minlength=SLOTS)
            scripts[:, i] += np.bincount(self.scripts_of(words), minlength=len(NAMES))
        self.log = np.log(counts / counts.sum(axis=0)).astype(np.float32)
        self.used = scripts > 0.01 * scripts.sum(axis=0)

    @staticmethod
    def scripts_of(words: Words) -> np.ndarray:
        """Script of each word's first letter."""
        return SCRIPT_OF[np.searchsorted(STARTS, words.codes[words.starts], side="right") - 1]

    def word_scores(self, words: Words) -> np.ndarray:
        """Log score of each word in each language, 0 for the best."""
        if not len(words) or not self.languages:
            return np.zeros((len(words), len(self.languages)), np.float32)
        _, picked, same = np.unique(words.hashes(), return_index=True, return_inverse=True)
        slots, owners = ngrams(words, picked)
        sums = np.stack([np.bincount(owners, self.log[slots, i], len(picked)) for i in range(len(self.languages))], axis=1)
        fits = self.used[self.scripts_of(words)[picked]]
        fits |= ~fits.any(axis=1, keepdims=True)
        # Overlapping n-grams repeat the same letters, which the mean over the three sizes makes up for.
        sums = np.where(fits, sums / 3, -np.inf)
        return np.maximum(sums - sums.max(axis=1, keepdims=True), FLOOR).astype(np.float32)[same]


def best_path(scores: np.ndarray, counts: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Language number of every word on the best path of its text."""
    paths = Sequences(counts)
    came = np.empty(scores.shape, np.int8)
    label = np.empty(len(scores), np.int8)
    stay = np.arange(scores.shape[1], dtype=np.int8)
    total = np.zeros((len(counts), scores.shape[1]), np.float32)
    for at in paths.forward():
        before = total[: len(at)]
        best = before.argmax(axis=1)
        moved = before[np.arange(len(at)), best][:, None] - switch
        came[at] = np.where(before >= moved, stay, best[:, None])
        total[: len(at)] = np.maximum(before, moved) + scores[at]
    now = total.argmax(axis=1).astype(np.int8)
    for at in paths.backward():
        label[at] = now[: len(at)]
        now[: len(at)] = came[at, now[: len(at)]]
    return label


def training_texts(docs: DataFrame, allowed, per_language: int) -> tuple[list[str], list[str]]:
    """Up to ``per_language`` texts of each language, picked by a hash of their ids."""
    known = docs.where(allowed & F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = known.select("lang", "doc_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    rows = known.join(picked.select("lang", "doc_id").distinct(), ["lang", "doc_id"], "left_semi").select("text", "lang").collect()
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def tag_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, language, share, spans) per document.

    ``spans`` lists (language, words) for each stretch in order. ``language`` is the one
    with the most letters and ``share`` its share of all letters. A null text or one
    without a letter gives ``und``, 0 and no span. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*model.languages, "und"]
        for part in slices(batches, lambda b: byte_lengths(b.column(1)), SLICE_BYTES):
            scores, counts, sizes = [], [], []
            for piece in slices([part], lambda b: byte_lengths(b.column(1)), PIECE_BYTES):
                words = Words(piece.column(1))
                scores.append(model.word_scores(words))
                counts.append(words.counts)
                sizes.append(words.ends - words.starts)
            scores, counts, sizes = map(np.concatenate, (scores, counts, sizes))
            label = best_path(scores, counts) if model.languages else np.zeros(len(scores), np.int8)
            by = np.stack([sum_by_text(np.where(label == i, sizes, 0), counts) for i in range(max(1, len(model.languages)))], axis=1)
            total = by.sum(axis=1)
            top = np.where(total > 0, by.argmax(axis=1), len(names) - 1)
            share = np.where(top < len(names) - 1, by.max(axis=1) / np.maximum(total, 1), 0.0)
            owner = np.repeat(np.arange(len(counts)), counts)
            first = np.flatnonzero(np.concatenate(([True], (label[1:] != label[:-1]) | (owner[1:] != owner[:-1])))[: len(label)])
            length = np.diff(np.append(first, len(label)))
            spans = pa.StructArray.from_arrays([pa.array([names[i] for i in label[first]], pa.string()), pa.array(length, pa.int32())], ["language", "words"])
            ends = np.concatenate(([0], np.cumsum(np.bincount(owner[first], minlength=len(counts)))))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([names[i] for i in top], pa.string()), pa.array(share, pa.float64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)], ["id", "language", "share", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, language string, share double, spans array<struct<language:string,words:int>>")


def predict_languages(docs: DataFrame, per_language: int = 400) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones.

    Documents whose CRC-32 of the id leaves 2 modulo 4 are held out of learning. The
    model is fitted on at most ``per_language`` texts of each language.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = tag_languages(docs, LanguageModel(*training_texts(docs, ~held_out, per_language)))
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("share").alias("score"))


def predict_languages_job(spark, data_dir: str) -> DataFrame:
    """Language of every document."""
    return predict_languages(spark.read.parquet(f"{data_dir}/documents.parquet"))
