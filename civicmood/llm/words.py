"""Words of many texts at once as arrays, and steps through many word sequences side by side."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civicmood.llm.common import ragged

BASE = np.uint64(0x100000001B3)
MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK_WORDS = 1 << 16


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


class Words:
    """The lower-case words (runs of letters) of an array of texts; a null text has none.

    ``codes`` holds the code points of all texts, ``starts`` and ``ends`` bound the words
    in it, ``counts`` is the number of words of each text, and ``begin`` the place of a
    word's text in ``codes``.
    """

    def __init__(self, texts: pa.Array):
        lower = pc.utf8_lower(pc.fill_null(texts, ""))
        self.codes = np.frombuffer("\n".join(lower.to_pylist()).encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(lower).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        letter = np.zeros(len(self.codes) + 2, np.int8)
        letter[1:-1] = _letters()[self.codes]
        edges = np.flatnonzero(np.diff(letter))
        self.starts, self.ends = edges[::2], edges[1::2]
        text_starts = np.cumsum(lengths) - lengths
        self.counts = np.diff(np.append(np.searchsorted(self.starts, text_starts), len(self.starts)))
        self.begin = np.repeat(text_starts, self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """64-bit hash of each word, made for a block of words at a time to bound the memory for their letters."""
        found = np.empty(len(self), np.uint64)
        for i in range(0, len(self), BLOCK_WORDS):
            found[i:i + BLOCK_WORDS] = self._hashes(self.starts[i:i + BLOCK_WORDS], self.ends[i:i + BLOCK_WORDS])
        return found

    def _hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = ends - starts
        at = ragged(starts, lengths)
        first = np.cumsum(lengths) - lengths
        powers = np.cumprod(np.full(int(lengths.max()), BASE))
        place = np.arange(len(at)) - np.repeat(first, lengths)
        return np.add.reduceat(self.codes[at] * powers[place], first) * MIX

    def heads(self, most: int, picked: np.ndarray, back: bool = False) -> list[np.ndarray]:
        """Hashes of the picked words' first (or last, with ``back``) 1, 2 .. ``most`` letters; a shorter word is hashed whole."""
        starts, ends = self.starts[picked], self.ends[picked]
        found, value = [], np.full(len(picked), 7 if back else 5, np.uint64)
        for n in range(most):
            at = ends - 1 - n if back else starts + n
            inside = at >= starts if back else at < ends
            letter = self.codes[np.where(inside, at, 0)].astype(np.uint64)
            value = np.where(inside, (value + letter) * MIX ^ value >> np.uint64(29), value)
            found.append(value)
        return found


class Sequences:
    """Sequences of different lengths, stored in a row, read one position of all at a time.

    Sequences are ordered by falling length, so those with a position t are always
    the first ones, and no padding is needed.
    """

    def __init__(self, counts: np.ndarray):
        order = np.argsort(-counts, kind="stable")
        self.order = order
        self.starts = (np.cumsum(counts) - counts)[order]
        self.longest = int(counts.max()) if len(counts) else 0
        self.active = np.searchsorted(-counts[order], -np.arange(self.longest), side="left")

    def forward(self) -> Iterator[np.ndarray]:
        for t in range(self.longest):
            yield self.starts[: self.active[t]] + t

    def backward(self) -> Iterator[np.ndarray]:
        for t in range(self.longest - 1, -1, -1):
            yield self.starts[: self.active[t]] + t


def sum_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of the values of each text."""
    sums = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]
