"""Words of many texts at once."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from civicmood.llm import words


def test_hashing_many_words_takes_little_memory():
    found = words.Words(pa.array(["riverside market " * 100_000, "market"]))
    tracemalloc.start()
    hashes = found.hashes()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(hashes) == 200_001 and len(np.unique(hashes)) == 2 and hashes[-1] == hashes[1]
    assert peak < 30e6
