"""Token ids and decoded bytes against the tiktoken library."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
import tiktoken

from civicmood.llm import bpe

RANKS = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("library", pat_str=bpe.PATTERN, mergeable_ranks=bpe.Vocabulary(RANKS).rank, special_tokens={})


def texts():
    rng = np.random.default_rng(3)
    letters = list("abcdeffghhiijjkllmnooprsttuvwyzäéñß漢字かな  \n\t'.,!019🙂")
    return [None, "", " ", "a", "\n\n \n", "it's <|endoftext|> we'll", "x" * 3000, "-=" * 900, "ab" * 400 + "é" * 700,
            *("".join(rng.choice(letters, n)) for n in rng.integers(1, 4000, 60))]


def test_ids_and_bytes_equal_the_library(spark, library):
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(None, "again", "y"), (0, "again", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = bpe.decode(bpe.encode(df, RANKS), RANKS).collect()
    want = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows]
    assert sorted(map(str, want)) == sorted(str((r["id"], r["ids"], bytes(r["decoded"]))) for r in got)
    digest = {r["doc_id"]: r for r in bpe.token_digests(df, RANKS).collect() if r["doc_id"] == 7}[7]
    ids = library.encode_ordinary(rows[7][1])
    assert digest["n_tokens"] == len(ids)
    assert digest["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert digest["decoded_sha256"] == hashlib.sha256(rows[7][1].encode()).hexdigest()


def test_worker_forgets_pieces_beyond_its_bound(library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 3)
    pieces = bpe._Pieces(bpe.Vocabulary(RANKS))
    for _ in range(3):
        ids, counts = pieces.encode(["some words to forget", None, "again some words"])
        assert ids.tolist() == library.encode_ordinary("some words to forget") + library.encode_ordinary("again some words")
        assert counts.tolist()[1] == 0


def test_empty_table(spark):
    assert bpe.token_digests(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
