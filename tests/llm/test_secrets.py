"""Candidates and verdicts on credentials made up for the test."""

from __future__ import annotations

import numpy as np

from civicmood.llm import secrets


def test_candidates_and_their_neighbours(spark):
    rows = [(1, 'set token = "0a1b2c3d4e5f60718293" now'), (2, "password=12345678abcdefgh"), (3, None), (4, ""), (5, "averylongwordwithoutdigits x")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"], r["place"], r["value"], r["before"], r["after"]) for r in secrets.find_candidates(df).collect())
    assert got == [(1, 3, "0a1b2c3d4e5f60718293", "token", "now"), (2, 0, "12345678abcdefgh", "password", "")]


def test_every_run_of_a_word_is_a_candidate(spark):
    first, second = "0a1b2c3d4e5f6071829300", "ff1b2c3d4e5f60718293aa"
    rows = [(1, f"https://api.example.com/services/payments/create?token={first}"), (2, f'{{"password":"{first}","commit":"{second}"}}'),
            (3, "see ids=1234567890123456,6543210987654321 there")]
    got = sorted((r["doc_id"], r["value"], r["before"], r["after"]) for r in secrets.find_candidates(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, first, "token", ""), (2, first, "password", ""), (2, second, "commit", ""),
                   (3, "1234567890123456", "ids", "there"), (3, "6543210987654321", "ids", "there")]


def test_held_out_findings(spark):
    rng = np.random.default_rng(0)

    def value():
        return "".join(rng.choice(list("0123456789abcdef"), 24)) + "0a"

    kinds = [("token", 1), ("password", 1), ("commit", 0), ("checksum", 0)]
    texts = [(i, f"the {kinds[i % 4][0]} = {value()} here", kinds[i % 4][1]) for i in range(240)]
    docs = spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string")
    found = secrets.find_candidates(docs.where("doc_id < 160"))
    labelled = found.selectExpr("value", "before", "after", "int(before in ('token', 'password')) as label")
    got = secrets.find_secrets(docs, labelled).where("doc_id >= 160").collect()
    assert len(got) == 80
    assert sum(r["secret"] == bool(texts[r["doc_id"]][2]) for r in got) >= 76
    assert secrets.find_secrets(docs.limit(0), labelled).count() == 0
