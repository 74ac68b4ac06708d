"""All stages of the corpus pipeline over a small corpus with planted and odd rows."""

from __future__ import annotations

import random
from hashlib import sha256

import corpus_pipeline

pick = random.Random(4)
WORDS = ["".join(pick.choices("abcdefgh", k=pick.randint(3, 9))) for _ in range(3000)]


def prose(words):
    return " ".join(pick.choices(WORDS, k=words))


def test_stages_remove_what_they_should(spark, tmp_path):
    clean = {i: prose(120) for i in range(40)}
    item, line, copied = prose(30), prose(20), prose(200)
    # Made up for the test: a marker word stands for toxic language.
    toxic = {100 + i: f"{prose(40)} vilewordish{'aeiou'[i % 5]} {prose(40)}" for i in range(40)}
    rows = [*clean.items(), *toxic.items(), (200, copied), (201, copied), (202, copied + " " + WORDS[0]), (203, f"{prose(80)} {item} {prose(80)}"),
            (204, f"{prose(60)}\n{line}"), (205, f"{prose(60)}\n{line}"), (300, None), (301, ""), (302, " \n "), (5, clean[5])]
    docs = spark.createDataFrame([(i, t, None, "s", None, "clash", 1) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, row_key string, _places long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in [*clean, *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(clean) | {200, 204, 205} <= set(kept) and not set(kept) & {201, 202, 203, *toxic}
    assert kept[7]["decoded_sha256"] == sha256(clean[7].encode()).hexdigest() and kept[7]["n_tokens"] == len(kept[7]["ids"]) > 0
    # Of the repeated line one stays.
    texts = {sha256(t.encode()).hexdigest() for t in (dict(rows)[205], dict(rows)[205].split("\n")[0])}
    assert kept[205]["decoded_sha256"] in texts - {sha256(dict(rows)[205].encode()).hexdigest()}


def test_every_stage_takes_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality long, toxic long").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.count() == 0 and found.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]


def test_one_line_stays_of_each_similar_pair_made_from_a_template(spark):
    def shingles(text):
        return {text[i:i + 8] for i in range(len(text) - 7)}

    shared, rows, alike = prose(33).split(), [], []
    for i in range(1200):
        line = [*shared[:15], *prose(8).split(), *shared[15:]]
        near = [*line[:5], "other", *line[6:28], prose(1), *line[29:]]
        a, b = " ".join(line), " ".join(near)
        rows += [(2 * i, a, "en", "a", len(a)), (2 * i + 1, b, "en", "a", len(b))]
        if len(shingles(a) & shingles(b)) >= 0.8 * len(shingles(a) | shingles(b)):
            alike.append({2 * i, 2 * i + 1})
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = {r["doc_id"] for r in corpus_pipeline.remove_repeated_lines(spark, docs, "").select("doc_id").collect()}
    assert len(alike) > 100 and not [pair for pair in alike if pair <= left]
