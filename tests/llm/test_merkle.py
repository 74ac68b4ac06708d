"""Manifests against a tree built whole in plain Python, and single properties of versions."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from civicmood.llm import merkle
from civicmood.llm.merkle import Block, build_manifest, fold, row_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i:i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


def steps(tree, place):
    out = []
    for level in tree[:-1]:
        start = place // 8 * 8
        out.append(("".join(level[start:place]), "".join(level[place + 1:start + 8])))
        place //= 8
    return out


def expected(rows, later):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for g in order}
    trees = {g: levels([leaf(r) for r in members[g]]) for g in order}
    top = levels([trees[g][-1][0] for g in order])
    out = []
    for at, g in enumerate(order):
        for place, row in enumerate(members[g]):
            way = steps(trees[g], place) + steps(top, at)
            node = leaf(later(row))
            for before, after in way:
                node = digest(before + node + after)
            out.append((row[0], leaf(row), trees[g][-1][0], top[-1][0], digest("".join(a + b for a, b in way)), node, node == top[-1][0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels_in_block", [1, 4])
def test_manifest_equals_a_tree_built_whole(spark, levels_in_block):
    # With blocks of one level, most of the tree is built by the tables of nodes above them.
    langs = ["en"] * 600 + ["de"] * 65 + ["fr"] * 8 + [None] * 9 + ["", "é", "z", "Z", "a", "b"] + ["en"]
    rows = [(i * 7 % 1000, None if i % 5 == 0 else "s", lang, i, None if i % 9 == 0 else f"Text {i} é\n") for i, lang in enumerate(langs)]
    rows += [rows[3], rows[3], (None, None, "fr", None, None), (5, "s:1", "fr", 1, "")]
    docs = spark.createDataFrame([(*r, "clashing", 1) for r in rows], SCHEMA).repartition(6)

    def touched(r):
        return r[3] is not None and r[3] % 3 == 0 and r[4] is not None

    later = F.when((F.col("n_chars") % 3 == 0) & F.col("text").isNotNull(), row_digest(*[F.lower(c) if c == "text" else F.col(c) for c in merkle.FIELDS]))
    got = build_manifest(docs, later, block_levels=levels_in_block).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows, lambda r: (*r[:4], r[4].lower()) if touched(r) else r)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, None, None, None, None)], "doc_id long, source string, lang string, n_chars long, text string")
    row = build_manifest(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == digest("1:1----") and row.verified
    assert row.proof_sha256 == digest("")
    assert build_manifest(one.limit(0)).count() == 0


def test_a_version_shares_all_other_nodes():
    leaves = [digest(str(i)) for i in range(100)]
    old = Block(leaves, 3)
    new = Block([*leaves[:42], "changed", *leaves[43:]], 3)
    assert fold("changed", list(old.steps(42))) == new.top != old.top == fold(leaves[42], list(old.steps(42)))
    assert sum(a != b for x, y in zip(old.levels, new.levels) for a, b in zip(x, y)) == 4
