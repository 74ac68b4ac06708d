"""A manifest of a dataset as a Merkle tree: one digest for all rows, and a proof for each.

Rows are leaves, in a tree of their own for each group; the roots of these trees are the
leaves of one more tree. Changing a row makes a new version of the tree that shares all
nodes but the row's ancestors, so a check of a changed row computes only these. Aligned
blocks of 4096 leaves are handled whole by one task each; the levels above them, of a
size smaller by that factor, are tables of nodes, and versions go on along them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmood.llm.common import staged

WIDTH = 8  # nodes that one parent joins
BLOCK_LEVELS = 4  # levels that one task builds over its block of leaves
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes before it and ``-`` for NULL, so that no two rows read alike."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Block:
    """A run of leaves with all levels above it, up to ``levels``."""

    def __init__(self, leaves: list[str], levels: int):
        self.levels = [leaves]
        for _ in range(levels):
            below = self.levels[-1]
            self.levels.append([_digest("".join(below[i:i + WIDTH])) for i in range(0, len(below), WIDTH)])
        self.siblings: dict[tuple[int, int], tuple[str, str]] = {}

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def steps(self, place: int) -> Iterator[tuple[str, str]]:
        """The digests before and after a leaf's ancestors in their runs, from the leaf up."""
        for depth, level in enumerate(self.levels[:-1]):
            if (depth, place) not in self.siblings:
                start = place // WIDTH * WIDTH
                self.siblings[depth, place] = "".join(level[start:place]), "".join(level[place + 1:start + WIDTH])
            yield self.siblings[depth, place]
            place //= WIDTH


def fold(leaf: str, steps: list[tuple[str, str]]) -> str:
    """The root of the version in which only this leaf differs: new ancestors, all other nodes shared."""
    return reduce(lambda node, step: _digest(step[0] + node + step[1]), steps, leaf)


def levels_of(count: Column) -> Column:
    """How many times ``count`` nodes are joined until one remains."""
    level, reach = F.lit(0), 1
    while reach < 1 << 60:
        level = level + (count > reach).cast("int")
        reach *= WIDTH
    return level


def number_rows(leaves: DataFrame) -> DataFrame:
    """Adds ``place``, from 0 in each tree by (doc_id, leaf), and the tree's ``height``, without a window over a whole tree.

    Rows are sorted in ranges and written; a place is that within its range plus the sizes of
    the ranges before it.
    """
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["tree", "doc_id", "leaf"]
    ranged = leaves.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    rows = staged(ranged, "ordered-leaves").withColumn("range", F.shiftright("row", 33))
    # One row for each tree and range that holds some of it.
    sizes = rows.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = staged(sizes.select("tree", "range", (before - F.col("first")).alias("shift"), levels_of(F.sum("n").over(tree)).alias("height")), "ranges")
    small = F.broadcast(sizes) if sizes.count() <= 1_000_000 else sizes
    return rows.join(small, ["tree", "range"]).select(*leaves.columns, (F.col("row") + F.col("shift")).alias("place"), "height")


def climb(nodes: DataFrame) -> DataFrame:
    """(tree, place, root, steps) of nodes (tree, place, digest, joins): their tree's root and the siblings on the way to it.

    ``joins`` is how many more times the nodes of a tree are joined. Every round joins one
    level, as a table an eighth the size of the last; the way down gives each node its
    parent's steps after its own.
    """
    levels = [staged(nodes, "nodes")]
    while not levels[-1].where("joins > 0").isEmpty():
        run = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda n: n["digest"])
        parents = levels[-1].where("joins > 0").groupBy("tree", F.floor(F.col("place") / WIDTH).alias("place"), (F.col("joins") - 1).alias("joins")) \
            .agg(run.alias("run")).withColumn("digest", F.sha2(F.array_join("run", ""), 256))
        levels.append(staged(parents, "nodes"))
    found = None
    for level, above in zip(reversed(levels), [None, *reversed(levels[1:])]):
        tops = level.where("joins = 0").select("tree", "place", F.col("digest").alias("root"), F.array().cast(STEPS).alias("steps"))
        if above is None:
            found = tops
            continue
        runs = above.select("tree", F.col("place").alias("parent"), "run").join(
            found.select("tree", F.col("place").alias("parent"), "root", "steps"), ["tree", "parent"])
        at = F.col("at")
        own = F.struct(F.array_join(F.slice("run", F.lit(1), at), "").alias("before"),
                       F.array_join(F.slice("run", at + 2, F.lit(WIDTH)), "").alias("after"))
        below = runs.select("*", F.explode(F.sequence(F.lit(0), F.size("run") - 1)).alias("at")).select(
            "tree", (F.col("parent") * WIDTH + at).alias("place"), "root", F.concat(F.array(own), "steps").alias("steps"))
        found = staged(below.union(tops), "paths")
    return found


def block_tops(leaves: DataFrame, block_levels: int) -> DataFrame:
    """(tree, place, digest, joins): the top node of every aligned block of leaves."""
    block = F.floor(F.col("place") / WIDTH ** block_levels).alias("place")
    rows = leaves.groupBy("tree", "height", block).agg(F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), "leaf"))).alias("rows"))
    nodes = F.transform("rows", lambda r: r["leaf"])
    rows = rows.select("tree", "place", "height", nodes.alias("nodes"))
    for level in range(block_levels):
        starts = F.sequence(F.lit(1), F.size("nodes"), F.lit(WIDTH))
        joined = F.transform(starts, lambda i: F.sha2(F.array_join(F.slice("nodes", i, F.lit(WIDTH)), ""), 256))
        rows = rows.withColumn("nodes", F.when(F.col("height") > level, joined).otherwise(F.col("nodes")))
    return rows.select("tree", "place", F.get("nodes", F.lit(0)).alias("digest"), F.greatest(F.col("height") - block_levels, F.lit(0)).alias("joins"))


def _prove(leaves: pa.Table, path: pa.Table, block_levels: int) -> pa.Table:
    """Proofs and checked versions for the leaves of one block, given the way from its top to the root."""
    leaves = leaves.sort_by("place")
    above = list(zip(path["before"][0].as_py(), path["after"][0].as_py()))
    rest = "".join(before + after for before, after in above)
    digests, root = leaves["leaf"].to_pylist(), path["root"][0].as_py()
    block = Block(digests, min(block_levels, leaves["height"][0].as_py()))
    proofs, roots = [], []
    for place, (leaf, later) in enumerate(zip(digests, leaves["later"].to_pylist())):
        steps = list(block.steps(place))
        proofs.append(_digest("".join(before + after for before, after in steps) + rest))
        roots.append(root if later in (None, leaf) else fold(later, steps + above))
    same = [found == root for found in roots]
    return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["leaf"], "subroot": [path["subroot"][0].as_py()] * len(leaves),
                     "root": [root] * len(leaves), "proof_sha256": proofs, "folded_root": roots, "verified": same})


def build_manifest(docs: DataFrame, later: Column | None = None, group_col: str = "lang", fields: tuple = FIELDS,
                   block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of ``docs``, and whether their rows still fit it.

    ``fields`` are the columns that a leaf covers; the first of them names a row. One row per
    document: doc_id, leaf, subroot (of its group), root, proof_sha256 (digest of all siblings
    on the way to the root), folded_root and verified. ``later`` is the ``row_digest`` of the
    row as found later, NULL if it was not touched: folded_root is the root of the version
    with only this leaf replaced, and verified tells whether it is still the root.

    A NULL group is a group of its own, before all others. NULL ids come first in their
    group, and rows of one id are ordered by digest. Other columns are ignored. An empty
    table gives no rows.
    """
    # Trees are named so that their order is that of the groups' UTF-8 bytes, with NULL first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    digests = docs.select(tree.alias("tree"), F.col(fields[0]).alias("doc_id"), row_digest(*[F.col(c) for c in fields]).alias("leaf"),
                          (F.lit(None).cast("string") if later is None else later).alias("later"))
    leaves = number_rows(staged(digests, "leaves"))
    within = climb(block_tops(leaves, block_levels))
    # One row per group: they are numbered in a single window.
    groups = within.where("place = 0").select("tree", F.col("root").alias("digest"))
    everyone = Window.orderBy("tree")
    groups = staged(groups.withColumn("place", (F.row_number().over(everyone) - 1).cast("bigint"))
                    .withColumn("joins", levels_of(F.count(F.lit(1)).over(Window.partitionBy()))), "groups")
    top = climb(groups.select(F.lit("").alias("tree"), "place", "digest", "joins")).select("place", "root", F.col("steps").alias("last"))
    top = groups.join(top, "place").select("tree", F.col("digest").alias("subroot"), "root", "last")
    steps = F.concat("steps", "last")
    paths = within.drop("root").join(top, "tree").select(
        "tree", F.col("place").alias("block"), "subroot", "root", F.transform(steps, lambda s: s["before"]).alias("before"),
        F.transform(steps, lambda s: s["after"]).alias("after"))
    kind = docs.schema[fields[0]].dataType.simpleString()
    blocks = leaves.withColumn("block", F.floor(F.col("place") / WIDTH ** block_levels))
    return blocks.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block")).applyInArrow(
        lambda rows, path: _prove(rows, path, block_levels), f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def check_manifest_job(spark, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which the texts of a third of them lost their capitals."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    touched = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return build_manifest(docs, F.when(touched, row_digest(*[text if c == "text" else F.col(c) for c in FIELDS])))
