"""Merkle manifest of a table: one digest for all rows, and proofs for each.

Rows are the leaves of one tree for each group (such as a language), and the
groups' roots are the leaves of a last tree.  A node is the SHA-256 of the
two below it, or of one where a level ends.  Trees are cut into blocks of up
to 1024 leaves that tasks build and store on their own; the roots of the
blocks are the leaves of the next tier.

Inside a block nodes lie in the van Emde Boas order: the tree is split at half
its height, the upper half is stored first and then each lower subtree, all in
the same way.  Nodes on a path so lie close together at every scale, whatever
the size of a page or cache line.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcheck.operators.joins import join_lookup
from claimcheck.session import materialize

#: Halvings from a block's root to its leaves.
HEIGHT = 10
DIGEST_CHARS = 64
BLOCK = "tree string, block bigint, size bigint, root string, nodes binary"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """Digest of a row: every value with its length in bytes, nulls marked, so no two rows look alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t))
                             for t in texts]), 256)


@lru_cache(maxsize=None)
def places(levels: int) -> list[list[int]]:
    """Where the nodes of a tree with so many levels are stored: one list for each level, from the root."""
    if levels == 1:
        return [[0]]
    upper, lower = places(levels // 2), places(levels - levels // 2)
    first, size = 2 ** len(upper) - 1, 2 ** len(lower) - 1
    return upper + [[first + tree * size + at for tree in range(2 ** len(upper)) for at in level] for level in lower]


def block_height(size: int, tier: int) -> int:
    """Levels above the leaves in the blocks of a tree with ``size`` leaves."""
    width = -(-size // 2 ** (HEIGHT * tier))
    return min(HEIGHT, (width - 1).bit_length())


def build_block(leaves: list[str], height: int) -> str:
    """All nodes above and including ``leaves``, in storage order; missing ones are zeros."""
    nodes = ["0" * DIGEST_CHARS] * (2 ** (height + 1) - 1)
    for level in reversed(places(height + 1)):
        for at, node in zip(level, leaves):
            nodes[at] = node
        leaves = [digest("".join(leaves[i:i + 2])) for i in range(0, len(leaves), 2)]
    return "".join(nodes)


def path_up(nodes: str, leaf: int, leaves: int, height: int) -> list[str]:
    """The sibling at every level up to the block's root, after ``<`` or ``>``
    for its side; ``-`` stands for none."""
    path = []
    for level in reversed(places(height + 1)[1:]):
        other = leaf ^ 1
        at = level[other] * DIGEST_CHARS
        path.append(("<" if leaf & 1 else ">") + nodes[at:at + DIGEST_CHARS] if other < leaves else "-")
        leaf, leaves = leaf // 2, (leaves + 1) // 2
    return path


def fold(node: str, path: list[str]) -> str:
    """The root that ``node`` leads to with the siblings of ``path``."""
    for step in path:
        node = digest(step[1:] + node if step[0] == "<" else node + step[1:])
    return node


def number_rows(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with their place ``at`` in their tree, from 0, and the tree's ``size``.

    The rows are dealt by ranges and sorted within them; the ranges' counts
    then tell where each begins, so no task sees a whole tree.
    """
    dealt = materialize(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                        .select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("row")))
    before = Window.partitionBy(tree).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (dealt.groupBy(tree, "range").agg(F.count("*").alias("n"), F.min("row").alias("first"))
              .select(tree, "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("n").over(Window.partitionBy(tree)).alias("size")))
    return (join_lookup(dealt, ranges, [tree, "range"], "inner")
            .select(*rows.columns, (F.col("row") + F.col("shift")).alias("at"), "size"))


def _build_tier(nodes: DataFrame, tier: int) -> DataFrame:
    """One row for each block of ``nodes`` (tree, at, size, node)."""
    def build(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        size = rows.column("size")[0].as_py()
        stored = build_block(rows.column("node").to_pylist(), block_height(size, tier))
        return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "size": [size],
                         "root": [stored[:DIGEST_CHARS]], "nodes": [bytes.fromhex(stored)]})

    return materialize(nodes.select("tree", F.shiftright("at", HEIGHT).alias("block"), "at", "size", "node")
                       .groupBy("tree", "block").applyInArrow(build, BLOCK))


def build_tiers(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, tier by tier; the last has one block for each tree."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    tiers = [_build_tier(nodes, 0)]
    while largest > 2 ** (HEIGHT * len(tiers)):
        below = tiers[-1].select("tree", F.col("block").alias("at"), "size", F.col("root").alias("node"))
        tiers.append(_build_tier(below, len(tiers)))
    return tiers


class Manifest(NamedTuple):
    """Written tables: the numbered leaves, the blocks of the groups' trees and of the tree above them."""

    leaves: DataFrame
    groups: list[DataFrame]
    top: list[DataFrame]


def build_manifest(leaves: DataFrame, order: list[str]) -> Manifest:
    """Manifest of ``leaves``, which has the columns ``tree`` (a string, the
    group), ``node`` (the digest) and those that ``order`` names.

    Trees are ordered bytewise.  Leaves alike in ``order`` follow by digest,
    so the manifest doesn't depend on how the rows arrive.
    """
    numbered = materialize(number_rows(leaves, "tree", [*order, "node"]))
    groups = build_tiers(numbered)
    roots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("node"))
    top = build_tiers(number_rows(roots, "tree", ["group"]))
    return Manifest(numbered, groups, top)


def _paths(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, block, path) of the lowest blocks, from the paths ``above`` of each tree's root."""
    paths = above.select("tree", F.lit(0).cast("bigint").alias("block"), "path")
    for tier in range(len(tiers) - 1, 0, -1):
        paths = _expand(tiers[tier].join(paths, ["tree", "block"]), tier).withColumnRenamed("at", "block")
    return paths


def _expand(blocks: DataFrame, tier: int) -> DataFrame:
    """(tree, at, path) of every leaf in ``blocks``, which have the path of their root."""
    def expand(batches):
        for batch in batches:
            for row in batch.to_pylist():
                height = block_height(row["size"], tier)
                width = -(-row["size"] // 2 ** (HEIGHT * tier)) - (row["block"] << HEIGHT)
                leaves, stored = min(width, 1 << HEIGHT), row["nodes"].hex()
                yield pa.RecordBatch.from_pydict({
                    "tree": [row["tree"]] * leaves,
                    "at": [(row["block"] << HEIGHT) + i for i in range(leaves)],
                    "path": [path_up(stored, i, leaves, height) + row["path"] for i in range(leaves)]})

    return blocks.select("tree", "block", "size", "nodes", "path").mapInArrow(expand, "tree string, at bigint, path array<string>")


def check_leaves(manifest: Manifest, claimed: str = "claimed") -> DataFrame:
    """(the leaves' columns, subroot, root, proof_sha256, folded_root, verified) of every leaf.

    The leaves' column ``claimed`` holds the digest of the row as it is now.
    It is folded with the stored siblings, level by level up to the root, and
    verified tells whether that gives the manifest's root.  proof_sha256 is
    the digest of all siblings in that order.
    """
    spark = manifest.leaves.sparkSession
    root = manifest.top[-1].select("root")
    start = spark.createDataFrame([("", [])], "tree string, path array<string>")
    groups = number_rows(manifest.groups[-1].select(F.lit("").alias("all"), "tree", F.col("root").alias("subroot")), "all", ["tree"])
    upper = _expand(manifest.top[0].join(_paths(manifest.top, start), ["tree", "block"]), 0)
    above = materialize(groups.join(upper.select("at", "path"), "at").select("tree", "subroot", "path").crossJoin(root))
    blocks = (manifest.groups[0].select("tree", "block", "size", "nodes")
              .join(_paths(manifest.groups, above), ["tree", "block"]).join(above.drop("path"), "tree"))
    leaves = manifest.leaves.withColumn("block", F.shiftright("at", HEIGHT))
    kept = [f for f in manifest.leaves.schema if f.name not in ("at", "size")]
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept],
                        "subroot string, root string, proof_sha256 string, folded_root string, verified boolean"])

    def check(rows: pa.Table, stored: pa.Table) -> pa.Table:
        block = stored.to_pylist()[0]
        height, nodes = block_height(block["size"], 0), block["nodes"].hex()
        rest = "".join(step[1:] for step in block["path"])
        known: dict[str, str] = {}
        proofs, folded = [], []
        for at, node in zip(rows.column("at").to_pylist(), rows.column(claimed).to_pylist()):
            path = path_up(nodes, at - (block["block"] << HEIGHT), rows.num_rows, height)
            top = fold(node, path)
            if top not in known:
                known[top] = fold(top, block["path"])
            proofs.append(digest("".join(step[1:] for step in path) + rest))
            folded.append(known[top])
        out = rows.select([f.name for f in kept])
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array([block[name]] * len(folded)))
        return (out.append_column("proof_sha256", pa.array(proofs)).append_column("folded_root", pa.array(folded))
                .append_column("verified", pa.array([f == block["root"] for f in folded])))

    return leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(check, schema)


def document_leaves(docs: DataFrame, changed: Column, n_chars: Column) -> DataFrame:
    """(tree, doc_id, node, claimed) of documents: the digest of each row, and
    the one that it has where ``changed`` holds and its n_chars is another."""
    def leaf(count: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), count, F.col("text"))

    node = leaf(F.col("n_chars"))
    return docs.select(F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("tree"), "doc_id",
                       node.alias("node"), F.when(changed, leaf(n_chars)).otherwise(node).alias("claimed"))


def manifest_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Proof of every document, and whether it still holds once every seventh
    document's character count is off by one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = document_leaves(docs, tampered, F.col("n_chars") + 1)
    return (check_leaves(build_manifest(leaves, ["doc_id"])).withColumnRenamed("node", "leaf")
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"))
