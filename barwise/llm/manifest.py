"""A Merkle manifest of a document table: proof that a row is as it was recorded.

Every row is a leaf, the SHA-256 of its fields. The leaves of a language, in
order of their ids, are hashed in pairs up to the language's root; these roots
are hashed in the same way up to one root for the table. A node without a
partner is hashed alone.

To check a changed row, a parent keeps a copy of its hash state from before
each child. Hashing resumes from the copy that belongs to the changed child
and takes in the new digest and what stands to its right; what stands to the
left is in the state already.

The tree is built in blocks of ``2 ** BLOCK_LEVELS`` neighbouring nodes, each
in a task of its own: blocks of leaves, blocks of what these give, and so on.
No task sees a whole language.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from barwise.operators.grouping import spread_by
from barwise.session import fresh_dir

#: Fields of a row that its leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Levels of the tree that one task builds from a block of nodes.
BLOCK_LEVELS = 12

_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])
_PROOF = "array<struct<left string, right string>>"
_NODE = "tree long, at long, size long, digest string"


class Manifest(NamedTuple):
    """A recorded table: its root, its leaves and the way from each block of leaves to the root."""

    block_levels: int
    root: str | None  # null for an empty table
    leaves: DataFrame  # doc_id, leaf, subroot, tree, at, size
    paths: DataFrame  # tree, at (number of the block), proof


def leaf_digest() -> Column:
    """SHA-256 of a row's fields: each as its length in bytes, a colon and the value, or ``-`` for null."""
    parts = []
    for name in FIELDS:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _placed(rows: DataFrame, keys: list[str], path: str) -> DataFrame:
    """Add ``place``, each row's number in the order of ``keys`` over the whole table.

    Sorted partitions are written once; their sizes, one row each, give where each starts.
    """
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = rows.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_row", 33))
    sizes = rows.groupBy("_part").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    starts = sizes.select("_part", (before - F.shiftleft("_part", 33)).alias("_start"))
    placed = rows.join(F.broadcast(starts), "_part").withColumn("place", F.col("_row") + F.col("_start"))
    return placed.drop("_part", "_row", "_start")


def _parents(nodes: list[bytes]) -> tuple[list[list], list[bytes]]:
    """Hash states from before each child of every parent, and the parents' digests."""
    states, digests = [], []
    for i in range(0, len(nodes), 2):
        state, before = sha256(), []
        for child in nodes[i : i + 2]:
            before.append(state.copy())
            state.update(child)
        states.append(before)
        digests.append(state.hexdigest().encode())
    return states, digests


def _nodes(block: pa.Table) -> tuple[pa.Table, list[bytes]]:
    block = block.sort_by("at")
    return block, [digest.encode() for digest in block.column("digest").to_pylist()]


def _top(block: pa.Table) -> pa.Table:
    """The node that a block of nodes hashes to."""
    block, nodes = _nodes(block)
    for _ in range(block.column("levels")[0].as_py()):
        _, nodes = _parents(nodes)
    return pa.table([*(block.column(name)[:1] for name in ("tree", "block", "blocks")), [nodes[0].decode()]],
                    ["tree", "at", "size", "digest"])


def _blocks(nodes: DataFrame, block_levels: int) -> GroupedData:
    """Nodes by block, with the number of levels to build above them and of the tree's blocks."""
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    nodes = nodes.withColumns({
        "block": F.shiftright("at", block_levels),
        "blocks": F.shiftright(F.col("size") - 1, block_levels) + 1,
        "levels": F.least(height, F.lit(block_levels)),
    })
    return spread_by(nodes, "tree", "block").groupBy("tree", "block")


def _stages(leaves: DataFrame, block_levels: int, folder: str) -> list[DataFrame]:
    """Nodes of every ``block_levels``-th level, from the leaves up to one node for each tree."""
    spark, stages = leaves.sparkSession, [leaves]
    while (stages[-1].agg(F.max("size")).first()[0] or 1) > 1:
        path = f"{folder}{len(stages)}"
        _blocks(stages[-1], block_levels).applyInArrow(_top, _NODE).write.parquet(path)
        stages.append(spark.read.parquet(path))
    return stages


def _proof_columns(proofs: list[list[tuple]]) -> pa.ListArray:
    """Proofs as an array column; a step names the digest to the left or right, if any."""
    steps = [step for proof in proofs for step in proof]
    bounds = [0]
    for proof in proofs:
        bounds.append(bounds[-1] + len(proof))
    sides = [pa.array([step[side] for step in steps], pa.string()) for side in (0, 1)]
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(sides, fields=list(_STEP)))


def _block_levels(block: pa.Table, nodes: list[bytes]) -> list[tuple[list, list[bytes]]]:
    """Levels of a block from its nodes up: hash states of the parents, and the nodes below them."""
    levels = []
    for _ in range(block.column("levels")[0].as_py()):
        states, above = _parents(nodes)
        levels.append((states, nodes))
        nodes = above
    return levels


def _siblings(levels: list[tuple[list, list[bytes]]], at: int) -> list[tuple]:
    """Digests next to a node of a block and to its parents."""
    steps = []
    for _, nodes in levels:
        pair = at ^ 1
        digest = nodes[pair].decode() if pair < len(nodes) else None
        steps.append((digest, None) if at & 1 else (None, digest))
        at >>= 1
    return steps


def _extend(block: pa.Table, above: pa.Table) -> pa.Table:
    """Proofs of a block's nodes, from the one of the node that they hash to."""
    block, nodes = _nodes(block)
    levels = _block_levels(block, nodes)
    rest = [(step["left"], step["right"]) for step in above.column("proof")[0].as_py()]
    proofs = [_siblings(levels, i) + rest for i in range(len(nodes))]
    return pa.table([block.column("tree"), block.column("at"), _proof_columns(proofs)], ["tree", "at", "proof"])


def _by_block(paths: DataFrame) -> GroupedData:
    return spread_by(paths.withColumnRenamed("at", "block"), "tree", "block").groupBy("tree", "block")


def _down(stages: list[DataFrame], paths: DataFrame, block_levels: int) -> DataFrame:
    """Proofs of the nodes of the first stage, from those of the last one's."""
    for nodes in reversed(stages[:-1]):
        groups = _blocks(nodes, block_levels).cogroup(_by_block(paths))
        paths = groups.applyInArrow(_extend, f"tree long, at long, proof {_PROOF}")
    return paths


def build(docs: DataFrame, block_levels: int = BLOCK_LEVELS) -> Manifest:
    """Record a table with the columns of ``FIELDS``; further columns are not covered.

    Nulls are values of their own, also for the language, which then comes
    first. Rows with one id stand in the order of their leaves. An empty
    table has no root and no leaves.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "manifest")
    docs.select("doc_id", "lang", leaf_digest().alias("leaf")).write.parquet(f"{folder}/leaves")
    rows = _placed(spark.read.parquet(f"{folder}/leaves"), ["lang", "doc_id", "leaf"], f"{folder}/ordered")
    # A language's tree is known by the place of its first row, so trees stand in the order of languages.
    trees = rows.groupBy("lang").agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    trees = trees.withColumnRenamed("lang", "_lang")
    rows = rows.join(trees, F.col("lang").eqNullSafe(F.col("_lang")))
    rows.select("doc_id", "leaf", "tree", (F.col("place") - F.col("tree")).alias("at"), "size").write.parquet(
        f"{folder}/placed"
    )
    leaves = spark.read.parquet(f"{folder}/placed")
    lower = _stages(leaves.select("tree", "at", "size", F.col("leaf").alias("digest")), block_levels, f"{folder}/lower")
    subroots = lower[-1].select("tree", F.col("digest").alias("subroot"))
    count = subroots.count()
    linked = _placed(subroots, ["tree"], f"{folder}/subroots").select(
        F.lit(0).cast("long").alias("tree"), F.col("place").alias("at"), F.lit(count).cast("long").alias("size"),
        F.col("subroot").alias("digest"), F.col("tree").alias("language"),
    )
    upper = _stages(linked.drop("language"), block_levels, f"{folder}/upper")
    root = upper[-1].first()
    ends = upper[-1].select("tree", "at", F.array().cast(_PROOF).alias("proof"))
    roots = _down(upper, ends, block_levels).join(linked.select("at", "language"), "at")
    roots = roots.select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("at"), "proof")
    _down(lower[1:], roots, block_levels).write.parquet(f"{folder}/paths")
    leaves = leaves.join(subroots, "tree")
    return Manifest(block_levels, root and root["digest"], leaves, spark.read.parquet(f"{folder}/paths"))


def _fold(block: pa.Table, above: pa.Table) -> pa.Table:
    """Proofs of a block's leaves, and the root that each given leaf leads to."""
    block, nodes = _nodes(block)
    levels = _block_levels(block, nodes)
    rest = [(step["left"], step["right"]) for step in above.column("proof")[0].as_py()]
    # Above the block all leaves share their parents, whose states are made once.
    upper = [(sha256((left or "").encode()), (right or "").encode()) for left, right in rest]
    proofs, roots = [], []
    for i, given in enumerate(block.column("given").to_pylist()):
        proofs.append(_siblings(levels, i) + rest)
        if given is None:
            roots.append(None)
            continue
        digest, at = given.encode(), i
        for states, nodes in levels:
            state = states[at >> 1][at & 1].copy()
            state.update(digest)
            if not at & 1 and at + 1 < len(nodes):
                state.update(nodes[at + 1])
            digest, at = state.hexdigest().encode(), at >> 1
        for before, right in upper:
            state = before.copy()
            state.update(digest + right)
            digest = state.hexdigest().encode()
        roots.append(digest.decode())
    kept = block.select(["doc_id", "digest", "subroot"])
    return kept.append_column("proof", _proof_columns(proofs)).append_column("folded_root", pa.array(roots, pa.string()))


def verify(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Check a table against its manifest: one row for every recorded row.

    Returns doc_id, leaf, subroot, root and proof as recorded, ``folded_root``,
    the root that the row of ``docs`` with this id leads to, and ``verified``,
    whether it is the recorded one. A proof has a step for each level with the
    digest to the left or right, if any. Where ``docs`` lacks a row, the folded
    root is null and the row is not verified. Rows that were never recorded are
    not returned. Several rows with one id are compared in the order of their leaves.
    """
    same_id = Window.partitionBy("doc_id")
    now = docs.select("doc_id", leaf_digest().alias("given"))
    now = now.withColumn("copy", F.row_number().over(same_id.orderBy("given"))).withColumnRenamed("doc_id", "_id")
    then = manifest.leaves.withColumn("copy", F.row_number().over(same_id.orderBy("leaf", "tree", "at")))
    both = then.join(now, then["doc_id"].eqNullSafe(now["_id"]) & (then["copy"] == now["copy"]), "left")
    both = both.select("tree", "at", "size", F.col("leaf").alias("digest"), "doc_id", "subroot", "given")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    folded = _blocks(both, manifest.block_levels).cogroup(_by_block(manifest.paths)).applyInArrow(
        _fold, f"doc_id {id_type}, digest string, subroot string, proof {_PROOF}, folded_root string"
    )
    root = F.lit(manifest.root).cast("string")
    return folded.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"), "proof", "folded_root",
        F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"),
    )
