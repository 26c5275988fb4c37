"""A Merkle manifest of a dataset: one root digest, and a short proof for every row.

Rows are the leaves of one binary hash tree per group; the groups' roots are the leaves of
a last tree, whose root stands for the whole dataset.  A digest is lower-case hex SHA-256
over the texts of what it covers.  An odd last node of a row of nodes is hashed alone.

**Storage.**  A tree is cut into aligned subtrees of ``HEIGHT`` levels.  Each is one row of
a table, its digests stored in van Emde Boas order: the upper half of the levels first, then
each subtree below it, every part laid out in the same way.  Nodes that a path visits one
after another so lie close together, whatever the size of a cache line or page.  Where a
node lies follows from its depth and place by arithmetic alone; no pointers are kept.

**Jobs.**  The roots of one tier of blocks are the leaves of the next, so a tree over any
number of rows is built in a few passes, each 256 times smaller than the one before.
Proofs are read downwards: a block adds its own siblings to the proof of its root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meridian.llm.ordering import with_positions
from meridian.session import cut_lineage, share_package

# Levels of hashing in one block: 256 leaves, and halves that split evenly down to one level.
HEIGHT = 8
PROOF_TYPE = "array<struct<before:string,after:string>>"
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
_DIGEST = "S64"


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: each value as its length in bytes, ``:`` and the value, ``-`` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    sized = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*sized), 256)


def address(depth: int, place: np.ndarray, rows: int) -> np.ndarray:
    """Where nodes lie in van Emde Boas order, in a tree of so many rows of nodes.

    ``depth`` counts from the root, ``place`` from the left of that row of nodes.
    """
    if rows == 1:
        return np.zeros_like(place)
    upper = rows // 2
    if depth < upper:
        return address(depth, place, upper)
    lower, below = rows - upper, depth - upper
    subtree, inside = place >> below, place & ((1 << below) - 1)
    return (1 << upper) - 1 + subtree * ((1 << lower) - 1) + address(below, inside, lower)


def build_block(leaves: list[bytes], levels: int) -> np.ndarray:
    """All digests of a subtree with so many levels of hashing; missing nodes are empty."""
    nodes = np.zeros((2 << levels) - 1, _DIGEST)
    width = len(leaves)
    nodes[address(levels, np.arange(width), levels + 1)] = leaves
    for depth in range(levels - 1, -1, -1):
        left = 2 * np.arange((width + 1) // 2)
        pairs = zip(nodes[address(depth + 1, left, levels + 1)].tolist(),
                    nodes[address(depth + 1, left + 1, levels + 1)].tolist())
        width = len(left)
        nodes[address(depth, np.arange(width), levels + 1)] = [
            hashlib.sha256(a + b).hexdigest().encode() for a, b in pairs]
    return nodes


def siblings(nodes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What stands before and after each leaf and its parents, from the leaves up."""
    levels = (len(nodes) + 1).bit_length() - 2
    before = np.zeros((len(place), levels), _DIGEST)
    after = np.zeros_like(before)
    for step, depth in enumerate(range(levels, 0, -1)):
        sibling = nodes[address(depth, place ^ 1, levels + 1)]
        right = (place & 1).astype(bool)
        before[right, step], after[~right, step] = sibling[right], sibling[~right]
        place = place >> 1
    return before, after


def _tier(nodes: DataFrame, height: int) -> DataFrame:
    """Blocks over nodes (tree, position, size, digest): (tree, block, size, nodes, root)."""
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        size = table.column("size")[0].as_py()
        levels = min(height, (size - 1).bit_length())
        built = build_block(table.column("digest").cast(pa.binary()).to_pylist(), levels)
        return table.slice(0, 1).select(["tree", "block", "size"]).append_column(
            "nodes", [[built.tobytes()]]).append_column("root", [[built[0].decode()]])

    keyed = nodes.select("tree", F.shiftright("position", height).alias("block"), "position", "size", "digest")
    schema = StructType([*keyed.select("tree", "block", "size").schema]).add("nodes", "binary").add("root", "string")
    return cut_lineage(keyed.groupBy("tree", "block").applyInArrow(build, schema))


def _tiers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Tiers of blocks up to the root of every tree."""
    tiers = []
    while not tiers or not nodes.isEmpty():
        tiers.append(_tier(nodes, height))
        leaves = 1 << height
        nodes = tiers[-1].where(F.col("size") > leaves).select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("size") / leaves).alias("size"),
            F.col("root").alias("digest"))
    return tiers


def _prove(nodes: DataFrame, blocks: DataFrame, height: int) -> DataFrame:
    """Add ``proof`` and ``subroot`` to nodes (tree, position, ...) from their blocks.

    ``blocks`` carry the ``proof`` of their own root and the ``subroot`` of their tree.
    """
    def extend(members: pa.Table, block: pa.Table) -> pa.Table:
        digests = np.frombuffer(block.column("nodes")[0].as_py(), _DIGEST)
        place = np.asarray(members.column("position")) & ((1 << height) - 1)
        upper = block.column("proof")[0].as_py()
        sides = []
        for own, name in zip(siblings(digests, place), ("before", "after")):
            shared = np.array([step[name] for step in upper], _DIGEST)
            steps = np.hstack([own, np.broadcast_to(shared, (len(place), len(shared)))])
            sides.append(pa.array(steps.ravel().tolist(), pa.binary()).cast(pa.string()))
        steps = pa.StructArray.from_arrays(sides, fields=list(_STEP))
        ends = np.linspace(0, len(steps), len(place) + 1).astype(np.int32)
        return (members.drop_columns(["block"]).append_column("proof", pa.ListArray.from_arrays(ends, steps))
                .append_column("subroot", pa.array(block.column("subroot").to_pylist() * len(place), pa.string())))

    schema = StructType([*nodes.schema, *StructType.fromDDL(f"proof {PROOF_TYPE}, subroot string")])
    keyed = nodes.withColumn("block", F.shiftright("position", height))
    needed = blocks.select("tree", "block", "nodes", "proof", "subroot")
    return keyed.groupBy("tree", "block").cogroup(needed.groupBy("tree", "block")).applyInArrow(extend, schema)


@dataclass
class Manifest:
    """The hash trees of a dataset.

    ``leaves`` are the rows given, with ``tree``, ``position`` and ``size``; ``tiers`` the
    blocks of the groups' trees from the leaves up; ``top`` those of the tree over the
    groups; ``root`` the digest of everything, null for a dataset without rows.
    """

    leaves: DataFrame
    tiers: list[DataFrame]
    subroots: DataFrame
    top: list[DataFrame]
    root: str | None
    height: int

    def blocks(self) -> DataFrame:
        """All stored blocks in one table, ready to be written beside the dataset."""
        out = None
        for part, tiers in (("groups", self.tiers), ("top", self.top)):
            for number, tier in enumerate(tiers):
                named = tier.select(F.lit(part).alias("part"), F.lit(number).alias("tier"),
                                    F.col("tree").getField("of").cast("string").alias("tree"), "block", "size", "nodes", "root")
                out = named if out is None else out.unionByName(named)
        return out

    def proofs(self) -> DataFrame:
        """The leaves with ``subroot``, ``root`` and ``proof``.

        A proof lists, from the leaf up to the root, the digests that stand before and after
        the node on its way, empty where there is none (see ``fold``).
        """
        at_root = F.array().cast(PROOF_TYPE)
        proven = _down(self.subroots, self.top, self.top[-1].select(
            "tree", at_root.alias("proof"), F.lit(None).cast("string").alias("subroot")), self.height)
        ends = proven.select(F.struct(F.col("group").alias("of")).alias("tree"), "proof", F.col("digest").alias("subroot"))
        return (_down(self.leaves, self.tiers, ends, self.height)
                .drop("tree", "position", "size").withColumn("root", F.lit(self.root)))


def _down(nodes: DataFrame, tiers: list[DataFrame], ends: DataFrame, height: int) -> DataFrame:
    """Carry the proofs ``ends`` (tree, proof, subroot) of the trees' roots down to ``nodes``."""
    above = None
    for number in range(len(tiers) - 1, -1, -1):
        tier = tiers[number]
        blocks = tier.where(F.col("size") <= 1 << height).join(ends, "tree")
        if above is not None:
            inner = above.select("tree", F.col("position").alias("block"), "proof", "subroot")
            blocks = blocks.unionByName(tier.join(inner, ["tree", "block"]))
        members = nodes if number == 0 else tiers[number - 1].where(F.col("size") > 1 << height).select(
            "tree", F.col("block").alias("position"))
        above = _prove(members, blocks, height)
    return above


def build_manifest(rows: DataFrame, digest: str, group: str, order: Sequence[str], height: int = HEIGHT) -> Manifest:
    """Build the hash trees over rows that carry their own digest.

    Within each value of ``group`` leaves ascend by ``order``, ties by digest; groups ascend
    by name.  Nulls come first, in both, and are a group like any other.  Repeated rows are
    leaves of their own.  Other columns are kept with the leaves, whatever their names.
    """
    share_package(rows.sparkSession)
    names = {c: f"_{i}" for i, c in enumerate(rows.columns)}
    plain = rows.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items()))
    placed = with_positions(plain, names[group], [names[c] for c in (*order, digest)])
    tree = F.struct(F.col(names[group]).alias("of")).alias("tree")
    leaves = cut_lineage(placed.select(tree, "position", "size", F.struct(*(F.col(n).alias(c) for c, n in names.items())).alias("row")))
    tiers = _tiers(leaves.select("tree", "position", "size", F.col(f"row.`{digest}`").alias("digest")), height)
    ends = None
    for tier in tiers:
        found = tier.where(F.col("size") <= 1 << height).select(
            F.lit(0).alias("all"), F.col("tree.of").alias("group"), F.col("root").alias("digest"))
        ends = found if ends is None else ends.unionByName(found)
    subroots = cut_lineage(with_positions(ends, "all", ["group"]).select(
        F.struct(F.col("all").alias("of")).alias("tree"), "position", "size", "group", "digest"))
    top = _tiers(subroots, height)
    last = top[-1].select("root").first()
    return Manifest(leaves, tiers, subroots, top, last and last["root"], height)


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof; equal to ``root`` if the row is unchanged."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
