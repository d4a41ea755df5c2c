"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Each row is a leaf; the leaves of a language form a binary tree, and the roots of
these trees form one more.  Trees can have billions of leaves, so they are worked
off by time-forward processing: nodes are numbered level by level, each node
sends its digest to its parent, and a priority queue ordered by these numbers
hands every node its children's digests when its turn comes.  A second sweep, in
reverse order, hands each node the part of the proof that lies above it.

The queue reaches beyond one task.  A task sweeps a block, which is a subtree of
at most ``2 ** block_levels`` leaves; what its topmost node sends is written out,
and Spark groups these messages into the blocks of the next sweep.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import saved

#: Levels of the trees that one task sweeps at a time.
BLOCK_LEVELS = 10
#: Columns that a leaf covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")

#: A node's number in its tree, and the digests beside its way to the root of all.
PROOF = ["tree string", "place long", "siblings string"]
#: The place of a node's tree among all trees, their number, and the tree's own root.
TREE = ["top_place long", "trees long", "subroot string"]


def digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(columns: dict[str, Column]) -> Column:
    """The digest of a row: each value behind its length in bytes, ``-`` for null."""
    texts = [columns[c].cast("string") for c in COVERED]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _levels_up(size: int, block_levels: int) -> int:
    """Levels between the nodes of a tree, ``size`` on this level, and the top of their blocks."""
    return min(block_levels, (size - 1).bit_length())


def sweep_up(digests: list[str], levels: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """The digest of a block's topmost node; and each inner node's level, place and children's digests, in the order of the sweep."""
    if not levels:
        return digests[0], []
    queue = [(1, place >> 1, place & 1, d) for place, d in enumerate(digests)]
    heapify(queue)
    swept = []
    while True:
        level, place, _, first = heappop(queue)
        children = [first]
        while queue and queue[0][:2] == (level, place):
            children.append(heappop(queue)[3])
        swept.append((level, place, children))
        node = digest(children)
        if level == levels:
            return node, swept
        heappush(queue, (level + 1, place >> 1, place & 1, node))


def sweep_down(swept: list[tuple[int, int, list[str]]], above: str, leaves: int) -> list[str]:
    """For each leaf of a block, its siblings' digests from its own level up to the root, given those above the block."""
    waiting = {(swept[-1][0], 0): above} if swept else {(0, 0): above}
    for level, place, children in reversed(swept):
        suffix = waiting.pop((level, place))
        for side in range(len(children)):
            waiting[level - 1, 2 * place + side] = "".join(children[:side] + children[side + 1:]) + suffix
    return [waiting[0, place] for place in range(leaves)]


def fold(leaf: str, siblings: str, path: list[tuple[int, int]]) -> str:
    """The root that a leaf and its siblings lead to; ``path`` has its place and the number of leaves, per tree."""
    at = 0
    for place, size in path:
        while size > 1:
            parts = [leaf]
            if place ^ 1 < size:
                parts.insert(1 - (place & 1), siblings[at: at + 64])
                at += 64
            leaf, place, size = digest(parts), place >> 1, (size + 1) >> 1
    return leaf


def _numbered(nodes: DataFrame, order: list[str], name: str) -> DataFrame:
    """``nodes`` with each one's ``place`` in its ``tree`` and the tree's ``size``, without one task per tree.

    Rows are dealt out in ranges of (tree, ``order``) and numbered as they are
    written; a table of one row per tree and range holds where each range starts.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = saved(ranged.withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftright("at", 33).alias("part")
    parts = ranged.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return ranged.withColumn("part", part).join(starts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _block_top(nodes: pd.DataFrame, block_levels: int) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    size, place = int(nodes["size"].iloc[0]), int(nodes["place"].iloc[0])
    top, _ = sweep_up(nodes["digest"].tolist(), _levels_up(size, block_levels))
    return pd.DataFrame({"tree": nodes["tree"].iloc[:1], "size": [(size - 1 >> block_levels) + 1], "place": [place >> block_levels], "digest": [top]})


def raised(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> tuple[list[DataFrame], DataFrame]:
    """The block tops of each sweep, the given leaves first, and ``tree, digest`` of each tree's root."""
    block = F.shiftright("place", block_levels).alias("block")
    sweeps, nodes = [], leaves.select("tree", "size", "place", "digest")
    while not nodes.where("size > 1").isEmpty():
        sweeps.append(nodes)
        nodes = saved(nodes.groupBy("tree", block).applyInPandas(
            lambda block: _block_top(block, block_levels), "tree string, size long, place long, digest string"), "block-tops")
    return sweeps, nodes.select("tree", "digest")


def _proofs(nodes: pd.DataFrame, above: pd.DataFrame, block_levels: int) -> pd.DataFrame:
    """The nodes of one block, each with its siblings up to the root of all, and with what else is known of its tree."""
    nodes = nodes.sort_values("place")
    _, swept = sweep_up(nodes["digest"].tolist(), _levels_up(int(nodes["size"].iloc[0]), block_levels))
    nodes["siblings"] = sweep_down(swept, above["siblings"].iloc[0], len(nodes))
    return nodes.assign(**{c: above[c].iloc[0] for c in above.columns if c not in nodes})


def _lowered(nodes: DataFrame, above: DataFrame, block_levels: int, columns: list[str], finish: Callable[[pd.DataFrame], pd.DataFrame] = lambda rows: rows) -> DataFrame:
    """Hand the proofs of the blocks' tops (``above``) down to the ``nodes`` of each block."""
    names = [c.split()[0] for c in columns]
    grouped = nodes.groupBy("tree", F.shiftright("place", block_levels).alias("block")).cogroup(above.groupBy("tree", F.col("place").alias("block")))
    return grouped.applyInPandas(lambda left, right: finish(_proofs(left, right, block_levels))[names], ", ".join(columns))


def _verified(rows: pd.DataFrame) -> pd.DataFrame:
    """The digest of each leaf's proof, and the root that its row leads to as it is now."""
    rows["proof_sha256"] = [digest([s]) for s in rows["siblings"]]
    rows["folded_root"] = [fold(leaf, siblings, [(place, size), (top, trees)]) for leaf, siblings, place, size, top, trees in zip(
        rows["current"], rows["siblings"], rows["place"], rows["size"], rows["top_place"], rows["trees"])]
    return rows


def merkle_manifest(docs: DataFrame, current: dict[str, Column] | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for each row of ``docs``.

    ``current`` has columns of the rows as they are found when the proofs are
    checked, where they differ from the originals.  ``folded_root`` is the root
    that such a row and the original siblings lead to, and ``verified`` says
    whether it is the manifest's.

    The leaves of a language ascend by ``doc_id``, nulls first; rows that share
    an id are ordered by their digests.  Rows without a language form a tree of
    their own, the first.  Without siblings, the proof is that of an empty text.
    No rows give no rows.
    """
    given = {c: F.col(c) for c in COVERED}
    leaves = docs.select(
        F.col("doc_id"), F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("tree"),
        _leaf(given).alias("digest"), _leaf(given | (current or {})).alias("current"))
    leaves = saved(_numbered(leaves, ["doc_id", "digest"], "leaves"), "placed-leaves")
    sweeps, subroots = raised(leaves, block_levels)
    # the roots of all trees are the leaves of the last one
    tops = saved(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), ["of"], "subroots"), "placed-subroots")
    top_sweeps, root = raised(tops, block_levels)
    root = [r.digest for r in root.collect()]  # a single row, or none without rows

    above = tops.where("place = 0").select("tree", "place", F.lit("").alias("siblings"))
    for nodes in reversed(top_sweeps):
        above = saved(_lowered(nodes, above, block_levels, PROOF), "proofs-above")
    above = tops.join(above.select("place", "siblings"), "place").select(
        F.col("of").alias("tree"), F.lit(0).cast("bigint").alias("place"), "siblings",
        F.col("place").alias("top_place"), F.col("size").alias("trees"), F.col("digest").alias("subroot"))
    for nodes in reversed(sweeps[1:]):
        above = saved(_lowered(nodes, above, block_levels, PROOF + TREE), "proofs-above")
    # ids pass through pandas as text, which keeps long ones exact beside nulls
    leaves = leaves.withColumn("doc_id", F.col("doc_id").cast("string"))
    columns = ["doc_id string", "digest string", "subroot string", "proof_sha256 string", "folded_root string"]
    checked = _lowered(leaves, above, block_levels, columns, _verified)
    root = F.lit(root[0] if root else None).cast("string")
    return checked.select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType), F.col("digest").alias("leaf"), "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
