"""A hash tree over a dataset, with which any record can be checked against one root.

Every record is a leaf. The leaves of one source form a tree in which runs of sixteen
nodes become their hash, level by level; the roots of the sources form another. Leaves
travel in superblocks, subtrees of bounded size. First every superblock is reduced to
one node, and those in turn, up to the root. Then, from the root down, each superblock
is cogrouped with the nodes outside it that its members' proofs need, so that one task
finishes the proofs and recomputes the root from what was received.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.storage import stored

#: Consecutive nodes that become one.
RUN = 16
#: Levels of a tree that one group holds, and the nodes of its lowest level.
LEVELS = 3
BLOCK = RUN**LEVELS

#: What lies above a node: the nodes before and after its own in each run up to the root, and its source's root.
ABOVE = "tree string, at long, before array<string>, after array<string>, subroot string"

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*values: str) -> str:
    return sha256("".join(values).encode()).hexdigest()


def record_digest(values: Sequence[Column]) -> Column:
    """Hash of a record: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def numbered(nodes: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """The nodes with their place ``at`` in their ``tree`` and its number of nodes ``of``; and the largest such number.

    Rows are sorted by range, so a large tree spreads over many tasks; only the counts
    of trees in each range are added up to turn places in a range into places in a tree.
    """
    keys = ["tree", *order]
    rows = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows.withColumn("range", F.shiftright("row", 33)), "ordered-nodes")
    counts = rows.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")
    starts = stored(counts.select(F.col("tree").alias("_tree"), F.col("range").alias("_range"), before.alias("_shift"), F.sum("n").over(tree).alias("of")), "tree-ranges")
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("range") == F.col("_range"))
    placed = rows.join(starts, same).withColumn("at", F.col("row") + F.col("_shift"))
    return placed.drop("_tree", "_range", "_shift", "range", "row"), starts.agg(F.max("of")).first()[0] or 0


def levels(nodes: list[str], of: int) -> list[list[str]]:
    """The nodes of one superblock and those above them inside it, the lowest level first.

    A tree that fits into one superblock ends with its root; in a larger one every
    superblock has the same number of levels, even if one node is left early.
    """
    out = [nodes]
    while len(out[-1]) > 1 if of <= BLOCK else len(out) <= LEVELS:
        last = out[-1]
        out.append([digest(*last[i : i + RUN]) for i in range(0, len(last), RUN)])
    return out


def reduced(nodes: DataFrame) -> DataFrame:
    """One node for each superblock: tree, at, of, node."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        of = int(block["of"].iloc[0])
        top = levels(block["node"].tolist(), of)[-1]
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "at": int(block["at"].iloc[0]) // BLOCK, "of": -(-of // BLOCK), "node": top})

    blocks = nodes.select("tree", "at", "of", "node").groupBy("tree", F.floor(F.col("at") / BLOCK))
    return blocks.applyInPandas(reduce, "tree string, at long, of long, node string")


def siblings(inside: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """For each level the joined nodes before and after a member's own node in its run."""
    before, after = [], []
    for level in inside[:-1]:
        run = at // RUN * RUN
        before.append("".join(level[run:at]))
        after.append("".join(level[at + 1 : run + RUN]))
        at //= RUN
    return before, after


def fold(node: str, before: Sequence[str], after: Sequence[str]) -> str:
    for left, right in zip(before, after, strict=True):
        node = digest(left, node, right)
    return node


def joined_blocks(nodes: DataFrame, outer: DataFrame):
    """Superblocks of nodes, each with the row of ``outer`` that tells what lies above it."""
    block = F.floor(F.col("at") / BLOCK)
    return nodes.groupBy("tree", block).cogroup(outer.groupBy("tree", "at"))


def lower_proofs(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """What lies above every node, from what lies above its superblock: tree, at, before, after, subroot."""

    def lower(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at").reset_index(drop=True)
        inside = levels(block["node"].tolist(), int(block["of"].iloc[0]))
        proofs = [siblings(inside, i) for i in range(len(block))]
        rest = [above[name].iloc[0].tolist() for name in ("before", "after")]
        before, after = ([proof[side] + rest[side] for proof in proofs] for side in (0, 1))
        return pd.DataFrame({"tree": block["tree"], "at": block["at"], "before": before, "after": after, "subroot": above["subroot"].iloc[0]})

    return joined_blocks(nodes.select("tree", "at", "of", "node"), outer).applyInPandas(lower, ABOVE)


def checked_leaves(leaves: DataFrame, outer: DataFrame) -> DataFrame:
    """Every leaf with the digest of its proof and the root that its received value leads to."""

    def check(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at").reset_index(drop=True)
        inside = levels(block["node"].tolist(), int(block["of"].iloc[0]))
        rest = [above[name].iloc[0].tolist() for name in ("before", "after")]
        proofs, folded = [], []
        for i, received in enumerate(block["received"]):
            before, after = (own + far for own, far in zip(siblings(inside, i), rest, strict=True))
            proofs.append(digest(*(part for both in zip(before, after, strict=True) for part in both)))
            folded.append(fold(received, before, after))
        block["proof_sha256"], block["folded_root"], block["subroot"] = proofs, folded, above["subroot"].iloc[0]
        return block[["id", "tree", "node", "subroot", "proof_sha256", "folded_root"]]

    return joined_blocks(leaves, outer).applyInPandas(
        check, "id string, tree string, node string, subroot string, proof_sha256 string, folded_root string"
    )


def lifted(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The nodes of a forest and, above them, those of its superblocks, up to one node for each tree."""
    above = [nodes]
    while len(above) == 1 or largest > 1:
        above.append(stored(reduced(above[-1]), "superblocks"))
        largest = -(-largest // BLOCK)
    return above


def checked_manifest(docs: DataFrame, received: dict[str, str] | None = None, fields: Sequence[str] = FIELDS) -> DataFrame:
    """The hash tree over ``docs``, and whether the values received for each record lead to its root.

    Returns doc_id, source, leaf, subroot (of the source), root, proof_sha256 (the hash of
    the other nodes needed to compute the root, level by level, left to right),
    folded_root (the root computed from the received record with these nodes) and
    verified. ``received`` names, for some fields, the columns that hold them as received.

    Leaves are ordered by doc_id, null first, and rows that share one by their hash;
    a null source is a source of its own and the first. Equal rows are leaves of their
    own. No rows give no rows. Columns other than the fields take no part.
    """
    names = {name: name for name in fields} | (received or {})
    leaves = docs.select(
        F.col("source").cast("string").alias("tree"), "doc_id",
        record_digest([F.col(name) for name in fields]).alias("node"), record_digest([F.col(names[name]) for name in fields]).alias("received"),
    )
    leaves, largest = numbered(leaves, ["doc_id", "node"])
    leaves = stored(leaves.withColumn("id", F.col("doc_id").cast("string")).drop("doc_id"), "leaves")
    in_sources = lifted(leaves, largest)

    subroots = in_sources.pop().select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node")
    sources, number = numbered(subroots, ["source"])
    sources = stored(sources, "subroots")
    in_root = lifted(sources, number)

    top = in_root.pop().first()  # the root, if there are any records
    root = F.lit(top and top["node"]).cast("string")
    none = F.array().cast("array<string>")
    outer = sources.where("at = 0").select("tree", "at", none.alias("before"), none.alias("after"), F.lit(None).cast("string").alias("subroot"))
    for nodes in reversed(in_root):
        outer = lower_proofs(nodes, outer)
    outer = outer.drop("tree", "subroot").join(sources.select("at", F.col("source").alias("tree"), F.col("node").alias("subroot")), "at")
    outer = stored(outer.withColumn("at", F.lit(0).cast("long")), "outer-nodes")
    for nodes in reversed(in_sources[1:]):
        outer = lower_proofs(nodes, outer)
    return checked_leaves(leaves, outer).select(
        F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.col("tree").alias("source"), F.col("node").alias("leaf"),
        "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"),
    )
