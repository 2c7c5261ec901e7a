"""Merkle manifest of a document table: one digest for all of it, and a proof for each row.

Every document is a leaf: the SHA-256 of its fields. Per source, in order of id, three
neighbouring nodes at a time become the digest of their hex digits, until one node is
left, the source's subroot. The subroots, in order of source, become the root in the same
way. Whoever trusts the root can check a copy of one document with its proof alone.

A source of any size is cut into superblocks of some thousand neighbouring nodes. A first
pass sends only the top node of each superblock up, where superblocks form again, and so on.
On the way down, each superblock's leaves are cogrouped with the outer nodes that its
proofs need, and one function rebuilds the inner levels, joins inner and outer parts of each
proof and folds the received copies up to the root. Small sources share superblocks, so many
sources cost no more than a few. Texts are read once; only digests are shuffled.

A proof lists the steps from leaf to root, separated by spaces. A step is the hex digits of
the nodes that are hashed together, with a dot in place of the node that the proof is for.

Odd input: a null field differs from an empty one; null sources form a source, the first
one; null ids come first; rows with the same id are ordered by digest, and equal rows are leaves
of their own. An empty table gives an empty manifest.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpulse.llm.common import stored
from finpulse.llm.numbering import numbered

#: So many neighbouring nodes become one.
RUN = 3
#: Levels inside a superblock; it holds RUN ** SUPERBLOCK_LEVELS nodes.
SUPERBLOCK_LEVELS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree long, source string, place long, size long, below long, node string"
OUTER = "tree long, place long, below long, proof string, subroot string, root string"
OUTER_COLUMNS = ["tree", "place", "below", "proof", "subroot", "root"]


def leaf_digest(columns: list[str] | tuple[str, ...]) -> Column:
    """SHA-256 of the columns: each its length in UTF-8 bytes, a colon and its text, or a dash for null."""
    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_of(nodes: list[str], size: int, most: int) -> list[list[str]]:
    """The superblock's levels from ``nodes`` up to its top node. ``size``: the nodes of its whole
    tree; if they fill several superblocks, each is reduced ``most`` times, else until one node is left."""
    levels = [nodes]
    while len(nodes) > 1 or (size > RUN**most and len(levels) <= most):
        nodes = [digest("".join(nodes[i : i + RUN])) for i in range(0, len(nodes), RUN)]
        levels.append(nodes)
    return levels


def proofs_of(levels: list[list[str]], outer: str) -> list[str]:
    """The proof of each node of the lowest level, given that of the top node."""
    proofs = [outer]
    for nodes in levels[-2::-1]:
        proofs = [f"{''.join(nodes[i - i % RUN : i])}.{''.join(nodes[i + 1 : i - i % RUN + RUN])} {proofs[i // RUN]}".rstrip() for i in range(len(nodes))]
    return proofs


def folded(node: str, proof: str) -> str:
    """The root that a proof leads to from ``node``."""
    for step in proof.split():
        node = digest(step.replace(".", node))
    return node


def superblock(tree: Column | str, block: Column | str, size: Column | str, most: int) -> list[Column]:
    """Key of the superblock that handles block number ``block`` of a tree of ``size`` nodes.
    Trees that fit into one superblock share it with others that start near them."""
    whole = F.col(size) <= RUN**most
    return [F.when(whole, F.floor(F.col(tree) / RUN**most)).otherwise(F.col(tree)).alias("near"), F.when(whole, F.lit(-1)).otherwise(block).alias("block")]


def in_blocks(nodes: DataFrame, most: int) -> DataFrame:
    return nodes.select("*", *superblock("tree", F.floor(F.col("place") / RUN**most), "size", most))


def each_block(rows: pd.DataFrame, most: int):
    """The trees in a superblock's rows, which are in order: tree, block number, size and nodes."""
    of = zip(rows["tree"].tolist(), (rows["place"] // RUN**most).tolist(), rows["size"].tolist())
    nodes, at = rows["node"].tolist(), 0
    for key, same in groupby(of):
        n = sum(1 for _ in same)
        yield *key, nodes[at : at + n]
        at += n


def tops(nodes: DataFrame, most: int) -> DataFrame:
    """The top node of each superblock: the nodes of the next level up."""
    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["tree", "place"])
        names = dict(zip(rows["tree"], rows["source"]))
        return pd.DataFrame(
            [(tree, names[tree], block, -(-size // RUN**most), size, levels_of(own, size, most)[-1][0]) for tree, block, size, own in each_block(rows, most)],
            columns=["tree", "source", "place", "size", "below", "node"])

    return in_blocks(nodes.select("tree", "source", "place", "size", "node"), most).groupBy("near", "block").applyInPandas(reduce, NODE)


def levels_up(nodes: DataFrame, most: int) -> list[DataFrame]:
    """``nodes`` and the levels of superblock tops above them, the last with one node per tree."""
    levels, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while len(levels) == 1 or size > 1:
        levels.append(stored(tops(levels[-1], most), "tree-nodes"))
        size = -(-size // RUN**most)
    return levels


def exchanged(nodes: DataFrame, outer: DataFrame, finish: Callable[[pd.DataFrame], pd.DataFrame], schema: str, most: int) -> DataFrame:
    """Cogroups nodes with the outer part of their proofs by superblock. ``finish`` gets the nodes
    with their whole proofs, subroots and the root."""
    def run(rows: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["tree", "place"])
        given = {(x.tree, x.place): x for x in outside.itertuples(index=False)}
        proofs, above = [], []
        for tree, block, size, own in each_block(rows, most):
            proofs += proofs_of(levels_of(own, size, most), given[tree, block].proof)
            above += [given[tree, block]] * len(own)
        return finish(rows.assign(proof=proofs, subroot=[x.subroot for x in above], root=[x.root for x in above]))

    outer = outer.select("*", *superblock("tree", F.col("place"), "below", most))
    return in_blocks(nodes, most).groupBy("near", "block").cogroup(outer.groupBy("near", "block")).applyInPandas(run, schema)


def proofs_down(levels: list[DataFrame], outer: DataFrame, most: int) -> DataFrame:
    """From the proofs of the highest level to those of the superblocks right above the lowest one."""
    for nodes in levels[-2:0:-1]:
        outer = exchanged(nodes, outer, lambda rows: rows[OUTER_COLUMNS], OUTER, most)
    return outer


def of_subroots(rows: pd.DataFrame) -> pd.DataFrame:
    """Turns the proofs of subroots into the outer nodes of their sources' trees."""
    return rows.assign(tree=rows["source_tree"], place=0, below=rows["leaves_below"], subroot=rows["node"])[OUTER_COLUMNS]


def of_leaves(rows: pd.DataFrame) -> pd.DataFrame:
    """Folds each received copy up to a root."""
    reached = [folded(node, proof) for node, proof in zip(rows["received"], rows["proof"])]
    return rows.rename(columns={"node": "leaf"})[["doc_id", "leaf", "subroot", "root", "proof"]].assign(folded_root=reached, verified=reached == rows["root"])


def audited(docs: DataFrame, superblock_levels: int = SUPERBLOCK_LEVELS) -> DataFrame:
    """The manifest of ``docs``, and whether the copies of its texts in ``received_text`` fit it.

    Columns: doc_id, leaf, subroot, root, proof, folded_root (what the proof makes of the received
    copy) and verified (it is the root).
    """
    most = superblock_levels
    received = docs.select(*FIELDS[:-1], F.col("received_text").alias("text"), F.col("text").alias("kept_text"))
    leaves = received.select("doc_id", "source", leaf_digest(FIELDS).alias("received"), leaf_digest([*FIELDS[:-1], "kept_text"]).alias("node"))
    leaves = numbered(stored(leaves, "leaves"), ["doc_id", "node"], "source").withColumnRenamed("first", "tree")
    by_source = levels_up(leaves, most)

    subroots = numbered(by_source[-1].select("tree", "source", "below", "node"), ["source"])
    subroots = stored(subroots.select(F.col("tree").alias("source_tree"), "source", F.col("below").alias("leaves_below"),
                                      F.lit(0).cast("long").alias("tree"), "place", "size", "node"), "subroots")
    to_root = levels_up(subroots, most)

    top = to_root[-1].select("tree", "place", "below", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("node").alias("root"))

    outer = exchanged(subroots, proofs_down(to_root, top, most), of_subroots, OUTER, most)
    outer = stored(proofs_down(by_source, outer, most), "outer-nodes")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return exchanged(leaves, outer, of_leaves, f"doc_id {kind}, leaf string, subroot string, root string, proof string, folded_root string, verified boolean", most)


def manifest(docs: DataFrame) -> DataFrame:
    """doc_id, leaf, subroot, root and proof of every document."""
    return audited(docs.withColumn("received_text", F.col("text"))).select("doc_id", "leaf", "subroot", "root", "proof")
