"""Near-duplicate search by SimHash fingerprints and a Gray-order hierarchical index.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it set, so similar texts differ in few bits. Documents whose
fingerprints differ in at most ``distance`` bits are linked.

Equal fingerprints are collapsed first. The index then has two parts:

* Upper nodes: the 64 bits are cut into blocks, and each choice of all but
  ``distance`` blocks is a mask. Two linked fingerprints agree in at least one mask, so
  the masked bit patterns are nodes whose members can be searched apart from
  each other. The number of blocks grows with the number of fingerprints, which keeps nodes
  small; every choice finds all links.
* Below each node, members sorted by Gray rank lie next to similar ones. Runs
  of them form leaves, and leaves form higher groups, each with the bits that
  its members share. Two groups whose shared bits already differ in
  more than ``distance`` places are pruned whole.

Each task returns links that span the connected members of a node, not all pairs,
and components are built from them on the cluster. However many near copies a
text has, their distinct fingerprints are bounded by how many lie within
a few bits of each other.

Letters A-Z are lower-cased. A text shorter than a shingle is one shingle; a text without
words (null or empty) has fingerprint zero and is linked like any other.
Rows that repeat are linked to each other; null ids are never a component's id
unless all its ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finpulse.llm.common import join_groups, one_of_each_row, read_documents, shuffle_partitions, stored, texts_of, whole_text
from finpulse.llm.components import component_roots

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
LEAF = 16
FAN = 8


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one text."""
    import xxhash

    words = text.lower().split()  # both treat ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), 65536):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at : at + 65536], ends[at : at + 65536])], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint of its whole text as a 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text, shingle_words) for text in texts_of(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, f"doc_id {kind}, fingerprint long")


def masks(n: int, distance: int) -> list[int]:
    """Masks that together find every pair within ``distance`` bits, each of at least as many bits
    as it takes to number ``n`` fingerprints (as far as 64 bits allow)."""
    blocks = distance + 1
    while 64 * (blocks - distance) // blocks < np.log2(max(n, 2)) and blocks < 2 * distance + 2:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    of_block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(of_block, blocks - distance)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def gray_rank(column: str) -> Column:
    """Position of a bit string in Gray order: each bit is the parity of the bits down to it."""
    rank = F.col(column)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    return rank


class Labels:
    """Connected sets of the numbers below ``n``; each set is labelled by its smallest number."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.of[a], self.of[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.of, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(self.of, up := self.of[self.of]):
                self.of = up


def group_links(values: np.ndarray, first: int, labels: Labels, distance: int) -> None:
    """Link the members of one large node; ``values`` is in Gray order and starts at ``first``."""
    every = ~np.uint64(0)
    levels, starts = [], np.arange(0, len(values), LEAF)
    both, either = np.bitwise_and.reduceat(values, starts), np.bitwise_or.reduceat(values, starts)
    while True:
        levels.append((both, every ^ both ^ either))  # the shared bits' values, and where they are
        if len(both) == 1:
            break
        up = np.arange(0, len(both), FAN)
        both, either = np.bitwise_and.reduceat(both, up), np.bitwise_or.reduceat(either, up)
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        if len(a) > 20_000:  # in parts, so memory stays bounded
            todo += [(level, a[i : i + 20_000], b[i : i + 20_000]) for i in range(0, len(a), 20_000)]
            continue
        value, shared = levels[level]
        a, b = (x[np.bitwise_count((value[a] ^ value[b]) & shared[a] & shared[b]) <= distance] for x in (a, b))
        fan, n = (FAN, len(levels[level - 1][0])) if level else (LEAF, len(values))
        i, j = np.divmod(np.arange(fan * fan), fan)
        a, b = (a[:, None] * fan + i).ravel(), (b[:, None] * fan + j).ravel()
        keep = (a <= b) & (b < n) if level else (a < b) & (b < n)
        a, b = a[keep], b[keep]
        if level:
            todo.append((level - 1, a, b))
        else:
            near = np.bitwise_count(values[a] ^ values[b]) <= distance
            labels.link(first + a[near], first + b[near])


def node_links(node: np.ndarray, values: np.ndarray, distance: int, large: int = 64) -> np.ndarray:
    """For each member, the first member of the same node that it is connected with inside it.
    Rows are sorted by node, then by Gray rank."""
    labels = Labels(len(values))
    starts = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]])) if len(node) else np.array([], np.int64)
    sizes = np.diff(np.append(starts, len(node)))
    small = np.repeat(sizes <= large, sizes)
    for step in range(1, int(sizes[sizes <= large].max(initial=1))):
        near = (node[step:] == node[:-step]) & small[step:] & (np.bitwise_count(values[step:] ^ values[:-step]) <= distance)
        at = np.flatnonzero(near)
        labels.link(at, at + step)
    for start, size in zip(starts[sizes > large], sizes[sizes > large]):
        group_links(values[start : start + size], start, labels, distance)
    return labels.of


def near_links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links a, b between distinct fingerprints that connect all those within ``distance`` bits."""
    spark = distinct.sparkSession
    chosen = masks(distinct.count(), distance)
    nodes = distinct.select("fingerprint", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(signed(m))) for m in chosen))).alias("mask", "pattern"))
    dealt = nodes.withColumn("rank", gray_rank("fingerprint")).repartition(
        shuffle_partitions(spark), "mask", "pattern").sortWithinPartitions("mask", "pattern", "rank").drop("rank")

    def links(node: list[np.ndarray], values: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(values)
        to = node_links(np.concatenate(node), values.view(np.uint64), distance)
        own = to != np.arange(len(to))
        return pa.RecordBatch.from_arrays([pa.array(values[own]), pa.array(values[to[own]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, values, waiting, number = [], [], 0, 0
        last = None
        for batch in batches:
            fingerprint, mask, pattern = (batch[c].to_numpy() for c in ("fingerprint", "mask", "pattern"))
            if not len(mask):
                continue
            new = np.concatenate([[last != (mask[0], pattern[0])], (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])])
            last = (mask[-1], pattern[-1])
            names = number + np.cumsum(new)
            number = names[-1]
            if waiting > 500_000 and new.any():  # hand over the nodes that are complete
                cut = int(np.argmax(new))
                yield links([*node, names[:cut]], [*values, fingerprint[:cut]])
                names, fingerprint, node, values, waiting = names[cut:], fingerprint[cut:], [], [], 0
            node.append(names)
            values.append(fingerprint)
            waiting += len(names)
        if waiting:
            yield links(node, values)

    return dealt.mapInArrow(run, "a long, b long")


def near_groups(prints: DataFrame, distance: int) -> DataFrame:
    """Per fingerprint its group's root, a fingerprint, and component_id, the group's smallest doc_id."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    roots = component_roots(near_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    rooted = join_groups(distinct, roots, ["fingerprint"]).select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    components = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return join_groups(rooted, components, ["root"]).select("fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id: the smallest doc_id that can be
    reached over links, the document's own included."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return join_groups(prints, near_groups(prints, distance), ["fingerprint"]).select("doc_id", digits.alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One row of ``docs``, unchanged, for each group of near copies: that of the smallest id.

    Ids may repeat or be null; of rows with the same id, the text's digest decides, and a null id
    stays only where the whole group has none."""
    digest = lambda text: F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)
    rows = docs.select(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", digest(F.col("text")).alias("digest")).alias("doc_id"), "text")
    prints = stored(fingerprints(rows, shingle_words), "row-fingerprints")
    groups = near_groups(prints.select("doc_id.doc_id", "fingerprint"), distance).select("fingerprint", "root")
    copies = prints.groupBy("doc_id", "fingerprint").agg(F.count("*").alias("copies"))
    first = F.min(F.struct("doc_id", "copies")).alias("first")
    kept = stored(join_groups(copies, groups, ["fingerprint"]).groupBy("root").agg(first).select("first.doc_id.*", "first.copies"), "kept-rows").alias("k")
    same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (digest(F.col("d.text")) == F.col("k.digest"))
    found = docs.alias("d").join(kept, same, "left_semi")
    return found if kept.where("copies > 1").isEmpty() else one_of_each_row(found)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_duplicates(read_documents(spark, data_dir))
