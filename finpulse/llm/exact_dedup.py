"""Exact deduplication by deterministic block naming.

Texts are cut into blocks of a fixed number of bytes. Blocks that occur more
than once are sorted, and their number in that order is their name. Then
neighbouring names are paired and the pairs named in the same way, until each
document has one name. Names stand for contents one to one, so two documents
of as many blocks have the same name exactly when their texts are equal;
unlike hashes, names cannot collide.

A block or pair that occurs once has no name: its document equals no other and
takes no further part. Only this leaves the full texts to be shuffled twice:
once to count equal blocks, once to hand out the names.

Null texts count as empty; all empty texts are equal. Rows with the same id and
text count as so many copies but give one result row; rows with the same id
and other texts are documents of their own. Null ids are ids like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpulse.llm.common import join_groups, one_of_each_row, read_documents, stored, whole_text

BLOCK_BYTES = 8192
ROW = ["doc_id", "text_sha256", "n_blocks"]


def named(places: DataFrame, content: list[str]) -> DataFrame:
    """Replaces the ``content`` columns by ``name``: an integer that is equal for equal
    contents, null for those that occur once."""
    repeated = places.groupBy(*content).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    names = repeated.sortWithinPartitions(*content).withColumn("name", F.monotonically_increasing_id())
    return join_groups(places, names, content).drop(*content)


def one_name_list(rows: DataFrame, by: list[str]) -> DataFrame:
    """Gathers the rows ``at``, ``name`` of each document into ``names``, in order. A list has one
    entry per block, so it is always far smaller than the document's text."""
    found = F.array_sort(F.collect_list(F.struct("at", "name")))
    return rows.groupBy(*by).agg(F.transform(found, lambda x: x["name"]).alias("names"))


def text_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: doc_id, text_sha256, n_blocks, copies (equal rows) and name.
    Documents with the same n_blocks and name have the same text; a null name has no equal."""
    text = whole_text().cast("binary")
    rows = docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), text.alias("text"),
                       F.greatest(F.lit(1), F.ceil(F.octet_length(text) / block_bytes)).cast("int").alias("n_blocks"))
    blocks = rows.select(*ROW, F.posexplode(F.transform(
        F.sequence(F.lit(0), F.col("n_blocks") - 1),
        lambda i: F.substring("text", i * block_bytes + 1, F.lit(block_bytes)))).alias("at", "block"))
    once = named(blocks, ["block"]).groupBy(*ROW, "at").agg(F.min("name").alias("name"), F.count("*").alias("copies"))
    level = stored(one_name_list(once, [*ROW, "copies"]), "block-names")

    unique = F.exists("names", lambda name: name.isNull())
    done = []
    while True:
        over = unique | (F.size("names") == 1)
        done.append(level.where(over).select(*ROW, "copies", F.when(~unique, F.col("names")[0]).alias("name")))
        rest = level.where(~over)
        if rest.isEmpty():
            break
        pairs = rest.select(*ROW, "copies", F.posexplode(F.transform(
            F.sequence(F.lit(0), F.floor((F.size("names") - 1) / 2).cast("int")),
            lambda i: F.struct(F.get("names", 2 * i).alias("left"), F.coalesce(F.get("names", 2 * i + 1), F.lit(-1)).alias("right")),
        )).alias("at", "pair")).select(*ROW, "copies", "at", "pair.left", "pair.right")
        level = stored(one_name_list(named(pairs, ["left", "right"]), [*ROW, "copies"]), "pair-names")
    names = done[0]
    for more in done[1:]:
        names = names.unionByName(more)
    return names


def text_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id (greatest id with the same text), group_size
    (rows with that text), kept, text_sha256 and copies (rows equal to this one)."""
    names = text_names(docs, block_bytes)
    groups = names.where("name is not null").groupBy("n_blocks", "name").agg(
        F.max("doc_id").alias("greatest"), F.sum("copies").alias("rows"))
    keep_id = F.when(F.col("name").isNull(), F.col("doc_id")).otherwise(F.col("greatest"))
    return join_groups(names, groups, ["n_blocks", "name"]).select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("rows", "copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256", "copies")


def one_of_each_text(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, with one row for each text: that of the greatest id."""
    kept = stored(text_groups(docs).where("kept"), "kept-texts").alias("k")
    same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.sha2(F.coalesce("d.text", F.lit("")).cast("binary"), 256) == F.col("k.text_sha256"))
    rows = docs.alias("d").join(kept, same, "left_semi")
    return rows if kept.where("copies > 1").isEmpty() else one_of_each_row(rows)


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, to thin a corpus of exact repeats."""
    return text_groups(read_documents(spark, data_dir)).drop("copies")
