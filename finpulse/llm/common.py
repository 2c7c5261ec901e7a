"""Steps shared by the text operators: reading, words, storing and hashing."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finpulse.sources.sinks import checkpoint_root
from finpulse.sources.tables import table_path

#: Characters that separate words: space, and tab to carriage return.
WORD_GAPS = r"[\x20\x09-\x0D]+"
#: Whether Spark deletes a query's shuffled data when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def whole_text(column: str = "text") -> Column:
    """The text of a row, the empty text when it is null."""
    return F.coalesce(F.col(column), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Cuts the lineage and fixes the rows, so every later pass sees the same ones
    even when executors are lost. Each call writes a new folder. Nothing reads the shuffled
    data behind ``df`` after that, so Spark is told to free it at once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/text/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """How many parts the session deals shuffled data into; data is sized by this setting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join ``rows`` with ``groups``, which was aggregated by ``keys`` and has one row for each.

    One byte of the keys' hash is joined on as well. It changes no match, but as ``groups`` is not
    partitioned by it, Spark shuffles both sides anew, and only then can it split a key that
    very many rows share over several tasks.
    """
    mark = F.pmod(F.xxhash64(*keys), F.lit(127)).cast("byte")
    return rows.withColumn("key_mark", mark).join(groups.withColumn("key_mark", mark), [*keys, "key_mark"], how).drop("key_mark")


def one_of_each_row(docs: DataFrame) -> DataFrame:
    """One row for each id and text; a null text equals the empty one."""
    plain = "text_without_null"
    while plain in docs.columns:
        plain += "_"
    return docs.withColumn(plain, whole_text()).dropDuplicates(["doc_id", plain]).drop(plain)


def crc_slice(id_column: str, parts: int) -> Column:
    """Stable slice number of a row: crc32 of the id's decimal text modulo ``parts``."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % parts


def texts_of(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text of an Arrow column, empty for null."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection, so it adds no collisions)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash (SipHash) of each word. All are hashed in one call: in large corpora most words are rare,
    and looking up known ones takes longer than hashing them again."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)
