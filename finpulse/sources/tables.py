"""Readers for the input tables.

Tables are Parquet, one dataset per table name under a data folder
(``<data_dir>/<name>.parquet``; a file or a folder of part files). Each read
checks the file's own schema for the required columns, then applies the
explicit schema from :mod:`finpulse.sources.schemas`, so column pruning and
filter push-down reach the Parquet scan.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from finpulse.sources.schemas import TABLES


class MissingColumnsError(ValueError):
    """Raised when an input table lacks columns its schema requires."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_columns(found: StructType, wanted: StructType, name: str) -> None:
    """Fail when a required column is absent from the stored schema."""
    have = {f.name for f in found.fields}
    missing = [f.name for f in wanted.fields if f.name not in have]
    if missing:
        raise MissingColumnsError(f"table {name!r} lacks required columns: {', '.join(missing)}")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | None = None,
    check: bool = True,
) -> DataFrame:
    """Read one input table with its explicit schema.

    ``check`` reads only the Parquet footer metadata to verify that every
    schema column exists; the data itself is read lazily with ``schema``.
    """
    schema = schema or TABLES[name]
    path = table_path(data_dir, name)
    if check:
        check_columns(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy accessor for the input tables of one data folder.

    ``Tables(spark, data_dir).ledger`` returns the ledger DataFrame; each table
    is read (and its columns checked) once per accessor.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self.get(name)
