"""Tables sorted by user, so that looking up one user reads little of a large table.

Raw files hold the users in the order of their arrival; each row group has nearly all of
them, and tracing one user reads the whole table. Here rows are stored in the order of
the user id. The least and greatest id that Parquet notes for each row group, and a bloom filter
of its ids, then rule out nearly all row groups for ``where(user_id = ...)``.

A user with very many rows spreads over several files. Rows without a user are stored as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpulse.sources.loads import take_up
from finpulse.sources.schemas import TABLES
from finpulse.sources.sinks import state_root
from finpulse.sources.tables import check_columns, table_path


def rows_by_user(spark: SparkSession, data_dir: str, name: str, user: str = "user_id", root: str | None = None) -> DataFrame:
    """All rows of table ``name`` under ``data_dir``, stored by ``user``. Takes up raw files that are new since the last call."""
    source, schema = table_path(data_dir, name), TABLES[name]
    base = state_root(spark, f"{name}_by_user", source, root)

    def store(files: list[str], load: str) -> None:
        check_columns(spark.read.parquet(*files).schema, schema, name)
        rows = spark.read.schema(schema).parquet(*files)
        # The hash lets a range end within the rows of one user.
        dealt = rows.repartitionByRange(F.col(user), F.xxhash64(*schema.names)).sortWithinPartitions(user)
        dealt.write.option(f"parquet.bloom.filter.enabled#{user}", "true").parquet(f"{base}/rows/load={load}")

    loads = take_up(spark, source, f"{base}/loads", store)
    return spark.read.schema(schema).parquet(*[f"{base}/rows/load={load}" for load in loads])
