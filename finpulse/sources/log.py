"""Append-only logs that say which files of a table count."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def new_run_id() -> str:
    """Run ids sort by time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:10]


class CommitLog:
    """Records of a table's commits. Each append is a single file, which appears as a whole, so
    readers see all records of a commit or none. Data is written before its record, so
    whatever a stopped run leaves behind is never read."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def append(self, records: list[tuple]) -> None:
        self.spark.createDataFrame(records, self.schema).coalesce(1).write.mode("append").json(self.path)

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).json(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)
