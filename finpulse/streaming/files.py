"""Tables read as streams of their Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: New files of about this size together make one micro-batch.
MAX_BATCH_BYTES = 64 * 1024**3


def table_stream(spark: SparkSession, path: str, schema: StructType, max_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    """Stream of a table that is a single file or a folder of part files.

    A pattern that only ``path`` fits makes Spark look at the path itself; a plain path would
    have to be a folder.
    """
    path = path.rstrip("/")
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes).parquet(f"{path[:-1]}[{path[-1]}]")
