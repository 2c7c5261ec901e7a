"""Tables in buckets, for incremental jobs that change few rows of a large table and must resume.

Rows are dealt into a fixed number of buckets by a hash of their key. A commit writes new
versions of the buckets that it names and then appends one record for each to a log, all
in one file; the other buckets stay as they are. A restart goes on after the newest recorded
batch; what a stopped run wrote without a record is never read. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from finpulse.sources.log import CommitLog, new_run_id

BUCKET = "bucket"


class BucketedTable:
    """A table under ``root`` whose buckets are replaced one by one.

    ``buckets`` counts when the table is new; later it keeps the number that it began with.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, buckets: int):
        self.spark, self.rows, self.schema = spark, f"{root}/rows", schema
        self.log = CommitLog(spark, f"{root}/commits", "batch long, buckets int, bucket int, run string")
        first = self.log.read().first()
        self.buckets = first.buckets if first else buckets

    def bucket(self, key: str) -> Column:
        """The bucket of a row, by its key."""
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def last_batch(self) -> int:
        """Number of the newest committed batch, -1 before the first commit."""
        return self.log.read().agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]

    def changed_by(self, batch: int) -> list[int]:
        """The buckets that a batch replaced."""
        return [row.bucket for row in self.log.read().where((F.col("batch") == batch) & F.col(BUCKET).isNotNull()).collect()]

    def read(self, only: list[int] | None = None) -> DataFrame:
        """The current rows with their ``bucket``, of all buckets or of some."""
        newest = self.log.read().where(F.col(BUCKET).isNotNull()).groupBy(BUCKET).agg(F.max_by("run", "batch").alias("run"))
        paths = [f"{self.rows}/run={row.run}/{BUCKET}={row.bucket}" for row in newest.collect() if only is None or row.bucket in only]
        schema = StructType([*self.schema, StructField(BUCKET, IntegerType())])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.rows).parquet(*paths).select(*schema.names)

    def replace(self, rows: DataFrame, buckets: list[int], batch: int) -> None:
        """Make ``rows``, which have a ``bucket``, the whole content of ``buckets``; each needs a row at least."""
        run = new_run_id()
        if buckets:
            # Rebalancing gives a bucket one file, and a very large one several.
            rows.select(*self.schema.names, BUCKET).hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).parquet(f"{self.rows}/run={run}")
        self.log.append([(batch, self.buckets, bucket, run) for bucket in buckets or [None]])
