"""Incremental maintenance of a current-state ledger table.

Arriving ledger version rows are merged batch by batch into a persistent table
that always holds the current rows (newest version per transaction, ties
kept) of everything received so far. The table is stored in buckets of transaction
ids, and a merge reads and rewrites only the buckets that its batch has ids of. A stopped
run resumes after its last committed batch, so no batch is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpulse.operators.versioning import latest_version
from finpulse.plans.ledger import KEY, VERSION
from finpulse.sources.schemas import LEDGER
from finpulse.streaming.commits import BUCKET, BucketedTable
from finpulse.streaming.files import MAX_BATCH_BYTES, table_stream


def touched_buckets(table: BucketedTable, arrivals: DataFrame) -> list[int]:
    """Buckets that arriving rows with an id and a version belong to."""
    counted = arrivals.where(F.col(KEY).isNotNull() & F.col(VERSION).isNotNull())
    return sorted(row[0] for row in counted.select(table.bucket(KEY).alias(BUCKET)).distinct().collect())


def merge_batch(current: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Current rows of ``current`` plus ``arrivals``.

    An older arriving version changes nothing; an equal time adds its rows
    beside the stored ones; a newer one replaces them.
    """
    return latest_version(current.unionByName(arrivals), KEY, VERSION)


def run_ledger_merge(spark: SparkSession, source: str, table_root: str, max_batch_bytes: int = MAX_BATCH_BYTES,
                     buckets: int | None = None) -> DataFrame:
    """Merge all ledger files at ``source`` that have not been merged yet; return the current table.

    The stream's checkpoint records which files each batch holds, so files that arrive
    later are merged whatever months their rows belong to. A batch that was committed before
    a stop is not applied again. A new table gets ``buckets`` buckets, by default as many as
    the session has shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = BucketedTable(spark, f"{table_root}/current", LEDGER, buckets)

    def merge(arrivals: DataFrame, number: int) -> None:
        if table.last_batch() < number:
            touched = touched_buckets(table, arrivals)
            table.replace(merge_batch(table.read(touched), arrivals.withColumn(BUCKET, table.bucket(KEY))), touched, number)

    query = (
        table_stream(spark, source, LEDGER, max_batch_bytes)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{table_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read().drop(BUCKET)
