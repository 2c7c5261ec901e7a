"""Monthly card profit and loss kept current over arriving ledger versions.

Ledger version rows arrive as a stream of files in any order. Each transaction's newest
version is kept as a few sums (rows, revenue, expense and profit per month), in buckets of
transaction ids. A batch is reduced to the same sums and merged into the buckets that it
touches: a newer version takes the place of the stored one, a tied one adds to it, an
older one changes nothing. Each bucket's monthly totals are then worked out anew from its sums,
so nothing has to be retracted, and the monthly result is the sum of all buckets' totals.

Both tables log what they have taken in, so a restarted run neither loses nor double-counts a batch.
All steps are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from finpulse import config as C
from finpulse.operators.versioning import latest_version
from finpulse.plans.cards import round_whole, with_pricing
from finpulse.plans.ledger import KEY, VERSION
from finpulse.sources.schemas import LEDGER
from finpulse.sources.sinks import state_root
from finpulse.streaming.commits import BUCKET, BucketedTable
from finpulse.streaming.files import MAX_BATCH_BYTES, table_stream
from finpulse.streaming.ledger_merge import touched_buckets

MEASURES = ("revenue", "expense", "gross_profit")
#: Sums of a month: priced rows, and of each measure the sum and the number of values.
SUM_TYPES = {"n_rows": LongType()} | {name: kind for m in MEASURES for name, kind in ((m, DecimalType(38, 6)), (f"{m}_n", LongType()))}
MONTHS = StructType([StructField("month_date", DateType()), *[StructField(*column) for column in SUM_TYPES.items()]])
VERSIONS = StructType([StructField(KEY, StringType()), StructField(VERSION, TimestampNTZType()), *MONTHS])


def added_up(sums: DataFrame, by: list[str]) -> DataFrame:
    return sums.groupBy(*by).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in SUM_TYPES.items()])


def version_sums(rows: DataFrame, rate_card: C.RateCard = C.RateCard()) -> DataFrame:
    """Ledger rows reduced to the sums of each version and month. Rows without a price count for
    nothing, but keep their version known, with a null month."""
    priced = with_pricing(rows.where(F.col(KEY).isNotNull() & F.col(VERSION).isNotNull()), rate_card, keep=[VERSION])
    one = F.col("is_priced")
    values = [c for m in MEASURES for c in (F.col(m).cast("decimal(38,6)").alias(m), F.col(m).isNotNull().cast("bigint").alias(f"{m}_n"))]
    return added_up(priced.select(KEY, VERSION, F.when(one, F.col("month_date")).alias("month_date"), one.cast("bigint").alias("n_rows"), *values),
                    [KEY, VERSION, "month_date"])


def merged_sums(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The sums of each transaction's newest version, stored or arrived."""
    return added_up(latest_version(stored.unionByName(arrived), KEY, VERSION), [KEY, VERSION, "month_date", BUCKET])


def monthly_result(months: DataFrame) -> DataFrame:
    """Rounded monthly revenue, gross profit and expense from the buckets' totals."""

    def measure(m: str):
        return round_whole(F.when(F.col(m + "_n") > 0, F.col(m))).alias(m)

    return (
        added_up(months, ["month_date"])
        .where(F.col("n_rows") > 0)
        .select("month_date", measure("revenue"), measure("gross_profit"), measure("expense"))
        .orderBy(F.col("month_date").desc_nulls_last())
    )


def run_card_pnl_stream(spark: SparkSession, source: str, root: str | None = None,
                        max_batch_bytes: int = MAX_BATCH_BYTES, buckets: int | None = None) -> DataFrame:
    """Process all available files of the ledger at ``source`` (a file or a folder of parts)
    and return the monthly result.

    Re-running resumes from the checkpoint: files already processed are not read again, and
    batches are not applied twice. New tables get ``buckets`` buckets, by default as many as the
    session has shuffle partitions.
    """
    base = state_root(spark, "card_pnl_stream", source, root)
    versions = BucketedTable(spark, f"{base}/versions", VERSIONS, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    months = BucketedTable(spark, f"{base}/months", MONTHS, versions.buckets)

    def merge(arrivals: DataFrame, number: int) -> None:
        if versions.last_batch() < number:
            touched = touched_buckets(versions, arrivals)
            arrived = version_sums(arrivals).withColumn(BUCKET, versions.bucket(KEY))
            versions.replace(merged_sums(versions.read(touched), arrived), touched, number)
        if months.last_batch() < number:  # also after a stop between the two
            touched = versions.changed_by(number)
            months.replace(added_up(versions.read(touched), [BUCKET, "month_date"]), touched, number)

    query = (
        table_stream(spark, source, LEDGER, max_batch_bytes)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return monthly_result(months.read())
