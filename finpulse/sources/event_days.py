"""App events stored by day, so that a report on some weeks reads only their files.

Raw event files hold whatever was sent when they were written, and the time of an event is
inside its row; to find one month, all of history has to be read. Here each raw file is
taken up once and its events are stored under the day they happened on. Events that arrive late
join their day's folder with the next load. Nothing is filtered: events without a time
have a folder of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from finpulse.functions.columns import epoch_ms_to_date
from finpulse.sources.loads import take_up
from finpulse.sources.schemas import APP_EVENTS
from finpulse.sources.sinks import state_root
from finpulse.sources.tables import check_columns, table_path

DAY = "event_date"
STORED_EVENTS = StructType([*APP_EVENTS.fields, StructField(DAY, DateType())])


def events_by_day(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """All app events under ``data_dir`` with their ``event_date``, by which the files are partitioned.

    Takes up raw files that are new since the last call. Calls for the same source must not overlap.
    """
    source = table_path(data_dir, "app_events")
    base = state_root(spark, "events_by_day", source, root)
    loads = take_up(spark, source, f"{base}/loads", lambda files, load: _store(spark, files, f"{base}/days/load={load}"))
    days = spark.read.schema(STORED_EVENTS).option("basePath", f"{base}/days")
    return days.parquet(*[f"{base}/days/load={load}" for load in loads]).select(*STORED_EVENTS.names)


def _store(spark: SparkSession, files: list[str], path: str) -> None:
    check_columns(spark.read.parquet(*files).schema, APP_EVENTS, "app_events")
    events = spark.read.schema(APP_EVENTS).parquet(*files).withColumn(DAY, epoch_ms_to_date("dt"))
    # Rebalancing gives each day few files, and a day with very many events several.
    events.hint("rebalance", F.col(DAY)).write.partitionBy(DAY).parquet(path)
