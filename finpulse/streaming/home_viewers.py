"""Streaming Home-screen viewer set.

App events are read as a stream; events of the Home screen in the active
window are reduced to their JSON user id and de-duplicated in streaming state
(no watermark: a late event still counts, and the state is bounded by the
number of users). New viewers are appended exactly once to a Parquet file
sink, whose metadata log lets readers query the table while input arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpulse.functions.columns import in_range
from finpulse.plans.activity import screen_events
from finpulse.sources.schemas import APP_EVENTS
from finpulse.sources.sinks import state_root
from finpulse.streaming.files import MAX_BATCH_BYTES, table_stream


def new_viewers(stream: DataFrame, start: dt.date, end: dt.date, screen: str = "Home") -> DataFrame:
    """Distinct viewer ids of the window, emitted once each as they first appear."""
    return (
        screen_events(stream, screen)
        .where(in_range("event_date", start, end))
        .select("user_id")
        .dropDuplicates(["user_id"])
    )


def run_home_viewers_stream(spark: SparkSession, source: str, start: dt.date, end: dt.date,
                            root: str | None = None, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    """Process all available files of the events at ``source`` (a file or a folder of parts);
    return the viewer table."""
    base = state_root(spark, "home_viewers_stream", source, root)
    stream = table_stream(spark, source, APP_EVENTS, max_batch_bytes)
    query = (
        new_viewers(stream, start, end)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{base}/viewers")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("user_id string").parquet(f"{base}/viewers").select(F.col("user_id"))
