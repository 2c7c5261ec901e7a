"""Input tables stored a second time in another layout, kept up with the files that arrive.

Each raw file is taken up once, by the first load after it arrived. Raw files are recognised by
path, size and time of change. If one that was taken up is replaced or gone, all files are taken up anew.
A load counts once the log names its files, so what a stopped run leaves behind is never read.
Calls for the same source must not overlap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from finpulse.sources.log import CommitLog, new_run_id


def take_up(spark: SparkSession, source: str, log_path: str, store: Callable[[list[str], str], None]) -> list[str]:
    """Names of the loads that together hold all files at ``source``.

    ``store(files, load)`` writes the rows of files that are new since the last call.
    """
    log = CommitLog(spark, log_path, "series string, load string, path string, length long, changed string")
    there = spark.read.format("binaryFile").load(source).select("path", "length", F.col("modificationTime").cast("string").alias("changed"))
    there = {tuple(row) for row in there.collect()}  # file names, which planning any scan of them needs too
    known = log.read().collect()
    series = max((row.series for row in known), default=None)
    known = [row for row in known if row.series == series]
    taken = {(row.path, row.length, row.changed) for row in known}
    if taken - there:
        series, known, taken = None, [], set()
    loads = {row.load for row in known}
    if fresh := sorted(there - taken):
        load = new_run_id()
        store([path for path, _, _ in fresh], load)
        log.append([(series or load, load, *file) for file in fresh])
        loads.add(load)
    return sorted(loads)
