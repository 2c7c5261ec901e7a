"""Session settings for running the reports on a cluster.

The reports are planned by Catalyst and re-planned at run time by adaptive
query execution (AQE); these settings size shuffles so partitions fit executor
memory at any input size and let AQE coalesce small partitions, split skewed
join partitions and switch to broadcast joins only when a side is measured to
be small.
"""

from __future__ import annotations

import math

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES, floor: int = 200) -> int:
    """Initial shuffle partition count so the largest shuffle (about the input size)
    lands near ``target_bytes`` per partition; AQE coalesces smaller shuffles."""
    return max(floor, math.ceil(input_bytes / target_bytes))


def cluster_conf(input_bytes: int | None = None) -> dict[str, str]:
    """Recommended settings; pass the total input size to size shuffles."""
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.localShuffleReader.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if input_bytes:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(input_bytes))
    return conf


def submitted_settings() -> set[str]:
    """Names of the settings given at submit time (``spark-submit --conf``, defaults file)."""
    SparkContext._ensure_initialized()
    return {key for key, _ in SparkConf().getAll()}


def build_session(app_name: str = "finpulse", master: str | None = None, input_bytes: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with :func:`cluster_conf` applied where submit time left a setting unset;
    ``extra`` settings always apply."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    given = submitted_settings()
    chosen = {key: value for key, value in cluster_conf(input_bytes).items() if key not in given}
    for key, value in {**chosen, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
