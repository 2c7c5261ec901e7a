"""Sinks: named tables and CSV export.

A named table is a series of immutable Parquet versions under a result root
(``<root>/<name>/run=<run id>``), a log of the versions that are complete, and a view
of the same name in Spark's catalog that reads the newest one. Replacing the view is one
step in the catalog, so ``spark.table(name)`` never sees half a version. All sessions
of an application share the catalog, and with a metastore all applications do; where there is
none, :meth:`ResultStore.open` or :meth:`ResultStore.attach` bring the names back.

Storing a table again or dropping it deletes no files; a version that is no longer
current can be removed by whoever owns the folder. Returned DataFrames read the stored version
back, which also cuts the lineage of long plans.

The result root is an argument; by default it is ``<checkpoint root>/results``
under the cluster's shared checkpoint folder (see :func:`checkpoint_root`), so
stored results and the lineage cuts that jobs read back never land on
machine-local disk.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from finpulse.sources.log import CommitLog, new_run_id


class TableNotStoredError(LookupError):
    """Raised when a named table was never stored, or was dropped."""


def default_result_root(spark: SparkSession) -> str:
    return checkpoint_root(spark) + "/results"


def checkpoint_root(spark: SparkSession, root: str | None = None) -> str:
    """Shared folder for streaming state, commit logs and lineage cuts.

    Uses ``root`` when given, else the cluster's ``spark.checkpoint.dir``
    setting, which is the same for every run so state written by one run is
    found by the next; else the folder set with ``setCheckpointDir`` (a
    per-application subfolder). In local mode a ``finpulse_state`` folder under the
    session's warehouse will do; on a cluster that folder may be on one machine's
    disk, so the setting is required there.
    """
    if root:
        return root.rstrip("/")
    found = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        found = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/finpulse_state"
    return found.rstrip("/")


def state_root(spark: SparkSession, name: str, source: str, root: str | None = None) -> str:
    """Stable state folder of one incremental job over one source."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark, root)}/{name}/{tag}"


class ResultStore:
    """Stores, opens and drops named tables."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.root = (root or default_result_root(spark)).rstrip("/")
        self.run_id = run_id or new_run_id()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}/run={self.run_id}"

    def _log(self, name: str) -> CommitLog:
        """Versions by time; a null path says that the table was dropped."""
        return CommitLog(self.spark, f"{self.root}/{name}/versions", "at string, name string, path string, schema string")

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as the new version of table ``name`` and return it read back."""
        path = self.path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._log(name).append([(new_run_id(), name, path, df.schema.json())])
        return self._publish(name, path, df.schema)

    def _publish(self, name: str, path: str, schema: StructType) -> DataFrame:
        found = self.spark.read.schema(schema).parquet(path).select(*[f"`{c}`" for c in schema.names])
        if not found.inputFiles():  # no rows and partitioned: the view needs a file that has the columns
            found.write.mode("append").parquet(path)
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
        self.spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {columns} FROM parquet.`{path}`")
        return found

    def open(self, name: str) -> DataFrame:
        """The newest complete version of table ``name``, whichever application stored it."""
        newest = self._log(name).read().orderBy(F.desc("at")).first()
        if newest is None or newest.path is None:
            raise TableNotStoredError(f"no table {name!r} under {self.root}")
        return self._publish(name, newest.path, StructType.fromJson(json.loads(newest.schema)))

    def drop(self, name: str) -> None:
        """Take ``name`` out of use; a name that isn't there is no error. Files stay, for those who still read them."""
        self._log(name).append([(new_run_id(), name, None, None)])
        self.spark.sql(f"DROP VIEW IF EXISTS `{name}`")

    def names(self) -> list[str]:
        """The tables that can be opened."""
        newest = self._log("*").read().groupBy("name").agg(F.max_by(F.col("path").isNotNull(), "at").alias("stored"))
        return sorted(row.name for row in newest.where("stored").collect())

    def attach(self) -> list[str]:
        """Put all stored tables into this application's catalog; returns their names."""
        names = self.names()
        for name in names:
            self.open(name)
        return names


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a single CSV file with a header row and quoted text.

    The report is small (a histogram), so it is coalesced to one part file for
    spreadsheet use. Values containing commas stay quoted. Returns the rows
    read back from the file.
    """
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .csv(path)
    )
    return df.sparkSession.read.schema(df.schema).option("header", True).option("escape", '"').csv(path)
