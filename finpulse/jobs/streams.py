"""Incremental jobs: streaming card P&L, streaming Home viewers and the merged
current-state ledger table. State lives under the session's checkpoint folder,
keyed by the input path, so re-running a job resumes instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finpulse.config import PERIODS
from finpulse.sources.sinks import state_root
from finpulse.sources.tables import table_path
from finpulse.streaming.card_pnl import run_card_pnl_stream
from finpulse.streaming.home_viewers import run_home_viewers_stream
from finpulse.streaming.ledger_merge import run_ledger_merge

MERGE_COLUMNS = (
    "reconciliation_id",
    "updated_at",
    "customer_id",
    "transaction_amount",
    "transaction_type",
    "transaction_channel",
    "reconciliation_status",
)


def card_pnl_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly card P&L kept current over the ledger read as a stream."""
    return run_card_pnl_stream(spark, table_path(data_dir, "ledger"))


def home_viewers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-screen viewers of the active window kept current over events read as a stream."""
    return run_home_viewers_stream(spark, table_path(data_dir, "app_events"), PERIODS.active_start, PERIODS.active_end)


def ledger_current_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state ledger table maintained by merging files as they arrive."""
    source = table_path(data_dir, "ledger")
    return run_ledger_merge(spark, source, state_root(spark, "ledger_merge", source)).select(*MERGE_COLUMNS)
