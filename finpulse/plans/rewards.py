"""Reward points: completed postings at their newest undeleted version, credited
totals and monthly point categories per user."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpulse.functions.columns import in_range, month_start
from finpulse.operators.versioning import latest_eligible_version
from finpulse.sources.schemas import REWARD_POINT_COLUMNS

MONEY_SUM = "decimal(38,2)"
REWARD_COLUMNS = ("user_id", "txn_date", "txn_id", "instrument", "action", "txn_type", "txn_amount")


def completed_rewards(rewards_ledger: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Distinct completed postings dated in ``[start, end]`` (without ``start``, of all dates) at their newest undeleted version.

    The version is chosen among undeleted rows (NULL ``is_deleted`` is not
    "undeleted"); every row at that version is kept before the status and date
    filters, which apply afterwards.
    """
    chosen = latest_eligible_version(rewards_ledger, "rwd_txn_id", "updated_ts", F.col("is_deleted") == F.lit(False))
    completed = chosen.withColumn("txn_date", F.to_date("txn_ts")).where(F.col("txn_status") == "completed")
    if start is not None:
        completed = completed.where(in_range("txn_date", start, end))
    return completed.select(*REWARD_COLUMNS).distinct()


def is_credit() -> Column:
    """Whether a posting credits points and is no cash conversion (a NULL action does not count)."""
    return (F.col("txn_type") == "credit") & (F.col("action") != "convert-to-cash")


def rewards_credited(completed: DataFrame) -> DataFrame:
    """Credited points excluding cash conversions (a NULL action is excluded too)."""
    return completed.agg(F.sum(F.when(is_credit(), F.col("txn_amount"))).cast(MONEY_SUM).alias("credited"))


def rewards_monthly(user_rewards: DataFrame) -> DataFrame:
    """Seven point categories summed per user and month."""
    return (
        user_rewards.withColumn("txn_mo", month_start("txn_date"))
        .groupBy("user_id", "txn_mo")
        .agg(*[F.sum(c).cast(MONEY_SUM).alias(c) for c in REWARD_POINT_COLUMNS])
    )
