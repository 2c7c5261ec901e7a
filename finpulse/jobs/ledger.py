"""Ledger preparation jobs: current and eligible versions, facts, detail tables,
channel inference, the load-time quality check and reward postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finpulse.config import PERIODS
from finpulse.plans import ledger as P
from finpulse.plans import rewards as R
from finpulse.sources.sinks import ResultStore
from finpulse.sources.tables import Tables


def ledger_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version rows of every transaction, ties kept."""
    return P.current_versions(Tables(spark, data_dir).ledger)


def ledger_eligible_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each transaction's newest standard-eligible version."""
    return P.eligible_versions(Tables(spark, data_dir).ledger)


def transaction_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct eligible facts, the shared input of the activity matrices."""
    return P.transaction_facts(P.eligible_rows(Tables(spark, data_dir).ledger))


def transaction_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail rows of the value period, stored as the ``transaction_detail`` table."""
    detail = P.transaction_detail(
        P.eligible_rows(Tables(spark, data_dir).ledger), PERIODS.detail_start, PERIODS.detail_end
    )
    return ResultStore(spark).save(detail, "transaction_detail")


def transaction_detail_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail rows with derived card type and scope, stored as a named table."""
    detail = P.transaction_detail_classified(
        P.eligible_rows(Tables(spark, data_dir).ledger), PERIODS.detail_start, PERIODS.detail_end
    )
    return ResultStore(spark).save(detail, "transaction_detail_classified")


def infer_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows with the raw and the inferred channel."""
    return P.infer_channel(P.current_versions(Tables(spark, data_dir).ledger))


def ledger_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load check of the raw ledger, published as the ``ledger_quality_summary`` table."""
    return ResultStore(spark).save(P.quality_summary(Tables(spark, data_dir).ledger), "ledger_quality_summary")


def completed_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct completed reward postings of the reward month."""
    return R.completed_rewards(Tables(spark, data_dir).rewards_ledger, PERIODS.reward_start, PERIODS.reward_end)


def rewards_credited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points credited in the reward month, cash conversions excluded."""
    return R.rewards_credited(completed_rewards(spark, data_dir))


def rewards_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward points per user and month."""
    return R.rewards_monthly(Tables(spark, data_dir).user_rewards)
