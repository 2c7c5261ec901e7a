"""Data checks over the ledger and dimension tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpulse import config as C
from finpulse.operators.versioning import latest_eligible_version
from finpulse.functions.rules import eligibility
from finpulse.plans.ledger import KEY, VERSION


def daily_deposit_split(eligible: DataFrame, since: dt.date, n: int = 10) -> DataFrame:
    """Off-app vs in-app deposits on the first ``n`` transaction dates from ``since``.

    Off-app deposits have no channel and a payer narration that does not
    mention a refund; in-app deposits have any recorded channel.
    """
    dep = F.col("transaction_type") == C.DEPOSIT
    payer = F.col("cbs_log_payer_particulars")
    off = dep & F.col("transaction_channel").isNull() & payer.isNotNull() & ~F.lower(payer).like("%refund%")
    on = dep & F.col("transaction_channel").isNotNull()
    return (
        eligible.where(F.col("txn_date") >= F.lit(since))
        .groupBy("txn_date")
        .agg(
            F.count_distinct(F.when(off, F.col(KEY))).cast("bigint").alias("off_app_dep"),
            F.count_distinct(F.when(on, F.col(KEY))).cast("bigint").alias("in_app_dep"),
        )
        .orderBy("txn_date")
        .limit(n)
    )


DEPOSIT_CHANNELS = ("ADD_MONEY", "BANK_TRANSFER", "UPI", "")


def daily_channel_deposits(facts: DataFrame, channels=DEPOSIT_CHANNELS, n: int = 10) -> DataFrame:
    """Distinct in-app deposits through ``channels`` on the latest ``n`` dates."""
    return (
        facts.where(
            (F.col("transaction_type") == C.DEPOSIT)
            & F.col("transaction_channel").isin(*channels)
            & F.col("txn_date").isNotNull()
        )
        .groupBy("txn_date")
        .agg(F.count_distinct(KEY).cast("bigint").alias("deposits"))
        .orderBy(F.col("txn_date").desc())
        .limit(n)
    )


def reversal_audit(ledger: DataFrame, n: int = 10) -> DataFrame:
    """Distinct (status, payer narration) of UPI deposits mentioning a reversal or refund."""
    chosen = latest_eligible_version(ledger, KEY, VERSION, eligibility("any_status"))
    payer = F.lower(F.col("cbs_log_payer_particulars"))
    return (
        chosen.where(
            (F.col("transaction_type") == C.DEPOSIT)
            & (F.col("transaction_channel") == "UPI")
            & (payer.like("%reversal%") | payer.like("%refund%"))
        )
        .select("reconciliation_status", "cbs_log_payer_particulars")
        .distinct()
        .orderBy(F.col("reconciliation_status").asc_nulls_last(), F.col("cbs_log_payer_particulars").asc_nulls_last())
        .limit(n)
    )


def settled_deposit_count(ledger: DataFrame) -> DataFrame:
    """Distinct deposits at their newest settled, external, clean version."""
    chosen = latest_eligible_version(ledger, KEY, VERSION, eligibility("strict_settled"))
    return chosen.agg(
        F.count_distinct(F.when(F.col("transaction_type") == C.DEPOSIT, F.col(KEY))).cast("bigint").alias("deposits")
    )


def duplicate_key_check(df: DataFrame, key: str, n: int = 2) -> DataFrame:
    """The ``n`` most frequent keys with their row counts (NULL is its own key)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).orderBy(F.col("row_count").desc()).limit(n)


def cardinality_check(df: DataFrame, key: str = "user_id") -> DataFrame:
    """Row count beside the number of distinct non-NULL keys."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct(key).cast("bigint").alias("distinct_users"),
    )
