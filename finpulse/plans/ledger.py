"""Ledger preparation: version choice, eligible transaction facts, detail rows,
channel inference and a load-time quality summary.

The ledger holds one row per version of a transaction. Reports never filter by
date, user or status before choosing versions: that would revive superseded
versions. Version choice takes the greatest version per ``reconciliation_id``
with map-side partial aggregation and joins the rows back on the id at that
version. The optimizer makes the version part of the join key, so the rows are
hashed by (version, id): a hot id's older versions spread over many tasks and
adaptive execution can split its newest-version rows. The aggregations that
follow reduce map-side before their own shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpulse.functions.columns import in_range, txn_time
from finpulse.functions.rules import card_scope, card_type, eligibility, inferred_channel
from finpulse.operators.versioning import latest_eligible_version, latest_version
from finpulse.sources.schemas import LEDGER

KEY = "reconciliation_id"
VERSION = "updated_at"
MONEY_SUM = "decimal(38,2)"


def current_versions(ledger: DataFrame) -> DataFrame:
    """Current state of every transaction: all rows at the newest ``updated_at``, ties kept."""
    return latest_version(ledger, KEY, VERSION)


def with_user_and_date(df: DataFrame) -> DataFrame:
    """Adds ``user_id`` (the customer) and ``txn_date`` (core-banking date, else payment date)."""
    return df.withColumn("user_id", F.col("customer_id")).withColumn("txn_date", F.to_date(txn_time()))


def eligible_rows(ledger: DataFrame, profile: str = "standard") -> DataFrame:
    """Rows at each transaction's newest eligible version, with ``user_id`` and ``txn_date``.

    All ledger columns are kept; column pruning removes the unused ones at the scan.
    """
    return with_user_and_date(latest_eligible_version(ledger, KEY, VERSION, eligibility(profile)))


ELIGIBLE_COLUMNS = (
    "reconciliation_id",
    "updated_at",
    "user_id",
    "txn_date",
    "account_id",
    "transaction_amount",
    "transaction_type",
    "transaction_channel",
    "reconciliation_status",
    "cbs_log_payee_particulars",
    "cbs_log_payer_particulars",
    "payments_log_payer_particulars",
    "debit_card_txn_type",
    "bank_transfer_type",
    "upi_mcc_code",
)

FACT_COLUMNS = (
    "reconciliation_id",
    "user_id",
    "txn_date",
    "transaction_amount",
    "transaction_type",
    "transaction_channel",
    "reconciliation_status",
    "cbs_log_payer_particulars",
    "debit_card_txn_type",
    "bank_transfer_type",
    "upi_mcc_code",
    "payments_record_status",
)


def eligible_versions(ledger: DataFrame, profile: str = "standard") -> DataFrame:
    """The published view of eligible rows (basis of activity and cohort jobs)."""
    return eligible_rows(ledger, profile).select(*ELIGIBLE_COLUMNS)


def transaction_facts(eligible: DataFrame) -> DataFrame:
    """Distinct eligible facts over the twelve fact columns (NULLs equal)."""
    return eligible.select(*FACT_COLUMNS).distinct()


DETAIL_KEYS = ("user_id", "reconciliation_id", "txn_date", "transaction_channel", "transaction_type")


def transaction_detail(eligible: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Summed eligible amounts per user, transaction, day, channel, direction and raw card columns.

    Only rows with a recorded channel (the empty string counts) dated in
    ``[start, end]``; the date filter applies after version choice.
    """
    return (
        eligible.where(F.col("transaction_channel").isNotNull() & in_range("txn_date", start, end))
        .groupBy(*DETAIL_KEYS, "debit_card_txn_type", "debit_card_txn_scope")
        .agg(F.sum("transaction_amount").cast(MONEY_SUM).alias("amount"))
    )


def transaction_detail_classified(eligible: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """As :func:`transaction_detail`, grouped by derived card type and scope instead of raw ones."""
    return (
        eligible.where(F.col("transaction_channel").isNotNull() & in_range("txn_date", start, end))
        .withColumn("card_type", card_type())
        .withColumn("card_scope", card_scope())
        .groupBy(*DETAIL_KEYS, "card_type", "card_scope")
        .agg(F.sum("transaction_amount").cast(MONEY_SUM).alias("amount"))
    )


RAW_CARD_COLUMNS = ("debit_card_txn_type", "debit_card_txn_scope")
DERIVED_CARD_COLUMNS = ("card_type", "card_scope")


def transaction_detail_grain(eligible: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Summed amounts at the grain of both detail tables at once: raw and derived card columns.

    Amounts are decimals, so :func:`detail_from_grain` re-aggregates this table
    exactly into either detail table; a job that needs both chooses versions
    over the ledger once instead of twice.
    """
    return (
        eligible.where(F.col("transaction_channel").isNotNull() & in_range("txn_date", start, end))
        .withColumn("card_type", card_type())
        .withColumn("card_scope", card_scope())
        .groupBy(*DETAIL_KEYS, "debit_card_txn_type", "debit_card_txn_scope", "card_type", "card_scope")
        .agg(F.sum("transaction_amount").cast(MONEY_SUM).alias("amount"))
    )


def detail_from_grain(grain: DataFrame, card_columns: tuple[str, str]) -> DataFrame:
    """One detail table from :func:`transaction_detail_grain`: the raw card columns
    ``("debit_card_txn_type", "debit_card_txn_scope")`` or the derived ``("card_type", "card_scope")``."""
    return grain.groupBy(*DETAIL_KEYS, *card_columns).agg(F.sum("amount").cast(MONEY_SUM).alias("amount"))


def infer_channel(current: DataFrame) -> DataFrame:
    """Current rows with the raw channel and a channel inferred from narration."""
    return current.select(KEY, VERSION, "transaction_channel", inferred_channel().alias("inferred_channel"))


def quality_summary(ledger: DataFrame) -> DataFrame:
    """One-row load check of the raw ledger.

    Counts rows, NULL ids, NULL versions, exact repeats (rows minus distinct
    rows), distinct ids, ids whose newest version is held by differing rows,
    and NULL customers. The ledger is grouped on every column once; ids, and then the
    whole, are summed up from those groups.
    """
    n, key, version = F.col("n"), F.col(KEY), F.col(VERSION)
    distinct = ledger.groupBy(*LEDGER.fieldNames()).agg(F.count(F.lit(1)).alias("n"))
    per_version = distinct.groupBy(KEY, VERSION).agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(n).alias("n"),
        F.sum(F.when(F.col("customer_id").isNull(), n).otherwise(0)).alias("no_customer"),
    )
    per_id = per_version.groupBy(KEY).agg(
        F.max_by(F.when(version.isNotNull(), F.col("distinct_rows")), F.struct(version.isNotNull(), version)).alias("at_newest"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum(n).alias("n"),
        F.sum(F.when(version.isNull(), n).otherwise(0)).alias("no_version"),
        F.sum("no_customer").alias("no_customer"),
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return per_id.agg(
        total(n).alias("total_rows"),
        total(F.when(key.isNull(), n)).alias("null_id_rows"),
        total("no_version").alias("null_version_rows"),
        total(n - F.col("distinct_rows")).alias("repeated_rows"),
        F.count(key).alias("ids"),
        F.count(F.when(key.isNotNull() & (F.col("at_newest") >= 2), 1)).alias("tied_ids"),
        total("no_customer").alias("null_customer_rows"),
    )
