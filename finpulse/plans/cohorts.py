"""Signup cohorts, identity-check (KYC) modes, the monthly activity matrix and
the cohort reports built from them.

The activity matrix counts, per user, metric and month, the distinct eligible
transactions matching each of fifteen overlapping metrics. It is computed in a
single pass over the eligible rows: flags per (user, month, transaction)
reduced map-side after the version-choice join, counts per (user, month)
with map-side partial aggregation, then one pivot per user. No DISTINCT
aggregate is used, so there is no row-multiplying Expand.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpulse import config as C
from finpulse.functions.columns import in_range, month_label, month_list, month_start, whole_number, whole_units_between

CREATED = "user_saving_account_created_date"
KYC_DONE = "full_kyc_completion_date"


def signup_cohort(onboarding: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Users whose first account-creation date falls in ``[start, end]`` (window after the minimum)."""
    return (
        onboarding.where(F.col(CREATED).isNotNull())
        .groupBy(F.col("prospective_user_id").alias("user_id"))
        .agg(F.min(F.to_date(CREATED)).alias("acc_created_date"))
        .where(in_range("acc_created_date", start, end))
    )


def kyc_mode(onboarding: DataFrame, minutes: int = 30, account_type: str = "full") -> DataFrame:
    """Full-account users with both times, classified ETB (KYC within ``minutes``) or VKYC.

    Whole minutes are truncated toward zero; KYC before creation counts as ETB.
    A user with several distinct onboarding rows can have several rows.
    """
    m = whole_units_between("MINUTE", CREATED, KYC_DONE)
    return (
        onboarding.where(
            (F.col("user_saving_account_type") == account_type) & F.col(CREATED).isNotNull() & F.col(KYC_DONE).isNotNull()
        )
        .select(
            F.col("prospective_user_id").alias("user_id"),
            F.lit("FKYC").alias("kyc_flag"),
            F.when(m < minutes, F.lit("ETB")).otherwise(F.lit("VKYC")).alias("kyc_mode"),
            F.col(CREATED).alias("created"),
            F.col(KYC_DONE).alias("kyc_done"),
            m.cast("bigint").alias("minutes"),
        )
        .distinct()
    )


def kyc_flag(onboarding: DataFrame, account_type: str = "full") -> DataFrame:
    """Users holding a full account, flagged FKYC; times not required."""
    return (
        onboarding.where(F.col("user_saving_account_type") == account_type)
        .select(F.col("prospective_user_id").alias("user_id"))
        .distinct()
        .withColumn("kyc_flag", F.lit("FKYC"))
    )


def kyc_time_known_customers(onboarding: DataFrame, credit_reports: DataFrame, low: int = 1, high: int = 6,
                             ) -> DataFrame:
    """KYC seconds of bank-known customers, once per qualifying report date on or before creation.

    Known customers have a bureau score in ``[low, high]``. The join is an
    equi-join on the user with a date condition, so it shuffles on the user only.
    """
    reports = (
        credit_reports.where(whole_number("bureau_score").between(low, high))
        .select(F.col("userid").alias("user_id"), "report_order_date")
        .distinct()
    )
    ob = (
        onboarding.where(F.col(CREATED).isNotNull() & F.col(KYC_DONE).isNotNull())
        .select(F.col("prospective_user_id").alias("user_id"), F.col(CREATED).alias("created"),
                F.col(KYC_DONE).alias("kyc_done"))
        .distinct()
    )
    joined = ob.join(reports, "user_id", "inner").where(
        F.col("report_order_date").try_cast("date") <= F.to_date("created")
    )
    return joined.select(
        "user_id", "created", "kyc_done", "report_order_date",
        whole_units_between("SECOND", "created", "kyc_done").cast("bigint").alias("seconds"),
    )


# ----------------------------------------------------------------------------
# Activity metrics
# ----------------------------------------------------------------------------


def _metric_conditions() -> dict[str, Column]:
    ch, kind = F.col("transaction_channel"), F.col("transaction_type")
    card, transfer = F.col("debit_card_txn_type"), F.col("bank_transfer_type")
    dep, wd = kind == C.DEPOSIT, kind == C.WITHDRAWAL
    off = ch.isNull()
    return {
        "txns": F.lit(True),
        "off_app_deposit": dep & off,
        "off_app_deposit_ex_interest": dep & off & (transfer.isNull() | (transfer != "SB_INTEREST")),
        "off_app_withdrawal": wd & off,
        "add_money": dep & (ch == "ADD_MONEY"),
        "transfer_deposit": dep & (ch == "BANK_TRANSFER"),
        "upi_deposit": dep & (ch == "UPI"),
        "interest_credit": dep & off & (transfer == "SB_INTEREST"),
        "atm": wd & (ch == "DEBIT_CARD") & (card == "ATM_WITH"),
        "pos": wd & (ch == "DEBIT_CARD") & card.isin("POS", "CONTACTLESS_POS"),
        "ecom": wd & (ch == "DEBIT_CARD") & (card == "ECOM"),
        "transfer_withdrawal": wd & ch.isin("BANK_TRANSFER", "MANDATE"),
        "upi_withdrawal": wd & (ch == "UPI"),
        "off_app": off,
        "in_app": ch.isNotNull(),
    }


# The fifteen activity metrics, in report order.
METRICS: tuple[str, ...] = (
    "txns",
    "off_app_deposit",
    "off_app_deposit_ex_interest",
    "off_app_withdrawal",
    "add_money",
    "transfer_deposit",
    "upi_deposit",
    "interest_credit",
    "atm",
    "pos",
    "ecom",
    "transfer_withdrawal",
    "upi_withdrawal",
    "off_app",
    "in_app",
)


def _transaction_flags(eligible: DataFrame, metrics: Sequence[str], months: Sequence[dt.date]) -> DataFrame:
    """One row per (user, month, transaction) with a 0/1 flag per metric.

    Months outside ``months`` collapse into a NULL month so that users whose
    facts all lie elsewhere still get a row (and so zeros, not NULLs, later).
    Flags are partially aggregated map-side before the shuffle.
    """
    conds = _metric_conditions()
    first, last = min(months), max(months)
    m = month_start("txn_date")
    month = F.when(m.between(F.lit(first), F.lit(last)), m)
    return (
        eligible.where(F.col("user_id").isNotNull())
        .select("user_id", "reconciliation_id", month.alias("month"),
                *[F.coalesce(conds[k], F.lit(False)).cast("int").alias(k) for k in metrics])
        .groupBy("user_id", "month", "reconciliation_id")
        .agg(*[F.max(k).alias(k) for k in metrics])
    )


def monthly_counts(eligible: DataFrame, metrics: Sequence[str], months: Sequence[dt.date]) -> DataFrame:
    """Per (user, month): distinct transactions matching each metric (NULL month = outside ``months``)."""
    flags = _transaction_flags(eligible, metrics, months)
    return flags.groupBy("user_id", "month").agg(*[F.sum(k).cast("bigint").alias(k) for k in metrics])


def matrix_wide(eligible: DataFrame, metrics: Sequence[str], months: Sequence[dt.date],
                users: DataFrame | None = None) -> DataFrame:
    """One row per user with any eligible transaction; columns ``<metric>_<yyyy_mm>``, 0 when empty.

    The pivot places each month's counts in its column per user. With ``users``, only
    theirs are kept: counts are joined, not transactions, so a very active customer
    brings one row per month to the join. The output projection is passed as SQL text in one
    call, which keeps plan construction cheap for a couple of hundred columns.
    """
    if users is None:
        counts = _transaction_flags(eligible, metrics, months)
    else:
        counts = monthly_counts(eligible, metrics, months).join(users, "user_id", "left_semi")
    wide = counts.groupBy("user_id").pivot("month", list(months)).agg(*[F.sum(k).alias(k) for k in metrics])
    cols = []
    for k in metrics:
        for mo in months:
            src = f"{mo.isoformat()}_{k}" if len(metrics) > 1 else mo.isoformat()
            cols.append(f"CAST(coalesce(`{src}`, 0) AS BIGINT) AS {k}_{month_label(mo)}")
    return wide.selectExpr("user_id", *cols)


def activity_matrix(eligible: DataFrame, months: Sequence[dt.date], metrics: Sequence[str] = METRICS) -> DataFrame:
    """Long matrix: (user, metric, month, txn_count) for every user with a fact, metric and month.

    The wide per-user row is unpivoted with one ``stack`` generator.
    """
    wide = matrix_wide(eligible, metrics, months)
    cells = ", ".join(f"'{k}', DATE'{mo.isoformat()}', {k}_{month_label(mo)}" for k in metrics for mo in months)
    return wide.selectExpr("user_id", f"stack({len(metrics) * len(months)}, {cells}) AS (metric, month, txn_count)")


def cohort_report(cohort: DataFrame, eligible: DataFrame, metrics: Sequence[str], months: Sequence[dt.date],
                  kyc: DataFrame | None, balance: DataFrame | None, extra: DataFrame | None = None) -> DataFrame:
    """Cohort users left-joined to KYC columns, a balance, the wide matrix and extra columns.

    Transactions are counted per user and month before they meet the cohort. Users without
    any eligible transaction get NULL matrix cells; users with facts outside the months get 0.
    ``cohort``, ``balance`` and ``extra`` have one row per user and ``kyc`` distinct rows, so the
    report's rows are distinct: a user with both KYC modes has two.
    """
    users = cohort.select("user_id")
    out = users
    if kyc is not None:
        out = out.join(kyc, "user_id", "left")
    if balance is not None:
        out = out.join(balance.select("user_id", "acc_balance"), "user_id", "left")
    out = out.join(matrix_wide(eligible, metrics, months, users), "user_id", "left")
    if extra is not None:
        out = out.join(extra, "user_id", "left")
    return out


def matrix_months(periods: C.Periods = C.PERIODS) -> list[dt.date]:
    return month_list(periods.matrix_first_month, periods.matrix_last_month)
