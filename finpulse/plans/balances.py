"""Balances: account snapshots summed per user, and end-of-day balance statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpulse.functions.columns import floor_at_zero
from finpulse.operators.versioning import newest_row_per_key

MONEY_SUM = "decimal(38,2)"


# Newest posting first (NULL time last), then the greater balance (NULL last).
POSTING_ORDER = ("cbs_txn_date", "current_balance")


def balance_snapshot(account_balance: DataFrame, on: dt.date | None = None) -> DataFrame:
    """Newest posting per user, account and day, for one snapshot day.

    ``on=None`` takes the table-wide latest ``update_date`` (a scalar subquery
    evaluated once); otherwise exactly the given day. Users without a row that
    day are absent: there is no carry-forward.
    """
    day = F.lit(on) if on is not None else account_balance.select(F.max("update_date")).scalar()
    rows = account_balance.where(F.col("update_date") == day)
    return newest_row_per_key(rows, ["user_id", "account_id", "update_date"], POSTING_ORDER)


def user_balances(snapshot: DataFrame) -> DataFrame:
    """Per user and day: the summed balance (``raw_balance``) and that sum floored at zero.

    Flooring happens after summing, so accounts at -50 and 30 give 0.
    """
    return (
        snapshot.groupBy("user_id", "update_date")
        .agg(F.sum("current_balance").cast(MONEY_SUM).alias("raw_balance"))
        .withColumn("acc_balance", floor_at_zero("raw_balance").cast(MONEY_SUM))
    )


def per_user_eod(eod_balance: DataFrame) -> DataFrame:
    """Per user: greatest day counter and summed daily average balance."""
    return eod_balance.groupBy("user_id").agg(
        F.max("n_days").alias("max_n_days"), F.sum("daily_avg_balance").alias("s")
    )


def median_balance_days(eod_balance: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median across users of their greatest day counter (bounded-memory sketch)."""
    return per_user_eod(eod_balance).agg(
        F.percentile_approx("max_n_days", 0.5, accuracy).cast("bigint").alias("median_days")
    )


def balance_totals(eod_balance: DataFrame) -> DataFrame:
    return per_user_eod(eod_balance).agg(
        F.sum("s").cast(MONEY_SUM).alias("sum_daily_avg_balance"),
        F.sum("max_n_days").cast("bigint").alias("sum_days"),
        F.count("user_id").cast("bigint").alias("user_count"),
    )


def median_user_balance(eod_balance: DataFrame, accuracy: int = 100_000) -> DataFrame:
    return per_user_eod(eod_balance).agg(
        F.percentile_approx("s", 0.5, accuracy).cast(MONEY_SUM).alias("median_balance"),
        F.sum("max_n_days").cast("bigint").alias("sum_days"),
        F.count("user_id").cast("bigint").alias("user_count"),
    )


def funded_users(eod_balance: DataFrame) -> DataFrame:
    return per_user_eod(eod_balance).agg(
        F.count(F.when(F.col("s") > 0, 1)).cast("bigint").alias("funded_users")
    )


def balance_extremes(eod_balance: DataFrame, top: int = 50, bottom: int = 10) -> DataFrame:
    """The ``top`` highest and ``bottom`` lowest users by summed daily average balance.

    Each side is a distributed take-ordered (per-partition top-k, then merge);
    ties at the cut go to the smaller user id.
    """
    sums = per_user_eod(eod_balance).where(F.col("s").isNotNull()).select(
        "user_id", F.col("s").cast(MONEY_SUM).alias("sum_daily_avg_balance")
    )
    high = sums.orderBy(F.col("sum_daily_avg_balance").desc(), F.col("user_id").asc()).limit(top)
    low = sums.orderBy(F.col("sum_daily_avg_balance").asc(), F.col("user_id").asc()).limit(bottom)
    return high.select(F.lit("top").alias("end"), "*").unionByName(low.select(F.lit("bottom").alias("end"), "*"))
