"""Customer lifetime value (CLV): the value window, monthly components, per-user
realised value, distributions and histograms.

``ltv_monthly`` holds one row per user and month with revenue lines, cost lines
and their net (CLV). "Windowed rows" are the months of the value period; some
reports read the whole table instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpulse.functions.rules import clv_bin, clv_bin_coarse
from finpulse.operators.aggregates import describe_numeric

MONEY_SUM = "decimal(38,2)"

COMPONENT_COLUMNS = (
    "domestic_interchange_revenue",
    "intl_interchange_revenue",
    "monthly_sum_daily_pf_revenue",
    "total_rewards_cost",
    "domestic_atm_cost",
    "domestic_non_atm_cost",
    "intl_atm_cost",
    "intl_non_atm_cost",
    "month_net_expense",
    "month_net_revenue",
    "month_net_clv",
)
COST_SHARES = (
    ("total_rewards_cost", "rewards_share"),
    ("domestic_atm_cost", "domestic_atm_share"),
    ("domestic_non_atm_cost", "domestic_non_atm_share"),
    ("intl_atm_cost", "intl_atm_share"),
    ("intl_non_atm_cost", "intl_non_atm_share"),
)
WINDOW_COLUMNS = (
    "user_id",
    "ltv_month",
    "ob_month",
    "media_source",
    "month_avg_balance",
    "dc_txn_count",
    "dc_txn_amount",
    "monthly_sum_daily_pf_revenue",
    "total_rewards_cost",
    "month_net_expense",
    "month_net_revenue",
    "month_net_clv",
)


def money_sum(c: str) -> Column:
    return F.sum(c).cast(MONEY_SUM).alias(c)


def ltv_window(ltv_monthly: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows whose month lies in ``[first, last]``; repeated rows kept, NULL months dropped."""
    return ltv_monthly.where(F.col("ltv_month").between(F.lit(first), F.lit(last)))


def ltv_components(window: DataFrame) -> DataFrame:
    """Per month: sums of the revenue lines, cost lines, net expense, net revenue and CLV."""
    return window.groupBy("ltv_month").agg(*[money_sum(c) for c in COMPONENT_COLUMNS])


def ltv_expense_share(components: DataFrame) -> DataFrame:
    """Each cost line's fraction of the month's net expense; zero or NULL expense gives NULL."""
    expense = F.col("month_net_expense").cast("double")
    return components.select(
        "ltv_month",
        *[F.try_divide(F.col(cost).cast("double"), F.nullif(expense, F.lit(0.0))).alias(name)
          for cost, name in COST_SHARES],
    )


def ltv_totals(window: DataFrame) -> DataFrame:
    """Whole-window card amount and count, distinct users, reward cost and summed balance."""
    return window.agg(
        money_sum("dc_txn_amount"),
        F.sum("dc_txn_count").cast("bigint").alias("dc_txn_count"),
        F.count_distinct("user_id").cast("bigint").alias("users"),
        money_sum("total_rewards_cost"),
        money_sum("month_avg_balance"),
    )


def ltv_monthly_kpis(ltv_monthly: DataFrame) -> DataFrame:
    """Per month over the whole table: users, balances, card activity, expense, revenue, CLV."""
    return ltv_monthly.groupBy("ltv_month").agg(
        F.count_distinct("user_id").cast("bigint").alias("users"),
        money_sum("eom_balance"),
        money_sum("month_avg_balance"),
        F.sum("dc_txn_count").cast("bigint").alias("dc_txn_count"),
        money_sum("dc_txn_amount"),
        money_sum("month_net_expense"),
        money_sum("month_net_revenue"),
        money_sum("month_net_clv"),
    )


def user_clv(rows: DataFrame) -> DataFrame:
    """Realised value per user: the sum of monthly CLV (no discounting or forecast)."""
    return rows.groupBy("user_id").agg(F.sum("month_net_clv").cast(MONEY_SUM).alias("clv"))


def profitable_users(ltv_monthly: DataFrame) -> DataFrame:
    """Number of users whose total CLV is strictly positive."""
    return (
        user_clv(ltv_monthly)
        .where(F.col("user_id").isNotNull())
        .agg(F.count(F.when(F.col("clv") > 0, 1)).cast("bigint").alias("profitable_users"))
    )


def clv_range(ltv_monthly: DataFrame) -> DataFrame:
    """Least and greatest per-user total CLV."""
    return user_clv(ltv_monthly).agg(
        F.min("clv").cast(MONEY_SUM).alias("min_clv"), F.max("clv").cast(MONEY_SUM).alias("max_clv")
    )


def clv_distribution_by_user(clv: DataFrame) -> DataFrame:
    return describe_numeric(clv, "clv")


def clv_distribution_by_month(window: DataFrame) -> DataFrame:
    monthly = window.groupBy("ltv_month").agg(F.sum("month_net_clv").alias("total"))
    return describe_numeric(monthly, "total")


def clv_histogram(clv: DataFrame) -> DataFrame:
    """Distinct users per twelve-bin label of their CLV; empty bins absent, NULL CLV its own bin."""
    return (
        clv.where(F.col("user_id").isNotNull())
        .withColumn("ltv_bin", clv_bin(F.col("clv")))
        .groupBy("ltv_bin")
        .agg(F.count_distinct("user_id").cast("bigint").alias("user_count"))
    )


def _monthly_user_clv(window: DataFrame) -> DataFrame:
    return (
        window.where(F.col("user_id").isNotNull())
        .groupBy("ltv_month", "user_id")
        .agg(F.sum("month_net_clv").alias("ltv"))
    )


def clv_histogram_monthly(window: DataFrame, coarse: bool = False) -> DataFrame:
    """Per month, users per bin of that month's CLV (not a running total)."""
    binner = clv_bin_coarse if coarse else clv_bin
    return (
        _monthly_user_clv(window)
        .withColumn("ltv_bin", binner(F.col("ltv")))
        .groupBy("ltv_month", "ltv_bin")
        .agg(F.count(F.lit(1)).cast("bigint").alias("user_count"))
        .orderBy("ltv_month", F.col("ltv_bin").asc_nulls_last())
    )


def busiest_key(df: DataFrame, key: str) -> str | None:
    """The key value holding the most rows, ties to the smallest value; None if there is no row with a key."""
    found = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .orderBy(F.col("__rows").desc(), F.col(key).asc())
        .first()
    )
    return found[key] if found else None


def trace_user(df: DataFrame, user: str | None, order: str, key: str = "user_id") -> DataFrame:
    """All rows of one user, in ``order``; none if ``user`` is None. The id reaches the scan as a filter."""
    return df.where(F.col(key) == F.lit(user).cast("string")).orderBy(order)


def ltv_examples(ltv_monthly: DataFrame, condition: Column, n: int = 5) -> DataFrame:
    """Example user-months that meet ``condition``, such as one source or a positive value."""
    return (
        ltv_monthly.where(condition)
        .select("user_id", "ltv_month", "media_source", "month_net_clv")
        .limit(n)
    )
