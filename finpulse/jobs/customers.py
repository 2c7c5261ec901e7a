"""Jobs that look at customers across tables: statements, retention, float and dormancy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from finpulse.config import PERIODS
from finpulse.plans import cards as CP
from finpulse.plans import customers as P
from finpulse.plans import ledger as LG
from finpulse.sources.sinks import ResultStore
from finpulse.sources.tables import Tables


def customer_month_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, card profit, reward points, closing balance and value per customer and month."""
    t = Tables(spark, data_dir)
    return P.month_statement(
        LG.eligible_rows(t.ledger), CP.priced_card_withdrawals(LG.current_versions(t.ledger)), t.user_rewards,
        t.eod_balance, t.ltv_monthly, PERIODS.value_first_month, PERIODS.value_last_month,
    )


def signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each signup month's customers who transact in each later month."""
    t = Tables(spark, data_dir)
    return P.signup_retention(t.onboarding, LG.eligible_rows(t.ledger), PERIODS.matrix_first_month, PERIODS.matrix_last_month)


def daily_float_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer money held on each day, with gaps between balance reports filled."""
    return P.daily_float(Tables(spark, data_dir).eod_balance, PERIODS.detail_start, PERIODS.detail_end)


def dormancy_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each customer makes no transaction in June 2022, learned from who went quiet in May."""
    eligible = LG.eligible_rows(Tables(spark, data_dir).ledger).select("user_id", "reconciliation_id", "txn_date")
    store = ResultStore(spark)
    dated = store.save(eligible.where("txn_date is not null").distinct(), "dated_transactions")
    day = dt.date
    past = P.transaction_habits(dated, day(2022, 4, 30), day(2022, 5, 1), day(2022, 5, 31))
    present = P.transaction_habits(dated, day(2022, 5, 31), day(2022, 6, 1), day(2022, 6, 30))
    return P.dormancy_risk(store.save(past, "dormancy_examples"), present)
