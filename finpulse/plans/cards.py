"""Debit-card economics: priced card withdrawals and the card dashboard reports.

"Priced rows" are current ledger rows (newest version, ties kept) that are card
withdrawals, classified by use, type and scope and priced from the rate card.
Pricing is a CASE expression, so the priced rows come out of the same stage as
the version-choice join with no further join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpulse import config as C
from finpulse.functions.columns import month_start, txn_time
from finpulse.functions.rules import card_scope, card_type, card_use, card_withdrawal, gross_profit, rate_prices
from finpulse.operators.aggregates import optional_month_range

WHOLE = "decimal(38,0)"
PRICE_SUM = "decimal(38,6)"
MONEY_SUM = "decimal(38,2)"


def round_whole(c: Column) -> Column:
    """Round half away from zero to whole currency units."""
    return F.round(c, 0).cast(WHOLE)


def priced_card_withdrawals(current: DataFrame, rate_card: C.RateCard = C.RateCard()) -> DataFrame:
    """Current card withdrawals with use, type, scope, month and revenue / expense / gross profit."""
    classified = current.where(card_withdrawal()).select(
        "reconciliation_id",
        "customer_id",
        month_start(txn_time()).alias("month_date"),
        "transaction_amount",
        card_use().alias("card_use"),
        card_type().alias("card_type"),
        card_scope().alias("card_scope"),
    )
    revenue, expense = rate_prices(F.col("transaction_amount"), F.col("card_scope"), F.col("card_type"), rate_card)
    return classified.withColumns({"revenue": revenue, "expense": expense}).withColumn(
        "gross_profit", gross_profit(F.col("revenue"), F.col("expense"))
    )


def with_pricing(current: DataFrame, rate_card: C.RateCard = C.RateCard(), keep: list[str] | None = None,
                 ) -> DataFrame:
    """Every current row with withdrawal and priced flags and, for priced rows, the prices.

    Lets one pass over the current rows feed reports that need both all
    withdrawals and the priced ones.
    """
    flagged = current.select(
        *(keep or []),
        "reconciliation_id",
        "customer_id",
        "transaction_amount",
        month_start(txn_time()).alias("month_date"),
        F.coalesce(F.col("transaction_type") == C.WITHDRAWAL, F.lit(False)).alias("is_withdrawal"),
        F.coalesce(card_withdrawal(), F.lit(False)).alias("is_priced"),
        card_use().alias("card_use"),
        card_scope().alias("card_scope"),
        card_type().alias("card_type"),
    )
    revenue, expense = rate_prices(F.col("transaction_amount"), F.col("card_scope"), F.col("card_type"), rate_card)
    priced_only = F.col("is_priced")
    return flagged.withColumns(
        {"revenue": F.when(priced_only, revenue), "expense": F.when(priced_only, expense)}
    ).withColumn("gross_profit", gross_profit(F.col("revenue"), F.col("expense")))


def card_overview(current: DataFrame, rate_card: C.RateCard = C.RateCard()) -> DataFrame:
    """One-row dashboard over current rows; see :func:`card_overview_from`."""
    return card_overview_from(with_pricing(current, rate_card))


def card_overview_from(rows: DataFrame) -> DataFrame:
    """One-row dashboard of all, withdrawal and priced volumes, revenue, expense and profit.

    One pass: a grouping-sets aggregate reduces the rows per transaction id and,
    in the same aggregate, per customer (a constant 2x Expand that feeds
    straight into map-side partial aggregation, so a hot id or customer
    collapses before the shuffle). A final one-row reduce splits the two sets
    by ``grouping_id``. This avoids both the row-multiplying Expand of many
    DISTINCT aggregates and a second scan and version choice for the user
    counts. Amounts are summed per row, so tied versions add twice but count
    once. ``rows`` is the output of :func:`with_pricing`.
    """
    amt = F.col("transaction_amount")
    reduced = rows.groupingSets(
        [["reconciliation_id"], ["customer_id"]], "reconciliation_id", "customer_id"
    ).agg(
        F.grouping_id().alias("set_id"),
        F.sum(amt).alias("total_amt"),
        F.sum(F.when(F.col("is_withdrawal"), amt)).alias("debit_amt"),
        F.sum(F.when(F.col("is_priced"), amt)).alias("revenue_amt"),
        F.sum("revenue").alias("revenue"),
        F.sum("expense").alias("expense"),
        F.sum("gross_profit").alias("gross_profit"),
        F.max(F.col("is_withdrawal").cast("int")).alias("w"),
        F.max(F.col("is_priced").cast("int")).alias("p"),
    )
    # grouping_id sets a bit for each column left out of the set: customer -> 1, id -> 2.
    txn = F.col("set_id") == 1
    user = (F.col("set_id") == 2) & F.col("customer_id").isNotNull()

    def on(cond: Column, c: str) -> Column:
        return F.sum(F.when(cond, F.col(c)))

    totals = reduced.agg(
        F.count(F.when(user, 1)).alias("total_user"),
        F.count(F.when(txn, 1)).alias("total_txn_count"),
        on(txn, "total_amt").alias("total_txn_amt"),
        on(user, "w").alias("debit_user"),
        on(txn, "w").alias("debit_txn_count"),
        on(txn, "debit_amt").alias("debit_txn_amt"),
        on(user, "p").alias("revenue_user"),
        on(txn, "p").alias("revenue_txn_count"),
        on(txn, "revenue_amt").alias("revenue_txn_amt"),
        on(txn, "revenue").alias("revenue"),
        on(txn, "expense").alias("expense"),
        on(txn, "gross_profit").alias("gross_profit"),
    )
    def counts(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return totals.select(
        counts("total_user"),
        counts("total_txn_count"),
        round_whole(F.col("total_txn_amt")).alias("total_txn_amt"),
        counts("debit_user"),
        counts("debit_txn_count"),
        round_whole(F.col("debit_txn_amt")).alias("debit_txn_amt"),
        counts("revenue_user"),
        counts("revenue_txn_count"),
        round_whole(F.col("revenue_txn_amt")).alias("revenue_txn_amt"),
        round_whole(F.col("revenue")).alias("revenue"),
        round_whole(F.col("expense")).alias("expense"),
        round_whole(F.col("gross_profit")).alias("gross_profit"),
    )


PRICED_COLUMNS = (
    "reconciliation_id",
    "customer_id",
    "month_date",
    "transaction_amount",
    "card_use",
    "card_type",
    "card_scope",
    "revenue",
    "expense",
    "gross_profit",
)


def priced_view(rows: DataFrame) -> DataFrame:
    """The priced rows among :func:`with_pricing` rows, in the priced-withdrawal layout."""
    return rows.where(F.col("is_priced")).select(*PRICED_COLUMNS)


def card_monthly_pnl(priced_rows: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Monthly revenue, gross profit and expense, each rounded; optional month range."""
    return (
        optional_month_range(priced_rows, "month_date", start, end)
        .groupBy("month_date")
        .agg(
            round_whole(F.sum("revenue")).alias("revenue"),
            round_whole(F.sum("gross_profit")).alias("gross_profit"),
            round_whole(F.sum("expense")).alias("expense"),
        )
        .orderBy(F.col("month_date").desc_nulls_last())
    )


def card_monthly_table(current: DataFrame, rate_card: C.RateCard = C.RateCard()) -> DataFrame:
    """Monthly table over current rows; see :func:`card_monthly_table_from`."""
    return card_monthly_table_from(with_pricing(current, rate_card))


def card_monthly_table_from(rows: DataFrame) -> DataFrame:
    """Per month with priced rows: all-withdrawal amount, priced amount, revenue, expense, profit.

    One grouped pass with conditional sums over :func:`with_pricing` rows.
    """
    rows = rows.where(F.col("month_date").isNotNull())
    amt = F.col("transaction_amount")
    return (
        rows.groupBy("month_date")
        .agg(
            F.sum(F.when(F.col("is_withdrawal"), amt)).alias("debit_txn_amt"),
            F.sum(F.when(F.col("is_priced"), amt)).alias("revenue_txn_amt"),
            F.sum("revenue").alias("revenue"),
            F.sum("expense").alias("expense"),
            F.sum("gross_profit").alias("gross_profit"),
            F.max(F.col("is_priced").cast("int")).alias("__has_priced"),
        )
        .where(F.col("__has_priced") == 1)
        .select(
            "month_date",
            *[round_whole(F.col(c)).alias(c) for c in
              ("debit_txn_amt", "revenue_txn_amt", "revenue", "expense", "gross_profit")],
        )
        .orderBy(F.col("month_date").desc_nulls_last())
    )


def card_revenue_users(priced_rows: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                       ) -> DataFrame:
    """Per month, distinct users and transactions of interchange-earning (non-ATM, scoped) withdrawals."""
    earning = (F.col("card_type") == "Non_ATM") & F.col("card_scope").isin("DOMESTIC", "INTERNATIONAL")
    return (
        optional_month_range(priced_rows, "month_date", start, end)
        .groupBy("month_date")
        .agg(
            F.count_distinct(F.when(earning, F.col("customer_id"))).alias("revenue_users"),
            F.count_distinct(F.when(earning, F.col("reconciliation_id"))).alias("revenue_txns"),
        )
        .select("month_date", F.col("revenue_users").cast("bigint"), F.col("revenue_txns").cast("bigint"))
        .orderBy(F.col("month_date").desc_nulls_last())
    )


def card_profit_by(priced_rows: DataFrame, dim: str, start: dt.date | None = None, end: dt.date | None = None,
                   ) -> DataFrame:
    """Unrounded monthly gross profit split by ``dim`` (card_type, card_scope or card_use).

    Rows with no scope are not priced and are left out.
    """
    return (
        optional_month_range(priced_rows, "month_date", start, end)
        .where(F.col("card_scope").isNotNull())
        .groupBy("month_date", dim)
        .agg(F.sum("gross_profit").cast(PRICE_SUM).alias("gross_profit"))
        .orderBy(F.col("month_date").asc_nulls_last(), F.col(dim).asc_nulls_last())
    )


# ----------------------------------------------------------------------------
# Reports over the classified card transaction table
# ----------------------------------------------------------------------------


def _card_window(card_txns: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    if start is None or end is None:
        return card_txns
    return card_txns.where(F.col("txn_date").between(F.lit(start), F.lit(end)))


def card_mix(card_txns: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct transactions and amount by scope and type in a date range."""
    return (
        _card_window(card_txns, start, end)
        .groupBy("dc_txn_scope", "dc_txn_type")
        .agg(
            F.count_distinct("txn_id").cast("bigint").alias("txn_count"),
            F.sum("txn_amount").cast(MONEY_SUM).alias("txn_amount"),
        )
        .orderBy(F.col("dc_txn_scope").asc_nulls_last(), F.col("dc_txn_type").asc_nulls_last())
    )


def user_ticket_sizes(card_txns: DataFrame, start: dt.date, end: dt.date,
                      scopes: tuple[str, ...] = ("DOMESTIC", "INTERNATIONAL")) -> DataFrame:
    """Per scope and user: amount divided by distinct transactions (repeats add amount twice)."""
    return (
        _card_window(card_txns, start, end)
        .where(F.col("dc_txn_scope").isin(*scopes))
        .groupBy("dc_txn_scope", "user_id")
        .agg(F.sum("txn_amount").alias("amt"), F.count_distinct("txn_id").alias("n"))
        .select("dc_txn_scope", "user_id", F.try_divide(F.col("amt").cast("double"), F.col("n")).alias("ticket"))
    )


def card_slice_totals(card_txns: DataFrame, scope: str = "DOMESTIC", ctype: str = "ATM") -> DataFrame:
    """Users, transactions and amount of one (scope, type) slice over all dates."""
    return (
        card_txns.where((F.col("dc_txn_scope") == scope) & (F.col("dc_txn_type") == ctype))
        .agg(
            F.count_distinct("user_id").cast("bigint").alias("users"),
            F.count_distinct("txn_id").cast("bigint").alias("txns"),
            F.sum("txn_amount").cast(MONEY_SUM).alias("amount"),
        )
    )


def reward_yield(priced: DataFrame, credits: DataFrame) -> DataFrame:
    """Per month, scope and type: card transactions and their profit beside the points credited for them.

    ``credits`` are credited postings; their points are summed per transaction (``txn_id``) first."""
    slices = ["month_date", "card_scope", "card_type"]
    points = credits.where(F.col("txn_id").isNotNull()).groupBy(F.col("txn_id").alias("reconciliation_id")).agg(
        F.coalesce(F.sum("txn_amount"), F.lit(0)).alias("points"))
    per_txn = priced.groupBy(*slices, "reconciliation_id").agg(F.sum("gross_profit").alias("gross_profit"))
    return per_txn.join(points, "reconciliation_id", "left").groupBy(*slices).agg(
        F.count(F.lit(1)).alias("card_txns"),
        F.sum("gross_profit").cast(PRICE_SUM).alias("gross_profit"),
        F.count("points").alias("rewarded_txns"),
        F.coalesce(F.sum("points"), F.lit(0)).cast(MONEY_SUM).alias("points"),
    )


def source_reconciliation(card_txns: DataFrame, priced: DataFrame) -> DataFrame:
    """Every card transaction of the prepared table or the ledger, and how the two compare."""
    prepared = card_txns.where(F.col("txn_id").isNotNull()).groupBy("txn_id").agg(F.max("txn_amount").alias("prepared"))
    ledger = priced.select("reconciliation_id", "transaction_amount").distinct()
    both = prepared.join(ledger, F.col("txn_id") == F.col("reconciliation_id"), "full_outer")
    amount = F.col("transaction_amount")
    merged = both.groupBy(F.coalesce("txn_id", "reconciliation_id").alias("txn_id")).agg(
        F.count("txn_id").alias("in_prepared"),
        F.count("reconciliation_id").alias("in_ledger"),
        F.max("prepared").alias("card_txns_amount"),
        F.max(F.when(amount == F.col("prepared"), amount)).alias("matching"),
        F.max(amount).alias("greatest"),
    )
    outcome = (
        F.when(F.col("in_ledger") == 0, "only_card_txns")
        .when(F.col("in_prepared") == 0, "only_ledger")
        .when(F.col("matching").isNotNull(), "matched")
        .otherwise("amount_differs")
    )
    return merged.select("txn_id", outcome.alias("outcome"), "card_txns_amount", F.coalesce("matching", "greatest").alias("ledger_amount"))
