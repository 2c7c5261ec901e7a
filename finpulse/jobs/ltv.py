"""Lifetime-value, reward and value-segment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpulse import config as C
from finpulse.config import PERIODS
from finpulse.plans import ledger as LG
from finpulse.plans import ltv as P
from finpulse.plans import rewards as R
from finpulse.plans import segments as S
from finpulse.sources.sinks import ResultStore, export_csv
from finpulse.sources.tables import Tables
from finpulse.sources.user_rows import rows_by_user


def _window(t: Tables) -> DataFrame:
    return P.ltv_window(t.ltv_monthly, PERIODS.value_first_month, PERIODS.value_last_month)


def _segments(t: Tables) -> DataFrame:
    return S.value_segments(P.user_clv(_window(t)))


def ltv_window_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the windowed rows (all columns) as ``ltv_window`` and returns the report columns."""
    stored = ResultStore(spark).save(_window(Tables(spark, data_dir)), "ltv_window")
    return stored.select(*P.WINDOW_COLUMNS)


def ltv_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sums of revenue lines, cost lines, net expense, net revenue and CLV in the window."""
    return P.ltv_components(_window(Tables(spark, data_dir)))


def ltv_expense_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of each cost line in net expense."""
    return P.ltv_expense_share(P.ltv_components(_window(Tables(spark, data_dir))))


def ltv_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-window card amount and count, users, reward cost and summed balance."""
    return P.ltv_totals(_window(Tables(spark, data_dir)))


def ltv_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly users, balances, card activity, expense, revenue and CLV over the whole table."""
    return P.ltv_monthly_kpis(Tables(spark, data_dir).ltv_monthly)


def user_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised lifetime value per user over the window."""
    return P.user_clv(_window(Tables(spark, data_dir)))


def profitable_user_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer month of the window that earned more than it cost, with all its lines."""
    return _window(Tables(spark, data_dir)).where(F.col("month_net_clv") > 0)


def profitable_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users with strictly positive total CLV over the whole table."""
    return P.profitable_users(Tables(spark, data_dir).ltv_monthly)


def clv_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest per-user total CLV over the whole table."""
    return P.clv_range(Tables(spark, data_dir).ltv_monthly)


def clv_distribution_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of per-user CLV over the window."""
    return P.clv_distribution_by_user(P.user_clv(_window(Tables(spark, data_dir))))


def clv_distribution_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of monthly CLV totals over the window."""
    return P.clv_distribution_by_month(_window(Tables(spark, data_dir)))


def clv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per twelve-bin CLV label over the window."""
    return P.clv_histogram(P.user_clv(_window(Tables(spark, data_dir))))


def clv_histogram_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, users per twelve-bin label of that month's CLV."""
    return P.clv_histogram_monthly(_window(Tables(spark, data_dir)))


def clv_histogram_coarse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly eight-bin histogram written as one quoted CSV with a header; returns the file's rows."""
    store = ResultStore(spark)
    hist = P.clv_histogram_monthly(_window(Tables(spark, data_dir)), coarse=True)
    return export_csv(hist, store.path("clv_histogram_coarse") + ".csv")


def user_ltv_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly value rows of the user with the most rows, in month order."""
    ltv = rows_by_user(spark, data_dir, "ltv_monthly")
    return P.trace_user(ltv, P.busiest_key(ltv, "user_id"), "ltv_month").select(
        "user_id", "ltv_month", "ob_month", "media_source", "month_net_revenue", "month_net_expense", "month_net_clv"
    )


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily balance rows of the user with the most rows, in date order."""
    eod = rows_by_user(spark, data_dir, "eod_balance")
    return P.trace_user(eod, P.busiest_key(eod, "user_id"), "update_date").select(
        "user_id", "update_date", "n_days", "balance", "daily_avg_balance"
    )


def ltv_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five example user-months whose acquisition source is the text 'None'."""
    return P.ltv_examples(Tables(spark, data_dir).ltv_monthly, F.col("media_source") == "None")


def value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low / high value segments, stored as one table per segment."""
    store = ResultStore(spark)
    segs = store.save(_segments(Tables(spark, data_dir)), "value_segments")
    low = store.save(segs.where(F.col("segment") == C.SEGMENT_LOW), "value_segment_low")
    high = store.save(segs.where(F.col("segment") == C.SEGMENT_HIGH), "value_segment_high")
    return low.unionByName(high)


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per value segment."""
    return S.segment_sizes(_segments(Tables(spark, data_dir)))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, user-months, card activity and balance per value segment."""
    t = Tables(spark, data_dir)
    return S.segment_profile(_window(t), _segments(t))


def segment_profile_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment profile split by onboarding month."""
    t = Tables(spark, data_dir)
    return S.segment_profile(_window(t), _segments(t), by=["ob_month"])


def segment_profile_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment profile split by acquisition source for the allow-list."""
    t = Tables(spark, data_dir)
    return S.segment_profile(_window(t), _segments(t), by=["media_source"], sources=C.SOURCE_ALLOW_LIST)


def _detail(t: Tables) -> DataFrame:
    return LG.transaction_detail(LG.eligible_rows(t.ledger), PERIODS.detail_start, PERIODS.detail_end)


def _classified(t: Tables) -> DataFrame:
    return LG.transaction_detail_classified(LG.eligible_rows(t.ledger), PERIODS.detail_start, PERIODS.detail_end)


def segment_card_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debit-card activity per segment split into deposits and withdrawals."""
    t = Tables(spark, data_dir)
    return S.segment_card_activity(
        _detail(t), _segments(t), ["transaction_type", "debit_card_txn_type", "debit_card_txn_scope"],
        "transaction_type",
    )


def segment_card_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card withdrawals per segment and derived scope; the tagged detail is stored as a table."""
    t, store = Tables(spark, data_dir), ResultStore(spark)
    # With an aggregate right below the join, Spark could not split a very active customer over tasks.
    segs = store.save(_segments(t), "value_segments")
    tagged = store.save(S.tag_by_segment(_classified(t), segs), "segment_tagged_detail")
    return _card_by_scope_from_tagged(tagged)


def _card_by_scope_from_tagged(tagged: DataFrame) -> DataFrame:
    return S.segment_card_activity(
        tagged, None, ["card_type", "card_scope"], "card_scope", where=F.col("transaction_type") == C.WITHDRAWAL
    )


def segment_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, reward-months and the seven point totals per segment."""
    t = Tables(spark, data_dir)
    return S.segment_rewards(R.rewards_monthly(t.user_rewards), _segments(t))


def _bands(t: Tables) -> DataFrame:
    return S.credit_bands(t.credit_reports, t.onboarding)


def credit_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit band per account holder, stored as the ``credit_bands`` table."""
    return ResultStore(spark).save(_bands(Tables(spark, data_dir)), "credit_bands")


def credit_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per credit band, the NULL band included."""
    return S.credit_band_distribution(_bands(Tables(spark, data_dir)))


def segment_by_credit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per value segment and credit band."""
    t = Tables(spark, data_dir)
    bands = _bands(t).withColumnRenamed("userid", "user_id")
    return S.segment_users_by(_segments(t), bands, "bureau_score_band")


def membership_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct membership levels of users present in the value window."""
    t = Tables(spark, data_dir)
    return S.membership_levels(t.membership, _window(t))


def segment_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per value segment and membership level."""
    t = Tables(spark, data_dir)
    return S.segment_users_by(_segments(t), S.membership_levels(t.membership, _window(t)), "membership_level")


def float_revenue_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and balance revenue of premium versus other members."""
    t = Tables(spark, data_dir)
    window = _window(t)
    return S.float_revenue_by_tier(S.membership_levels(t.membership, window), window)


def segment_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per value segment and greatest income slab."""
    t = Tables(spark, data_dir)
    return S.segment_users_by(_segments(t), S.income_slabs(t.demographics), "incomeslab")


def segment_top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisition sources of low-value users, most users first."""
    t = Tables(spark, data_dir)
    return S.segment_top_sources(_window(t), _segments(t))
