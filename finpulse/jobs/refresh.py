"""Scheduled refresh jobs that rebuild a family of reports as named tables in one run.

Shared inputs are computed once and stored (which also cuts their lineage);
every report of the family then reads the stored inputs. The reports are
independent of each other, so they are written as concurrent Spark jobs: most
are small, and one at a time they would leave most of the cluster idle. Each
job returns a summary of the tables it wrote with their row counts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpulse import config as C
from finpulse.config import PERIODS, PREVIOUS_WINDOW
from finpulse.functions.columns import in_range
from finpulse.plans import activity as A
from finpulse.plans import cards as CP
from finpulse.plans import ledger as LG
from finpulse.plans import ltv as P
from finpulse.plans import rewards as R
from finpulse.plans import segments as S
from finpulse.sources.event_days import events_by_day
from finpulse.sources.sinks import ResultStore, TableNotStoredError
from finpulse.sources.tables import Tables


def table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored table: its name and row count."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = row if out is None else out.unionByName(row)
    return out


def save_concurrently(store: ResultStore, reports: dict[str, DataFrame], max_jobs: int = 8) -> dict[str, DataFrame]:
    """Store independent reports as concurrent Spark jobs; returns them read back, in input order."""
    with ThreadPoolExecutor(max_workers=max(1, min(max_jobs, len(reports)))) as pool:
        futures = {name: pool.submit(store.save, df, name) for name, df in reports.items()}
        return {name: future.result() for name, future in futures.items()}


def card_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five card dashboard results from one stored pass over the priced ledger."""
    store = ResultStore(spark)
    rows = store.save(CP.with_pricing(LG.current_versions(Tables(spark, data_dir).ledger)), "card_priced_ledger")
    priced = CP.priced_view(rows)
    reports = {
        "card_overview_report": CP.card_overview_from(rows),
        "card_monthly_pnl": CP.card_monthly_pnl(priced, PERIODS.pnl_start, PERIODS.pnl_end),
        "card_monthly_table": CP.card_monthly_table_from(rows),
        "card_revenue_users": CP.card_revenue_users(priced),
        "card_profit_by_type": CP.card_profit_by(priced, "card_type"),
    }
    return table_summary(save_concurrently(store, reports))


def ltv_segment_reports_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the value window, segments, tagged detail, bands, levels and all segment reports."""
    t = Tables(spark, data_dir)
    store = ResultStore(spark)
    saved: dict[str, DataFrame] = {}

    def keep(name: str, df: DataFrame) -> DataFrame:
        saved[name] = store.save(df, name)
        return saved[name]

    window = keep("ltv_window", P.ltv_window(t.ltv_monthly, PERIODS.value_first_month, PERIODS.value_last_month))
    segments = keep("value_segments", S.value_segments(P.user_clv(window)))
    # One version choice over the ledger feeds both detail tables.
    grain = store.save(LG.transaction_detail_grain(
        LG.eligible_rows(t.ledger), PERIODS.detail_start, PERIODS.detail_end), "transaction_detail_grain")
    detail = keep("transaction_detail", LG.detail_from_grain(grain, LG.RAW_CARD_COLUMNS))
    classified = LG.detail_from_grain(grain, LG.DERIVED_CARD_COLUMNS)
    tagged = keep("segment_tagged_detail", S.tag_by_segment(classified, segments))
    bands = keep("credit_bands", S.credit_bands(t.credit_reports, t.onboarding))
    levels = keep("membership_levels", S.membership_levels(t.membership, window))
    monthly_rewards = keep("rewards_monthly", R.rewards_monthly(t.user_rewards))

    reports = {
        "segment_sizes": S.segment_sizes(segments),
        "segment_profile": S.segment_profile(window, segments),
        "segment_profile_by_cohort": S.segment_profile(window, segments, by=["ob_month"]),
        "segment_profile_by_source":
            S.segment_profile(window, segments, by=["media_source"], sources=C.SOURCE_ALLOW_LIST),
        "segment_card_by_direction": S.segment_card_activity(
            detail, segments, ["transaction_type", "debit_card_txn_type", "debit_card_txn_scope"], "transaction_type"),
        "segment_card_by_scope": S.segment_card_activity(
            tagged, None, ["card_type", "card_scope"], "card_scope", where=F.col("transaction_type") == C.WITHDRAWAL),
        "segment_rewards": S.segment_rewards(monthly_rewards, segments),
        "credit_band_distribution": S.credit_band_distribution(bands),
        "segment_by_credit_band":
            S.segment_users_by(segments, bands.withColumnRenamed("userid", "user_id"), "bureau_score_band"),
        "segment_by_membership": S.segment_users_by(segments, levels, "membership_level"),
        "segment_by_income": S.segment_users_by(segments, S.income_slabs(t.demographics), "incomeslab"),
        "segment_top_sources": S.segment_top_sources(window, segments),
        "float_revenue_by_tier": S.float_revenue_by_tier(levels, window),
    }
    saved.update(save_concurrently(store, reports))
    return table_summary(saved)


def stored_tables_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the twelve tables that value and activity reports read by name; returns their sizes."""
    t, store = Tables(spark, data_dir), ResultStore(spark)
    window = store.save(P.ltv_window(t.ltv_monthly, PERIODS.value_first_month, PERIODS.value_last_month), "ltv_window")
    grain = LG.transaction_detail_grain(LG.eligible_rows(t.ledger), PERIODS.detail_start, PERIODS.detail_end)
    inputs = save_concurrently(store, {
        "transaction_detail_grain": grain,
        "value_segments": S.value_segments(P.user_clv(window)),
        "transacting_users_ever": A.transacting_users(t.ledger, None, None),
    })
    segments = inputs["value_segments"]
    viewers = A.screen_viewers(events_by_day(spark, data_dir), PERIODS.active_start, PERIODS.active_end)
    tables = save_concurrently(store, {
        "ltv_window_table": window.select(*P.WINDOW_COLUMNS),
        "transaction_detail": LG.detail_from_grain(inputs["transaction_detail_grain"], LG.RAW_CARD_COLUMNS),
        "transaction_detail_classified": LG.detail_from_grain(inputs["transaction_detail_grain"], LG.DERIVED_CARD_COLUMNS),
        "rewards_monthly": R.rewards_monthly(t.user_rewards),
        "credit_bands": S.credit_bands(t.credit_reports, t.onboarding),
        "membership_levels": S.membership_levels(t.membership, window),
        "active_users_by_source": A.active_users_by_source(viewers, inputs["transacting_users_ever"]),
        "segment_lt100": segments.where(F.col("segment") == C.SEGMENT_LOW),
        "segment_gt100": segments.where(F.col("segment") == C.SEGMENT_HIGH),
    })
    tables |= save_concurrently(store, {
        "tagged_detail": S.tag_by_segment(tables["transaction_detail"], segments),
        "tagged_detail_classified": S.tag_by_segment(tables["transaction_detail_classified"], segments),
        "tagged_rewards": S.tag_by_segment(tables["rewards_monthly"], segments),
    })
    sizes = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("userid" if name == "credit_bands" else "user_id").alias("user_count"))
        .select(F.lit(name).alias("table_name"), "row_count", "user_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, sizes)


def stored_tables_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the stored value window and transaction detail on by a month under the same names.

    Stores both for the previous window, drops them by name and stores them for the current one.
    Returns per table the rows before, whether the name was open after the drop, and the rows that a
    later session finds.
    """
    t = Tables(spark, data_dir)
    first, last = PREVIOUS_WINDOW
    # One version choice over the ledger serves both windows.
    detail = ResultStore(spark).save(LG.transaction_detail(LG.eligible_rows(t.ledger), first, PERIODS.detail_end), "rolling_detail_all_months")
    before = {
        "rolling_ltv_window": P.ltv_window(t.ltv_monthly, first, last),
        "rolling_transaction_detail": detail.where(in_range("txn_date", first, last)),
    }
    after = {
        "rolling_ltv_window": P.ltv_window(t.ltv_monthly, PERIODS.value_first_month, PERIODS.value_last_month),
        "rolling_transaction_detail": detail.where(in_range("txn_date", PERIODS.detail_start, PERIODS.detail_end)),
    }
    old = {name: df.count() for name, df in save_concurrently(ResultStore(spark), before).items()}
    still_open = {}
    for name in before:
        ResultStore(spark).drop(name)
        try:
            ResultStore(spark).open(name)
            still_open[name] = True
        except TableNotStoredError:
            still_open[name] = False
    save_concurrently(ResultStore(spark), after)
    later = ResultStore(spark.newSession())
    rows = [(name, old[name], still_open[name], later.open(name).count()) for name in after]
    return spark.createDataFrame(rows, "table_name string, rows_before long, open_after_drop boolean, rows_after long")
