"""Name -> job function table used by the command line and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from finpulse.jobs import cohorts, customers, ledger, ltv, refresh, streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "ledger_current_versions": ledger.ledger_current_versions,
    "ledger_eligible_versions": ledger.ledger_eligible_versions,
    "transaction_facts": ledger.transaction_facts,
    "transaction_detail": ledger.transaction_detail,
    "transaction_detail_classified": ledger.transaction_detail_classified,
    "infer_channel": ledger.infer_channel,
    "ledger_quality_summary": ledger.ledger_quality_summary,
    "completed_rewards": ledger.completed_rewards,
    "rewards_credited": ledger.rewards_credited,
    "rewards_monthly": ledger.rewards_monthly,
    "ltv_window_table": ltv.ltv_window_table,
    "ltv_components": ltv.ltv_components,
    "ltv_expense_share": ltv.ltv_expense_share,
    "ltv_totals": ltv.ltv_totals,
    "ltv_monthly_kpis": ltv.ltv_monthly_kpis,
    "user_clv": ltv.user_clv,
    "profitable_users": ltv.profitable_users,
    "clv_range": ltv.clv_range,
    "clv_distribution_by_user": ltv.clv_distribution_by_user,
    "clv_distribution_by_month": ltv.clv_distribution_by_month,
    "clv_histogram": ltv.clv_histogram,
    "clv_histogram_monthly": ltv.clv_histogram_monthly,
    "clv_histogram_coarse_export": ltv.clv_histogram_coarse_export,
    "user_ltv_history": ltv.user_ltv_history,
    "balance_history": ltv.balance_history,
    "ltv_examples": ltv.ltv_examples,
    "value_segments": ltv.value_segments,
    "segment_sizes": ltv.segment_sizes,
    "segment_profile": ltv.segment_profile,
    "segment_profile_by_cohort": ltv.segment_profile_by_cohort,
    "segment_profile_by_source": ltv.segment_profile_by_source,
    "segment_card_by_direction": ltv.segment_card_by_direction,
    "segment_card_by_scope": ltv.segment_card_by_scope,
    "segment_rewards": ltv.segment_rewards,
    "credit_bands": ltv.credit_bands,
    "credit_band_distribution": ltv.credit_band_distribution,
    "segment_by_credit_band": ltv.segment_by_credit_band,
    "membership_levels": ltv.membership_levels,
    "segment_by_membership": ltv.segment_by_membership,
    "float_revenue_by_tier": ltv.float_revenue_by_tier,
    "segment_by_income": ltv.segment_by_income,
    "segment_top_sources": ltv.segment_top_sources,
    "balance_snapshot_latest": cohorts.balance_snapshot_latest,
    "balance_snapshot_users": cohorts.balance_snapshot_users,
    "median_balance_days": cohorts.median_balance_days,
    "balance_totals": cohorts.balance_totals,
    "median_user_balance": cohorts.median_user_balance,
    "funded_users": cohorts.funded_users,
    "balance_extremes": cohorts.balance_extremes,
    "signup_cohort": cohorts.signup_cohort,
    "kyc_mode": cohorts.kyc_mode,
    "kyc_flag": cohorts.kyc_flag,
    "kyc_time_known_customers": cohorts.kyc_time_known_customers,
    "activity_matrix": cohorts.activity_matrix,
    "cohort_report_basic": cohorts.cohort_report_basic,
    "cohort_report_funding": cohorts.cohort_report_funding,
    "cohort_report_activity": cohorts.cohort_report_activity,
    "cohort_report_channels": cohorts.cohort_report_channels,
    "cohort_report_engagement": cohorts.cohort_report_engagement,
    "screen_viewers": cohorts.screen_viewers,
    "transacting_users": cohorts.transacting_users,
    "active_users": cohorts.active_users,
    "active_users_by_source": cohorts.active_users_by_source,
    "daily_active_users_approx": cohorts.daily_active_users_approx,
    "daily_deposit_split": cohorts.daily_deposit_split,
    "daily_channel_deposits": cohorts.daily_channel_deposits,
    "reversal_audit": cohorts.reversal_audit,
    "settled_deposit_count": cohorts.settled_deposit_count,
    "duplicate_key_check": cohorts.duplicate_key_check,
    "cardinality_check": cohorts.cardinality_check,
    "card_pnl_stream": streams.card_pnl_stream,
    "home_viewers_stream": streams.home_viewers_stream,
    "ledger_current_merge": streams.ledger_current_merge,
    "card_dashboard_refresh": refresh.card_dashboard_refresh,
    "ltv_segment_reports_refresh": refresh.ltv_segment_reports_refresh,
    "profitable_user_months": ltv.profitable_user_months,
    "customer_month_statement": customers.customer_month_statement,
    "signup_retention": customers.signup_retention,
    "daily_float_base": customers.daily_float_base,
    "dormancy_risk": customers.dormancy_risk,
    "stored_tables_publish": refresh.stored_tables_publish,
    "stored_tables_rollover": refresh.stored_tables_rollover,
}
