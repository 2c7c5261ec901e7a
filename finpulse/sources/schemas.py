"""Explicit schemas of the input tables.

Every reader applies one of these instead of trusting the file footer, so a
renamed or missing column fails at load time rather than deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS, D, L = StringType(), TimestampNTZType(), DateType(), LongType()

LEDGER = _schema(
    ("reconciliation_id", S),
    ("updated_at", TS),
    ("customer_id", S),
    ("account_id", S),
    ("cbs_transaction_datetime", TS),
    ("payment_transaction_datetime", TS),
    ("transaction_amount", MONEY),
    ("transaction_type", S),
    ("transaction_channel", S),
    ("reconciliation_status", S),
    ("cbs_log_payee_particulars", S),
    ("cbs_log_payer_particulars", S),
    ("payments_log_payer_particulars", S),
    ("transactionparticulars2", S),
    ("debit_card_txn_type", S),
    ("debit_card_txn_scope", S),
    ("bank_transfer_type", S),
    ("upi_mcc_code", S),
    ("payments_record_status", S),
    ("debit_card_msg_type", S),
)

ONBOARDING = _schema(
    ("prospective_user_id", S),
    ("user_saving_account_created_date", TS),
    ("full_kyc_completion_date", TS),
    ("user_saving_account_type", S),
)

ACCOUNT_BALANCE = _schema(
    ("user_id", S),
    ("account_id", S),
    ("update_date", D),
    ("cbs_txn_date", TS),
    ("current_balance", MONEY),
)

APP_EVENTS = _schema(
    ("message_id", S),
    ("name", S),
    ("dt", S),
    ("context", StructType([StructField("traits", S, True)])),
)

CREDIT_REPORTS = _schema(
    ("userid", S),
    ("bureau_score", S),
    ("report_order_date", S),
    ("product", S),
)

REWARDS_LEDGER = _schema(
    ("rwd_txn_id", S),
    ("updated_ts", TS),
    ("is_deleted", BooleanType()),
    ("txn_status", S),
    ("user_id", S),
    ("txn_ts", TS),
    ("txn_id", S),
    ("instrument", S),
    ("action", S),
    ("txn_type", S),
    ("txn_amount", MONEY),
)

MEMBERSHIP = _schema(("aux_raw_user_id", S), ("membership_level", S))

DEMOGRAPHICS = _schema(("userid", S), ("incomeslab", S))

LTV_MONTHLY = _schema(
    ("user_id", S),
    ("ltv_month", D),
    ("ob_month", D),
    ("media_source", S),
    ("eom_balance", MONEY),
    ("month_avg_balance", MONEY),
    ("dc_txn_count", L),
    ("dc_txn_amount", MONEY),
    ("domestic_interchange_revenue", MONEY),
    ("intl_interchange_revenue", MONEY),
    ("monthly_sum_daily_pf_revenue", MONEY),
    ("total_rewards_cost", MONEY),
    ("domestic_atm_cost", MONEY),
    ("domestic_non_atm_cost", MONEY),
    ("intl_atm_cost", MONEY),
    ("intl_non_atm_cost", MONEY),
    ("month_net_expense", MONEY),
    ("month_net_revenue", MONEY),
    ("month_net_clv", MONEY),
)

CARD_TXNS = _schema(
    ("user_id", S),
    ("txn_id", S),
    ("txn_date", D),
    ("txn_amount", MONEY),
    ("dc_txn_scope", S),
    ("dc_txn_type", S),
)

EOD_BALANCE = _schema(
    ("user_id", S),
    ("update_date", D),
    ("n_days", L),
    ("balance", MONEY),
    ("daily_avg_balance", MONEY),
)

REWARD_POINT_COLUMNS = (
    "upi_jewels",
    "dc_jewels",
    "nujo_jewels",
    "activation_jewels",
    "referral_jewels",
    "merchant_jewels",
    "sc_jewels",
)

USER_REWARDS = _schema(("user_id", S), ("txn_date", D), *[(c, MONEY) for c in REWARD_POINT_COLUMNS])

TABLES: dict[str, StructType] = {
    "ledger": LEDGER,
    "onboarding": ONBOARDING,
    "account_balance": ACCOUNT_BALANCE,
    "app_events": APP_EVENTS,
    "credit_reports": CREDIT_REPORTS,
    "rewards_ledger": REWARDS_LEDGER,
    "membership": MEMBERSHIP,
    "demographics": DEMOGRAPHICS,
    "ltv_monthly": LTV_MONTHLY,
    "card_txns": CARD_TXNS,
    "eod_balance": EOD_BALANCE,
    "user_rewards": USER_REWARDS,
}
