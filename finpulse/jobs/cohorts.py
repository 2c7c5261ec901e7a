"""Balance, cohort, activity, active-user and data-check jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpulse.config import PERIODS
from finpulse.plans import activity as A
from finpulse.plans import balances as B
from finpulse.plans import checks as Q
from finpulse.plans import cohorts as K
from finpulse.plans import ledger as LG
from finpulse.sources.event_days import events_by_day
from finpulse.sources.sinks import ResultStore
from finpulse.sources.tables import Tables

# Metric columns of the cohort reports, in report order.
BASIC_METRICS = ("txns",)
FUNDING_METRICS = ("txns", "add_money", "atm", "interest_credit")
ACTIVITY_METRICS = ("txns", "off_app_deposit", "off_app_withdrawal", "add_money", "interest_credit", "atm")
CHANNEL_METRICS = (
    "txns",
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
)
ENGAGEMENT_METRICS = ("off_app", "in_app")


# ----------------------------------------------------------------------------
# Balances
# ----------------------------------------------------------------------------


def balance_snapshot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfloored user balances on the table-wide latest snapshot day."""
    snap = B.user_balances(B.balance_snapshot(Tables(spark, data_dir).account_balance))
    return snap.select("user_id", "update_date", F.col("raw_balance").alias("acc_balance"))


def balance_snapshot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and floored user balances on the fixed snapshot day."""
    snap = B.user_balances(B.balance_snapshot(Tables(spark, data_dir).account_balance, PERIODS.balance_day))
    return snap.select("user_id", "raw_balance", "acc_balance")


def median_balance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median across users of each user's greatest day counter."""
    return B.median_balance_days(Tables(spark, data_dir).eod_balance)


def balance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total daily average balance, summed per-user day counters and user count."""
    return B.balance_totals(Tables(spark, data_dir).eod_balance)


def median_user_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of per-user summed daily average balance, with day and user totals."""
    return B.median_user_balance(Tables(spark, data_dir).eod_balance)


def funded_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users whose summed daily average balance is above zero."""
    return B.funded_users(Tables(spark, data_dir).eod_balance)


def balance_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 highest and 10 lowest users by summed daily average balance."""
    return B.balance_extremes(Tables(spark, data_dir).eod_balance)


# ----------------------------------------------------------------------------
# Cohorts and identity checks
# ----------------------------------------------------------------------------


def signup_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """First account-creation date per user for the June 2021 signup window."""
    return K.signup_cohort(Tables(spark, data_dir).onboarding, PERIODS.cohort_start, PERIODS.cohort_end)


def kyc_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-account users classified ETB (KYC within 30 minutes) or VKYC."""
    return K.kyc_mode(Tables(spark, data_dir).onboarding)


def kyc_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding a full account, flagged FKYC."""
    return K.kyc_flag(Tables(spark, data_dir).onboarding)


def kyc_time_known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """KYC duration in seconds for bank-known customers, per qualifying earlier report date."""
    t = Tables(spark, data_dir)
    return K.kyc_time_known_customers(t.onboarding, t.credit_reports)


def activity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long activity matrix of every user with an eligible transaction."""
    return K.activity_matrix(LG.eligible_rows(Tables(spark, data_dir).ledger), K.matrix_months())


def _kyc_columns(t: Tables) -> DataFrame:
    return K.kyc_mode(t.onboarding).select("user_id", "kyc_flag", "kyc_mode").distinct()


def _latest_balance(t: Tables, floored: bool) -> DataFrame:
    snap = B.user_balances(B.balance_snapshot(t.account_balance))
    return snap.select("user_id", F.col("acc_balance" if floored else "raw_balance").alias("acc_balance"))


def cohort_report_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """June cohort: KYC flag and mode, unfloored latest balance, monthly transactions."""
    t = Tables(spark, data_dir)
    return K.cohort_report(
        K.signup_cohort(t.onboarding, PERIODS.cohort_start, PERIODS.cohort_end),
        LG.eligible_rows(t.ledger), BASIC_METRICS, K.matrix_months(), _kyc_columns(t), _latest_balance(t, False),
    )


def cohort_report_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """August cohort: full-KYC flag, unfloored latest balance, funding activity by month."""
    t = Tables(spark, data_dir)
    return K.cohort_report(
        K.signup_cohort(t.onboarding, PERIODS.funding_cohort_start, PERIODS.funding_cohort_end),
        LG.eligible_rows(t.ledger), FUNDING_METRICS, K.matrix_months(), K.kyc_flag(t.onboarding),
        _latest_balance(t, False),
    )


def _activity_report(t: Tables) -> DataFrame:
    return K.cohort_report(
        K.signup_cohort(t.onboarding, PERIODS.cohort_start, PERIODS.cohort_end),
        LG.eligible_rows(t.ledger), ACTIVITY_METRICS, K.matrix_months(), _kyc_columns(t), _latest_balance(t, True),
    )


def cohort_report_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """June cohort: KYC flag and mode, floored latest balance, deposit / withdrawal activity by month."""
    return _activity_report(Tables(spark, data_dir))


def cohort_report_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """June cohort with twelve channel metrics by month (interest excluded from off-app deposits)."""
    t = Tables(spark, data_dir)
    return K.cohort_report(
        K.signup_cohort(t.onboarding, PERIODS.cohort_start, PERIODS.cohort_end),
        LG.eligible_rows(t.ledger), CHANNEL_METRICS, K.matrix_months(), _kyc_columns(t), _latest_balance(t, True),
    )


def _viewers(t: Tables) -> DataFrame:
    return A.screen_viewers(events_by_day(t.spark, t.data_dir), PERIODS.active_start, PERIODS.active_end)


def _active(t: Tables) -> DataFrame:
    viewers = _viewers(t)
    transactors = A.transacting_users(t.ledger, PERIODS.active_start, PERIODS.active_end)
    return A.active_users(viewers, transactors)


def cohort_report_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """June cohort: KYC mode, floored balance on the snapshot day, off-/in-app activity, active flag."""
    t = Tables(spark, data_dir)
    balance = B.user_balances(B.balance_snapshot(t.account_balance, PERIODS.balance_day))
    active = _active(t).where(F.col("user_id").isNotNull()).select("user_id", F.lit("active").alias("active_flag"))
    return K.cohort_report(
        K.signup_cohort(t.onboarding, PERIODS.cohort_start, PERIODS.cohort_end),
        LG.eligible_rows(t.ledger), ENGAGEMENT_METRICS, K.matrix_months(), _kyc_columns(t), balance, extra=active,
    )


# ----------------------------------------------------------------------------
# Active users
# ----------------------------------------------------------------------------


def screen_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct Home-screen viewers of the active window."""
    return _viewers(Tables(spark, data_dir))


def transacting_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users with a strictly eligible transaction in the active window."""
    return A.transacting_users(Tables(spark, data_dir).ledger, PERIODS.active_start, PERIODS.active_end)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users of the window, stored as the ``active_users`` table."""
    return ResultStore(spark).save(_active(Tables(spark, data_dir)), "active_users")


def active_users_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source-tagged active users, stored with a one-row distinct-user count table."""
    t = Tables(spark, data_dir)
    viewers = _viewers(t)
    store = ResultStore(spark)
    # Read four times below (the union, and three times by the NOT IN), so it is worked out once.
    transactors = store.save(A.transacting_users(t.ledger, None, None), "transacting_users_ever")
    tagged = store.save(A.active_users_by_source(viewers, transactors), "active_users_by_source")
    store.save(
        tagged.agg(F.count_distinct("user_id").cast("bigint").alias("user_count")), "active_users_by_source_count"
    )
    return tagged


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct Home-screen viewers per day over the whole event history."""
    return A.daily_active_users_approx(Tables(spark, data_dir).app_events)


# ----------------------------------------------------------------------------
# Data checks
# ----------------------------------------------------------------------------


def daily_deposit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: off-app vs in-app deposits on the first ten dates from the check date."""
    return Q.daily_deposit_split(LG.eligible_rows(Tables(spark, data_dir).ledger), PERIODS.deposit_check_from)


def daily_channel_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: in-app deposits through the main channels on the latest ten dates."""
    return Q.daily_channel_deposits(LG.transaction_facts(LG.eligible_rows(Tables(spark, data_dir).ledger)))


def reversal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: statuses and payer narrations of UPI deposits mentioning reversal or refund."""
    return Q.reversal_audit(Tables(spark, data_dir).ledger)


def settled_deposit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: distinct deposits at their newest settled, external, clean version."""
    return Q.settled_deposit_count(Tables(spark, data_dir).ledger)


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: the most repeated user ids in demographics."""
    return Q.duplicate_key_check(Tables(spark, data_dir).demographics, "userid")


def cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: rows beside distinct users of the June activity cohort report."""
    return Q.cardinality_check(_activity_report(Tables(spark, data_dir)))
