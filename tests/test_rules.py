"""Edge cases of the business rules and operators on small rows built here.

All rows in this file are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from finpulse.functions import rules
from finpulse.functions.columns import epoch_ms_to_date, json_text_field, whole_units_between
from finpulse.operators.versioning import latest_eligible_version, latest_version
from finpulse.plans import balances, cards, ltv, segments
from finpulse.sources.schemas import LEDGER

T = dt.datetime


def ledger_rows(spark, rows):
    """Ledger frame from partial dicts; missing columns are NULL."""
    names = LEDGER.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, LEDGER)


def test_latest_version_keeps_ties_and_drops_null_keys(spark):
    df = ledger_rows(spark, [
        {"reconciliation_id": "a", "updated_at": T(2022, 1, 1), "customer_id": "u1"},
        {"reconciliation_id": "a", "updated_at": T(2022, 1, 2), "customer_id": "u1"},
        {"reconciliation_id": "a", "updated_at": T(2022, 1, 2), "customer_id": "u2"},
        {"reconciliation_id": "a", "updated_at": T(2022, 1, 2), "customer_id": "u2"},
        {"reconciliation_id": "b", "updated_at": None, "customer_id": "u3"},
        {"reconciliation_id": None, "updated_at": T(2022, 1, 5), "customer_id": "u4"},
    ])
    out = latest_version(df, "reconciliation_id", "updated_at")
    assert sorted(r.customer_id for r in out.collect()) == ["u1", "u2", "u2"]
    again = latest_version(out, "reconciliation_id", "updated_at")
    assert sorted(again.collect()) == sorted(out.collect())


def test_newer_ineligible_version_does_not_hide_older_eligible_one(spark):
    df = ledger_rows(spark, [
        {"reconciliation_id": "a", "updated_at": T(2022, 1, 1), "reconciliation_status": "RECONCILIATION_SUCCESSFUL"},
        {"reconciliation_id": "a", "updated_at": T(2022, 1, 1), "reconciliation_status": "RECONCILIATION_FAILED"},
        {"reconciliation_id": "a", "updated_at": T(2022, 1, 3), "reconciliation_status": "RECONCILIATION_FAILED"},
        {"reconciliation_id": "b", "updated_at": T(2022, 1, 1), "reconciliation_status": "RECONCILIATION_PENDING"},
    ])
    out = latest_eligible_version(df, "reconciliation_id", "updated_at", rules.eligibility("standard")).collect()
    assert sorted((r.reconciliation_id, r.updated_at, r.reconciliation_status) for r in out) == [
        ("a", T(2022, 1, 1), "RECONCILIATION_FAILED"),
        ("a", T(2022, 1, 1), "RECONCILIATION_SUCCESSFUL"),
    ]
    always = latest_eligible_version(df, "reconciliation_id", "updated_at", F.lit(True))
    assert sorted(always.collect()) == sorted(latest_version(df, "reconciliation_id", "updated_at").collect())


def test_eligibility_profiles(spark):
    base = {"reconciliation_id": "x", "updated_at": T(2022, 1, 1)}
    cases = [
        ({"reconciliation_status": "RECONCILIATION_SUCCESSFUL"}, True, False),
        ({"reconciliation_status": "RECONCILIATION_APP_SUCCESS", "account_id": "XXXXXXXXXX1234"}, True, False),
        ({"reconciliation_status": "RECONCILIATION_APP_SUCCESS", "account_id": "12345678901234"}, False, False),
        ({"reconciliation_status": "RECONCILIATION_SUCCESSFUL", "payments_log_payer_particulars": "App Rewards"}, False, False),
        ({"reconciliation_status": "RECONCILIATION_SUCCESSFUL", "payments_log_payer_particulars": "TRANSFER TO POT"}, False, False),
        ({"reconciliation_status": "RECONCILIATION_SUCCESSFUL", "cbs_log_payee_particulars": "ATM",
          "cbs_log_payer_particulars": "salary"}, True, True),
        ({"reconciliation_status": "RECONCILIATION_SUCCESSFUL", "cbs_log_payee_particulars": "Withdraw money from pot",
          "cbs_log_payer_particulars": "salary"}, True, False),
    ]
    df = ledger_rows(spark, [{**base, **c} for c, _, _ in cases])
    got = df.select(
        F.coalesce(rules.eligibility("standard"), F.lit(False)).alias("s"),
        F.coalesce(rules.eligibility("strict"), F.lit(False)).alias("t"),
    ).collect()
    assert [(r.s, r.t) for r in got] == [(s, t) for _, s, t in cases]


def test_card_classes_and_prices(spark):
    rows = [
        {"cbs_log_payee_particulars": "TO ATM/123", "debit_card_txn_scope": "DOMESTIC"},
        {"cbs_log_payee_particulars": "POS 4 SHOP", "transactionparticulars2": "SHOP/DELHI/IN"},
        {"cbs_log_payee_particulars": "POS/TREATMENT CENTRE", "transactionparticulars2": "SHOP/PARIS/FR"},
        {"cbs_log_payee_particulars": "TO ECM/XYZ", "transactionparticulars2": None},
    ]
    df = ledger_rows(spark, [{**r, "transaction_amount": Decimal("1000.00")} for r in rows])
    rev, exp = rules.rate_prices(F.col("transaction_amount"), rules.card_scope(), rules.card_type())
    out = df.select(
        rules.card_use().alias("use"), rules.card_type().alias("type"), rules.card_scope().alias("scope"),
        rev.alias("rev"), exp.alias("exp"),
    ).withColumn("gp", rules.gross_profit(F.col("rev"), F.col("exp"))).collect()
    assert [(r.use, r.type, r.scope) for r in out] == [
        ("ATM", "ATM", "DOMESTIC"),
        ("NA", "Non_ATM", "DOMESTIC"),
        ("POS", "ATM", "INTERNATIONAL"),
        ("ECM", "Non_ATM", None),
    ]
    assert out[0].rev is None and out[0].exp == Decimal("0.900000") and out[0].gp == Decimal("-0.900000")
    assert out[1].rev == Decimal("3.700000") and out[1].gp == Decimal("2.600000")
    assert out[2].gp == Decimal("-14.500000")
    assert out[3].rev is None and out[3].exp is None and out[3].gp is None


def test_inferred_channel_rules(spark):
    rows = [
        {"transaction_channel": "MANDATE"},
        {"transaction_channel": ""},
        {"cbs_log_payee_particulars": "POS 77"},
        {"cbs_log_payee_particulars": "to atm"},
        {"cbs_log_payer_particulars": "UPI IN/abc"},
        {"transaction_type": "WITHDRAWAL", "cbs_log_payee_particulars": "IMPS/1"},
        {"transaction_type": "DEPOSIT", "cbs_log_payee_particulars": "IMPS/1"},
    ]
    got = [r[0] for r in ledger_rows(spark, rows).select(rules.inferred_channel()).collect()]
    assert got == ["BANK_TRANSFER", "", "DEBIT_CARD", None, "UPI", "BANK_TRANSFER", None]


def test_whole_minutes_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [(T(2022, 1, 1, 10, 0, 50), T(2022, 1, 1, 10, 30, 10)), (T(2022, 1, 1, 10, 2, 0), T(2022, 1, 1, 10, 0, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(whole_units_between("MINUTE", "a", "b")).collect()] == [29, -2]


def test_epoch_ms_date_and_json_field(spark):
    df = spark.createDataFrame(
        [("1652659200000", '{"userId":"u1"}'), ("1652659199999", '{"userId":null}'), (None, '{"userId":"u'),
         ("abc", None)],
        "dt string, traits string",
    )
    out = df.select(epoch_ms_to_date("dt").alias("d"), json_text_field("traits", "userId").alias("u")).collect()
    assert [(r.d, r.u) for r in out] == [
        (dt.date(2022, 5, 16), "u1"), (dt.date(2022, 5, 15), None), (None, None), (None, None)
    ]


def test_clv_bins_and_segments_at_edges(spark):
    df = spark.createDataFrame(
        [("a", Decimal("-1000")), ("b", Decimal("100")), ("c", Decimal("99.99")), ("d", Decimal("100.01")),
         ("e", None), ("f", Decimal("50000"))],
        "user_id string, clv decimal(38,2)",
    )
    bins = {r.user_id: (r.b, r.c) for r in df.select(
        "user_id", rules.clv_bin(F.col("clv")).alias("b"), rules.clv_bin_coarse(F.col("clv")).alias("c")).collect()}
    assert bins["a"] == ("[-1K,-100)", "<= -1K")
    assert bins["b"] == ("[100, 1K)", "[100, 1K)")
    assert bins["e"] == (None, None)
    assert bins["f"] == ("50K+", ">= 1K")
    segs = sorted((r.user_id, r.segment) for r in segments.value_segments(df).collect())
    assert segs == [("a", "LT100"), ("b", "GT100"), ("b", "LT100"), ("c", "LT100"), ("d", "GT100"), ("f", "GT100")]


def test_credit_band_gap(spark):
    df = spark.createDataFrame([(s,) for s in ["", None, "-1", "0", "1", "6", "7", "9", "10", "600", "601", "720", "721"]],
                               "s string")
    got = [r[0] for r in df.select(rules.credit_band(F.col("s"))).collect()]
    assert got == ["NTC", "NTC", "NTC", "NTC", "ETB", "ETB", None, None, "10-600", "10-600", "601-680", "681-720", "720+"]


def test_floor_after_summing_and_newest_posting(spark):
    ab = spark.createDataFrame(
        [
            ("u", "u-1", dt.date(2022, 6, 15), T(2022, 6, 15, 9), Decimal("-50")),
            ("u", "u-2", dt.date(2022, 6, 15), T(2022, 6, 15, 9), Decimal("10")),
            ("u", "u-2", dt.date(2022, 6, 15), T(2022, 6, 15, 9), Decimal("30")),
            ("u", "u-2", dt.date(2022, 6, 15), None, Decimal("999")),
            ("v", "v-1", dt.date(2022, 6, 14), T(2022, 6, 14, 9), Decimal("5")),
        ],
        "user_id string, account_id string, update_date date, cbs_txn_date timestamp_ntz, current_balance decimal(18,2)",
    )
    out = balances.user_balances(balances.balance_snapshot(ab, dt.date(2022, 6, 15))).collect()
    assert [(r.user_id, r.raw_balance, r.acc_balance) for r in out] == [("u", Decimal("-20.00"), Decimal("0.00"))]
    latest = balances.user_balances(balances.balance_snapshot(ab)).collect()
    assert [r.user_id for r in latest] == ["u"]


def test_float_revenue_keeps_membership_fan_out(spark):
    levels = spark.createDataFrame([("a", "l1"), ("a", "l2"), ("b", "l3"), ("b", "l1"), ("c", None)],
                                   "user_id string, membership_level string")
    window = spark.createDataFrame([("a", Decimal("10")), ("b", Decimal("5")), ("c", Decimal("7"))],
                                   "user_id string, monthly_sum_daily_pf_revenue decimal(18,2)")
    out = {r.tier: (r.users, r.pf_rev) for r in segments.float_revenue_by_tier(levels, window).collect()}
    assert out == {"premium": (1, Decimal("5.00")), "other": (2, Decimal("25.00"))}


def test_overview_counts_ties_once_and_sums_twice(spark):
    rows = [
        {"reconciliation_id": "a", "updated_at": T(2022, 1, 1), "customer_id": "u", "transaction_type": "WITHDRAWAL",
         "transaction_channel": "DEBIT_CARD", "reconciliation_status": "RECONCILIATION_SUCCESSFUL",
         "debit_card_txn_scope": "DOMESTIC", "cbs_log_payee_particulars": "POS/SHOP",
         "transaction_amount": Decimal("100.00"), "cbs_transaction_datetime": T(2022, 1, 1)},
    ]
    df = ledger_rows(spark, rows + rows)
    r = cards.card_overview(latest_version(df, "reconciliation_id", "updated_at")).collect()[0]
    assert (r.total_user, r.total_txn_count, r.total_txn_amt, r.revenue_txn_count, r.revenue_txn_amt) == (
        1, 1, Decimal("200"), 1, Decimal("200"))
    assert r.revenue == Decimal("1") and r.expense == Decimal("0")


def test_histogram_counts_every_user_once(spark):
    clv = spark.createDataFrame([("a", Decimal("5")), ("b", None), (None, Decimal("3")), ("c", Decimal("-75000"))],
                                "user_id string, clv decimal(38,2)")
    out = {r.ltv_bin: r.user_count for r in ltv.clv_histogram(clv).collect()}
    assert out == {"[0,10)": 1, None: 1, "-50K+": 1}
