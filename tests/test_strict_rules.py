"""Active users and deposit counts over ledger rows that pass the strict rules.

All rows in this file are made up for the tests.
"""

import datetime as dt

from finpulse.plans import activity, checks
from finpulse.sources.schemas import LEDGER

FIRST, LAST = dt.date(2022, 5, 16), dt.date(2022, 6, 15)


def ledger(spark):
    def row(n, customer, day, **other):
        return {"reconciliation_id": f"txn-{n}", "updated_at": dt.datetime(2022, 7, 1), "customer_id": customer,
                "cbs_transaction_datetime": dt.datetime.combine(day, dt.time(23, 30)), "transaction_type": "DEPOSIT",
                "reconciliation_status": "RECONCILIATION_SUCCESSFUL", "cbs_log_payee_particulars": "savings",
                "cbs_log_payer_particulars": "salary", **other}

    day = dt.timedelta(days=1)
    rows = [
        row(1, "first-day", FIRST),
        row(2, "last-day", LAST),
        row(3, "too-early", FIRST - day),
        row(4, "too-late", LAST + day),
        row(5, None, FIRST),
        row(6, "spender", FIRST, transaction_type="WITHDRAWAL"),
        row(7, "swept", FIRST, cbs_log_payee_particulars="Withdraw money from pot"),
        row(8, "one-narration", FIRST, cbs_log_payee_particulars=None),
        row(9, "unsettled", FIRST, reconciliation_status="RECONCILIATION_PENDING"),
        # A newer version that is not eligible leaves the older one in place.
        row(1, "first-day", FIRST, updated_at=dt.datetime(2022, 7, 2), reconciliation_status="RECONCILIATION_FAILED_X"),
    ]
    return spark.createDataFrame([tuple(r.get(c) for c in LEDGER.fieldNames()) for r in rows], LEDGER)


def users(df):
    return sorted((r.user_id for r in df.collect()), key=str)


def test_transacting_users_in_the_window(spark):
    found = activity.transacting_users(ledger(spark), FIRST, LAST)
    assert users(found) == sorted([None, "first-day", "last-day", "spender"], key=str)
    viewers = spark.createDataFrame([("viewer",), ("spender",), (None,)], "user_id string")
    assert users(activity.active_users(viewers, found)) == sorted([None, "first-day", "last-day", "spender", "viewer"], key=str)


def test_settled_deposits_are_counted(spark):
    assert checks.settled_deposit_count(ledger(spark)).first()[0] == 5


def test_users_are_tagged_by_source(spark):
    found = activity.transacting_users(ledger(spark).where("customer_id is not null"), None, None)
    viewers = spark.createDataFrame([("viewer",), ("spender",), (None,)], "user_id string")
    tags = {(r.user_id, r.source) for r in activity.active_users_by_source(viewers, found).collect()}
    assert tags == {(u, "txng") for u in ("first-day", "last-day", "too-early", "too-late", "spender")} | {("viewer", "home")}
    # One transaction without a customer makes NOT IN true for nobody.
    found = activity.transacting_users(ledger(spark), None, None)
    assert {r.source for r in activity.active_users_by_source(viewers, found).collect()} == {"txng"}
