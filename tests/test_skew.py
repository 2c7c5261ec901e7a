"""Hot keys: one transaction id and one customer each hold about a third of the rows.

Results must stay whole and equal a brute-force computation when broadcast
joins are off and adaptive execution is told to split skewed partitions. All
rows in this file are made up for the tests.
"""

import contextlib
import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F
from finpulse.operators.versioning import latest_eligible_version, latest_version, newest_row_per_key
from finpulse.plans import cohorts
from finpulse.plans.ledger import transaction_detail_classified, with_user_and_date
from finpulse.plans.segments import tag_by_segment, value_segments
from finpulse.sources.schemas import LEDGER
from finpulse.sources.sinks import ResultStore
from helpers import  norm

SKEWED_RUN = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

HOT_ID = "txn-hot"
HOT_CUSTOMER = "cust-hot"
T0 = dt.datetime(2022, 3, 1, 9, 0)


@contextlib.contextmanager
def settings(spark, conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _row(rng, n, rid, customer, version):
    kind = rng.choice(["WITHDRAWAL", "WITHDRAWAL", "DEPOSIT", None])
    channel = rng.choice(["DEBIT_CARD", "DEBIT_CARD", "UPI", None])
    return {
        "reconciliation_id": rid,
        "updated_at": version,
        "customer_id": customer,
        "account_id": f"acct-{n:05d}",
        "cbs_transaction_datetime": T0 + dt.timedelta(days=rng.randrange(0, 120)),
        "transaction_amount": None if n % 97 == 0 else Decimal(rng.randrange(100, 500_000)) / 100,
        "transaction_type": kind,
        "transaction_channel": channel,
        "reconciliation_status": rng.choice(["RECONCILIATION_SUCCESSFUL", "RECONCILIATION_CBS_INITIATED", "FAILED"]),
        "cbs_log_payee_particulars": rng.choice(["TO ATM 1", "TO ECM 2", "POS/SHOP", "NEFT", None]),
        "transactionparticulars2": rng.choice(["MUMBAI/IN", "LONDON/GB", None]),
        "debit_card_txn_type": rng.choice(["ATM_WITH", "POS", None]),
        "debit_card_txn_scope": rng.choice(["DOMESTIC", "INTERNATIONAL", None]),
    }


def skewed_rows(n=3000, seed=7):
    """A third of the rows share one id (many versions, ties at the newest), another
    third share one customer; NULL ids, versions and customers are mixed in."""
    rng = random.Random(seed)
    rows = []
    newest = T0 + dt.timedelta(minutes=40)
    for i in range(n):
        if i < n // 3:
            # Every fifth hot row sits at the newest version, so the newest version is tied.
            version = newest if i % 5 == 0 else T0 + dt.timedelta(minutes=rng.randrange(0, 40))
            rows.append(_row(rng, i, HOT_ID, rng.choice([HOT_CUSTOMER, "cust-1", None]), version))
        elif i < 2 * n // 3:
            rows.append(_row(rng, i, f"txn-{i % 400}", HOT_CUSTOMER, T0 + dt.timedelta(minutes=rng.randrange(0, 5))))
        else:
            rid = None if i % 53 == 0 else f"txn-{i}"
            version = None if i % 41 == 0 else T0 + dt.timedelta(minutes=rng.randrange(0, 3))
            rows.append(_row(rng, i, rid, None if i % 11 == 0 else f"cust-{i % 200}", version))
    return rows


def frame(spark, rows):
    names = LEDGER.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], LEDGER).repartition(8)


def as_tuple(r):
    return tuple(norm(r.get(c)) for c in LEDGER.fieldNames())


def brute_latest(rows, eligible=None):
    groups = defaultdict(list)
    for r in rows:
        if r["reconciliation_id"] is not None:
            groups[r["reconciliation_id"]].append(r)
    out = []
    for group in groups.values():
        versions = [r["updated_at"] for r in group
                    if r["updated_at"] is not None and (eligible is None or eligible(r))]
        if versions:
            top = max(versions)
            out += [as_tuple(r) for r in group if r["updated_at"] == top]
    return Counter(out)


@pytest.fixture(scope="module")
def rows():
    return skewed_rows()


def test_version_choice_under_skew(spark, rows):
    with settings(spark, SKEWED_RUN):
        df = latest_version(frame(spark, rows), "reconciliation_id", "updated_at")
        got = Counter(tuple(norm(v) for v in r) for r in df.collect())
        final_plan = df._jdf.queryExecution().executedPlan().toString()
    want = brute_latest(rows)
    assert sum(1 for t in want.elements() if t[0] == HOT_ID) >= 2
    assert got == want
    # The hot id's join partition was split across tasks, not run whole in one.
    assert "SortMergeJoin(skew=true)" in final_plan


def test_eligible_version_choice_under_skew(spark, rows):
    def is_withdrawal(r):
        return r["transaction_type"] == "WITHDRAWAL"

    with settings(spark, SKEWED_RUN):
        out = latest_eligible_version(frame(spark, rows), "reconciliation_id", "updated_at",
                                      F.col("transaction_type") == "WITHDRAWAL")
        got = Counter(tuple(norm(v) for v in r) for r in out.collect())
    assert got == brute_latest(rows, is_withdrawal)


def test_newest_row_per_customer_under_skew(spark, rows):
    order = ["updated_at", "transaction_amount", "account_id"]

    def rank(r):
        # Greatest first, NULLs last: present values outrank missing ones.
        return tuple(x for c in order for x in (r[c] is not None, r[c]))

    best = {}
    for r in rows:
        k = r["customer_id"]
        if k not in best or rank(r) > rank(best[k]):
            best[k] = r
    with settings(spark, SKEWED_RUN):
        got = sorted((tuple(norm(v) for v in r) for r in newest_row_per_key(
            frame(spark, rows), ["customer_id"], order).collect()), key=str)
    assert got == sorted((as_tuple(r) for r in best.values()), key=str)


def test_cohort_report_reduces_a_hot_customer_before_the_join(spark, rows):
    months = [dt.date(2022, m, 1) for m in range(3, 7)]
    cohort = spark.createDataFrame([(HOT_CUSTOMER,), ("cust-1",), ("no-transactions",)], "user_id string")
    want = defaultdict(set)
    for r in rows:
        if r["reconciliation_id"] and r["customer_id"]:
            day = r["cbs_transaction_datetime"]
            want[r["customer_id"], day.month].add(r["reconciliation_id"])
    with settings(spark, SKEWED_RUN):
        df = cohorts.cohort_report(cohort, with_user_and_date(frame(spark, rows)).where("reconciliation_id is not null"), ["txns"], months, None, None)
        got = {r.user_id: list(r)[1:] for r in df.collect()}
        plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert got == {"no-transactions": [None] * 4, **{u: [len(want[u, m.month]) for m in months] for u in (HOT_CUSTOMER, "cust-1")}}
    # Plans are printed from the result down: the join with the cohort stands above the counting.
    semi = plan.index("LeftSemi")
    assert "reconciliation_id" not in plan[:semi] and "Aggregate" in plan[semi:]


def test_segment_join_splits_a_hot_customer(spark, rows, scratch_dir):
    """Every transaction is one row of the detail, a third of them of one customer."""
    detail = frame(spark, [{**r, "reconciliation_id": f"t{i}", "updated_at": T0, "transaction_channel": "UPI"} for i, r in enumerate(rows)])
    detail = transaction_detail_classified(with_user_and_date(detail), dt.date(2022, 1, 1), dt.date(2022, 12, 31))
    clv = spark.createDataFrame([(HOT_CUSTOMER, 500.0), *((f"cust-{i}", 99.0 + i) for i in range(100))], "user_id string, clv double")
    # A partition is split between map tasks, which these few rows would share otherwise.
    with settings(spark, {**SKEWED_RUN, "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        segments = ResultStore(spark, scratch_dir).save(value_segments(clv), "segments")
        tagged = tag_by_segment(detail, segments)
        got = Counter(r.user_id for r in tagged.collect())
        plan = tagged._jdf.queryExecution().executedPlan().toString()
    each = Counter(r["customer_id"] for r in rows)
    assert got[HOT_CUSTOMER] == each[HOT_CUSTOMER] > len(rows) / 3
    assert got["cust-1"] == 2 * each["cust-1"] and got["cust-5"] == each["cust-5"]  # on the threshold: in both segments
    assert "SortMergeJoin(skew=true)" in plan
