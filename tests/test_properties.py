"""Laws and tolerances of reports whose exact rows are left open, checked against
brute-force computations on the sample tables."""

import math

import pytest
from pyspark.sql import functions as F

from finpulse.jobs import cohorts, ledger, ltv
from finpulse.operators.versioning import latest_version
from finpulse.plans import ledger as LG
from finpulse.sources.tables import Tables

SAMPLES = ["sf0.01", "odd"]


def data(sample):
    from conftest import data_root

    return str(data_root() / sample)


def rank_ok(values, got, tol=0.01):
    values = sorted(values)
    n = len(values)
    if n == 0:
        return got is None
    target = math.ceil(0.5 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(1, tol * n)


@pytest.mark.parametrize("sample", SAMPLES)
def test_approximate_medians_have_near_median_rank(spark, sample):
    eod = Tables(spark, data(sample)).eod_balance
    per_user = eod.groupBy("user_id").agg(F.max("n_days").alias("d"), F.sum("daily_avg_balance").alias("s")).collect()
    days = [r.d for r in per_user]
    sums = [r.s for r in per_user if r.s is not None]
    assert rank_ok(days, ltv_value(cohorts.median_balance_days(spark, data(sample)), "median_days"))
    row = cohorts.median_user_balance(spark, data(sample)).collect()[0]
    assert rank_ok(sums, row.median_balance)
    assert row.user_count == len([r for r in per_user if r.user_id is not None])


def ltv_value(df, col):
    return df.collect()[0][col]


@pytest.mark.parametrize("sample", SAMPLES)
def test_daily_active_users_within_five_percent(spark, sample):
    got = {r.event_date: r.users for r in cohorts.daily_active_users_approx(spark, data(sample)).collect()}
    exact = {
        r.event_date: r.n
        for r in cohorts.A.screen_events(Tables(spark, data(sample)).app_events)
        .where(F.col("event_date").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("event_date")
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("sample", SAMPLES)
def test_duplicate_key_check_returns_true_top_counts(spark, sample):
    got = cohorts.duplicate_key_check(spark, data(sample)).collect()
    counts = {r.userid: r["count"] for r in Tables(spark, data(sample)).demographics.groupBy("userid").count().collect()}
    assert len(got) == min(2, len(counts))
    cut = min(r.row_count for r in got)
    for r in got:
        assert counts[r.userid] == r.row_count
    returned = {r.userid for r in got}
    assert all(c <= cut for k, c in counts.items() if k not in returned)


@pytest.mark.parametrize("sample", SAMPLES)
def test_ltv_examples_are_real_none_source_rows(spark, sample):
    got = ltv.ltv_examples(spark, data(sample)).collect()
    source = Tables(spark, data(sample)).ltv_monthly.where(F.col("media_source") == "None")
    real = {tuple(r) for r in source.select("user_id", "ltv_month", "media_source", "month_net_clv").collect()}
    assert len(got) == min(5, len(real) if real else 0) or len(got) == min(5, source.count())
    assert all(tuple(r) in real for r in got)


@pytest.mark.parametrize("sample", SAMPLES)
def test_histograms_add_up_to_users(spark, sample):
    hist = ltv.clv_histogram(spark, data(sample)).agg(F.sum("user_count")).collect()[0][0]
    users = ltv.user_clv(spark, data(sample)).where(F.col("user_id").isNotNull()).count()
    assert hist == users
    monthly = {r.ltv_month: r.n for r in ltv.clv_histogram_monthly(spark, data(sample))
               .groupBy("ltv_month").agg(F.sum("user_count").alias("n")).collect()}
    coarse = {r.ltv_month: r.n for r in ltv.clv_histogram_coarse_export(spark, data(sample))
              .groupBy("ltv_month").agg(F.sum("user_count").alias("n")).collect()}
    assert monthly == coarse


def test_coarse_export_file_matches_returned_rows(spark):
    exported = ltv.clv_histogram_coarse_export(spark, data("sf0.01"))
    fresh = ltv.P.clv_histogram_monthly(ltv._window(Tables(spark, data("sf0.01"))), coarse=True)
    assert sorted(exported.collect(), key=str) == sorted(fresh.collect(), key=str)
    assert any("," in r.ltv_bin for r in exported.collect() if r.ltv_bin)


def test_in_app_plus_off_app_equals_txns_without_differing_ties(spark):
    eligible = LG.eligible_rows(Tables(spark, data("sf0.01")).ledger)
    tied = eligible.groupBy("reconciliation_id").agg(
        F.count_distinct(F.coalesce("transaction_channel", F.lit("<null>"))).alias("n"))
    clean = eligible.join(tied.where("n = 1"), "reconciliation_id", "left_semi")
    m = cohorts.K.monthly_counts(clean, ["txns", "in_app", "off_app"], cohorts.K.matrix_months())
    assert m.where(F.col("in_app") + F.col("off_app") != F.col("txns")).count() == 0


def test_matrix_zero_versus_null(spark):
    report = cohorts.cohort_report_basic(spark, data("sf0.01"))
    facts_users = {r.user_id for r in ledger.transaction_facts(spark, data("sf0.01")).select("user_id").distinct().collect()}
    for r in report.collect():
        if r.user_id in facts_users:
            assert r.txns_2021_06 is not None
        else:
            assert r.txns_2021_06 is None


def test_cardinality_matches_report(spark):
    row = cohorts.cardinality_check(spark, data("sf0.01")).collect()[0]
    report = cohorts.cohort_report_activity(spark, data("sf0.01"))
    assert row.row_count == report.count()
    assert row.distinct_users == report.select("user_id").distinct().count()


def test_results_do_not_depend_on_partitioning(spark):
    led = Tables(spark, data("odd")).ledger
    a = sorted(latest_version(led, "reconciliation_id", "updated_at").collect(), key=str)
    b = sorted(latest_version(led.repartition(13), "reconciliation_id", "updated_at").collect(), key=str)
    assert a == b


@pytest.mark.parametrize("sample", SAMPLES)
def test_both_detail_tables_re_aggregate_exactly_from_the_shared_grain(spark, sample):
    from finpulse.config import PERIODS

    eligible = LG.eligible_rows(Tables(spark, data(sample)).ledger)
    start, end = PERIODS.detail_start, PERIODS.detail_end
    grain = LG.transaction_detail_grain(eligible, start, end).cache()
    pairs = [
        (LG.detail_from_grain(grain, LG.RAW_CARD_COLUMNS), LG.transaction_detail(eligible, start, end)),
        (LG.detail_from_grain(grain, LG.DERIVED_CARD_COLUMNS), LG.transaction_detail_classified(eligible, start, end)),
    ]
    for derived, direct in pairs:
        assert derived.schema == direct.schema
        assert derived.count() == direct.count() > 0
        assert derived.exceptAll(direct).count() == 0 and direct.exceptAll(derived).count() == 0
    grain.unpersist()
