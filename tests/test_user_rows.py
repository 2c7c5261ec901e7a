"""Tables stored by user: nothing is lost, and one user's rows are found without reading the others'."""

import pytest

from finpulse.plans.ltv import busiest_key, trace_user
from finpulse.sources.tables import Tables
from finpulse.sources.user_rows import rows_by_user
from helpers import assert_same_rows, spark_rows


@pytest.mark.parametrize("name, order", [("ltv_monthly", "ltv_month"), ("eod_balance", "update_date")])
def test_all_rows_are_stored(spark, odd, scratch_dir, name, order):
    raw, stored = Tables(spark, odd).get(name), rows_by_user(spark, odd, name, root=scratch_dir)
    assert_same_rows(spark_rows(stored), spark_rows(raw))
    user = busiest_key(stored, "user_id")
    assert user == busiest_key(raw, "user_id")
    assert_same_rows(spark_rows(trace_user(stored, user, order)), spark_rows(trace_user(raw, user, order)))
    assert trace_user(stored, None, order).count() == 0 and busiest_key(stored.limit(0), "user_id") is None


@pytest.fixture()
def many_files(spark):
    """Small data is stored in as many files as large data would be."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def scanned(df) -> int:
    """Rows that the scan of ``df`` gave to the steps after it."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_lookup_skips_other_users(spark, sf001, scratch_dir, many_files):
    stored = rows_by_user(spark, sf001, "ltv_monthly", root=scratch_dir)
    user = busiest_key(stored, "user_id")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = stored.where(stored.user_id == user)
        assert 0 < found.count() <= scanned(found) < stored.count() / 4
        # Within the range of the stored ids, so that only the bloom filters can rule it out.
        assert scanned(stored.where(stored.user_id == user[:-1] + "~")) == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_a_user_with_most_rows_spreads_over_files(spark, scratch_dir, odd, many_files):
    rows = Tables(spark, odd).ltv_monthly
    one = rows.where("user_id is not null").limit(1).select("user_id").first().user_id
    many = spark.range(20_000).selectExpr("cast(id as decimal(18,2)) as month_net_clv")
    for field in rows.schema:
        if field.name != "month_net_clv":
            value = f"'{one}'" if field.name == "user_id" else "null"
            many = many.selectExpr("*", f"cast({value} as {field.dataType.simpleString()}) as {field.name}")
    many.write.parquet(f"{scratch_dir}/in/ltv_monthly.parquet")
    stored = rows_by_user(spark, f"{scratch_dir}/in", "ltv_monthly", root=f"{scratch_dir}/state")
    assert len(stored.inputFiles()) > 4 and stored.count() == 20_000
