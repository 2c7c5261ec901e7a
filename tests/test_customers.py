"""Dormancy risk on customers it has not seen the outcome of, and publishing of named tables."""

from pyspark.sql import functions as F

from finpulse.jobs import customers, refresh
from finpulse.sources.sinks import ResultStore


def test_dormancy_risk_ranks_and_averages_right(spark, sf001):
    rows = [(r.risk, r.dormant) for r in customers.dormancy_risk(spark, sf001).collect()]
    quiet, busy = [r for r, dormant in rows if dormant], [r for r, dormant in rows if not dormant]
    higher = sum((a > b) + (a == b) / 2 for a in quiet for b in busy) / (len(quiet) * len(busy))
    assert higher >= 0.7
    assert abs(sum(r for r, _ in rows) / len(rows) - len(quiet) / len(rows)) <= 0.1


def test_dormancy_risk_without_transactions(spark, odd, tmp_path):
    spark.read.parquet(f"{odd}/ledger.parquet").limit(0).write.parquet(f"{tmp_path}/ledger.parquet")
    assert customers.dormancy_risk(spark, str(tmp_path)).count() == 0


def test_published_tables_open_by_name_and_rerun_alike(spark, odd):
    first = sorted(map(tuple, refresh.stored_tables_publish(spark, odd).collect()))
    assert len(first) == 12
    assert first == sorted(map(tuple, refresh.stored_tables_publish(spark, odd).collect()))
    for name, rows, users in first:
        found = ResultStore(spark).open(name)
        user = "userid" if name == "credit_bands" else "user_id"
        assert tuple(found.agg(F.count(F.lit(1)), F.count_distinct(user)).first()) == (rows, users)
