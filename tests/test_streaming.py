"""Incremental jobs: split input arriving as several files, in shuffled order and
across restarts, must end in the same state as the batch reports."""

import glob
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from finpulse.config import PERIODS
from finpulse.jobs import streams, cohorts, ledger
from finpulse.plans.cards import card_monthly_pnl, priced_card_withdrawals
from finpulse.plans.ledger import current_versions
from finpulse.sources.tables import Tables
from finpulse.streaming.card_pnl import run_card_pnl_stream
from finpulse.streaming.home_viewers import run_home_viewers_stream
from finpulse.streaming.ledger_merge import run_ledger_merge
from helpers import assert_same_rows, spark_rows


def data(sample="odd"):
    from conftest import data_root

    return str(data_root() / sample)


def write_parts(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in shuffled arrival order; returns the part folders."""
    bucket = F.pmod(F.xxhash64(order_col), F.lit(parts))
    folders = []
    for i in reversed(range(parts)):
        path = f"{folder}/part{i}"
        df.where(bucket == i).coalesce(1).write.parquet(path)
        folders.append(path)
    return folders


def land(src_folders, landing, tag):
    """Copy each part folder's data file into the flat landing folder, as an arrival."""
    import os

    os.makedirs(landing, exist_ok=True)
    for i, folder in enumerate(src_folders):
        for j, f in enumerate(sorted(glob.glob(f"{folder}/part-*.parquet"))):
            shutil.copy(f, f"{landing}/{tag}-{i}-{j}.parquet")


def test_card_pnl_stream_over_split_input_with_restart(spark):
    scratch = tempfile.mkdtemp(prefix="finpulse-stream-")
    led = Tables(spark, data()).ledger
    parts = write_parts(led, f"{scratch}/src", 4, F.col("reconciliation_id"))
    landing = f"{scratch}/landing"
    expected = spark_rows(card_monthly_pnl(priced_card_withdrawals(current_versions(led))))
    land(parts[:2], landing, "early")
    partial = run_card_pnl_stream(spark, landing, root=f"{scratch}/state")
    assert partial.count() > 0
    land(parts[2:], landing, "late")
    got = run_card_pnl_stream(spark, landing, root=f"{scratch}/state")
    assert_same_rows(spark_rows(got), expected)
    again = run_card_pnl_stream(spark, landing, root=f"{scratch}/state")
    assert_same_rows(spark_rows(again), expected)


def test_home_viewers_stream_equals_batch_set(spark):
    scratch = tempfile.mkdtemp(prefix="finpulse-stream-")
    events = Tables(spark, data()).app_events
    parts = write_parts(events, f"{scratch}/src", 3, F.col("message_id"))
    landing = f"{scratch}/landing"
    land(parts, landing, "arrival")
    got = run_home_viewers_stream(spark, landing, PERIODS.active_start, PERIODS.active_end, root=f"{scratch}/state")
    assert_same_rows(spark_rows(got), spark_rows(cohorts.screen_viewers(spark, data())))


def test_ledger_merge_takes_up_whatever_arrives(spark):
    """A new month, late rows of an old month and rows without a version time, in later files."""
    scratch = tempfile.mkdtemp(prefix="finpulse-merge-")
    led = Tables(spark, data()).ledger
    expected = spark_rows(led.transform(current_versions))
    old = F.coalesce(F.col("updated_at") < "2021-12-01", F.lit(False))
    early = old & (F.pmod(F.xxhash64("reconciliation_id", "customer_id"), F.lit(3)) > 0)
    table = f"{scratch}/ledger.parquet"
    led.where(early).write.parquet(table)
    assert 0 < run_ledger_merge(spark, table, f"{scratch}/t").count() < len(expected)
    led.where(~early).write.mode("append").parquet(table)
    for _ in range(2):
        assert_same_rows(spark_rows(run_ledger_merge(spark, table, f"{scratch}/t")), expected)


def test_stream_jobs_read_tables_stored_as_folders(spark):
    folder = tempfile.mkdtemp(prefix="finpulse-folders-")
    for name in ("ledger", "app_events"):
        getattr(Tables(spark, data()), name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job, batch in ((streams.card_pnl_stream, lambda: card_monthly_pnl(priced_card_withdrawals(current_versions(Tables(spark, data()).ledger)))),
                       (streams.home_viewers_stream, lambda: cohorts.screen_viewers(spark, data()))):
        expected = spark_rows(batch())
        assert expected
        for source in (folder, data()):
            assert_same_rows(spark_rows(job(spark, source)), expected)


def test_only_the_newest_version_of_a_transaction_counts(spark):
    """Made-up ATM and shop withdrawals: an older version, a tied one and newer ones arrive one after another."""
    import datetime as dt

    from finpulse.plans.cards import with_pricing
    from finpulse.sources.schemas import LEDGER
    from finpulse.streaming import card_pnl

    card = {"reconciliation_id": "t", "customer_id": "c", "transaction_type": "WITHDRAWAL", "transaction_channel": "DEBIT_CARD",
            "reconciliation_status": "RECONCILIATION_SUCCESSFUL", "cbs_log_payee_particulars": "POS/shop", "debit_card_txn_type": "POS"}

    def rows(*versions):
        made = [{**card, "updated_at": dt.datetime(2022, 5, day), "cbs_transaction_datetime": dt.datetime(2022, month, 1),
                 "transaction_amount": amount and Decimal(amount), **more} for day, month, amount, more in versions]
        return spark.createDataFrame([tuple(r.get(c) for c in LEDGER.fieldNames()) for r in made], LEDGER)

    everything, state = None, spark.createDataFrame([], card_pnl.VERSIONS).withColumn("bucket", F.lit(0))
    for arriving in (
        rows((2, 1, 1000, {}), (1, 1, 9000, {}), (2, 1, 500, {})),
        rows((1, 3, 7000, {})),  # older: changes nothing
        rows((2, 2, 300, {}), (2, 2, 100, {"transaction_type": "DEPOSIT"})),  # tied: adds, where it is priced
        rows((3, 4, 2000, {"transaction_type": "DEPOSIT"})),  # newer and without a price: takes all away
        rows((4, 4, 2000, {}), (4, 4, None, {})),
    ):
        everything = arriving if everything is None else everything.unionByName(arriving)
        state = card_pnl.merged_sums(state, card_pnl.version_sums(arriving).withColumn("bucket", F.lit(0)))
        state = spark.createDataFrame(state.collect(), state.schema)
        current = with_pricing(current_versions(everything)).where("is_priced")
        want = current.groupBy("month_date").agg(F.count("*"), *[F.sum(m) for m in card_pnl.MEASURES])
        got = state.where("n_rows > 0").select("month_date", "n_rows", *card_pnl.MEASURES)
        assert_same_rows(spark_rows(got), spark_rows(want))
    assert state.where("n_rows > 0").count() == 1


def test_streamed_merges_run_without_python(spark):
    from finpulse.streaming import card_pnl

    sums = card_pnl.version_sums(Tables(spark, data()).ledger).withColumn("bucket", F.lit(0))
    plan = card_pnl.merged_sums(sums, sums)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan


def test_a_batch_rewrites_only_the_buckets_it_touches(spark):
    scratch = tempfile.mkdtemp(prefix="finpulse-merge-")
    led = Tables(spark, data()).ledger
    late = led.where("reconciliation_id is not null and updated_at is not null").orderBy("reconciliation_id").limit(1)
    table = f"{scratch}/ledger.parquet"
    led.write.parquet(table)
    run_ledger_merge(spark, table, f"{scratch}/t", buckets=20)
    late.withColumn("updated_at", F.lit("2030-01-01").cast("timestamp_ntz")).write.mode("append").parquet(table)
    got = run_ledger_merge(spark, table, f"{scratch}/t", buckets=7)  # the number of buckets stays
    assert_same_rows(spark_rows(got), spark_rows(current_versions(spark.read.parquet(table))))
    first, second = sorted(glob.glob(f"{scratch}/t/current/rows/run=*"))
    assert len(glob.glob(f"{first}/bucket=*")) == 20 and len(glob.glob(f"{second}/bucket=*")) == 1


def test_monthly_totals_catch_up_after_a_stop_between_both_tables(spark, monkeypatch):
    from finpulse.streaming.commits import BucketedTable

    scratch = tempfile.mkdtemp(prefix="finpulse-stop-")
    led = Tables(spark, data()).ledger
    led.repartition(2).write.parquet(f"{scratch}/ledger.parquet")
    replace = BucketedTable.replace

    def stopped(self, rows, buckets, batch):
        if "/months/" in self.rows:
            raise RuntimeError("stopped for the test")
        replace(self, rows, buckets, batch)

    run = lambda: run_card_pnl_stream(spark, f"{scratch}/ledger.parquet", root=f"{scratch}/state")
    with monkeypatch.context() as patch:
        patch.setattr(BucketedTable, "replace", stopped)
        with pytest.raises(Exception, match="stopped for the test"):
            run()
    assert_same_rows(spark_rows(run()), spark_rows(card_monthly_pnl(priced_card_withdrawals(current_versions(led)))))


RESUME_PROBE = """
import json, sys
from pyspark.sql import SparkSession
from finpulse.jobs.streams import home_viewers_stream
spark = SparkSession.builder.getOrCreate()
viewers = home_viewers_stream(spark, sys.argv[1])
print(json.dumps({"rows": viewers.count(), "distinct": viewers.distinct().count()}))
spark.stop()
"""


def test_stream_state_is_found_again_by_a_new_application():
    import json
    import os
    import subprocess
    import sys
    from pathlib import Path

    shared = tempfile.mkdtemp(prefix="finpulse-shared-")
    env = dict(os.environ)
    env["PYTHONPATH"] = os.pathsep.join(p for p in [str(Path(__file__).resolve().parents[1]), env.get("PYTHONPATH", "")] if p)
    env["PYSPARK_SUBMIT_ARGS"] = (
        f"--master local[2] --conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=4 "
        f"--conf spark.checkpoint.dir={shared} pyspark-shell"
    )
    runs = []
    for _ in range(2):
        out = subprocess.run([sys.executable, "-c", RESUME_PROBE, data("sf0.001")], env=env,
                             capture_output=True, text=True, timeout=600)
        assert out.returncode == 0, out.stderr[-2000:]
        runs.append(json.loads(out.stdout.strip().splitlines()[-1]))
        commits = glob.glob(f"{shared}/**/checkpoint/commits", recursive=True)
        assert len(commits) == 1
        runs[-1]["batches"] = sorted(os.listdir(commits[0]))
    first, second = runs
    assert first["rows"] == first["distinct"] > 0
    assert second == first
