"""Readers check required columns; sinks write versions without deleting and
round-trip CSV with commas in values. Rows here are made up for the tests."""

import subprocess
import sys
import tempfile
from pathlib import Path

import pytest

from finpulse.sources.sinks import ResultStore, TableNotStoredError, export_csv
from finpulse.sources.tables import MissingColumnsError, read_table


def test_reader_rejects_missing_columns(spark):
    folder = tempfile.mkdtemp(prefix="finpulse-src-")
    spark.createDataFrame([("u1",)], "aux_raw_user_id string").write.parquet(f"{folder}/membership.parquet")
    with pytest.raises(MissingColumnsError, match="membership_level"):
        read_table(spark, folder, "membership")


def test_store_versions_replace_the_named_view(spark):
    root = tempfile.mkdtemp(prefix="finpulse-store-")
    first = ResultStore(spark, root).save(spark.createDataFrame([(1,)], "x int"), "t_versions")
    second = ResultStore(spark, root).save(spark.createDataFrame([(2,), (3,)], "x int"), "t_versions")
    assert sorted(r.x for r in spark.table("t_versions").collect()) == [2, 3]
    assert [r.x for r in first.collect()] == [1]
    assert second.count() == 2


def test_csv_export_round_trips_commas(spark):
    folder = tempfile.mkdtemp(prefix="finpulse-csv-")
    df = spark.createDataFrame([("[100, 1K)", 3), ('say "hi"', 1), (None, 2)], "ltv_bin string, user_count bigint")
    back = export_csv(df, f"{folder}/hist.csv")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    text = open(next(__import__("glob").iglob(f"{folder}/hist.csv/part-*.csv"))).read()
    assert text.splitlines()[0] == '"ltv_bin","user_count"'


def test_default_store_lives_under_the_shared_checkpoint_folder(spark):
    store = ResultStore(spark)
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    assert store.root == f"{shared}/results"
    stored = store.save(spark.createDataFrame([(1,)], "x int"), "t_default_root")
    assert stored.inputFiles() and all(shared in f for f in stored.inputFiles())


def test_another_application_opens_the_newest_version(spark, scratch_dir):
    """A new process finds a table by its name alone; a version still being written does not count."""
    for n in (3, 5, 0):
        ResultStore(spark, scratch_dir).save(spark.range(n), "numbers")
    assert ResultStore(spark, scratch_dir).open("numbers").count() == 0
    ResultStore(spark, scratch_dir).save(spark.range(4).selectExpr("id", "id % 2 AS part"), "numbers", ["part"])
    code = (
        "import sys; from pyspark.sql import SparkSession; from finpulse.sources.sinks import ResultStore\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "ResultStore(spark, sys.argv[1]).open('numbers'); print('rows', spark.table('numbers').count())"
    )
    found = subprocess.run([sys.executable, "-c", code, scratch_dir], cwd=Path(__file__).parents[1], capture_output=True, text=True, timeout=120)
    assert "rows 4" in found.stdout, found.stderr


def test_names_are_shared_dropped_and_stored_again(spark, scratch_dir):
    store = lambda: ResultStore(spark, scratch_dir)
    store().drop("t_shared")  # not there yet
    store().save(spark.createDataFrame([(1, "2022-01"), (2, "2022-02")], "x int, month string"), "t_shared", ["month"])
    later = spark.newSession()
    assert sorted(map(tuple, later.table("t_shared").collect())) == [(1, "2022-01"), (2, "2022-02")]
    store().drop("t_shared")
    assert not later.catalog.tableExists("t_shared")
    with pytest.raises(TableNotStoredError):
        store().open("t_shared")
    store().save(spark.createDataFrame([], "y date, x int"), "t_shared", ["x"])  # other columns, no rows
    assert later.table("t_shared").dtypes == [("y", "date"), ("x", "int")] and later.table("t_shared").count() == 0
    store().save(spark.range(1), "t_dropped")
    store().drop("t_dropped")
    assert store().names() == store().attach() == ["t_shared"]


def test_half_written_versions_are_never_read(spark, scratch_dir):
    """A run that stops while it writes leaves files, but no record of them."""
    ResultStore(spark, scratch_dir).save(spark.range(3), "t_half")
    spark.range(9).write.parquet(ResultStore(spark, scratch_dir).path("t_half"))
    assert ResultStore(spark, scratch_dir).open("t_half").count() == spark.table("t_half").count() == 3
