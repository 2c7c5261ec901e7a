"""Events stored by day: only the asked days are read, and whatever arrives late counts."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from finpulse.config import PERIODS
from finpulse.plans.activity import screen_viewers
from finpulse.sources.event_days import events_by_day
from finpulse.sources.tables import Tables
from helpers import assert_same_rows, spark_rows

WINDOW = (PERIODS.active_start, PERIODS.active_end)


@pytest.fixture()
def arrivals(spark, odd, tmp_path):
    """The sample's events in two deliveries; both have events of all days."""
    events = Tables(spark, odd).app_events
    second = F.crc32(F.col("message_id").cast("binary")) % 3 == 0
    for name, part in (("first", events.where(~second)), ("second", events.where(second))):
        part.coalesce(1).write.parquet(f"{tmp_path}/{name}")
    (tmp_path / "in" / "app_events.parquet").mkdir(parents=True)

    def deliver(name, to):
        shutil.copy(next((tmp_path / name).glob("part-*")), tmp_path / "in" / "app_events.parquet" / f"{to}.parquet")

    return str(tmp_path / "in"), str(tmp_path / "state"), deliver


def test_late_events_join_their_days(spark, odd, arrivals):
    source, root, deliver = arrivals
    for name in ("first", "second"):
        deliver(name, name)
        stored = events_by_day(spark, source, root)
        raw = Tables(spark, source).app_events
        assert_same_rows(spark_rows(stored.select(raw.columns)), spark_rows(raw))
        assert_same_rows(spark_rows(screen_viewers(stored, *WINDOW)), spark_rows(screen_viewers(raw, *WINDOW)))
    assert len(list(Path(root).glob("events_by_day/*/days/load=*"))) == 2
    assert events_by_day(spark, source, root).count() == Tables(spark, odd).app_events.count()
    assert len(list(Path(root).glob("events_by_day/*/days/load=*"))) == 2  # nothing new, nothing stored


def test_a_replaced_file_is_taken_up_anew(spark, arrivals):
    source, root, deliver = arrivals
    for name in ("first", "second"):
        deliver(name, "same")
        assert events_by_day(spark, source, root).count() == Tables(spark, source).app_events.count()


def test_viewers_read_only_the_days_of_the_window(spark, odd, scratch_dir):
    viewers = screen_viewers(events_by_day(spark, odd, scratch_dir), *WINDOW)
    viewers.collect()
    plan = viewers._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters: [") :].split("], ")[0]
    assert "event_date" in filters and "2022-05-16" in filters and "2022-06-15" in filters
    days = {part.split("event_date=")[1].split("/")[0] for part in events_by_day(spark, odd, scratch_dir).inputFiles()}
    assert len(days) > 31
