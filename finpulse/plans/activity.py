"""Active users: Home-screen viewers from app events and transacting users from
the ledger, their union, and the source-tagged split."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpulse.functions.columns import epoch_ms_to_date, in_range, json_text_field
from finpulse.operators.aggregates import not_in, union_tagged
from finpulse.plans.ledger import eligible_rows


def screen_events(app_events: DataFrame, screen: str = "Home") -> DataFrame:
    """Events of one screen (exact name) with their UTC date and JSON user id.

    Events that are stored by day keep their ``event_date``, so a filter on it picks folders."""
    date = F.col("event_date") if "event_date" in app_events.columns else epoch_ms_to_date("dt")
    return app_events.where(F.col("name") == screen).select(
        "message_id",
        date.alias("event_date"),
        json_text_field(F.col("context.traits"), "userId").alias("user_id"),
    )


def screen_viewers(app_events: DataFrame, start: dt.date, end: dt.date, screen: str = "Home") -> DataFrame:
    """Distinct user ids that opened ``screen`` in ``[start, end]``; a missing id is one NULL row."""
    return screen_events(app_events, screen).where(in_range("event_date", start, end)).select("user_id").distinct()


def transacting_users(ledger: DataFrame, start: dt.date | None, end: dt.date | None,
                      profile: str = "strict") -> DataFrame:
    """Distinct customers with a transaction at its newest ``profile``-eligible version in the range."""
    rows = eligible_rows(ledger, profile)
    if start is not None and end is not None:
        rows = rows.where(in_range("txn_date", start, end))
    return rows.select("user_id").distinct()


def active_users(viewers: DataFrame, transactors: DataFrame) -> DataFrame:
    """Distinct union of viewers and transactors."""
    return viewers.select("user_id").union(transactors.select("user_id")).distinct()


def active_users_by_source(viewers: DataFrame, transactors: DataFrame) -> DataFrame:
    """Transactors tagged ``txng``; viewers NOT IN the transactors tagged ``home``."""
    home = not_in(viewers.select("user_id"), transactors.select("user_id"), "user_id")
    return union_tagged({"txng": transactors.select("user_id"), "home": home}, tag="source")


def daily_active_users_approx(app_events: DataFrame, screen: str = "Home", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct viewers per UTC day (HyperLogLog++, relative error ``rsd``)."""
    return (
        screen_events(app_events, screen)
        .where(F.col("event_date").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("event_date")
        .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users"))
        .orderBy("event_date")
    )
