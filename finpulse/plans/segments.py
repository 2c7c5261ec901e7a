"""Value segments and their breakdowns.

Users are split by realised CLV against a threshold into a low and a high
segment; a user exactly on the threshold is in both. Every breakdown joins a
per-user fact to the segments on ``user_id``. Facts are reduced to the user
grain *before* that join wherever the segment does not change the grouping:
the segment is a function of the user, so pre-aggregating is exact and keeps
the shuffle and the join small (and a hot user collapses to a few rows by
map-side partial aggregation).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpulse import config as C
from finpulse.functions.columns import month_start, whole_number
from finpulse.functions.rules import credit_band
from finpulse.operators.versioning import oldest_row_per_key
from finpulse.sources.schemas import REWARD_POINT_COLUMNS

MONEY_SUM = "decimal(38,2)"


def value_segments(clv: DataFrame, threshold: float = C.SEGMENT_THRESHOLD) -> DataFrame:
    """One row per (user, segment): low when CLV <= threshold, high when CLV >= threshold."""
    c = F.col("clv")
    labels = F.array_compact(
        F.array(F.when(c <= threshold, F.lit(C.SEGMENT_LOW)), F.when(c >= threshold, F.lit(C.SEGMENT_HIGH)))
    )
    return clv.select("user_id", F.explode(labels).alias("segment"), "clv")


def segment_sizes(segments: DataFrame) -> DataFrame:
    return segments.groupBy("segment").agg(F.count_distinct("user_id").cast("bigint").alias("user_count"))


def _tag(per_user: DataFrame, segments: DataFrame) -> DataFrame:
    return per_user.join(segments.select("user_id", "segment"), "user_id", "inner")


PROFILE_GRAIN = ("user_id", "ob_month", "media_source")


def segment_profile(window: DataFrame, segments: DataFrame, by: Sequence[str] = (),
                    sources: Sequence[str] | None = None) -> DataFrame:
    """Users, user-months, card count and amount and summed balance per segment (and ``by``).

    The inner grain is (user, onboarding month, source): months are distinct
    months at that grain, so a user with two sources adds months once per source.
    """
    rows = window if sources is None else window.where(F.col("media_source").isin(*sources))
    per_user = rows.groupBy(*PROFILE_GRAIN).agg(
        F.count_distinct("ltv_month").alias("months"),
        F.sum("dc_txn_count").alias("dc_txn_count"),
        F.sum("dc_txn_amount").alias("dc_txn_amount"),
        F.sum("month_avg_balance").alias("month_avg_balance"),
    )
    out = (
        _tag(per_user, segments)
        .groupBy("segment", *by)
        .agg(
            F.count_distinct("user_id").cast("bigint").alias("user_count"),
            F.sum("months").cast("bigint").alias("ltv_month_count"),
            F.sum("dc_txn_count").cast("bigint").alias("dc_txn_count"),
            F.sum("dc_txn_amount").cast(MONEY_SUM).alias("dc_txn_amount"),
            F.sum("month_avg_balance").cast(MONEY_SUM).alias("month_avg_balance"),
        )
    )
    return out.orderBy("segment", *[F.col(b).asc_nulls_last() for b in by])


def segment_card_activity(detail: DataFrame, segments: DataFrame | None, detail_keys: Sequence[str],
                          split: str, where=None) -> DataFrame:
    """Debit-card activity per segment and ``split``: users, active months, transactions, amount.

    Level 1 counts distinct transactions and sums amounts per (month, user,
    ``detail_keys``); level 2 counts active months per (user, ``split``); the
    output sums those per (segment, ``split``). With ``segments`` given, levels
    1 and 2 run before the segment join, at the user grain; with ``None``,
    ``detail`` is already tagged with a ``segment`` column.
    """
    seg = ["segment"] if segments is None else []
    rows = detail.where(F.col("transaction_channel") == "DEBIT_CARD")
    if where is not None:
        rows = rows.where(where)
    level1 = (
        rows.withColumn("txn_mo", month_start("txn_date"))
        .groupBy(*seg, "txn_mo", "user_id", *detail_keys)
        .agg(F.count_distinct("reconciliation_id").alias("txn_count"), F.sum("amount").alias("txn_amount"))
    )
    level2 = level1.groupBy(*seg, "user_id", split).agg(
        F.count_distinct("txn_mo").alias("txn_mo_count"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("txn_amount").alias("txn_amount"),
    )
    tagged = level2 if segments is None else _tag(level2, segments)
    return (
        tagged.groupBy("segment", split)
        .agg(
            F.count_distinct("user_id").cast("bigint").alias("user_count"),
            F.sum("txn_mo_count").cast("bigint").alias("txn_mo_count"),
            F.sum("txn_count").cast("bigint").alias("txn_count"),
            F.sum("txn_amount").cast(MONEY_SUM).alias("txn_amount"),
        )
        .orderBy("segment", F.col(split).asc_nulls_last())
    )


def tag_by_segment(facts: DataFrame, segments: DataFrame) -> DataFrame:
    """Facts labelled with their user's segment(s); unsegmented users drop out.

    Facts and segments are distinct rows, and so is their join; removing duplicates again would
    keep Spark from splitting the rows of a very active user."""
    return _tag(facts, segments)


def segment_rewards(monthly_rewards: DataFrame, segments: DataFrame) -> DataFrame:
    """Users, reward-months and the seven point totals per segment."""
    per_user = monthly_rewards.groupBy("user_id").agg(
        F.count_distinct("txn_mo").alias("txn_mo_count"), *[F.sum(c).alias(c) for c in REWARD_POINT_COLUMNS]
    )
    return (
        _tag(per_user, segments)
        .groupBy("segment")
        .agg(
            F.count_distinct("user_id").cast("bigint").alias("user_count"),
            F.sum("txn_mo_count").cast("bigint").alias("txn_mo_count"),
            *[F.sum(c).cast(MONEY_SUM).alias(c) for c in REWARD_POINT_COLUMNS],
        )
        .orderBy("segment")
    )


def account_holders(onboarding: DataFrame) -> DataFrame:
    return (
        onboarding.where(F.col("user_saving_account_created_date").isNotNull())
        .select(F.col("prospective_user_id").alias("userid"))
        .distinct()
    )


def credit_bands(credit_reports: DataFrame, onboarding: DataFrame, product: str = "OWN") -> DataFrame:
    """Band of each account holder's earliest report for ``product``.

    Earliest report date first (NULL dates last), then the smaller score
    (empty or NULL last); exactly one report per user.
    """
    reports = credit_reports.where(F.col("product") == product).join(account_holders(onboarding), "userid", "left_semi")
    picked = oldest_row_per_key(
        reports,
        ["userid"],
        [F.col("report_order_date").try_cast("date"), whole_number("bureau_score")],
    )
    return picked.select("userid", credit_band(F.col("bureau_score")).alias("bureau_score_band"))


def credit_band_distribution(bands: DataFrame) -> DataFrame:
    return bands.groupBy("bureau_score_band").agg(F.count_distinct("userid").cast("bigint").alias("user_count"))


def segment_users_by(segments: DataFrame, per_user: DataFrame, dim: str) -> DataFrame:
    """Distinct users per (segment, ``dim``) after an inner join of a per-user attribute."""
    return (
        segments.select("user_id", "segment")
        .join(per_user.select("user_id", dim), "user_id", "inner")
        .groupBy("segment", dim)
        .agg(F.count_distinct("user_id").cast("bigint").alias("user_count"))
        .orderBy("segment", F.col(dim).asc_nulls_last())
    )


def membership_levels(membership: DataFrame, window: DataFrame) -> DataFrame:
    """Distinct (user, level) pairs of users present in the value window."""
    return (
        membership.select(F.col("aux_raw_user_id").alias("user_id"), "membership_level")
        .join(window.select("user_id"), "user_id", "left_semi")
        .distinct()
    )


def float_revenue_by_tier(levels: DataFrame, window: DataFrame, premium: str = C.PREMIUM_LEVEL) -> DataFrame:
    """Users and balance revenue of premium versus other levels, membership fan-out kept.

    Each user's revenue is summed first, then joined to their levels: a user
    with two non-premium levels contributes twice, as the level join implies.
    """
    revenue = window.groupBy("user_id").agg(F.sum("monthly_sum_daily_pf_revenue").alias("pf"))
    tiers = levels.where(F.col("membership_level").isNotNull()).select(
        "user_id", F.when(F.col("membership_level") == premium, "premium").otherwise("other").alias("tier")
    )
    per_user = tiers.join(revenue, "user_id", "inner").groupBy("tier", "user_id").agg(F.sum("pf").alias("pf"))
    return (
        per_user.groupBy("tier")
        .agg(
            F.count_distinct("user_id").cast("bigint").alias("users"),
            F.sum("pf").cast(MONEY_SUM).alias("pf_rev"),
        )
        .orderBy(F.col("tier").desc())
    )


def income_slabs(demographics: DataFrame) -> DataFrame:
    """Each user's greatest income slab by text order."""
    return demographics.groupBy(F.col("userid").alias("user_id")).agg(F.max("incomeslab").alias("incomeslab"))


def segment_top_sources(window: DataFrame, segments: DataFrame, segment: str = C.SEGMENT_LOW) -> DataFrame:
    """All acquisition sources of one segment's users, most users first."""
    users = segments.where(F.col("segment") == segment).select("user_id")
    return (
        window.select("user_id", "media_source")
        .distinct()
        .join(users, "user_id", "inner")
        .groupBy("media_source")
        .agg(F.count_distinct("user_id").cast("bigint").alias("user_count"))
        .orderBy(F.col("user_count").desc(), F.col("media_source").asc_nulls_last())
    )
