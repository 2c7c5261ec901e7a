"""Customer views across tables: monthly statement, signup retention, the daily float and
the risk that a customer goes quiet."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from finpulse.functions.columns import in_range, month_start
from finpulse.sources.schemas import REWARD_POINT_COLUMNS

MONEY_SUM = "decimal(38,2)"


def month_statement(eligible: DataFrame, priced: DataFrame, user_rewards: DataFrame, eod_balance: DataFrame,
                    ltv_monthly: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per user and month with activity in any of the five sources.

    Each source is reduced to one row per user and month before they are stacked
    and merged, so a very active customer never sits whole in one task.
    """

    def monthly(df: DataFrame, date: str, value: Column, name: str, user: str = "user_id") -> DataFrame:
        rows = df.where(F.col(user).isNotNull()).withColumn("month", month_start(date)).where(in_range("month", first, last))
        return rows.groupBy(F.col(user).alias("user_id"), "month").agg(value.alias(name))

    points = sum((F.coalesce(F.col(c), F.lit(0)) for c in REWARD_POINT_COLUMNS), F.lit(0))
    sources = [
        monthly(eligible, "txn_date", F.count_distinct("reconciliation_id"), "txn_count"),
        monthly(priced, "month_date", F.sum("gross_profit").cast("decimal(38,6)"), "card_gross_profit", "customer_id"),
        monthly(user_rewards, "txn_date", F.sum(points).cast(MONEY_SUM), "reward_points"),
        monthly(eod_balance, "update_date", F.max(F.struct("update_date", "balance"))["balance"], "closing_balance"),
        monthly(ltv_monthly, "ltv_month", F.max("month_net_clv"), "month_net_clv"),
    ]
    stacked = sources[0]
    for source in sources[1:]:
        stacked = stacked.unionByName(source, allowMissingColumns=True)
    values = ("card_gross_profit", "reward_points", "closing_balance", "month_net_clv")
    return stacked.groupBy("user_id", "month").agg(
        F.coalesce(F.max("txn_count"), F.lit(0)).cast("bigint").alias("txn_count"), *[F.max(c).alias(c) for c in values]
    )


def signup_retention(onboarding: DataFrame, eligible: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Share of every signup month's customers who transact in each month of ``[first, last]``."""
    signups = (
        onboarding.where(F.col("prospective_user_id").isNotNull())
        .groupBy(F.col("prospective_user_id").alias("user_id"))
        .agg(month_start(F.min("user_saving_account_created_date")).alias("cohort_month"))
        .where(F.col("cohort_month") <= F.lit(last))
    )
    months = F.sequence(F.greatest("cohort_month", F.lit(first)), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    cells = (
        signups.groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("cohort_users"))
        .select("cohort_month", "cohort_users", F.explode(months).alias("activity_month"))
    )
    active = eligible.select("user_id", month_start("txn_date").alias("activity_month")).where(
        in_range("activity_month", first, last)).distinct()
    counts = active.join(signups, "user_id").groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_users"))
    active_users = F.coalesce("active_users", F.lit(0))
    return (
        cells.join(counts, ["cohort_month", "activity_month"], "left")
        .select(
            "cohort_month",
            "activity_month",
            F.months_between("activity_month", "cohort_month").cast("bigint").alias("months_since"),
            "cohort_users",
            active_users.alias("active_users"),
            (active_users / F.col("cohort_users")).alias("retention"),
        )
        .orderBy("cohort_month", "activity_month")
    )


def daily_float(eod_balance: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Customer money held on each day of ``[first, last]``, a balance standing until the next one.

    Each report counts as the change from the user's previous one. Changes are summed by day
    over all users, and the running total of these few daily sums is the money held.
    """
    reports = (
        eod_balance.where(F.col("user_id").isNotNull() & (F.col("update_date") <= F.lit(last)))
        .groupBy("user_id", "update_date")
        .agg(F.coalesce(F.max("balance"), F.lit(0)).alias("balance"))
    )
    by_user = Window.partitionBy("user_id").orderBy("update_date")
    before = F.lag("balance").over(by_user)
    held = lambda c: F.greatest(c, F.lit(0))
    changes = (
        reports.withColumn("before", before)
        .groupBy(F.greatest("update_date", F.lit(first)).alias("day"))
        .agg(
            F.count(F.when(F.col("before").isNull(), 1)).alias("users"),
            F.count(F.when(F.col("update_date") >= F.lit(first), 1)).alias("reported_users"),
            F.sum(held(F.col("balance")) - held(F.coalesce("before", F.lit(0)))).alias("float_balance"),
            F.sum(held(-F.col("balance")) - held(-F.coalesce("before", F.lit(0)))).alias("overdrawn"),
        )
    )
    days = eod_balance.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = lambda c, kind: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(kind).alias(c)
    return days.join(changes, "day", "left").select(
        "day",
        running("users", "bigint"),
        F.coalesce("reported_users", F.lit(0)).alias("reported_users"),
        running("float_balance", MONEY_SUM),
        running("overdrawn", MONEY_SUM),
    )


HABITS = ("quiet_days", "recent", "quarter", "half_year", "ever", "age_days")


def transaction_habits(eligible: DataFrame, known_until: dt.date, next_from: dt.date, next_until: dt.date) -> DataFrame:
    """What a user's transactions up to ``known_until`` look like, and whether the user has none
    in ``[next_from, next_until]`` (``dormant``). Users without earlier transactions are left out."""
    day, known = F.col("txn_date"), F.lit(known_until)
    within = lambda days: F.log1p(F.sum(F.when((day <= known) & (day > F.date_sub(known, days)), 1).otherwise(0)).cast("double"))
    age = lambda pick: F.log1p(F.datediff(known, pick(F.when(day <= known, day))).cast("double"))
    return (
        eligible.where(F.col("user_id").isNotNull() & (day <= F.lit(next_until)))
        .select("user_id", "reconciliation_id", "txn_date")
        .distinct()
        .groupBy("user_id")
        .agg(
            age(F.max).alias("quiet_days"),
            within(30).alias("recent"),
            within(91).alias("quarter"),
            within(182).alias("half_year"),
            within(100_000).alias("ever"),
            age(F.min).alias("age_days"),
            (F.count(F.when(in_range("txn_date", next_from, next_until), 1)) == 0).alias("dormant"),
        )
        .where("quiet_days is not null")
    )


def dormancy_risk(past: DataFrame, present: DataFrame) -> DataFrame:
    """Chance that each user of ``present`` goes quiet, learned from what became of those in ``past``.

    Both are results of :func:`transaction_habits`. Where all users of ``past`` fared alike,
    or there are none, everyone gets their smoothed share.
    """
    outcomes = past.agg(F.count(F.lit(1)), F.count(F.when(F.col("dormant"), 1))).first()
    if 0 < outcomes[1] < outcomes[0]:
        rows = VectorAssembler(inputCols=list(HABITS), outputCol="habits").transform(
            past.select(*HABITS, F.col("dormant").cast("double").alias("label")))
        model = LogisticRegression(featuresCol="habits", regParam=0.001).fit(rows)
        score = F.lit(float(model.intercept))
        for name, weight in zip(HABITS, model.coefficients):
            score = score + F.col(name) * F.lit(float(weight))
        risk = 1 / (1 + F.exp(-score))
    else:
        risk = F.lit((outcomes[1] + 1) / (outcomes[0] + 2))
    return present.select("user_id", risk.alias("risk"), "dormant")
