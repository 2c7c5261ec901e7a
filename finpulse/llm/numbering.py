"""Numbers rows in an order, whatever the size of their groups.

A window function would hold a whole group in one task. Here the rows are dealt
into ranges of their order and numbered inside each range; how many rows of a
group lie in earlier ranges comes from one count per range and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpulse.llm.common import shuffle_partitions, stored

#: monotonically_increasing_id() has the number of the partition above this bit.
PARTITION_BIT = 33


def numbered(rows: DataFrame, order: list[str | Column], group: str | None = None) -> DataFrame:
    """Adds ``place`` (from 0 on, in ``order``), ``size`` (rows of the group) and ``first`` (a
    number that only the rows of this group have). Without ``group`` all rows are one group.

    Null groups are a group like any other. Rows that tie keep the order in which they are read.
    ``rows`` is read twice, so work that takes long should be stored before.
    """
    mine = [F.col(group)] if group else []
    dealt = rows.withColumn("tie", F.monotonically_increasing_id())
    keys = [*mine, *order, F.col("tie")]
    dealt = dealt.repartitionByRange(shuffle_partitions(rows.sparkSession), *keys).sortWithinPartitions(*keys)
    dealt = stored(dealt.drop("tie").withColumn("at", F.monotonically_increasing_id()), "ordered")

    part = F.shiftright("at", PARTITION_BIT)
    groups = Window.partitionBy(F.col("of") if group else F.lit(0))  # one row per range, so never many
    counts = dealt.groupBy(part.alias("part"), *[c.alias("of") for c in mine]).agg(F.count("*").alias("n"), F.min("at").alias("start"))
    starts = counts.select(
        "part", *(["of"] if group else []), F.min("start").over(groups).alias("first"), F.sum("n").over(groups).alias("size"),
        (F.sum("n").over(groups.orderBy("part")) - F.col("n") - F.col("start")).alias("shift"))
    same = part == F.col("part")
    if group:
        same &= F.col(group).eqNullSafe(F.col("of"))
    return dealt.join(starts, same).select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "size", "first")
