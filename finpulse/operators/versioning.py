"""Version choice over versioned logs, and first / newest row per key.

No operator here uses a window: a window must hold a whole key group in one
task, so one hot key (a third of a table, say) would sit in a single task's
memory. Instead:

* version choice aggregates the greatest version per key with map-side partial
  aggregation (a hot key collapses to one row per input split), then joins
  the rows back on the key and keeps those at that version. The join streams
  the rows past a single partner row per key, and adaptive execution can split
  a skewed key's partition;
* one-row-per-key picks take ``min`` / ``max`` of a struct of the ordering
  terms followed by the row, which is also partially aggregated.

Rows with a NULL key never qualify.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_K = "__version_key"
_V = "__version_pick"


def _rows_at(rows: DataFrame, newest: DataFrame, key: str, version: str) -> DataFrame:
    joined = rows.join(newest, rows[key] == newest[_K], "inner")
    return joined.where(F.col(version) == F.col(_V)).select(*[rows[c] for c in rows.columns])


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """Every row tied at its key's greatest non-NULL version (bag semantics).

    Rows with a NULL key or version drop out; ties are all kept.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(version).isNotNull())
    newest = rows.groupBy(F.col(key).alias(_K)).agg(F.max(version).alias(_V))
    return _rows_at(rows, newest, key, version)


def latest_eligible_version(df: DataFrame, key: str, version: str, eligible: Column) -> DataFrame:
    """Every row of a key at the greatest version among its eligible rows.

    The chosen rows are kept whether eligible or not; a newer ineligible
    version does not hide an older eligible one; keys without an eligible,
    versioned row vanish.
    """
    rows = df.where(F.col(key).isNotNull())
    newest = (
        rows.groupBy(F.col(key).alias(_K))
        .agg(F.max(F.when(eligible, F.col(version))).alias(_V))
        .where(F.col(_V).isNotNull())
    )
    return _rows_at(rows, newest, key, version)


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], newest: bool) -> DataFrame:
    terms = []
    for i, c in enumerate(order):
        c = F.col(c) if isinstance(c, str) else c
        # Nulls last in both directions: a leading flag sorts present values first.
        flag = c.isNotNull() if newest else c.isNull()
        terms += [flag.alias(f"f{i}"), c.alias(f"o{i}")]
    packed = F.struct(*terms, F.struct(*[F.col(c) for c in df.columns]).alias("row"))
    agg = F.max(packed) if newest else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("__pick")).select("__pick.row.*")


def newest_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Exactly one row per key: greatest ``order`` terms first (each descending, NULLs last).

    Rows equal on every ordering term resolve to the greatest whole row, so the
    pick is deterministic.
    """
    return _pick(df, keys, order, newest=True)


def oldest_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Exactly one row per key: least ``order`` terms first (each ascending, NULLs last)."""
    return _pick(df, keys, order, newest=False)
