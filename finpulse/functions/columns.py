"""Scalar Column helpers shared by the reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def txn_time(prefix: str = "") -> Column:
    """Core-banking time of a ledger row, else its payment-system time."""
    return F.coalesce(F.col(prefix + "cbs_transaction_datetime"), F.col(prefix + "payment_transaction_datetime"))


def floor_at_zero(c: str | Column) -> Column:
    """Negative values become 0; NULL stays NULL."""
    c = col(c)
    return F.when(c < 0, F.lit(0)).otherwise(c)


def epoch_ms_to_date(c: str | Column) -> Column:
    """UTC calendar date of an epoch-milliseconds value held as text or number.

    Uses integer day arithmetic, so the result does not depend on the session
    time zone. Text that is not a whole number gives NULL.
    """
    ms = col(c).try_cast("bigint")
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def json_text_field(c: str | Column, field: str) -> Column:
    """A JSON object's scalar field as unquoted text; NULL when missing, null or malformed."""
    return F.get_json_object(col(c), f"$.{field}")


def whole_units_between(unit: str, start: str | Column, end: str | Column) -> Column:
    """Signed whole ``unit``s (MINUTE, SECOND, ...) from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff(unit, col(start), col(end))


def whole_number(c: str | Column) -> Column:
    """Integer read of a text column: empty text is NULL, non-integers are NULL."""
    return F.nullif(col(c), F.lit("")).try_cast("int")


def lit_date(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def in_range(c: str | Column, start, end) -> Column:
    """Inclusive range test on dates."""
    return col(c).between(lit_date(start), lit_date(end))


def month_label(m: dt.date) -> str:
    return f"{m.year:04d}_{m.month:02d}"


def month_list(first: dt.date, last: dt.date) -> list[dt.date]:
    """Month starts from ``first`` to ``last`` inclusive."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
