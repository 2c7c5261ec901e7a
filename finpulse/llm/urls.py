"""Host and path of an address, as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def after_scheme(url: str) -> Column:
    """What follows the first ``://``; the empty text if there is none or the url is null."""
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.col(url).substr(at + 3, F.length(url))), F.lit(""))


def host(url: str) -> Column:
    return F.translate(F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0), CAPITALS, CAPITALS.lower())


def path(url: str) -> Column:
    return F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1)
