"""Generic DataFrame operators."""
from finpulse.operators.versioning import (
    latest_eligible_version,
    latest_version,
    newest_row_per_key,
    oldest_row_per_key,
)

__all__ = [
    "latest_eligible_version",
    "latest_version",
    "newest_row_per_key",
    "oldest_row_per_key",
]
