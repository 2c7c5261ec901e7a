"""Table schemas, readers and sinks."""

from finpulse.sources.schemas import TABLES
from finpulse.sources.sinks import ResultStore, checkpoint_root, export_csv
from finpulse.sources.tables import MissingColumnsError, Tables, read_table

__all__ = [
    "TABLES",
    "MissingColumnsError",
    "ResultStore",
    "Tables",
    "checkpoint_root",
    "export_csv",
    "read_table",
]
