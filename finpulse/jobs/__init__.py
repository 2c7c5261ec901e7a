"""Runnable jobs: functions of ``(spark, data_dir)`` that read the input tables
from ``data_dir`` and return one report as a DataFrame.

:mod:`finpulse.jobs.registry` maps each job name to its function and
``python -m finpulse`` runs them from the command line. A job may also store
named tables (see :class:`finpulse.sources.ResultStore`) when its report is
meant to be read by later jobs or dashboards.

Beside the job modules, ``<job name>.sql`` files state a job's result as an
independent SQL query over the same tables (views named like the tables);
the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """Independent SQL statement of a job's result, or None when the job has none."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None
