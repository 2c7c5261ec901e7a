"""finpulse: retail-banking analytics as composable Spark DataFrame operators.

The library turns a versioned transaction ledger, balance snapshots, onboarding
records, monthly customer value rows and app events into card revenue and profit
reports, lifetime-value distributions and segments, signup-cohort activity
matrices, active-user sets and data checks.

Layout:

* ``sources``   -- explicit table schemas, readers and sinks.
* ``functions`` -- Column expressions for the business rules (eligibility,
  channel inference, card classes, rate card, bins, bands).
* ``operators`` -- generic DataFrame operators (version choice, newest row per
  key, summary statistics, null-aware anti join, tagged unions).
* ``plans``     -- the analyses, each a function of DataFrames.
* ``streaming`` -- incremental forms of the ledger and event jobs.
* ``jobs``      -- entry points of ``(spark, data_dir)`` that read the tables
  and run one analysis.
"""

__version__ = "0.1.0"
