"""Listening analytics on Spark.

A library of DataFrame operators for a music-streaming service: event
ingestion, charts, per-user reports, listener similarity, catalog queries,
ranked text search, incremental upload ETL, daily rollups, retention and
their Structured Streaming forms.

Layout:
  sources/    table schemas, readers and the month-partitioned event log
  functions/  reusable column helpers (time windows, rounding, ranking, text)
  operators/  DataFrame -> DataFrame operators, one module per domain
  plans/      multi-step batch jobs that write several outputs
  streaming/  Structured Streaming forms of ingestion, rollups and ETL
  jobs/       entry points taking (spark, base_dir) that load tables and
              run one operator with its default parameters
"""

__all__ = ["session"]
