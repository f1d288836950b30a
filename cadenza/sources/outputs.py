"""Outputs of batch runs: stored first and then read back, so a caller gets what was written.

Tables go to new folders, one for each version; nothing written earlier is
replaced. Event logs grow by batches, see ``event_log``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import scratch_path
from cadenza.sources import event_log


def run_folder(spark: SparkSession, name: str, out: str | None = None) -> str:
    """``out`` if given, else a new folder under the session's checkpoint folder."""
    return out or scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def month_of(timestamp: str = "timestamp"):
    """``yyyyMM`` of a time or date as an integer."""
    return (F.year(timestamp) * 100 + F.month(timestamp)).cast("int")


def publish(tables: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Write each table to its own new folder ``out/<name>`` and return the stored tables."""
    stored = {}
    for name, rows in tables.items():
        path = os.path.join(out, name)
        rows.write.parquet(path)
        stored[name] = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored


def publish_by_month(rows: DataFrame, path: str) -> DataFrame:
    """Write a daily rollup to a new folder, partitioned by the month of its ``date``."""
    monthly = rows.withColumn("month", month_of("date"))
    monthly.write.partitionBy("month").parquet(path)
    return rows.sparkSession.read.schema(monthly.schema).parquet(path).select(*rows.columns)


def land(rows: DataFrame, out: str, batch_id: str, rejected: DataFrame | None = None, log: str = "log") -> DataFrame:
    """Add a batch to the month-partitioned log ``out/<log>`` and its rejects to ``out/rejected``.

    Landing the same batch again leaves both as they are. Returns the rows that
    the log holds for this batch.
    """
    monthly = rows if "month" in rows.columns else rows.withColumn("month", month_of())
    event_log.write_log(monthly, os.path.join(out, log), batch_id)
    if rejected is not None:
        event_log.write_batch(rejected, os.path.join(out, "rejected"), batch_id)
    schema = monthly.withColumn("batch", F.lit(batch_id)).schema
    stored = event_log.read_log(rows.sparkSession, os.path.join(out, log), schema)
    return stored.where(F.col("batch") == batch_id).select(*rows.columns)
