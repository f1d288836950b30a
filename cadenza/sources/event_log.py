"""The month-partitioned event log on Parquet.

Layout: ``<root>/month=<yyyyMM>/batch=<id>/part-*.parquet``. Each landed
batch owns its own ``batch`` partitions and is written with dynamic
partition overwrite, so re-running a batch replaces exactly what that batch
wrote earlier: a rerun leaves the log unchanged and a restart after a stop
neither loses nor repeats rows. Within a file rows are sorted by time, so
Parquet min/max statistics skip row groups for time-range reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, root: str, batch_id: str, *by: str) -> None:
    """Write the ``batch`` partitions of one batch, replacing only what the same batch wrote before."""
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*by, "batch").parquet(root))


def write_log(df: DataFrame, root: str, batch_id: str) -> None:
    """Write one batch of stored rows (with a ``month`` column) into the log."""
    # No repartition by month: a month of a large log must stay spread over
    # many tasks; each task writes its own sorted file per month it holds.
    write_batch(df.sortWithinPartitions("month", "timestamp"), root, batch_id, "month")


def read_log(spark: SparkSession, root: str, schema: T.StructType | None = None,
             from_month: int | None = None, to_month: int | None = None) -> DataFrame:
    """Read the log, pruning to the months of ``[from_month, to_month]``.

    The month predicate is on the partition column, so only the matching
    directories are listed and read.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(root)
    if from_month is not None:
        df = df.where(F.col("month") >= F.lit(from_month))
    if to_month is not None:
        df = df.where(F.col("month") <= F.lit(to_month))
    return df


def write_rows(df: DataFrame, path: str) -> None:
    """Write a whole table (snapshot, rejects, documents) to its own new path."""
    df.write.mode("overwrite").parquet(path)
