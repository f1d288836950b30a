"""Structured Streaming forms of ingestion, rollups, activity windows, upload
discovery and de-duplication.

Every stream writes through ``foreachBatch`` into outputs keyed by the
micro-batch id: a batch's rows land in their own ``batch=e<id>`` partitions
written with dynamic partition overwrite, so a batch replayed after a
failure replaces exactly what its first attempt wrote. Together with the
checkpointed source offsets this gives exactly-once results across stops
and restarts.

Aggregates that must count late rows exactly (daily rollups with distinct
users, hourly activity windows) are not kept as streaming state, which a
watermark would have to expire. Each batch instead stages its raw rows and
recomputes only the dates it touched, reading just those
partitions back.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadenza.operators import etl, ingest, rollups
from cadenza.operators.common import user0
from cadenza.sources import event_log
from cadenza.sources.outputs import land
from cadenza.sources.tables import OBJECTS, TRACK_EVENTS

STAGED_SCHEMA = T.StructType(TRACK_EVENTS.fields + [T.StructField("date", T.DateType()),
                                                    T.StructField("batch", T.StringType())])


def _overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)


def in_time_order(rows: DataFrame) -> DataFrame:
    """The rows dealt out by time, so that each task writes to few of the dates that a batch spans."""
    return rows.repartitionByRange("timestamp")


def touched(rows: DataFrame, column: str) -> Column:
    """A filter on a partition column for the values that a batch holds.

    They stand in the plan, so only their folders are read. There are at most as
    many as the dates or hours that the batch spans.
    """
    return F.col(column).isin([r[0] for r in rows.select(column).distinct().collect()])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def read_track_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The track event log as a stream of appended Parquet files (declared schema)."""
    r = spark.readStream.schema(TRACK_EVENTS)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source)


def stream_ingest(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Land raw track events continuously: ``out/log`` by month and ``out/quarantine``."""
    def batch(df: DataFrame, epoch: int) -> None:
        stored, quarantine = ingest.ingest_track_events(df)
        event_log.write_log(stored, os.path.join(out, "log"), f"e{epoch}")
        _overwrite_partitions(quarantine.withColumn("batch", F.lit(f"e{epoch}")),
                              os.path.join(out, "quarantine"), "batch")
    return _start(stream, batch, checkpoint, available_now, processing_time)


def _search_log(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    return ingest.ingest_search_events(rows)


def _api_log(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    return ingest.ingest_api_requests(rows), None


def _user_log(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    return ingest.ingest_user_events(rows)


#: Log: the table that it lands, what makes its rows, and the column that says what was done.
LOGS = {"search": ("search_events", _search_log, "query"), "api": ("api_requests", _api_log, "endpoint"),
        "user": ("user_events", _user_log, "action")}


def stream_log_ingest(stream: DataFrame, log: str, out: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Land one of ``LOGS`` continuously: ``out/log`` by month, and what cannot be stored in ``out/rejected``."""
    def batch(df: DataFrame, epoch: int) -> None:
        stored, rejected = LOGS[log][1](df)
        land(stored, out, f"e{epoch}", rejected)
    return _start(stream, batch, checkpoint, available_now, processing_time)


def landed_logs(spark: SparkSession, outs: dict[str, str]) -> DataFrame:
    """The stored rows of several logs in common columns; ``outs`` has the output folder of each."""
    return reduce(DataFrame.unionByName, [event_log.read_log(spark, os.path.join(out, "log")).select(
        F.lit(log).alias("log"), "timestamp", "date", "month", F.col("user_id").alias("actor_id"), F.col(LOGS[log][2]).alias("label"),
        "session_id") for log, out in outs.items()])


def stream_daily_rollups(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Keep the daily track rollup current; late rows update their own date.

    Raw rows are staged by date (``out/staged``); the rollup (``out/rollup``,
    partitioned by date) is recomputed for the dates of the batch only.
    """
    staged_path = os.path.join(out, "staged")
    rollup_path = os.path.join(out, "rollup")

    def batch(df: DataFrame, epoch: int) -> None:
        rows = df.withColumn("date", F.to_date("timestamp"))
        _overwrite_partitions(in_time_order(rows).withColumn("batch", F.lit(f"e{epoch}")), staged_path, "date", "batch")
        staged = df.sparkSession.read.schema(STAGED_SCHEMA).parquet(staged_path)
        again = staged.where(touched(rows, "date")).drop("batch", "date")
        rollup = rollups.daily_track_rollup(again, with_sketch=True)
        _overwrite_partitions(rollup.repartitionByRange("date", "track_id"), rollup_path, "date")
    return _start(stream, batch, checkpoint, available_now, processing_time)


def hourly_activity(rows: DataFrame) -> DataFrame:
    """Tumbling one-hour UTC windows: actions, distinct users, plays, likes, skips."""
    w = F.window("timestamp", "1 hour")
    return (rows.select(w.alias("w"), user0(), "action").groupBy("w").agg(
        F.count(F.lit(1)).alias("total_actions"), F.countDistinct("user_id").alias("active_users"),
        F.count_if(F.col("action") == "play").alias("plays"),
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_if(F.col("action") == "skip").alias("skips"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "total_actions", "active_users", "plays", "likes", "skips"))


def stream_activity(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Hourly activity windows kept exact under late data.

    Raw rows are staged by date (``out/staged``); the windows of the dates that a
    batch holds are counted again. The windows of a day lie together in
    ``out/windows``, under ``hour``, the hour at which the day starts.
    """
    staged_path = os.path.join(out, "staged")
    windows_path = os.path.join(out, "windows")

    def batch(df: DataFrame, epoch: int) -> None:
        rows = df.withColumn("date", F.to_date("timestamp"))
        _overwrite_partitions(in_time_order(rows).withColumn("batch", F.lit(f"e{epoch}")), staged_path, "date", "batch")
        staged = df.sparkSession.read.schema(STAGED_SCHEMA).parquet(staged_path)
        again = staged.where(touched(rows, "date")).drop("batch", "date")
        result = hourly_activity(again).withColumn("hour", F.date_trunc("day", "window_start"))
        _overwrite_partitions(result.repartitionByRange("window_start"), windows_path, "hour")
    return _start(stream, batch, checkpoint, available_now, processing_time)


def stream_dedup(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Drop repeats of (user_id, track_id, timestamp) however late they arrive.

    Instead of an ever-growing state store, each batch is de-duplicated
    internally and anti-joined (null-safe) against the rows already kept for
    the same dates, which are read back by partition.
    """
    kept_path = os.path.join(out, "kept")
    keys = ["user_id", "track_id", "timestamp"]

    def batch(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        rows = (df.select("timestamp", "user_id", "track_id", "action", "duration_played_ms")
                .dropDuplicates(keys).withColumn("date", F.to_date("timestamp")))
        tag = f"e{epoch}"
        if path_exists(spark, kept_path):
            before = spark.read.parquet(kept_path).where((F.col("batch") != tag) & touched(rows, "date"))
            cond = [rows[k].eqNullSafe(before[k]) for k in keys]
            rows = rows.join(before, cond, "left_anti")
        _overwrite_partitions(in_time_order(rows).withColumn("batch", F.lit(tag)), kept_path, "date", "batch")
    return _start(stream, batch, checkpoint, available_now, processing_time)


def read_object_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    r = spark.readStream.schema(OBJECTS)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source)


def stream_new_files(stream: DataFrame, registry: DataFrame, out: str, checkpoint: str,
                     available_now: bool = True, processing_time: str | None = None,
                     as_of: dt.datetime | None = None) -> StreamingQuery:
    """Hourly upload discovery over listing rows as they arrive.

    Registry entries are stamped with ``as_of``, or with the time at which their
    batch runs.

    Batch ``e`` reads registry version ``e`` (version 0 is ``registry``),
    writes its staged uploads and rejects, and only then writes registry
    version ``e + 1`` to a new path. A replayed batch reads the same version
    and rewrites the same outputs.
    """
    reg_root = os.path.join(out, "registry")

    def version(e: int) -> str:
        return os.path.join(reg_root, f"v={e:012d}")

    def batch(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        current = registry if epoch == 0 else spark.read.parquet(version(epoch))
        staged, rejects = etl.stage_uploads(df, current)
        tag = f"e{epoch}"
        _overwrite_partitions(staged.withColumn("batch", F.lit(tag)), os.path.join(out, "staged"), "batch")
        _overwrite_partitions(rejects.withColumn("batch", F.lit(tag)), os.path.join(out, "rejects"), "batch")
        staged_back = spark.read.parquet(os.path.join(out, "staged")).where(F.col("batch") == tag).drop("batch")
        nxt = etl.registry_upsert(current, staged_back, as_of or dt.datetime.now(dt.timezone.utc))
        nxt.write.mode("overwrite").parquet(version(epoch + 1))
    return _start(stream, batch, checkpoint, available_now, processing_time)
