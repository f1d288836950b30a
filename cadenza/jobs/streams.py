"""Stream jobs over a table folder: run the stream until the table is consumed
(``availableNow``), then read back what it wrote.

Checkpoints and outputs go to a fresh folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import etl, ingest, rollups
from cadenza.session import scratch_path, use_utc
from cadenza.sources.outputs import run_folder
from cadenza.sources.tables import SCHEMAS, read_table
from cadenza.streaming import running, streams


def table_glob(base_dir: str, name: str) -> str:
    """A glob naming exactly one table file, as the file stream source needs a pattern."""
    return os.path.join(base_dir, f"{name[:-1]}[{name[-1]}].parquet")


def read_stream(spark: SparkSession, source: str, name: str, max_files: int | None = None) -> DataFrame:
    """Parquet files of the table ``name`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(source)


def _run(spark: SparkSession, starter, source_name: str, base_dir: str, reader) -> str:
    use_utc(spark)
    root = scratch_path(spark, f"stream-{uuid.uuid4().hex}")
    stream = reader(spark, table_glob(base_dir, source_name))
    q = starter(stream, os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return os.path.join(root, "out")


def stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _run(spark, streams.stream_ingest, "track_events", base_dir, streams.read_track_stream)
    return spark.read.parquet(os.path.join(out, "log")).select(
        "timestamp", "date", "month", "track_id", "artist_id", "user_id", "action", "duration_played_ms",
        "track_position_ms", "platform", "device_type", "location", "session_id")


def stream_daily_rollups(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _run(spark, streams.stream_daily_rollups, "track_events", base_dir, streams.read_track_stream)
    return spark.read.parquet(os.path.join(out, "rollup")).select(
        "date", "track_id", "artist_id", "action", "events", "total_duration_ms", "unique_users")


def stream_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _run(spark, streams.stream_activity, "track_events", base_dir, streams.read_track_stream)
    return spark.read.parquet(os.path.join(out, "windows")).select(
        "window_start", "window_end", "total_actions", "active_users", "plays", "likes", "skips")


def stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _run(spark, streams.stream_dedup, "track_events", base_dir, streams.read_track_stream)
    return spark.read.parquet(os.path.join(out, "kept")).select(
        "timestamp", "user_id", "track_id", "action", "duration_played_ms")


def stream_new_files(spark: SparkSession, base_dir: str) -> DataFrame:
    registry = read_table(spark, base_dir, "file_registry")

    def starter(stream, out, checkpoint):
        return streams.stream_new_files(stream, registry, out, checkpoint)
    out = _run(spark, starter, "objects", base_dir, streams.read_object_stream)
    return spark.read.parquet(os.path.join(out, "staged")).drop("batch").select(
        "s3_path", "original_filename", "file_size", "upload_user_id", "upload_timestamp", "metadata",
        "processing_status")


def stream_log_ingest(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Land what has arrived in the search, request and account logs, and return the rows stored in ``out``."""
    out = run_folder(use_utc(spark), "log-ingest", out)
    outs = {log: os.path.join(out, log) for log in streams.LOGS}
    started = [streams.stream_log_ingest(read_stream(spark, table_glob(base_dir, table), table), log, outs[log], f"{outs[log]}-checkpoint")
               for log, (table, _, _) in streams.LOGS.items()]
    for query in started:
        query.awaitTermination()
    return streams.landed_logs(spark, outs)


def stream_log_rollups(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Take in what has arrived in the request and search logs, and return both daily rollups stored in ``out``."""
    out = run_folder(use_utc(spark), "log-rollups", out)
    started = [start(read_stream(spark, table_glob(base_dir, name), name), os.path.join(out, name), os.path.join(out, f"{name}-checkpoint"))
               for name, start in (("api_requests", running.stream_endpoint_rollup), ("search_events", running.stream_search_rollup))]
    for query in started:
        query.awaitTermination()
    return running.log_rollups(spark, os.path.join(out, "api_requests"), os.path.join(out, "search_events"))


def stream_sliding_activity(spark: SparkSession, base_dir: str, minutes: int = 60, slide: int = 15, out: str | None = None) -> DataFrame:
    """Take in what has arrived in the track log, and return the windows stored in ``out``."""
    out = run_folder(use_utc(spark), "sliding-activity", out)
    events = read_stream(spark, table_glob(base_dir, "track_events"), "track_events")
    running.stream_sliding_activity(events, out, os.path.join(out, "checkpoint"), minutes, slide).awaitTermination()
    return spark.read.parquet(os.path.join(out, "windows")).drop("day")


STREAM_ACTIVITY_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', timestamp)) AS window_start,
       time_bucket(INTERVAL 1 HOUR, timezone('UTC', timestamp)) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS total_actions,
       CAST(count(DISTINCT coalesce(user_id, 0)) AS BIGINT) AS active_users,
       CAST(count(*) FILTER (WHERE action = 'play') AS BIGINT) AS plays,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'skip') AS BIGINT) AS skips
FROM track_events GROUP BY 1, 2
"""
STREAM_LOG_INGEST_SQL = "\nUNION ALL ".join(
    f"SELECT '{log}' AS log, timestamp, date, month, user_id AS actor_id, {label} AS label, session_id FROM ({rows})"
    for log, label, rows in (("search", "query", ingest.SEARCH_EVENT_INGEST_SQL), ("api", "endpoint", ingest.API_REQUEST_INGEST_SQL),
                             ("user", "action", ingest.USER_EVENT_INGEST_SQL)))
STREAM_INGEST_SQL = ingest.TRACK_EVENT_INGEST_SQL
STREAM_DAILY_ROLLUPS_SQL = rollups.DAILY_TRACK_ROLLUP_SQL
STREAM_NEW_FILES_SQL = etl.STAGE_UPLOADS_SQL
