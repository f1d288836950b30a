"""Ingestion, upload ETL, rollup, retention and monitoring jobs.

Jobs with an ``out`` argument write what they make into that folder, or into a
new one if it is left out, and return the stored rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.time import AS_OF, as_utc
from cadenza.operators import etl, ingest, retention, rollups
from cadenza.plans import runs
from cadenza.session import scratch_path, use_utc
from cadenza.sources import event_log
from cadenza.sources.outputs import land, publish, publish_by_month, run_folder
from cadenza.sources.tables import Tables
from cadenza.sources.versioned import KeyedTable, VersionedTable


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(use_utc(spark), base_dir)


def track_event_ingest(spark: SparkSession, base_dir: str, out: str | None = None, batch_id: str = "initial") -> DataFrame:
    """Land the track events in a log by month; rows that cannot be stored go to ``rejected``."""
    rows, rejected = ingest.ingest_track_events(_t(spark, base_dir).track_events)
    return land(rows, run_folder(spark, "track-events", out), batch_id, rejected)


def search_event_ingest(spark: SparkSession, base_dir: str, out: str | None = None, batch_id: str = "initial") -> DataFrame:
    """Land the search events in a log by month; rows that cannot be stored go to ``rejected``."""
    rows, rejected = ingest.ingest_search_events(_t(spark, base_dir).search_events)
    return land(rows, run_folder(spark, "search-events", out), batch_id, rejected)


def api_request_ingest(spark: SparkSession, base_dir: str, out: str | None = None, batch_id: str = "initial") -> DataFrame:
    """Land the API requests in a log by month."""
    rows = ingest.ingest_api_requests(_t(spark, base_dir).api_requests)
    return land(rows, run_folder(spark, "api-requests", out), batch_id)


def user_event_ingest(spark: SparkSession, base_dir: str, out: str | None = None, batch_id: str = "initial") -> DataFrame:
    """Land the account events in a log by month; rows that cannot be stored go to ``rejected``."""
    rows, rejected = ingest.ingest_user_events(_t(spark, base_dir).user_events)
    return land(rows, run_folder(spark, "user-events", out), batch_id, rejected)


def listen_enrichment(spark: SparkSession, base_dir: str, out: str | None = None, batch_id: str = "listens") -> DataFrame:
    """Append a play event for every recorded listen to the log; listens of unknown tracks go to ``rejected``."""
    t = _t(spark, base_dir)
    events, rejected = ingest.listen_enrichment(t.listening_history, t.tracks)
    return land(events, run_folder(spark, "listens", out), batch_id, rejected)


def event_month_scan(spark: SparkSession, base_dir: str, from_month: int = 202601,
                     to_month: int = 202603) -> DataFrame:
    """Land the track log month-partitioned, then read back only the requested months."""
    stored, _ = ingest.ingest_track_events(_t(spark, base_dir).track_events)
    root = scratch_path(spark, f"track-log-{uuid.uuid4().hex}")
    event_log.write_log(stored, root, "initial")
    scanned = event_log.read_log(spark, root, from_month=from_month, to_month=to_month)
    return scanned.select("timestamp", "month", "track_id", "artist_id", "user_id", "action",
                          "duration_played_ms", "platform")


def discover_new_files(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return etl.discover_new_files(t.objects, t.file_registry)


def _staged(t: Tables) -> DataFrame:
    return etl.stage_uploads(t.objects, t.file_registry)[0]


def stage_uploads(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Stage new uploads; files that cannot be staged are written with their reason."""
    t = _t(spark, base_dir)
    staged, rejected = etl.stage_uploads(t.objects, t.file_registry)
    return publish({"staged": staged, "rejected": rejected}, run_folder(spark, "uploads", out))["staged"]


def registry_upsert(spark: SparkSession, base_dir: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Write the next version of the file registry."""
    t = _t(spark, base_dir)
    registry = etl.registry_upsert(t.file_registry, _staged(t), as_of)
    return publish({"registry": registry}, run_folder(spark, "registry", out))["registry"].drop("id")


def _merged(rows: DataFrame, key: str, root: str) -> DataFrame:
    """Merge ``rows`` by ``key`` into the table under ``root`` and return the stored rows of their keys."""
    table = KeyedTable(rows.sparkSession, root, rows.schema, key)
    table.merge(rows)
    return table.read().join(rows.select(key), key, "left_semi").select(*rows.columns)


def upload_events(spark: SparkSession, base_dir: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Keep one upload event for each newly staged path in the table ``out``, also if runs overlap."""
    return _merged(etl.upload_events(_staged(_t(spark, base_dir)), as_of), "s3_path", run_folder(spark, "upload-events", out))


def upload_search_documents(spark: SparkSession, base_dir: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Keep one search document for each newly staged path in the table ``out``, also if runs overlap."""
    t = _t(spark, base_dir)
    documents = etl.upload_search_documents(_staged(t), t.users, as_of)
    return _merged(documents, "s3_path", run_folder(spark, "upload-documents", out))


def daily_upload_stats(spark: SparkSession, base_dir: str, as_of=AS_OF, current: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Add the day to the stored counts of ``current``, written as their next version; return the day's row."""
    day = etl.daily_upload_stats(_staged(_t(spark, base_dir)), as_of)
    before = None if current is None else spark.read.parquet(current)
    days = runs.upsert_by_key(before, day.withColumn("updated_at", F.lit(as_utc(as_of))), ["date_key"],
                              ["total_tracks", "unique_listeners", "updated_at"])
    stored = publish({"daily_upload_stats": days}, run_folder(spark, "upload-stats", out))["daily_upload_stats"]
    return stored.where(F.col("date_key") == F.lit(as_utc(as_of).date())).select(*day.columns)


def daily_upload_report(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return etl.daily_upload_report(_staged(_t(spark, base_dir)), as_of)


def storage_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return etl.storage_stats(_t(spark, base_dir).objects)


def expired_temp_objects(spark: SparkSession, base_dir: str, as_of=AS_OF,
                         older_than_hours: int = 24) -> DataFrame:
    return etl.expired_temp_objects(_t(spark, base_dir).objects, as_of, older_than_hours)


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return etl.table_counts({"users": t.users, "track_events": t.track_events,
                             "user_events": t.user_events, "file_registry": t.file_registry})


EVENT_LOGS = ("track_events", "search_events", "api_requests", "user_events")


def _logs(t: Tables, root: str) -> dict[str, VersionedTable]:
    """The event logs kept by month under ``root``; those that are not there yet start as the tables."""
    return {name: runs.stored_log(getattr(t, name), f"{root}/{name}") for name in EVENT_LOGS}


def system_monitoring_run(spark: SparkSession, base_dir: str, as_of=AS_OF, metrics_log: str | None = None,
                          out: str | None = None, logs: str | None = None) -> DataFrame:
    """Log the metrics of the system, remove expired rows from the stored logs and list expired temp objects."""
    t = _t(spark, base_dir)
    return runs.monitoring_run(t.users, t.track_events, t.user_events, t.objects, _staged(t), _logs(t, run_folder(spark, "logs", logs)),
                               run_folder(spark, "metrics-log", metrics_log), run_folder(spark, "monitoring", out), as_of)


def etl_retention(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Staging retention over the uploads staged from the listing (counts per table)."""
    return etl.etl_retention(_staged(_t(spark, base_dir)), None, as_of)[2]


def daily_endpoint_rollup(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the daily rollup by month."""
    rows = rollups.daily_endpoint_rollup(_t(spark, base_dir).api_requests)
    return publish_by_month(rows, run_folder(spark, "daily-endpoint-rollup", out))


def daily_track_rollup(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the daily rollup by month, with a mergeable sketch of the users in every row."""
    rows = rollups.daily_track_rollup(_t(spark, base_dir).track_events, with_sketch=True)
    return publish_by_month(rows, run_folder(spark, "daily-track-rollup", out)).drop("users_sketch")


def daily_search_rollup(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the daily rollup by month."""
    rows = rollups.daily_search_rollup(_t(spark, base_dir).search_events)
    return publish_by_month(rows, run_folder(spark, "daily-search-rollup", out))


def approx_track_listeners(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    events = _t(spark, base_dir).track_events
    daily = rollups.daily_track_rollup(events, with_sketch=True)
    return rollups.approx_track_listeners(daily, events, as_of, days)


def event_retention(spark: SparkSession, base_dir: str, as_of=AS_OF, logs: str | None = None) -> DataFrame:
    """Remove expired rows from the logs stored under ``logs``, and count what is kept and what went."""
    return runs.event_retention(_logs(_t(spark, base_dir), run_folder(spark, "logs", logs)), as_of)


ADHOC_DEFAULT_SQL = (
    "SELECT action, count(*) AS events, count(DISTINCT coalesce(user_id, 0)) AS users "
    "FROM track_events WHERE timestamp >= :since AND timestamp <= :until GROUP BY action")


def adhoc_sql(spark: SparkSession, base_dir: str, query: str = ADHOC_DEFAULT_SQL,
              args: dict | None = None) -> DataFrame:
    """Run caller-supplied, parameterized Spark SQL over the four event logs.

    The logs are registered as temporary views under their names; values
    are bound as named parameters (``:name``), never pasted into the text.
    """
    t = _t(spark, base_dir)
    for name in ("track_events", "search_events", "api_requests", "user_events"):
        getattr(t, name).createOrReplaceTempView(name)
    if args is None:
        end = as_utc(AS_OF)
        args = {"since": end - dt.timedelta(days=7), "until": end}
    return spark.sql(query, args=args)


ADHOC_SQL_SQL = """
SELECT action, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT coalesce(user_id, 0)) AS BIGINT) AS users
FROM track_events
WHERE timestamp >= TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY
  AND timestamp <= TIMESTAMPTZ '2026-03-31 23:59:59+00'
GROUP BY action
"""


def hourly_upload_etl(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Run the hourly upload ETL into a fresh folder and return the staged uploads it wrote."""
    t = _t(spark, base_dir)
    out = scratch_path(spark, f"upload-etl-{uuid.uuid4().hex}")
    paths = runs.hourly_upload_etl(t.objects, t.file_registry, t.users, out, "r0", as_of)
    return spark.read.parquet(paths["staged"]).select(
        "s3_path", "original_filename", "file_size", "upload_user_id", "metadata", "processing_status")


def catalog_snapshot(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Write a dated snapshot of the catalog tables and return their counts and id ranges."""
    t = _t(spark, base_dir)
    out = scratch_path(spark, f"catalog-snapshot-{uuid.uuid4().hex}")
    names = ("users", "artists", "albums", "genres", "tracks", "listening_history")
    return runs.catalog_snapshot({n: getattr(t, n) for n in names}, out, as_utc(as_of).date())


def rollup_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the three logs as one batch and refresh the rollup dates they touch."""
    t = _t(spark, base_dir)
    root = scratch_path(spark, f"rollup-refresh-{uuid.uuid4().hex}")
    logs = {n: f"{root}/logs/{n}" for n in ("api_requests", "track_events", "search_events")}
    new = {n: getattr(t, n) for n in logs}
    return runs.rollup_refresh(spark, logs, new, f"{root}/rollups", "b0")


HOURLY_UPLOAD_ETL_SQL = ("SELECT s3_path, original_filename, file_size, upload_user_id, metadata, processing_status "
                         "FROM (" + etl._STAGED_SQL + ")")

EVENT_MONTH_SCAN_SQL = """
SELECT timestamp, month, track_id, artist_id, user_id, action, duration_played_ms, platform
FROM (""" + ingest.TRACK_EVENT_INGEST_SQL + """)
WHERE month BETWEEN 202601 AND 202603
"""
