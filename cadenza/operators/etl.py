"""Upload ETL, storage statistics and monitoring records.

The upload pipeline finds new audio objects in the object-store listing,
stages them (parsing the uploader id and file name from the metadata),
upserts the file registry, and emits upload events, search documents and
daily counts. Every output is keyed by the object path, so a rerun over
overlapping input yields each path once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.frames import merge_single_rows
from cadenza.functions.numeric import half_up
from cadenza.functions.time import AS_OF, as_utc, rolling, ts_lit
from cadenza.operators.common import user0

AUDIO_BUCKET = "audio-tracks"
# Buckets of the object store; each is reported even when empty.
BUCKETS = ("audio-tracks", "cover-images", "user-avatars", "temp-files")
# Audio suffixes the ETL picks up (case-sensitive).
NEW_AUDIO_SUFFIX = r"\.(mp3|wav|flac|m4a)$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
MIB = 1_048_576.0
GIB = 1_073_741_824.0


def discover_new_files(objects: DataFrame, registry: DataFrame) -> DataFrame:
    """Audio objects not yet registered as processed (anti join on the path)."""
    processed = registry.where(F.col("status") == "processed").select(F.col("file_path").alias("key"))
    return (objects.where((F.col("bucket") == AUDIO_BUCKET) & F.col("key").rlike(NEW_AUDIO_SUFFIX))
            .join(processed, "key", "left_anti")
            .select("bucket", "key", "size", "last_modified", "metadata"))


DISCOVER_NEW_FILES_SQL = """
SELECT bucket, key, size, last_modified, metadata FROM objects
WHERE bucket = 'audio-tracks' AND regexp_matches(key, '\\.(mp3|wav|flac|m4a)$')
  AND key NOT IN (SELECT file_path FROM file_registry WHERE status = 'processed')
"""


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def stage_uploads(objects: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged upload rows of new files, and files rejected for a malformed uploader id."""
    new = discover_new_files(objects, registry)
    raw_user = F.col("metadata")["user-id"]
    uid_text = _trimmed(raw_user)
    bad = raw_user.isNotNull() & ~F.coalesce(uid_text.rlike(INTEGER_TEXT), F.lit(False))
    uid = F.when(raw_user.isNull(), F.lit(None).cast("long")).otherwise(uid_text.try_cast("long"))
    bad = bad | (raw_user.isNotNull() & uid.isNull())
    tagged = new.withColumn("_bad", bad)
    staged = tagged.where(~F.col("_bad")).select(
        F.col("key").alias("s3_path"),
        F.coalesce(F.col("metadata")["original-filename"], F.substring_index("key", "/", -1))
        .alias("original_filename"),
        F.col("size").alias("file_size"), uid.alias("upload_user_id"),
        F.col("last_modified").alias("upload_timestamp"), "metadata",
        F.lit("processed").alias("processing_status"))
    rejects = tagged.where(F.col("_bad")).drop("_bad").withColumn("reason", F.lit("bad_user_id"))
    return staged, rejects


_STAGED_SQL = """
  SELECT key AS s3_path, coalesce(metadata['original-filename'], regexp_extract(key, '[^/]*$')) AS original_filename,
         size AS file_size, TRY_CAST(trim(metadata['user-id'], ' \t\n\r') AS BIGINT) AS upload_user_id,
         last_modified AS upload_timestamp, metadata, 'processed' AS processing_status
  FROM objects
  WHERE bucket = 'audio-tracks' AND regexp_matches(key, '\\.(mp3|wav|flac|m4a)$')
    AND key NOT IN (SELECT file_path FROM file_registry WHERE status = 'processed')
    AND (metadata['user-id'] IS NULL OR (regexp_matches(trim(metadata['user-id'], ' \t\n\r'), '^[+-]?[0-9]+$')
         AND TRY_CAST(trim(metadata['user-id'], ' \t\n\r') AS BIGINT) IS NOT NULL))
"""

STAGE_UPLOADS_SQL = "SELECT * FROM (" + _STAGED_SQL + ")"


def registry_upsert(registry: DataFrame, staged: DataFrame, as_of=AS_OF) -> DataFrame:
    """The next file registry: insert new paths, touch staged existing ones.

    A full outer join on ``file_path``. New rows take ids above the current
    maximum (a scalar subquery, no cartesian product).
    """
    now = ts_lit(as_of)
    new = staged.select(F.col("s3_path").alias("file_path"), F.col("file_size").alias("s_size"),
                        F.col("metadata").alias("s_meta"), F.lit(True).alias("_staged"))
    j = registry.join(new, "file_path", "full")
    is_new = F.col("id").isNull()
    staged_flag = F.coalesce(F.col("_staged"), F.lit(False))
    base = registry.select(F.max("id")).scalar()
    return j.select(
        F.when(is_new, F.coalesce(base, F.lit(0)) + 1 + F.monotonically_increasing_id())
        .otherwise(F.col("id")).alias("id"),
        "file_path",
        F.when(is_new, F.col("s_size")).otherwise(F.col("file_size")).alias("file_size"),
        F.when(is_new, F.lit(None).cast("string")).otherwise(F.col("file_hash")).alias("file_hash"),
        F.when(is_new, F.lit(AUDIO_BUCKET)).otherwise(F.col("bucket_name")).alias("bucket_name"),
        F.when(is_new, now).otherwise(F.col("upload_timestamp")).alias("upload_timestamp"),
        F.when(staged_flag, now).otherwise(F.col("last_accessed")).alias("last_accessed"),
        F.when(is_new, F.col("s_meta")).otherwise(F.col("metadata")).alias("metadata"),
        F.when(staged_flag, F.lit("processed")).otherwise(F.col("status")).alias("status"))


REGISTRY_UPSERT_SQL = """
WITH s AS (""" + _STAGED_SQL + """)
SELECT r.file_path, r.file_size, r.file_hash, r.bucket_name, r.upload_timestamp,
       CASE WHEN s.s3_path IS NOT NULL THEN TIMESTAMPTZ '2026-03-31 23:59:59+00' ELSE r.last_accessed END AS last_accessed,
       r.metadata, CASE WHEN s.s3_path IS NOT NULL THEN 'processed' ELSE r.status END AS status
FROM file_registry r LEFT JOIN s ON s.s3_path = r.file_path
UNION ALL
SELECT s.s3_path, s.file_size, CAST(NULL AS VARCHAR), 'audio-tracks', TIMESTAMPTZ '2026-03-31 23:59:59+00',
       TIMESTAMPTZ '2026-03-31 23:59:59+00', s.metadata, 'processed'
FROM s WHERE s.s3_path NOT IN (SELECT file_path FROM file_registry)
"""


def _recent(staged: DataFrame, as_of, hours: int | None = 2) -> DataFrame:
    if hours is None:
        return staged
    return staged.where(rolling(F.col("upload_timestamp"), as_of, hours / 24.0))


def upload_events(staged: DataFrame, as_of=AS_OF, hours: int | None = 2) -> DataFrame:
    """One ``upload`` event per file staged in the last two hours (None: all), keyed by path."""
    dur = F.col("metadata")["duration"]
    seconds = F.when(F.coalesce(dur.rlike(INTEGER_TEXT), F.lit(False)), dur.try_cast("long"))
    return (_recent(staged, as_of, hours).select(
        "s3_path", F.col("upload_timestamp").alias("timestamp"),
        F.coalesce("upload_user_id", F.lit(0).cast("long")).alias("user_id"),
        F.lit("upload").alias("action"),
        F.coalesce(F.try_multiply(seconds, F.lit(1000)), F.lit(0).cast("long")).alias("duration_played_ms"),
        F.coalesce(F.col("metadata")["quality"], F.lit("standard")).alias("quality")))


UPLOAD_EVENTS_SQL = """
WITH s AS (""" + _STAGED_SQL + """)
SELECT s3_path, upload_timestamp AS timestamp, coalesce(upload_user_id, 0) AS user_id, 'upload' AS action,
       CASE WHEN regexp_matches(metadata['duration'], '^[+-]?[0-9]+$')
            THEN coalesce(TRY_CAST(metadata['duration'] AS BIGINT) * 1000, 0) ELSE 0 END AS duration_played_ms,
       coalesce(metadata['quality'], 'standard') AS quality
FROM s
WHERE upload_timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 2 HOUR
                           AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
"""


def _meta(name: str) -> Column:
    m = F.col("metadata")
    return F.coalesce(m[name], m["custom-" + name])


def upload_search_documents(staged: DataFrame, users: DataFrame, as_of=AS_OF,
                            hours: int | None = 2) -> DataFrame:
    """Search documents of recent uploads (``hours`` None: of all): title, artist, album and searchable text."""
    recent = _recent(staged, as_of, hours)
    names = users.select(F.col("id").alias("upload_user_id"), "username")
    j = recent.join(names, "upload_user_id", "left")
    title = F.coalesce(_meta("title"), F.col("original_filename"))
    artist = F.coalesce(_meta("artist"), F.col("username"), F.lit("Unknown"))
    album = F.coalesce(_meta("album"), F.lit(""))
    return j.select("s3_path", title.alias("title"), artist.alias("artist"), album.alias("album"),
                    F.concat(title, F.lit(" "), artist, F.lit(" "), album).alias("searchable_text"))


UPLOAD_SEARCH_DOCUMENTS_SQL = """
WITH s AS (""" + _STAGED_SQL + """), d AS (
  SELECT s.s3_path,
         coalesce(s.metadata['title'], s.metadata['custom-title'], s.original_filename) AS title,
         coalesce(s.metadata['artist'], s.metadata['custom-artist'], u.username, 'Unknown') AS artist,
         coalesce(s.metadata['album'], s.metadata['custom-album'], '') AS album
  FROM s LEFT JOIN users u ON u.id = s.upload_user_id
  WHERE s.upload_timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 2 HOUR
                               AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
)
SELECT s3_path, title, artist, album, title || ' ' || artist || ' ' || album AS searchable_text FROM d
"""


def _today(staged: DataFrame, as_of) -> DataFrame:
    end = as_utc(as_of)
    start = dt.datetime.combine(end.date(), dt.time(), tzinfo=dt.timezone.utc)
    return staged.where(F.col("upload_timestamp").between(ts_lit(start), ts_lit(end)))


def daily_upload_stats(staged: DataFrame, as_of=AS_OF) -> DataFrame:
    """Today's row of the daily warehouse table (uploads and distinct uploaders)."""
    day = as_utc(as_of).date()
    return _today(staged, as_of).agg(
        F.count(F.lit(1)).cast("int").alias("total_tracks"),
        F.countDistinct("upload_user_id").cast("int").alias("unique_listeners")).select(
        F.lit(day).alias("date_key"), "total_tracks", F.lit(0).cast("long").alias("total_plays"),
        "unique_listeners", F.lit(0).cast("decimal(10,2)").alias("total_duration_hours"))


DAILY_UPLOAD_STATS_SQL = """
WITH s AS (""" + _STAGED_SQL + """)
SELECT DATE '2026-03-31' AS date_key, CAST(count(*) AS INTEGER) AS total_tracks, CAST(0 AS BIGINT) AS total_plays,
       CAST(count(DISTINCT upload_user_id) AS INTEGER) AS unique_listeners,
       CAST(0 AS DECIMAL(10,2)) AS total_duration_hours
FROM s WHERE upload_timestamp BETWEEN TIMESTAMPTZ '2026-03-31 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
"""


def daily_upload_report(staged: DataFrame, as_of=AS_OF) -> DataFrame:
    """Today's new tracks and active uploaders."""
    day = as_utc(as_of).date()
    return _today(staged, as_of).agg(
        F.count(F.lit(1)).alias("new_tracks"),
        F.countDistinct("upload_user_id").alias("active_uploaders")).select(
        F.lit(day).alias("report_date"), "new_tracks", "active_uploaders")


DAILY_UPLOAD_REPORT_SQL = """
WITH s AS (""" + _STAGED_SQL + """)
SELECT DATE '2026-03-31' AS report_date, CAST(count(*) AS BIGINT) AS new_tracks,
       CAST(count(DISTINCT upload_user_id) AS BIGINT) AS active_uploaders
FROM s WHERE upload_timestamp BETWEEN TIMESTAMPTZ '2026-03-31 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
"""


def storage_stats(objects: DataFrame) -> DataFrame:
    """Objects and bytes per bucket (known buckets listed even when empty) and overall."""
    spark: SparkSession = objects.sparkSession
    per_bucket = objects.groupBy("bucket").agg(F.count(F.lit(1)).alias("objects"),
                                               F.sum("size").alias("bytes"))
    known = spark.range(1).select(F.explode(F.array(*[F.lit(b) for b in BUCKETS])).alias("bucket"))
    buckets = known.join(per_bucket, "bucket", "full").select(
        "bucket", F.coalesce("objects", F.lit(0)).cast("long").alias("objects"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"))
    overall = per_bucket.agg(F.coalesce(F.sum("objects"), F.lit(0)).cast("long").alias("objects"),
                             F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes")).select(
        F.lit(None).cast("string").alias("bucket"), "objects", "bytes")
    return buckets.unionByName(overall).select(
        "bucket", "objects", "bytes", half_up(F.col("bytes") / F.lit(MIB), 2).alias("mib"),
        half_up(F.col("bytes") / F.lit(GIB), 2).alias("gib"))


STORAGE_STATS_SQL = """
WITH k AS (SELECT unnest(['audio-tracks', 'cover-images', 'user-avatars', 'temp-files']) AS bucket),
b AS (SELECT bucket, count(*) AS objects, sum(size) AS bytes FROM objects GROUP BY 1),
r AS (
  SELECT coalesce(k.bucket, b.bucket) AS bucket, coalesce(b.objects, 0) AS objects, coalesce(b.bytes, 0) AS bytes
  FROM k FULL JOIN b ON b.bucket = k.bucket
  UNION ALL
  SELECT NULL, count(*), coalesce(sum(size), 0) FROM objects
)
SELECT bucket, CAST(objects AS BIGINT) AS objects, CAST(bytes AS BIGINT) AS bytes,
       floor(bytes / 1048576.0 * 100 + 0.5) / 100 AS mib, floor(bytes / 1073741824.0 * 100 + 0.5) / 100 AS gib
FROM r
"""


def expired_temp_objects(objects: DataFrame, as_of=AS_OF, older_than_hours: int = 24) -> DataFrame:
    """Deletion list: temp objects modified strictly before the cutoff."""
    cutoff = as_utc(as_of) - dt.timedelta(hours=older_than_hours)
    return objects.where((F.col("bucket") == "temp-files") & (F.col("last_modified") < ts_lit(cutoff))
                         ).select("bucket", "key", "last_modified", "size")


EXPIRED_TEMP_OBJECTS_SQL = """
SELECT bucket, key, last_modified, size FROM objects
WHERE bucket = 'temp-files' AND last_modified < TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 24 HOUR
"""


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the given tables, one row per table name."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_COUNTS_SQL = """
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM users
UNION ALL SELECT 'track_events', CAST(count(*) AS BIGINT) FROM track_events
UNION ALL SELECT 'user_events', CAST(count(*) AS BIGINT) FROM user_events
UNION ALL SELECT 'file_registry', CAST(count(*) AS BIGINT) FROM file_registry
"""


def monitoring_record(users: DataFrame, track_events: DataFrame, user_events: DataFrame,
                      objects: DataFrame, as_of=AS_OF) -> DataFrame:
    """The six-hourly metrics record: table counts, storage use, last-24-hour activity."""
    day = track_events.where(rolling(F.col("timestamp"), as_of, 1)).select("track_id", user0())
    row = merge_single_rows(
        users.agg(F.count(F.lit(1)).alias("total_users")),
        track_events.agg(F.count(F.lit(1)).alias("total_track_events")),
        user_events.agg(F.count(F.lit(1)).alias("total_user_events")),
        day.agg(F.count(F.lit(1)).alias("events_24h"), F.countDistinct("user_id").alias("users_24h"),
                F.countDistinct("track_id").alias("tracks_24h")),
        objects.agg(F.count(F.lit(1)).alias("total_objects"),
                    F.coalesce(F.sum("size"), F.lit(0)).alias("total_bytes")))
    return row.select(
        ts_lit(as_of).alias("captured_at"), "total_users", "total_track_events", "total_user_events",
        "events_24h", "users_24h", "tracks_24h", "total_objects", "total_bytes",
        half_up(F.col("total_bytes") / F.lit(GIB), 2).alias("total_gib"))


SYSTEM_MONITORING_RUN_SQL = """
SELECT TIMESTAMPTZ '2026-03-31 23:59:59+00' AS captured_at,
  (SELECT CAST(count(*) AS BIGINT) FROM users) AS total_users,
  (SELECT CAST(count(*) AS BIGINT) FROM track_events) AS total_track_events,
  (SELECT CAST(count(*) AS BIGINT) FROM user_events) AS total_user_events,
  (SELECT CAST(count(*) AS BIGINT) FROM track_events WHERE timestamp BETWEEN
     TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 24 HOUR AND TIMESTAMPTZ '2026-03-31 23:59:59+00') AS events_24h,
  (SELECT CAST(count(DISTINCT coalesce(user_id, 0)) AS BIGINT) FROM track_events WHERE timestamp BETWEEN
     TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 24 HOUR AND TIMESTAMPTZ '2026-03-31 23:59:59+00') AS users_24h,
  (SELECT CAST(count(DISTINCT track_id) AS BIGINT) FROM track_events WHERE timestamp BETWEEN
     TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 24 HOUR AND TIMESTAMPTZ '2026-03-31 23:59:59+00') AS tracks_24h,
  (SELECT CAST(count(*) AS BIGINT) FROM objects) AS total_objects,
  (SELECT CAST(coalesce(sum(size), 0) AS BIGINT) FROM objects) AS total_bytes,
  (SELECT floor(coalesce(sum(size), 0) / 1073741824.0 * 100 + 0.5) / 100 FROM objects) AS total_gib
"""


def etl_retention(staged: DataFrame, job_log: DataFrame | None = None, as_of=AS_OF,
                  job_days: int = 30, staging_days: int = 7) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Drop ETL job logs older than 30 days and processed staging rows older than 7.

    Returns ``(kept_staging, kept_job_log, summary)``. The predicates are
    null-safe: a row with a NULL time or status is kept.
    """
    end = as_utc(as_of)
    old_stage = (F.col("processing_status") == "processed") & (
        F.col("upload_timestamp") < ts_lit(end - dt.timedelta(days=staging_days)))
    kept_staging = staged.where(~F.coalesce(old_stage, F.lit(False)))
    parts = [staged.agg(F.lit("staging").alias("table_name"),
                        F.count_if(~F.coalesce(old_stage, F.lit(False))).alias("kept_rows"),
                        F.count_if(F.coalesce(old_stage, F.lit(False))).alias("dropped_rows"))]
    kept_jobs = None
    if job_log is not None:
        old_job = F.col("created_at") < ts_lit(end - dt.timedelta(days=job_days))
        kept_jobs = job_log.where(~F.coalesce(old_job, F.lit(False)))
        parts.append(job_log.agg(F.lit("etl_jobs").alias("table_name"),
                                 F.count_if(~F.coalesce(old_job, F.lit(False))).alias("kept_rows"),
                                 F.count_if(F.coalesce(old_job, F.lit(False))).alias("dropped_rows")))
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    return kept_staging, kept_jobs, summary
