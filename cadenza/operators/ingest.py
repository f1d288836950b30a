"""Landing raw events as the stored logs.

Each ``ingest_*`` operator returns ``(stored, quarantine)``: the rows the
log can hold, with column defaults filled and ``date``/``month`` derived,
and the rows it cannot hold (negative values in unsigned columns) with a
reason. Values are otherwise kept verbatim: actions, queries and endpoints
are not trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.time import month_key


def _default(c: str, value, typ: str | None = None) -> Column:
    v = F.lit(value)
    if typ:
        v = v.cast(typ)
    return F.coalesce(F.col(c), v).alias(c)


def _dated(df: DataFrame) -> list[Column]:
    d = F.to_date("timestamp")
    return [F.col("timestamp"), d.alias("date"), month_key(d).alias("month")]


def _split(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("_reason", reason)
    stored = tagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantine = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return stored, quarantine


def _negative(c: str) -> Column:
    return F.coalesce(F.col(c) < 0, F.lit(False))


def ingest_track_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored track log rows and quarantined rows (negative duration or position)."""
    reason = (F.when(_negative("duration_played_ms"), F.lit("negative_duration"))
              .when(_negative("track_position_ms"), F.lit("negative_position")))
    stored, quarantine = _split(raw, reason)
    stored = stored.select(
        *_dated(stored), "track_id", _default("artist_id", 0, "long"), _default("user_id", 0, "long"),
        "action", _default("duration_played_ms", 0, "long"), _default("track_position_ms", 0, "long"),
        _default("platform", "web"), _default("device_type", "unknown"), _default("location", ""),
        _default("session_id", ""))
    return stored, quarantine


TRACK_EVENT_INGEST_SQL = """
SELECT timestamp, CAST(timezone('UTC', timestamp) AS DATE) AS date,
       CAST(strftime(timezone('UTC', timestamp), '%Y%m') AS INTEGER) AS month,
       track_id, coalesce(artist_id, 0) AS artist_id, coalesce(user_id, 0) AS user_id, action,
       coalesce(duration_played_ms, 0) AS duration_played_ms, coalesce(track_position_ms, 0) AS track_position_ms,
       coalesce(platform, 'web') AS platform, coalesce(device_type, 'unknown') AS device_type,
       coalesce(location, '') AS location, coalesce(session_id, '') AS session_id
FROM track_events
WHERE coalesce(duration_played_ms, 0) >= 0 AND coalesce(track_position_ms, 0) >= 0
"""


def ingest_search_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored search log rows; a negative result count is quarantined."""
    stored, quarantine = _split(raw, F.when(_negative("results_count"), F.lit("negative_results")))
    stored = stored.select(
        *_dated(stored), _default("user_id", 0, "long"), "query", _default("results_count", 0, "long"),
        _default("search_type", "general"), _default("clicked_result_id", 0, "long"),
        _default("clicked_result_type", ""), _default("session_id", ""))
    return stored, quarantine


SEARCH_EVENT_INGEST_SQL = """
SELECT timestamp, CAST(timezone('UTC', timestamp) AS DATE) AS date,
       CAST(strftime(timezone('UTC', timestamp), '%Y%m') AS INTEGER) AS month,
       coalesce(user_id, 0) AS user_id, query, coalesce(results_count, 0) AS results_count,
       coalesce(search_type, 'general') AS search_type, coalesce(clicked_result_id, 0) AS clicked_result_id,
       coalesce(clicked_result_type, '') AS clicked_result_type, coalesce(session_id, '') AS session_id
FROM search_events WHERE coalesce(results_count, 0) >= 0
"""


def ingest_api_requests(raw: DataFrame) -> DataFrame:
    """Stored request log rows; failed requests without a message get ``HTTP <code>``."""
    msg = F.col("error_message")
    error = (F.when((F.col("status_code") >= 400) & (msg.isNull() | (msg == "")),
                    F.concat(F.lit("HTTP "), F.col("status_code").cast("string")))
             .otherwise(F.coalesce(msg, F.lit(""))))
    return raw.select(
        *_dated(raw), "request_id", _default("user_id", 0, "long"), "artist_id", "method", "endpoint",
        "status_code", "response_time_ms", _default("user_agent", ""), _default("ip_address", ""),
        _default("request_size", 0, "long"), _default("response_size", 0, "long"),
        error.alias("error_message"), _default("session_id", ""))


API_REQUEST_INGEST_SQL = """
SELECT timestamp, CAST(timezone('UTC', timestamp) AS DATE) AS date,
       CAST(strftime(timezone('UTC', timestamp), '%Y%m') AS INTEGER) AS month,
       request_id, coalesce(user_id, 0) AS user_id, artist_id, method, endpoint, status_code,
       response_time_ms, coalesce(user_agent, '') AS user_agent, coalesce(ip_address, '') AS ip_address,
       coalesce(request_size, 0) AS request_size, coalesce(response_size, 0) AS response_size,
       CASE WHEN status_code >= 400 AND (error_message IS NULL OR error_message = '')
            THEN 'HTTP ' || CAST(status_code AS VARCHAR) ELSE coalesce(error_message, '') END AS error_message,
       coalesce(session_id, '') AS session_id
FROM api_requests
"""

USER_COUNTERS = ("session_duration_minutes", "pages_visited", "tracks_played", "searches_made")


def ingest_user_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored account log rows; a negative counter is quarantined."""
    negative = F.lit(False)
    for c in USER_COUNTERS:
        negative = negative | _negative(c)
    stored, quarantine = _split(raw, F.when(negative, F.lit("negative_counter")))
    stored = stored.select(
        *_dated(stored), "user_id", "action", _default("session_duration_minutes", 0, "long"),
        _default("pages_visited", 1, "long"), _default("tracks_played", 0, "long"),
        _default("searches_made", 0, "long"), _default("session_id", ""))
    return stored, quarantine


USER_EVENT_INGEST_SQL = """
SELECT timestamp, CAST(timezone('UTC', timestamp) AS DATE) AS date,
       CAST(strftime(timezone('UTC', timestamp), '%Y%m') AS INTEGER) AS month,
       user_id, action, coalesce(session_duration_minutes, 0) AS session_duration_minutes,
       coalesce(pages_visited, 1) AS pages_visited, coalesce(tracks_played, 0) AS tracks_played,
       coalesce(searches_made, 0) AS searches_made, coalesce(session_id, '') AS session_id
FROM user_events
WHERE coalesce(session_duration_minutes, 0) >= 0 AND coalesce(pages_visited, 0) >= 0
  AND coalesce(tracks_played, 0) >= 0 AND coalesce(searches_made, 0) >= 0
"""


def listen_enrichment(history: DataFrame, tracks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Play events from recorded listens, enriched from the catalog; unknown tracks rejected.

    The catalog side is one row per track, so the join is a plain
    fact-to-dimension equi-join (a hot track only makes one key large on the
    fact side, which adaptive skew handling splits).
    """
    cat = tracks.select(F.col("id").alias("track_id"), "artist_id",
                        F.coalesce("album_id", F.lit(0).cast("long")).alias("album_id"),
                        F.coalesce("genre_id", F.lit(0).cast("long")).alias("genre_id"))
    events = history.join(cat, "track_id").select(
        F.col("id").alias("history_id"), "user_id", "track_id", "artist_id", "album_id", "genre_id",
        F.col("played_at").alias("timestamp"),
        F.coalesce("play_duration_ms", F.lit(0)).cast("long").alias("duration_played_ms"),
        F.lit("play").alias("action"), F.lit("web").alias("platform"),
        F.coalesce("device_type", F.lit("unknown")).alias("device_type"))
    rejected = history.join(cat.select("track_id"), "track_id", "left_anti").withColumn(
        "reason", F.lit("unknown_track"))
    return events, rejected


LISTEN_ENRICHMENT_SQL = """
SELECT l.id AS history_id, l.user_id, l.track_id, t.artist_id, coalesce(t.album_id, 0) AS album_id,
       coalesce(t.genre_id, 0) AS genre_id, l.played_at AS timestamp,
       CAST(coalesce(l.play_duration_ms, 0) AS BIGINT) AS duration_played_ms, 'play' AS action,
       'web' AS platform, coalesce(l.device_type, 'unknown') AS device_type
FROM listening_history l JOIN tracks t ON t.id = l.track_id
"""

PLAYLIST_ACTIONS = ("create", "delete", "add_track", "remove_track", "update")


def playlist_event_fanout(actions: DataFrame) -> DataFrame:
    """User events for allowed playlist actions, plus track events for added tracks.

    Both outputs are projections of one input (``kind`` 'user' or 'track');
    unknown actions produce nothing.
    """
    ok = actions.where(F.col("action").isin(*PLAYLIST_ACTIONS))
    user_rows = ok.select(
        "event_id", F.lit("user").alias("kind"), "timestamp", "user_id",
        F.concat(F.lit("playlist_"), F.col("action")).alias("action"),
        F.lit(None).cast("long").alias("track_id"),
        F.when(F.col("action") == "add_track", 1).otherwise(0).cast("long").alias("tracks_played"),
        F.lit(1).cast("long").alias("pages_visited"))
    track_rows = ok.where((F.col("action") == "add_track") & F.col("track_id").isNotNull()).select(
        "event_id", F.lit("track").alias("kind"), "timestamp", "user_id",
        F.lit("add_to_playlist").alias("action"), F.col("track_id").cast("long"),
        F.lit(0).cast("long").alias("tracks_played"), F.lit(1).cast("long").alias("pages_visited"))
    return user_rows.unionByName(track_rows)


def ingest_artist_events(raw: DataFrame) -> DataFrame:
    """Artist catalog actions with the first metadata entry kept as a key and a value.

    ``raw.metadata_json`` is the JSON object as sent; its first key in text
    order is kept (Spark maps promise no order, so the key is read from the
    JSON text itself).
    """
    first_key = F.try_element_at(F.json_object_keys("metadata_json"), F.lit(1))
    value = F.try_element_at(F.from_json("metadata_json", "map<string,string>"), first_key)
    d = F.to_date("timestamp")
    return raw.select(
        "timestamp", d.alias("date"), month_key(d).alias("month"),
        F.coalesce("artist_id", F.lit(0).cast("long")).alias("artist_id"), "action",
        F.coalesce("target_id", F.lit(0).cast("long")).alias("target_id"),
        F.coalesce(first_key, F.lit("")).alias("metadata_key"),
        F.coalesce(value, F.lit("")).alias("metadata_value"))
