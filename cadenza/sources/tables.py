"""Declared schemas of the service's tables and a reader that applies them.

Reading with a declared schema (never inference) keeps column types stable
between runs and lets the Parquet reader prune columns and push filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampType()
_MAP = T.MapType(T.StringType(), T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRACK_EVENTS = _schema(
    ("timestamp", _TS), ("track_id", _L), ("artist_id", _L), ("user_id", _L),
    ("action", _S), ("duration_played_ms", _L), ("track_position_ms", _L),
    ("platform", _S), ("device_type", _S), ("location", _S), ("session_id", _S))

SEARCH_EVENTS = _schema(
    ("timestamp", _TS), ("user_id", _L), ("query", _S), ("results_count", _L),
    ("search_type", _S), ("clicked_result_id", _L), ("clicked_result_type", _S),
    ("session_id", _S))

API_REQUESTS = _schema(
    ("timestamp", _TS), ("request_id", _S), ("user_id", _L), ("artist_id", _L),
    ("method", _S), ("endpoint", _S), ("status_code", _I), ("response_time_ms", _L),
    ("user_agent", _S), ("ip_address", _S), ("request_size", _L), ("response_size", _L),
    ("error_message", _S), ("session_id", _S))

USER_EVENTS = _schema(
    ("timestamp", _TS), ("user_id", _L), ("action", _S),
    ("session_duration_minutes", _L), ("pages_visited", _L), ("tracks_played", _L),
    ("searches_made", _L), ("session_id", _S))

LISTENING_HISTORY = _schema(
    ("id", _L), ("user_id", _L), ("track_id", _L), ("played_at", _TS),
    ("play_duration_ms", _I), ("completion_percentage", _D), ("source", _S),
    ("device_type", _S))

USERS = _schema(
    ("id", _L), ("username", _S), ("email", _S), ("full_name", _S), ("is_active", _B),
    ("is_premium", _B), ("role", _S), ("created_at", _TS), ("updated_at", _TS))

ARTISTS = _schema(
    ("id", _L), ("user_id", _L), ("name", _S), ("bio", _S), ("country", _S),
    ("image_url", _S), ("provider_id", _S), ("created_at", _TS))

ALBUMS = _schema(
    ("id", _L), ("title", _S), ("artist_id", _L), ("release_date", _TS),
    ("cover_image_url", _S), ("provider_id", _S), ("created_at", _TS))

GENRES = _schema(("id", _L), ("name", _S), ("description", _S))

TRACKS = _schema(
    ("id", _L), ("title", _S), ("artist_id", _L), ("album_id", _L), ("genre_id", _L),
    ("duration_ms", _I), ("file_path", _S), ("file_url", _S), ("provider_id", _S),
    ("preview_url", _S), ("explicit", _B), ("popularity", _I), ("tempo", _D),
    ("energy", _D), ("valence", _D), ("danceability", _D), ("created_at", _TS))

OBJECTS = _schema(
    ("bucket", _S), ("key", _S), ("size", _L), ("last_modified", _TS),
    ("content_type", _S), ("metadata", _MAP))

FILE_REGISTRY = _schema(
    ("id", _L), ("file_path", _S), ("file_size", _L), ("file_hash", _S),
    ("bucket_name", _S), ("upload_timestamp", _TS), ("last_accessed", _TS),
    ("metadata", _MAP), ("status", _S))

PLAYLISTS = _schema(
    ("id", _L), ("user_id", _L), ("name", _S), ("description", _S), ("is_public", _B),
    ("created_at", _TS), ("updated_at", _TS))

PLAYLIST_TRACKS = _schema(("id", _L), ("playlist_id", _L), ("track_id", _L), ("position", _I), ("added_at", _TS))

USER_PREFERENCES = _schema(
    ("id", _L), ("user_id", _L), ("genre_id", _L), ("artist_id", _L), ("preference_score", _D),
    ("created_at", _TS), ("updated_at", _TS))

PROVIDER_PAYLOADS = _schema(("provider_id", _S), ("kind", _S), ("landed_at", _TS), ("payload", _S))

SCHEMAS: dict[str, T.StructType] = {
    "track_events": TRACK_EVENTS,
    "search_events": SEARCH_EVENTS,
    "api_requests": API_REQUESTS,
    "user_events": USER_EVENTS,
    "listening_history": LISTENING_HISTORY,
    "users": USERS,
    "artists": ARTISTS,
    "albums": ALBUMS,
    "genres": GENRES,
    "tracks": TRACKS,
    "objects": OBJECTS,
    "file_registry": FILE_REGISTRY,
    "playlists": PLAYLISTS,
    "playlist_tracks": PLAYLIST_TRACKS,
    "user_preferences": USER_PREFERENCES,
    "provider_payloads": PROVIDER_PAYLOADS,
}

EVENT_LOGS = ("track_events", "search_events", "api_requests", "user_events")
CATALOG_TABLES = ("users", "artists", "albums", "genres", "tracks", "listening_history")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).tracks``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
