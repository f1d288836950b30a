"""Chart jobs: load the tables of ``base_dir`` and run one chart operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.time import AS_OF
from cadenza.operators import charts
from cadenza.session import use_utc
from cadenza.sources.outputs import publish, run_folder
from cadenza.sources.tables import Tables


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(use_utc(spark), base_dir)


def popular_tracks(spark: SparkSession, base_dir: str, as_of=AS_OF, period="week",
                   limit: int = 20) -> DataFrame:
    t = _t(spark, base_dir)
    return charts.popular_tracks(t.track_events, t.tracks, as_of, period, limit)


def popular_artists(spark: SparkSession, base_dir: str, as_of=AS_OF, period="week",
                    limit: int = 20) -> DataFrame:
    t = _t(spark, base_dir)
    return charts.popular_artists(t.track_events, t.artists, as_of, period, limit)


def genre_stats(spark: SparkSession, base_dir: str, as_of=AS_OF, period="month") -> DataFrame:
    t = _t(spark, base_dir)
    return charts.genre_stats(t.track_events, t.tracks, t.genres, as_of, period)


def trending_tracks(spark: SparkSession, base_dir: str, as_of=AS_OF, period="week") -> DataFrame:
    return charts.trending_tracks(_t(spark, base_dir).track_events, as_of, period)


def fastest_growing(spark: SparkSession, base_dir: str, as_of=AS_OF, period="week") -> DataFrame:
    return charts.fastest_growing(_t(spark, base_dir).track_events, as_of, period)


def dashboard_overview(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return charts.dashboard_overview(_t(spark, base_dir).track_events, as_of)


def daily_activity(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return charts.daily_activity(_t(spark, base_dir).track_events, as_of)


def platform_breakdown(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return charts.platform_breakdown(_t(spark, base_dir).track_events, as_of)


def last_hour_activity(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return charts.last_hour_activity(_t(spark, base_dir).track_events, as_of)


def active_users(spark: SparkSession, base_dir: str, as_of=AS_OF, minutes: int = 60) -> DataFrame:
    return charts.active_users(_t(spark, base_dir).track_events, as_of, minutes)


def approx_active_users(spark: SparkSession, base_dir: str, as_of=AS_OF,
                        minutes: int = 1440) -> DataFrame:
    return charts.approx_active_users(_t(spark, base_dir).track_events, as_of, minutes)


def track_action_stats(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    return charts.track_action_stats(_t(spark, base_dir).track_events, as_of, days)


def track_hourly_distribution(spark: SparkSession, base_dir: str, as_of=AS_OF,
                              period="week") -> DataFrame:
    return charts.track_hourly_distribution(_t(spark, base_dir).track_events, as_of, period)


def artist_engagement(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return charts.artist_engagement(_t(spark, base_dir).track_events, as_of)


def api_endpoint_stats(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    return charts.api_endpoint_stats(_t(spark, base_dir).api_requests, as_of, days)


def weekly_top_tracks(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return charts.weekly_top_tracks(_t(spark, base_dir).track_events, as_of)


def track_engagement(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return charts.track_engagement(_t(spark, base_dir).track_events, as_of)


def usage_snapshot(spark: SparkSession, base_dir: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Append the record as a line of JSON to the metrics log, and return it."""
    record = charts.usage_snapshot(_t(spark, base_dir).track_events, as_of)
    stored = publish({"record": record}, run_folder(spark, "usage"))["record"]
    lines = stored.select(F.to_json(F.struct(*stored.columns), {"ignoreNullFields": "false"}))
    lines.write.mode("append").text(run_folder(spark, "metrics-log", out))
    return stored


def entity_totals(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    t = _t(spark, base_dir)
    return charts.entity_totals(t.track_events, t.tracks, t.artists, t.genres, as_of)


def favorite_genres(spark: SparkSession, base_dir: str, as_of=AS_OF, period="month") -> DataFrame:
    t = _t(spark, base_dir)
    return charts.favorite_genres(t.track_events, t.tracks, t.genres, as_of, period)
