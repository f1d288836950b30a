"""Per-user report, similarity and behaviour jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.functions.time import AS_OF
from cadenza.operators import behavior, similarity, users
from cadenza.session import use_utc
from cadenza.sources.tables import Tables


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(use_utc(spark), base_dir)


def user_listening_stats(spark: SparkSession, base_dir: str, as_of=AS_OF, period="week") -> DataFrame:
    return users.user_listening_stats(_t(spark, base_dir).track_events, as_of, period)


def user_search_stats(spark: SparkSession, base_dir: str, as_of=AS_OF, period="week") -> DataFrame:
    return users.user_search_stats(_t(spark, base_dir).search_events, as_of, period)


def user_top_tracks(spark: SparkSession, base_dir: str, as_of=AS_OF, period="week",
                    limit: int = 10) -> DataFrame:
    return users.user_top_tracks(_t(spark, base_dir).track_events, as_of, period, limit)


def user_search_history(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    return users.user_search_history(_t(spark, base_dir).search_events, as_of, days)


def user_recent_searches(spark: SparkSession, base_dir: str, as_of=AS_OF, limit: int = 10) -> DataFrame:
    return users.user_recent_searches(_t(spark, base_dir).search_events, as_of, limit)


def user_activity_stats(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    t = _t(spark, base_dir)
    return users.user_activity_stats(t.search_events, t.track_events, as_of, days)


def user_activity_timeline(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    t = _t(spark, base_dir)
    return users.user_activity_timeline(t.search_events, t.track_events, as_of, days)


def user_play_history(spark: SparkSession, base_dir: str, as_of=AS_OF, limit: int = 50,
                      from_date=None, to_date=None) -> DataFrame:
    return users.user_play_history(_t(spark, base_dir).track_events, as_of, limit, from_date, to_date)


def user_summary(spark: SparkSession, base_dir: str, as_of=AS_OF, period="week") -> DataFrame:
    t = _t(spark, base_dir)
    return users.user_summary(t.track_events, t.search_events, as_of, period)


def similar_users(spark: SparkSession, base_dir: str, as_of=AS_OF, limit: int = 10,
                  heavy_listeners: int = 1000) -> DataFrame:
    return similarity.similar_users(_t(spark, base_dir).track_events, as_of, limit,
                                    heavy_listeners=heavy_listeners)


def recommend_tracks(spark: SparkSession, base_dir: str, as_of=AS_OF, limit: int = 10,
                     heavy_listeners: int = 1000) -> DataFrame:
    return similarity.recommend_tracks(_t(spark, base_dir).track_events, as_of, limit,
                                       heavy_listeners=heavy_listeners)


def track_reach(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return behavior.track_reach(_t(spark, base_dir).track_events, as_of)


def hourly_stats(spark: SparkSession, base_dir: str, day="2026-03-31") -> DataFrame:
    return behavior.hourly_stats(_t(spark, base_dir).track_events, day)


def user_behavior_profile(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return behavior.user_behavior_profile(_t(spark, base_dir).track_events, as_of)


def regional_top_tracks(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return behavior.regional_top_tracks(_t(spark, base_dir).track_events, as_of)


def event_quality_check(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return behavior.event_quality_check(_t(spark, base_dir).track_events, as_of)


def user_report(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    t = _t(spark, base_dir)
    return users.user_report(t.search_events, t.track_events, as_of, days)


def user_analytics_bundle(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    t = _t(spark, base_dir)
    return users.user_analytics_bundle(t.search_events, t.track_events, as_of, days)


def listener_retention(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    t = _t(spark, base_dir)
    return users.listener_retention(t.users, t.track_events, as_of)


def user_profiles(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    t = _t(spark, base_dir)
    return users.user_profiles(t.users, t.artists, t.playlists, t.user_preferences, t.track_events, t.tracks, t.genres, as_of)
