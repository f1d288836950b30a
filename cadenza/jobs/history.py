"""Listening-history report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.functions.time import AS_OF
from cadenza.operators import history
from cadenza.plans.runs import upsert_by_key
from cadenza.session import use_utc
from cadenza.sources.outputs import publish, run_folder
from cadenza.sources.tables import Tables


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(use_utc(spark), base_dir)


def track_report(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    t = _t(spark, base_dir)
    return history.track_report(t.listening_history, t.tracks, t.artists, as_of, days)


def track_play_histograms(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    return history.track_play_histograms(_t(spark, base_dir).listening_history, as_of, days)


def top_tracks_detailed(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30,
                        limit: int = 50) -> DataFrame:
    t = _t(spark, base_dir)
    return history.top_tracks_detailed(t.listening_history, t.tracks, t.artists, as_of, days, limit)


def platform_kpis(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    t = _t(spark, base_dir)
    return history.platform_kpis(t.users, t.tracks, t.artists, t.listening_history, as_of)


def user_listening_profile(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    return history.user_listening_profile(_t(spark, base_dir).listening_history, as_of, days)


def user_favorite_artists(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    t = _t(spark, base_dir)
    return history.user_favorite_artists(t.listening_history, t.tracks, t.artists, as_of, days)


def user_history_detailed(spark: SparkSession, base_dir: str, as_of=AS_OF, limit: int = 50,
                          from_date=None, to_date=None) -> DataFrame:
    t = _t(spark, base_dir)
    return history.user_history_detailed(t.listening_history, t.tracks, t.artists, as_of, limit,
                                         from_date, to_date)


def monthly_user_stats(spark: SparkSession, base_dir: str, as_of=AS_OF, current: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Renew the months in the stored table ``current``, written as its next version, and return all its months."""
    t = _t(spark, base_dir)
    months = history.monthly_user_stats(t.users, t.listening_history, as_of)
    before = None if current is None else spark.read.parquet(current)
    renewed = upsert_by_key(before, months, ["month_key"], [c for c in months.columns if c != "month_key"])
    return publish({"monthly_user_stats": renewed}, run_folder(spark, "user-stats", out))["monthly_user_stats"]
