"""Platform, track and artist charts over the track event log.

Each operator filters the log to its window first (pushed to the Parquet
scan), aggregates with partial (map-side) aggregation, and ranks only the
aggregated rows. Names are attached after ranking, so the dimension join
sees at most ``limit`` rows.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named after the tables, with the default parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.frames import attach, stored_rows
from cadenza.functions.numeric import half_up, safe_div
from cadenza.functions.ranking import check_limit, top_k, top_k_per_group
from cadenza.functions.time import (AS_OF, as_utc, calendar, period_days, rolling,
                                    rolling_minutes, ts_lit)
from cadenza.operators.common import is_play, plays_in, user0, zero


def popular_tracks(track_events: DataFrame, tracks: DataFrame, as_of=AS_OF,
                   period: str | int = "week", limit: int = 20) -> DataFrame:
    """Most played (track, artist) pairs of a rolling period."""
    days = period_days(period)
    check_limit(limit)
    plays = plays_in(track_events, as_of, days).select(
        "track_id", zero("artist_id"), user0(), "duration_played_ms")
    agg = plays.groupBy("track_id", "artist_id").agg(
        F.count(F.lit(1)).alias("play_count"),
        F.countDistinct("user_id").alias("unique_listeners"),
        F.coalesce(F.sum("duration_played_ms"), F.lit(0)).cast("long").alias("total_duration_ms"))
    ranked = stored_rows(top_k(agg, [F.desc("play_count"), F.desc("unique_listeners"),
                                     F.asc("track_id"), F.asc("artist_id")], limit))
    titles = tracks.select(F.col("id").alias("track_id"), "title")
    return attach(ranked, titles, "track_id").select(
        "rank", "track_id", "artist_id",
        F.coalesce("title", F.concat(F.lit("Track "), F.col("track_id").cast("string"))).alias("title"),
        "play_count", "unique_listeners", "total_duration_ms").orderBy("rank")


POPULAR_TRACKS_SQL = """
WITH p AS (
  SELECT track_id, coalesce(artist_id, 0) AS artist_id, coalesce(user_id, 0) AS user_id,
         duration_played_ms
  FROM track_events
  WHERE action = 'play'
    AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
), a AS (
  SELECT track_id, artist_id, count(*) AS play_count, count(DISTINCT user_id) AS unique_listeners,
         coalesce(sum(duration_played_ms), 0) AS total_duration_ms
  FROM p GROUP BY track_id, artist_id
), r AS (
  SELECT *, row_number() OVER (ORDER BY play_count DESC, unique_listeners DESC, track_id, artist_id) AS rnk
  FROM a
)
SELECT CAST(rnk AS INTEGER) AS rank, r.track_id, r.artist_id,
       coalesce(t.title, 'Track ' || CAST(r.track_id AS VARCHAR)) AS title,
       CAST(play_count AS BIGINT) AS play_count, CAST(unique_listeners AS BIGINT) AS unique_listeners,
       CAST(total_duration_ms AS BIGINT) AS total_duration_ms
FROM r LEFT JOIN tracks t ON t.id = r.track_id
WHERE rnk <= 20
ORDER BY rank
"""


def popular_artists(track_events: DataFrame, artists: DataFrame, as_of=AS_OF,
                    period: str | int = "week", limit: int = 20) -> DataFrame:
    """Most played artists of a rolling period."""
    days = period_days(period)
    check_limit(limit)
    plays = plays_in(track_events, as_of, days).select("track_id", zero("artist_id"), user0())
    agg = plays.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("total_plays"),
        F.countDistinct("user_id").alias("unique_listeners"),
        F.countDistinct("track_id").alias("unique_tracks"))
    ranked = stored_rows(top_k(agg, [F.desc("total_plays"), F.desc("unique_listeners"), F.asc("artist_id")], limit))
    names = artists.select(F.col("id").alias("artist_id"), "name")
    return attach(ranked, names, "artist_id").select(
        "rank", "artist_id", "name", "total_plays", "unique_listeners", "unique_tracks").orderBy("rank")


POPULAR_ARTISTS_SQL = """
WITH p AS (
  SELECT track_id, coalesce(artist_id, 0) AS artist_id, coalesce(user_id, 0) AS user_id
  FROM track_events
  WHERE action = 'play'
    AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
), a AS (
  SELECT artist_id, count(*) AS total_plays, count(DISTINCT user_id) AS unique_listeners,
         count(DISTINCT track_id) AS unique_tracks
  FROM p GROUP BY artist_id
), r AS (
  SELECT *, row_number() OVER (ORDER BY total_plays DESC, unique_listeners DESC, artist_id) AS rnk FROM a
)
SELECT CAST(rnk AS INTEGER) AS rank, r.artist_id, ar.name, CAST(total_plays AS BIGINT) AS total_plays,
       CAST(unique_listeners AS BIGINT) AS unique_listeners, CAST(unique_tracks AS BIGINT) AS unique_tracks
FROM r LEFT JOIN artists ar ON ar.id = r.artist_id
WHERE rnk <= 20 ORDER BY rank
"""


def _plays_by_track_user(plays: DataFrame) -> DataFrame:
    """(track_id, user_id, n): plays pre-aggregated before a dimension join.

    A hot track collapses to one row per listener, so the join that follows
    carries no per-play skew.
    """
    return plays.select("track_id", user0()).groupBy("track_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"))


def genre_stats(track_events: DataFrame, tracks: DataFrame, genres: DataFrame, as_of=AS_OF,
                period: str | int = "month") -> DataFrame:
    """Plays and listeners per genre; every genre is listed."""
    days = period_days(period)
    per_user = _plays_by_track_user(plays_in(track_events, as_of, days))
    track_genre = tracks.where(F.col("genre_id").isNotNull()).select(
        F.col("id").alias("track_id"), "genre_id")
    by_genre = (per_user.join(track_genre, "track_id")
                .groupBy("genre_id").agg(F.sum("n").alias("play_count"),
                                         F.countDistinct("user_id").alias("unique_listeners")))
    return (genres.select(F.col("id").alias("genre_id"), "name")
            .join(by_genre, "genre_id", "left")
            .select("genre_id", "name",
                    F.coalesce("play_count", F.lit(0)).cast("long").alias("play_count"),
                    F.coalesce("unique_listeners", F.lit(0)).cast("long").alias("unique_listeners")))


GENRE_STATS_SQL = """
WITH p AS (
  SELECT e.track_id, coalesce(e.user_id, 0) AS user_id, t.genre_id
  FROM track_events e JOIN tracks t ON t.id = e.track_id
  WHERE e.action = 'play' AND t.genre_id IS NOT NULL
    AND e.timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY
                        AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
), a AS (
  SELECT genre_id, count(*) AS play_count, count(DISTINCT user_id) AS unique_listeners
  FROM p GROUP BY genre_id
)
SELECT g.id AS genre_id, g.name, CAST(coalesce(a.play_count, 0) AS BIGINT) AS play_count,
       CAST(coalesce(a.unique_listeners, 0) AS BIGINT) AS unique_listeners
FROM genres g LEFT JOIN a ON a.genre_id = g.id
"""


def trending_tracks(track_events: DataFrame, as_of=AS_OF, period: str | int = "week") -> DataFrame:
    """Top ten tracks with more than five plays, with average daily plays."""
    days = period_days(period)
    agg = (plays_in(track_events, as_of, days).select("track_id", zero("artist_id"))
           .groupBy("track_id", "artist_id").agg(F.count(F.lit(1)).alias("play_count"))
           .where(F.col("play_count") > 5)
           .withColumn("avg_daily_plays", half_up(F.col("play_count") / F.lit(float(days)), 1)))
    return top_k(agg, [F.desc("play_count"), F.asc("track_id"), F.asc("artist_id")], 10).select(
        "rank", "track_id", "artist_id", "play_count", "avg_daily_plays").orderBy("rank")


TRENDING_TRACKS_SQL = """
WITH a AS (
  SELECT track_id, coalesce(artist_id, 0) AS artist_id, count(*) AS play_count
  FROM track_events
  WHERE action = 'play'
    AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
  GROUP BY 1, 2 HAVING count(*) > 5
), r AS (
  SELECT *, row_number() OVER (ORDER BY play_count DESC, track_id, artist_id) AS rnk FROM a
)
SELECT CAST(rnk AS INTEGER) AS rank, track_id, artist_id, CAST(play_count AS BIGINT) AS play_count,
       floor(play_count / 7.0 * 10 + 0.5) / 10 AS avg_daily_plays
FROM r WHERE rnk <= 10 ORDER BY rank
"""


def fastest_growing(track_events: DataFrame, as_of=AS_OF, period: str | int = "week") -> DataFrame:
    """Tracks whose plays grew most from the older to the recent half.

    Both halves are counted in one scan with conditional counts; a track
    absent from the older half has ``older_plays = 0``.
    """
    days = period_days(period)
    half = days // 2
    end = as_utc(as_of)
    split = end - dt.timedelta(days=half)
    ts = F.col("timestamp")
    in_recent = (ts >= ts_lit(split)) if half > 0 else F.lit(False)
    older = (ts < ts_lit(split)) if half > 0 else F.lit(True)
    agg = (plays_in(track_events, as_of, days).groupBy("track_id").agg(
        F.count_if(in_recent).alias("recent_plays"),
        F.count_if(older).alias("older_plays"))
        .where(F.col("recent_plays") > 2)
        .withColumn("growth", F.col("recent_plays") - F.col("older_plays")))
    return top_k(agg, [F.desc("growth"), F.asc("track_id")], 5).select(
        "rank", "track_id", "recent_plays", "older_plays", "growth").orderBy("rank")


FASTEST_GROWING_SQL = """
WITH a AS (
  SELECT track_id,
    count(*) FILTER (WHERE timestamp >= TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 3 DAY) AS recent_plays,
    count(*) FILTER (WHERE timestamp < TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 3 DAY) AS older_plays
  FROM track_events
  WHERE action = 'play'
    AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
  GROUP BY track_id
), g AS (
  SELECT *, recent_plays - older_plays AS growth FROM a WHERE recent_plays > 2
), r AS (
  SELECT *, row_number() OVER (ORDER BY growth DESC, track_id) AS rnk FROM g
)
SELECT CAST(rnk AS INTEGER) AS rank, track_id, CAST(recent_plays AS BIGINT) AS recent_plays,
       CAST(older_plays AS BIGINT) AS older_plays, CAST(growth AS BIGINT) AS growth
FROM r WHERE rnk <= 5 ORDER BY rank
"""


def dashboard_overview(track_events: DataFrame, as_of=AS_OF) -> DataFrame:
    """Thirty-day totals: plays and distinct users, tracks and artists."""
    plays = plays_in(track_events, as_of, 30).select("track_id", zero("artist_id"), user0())
    return plays.agg(
        F.count(F.lit(1)).alias("total_plays"),
        F.countDistinct("user_id").alias("unique_users"),
        F.countDistinct("track_id").alias("unique_tracks"),
        F.countDistinct("artist_id").alias("unique_artists"))


DASHBOARD_OVERVIEW_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_plays,
       CAST(count(DISTINCT coalesce(user_id, 0)) AS BIGINT) AS unique_users,
       CAST(count(DISTINCT track_id) AS BIGINT) AS unique_tracks,
       CAST(count(DISTINCT coalesce(artist_id, 0)) AS BIGINT) AS unique_artists
FROM track_events
WHERE action = 'play'
  AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY
                    AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
"""


def daily_activity(track_events: DataFrame, as_of=AS_OF) -> DataFrame:
    """Plays and listeners per UTC date of the last seven days."""
    return (plays_in(track_events, as_of, 7)
            .select(F.to_date("timestamp").alias("date"), user0())
            .groupBy("date").agg(F.count(F.lit(1)).alias("plays"),
                                 F.countDistinct("user_id").alias("users"))
            .orderBy("date"))


DAILY_ACTIVITY_SQL = """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT coalesce(user_id, 0)) AS BIGINT) AS users
FROM track_events
WHERE action = 'play'
  AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY
                    AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
GROUP BY 1 ORDER BY 1
"""


def platform_breakdown(track_events: DataFrame, as_of=AS_OF) -> DataFrame:
    """Plays and listeners per client platform over the last seven days."""
    return (plays_in(track_events, as_of, 7)
            .select(F.coalesce("platform", F.lit("web")).alias("platform"), user0())
            .groupBy("platform").agg(F.count(F.lit(1)).alias("plays"),
                                     F.countDistinct("user_id").alias("users"))
            .orderBy(F.desc("plays"), F.asc("platform")))


PLATFORM_BREAKDOWN_SQL = """
SELECT coalesce(platform, 'web') AS platform, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT coalesce(user_id, 0)) AS BIGINT) AS users
FROM track_events
WHERE action = 'play'
  AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY
                    AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
GROUP BY 1 ORDER BY plays DESC, platform
"""


def last_hour_activity(track_events: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row for the last hour: actions, users, plays, likes, skips."""
    rows = track_events.where(rolling_minutes(F.col("timestamp"), as_of, 60)).select("action", user0())
    return rows.agg(
        F.count(F.lit(1)).alias("total_actions"),
        F.countDistinct("user_id").alias("active_users"),
        F.count_if(F.col("action") == "play").alias("plays"),
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_if(F.col("action") == "skip").alias("skips"))


LAST_HOUR_ACTIVITY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_actions,
       CAST(count(DISTINCT coalesce(user_id, 0)) AS BIGINT) AS active_users,
       CAST(count(*) FILTER (WHERE action = 'play') AS BIGINT) AS plays,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'skip') AS BIGINT) AS skips
FROM track_events
WHERE timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 1 HOUR
                    AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
"""


def active_users(track_events: DataFrame, as_of=AS_OF, minutes: int = 60) -> DataFrame:
    """Distinct users and actions of the last N minutes (1..1440)."""
    check_limit(minutes, 1, 1440)
    rows = track_events.where(rolling_minutes(F.col("timestamp"), as_of, minutes)).select(user0())
    agg = rows.agg(F.countDistinct("user_id").alias("active_users"),
                   F.count(F.lit(1)).alias("total_actions"))
    return agg.select(
        F.lit(minutes).cast("int").alias("minutes"), "active_users", "total_actions",
        half_up(safe_div(F.col("total_actions"), F.col("active_users")), 1).alias("actions_per_user"))


ACTIVE_USERS_SQL = """
WITH a AS (
  SELECT count(DISTINCT coalesce(user_id, 0)) AS active_users, count(*) AS total_actions
  FROM track_events
  WHERE timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 60 MINUTE
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
)
SELECT CAST(60 AS INTEGER) AS minutes, CAST(active_users AS BIGINT) AS active_users,
       CAST(total_actions AS BIGINT) AS total_actions,
       floor(total_actions / greatest(active_users, 1)::DOUBLE * 10 + 0.5) / 10 AS actions_per_user
FROM a
"""


def approx_active_users(track_events: DataFrame, as_of=AS_OF, minutes: int = 1440,
                        rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users for large windows (HyperLogLog++)."""
    check_limit(minutes, 1, 1440)
    rows = track_events.where(rolling_minutes(F.col("timestamp"), as_of, minutes)).select(user0())
    return rows.agg(F.count(F.lit(1)).alias("total_actions"),
                    F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users")
                    ).select(F.lit(minutes).cast("int").alias("minutes"), "total_actions", "active_users")


def track_action_stats(track_events: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Events and distinct users per (track, action) over ``days + 1`` calendar dates."""
    return (track_events.where(calendar(F.col("timestamp"), as_of, days))
            .select("track_id", "action", user0())
            .groupBy("track_id", "action").agg(F.count(F.lit(1)).alias("events"),
                                               F.countDistinct("user_id").alias("unique_users")))


TRACK_ACTION_STATS_SQL = """
SELECT track_id, action, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT coalesce(user_id, 0)) AS BIGINT) AS unique_users
FROM track_events
WHERE timestamp >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
  AND timestamp <= TIMESTAMPTZ '2026-03-31 23:59:59+00'
GROUP BY 1, 2
"""


def track_hourly_distribution(track_events: DataFrame, as_of=AS_OF,
                              period: str | int = "week") -> DataFrame:
    """Plays per UTC hour for every played track, all 24 hours present.

    One aggregation computes the 24 hourly counts of a track side by side;
    ``posexplode`` then emits the 24 rows, so no spine join is needed.
    """
    days = period_days(period)
    hour = F.hour("timestamp")
    counts = [F.count_if(hour == h) for h in range(24)]
    per_track = plays_in(track_events, as_of, days).groupBy("track_id").agg(
        F.array(*counts).alias("hours"))
    return per_track.select("track_id", F.posexplode("hours").alias("hour", "plays")).select(
        "track_id", F.col("hour").cast("int"), F.col("plays").cast("long"))


TRACK_HOURLY_DISTRIBUTION_SQL = """
WITH p AS (
  SELECT track_id, hour(timezone('UTC', timestamp)) AS hour
  FROM track_events
  WHERE action = 'play'
    AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
), t AS (SELECT DISTINCT track_id FROM p),
h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
c AS (SELECT track_id, hour, count(*) AS plays FROM p GROUP BY 1, 2)
SELECT t.track_id, h.hour, CAST(coalesce(c.plays, 0) AS BIGINT) AS plays
FROM t CROSS JOIN h LEFT JOIN c ON c.track_id = t.track_id AND c.hour = h.hour
"""


def artist_engagement(track_events: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per artist over 31 calendar dates: all actions, listeners, likes."""
    return (track_events.where(calendar(F.col("timestamp"), as_of, 30))
            .select(zero("artist_id"), user0(), "action")
            .groupBy("artist_id").agg(F.count(F.lit(1)).alias("total_plays"),
                                      F.countDistinct("user_id").alias("unique_listeners"),
                                      F.count_if(F.col("action") == "like").alias("likes")))


ARTIST_ENGAGEMENT_SQL = """
SELECT coalesce(artist_id, 0) AS artist_id, CAST(count(*) AS BIGINT) AS total_plays,
       CAST(count(DISTINCT coalesce(user_id, 0)) AS BIGINT) AS unique_listeners,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
FROM track_events
WHERE timestamp >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
  AND timestamp <= TIMESTAMPTZ '2026-03-31 23:59:59+00'
GROUP BY 1
"""


def api_endpoint_stats(api_requests: DataFrame, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Requests, mean latency and errors per endpoint over recent calendar days."""
    return (api_requests.where(calendar(F.col("timestamp"), as_of, days))
            .groupBy("endpoint").agg(
                F.count(F.lit(1)).alias("requests"),
                half_up(F.avg("response_time_ms"), 2).alias("avg_response_time_ms"),
                F.count_if(F.col("status_code") >= 400).alias("errors"))
            .orderBy(F.desc("requests"), F.asc("endpoint")))


API_ENDPOINT_STATS_SQL = """
SELECT endpoint, CAST(count(*) AS BIGINT) AS requests,
       floor(avg(response_time_ms) * 100 + 0.5) / 100 AS avg_response_time_ms,
       CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS errors
FROM api_requests
WHERE timestamp >= TIMESTAMPTZ '2026-03-24 00:00:00+00'
  AND timestamp <= TIMESTAMPTZ '2026-03-31 23:59:59+00'
GROUP BY endpoint ORDER BY requests DESC, endpoint
"""


def weekly_top_tracks(track_events: DataFrame, as_of=AS_OF) -> DataFrame:
    """The ten most played tracks of the last seven days."""
    agg = plays_in(track_events, as_of, 7).groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
    return top_k(agg, [F.desc("plays"), F.asc("track_id")], 10).select(
        "rank", "track_id", "plays").orderBy("rank")


WEEKLY_TOP_TRACKS_SQL = """
WITH a AS (
  SELECT track_id, count(*) AS plays FROM track_events
  WHERE action = 'play'
    AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
  GROUP BY track_id
), r AS (SELECT *, row_number() OVER (ORDER BY plays DESC, track_id) AS rnk FROM a)
SELECT CAST(rnk AS INTEGER) AS rank, track_id, CAST(plays AS BIGINT) AS plays
FROM r WHERE rnk <= 10 ORDER BY rank
"""


def track_engagement(track_events: DataFrame, as_of=AS_OF, limit: int = 50) -> DataFrame:
    """Top tracks of the last 30 days with more than five plays."""
    agg = (plays_in(track_events, as_of, 30).select("track_id", user0(), zero("duration_played_ms"))
           .groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"),
                                    F.countDistinct("user_id").alias("unique_listeners"),
                                    F.avg("duration_played_ms").alias("avg_duration_ms"))
           .where(F.col("plays") > 5))
    return top_k(agg, [F.desc("plays"), F.desc("unique_listeners"), F.asc("track_id")], limit).select(
        "rank", "track_id", "plays", "unique_listeners", "avg_duration_ms").orderBy("rank")


TRACK_ENGAGEMENT_SQL = """
WITH a AS (
  SELECT track_id, count(*) AS plays, count(DISTINCT coalesce(user_id, 0)) AS unique_listeners,
         avg(coalesce(duration_played_ms, 0)) AS avg_duration_ms
  FROM track_events
  WHERE action = 'play'
    AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
  GROUP BY track_id HAVING count(*) > 5
), r AS (SELECT *, row_number() OVER (ORDER BY plays DESC, unique_listeners DESC, track_id) AS rnk FROM a)
SELECT CAST(rnk AS INTEGER) AS rank, track_id, CAST(plays AS BIGINT) AS plays,
       CAST(unique_listeners AS BIGINT) AS unique_listeners, avg_duration_ms
FROM r WHERE rnk <= 50 ORDER BY rank
"""


def usage_snapshot(track_events: DataFrame, as_of=AS_OF) -> DataFrame:
    """Last-24-hour usage as one record: events, users, tracks."""
    rows = track_events.where(rolling(F.col("timestamp"), as_of, 1)).select("track_id", user0())
    return rows.agg(F.count(F.lit(1)).alias("events"),
                    F.countDistinct("user_id").alias("unique_users"),
                    F.countDistinct("track_id").alias("unique_tracks"))


USAGE_SNAPSHOT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT coalesce(user_id, 0)) AS BIGINT) AS unique_users,
       CAST(count(DISTINCT track_id) AS BIGINT) AS unique_tracks
FROM track_events
WHERE timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 24 HOUR
                    AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
"""


def entity_totals(track_events: DataFrame, tracks: DataFrame, artists: DataFrame,
                  genres: DataFrame, as_of=AS_OF) -> DataFrame:
    """Lifetime plays per artist and genre; artists' listeners of the last 30 days."""
    end = as_utc(as_of)
    recent = F.col("timestamp") >= ts_lit(end - dt.timedelta(days=30))
    plays = track_events.where(is_play() & (F.col("timestamp") <= ts_lit(end)))
    by_artist = (plays.select(zero("artist_id"), user0(), "timestamp")
                 .groupBy("artist_id").agg(
                     F.count(F.lit(1)).alias("lifetime_plays"),
                     F.countDistinct(F.when(recent, F.col("user_id"))).alias("listeners_30d")))
    artist_rows = (artists.select(F.col("id").alias("artist_id"))
                   .join(by_artist, "artist_id", "left")
                   .select(F.lit("artist").alias("kind"), F.col("artist_id").alias("id"),
                           F.coalesce("lifetime_plays", F.lit(0)).cast("long").alias("lifetime_plays"),
                           F.coalesce("listeners_30d", F.lit(0)).cast("long").alias("listeners_30d")))
    per_track = plays.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    by_genre = (per_track.join(tracks.select(F.col("id").alias("track_id"), "genre_id"), "track_id")
                .where(F.col("genre_id").isNotNull())
                .groupBy("genre_id").agg(F.sum("n").alias("lifetime_plays")))
    genre_rows = (genres.select(F.col("id").alias("genre_id"))
                  .join(by_genre, "genre_id", "left")
                  .select(F.lit("genre").alias("kind"), F.col("genre_id").alias("id"),
                          F.coalesce("lifetime_plays", F.lit(0)).cast("long").alias("lifetime_plays"),
                          F.lit(None).cast("long").alias("listeners_30d")))
    return artist_rows.unionByName(genre_rows)


ENTITY_TOTALS_SQL = """
WITH p AS (
  SELECT * FROM track_events
  WHERE action = 'play' AND timestamp <= TIMESTAMPTZ '2026-03-31 23:59:59+00'
), a AS (
  SELECT coalesce(artist_id, 0) AS artist_id, count(*) AS n,
         count(DISTINCT coalesce(user_id, 0)) FILTER (
           WHERE timestamp >= TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY) AS l
  FROM p GROUP BY 1
), g AS (
  SELECT t.genre_id, count(*) AS n FROM p JOIN tracks t ON t.id = p.track_id
  WHERE t.genre_id IS NOT NULL GROUP BY 1
)
SELECT 'artist' AS kind, ar.id, CAST(coalesce(a.n, 0) AS BIGINT) AS lifetime_plays,
       CAST(coalesce(a.l, 0) AS BIGINT) AS listeners_30d
FROM artists ar LEFT JOIN a ON a.artist_id = ar.id
UNION ALL
SELECT 'genre' AS kind, ge.id, CAST(coalesce(g.n, 0) AS BIGINT) AS lifetime_plays,
       CAST(NULL AS BIGINT) AS listeners_30d
FROM genres ge LEFT JOIN g ON g.genre_id = ge.id
"""


def favorite_genres(track_events: DataFrame, tracks: DataFrame, genres: DataFrame, as_of=AS_OF,
                    period: str | int = "month", limit: int = 5) -> DataFrame:
    """Top genres by plays per signed-in user and for the whole platform.

    Platform rows carry ``user_id = NULL``. Plays are first reduced to
    (user, track) counts, then to (user, genre) counts, and the platform
    ranking is the sum of the latter, so the events are scanned once.
    """
    days = period_days(period)
    per_user = _plays_by_track_user(plays_in(track_events, as_of, days))
    track_genre = tracks.where(F.col("genre_id").isNotNull()).select(
        F.col("id").alias("track_id"), "genre_id")
    user_genre = (per_user.join(track_genre, "track_id")
                  .groupBy("user_id", "genre_id").agg(F.sum("n").alias("plays")))
    users_part = user_genre.where(F.col("user_id") >= 1)
    overall = (user_genre.groupBy("genre_id").agg(F.sum("plays").alias("plays"))
               .select(F.lit(None).cast("long").alias("user_id"), "genre_id", "plays"))
    ranked = top_k_per_group(users_part.unionByName(overall), ["user_id"],
                             [F.desc("plays"), F.asc("genre_id")], limit)
    names = genres.select(F.col("id").alias("genre_id"), "name")
    return ranked.join(names, "genre_id", "left").select(
        "user_id", "rank", "genre_id", "name", F.col("plays").cast("long").alias("plays"))


FAVORITE_GENRES_SQL = """
WITH p AS (
  SELECT coalesce(e.user_id, 0) AS user_id, t.genre_id
  FROM track_events e JOIN tracks t ON t.id = e.track_id
  WHERE e.action = 'play' AND t.genre_id IS NOT NULL
    AND e.timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY
                        AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
), u AS (
  SELECT user_id, genre_id, count(*) AS plays FROM p WHERE user_id >= 1 GROUP BY 1, 2
), o AS (
  SELECT CAST(NULL AS BIGINT) AS user_id, genre_id, count(*) AS plays FROM p GROUP BY 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, genre_id) AS rnk
  FROM (SELECT * FROM u UNION ALL SELECT * FROM o)
)
SELECT r.user_id, CAST(rnk AS INTEGER) AS rank, r.genre_id, g.name, CAST(r.plays AS BIGINT) AS plays
FROM r LEFT JOIN genres g ON g.id = r.genre_id
WHERE rnk <= 5
"""


def artist_action_counts(artist_events: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Per artist and catalog action (uploads, album creations, ...) over ``days + 1`` calendar dates."""
    return (artist_events.where(calendar(F.col("timestamp"), as_of, days))
            .groupBy("artist_id", "action").agg(F.count(F.lit(1)).alias("events")))
