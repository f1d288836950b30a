"""Behaviour analyses over the whole track log: reach, hourly mix, user
profiles, regional charts and a data-quality score of the raw rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.numeric import half_up, safe_div
from cadenza.functions.ranking import top_k_per_group
from cadenza.functions.time import AS_OF, as_utc, ts_lit
from cadenza.operators.common import user0, zero


def _until(track_events: DataFrame, as_of) -> DataFrame:
    return track_events.where(F.col("timestamp") <= ts_lit(as_of))


def track_reach(track_events: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per track over all events: events, time played, listeners, platforms, locations."""
    rows = _until(track_events, as_of).select(
        "track_id", user0(), zero("duration_played_ms"),
        F.coalesce("platform", F.lit("web")).alias("platform"),
        F.coalesce("location", F.lit("")).alias("location"))
    return rows.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("duration_played_ms").cast("long").alias("total_duration_ms"),
        F.countDistinct("user_id").alias("unique_users"),
        F.countDistinct("platform").alias("unique_platforms"),
        F.countDistinct("location").alias("unique_locations"))


TRACK_REACH_SQL = """
SELECT track_id, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(coalesce(duration_played_ms, 0)) AS BIGINT) AS total_duration_ms,
       CAST(count(DISTINCT coalesce(user_id, 0)) AS BIGINT) AS unique_users,
       CAST(count(DISTINCT coalesce(platform, 'web')) AS BIGINT) AS unique_platforms,
       CAST(count(DISTINCT coalesce(location, '')) AS BIGINT) AS unique_locations
FROM track_events WHERE timestamp <= TIMESTAMPTZ '2026-03-31 23:59:59+00'
GROUP BY track_id
"""


def hourly_stats(track_events: DataFrame, day: dt.date | str = "2026-03-31") -> DataFrame:
    """Per UTC hour of one day: events, users, tracks, web and other-platform events."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    ts = F.col("timestamp")
    rows = track_events.where((ts >= ts_lit(start)) & (ts < ts_lit(start + dt.timedelta(days=1))))
    web = F.coalesce("platform", F.lit("web")) == F.lit("web")
    return (rows.select(F.hour("timestamp").alias("hour"), user0(), "track_id", web.alias("web"))
            .groupBy("hour").agg(
                F.count(F.lit(1)).alias("events"),
                F.countDistinct("user_id").alias("unique_users"),
                F.countDistinct("track_id").alias("unique_tracks"),
                F.count_if(F.col("web")).alias("web_events"),
                F.count_if(~F.col("web")).alias("other_events"))
            .select(F.col("hour").cast("int"), "events", "unique_users", "unique_tracks",
                    "web_events", "other_events"))


HOURLY_STATS_SQL = """
SELECT CAST(hour(timezone('UTC', timestamp)) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT coalesce(user_id, 0)) AS BIGINT) AS unique_users,
       CAST(count(DISTINCT track_id) AS BIGINT) AS unique_tracks,
       CAST(count(*) FILTER (WHERE coalesce(platform, 'web') = 'web') AS BIGINT) AS web_events,
       CAST(count(*) FILTER (WHERE coalesce(platform, 'web') <> 'web') AS BIGINT) AS other_events
FROM track_events
WHERE CAST(timezone('UTC', timestamp) AS DATE) = DATE '2026-03-31'
GROUP BY 1
"""


def user_behavior_profile(track_events: DataFrame, as_of=AS_OF, top: int = 5,
                          long_play_ms: int = 200_000) -> DataFrame:
    """Per signed-in user: events, sessions, top tracks, main platform, share of long plays."""
    rows = _until(track_events, as_of).where(
        F.col("user_id").isNotNull() & (F.col("user_id") != 0)).select(
        "user_id", "track_id", "session_id", "duration_played_ms",
        F.coalesce("platform", F.lit("web")).alias("platform"))
    per_track = rows.groupBy("user_id", "track_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("platform") == "mobile").alias("mobile"),
        F.count_if(F.col("platform") == "web").alias("web"),
        F.count_if(F.col("duration_played_ms") > long_play_ms).alias("long"))
    totals = per_track.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("events"),
        F.sum("mobile").alias("mobile"), F.sum("web").alias("web"), F.sum("long").alias("long"))
    # Only the ``top`` best tracks per user are ranked (partial limit before the shuffle).
    best = top_k_per_group(per_track, ["user_id"], [F.desc("n"), F.asc("track_id")], top)
    tops = best.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "track_id"))).alias("top"))
    per_user = totals.join(tops, "user_id")
    sessions = (rows.where(F.col("session_id").isNotNull() & (F.col("session_id") != ""))
                .groupBy("user_id").agg(F.countDistinct("session_id").alias("sessions")))
    j = per_user.join(sessions, "user_id", "left")
    n_sessions = F.coalesce("sessions", F.lit(0)).cast("long")
    return j.select(
        "user_id", "events", n_sessions.alias("sessions"),
        half_up(safe_div(F.col("events"), n_sessions), 1).alias("events_per_session"),
        F.transform("top", lambda x: x["track_id"]).alias("top_track_ids"),
        F.when(F.col("mobile") > F.col("web"), F.lit("mobile")).otherwise(F.lit("web")).alias("platform"),
        half_up(F.col("long") / F.col("events"), 4).alias("long_play_share"))


USER_BEHAVIOR_PROFILE_SQL = """
WITH e AS (
  SELECT user_id, track_id, session_id, duration_played_ms, coalesce(platform, 'web') AS platform
  FROM track_events
  WHERE timestamp <= TIMESTAMPTZ '2026-03-31 23:59:59+00' AND user_id IS NOT NULL AND user_id <> 0
), t AS (
  SELECT user_id, track_id, count(*) AS n FROM e GROUP BY 1, 2
), top AS (
  SELECT user_id, list(track_id ORDER BY n DESC, track_id) AS ids FROM t GROUP BY 1
), u AS (
  SELECT user_id, count(*) AS events,
         count(DISTINCT session_id) FILTER (WHERE session_id IS NOT NULL AND session_id <> '') AS sessions,
         count(*) FILTER (WHERE platform = 'mobile') AS mobile,
         count(*) FILTER (WHERE platform = 'web') AS web,
         count(*) FILTER (WHERE duration_played_ms > 200000) AS long
  FROM e GROUP BY 1
)
SELECT u.user_id, CAST(events AS BIGINT) AS events, CAST(sessions AS BIGINT) AS sessions,
       floor(events / greatest(sessions, 1)::DOUBLE * 10 + 0.5) / 10 AS events_per_session,
       top.ids[1:5] AS top_track_ids,
       CASE WHEN mobile > web THEN 'mobile' ELSE 'web' END AS platform,
       floor(long / events::DOUBLE * 10000 + 0.5) / 10000 AS long_play_share
FROM u JOIN top ON top.user_id = u.user_id
"""


def regional_top_tracks(track_events: DataFrame, as_of=AS_OF, limit: int = 5) -> DataFrame:
    """The tracks with most events in each listener location (NULL as '')."""
    agg = (_until(track_events, as_of)
           .select(F.coalesce("location", F.lit("")).alias("location"), "track_id")
           .groupBy("location", "track_id").agg(F.count(F.lit(1)).alias("events")))
    return top_k_per_group(agg, ["location"], [F.desc("events"), F.asc("track_id")], limit).select(
        "location", "rank", "track_id", "events")


REGIONAL_TOP_TRACKS_SQL = """
WITH a AS (
  SELECT coalesce(location, '') AS location, track_id, count(*) AS events
  FROM track_events WHERE timestamp <= TIMESTAMPTZ '2026-03-31 23:59:59+00'
  GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY events DESC, track_id) AS rnk FROM a)
SELECT location, CAST(rnk AS INTEGER) AS rank, track_id, CAST(events AS BIGINT) AS events
FROM r WHERE rnk <= 5
"""


def event_quality_check(track_events: DataFrame, as_of=AS_OF) -> DataFrame:
    """Quality flags of the raw rows and the share of clean rows.

    One aggregation by (user_id, track_id, timestamp) counts rows, flags and
    clean rows per group (grouping keeps NULL users together); a second,
    global aggregation turns groups into repeats and valid rows.
    """
    old = ts_lit(as_utc(as_of) - dt.timedelta(days=365))
    null_user = F.col("user_id").isNull()
    negative = F.coalesce(F.col("duration_played_ms") < 0, F.lit(False))
    too_old = F.col("timestamp") < old
    groups = track_events.groupBy("user_id", "track_id", "timestamp").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(null_user).alias("null_user"),
        F.count_if(negative).alias("negative_duration"),
        F.count_if(too_old).alias("too_old"),
        F.count_if(~(null_user | negative | too_old)).alias("clean"))
    totals = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("null_user"), F.lit(0)).cast("long").alias("null_user"),
        F.coalesce(F.sum("negative_duration"), F.lit(0)).cast("long").alias("negative_duration"),
        F.coalesce(F.sum("too_old"), F.lit(0)).cast("long").alias("too_old"),
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("clean") > 0).alias("valid_rows"))
    return totals.select(
        "total_rows", "null_user", "negative_duration", "too_old",
        (F.col("total_rows") - F.col("groups")).alias("repeat"), "valid_rows",
        F.when(F.col("total_rows") > 0,
               half_up(F.col("valid_rows") / F.col("total_rows"), 4)).otherwise(F.lit(0.0)).alias("score"))


EVENT_QUALITY_CHECK_SQL = """
WITH g AS (
  SELECT user_id, track_id, timestamp, count(*) AS n,
         count(*) FILTER (WHERE user_id IS NULL) AS nu,
         count(*) FILTER (WHERE duration_played_ms < 0) AS nd,
         count(*) FILTER (WHERE timestamp < TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 365 DAY) AS old,
         count(*) FILTER (WHERE user_id IS NOT NULL AND coalesce(duration_played_ms >= 0, true)
                          AND timestamp >= TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 365 DAY) AS clean
  FROM track_events GROUP BY 1, 2, 3
)
SELECT CAST(sum(n) AS BIGINT) AS total_rows, CAST(sum(nu) AS BIGINT) AS null_user,
       CAST(sum(nd) AS BIGINT) AS negative_duration, CAST(sum(old) AS BIGINT) AS too_old,
       CAST(sum(n) - count(*) AS BIGINT) AS repeat,
       CAST(count(*) FILTER (WHERE clean > 0) AS BIGINT) AS valid_rows,
       CASE WHEN sum(n) > 0 THEN floor(count(*) FILTER (WHERE clean > 0) / sum(n)::DOUBLE * 10000 + 0.5) / 10000
            ELSE 0.0 END AS score
FROM g
"""
