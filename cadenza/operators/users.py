"""Per-user analytics over the track and search logs, for all users at once.

Every operator answers for every signed-in user in one job; a single
user's answer is the same result filtered to that id. User 0 and NULL
users are anonymous and get no rows of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.numeric import half_up, safe_div
from cadenza.functions.ranking import top_k_per_group
from cadenza.functions.time import (AS_OF, as_utc, dates_ending, period_days, rolling,
                                    ts_lit)
from cadenza.operators.common import is_play, known_user, zero

MS_PER_HOUR = 3_600_000.0


def _hours(ms: Column) -> Column:
    return half_up(ms / F.lit(MS_PER_HOUR), 1)


def user_listening_stats(track_events: DataFrame, as_of=AS_OF, period="week") -> DataFrame:
    """Per user: plays, distinct tracks and artists, time listened."""
    days = period_days(period)
    plays = track_events.where(is_play() & known_user() & rolling(F.col("timestamp"), as_of, days))
    return (plays.select("user_id", "track_id", zero("artist_id"), zero("duration_played_ms"))
            .groupBy("user_id").agg(
                F.count(F.lit(1)).alias("total_plays"),
                F.countDistinct("track_id").alias("unique_tracks"),
                F.countDistinct("artist_id").alias("unique_artists"),
                F.sum("duration_played_ms").cast("long").alias("total_duration_ms"))
            .withColumn("total_hours", _hours(F.col("total_duration_ms"))))


USER_LISTENING_STATS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS total_plays,
       CAST(count(DISTINCT track_id) AS BIGINT) AS unique_tracks,
       CAST(count(DISTINCT coalesce(artist_id, 0)) AS BIGINT) AS unique_artists,
       CAST(sum(coalesce(duration_played_ms, 0)) AS BIGINT) AS total_duration_ms,
       floor(sum(coalesce(duration_played_ms, 0)) / 3600000.0 * 10 + 0.5) / 10 AS total_hours
FROM track_events
WHERE action = 'play' AND user_id IS NOT NULL AND user_id <> 0
  AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY
                    AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
GROUP BY user_id
"""


def _search_measures(searches: DataFrame) -> list[Column]:
    return [F.count(F.lit(1)).alias("total_searches"),
            F.countDistinct("query").alias("unique_queries"),
            F.count_if(F.col("clicked_result_id") > 0).alias("clicks")]


def user_search_stats(search_events: DataFrame, as_of=AS_OF, period="week") -> DataFrame:
    """Per user: searches, distinct query texts, mean result count, clicks."""
    days = period_days(period)
    s = search_events.where(known_user() & rolling(F.col("timestamp"), as_of, days))
    return s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_searches"),
        F.countDistinct("query").alias("unique_queries"),
        half_up(F.avg(F.coalesce("results_count", F.lit(0))), 1).alias("avg_results"),
        F.count_if(F.col("clicked_result_id") > 0).alias("clicks"))


USER_SEARCH_STATS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS total_searches,
       CAST(count(DISTINCT query) AS BIGINT) AS unique_queries,
       floor(avg(coalesce(results_count, 0)) * 10 + 0.5) / 10 AS avg_results,
       CAST(count(*) FILTER (WHERE clicked_result_id > 0) AS BIGINT) AS clicks
FROM search_events
WHERE user_id IS NOT NULL AND user_id <> 0
  AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY
                    AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
GROUP BY user_id
"""


def _user_track_plays(track_events: DataFrame, as_of, days: int) -> DataFrame:
    plays = track_events.where(is_play() & known_user() & rolling(F.col("timestamp"), as_of, days))
    return (plays.select("user_id", "track_id", zero("artist_id"), zero("duration_played_ms"))
            .groupBy("user_id", "track_id", "artist_id").agg(
                F.count(F.lit(1)).alias("plays"),
                F.sum("duration_played_ms").cast("long").alias("total_duration_ms")))


def user_top_tracks(track_events: DataFrame, as_of=AS_OF, period="week", limit: int = 10) -> DataFrame:
    """Each user's most played (track, artist) pairs with time played."""
    days = period_days(period)
    agg = _user_track_plays(track_events, as_of, days)
    ranked = top_k_per_group(agg, ["user_id"], [F.desc("plays"), F.desc("total_duration_ms"),
                                                F.asc("track_id"), F.asc("artist_id")], limit)
    return ranked.select(
        "user_id", "rank", "track_id", "artist_id", "plays", "total_duration_ms",
        half_up(F.col("total_duration_ms") / F.col("plays"), 0).cast("long").alias("avg_duration_ms"),
        _hours(F.col("total_duration_ms")).alias("total_hours"))


USER_TOP_TRACKS_SQL = """
WITH a AS (
  SELECT user_id, track_id, coalesce(artist_id, 0) AS artist_id, count(*) AS plays,
         sum(coalesce(duration_played_ms, 0)) AS total_duration_ms
  FROM track_events
  WHERE action = 'play' AND user_id IS NOT NULL AND user_id <> 0
    AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
    ORDER BY plays DESC, total_duration_ms DESC, track_id, artist_id) AS rnk FROM a
)
SELECT user_id, CAST(rnk AS INTEGER) AS rank, track_id, artist_id, CAST(plays AS BIGINT) AS plays,
       CAST(total_duration_ms AS BIGINT) AS total_duration_ms,
       CAST(floor(total_duration_ms / plays::DOUBLE + 0.5) AS BIGINT) AS avg_duration_ms,
       floor(total_duration_ms / 3600000.0 * 10 + 0.5) / 10 AS total_hours
FROM r WHERE rnk <= 10
"""


def user_search_history(search_events: DataFrame, as_of=AS_OF, days: int = 30,
                        limit: int = 50) -> DataFrame:
    """Each user's latest searches of the window with result count and click."""
    s = search_events.where(known_user() & rolling(F.col("timestamp"), as_of, days)).select(
        "user_id", "timestamp", "query",
        F.coalesce("results_count", F.lit(0)).cast("long").alias("results_count"),
        F.coalesce("clicked_result_id", F.lit(0)).cast("long").alias("clicked_result_id"),
        "clicked_result_type",
        F.coalesce("search_type", F.lit("general")).alias("search_type"))
    ranked = top_k_per_group(s, ["user_id"], [
        F.desc("timestamp"), F.asc("query"), F.asc("clicked_result_id"), F.asc("results_count"),
        F.asc("search_type"), F.asc_nulls_first("clicked_result_type")], limit)
    return ranked.select("user_id", "rank", "timestamp", "query", "results_count",
                         "clicked_result_id", "clicked_result_type", "search_type")


USER_SEARCH_HISTORY_SQL = """
WITH s AS (
  SELECT user_id, timestamp, query, coalesce(results_count, 0) AS results_count,
         coalesce(clicked_result_id, 0) AS clicked_result_id, clicked_result_type,
         coalesce(search_type, 'general') AS search_type
  FROM search_events
  WHERE user_id IS NOT NULL AND user_id <> 0
    AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, query, clicked_result_id,
    results_count, search_type, clicked_result_type NULLS FIRST) AS rnk FROM s
)
SELECT user_id, CAST(rnk AS INTEGER) AS rank, timestamp, query, results_count, clicked_result_id,
       clicked_result_type, search_type
FROM r WHERE rnk <= 50
"""


def user_recent_searches(search_events: DataFrame, as_of=AS_OF, limit: int = 10) -> DataFrame:
    """Each user's latest searches at any age, with a clicked flag."""
    s = search_events.where(known_user() & (F.col("timestamp") <= ts_lit(as_of))).select(
        "user_id", "timestamp", "query",
        F.coalesce("results_count", F.lit(0)).cast("long").alias("results_count"),
        F.coalesce(F.col("clicked_result_id") > 0, F.lit(False)).alias("clicked"),
        F.coalesce("search_type", F.lit("general")).alias("search_type"))
    ranked = top_k_per_group(s, ["user_id"], [
        F.desc("timestamp"), F.asc("query"), F.asc("results_count"), F.asc("clicked"),
        F.asc("search_type")], limit)
    return ranked.select("user_id", "rank", "timestamp", "query", "results_count", "clicked",
                         "search_type")


USER_RECENT_SEARCHES_SQL = """
WITH s AS (
  SELECT user_id, timestamp, query, coalesce(results_count, 0) AS results_count,
         coalesce(clicked_result_id > 0, false) AS clicked, coalesce(search_type, 'general') AS search_type
  FROM search_events
  WHERE user_id IS NOT NULL AND user_id <> 0 AND timestamp <= TIMESTAMPTZ '2026-03-31 23:59:59+00'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
    ORDER BY timestamp DESC, query, results_count, clicked, search_type) AS rnk FROM s
)
SELECT user_id, CAST(rnk AS INTEGER) AS rank, timestamp, query, results_count, clicked, search_type
FROM r WHERE rnk <= 10
"""


def user_activity_stats(search_events: DataFrame, track_events: DataFrame, as_of=AS_OF,
                        days: int = 30) -> DataFrame:
    """Per user: search totals with click-through rate, and track-action totals."""
    window = rolling(F.col("timestamp"), as_of, days)
    s = (search_events.where(known_user() & window).groupBy("user_id")
         .agg(*_search_measures(search_events)))
    e = (track_events.where(known_user() & window)
         .select("user_id", "track_id", zero("duration_played_ms"))
         .groupBy("user_id").agg(F.count(F.lit(1)).alias("total_events"),
                                 F.countDistinct("track_id").alias("unique_tracks"),
                                 F.sum("duration_played_ms").cast("long").alias("total_duration_ms")))
    j = s.join(e, "user_id", "full")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in
         ["total_searches", "unique_queries", "clicks", "total_events", "unique_tracks",
          "total_duration_ms"]}
    return j.select(
        "user_id", z["total_searches"].alias("total_searches"),
        z["unique_queries"].alias("unique_queries"), z["clicks"].alias("clicks"),
        half_up(safe_div(z["clicks"], z["total_searches"]) * F.lit(100.0), 2).alias("ctr_percent"),
        z["total_events"].alias("total_events"), z["unique_tracks"].alias("unique_tracks"),
        z["total_duration_ms"].alias("total_duration_ms"),
        half_up(safe_div(z["total_duration_ms"], z["total_events"]), 1).alias("avg_duration_ms"),
        _hours(z["total_duration_ms"]).alias("total_hours"))


USER_ACTIVITY_STATS_SQL = """
WITH s AS (
  SELECT user_id, count(*) AS total_searches, count(DISTINCT query) AS unique_queries,
         count(*) FILTER (WHERE clicked_result_id > 0) AS clicks
  FROM search_events
  WHERE user_id IS NOT NULL AND user_id <> 0
    AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
  GROUP BY 1
), e AS (
  SELECT user_id, count(*) AS total_events, count(DISTINCT track_id) AS unique_tracks,
         sum(coalesce(duration_played_ms, 0)) AS total_duration_ms
  FROM track_events
  WHERE user_id IS NOT NULL AND user_id <> 0
    AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
  GROUP BY 1
), j AS (
  SELECT coalesce(s.user_id, e.user_id) AS user_id,
         CAST(coalesce(total_searches, 0) AS BIGINT) AS total_searches,
         CAST(coalesce(unique_queries, 0) AS BIGINT) AS unique_queries,
         CAST(coalesce(clicks, 0) AS BIGINT) AS clicks,
         CAST(coalesce(total_events, 0) AS BIGINT) AS total_events,
         CAST(coalesce(unique_tracks, 0) AS BIGINT) AS unique_tracks,
         CAST(coalesce(total_duration_ms, 0) AS BIGINT) AS total_duration_ms
  FROM s FULL JOIN e ON s.user_id = e.user_id
)
SELECT user_id, total_searches, unique_queries, clicks,
       floor(clicks::DOUBLE / greatest(total_searches, 1)::DOUBLE * 100.0 * 100 + 0.5) / 100 AS ctr_percent,
       total_events, unique_tracks, total_duration_ms,
       floor(total_duration_ms::DOUBLE / greatest(total_events, 1)::DOUBLE * 10 + 0.5) / 10 AS avg_duration_ms,
       floor(total_duration_ms / 3600000.0 * 10 + 0.5) / 10 AS total_hours
FROM j
"""


def user_activity_timeline(search_events: DataFrame, track_events: DataFrame, as_of=AS_OF,
                           days: int = 30) -> DataFrame:
    """One row per active user and date of the last ``days`` dates, zero-filled.

    Counts are first reduced to (user, date), then packed into one small map
    per user; the dense rows are generated from that map by ``explode``, so
    the user x date spine is never joined.
    """
    end = as_utc(as_of)
    first = dt.datetime.combine(end.date() - dt.timedelta(days=days - 1), dt.time(),
                                tzinfo=dt.timezone.utc)
    in_range = F.col("timestamp").between(ts_lit(first), ts_lit(end)) & known_user()
    s = search_events.where(in_range).select("user_id", F.to_date("timestamp").alias("date"),
                                             F.lit(True).alias("is_search"))
    e = track_events.where(in_range).select("user_id", F.to_date("timestamp").alias("date"),
                                            F.lit(False).alias("is_search"))
    daily = (s.unionByName(e).groupBy("user_id", "date").agg(
        F.count_if(F.col("is_search")).alias("s"), F.count_if(~F.col("is_search")).alias("l")))
    per_user = daily.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("date", F.struct("s", "l")))).alias("m"))
    dense = per_user.select("user_id", "m", F.explode(dates_ending(as_of, days)).alias("date"))
    return dense.select(
        "user_id", "date",
        F.coalesce(F.col("m")[F.col("date")]["s"], F.lit(0)).cast("long").alias("search_count"),
        F.coalesce(F.col("m")[F.col("date")]["l"], F.lit(0)).cast("long").alias("listening_count"),
        F.lit(1).cast("int").alias("session_count"))


USER_ACTIVITY_TIMELINE_SQL = """
WITH s AS (
  SELECT user_id, CAST(timezone('UTC', timestamp) AS DATE) AS date FROM search_events
  WHERE user_id IS NOT NULL AND user_id <> 0
    AND timestamp BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
), e AS (
  SELECT user_id, CAST(timezone('UTC', timestamp) AS DATE) AS date FROM track_events
  WHERE user_id IS NOT NULL AND user_id <> 0
    AND timestamp BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
), u AS (SELECT user_id FROM s UNION SELECT user_id FROM e),
d AS (SELECT CAST(generate_series AS DATE) AS date
      FROM generate_series(DATE '2026-03-02', DATE '2026-03-31', INTERVAL 1 DAY)),
sc AS (SELECT user_id, date, count(*) AS n FROM s GROUP BY 1, 2),
ec AS (SELECT user_id, date, count(*) AS n FROM e GROUP BY 1, 2)
SELECT u.user_id, d.date, CAST(coalesce(sc.n, 0) AS BIGINT) AS search_count,
       CAST(coalesce(ec.n, 0) AS BIGINT) AS listening_count, CAST(1 AS INTEGER) AS session_count
FROM u CROSS JOIN d
LEFT JOIN sc ON sc.user_id = u.user_id AND sc.date = d.date
LEFT JOIN ec ON ec.user_id = u.user_id AND ec.date = d.date
"""


def user_play_history(track_events: DataFrame, as_of=AS_OF, limit: int = 50, from_date=None,
                      to_date=None) -> DataFrame:
    """Each user's latest plays within optional inclusive UTC date bounds."""
    cond = is_play() & known_user() & (F.col("timestamp") <= ts_lit(as_of))
    if from_date is not None:
        cond = cond & (F.to_date("timestamp") >= F.lit(from_date))
    if to_date is not None:
        cond = cond & (F.to_date("timestamp") <= F.lit(to_date))
    p = track_events.where(cond).select(
        "user_id", "timestamp", "track_id", zero("artist_id"), zero("duration_played_ms"),
        F.coalesce("platform", F.lit("web")).alias("platform"))
    ranked = top_k_per_group(p, ["user_id"], [
        F.desc("timestamp"), F.asc("track_id"), F.asc("duration_played_ms"), F.asc("artist_id"),
        F.asc("platform")], limit)
    return ranked.select(
        "user_id", "rank", "timestamp", "track_id", "artist_id", "duration_played_ms", "platform",
        F.count(F.lit(1)).over(Window.partitionBy("user_id")).alias("total_count"))


USER_PLAY_HISTORY_SQL = """
WITH p AS (
  SELECT user_id, timestamp, track_id, coalesce(artist_id, 0) AS artist_id,
         coalesce(duration_played_ms, 0) AS duration_played_ms, coalesce(platform, 'web') AS platform
  FROM track_events
  WHERE action = 'play' AND user_id IS NOT NULL AND user_id <> 0
    AND timestamp <= TIMESTAMPTZ '2026-03-31 23:59:59+00'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
    ORDER BY timestamp DESC, track_id, duration_played_ms, artist_id, platform) AS rnk FROM p
), k AS (SELECT * FROM r WHERE rnk <= 50)
SELECT user_id, CAST(rnk AS INTEGER) AS rank, timestamp, track_id, artist_id, duration_played_ms,
       platform, CAST(count(*) OVER (PARTITION BY user_id) AS BIGINT) AS total_count
FROM k
"""


def user_summary(track_events: DataFrame, search_events: DataFrame, as_of=AS_OF,
                 period="week", top: int = 5) -> DataFrame:
    """Per user: listening and search totals, total activity and top tracks."""
    days = period_days(period)
    per_track = (track_events.where(is_play() & known_user() & rolling(F.col("timestamp"), as_of, days))
                 .select("user_id", "track_id", zero("duration_played_ms"))
                 .groupBy("user_id", "track_id").agg(
                     F.count(F.lit(1)).alias("n"), F.sum("duration_played_ms").alias("ms")))
    totals = per_track.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("total_plays"),
        F.count(F.lit(1)).cast("long").alias("unique_tracks"),
        F.sum("ms").cast("long").alias("total_ms"))
    # Only the ``top`` best rows per user are ranked (partial limit before the shuffle).
    best = top_k_per_group(per_track, ["user_id"], [F.desc("n"), F.desc("ms"), F.asc("track_id")], top)
    tops = best.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "track_id"))).alias("top"))
    listening = totals.join(tops, "user_id", "left")
    searches = (search_events.where(known_user() & rolling(F.col("timestamp"), as_of, days))
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("total_searches"),
                                        F.count_if(F.col("clicked_result_id") > 0).alias("clicks")))
    j = listening.join(searches, "user_id", "full")
    plays = F.coalesce("total_plays", F.lit(0)).cast("long")
    n_search = F.coalesce("total_searches", F.lit(0)).cast("long")
    return j.select(
        "user_id", plays.alias("total_plays"),
        F.coalesce("unique_tracks", F.lit(0)).cast("long").alias("unique_tracks"),
        _hours(F.coalesce("total_ms", F.lit(0))).alias("total_hours"),
        n_search.alias("total_searches"),
        F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"),
        (plays + n_search).alias("total_activity"),
        F.coalesce(F.transform("top", lambda x: x["track_id"]),
                   F.array().cast("array<bigint>")).alias("top_track_ids"))


USER_SUMMARY_SQL = """
WITH p AS (
  SELECT user_id, track_id, count(*) AS n, sum(coalesce(duration_played_ms, 0)) AS ms
  FROM track_events
  WHERE action = 'play' AND user_id IS NOT NULL AND user_id <> 0
    AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
  GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, ms DESC, track_id) AS rnk FROM p),
l AS (
  SELECT user_id, sum(n) AS total_plays, count(*) AS unique_tracks, sum(ms) AS total_ms,
         list(track_id ORDER BY rnk) FILTER (WHERE rnk <= 5) AS top
  FROM r GROUP BY user_id
), s AS (
  SELECT user_id, count(*) AS total_searches, count(*) FILTER (WHERE clicked_result_id > 0) AS clicks
  FROM search_events
  WHERE user_id IS NOT NULL AND user_id <> 0
    AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
  GROUP BY 1
)
SELECT coalesce(l.user_id, s.user_id) AS user_id, CAST(coalesce(total_plays, 0) AS BIGINT) AS total_plays,
       CAST(coalesce(unique_tracks, 0) AS BIGINT) AS unique_tracks,
       floor(coalesce(total_ms, 0) / 3600000.0 * 10 + 0.5) / 10 AS total_hours,
       CAST(coalesce(total_searches, 0) AS BIGINT) AS total_searches,
       CAST(coalesce(clicks, 0) AS BIGINT) AS clicks,
       CAST(coalesce(total_plays, 0) + coalesce(total_searches, 0) AS BIGINT) AS total_activity,
       coalesce(top, CAST([] AS BIGINT[])) AS top_track_ids
FROM l FULL JOIN s ON l.user_id = s.user_id
"""


def _ordered(col_struct: Column) -> Column:
    return F.sort_array(F.collect_list(col_struct))


def user_report(search_events: DataFrame, track_events: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Per user report: stats of the latest 50 searches (CTR as a fraction), active days and
    sessions over at most 30 days, activity per day, and the top ten tracks with each one's
    plays as a percentage of the top one."""
    span = min(days, 30)
    recent = user_search_history(search_events, as_of, days, 50)
    searches = recent.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("recent_searches"),
        F.countDistinct("query").alias("recent_unique_queries"),
        half_up(F.avg("results_count"), 1).alias("avg_results"),
        half_up(safe_div(F.count_if(F.col("clicked_result_id") > 0), F.count(F.lit(1))), 3).alias("ctr"))
    timeline = user_activity_timeline(search_events, track_events, as_of, span)
    active = F.col("search_count") + F.col("listening_count") > 0
    days_part = timeline.groupBy("user_id").agg(
        F.count_if(active).alias("active_days"),
        F.sum(F.when(active, F.col("session_count")).otherwise(0)).cast("long").alias("total_sessions"),
        half_up((F.sum("search_count") + F.sum("listening_count")) / F.lit(float(span)), 1).alias("activity_rate"))
    top = user_top_tracks(track_events, as_of, days, 10)
    top = top.withColumn("share_of_top", half_up(
        F.col("plays") / F.max("plays").over(Window.partitionBy("user_id")) * F.lit(100.0), 1))
    tops = top.groupBy("user_id").agg(_ordered(F.struct("rank", "track_id", "plays", "share_of_top")).alias("t"))
    j = days_part.join(searches, "user_id", "full").join(tops, "user_id", "full")
    return j.select(
        "user_id", F.coalesce("recent_searches", F.lit(0)).cast("long").alias("recent_searches"),
        F.coalesce("recent_unique_queries", F.lit(0)).cast("long").alias("recent_unique_queries"),
        F.coalesce("avg_results", F.lit(0.0)).alias("avg_results"), F.coalesce("ctr", F.lit(0.0)).alias("ctr"),
        F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
        F.coalesce("total_sessions", F.lit(0)).cast("long").alias("total_sessions"),
        F.coalesce("activity_rate", F.lit(0.0)).alias("activity_rate"),
        F.coalesce("t", F.array().cast("array<struct<rank:int,track_id:bigint,plays:bigint,share_of_top:double>>"))
        .alias("top_tracks"))


def user_analytics_bundle(search_events: DataFrame, track_events: DataFrame, as_of=AS_OF,
                          days: int = 30) -> DataFrame:
    """One nested record per user: activity stats, top tracks, daily timeline and search history.

    Each section is a small, bounded list per user (10 tracks, ``days``
    dates, 50 searches) built with ``collect_list`` and ordered by rank or date.
    """
    stats = user_activity_stats(search_events, track_events, as_of, days)
    stats = stats.select("user_id", F.struct(*[c for c in stats.columns if c != "user_id"]).alias("activity"))
    top = user_top_tracks(track_events, as_of, days, 10).groupBy("user_id").agg(
        _ordered(F.struct("rank", "track_id", "artist_id", "plays", "total_duration_ms")).alias("top_tracks"))
    timeline = user_activity_timeline(search_events, track_events, as_of, days).groupBy("user_id").agg(
        _ordered(F.struct("date", "search_count", "listening_count", "session_count")).alias("timeline"))
    history = user_search_history(search_events, as_of, days, 50).groupBy("user_id").agg(
        _ordered(F.struct("rank", "timestamp", "query", "results_count", "clicked_result_id",
                          "clicked_result_type", "search_type")).alias("search_history"))
    return (stats.join(top, "user_id", "left").join(timeline, "user_id", "left")
            .join(history, "user_id", "left"))


#: Months that one 64-bit set holds.
_MONTHS = 60


def listener_retention(users: DataFrame, track_events: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per month of registration and month since: how many of its users played music.

    The plays of a user become one set of bits, a bit a month, in a single pass
    over the events; only these sets meet the users. Months in which nobody played
    are listed too.
    """
    def month(time: str) -> Column:
        return F.year(time) * 12 + F.month(time) - 1

    end = as_utc(as_of)
    last = end.year * 12 + end.month - 1
    joined = users.where(F.col("created_at") <= ts_lit(end)).select(F.col("id").alias("user_id"), month("created_at").alias("cohort"))
    bit = F.expr(f"shiftleft(1L, cast(month % {_MONTHS} as int))")
    active = (track_events.where(is_play() & known_user() & (F.col("timestamp") <= ts_lit(end)))
              .select("user_id", month("timestamp").alias("month"))
              .groupBy("user_id", F.floor(F.col("month") / _MONTHS).alias("block")).agg(F.bit_or(bit).alias("months")))
    played = (active.join(joined, "user_id")
              .select("cohort", "block", "months", F.explode(F.sequence(F.lit(0), F.lit(_MONTHS - 1))).alias("bit"))
              .where("bit_get(months, bit) = 1")
              .groupBy("cohort", (F.col("block") * _MONTHS + F.col("bit") - F.col("cohort")).cast("int").alias("month_number"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    cohorts = joined.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_users")).withColumn(
        "month_number", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("cohort"))))
    active_users = F.coalesce("active_users", F.lit(0).cast("long"))
    return cohorts.join(played, ["cohort", "month_number"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "month_number", "cohort_users", active_users.alias("active_users"), (active_users / F.col("cohort_users")).alias("retention"))


LISTENER_RETENTION_SQL = """
WITH u AS (SELECT id, date_trunc('month', timezone('UTC', created_at)) AS m FROM users WHERE created_at <= TIMESTAMPTZ '2026-03-31 23:59:59+00'),
p AS (SELECT DISTINCT user_id, date_trunc('month', timezone('UTC', timestamp)) AS m FROM track_events
      WHERE action = 'play' AND timestamp <= TIMESTAMPTZ '2026-03-31 23:59:59+00'),
c AS (SELECT m, count(*) AS n FROM u GROUP BY m),
s AS (SELECT m, n, unnest(range(0, CAST(datediff('month', m, DATE '2026-03-31') AS BIGINT) + 1)) AS k FROM c),
a AS (SELECT u.m, datediff('month', u.m, p.m) AS k, count(*) AS n FROM u JOIN p ON p.user_id = u.id GROUP BY 1, 2)
SELECT CAST(s.m AS DATE) AS cohort_month, CAST(s.k AS INTEGER) AS month_number, CAST(s.n AS BIGINT) AS cohort_users,
  CAST(coalesce(a.n, 0) AS BIGINT) AS active_users, coalesce(a.n, 0) / s.n AS retention
FROM s LEFT JOIN a ON a.m = s.m AND a.k = s.k
"""


def _names_in_order(rows: DataFrame, order: Column, genres: DataFrame, name: str, limit: int | None = None) -> DataFrame:
    """Per user the names of the genres in ``rows``, by ``order`` and then id; a user has at most one row a genre."""
    known = rows.join(genres.select(F.col("id").alias("genre_id"), "name"), "genre_id")
    listed = F.array_sort(F.collect_list(F.struct(order.alias("place"), "genre_id", "name")))
    names = F.transform(listed if limit is None else F.slice(listed, 1, limit), lambda g: g["name"])
    return known.groupBy("user_id").agg(names.alias(name))


def user_profiles(users: DataFrame, artists: DataFrame, playlists: DataFrame, preferences: DataFrame, track_events: DataFrame,
                  tracks: DataFrame, genres: DataFrame, as_of=AS_OF, top: int = 5) -> DataFrame:
    """Every user with artist profile, time listened, most played and best rated genres, and number of playlists.

    Plays are added up per user and track before they meet the catalog.
    """
    plays = (track_events.where(is_play() & known_user() & (F.col("timestamp") <= ts_lit(as_utc(as_of))))
             .select("user_id", "track_id", zero("duration_played_ms"))
             .groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("plays"), F.sum("duration_played_ms").alias("ms")))
    of_genre = (plays.join(tracks.select(F.col("id").alias("track_id"), "genre_id"), "track_id")
                .groupBy("user_id", "genre_id").agg(F.sum("plays").alias("plays")))
    scores = preferences.where("preference_score is not null").groupBy("user_id", "genre_id").agg(F.max("preference_score").alias("score"))
    parts = [artists.where("user_id is not null").groupBy("user_id").agg(F.min("id").alias("artist_profile_id")),
             plays.groupBy("user_id").agg(F.sum("ms").alias("total_listening_ms")),
             _names_in_order(of_genre, -F.col("plays"), genres, "favorite_genres", top),
             _names_in_order(scores, -F.col("score"), genres, "rated_genres"),
             playlists.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_playlists"))]
    rows = users.select(F.col("id").alias("user_id"))
    for part in parts:
        rows = rows.join(part, "user_id", "left")
    none, empty = F.lit(0).cast("long"), F.array().cast("array<string>")
    return rows.select("user_id", "artist_profile_id", F.coalesce("total_listening_ms", none).alias("total_listening_ms"),
                       F.coalesce("favorite_genres", empty).alias("favorite_genres"), F.coalesce("rated_genres", empty).alias("rated_genres"),
                       F.coalesce("total_playlists", none).alias("total_playlists"))


USER_PROFILES_SQL = """
WITH p AS (SELECT user_id, track_id, coalesce(duration_played_ms, 0) AS ms FROM track_events
           WHERE action = 'play' AND timestamp <= TIMESTAMPTZ '2026-03-31 23:59:59+00'),
pg AS (SELECT p.user_id, g.id, g.name, count(*) AS n FROM p JOIN tracks t ON t.id = p.track_id JOIN genres g ON g.id = t.genre_id GROUP BY ALL),
fav AS (SELECT user_id, list(name ORDER BY n DESC, id)[1:5] AS names FROM pg GROUP BY user_id),
rg AS (SELECT u.user_id, g.id, g.name, max(u.preference_score) AS s FROM user_preferences u JOIN genres g ON g.id = u.genre_id
       WHERE u.preference_score IS NOT NULL GROUP BY ALL),
rated AS (SELECT user_id, list(name ORDER BY s DESC, id) AS names FROM rg GROUP BY user_id)
SELECT u.id AS user_id, (SELECT min(a.id) FROM artists a WHERE a.user_id = u.id) AS artist_profile_id,
  CAST(coalesce((SELECT sum(ms) FROM p WHERE p.user_id = u.id), 0) AS BIGINT) AS total_listening_ms,
  coalesce(fav.names, []) AS favorite_genres, coalesce(rated.names, []) AS rated_genres,
  CAST((SELECT count(*) FROM playlists l WHERE l.user_id = u.id) AS BIGINT) AS total_playlists
FROM users u LEFT JOIN fav ON fav.user_id = u.id LEFT JOIN rated ON rated.user_id = u.id
"""
