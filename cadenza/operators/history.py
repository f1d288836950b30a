"""Reports over the listening history (plays with completion).

The history is a separate fact from the track event log: it has completion
and source but no action. ``closed(days)`` is ``[as_of - days, as_of]``.
Aggregates are computed before any catalog join, so joins see one row per
track (or per user and artist), never one row per listen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.frames import attach, merge_single_rows
from cadenza.functions.ranking import top_k, top_k_per_group
from cadenza.functions.time import AS_OF, as_utc, rolling, ts_lit


def _listens(history: DataFrame, as_of, days: int) -> DataFrame:
    return history.where(rolling(F.col("played_at"), as_of, days))


def _track_measures(listens: DataFrame) -> DataFrame:
    return listens.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("total_plays"),
        F.countDistinct("user_id").alias("unique_listeners"),
        F.coalesce(F.avg("completion_percentage"), F.lit(0.0)).alias("avg_completion"),
        F.coalesce(F.sum("play_duration_ms"), F.lit(0)).cast("long").alias("total_play_time_ms"))


def _named_tracks(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """(track_id, title, artist_name) of tracks whose artist exists."""
    return tracks.select(F.col("id").alias("track_id"), "title", "artist_id").join(
        artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name")),
        "artist_id").select("track_id", "title", "artist_name")


def track_report(history: DataFrame, tracks: DataFrame, artists: DataFrame, as_of=AS_OF,
                 days: int = 30) -> DataFrame:
    """Per catalog track with a known artist: listens, listeners, completion, time."""
    m = _track_measures(_listens(history, as_of, days))
    return _named_tracks(tracks, artists).join(m, "track_id", "left").select(
        "track_id", "title", "artist_name",
        F.coalesce("total_plays", F.lit(0)).cast("long").alias("total_plays"),
        F.coalesce("unique_listeners", F.lit(0)).cast("long").alias("unique_listeners"),
        F.coalesce("avg_completion", F.lit(0.0)).alias("avg_completion"),
        F.coalesce("total_play_time_ms", F.lit(0)).cast("long").alias("total_play_time_ms"))


TRACK_REPORT_SQL = """
WITH l AS (
  SELECT track_id, count(*) AS total_plays, count(DISTINCT user_id) AS unique_listeners,
         coalesce(avg(completion_percentage), 0) AS avg_completion,
         coalesce(sum(play_duration_ms), 0) AS total_play_time_ms
  FROM listening_history
  WHERE played_at BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
  GROUP BY track_id
)
SELECT t.id AS track_id, t.title, a.name AS artist_name,
       CAST(coalesce(l.total_plays, 0) AS BIGINT) AS total_plays,
       CAST(coalesce(l.unique_listeners, 0) AS BIGINT) AS unique_listeners,
       CAST(coalesce(l.avg_completion, 0) AS DOUBLE) AS avg_completion,
       CAST(coalesce(l.total_play_time_ms, 0) AS BIGINT) AS total_play_time_ms
FROM tracks t JOIN artists a ON a.id = t.artist_id LEFT JOIN l ON l.track_id = t.id
"""


def track_play_histograms(history: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Listens per track by UTC hour and by UTC date, in one scan.

    Each listen is expanded into its hour bucket and its date bucket and a
    single aggregation counts both kinds.
    """
    buckets = F.array(
        F.struct(F.lit("hour").alias("kind"), F.hour("played_at").alias("hour"),
                 F.lit(None).cast("date").alias("date")),
        F.struct(F.lit("date").alias("kind"), F.lit(None).cast("int").alias("hour"),
                 F.to_date("played_at").alias("date")))
    return (_listens(history, as_of, days)
            .select("track_id", F.explode(buckets).alias("b"))
            .select("track_id", "b.kind", F.col("b.hour").cast("int").alias("hour"), "b.date")
            .groupBy("track_id", "kind", "hour", "date").agg(F.count(F.lit(1)).alias("plays")))


TRACK_PLAY_HISTOGRAMS_SQL = """
WITH l AS (
  SELECT track_id, timezone('UTC', played_at) AS t FROM listening_history
  WHERE played_at BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
)
SELECT track_id, 'hour' AS kind, CAST(hour(t) AS INTEGER) AS hour, CAST(NULL AS DATE) AS date,
       CAST(count(*) AS BIGINT) AS plays
FROM l GROUP BY track_id, hour(t)
UNION ALL
SELECT track_id, 'date' AS kind, CAST(NULL AS INTEGER) AS hour, CAST(t AS DATE) AS date,
       CAST(count(*) AS BIGINT) AS plays
FROM l GROUP BY track_id, CAST(t AS DATE)
"""


def top_tracks_detailed(history: DataFrame, tracks: DataFrame, artists: DataFrame, as_of=AS_OF,
                        days: int = 30, limit: int = 50) -> DataFrame:
    """Most listened tracks, ranked first and named after (late materialization)."""
    m = _track_measures(_listens(history, as_of, days))
    ranked = top_k(m, [F.desc("total_plays"), F.asc("track_id")], limit)
    named = attach(attach(ranked, tracks.select(F.col("id").alias("track_id"), "title", "artist_id"),
                          "track_id", "inner"),
                   artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name")),
                   "artist_id", "inner")
    return named.select(
        "rank", "track_id", "title", "artist_name", "total_plays", "unique_listeners",
        "avg_completion", "total_play_time_ms").orderBy("rank")


TOP_TRACKS_DETAILED_SQL = """
WITH l AS (
  SELECT track_id, count(*) AS total_plays, count(DISTINCT user_id) AS unique_listeners,
         coalesce(avg(completion_percentage), 0) AS avg_completion,
         coalesce(sum(play_duration_ms), 0) AS total_play_time_ms
  FROM listening_history
  WHERE played_at BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
  GROUP BY track_id
), r AS (SELECT *, row_number() OVER (ORDER BY total_plays DESC, track_id) AS rnk FROM l)
SELECT CAST(r.rnk AS INTEGER) AS rank, r.track_id, t.title, a.name AS artist_name,
       CAST(r.total_plays AS BIGINT) AS total_plays, CAST(r.unique_listeners AS BIGINT) AS unique_listeners,
       CAST(r.avg_completion AS DOUBLE) AS avg_completion, CAST(r.total_play_time_ms AS BIGINT) AS total_play_time_ms
FROM r JOIN tracks t ON t.id = r.track_id JOIN artists a ON a.id = t.artist_id
WHERE r.rnk <= 50 ORDER BY rank
"""


def platform_kpis(users: DataFrame, tracks: DataFrame, artists: DataFrame, history: DataFrame,
                  as_of=AS_OF) -> DataFrame:
    """One row of platform KPIs: catalog totals and active listeners."""
    end = as_utc(as_of)
    today = dt.datetime.combine(end.date(), dt.time(), tzinfo=dt.timezone.utc)
    ts = F.col("played_at")
    listens = history.where(ts <= ts_lit(end)).select("user_id", "played_at")

    def active_since(start: dt.datetime) -> Column:
        return F.countDistinct(F.when(ts >= ts_lit(start), F.col("user_id")))

    activity = listens.agg(
        active_since(today).alias("active_today"),
        active_since(end - dt.timedelta(days=7)).alias("active_week"),
        active_since(end - dt.timedelta(days=30)).alias("active_month"),
        F.count_if(ts >= ts_lit(today)).alias("plays_today"))
    totals = merge_single_rows(
        users.agg(F.count(F.lit(1)).alias("total_users")),
        tracks.agg(F.count(F.lit(1)).alias("total_tracks")),
        artists.agg(F.count(F.lit(1)).alias("total_artists")),
        activity)
    return totals


PLATFORM_KPIS_SQL = """
WITH l AS (SELECT * FROM listening_history WHERE played_at <= TIMESTAMPTZ '2026-03-31 23:59:59+00')
SELECT (SELECT CAST(count(*) AS BIGINT) FROM users) AS total_users,
       (SELECT CAST(count(*) AS BIGINT) FROM tracks) AS total_tracks,
       (SELECT CAST(count(*) AS BIGINT) FROM artists) AS total_artists,
       (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM l
         WHERE played_at >= TIMESTAMPTZ '2026-03-31 00:00:00+00') AS active_today,
       (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM l
         WHERE played_at >= TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY) AS active_week,
       (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM l
         WHERE played_at >= TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY) AS active_month,
       (SELECT CAST(count(*) AS BIGINT) FROM l
         WHERE played_at >= TIMESTAMPTZ '2026-03-31 00:00:00+00') AS plays_today
"""


def user_listening_profile(history: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Per user: listening time, distinct tracks and a sparse map of listens per hour.

    The 24 hourly counts are conditional counts of the same aggregation, so
    no second grouping or join is needed; zero hours are filtered out of the map.
    """
    hour = F.hour("played_at")
    agg = _listens(history, as_of, days).groupBy("user_id").agg(
        F.coalesce(F.sum("play_duration_ms"), F.lit(0)).cast("long").alias("total_listening_ms"),
        F.countDistinct("track_id").alias("total_tracks_played"),
        F.array(*[F.count_if(hour == h) for h in range(24)]).alias("by_hour"))
    hourly = F.map_filter(
        F.map_from_arrays(F.sequence(F.lit(0), F.lit(23)), F.col("by_hour")), lambda k, v: v > 0)
    return agg.select("user_id", "total_listening_ms", "total_tracks_played",
                      hourly.alias("hourly_plays"))


USER_LISTENING_PROFILE_SQL = """
WITH l AS (
  SELECT * FROM listening_history
  WHERE played_at BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
), a AS (
  SELECT user_id, CAST(coalesce(sum(play_duration_ms), 0) AS BIGINT) AS total_listening_ms,
         CAST(count(DISTINCT track_id) AS BIGINT) AS total_tracks_played
  FROM l GROUP BY user_id
), h AS (
  SELECT user_id, CAST(hour(timezone('UTC', played_at)) AS INTEGER) AS hr, CAST(count(*) AS BIGINT) AS n
  FROM l GROUP BY 1, 2
), m AS (
  SELECT user_id, map_from_entries(list(struct_pack(k := hr, v := n))) AS hourly_plays
  FROM h GROUP BY user_id
)
SELECT a.user_id, a.total_listening_ms, a.total_tracks_played, m.hourly_plays
FROM a JOIN m ON m.user_id = a.user_id
"""


def user_favorite_artists(history: DataFrame, tracks: DataFrame, artists: DataFrame, as_of=AS_OF,
                          days: int = 30, limit: int = 5) -> DataFrame:
    """Each user's most listened artists, ranked by id and named after ranking."""
    per_track = (_listens(history, as_of, days).groupBy("user_id", "track_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    per_artist = (per_track.join(tracks.select(F.col("id").alias("track_id"), "artist_id"), "track_id")
                  .groupBy("user_id", "artist_id").agg(F.sum("n").cast("long").alias("plays")))
    ranked = top_k_per_group(per_artist, ["user_id"], [F.desc("plays"), F.asc("artist_id")], limit)
    return ranked.join(artists.select(F.col("id").alias("artist_id"), "name"), "artist_id").select(
        "user_id", "rank", "artist_id", "name", "plays")


USER_FAVORITE_ARTISTS_SQL = """
WITH p AS (
  SELECT l.user_id, t.artist_id, count(*) AS plays
  FROM listening_history l JOIN tracks t ON t.id = l.track_id
  WHERE l.played_at BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY
                        AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
  GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist_id) AS rnk FROM p)
SELECT r.user_id, CAST(r.rnk AS INTEGER) AS rank, r.artist_id, a.name, CAST(r.plays AS BIGINT) AS plays
FROM r JOIN artists a ON a.id = r.artist_id WHERE r.rnk <= 5
"""


def user_history_detailed(history: DataFrame, tracks: DataFrame, artists: DataFrame, as_of=AS_OF,
                          limit: int = 50, from_date=None, to_date=None) -> DataFrame:
    """Each user's latest listens of catalog tracks with title and artist name."""
    ts = F.col("played_at")
    cond = ts <= ts_lit(as_of)
    if from_date is not None:
        cond = cond & (F.to_date(ts) >= F.lit(from_date))
    if to_date is not None:
        cond = cond & (F.to_date(ts) <= F.lit(to_date))
    listens = history.where(cond).withColumnRenamed("id", "history_id")
    joined = listens.join(_named_tracks(tracks, artists), "track_id")
    ranked = top_k_per_group(joined, ["user_id"], [F.desc("played_at"), F.desc("history_id")], limit)
    return ranked.select("user_id", "rank", "history_id", "played_at", "track_id", "title",
                         "artist_name", "play_duration_ms", "completion_percentage", "source",
                         "device_type")


USER_HISTORY_DETAILED_SQL = """
WITH j AS (
  SELECT l.user_id, l.id AS history_id, l.played_at, l.track_id, t.title, a.name AS artist_name,
         l.play_duration_ms, l.completion_percentage, l.source, l.device_type
  FROM listening_history l JOIN tracks t ON t.id = l.track_id JOIN artists a ON a.id = t.artist_id
  WHERE l.played_at <= TIMESTAMPTZ '2026-03-31 23:59:59+00'
), r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY played_at DESC, history_id DESC) AS rnk FROM j)
SELECT user_id, CAST(rnk AS INTEGER) AS rank, history_id, played_at, track_id, title, artist_name,
       play_duration_ms, completion_percentage, source, device_type
FROM r WHERE rnk <= 50
"""


def monthly_user_stats(users: DataFrame, history: DataFrame, as_of=AS_OF) -> DataFrame:
    """Warehouse rows per calendar month: total, active, new and premium users.

    Users are counted per creation month and turned into running totals
    over a month spine; the spine and the windows run over one row per
    month, never over users.
    """
    end = as_utc(as_of)
    made = users.where(F.col("created_at") <= ts_lit(end)).select(
        F.trunc(F.to_date("created_at"), "month").alias("month_key"), "is_premium")
    per_month = made.groupBy("month_key").agg(
        F.count(F.lit(1)).alias("new_users"),
        F.count_if(F.col("is_premium")).alias("new_premium"))
    first = users.agg(F.min(F.trunc(F.to_date("created_at"), "month")).alias("lo")).where(F.col("lo") <= F.lit(end.date()))
    spine = first.select(F.explode(F.sequence(
        F.col("lo"), F.lit(end.date().replace(day=1)), F.expr("interval 1 month"))).alias("month_key"))
    active = (history.where(F.col("played_at") <= ts_lit(end))
              .select(F.trunc(F.to_date("played_at"), "month").alias("month_key"), "user_id")
              .groupBy("month_key").agg(F.countDistinct("user_id").alias("active_users")))
    running = Window.orderBy("month_key").rowsBetween(Window.unboundedPreceding, 0)
    return (spine.join(per_month, "month_key", "left").join(active, "month_key", "left")
            .select("month_key",
                    F.sum(F.coalesce("new_users", F.lit(0))).over(running).cast("long").alias("total_users"),
                    F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
                    F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
                    F.sum(F.coalesce("new_premium", F.lit(0))).over(running).cast("long").alias("premium_users")))


MONTHLY_USER_STATS_SQL = """
WITH u AS (SELECT * FROM users WHERE created_at <= TIMESTAMPTZ '2026-03-31 23:59:59+00'),
m AS (
  SELECT CAST(g.generate_series AS DATE) AS month_key
  FROM generate_series(
    (SELECT date_trunc('month', CAST(timezone('UTC', min(created_at)) AS DATE)) FROM users),
    DATE '2026-03-01', INTERVAL 1 MONTH) g
)
SELECT m.month_key,
  CAST((SELECT count(*) FROM u WHERE CAST(timezone('UTC', u.created_at) AS DATE) < m.month_key + INTERVAL 1 MONTH) AS BIGINT) AS total_users,
  CAST((SELECT count(DISTINCT user_id) FROM listening_history l
        WHERE l.played_at <= TIMESTAMPTZ '2026-03-31 23:59:59+00'
          AND date_trunc('month', CAST(timezone('UTC', l.played_at) AS DATE)) = m.month_key) AS BIGINT) AS active_users,
  CAST((SELECT count(*) FROM u WHERE date_trunc('month', CAST(timezone('UTC', u.created_at) AS DATE)) = m.month_key) AS BIGINT) AS new_users,
  CAST((SELECT count(*) FROM u WHERE CAST(timezone('UTC', u.created_at) AS DATE) < m.month_key + INTERVAL 1 MONTH
        AND u.is_premium) AS BIGINT) AS premium_users
FROM m
"""
