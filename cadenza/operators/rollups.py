"""Daily rollups of the logs and their mergeable forms.

Rollup rows keep sums, counts and maxima (never averages of averages), and
the track rollup also keeps a HyperLogLog sketch of its users, so any set of
days merges into the same answer a direct aggregate would give (exact for
sums and maxima, within the sketch error for distinct users).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.time import AS_OF, as_utc, month_key, ts_lit
from cadenza.operators.common import is_play, user0, zero

SKETCH_LG_K = 14  # 16384 registers: about 0.8% standard error


def daily_endpoint_rollup(api_requests: DataFrame) -> DataFrame:
    """Per (UTC date, endpoint, status): requests, latency sum and max, bytes."""
    return (api_requests.select(
        F.to_date("timestamp").alias("date"), "endpoint", "status_code", "response_time_ms",
        zero("request_size"), zero("response_size"))
        .groupBy("date", "endpoint", "status_code").agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("response_time_ms").cast("long").alias("total_response_ms"),
            F.max("response_time_ms").cast("long").alias("max_response_ms"),
            F.sum("request_size").cast("long").alias("request_bytes"),
            F.sum("response_size").cast("long").alias("response_bytes"))
        .select("date", "endpoint", "status_code", "requests", "total_response_ms", "max_response_ms",
                (F.col("total_response_ms") / F.col("requests")).alias("avg_response_ms"),
                "request_bytes", "response_bytes"))


DAILY_ENDPOINT_ROLLUP_SQL = """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date, endpoint, status_code,
       CAST(count(*) AS BIGINT) AS requests, CAST(sum(response_time_ms) AS BIGINT) AS total_response_ms,
       CAST(max(response_time_ms) AS BIGINT) AS max_response_ms,
       sum(response_time_ms) / count(*)::DOUBLE AS avg_response_ms,
       CAST(sum(coalesce(request_size, 0)) AS BIGINT) AS request_bytes,
       CAST(sum(coalesce(response_size, 0)) AS BIGINT) AS response_bytes
FROM api_requests GROUP BY 1, 2, 3
"""


def merge_endpoint_rollup(rollup: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Merge daily endpoint rows over a date range into one row per (endpoint, status)."""
    r = rollup
    if from_date is not None:
        r = r.where(F.col("date") >= F.lit(from_date))
    if to_date is not None:
        r = r.where(F.col("date") <= F.lit(to_date))
    return (r.groupBy("endpoint", "status_code").agg(
        F.sum("requests").cast("long").alias("requests"),
        F.sum("total_response_ms").cast("long").alias("total_response_ms"),
        F.max("max_response_ms").alias("max_response_ms"),
        F.sum("request_bytes").cast("long").alias("request_bytes"),
        F.sum("response_bytes").cast("long").alias("response_bytes"))
        .withColumn("avg_response_ms", F.col("total_response_ms") / F.col("requests")))


def daily_track_rollup(track_events: DataFrame, with_sketch: bool = False) -> DataFrame:
    """Per (UTC date, track, artist, action): events, time played, exact distinct users.

    ``with_sketch`` adds ``users_sketch``, a mergeable HLL sketch of the users.
    """
    aggs = [F.count(F.lit(1)).alias("events"),
            F.sum("duration_played_ms").cast("long").alias("total_duration_ms"),
            F.countDistinct("user_id").alias("unique_users")]
    if with_sketch:
        aggs.append(F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("users_sketch"))
    return (track_events.select(F.to_date("timestamp").alias("date"), "track_id", zero("artist_id"),
                                "action", user0(), zero("duration_played_ms"))
            .groupBy("date", "track_id", "artist_id", "action").agg(*aggs))


DAILY_TRACK_ROLLUP_SQL = """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date, track_id, coalesce(artist_id, 0) AS artist_id, action,
       CAST(count(*) AS BIGINT) AS events, CAST(sum(coalesce(duration_played_ms, 0)) AS BIGINT) AS total_duration_ms,
       CAST(count(DISTINCT coalesce(user_id, 0)) AS BIGINT) AS unique_users
FROM track_events GROUP BY 1, 2, 3, 4
"""


def daily_search_rollup(search_events: DataFrame) -> DataFrame:
    """Per (UTC date, exact query text, search type): searches, results, distinct users."""
    return (search_events.select(
        F.to_date("timestamp").alias("date"), "query",
        F.coalesce("search_type", F.lit("general")).alias("search_type"),
        zero("results_count"), user0())
        .groupBy("date", "query", "search_type").agg(
            F.count(F.lit(1)).alias("searches"),
            F.sum("results_count").cast("long").alias("total_results"),
            F.countDistinct("user_id").alias("unique_users"))
        .select("date", "query", "search_type", "searches", "total_results",
                (F.col("total_results") / F.col("searches")).alias("avg_results"), "unique_users"))


DAILY_SEARCH_ROLLUP_SQL = """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date, query, coalesce(search_type, 'general') AS search_type,
       CAST(count(*) AS BIGINT) AS searches, CAST(sum(coalesce(results_count, 0)) AS BIGINT) AS total_results,
       sum(coalesce(results_count, 0)) / count(*)::DOUBLE AS avg_results,
       CAST(count(DISTINCT coalesce(user_id, 0)) AS BIGINT) AS unique_users
FROM search_events GROUP BY 1, 2, 3
"""


def approx_track_listeners(rollup: DataFrame, track_events: DataFrame, as_of=AS_OF,
                           days: int = 30) -> DataFrame:
    """Plays and estimated distinct listeners per track over ``days`` dates ending date(as_of).

    Whole days before ``date(as_of)`` come from the stored daily sketches
    (``daily_track_rollup(with_sketch=True)``); the closing day, cut at
    ``as_of``, is sketched from the events. Sketches of all days are
    unioned, so listeners are counted once over the range.
    """
    end = as_utc(as_of)
    last = end.date()
    first = last - dt.timedelta(days=days - 1)
    past = (rollup.where(is_play() & (F.col("date") >= F.lit(first)) & (F.col("date") < F.lit(last)))
            .select("track_id", F.col("events").alias("n"), F.col("users_sketch").alias("sk")))
    midnight = dt.datetime.combine(last, dt.time(), tzinfo=dt.timezone.utc)
    today = (track_events.where(is_play() & F.col("timestamp").between(ts_lit(midnight), ts_lit(end)))
             .select("track_id", user0()).groupBy("track_id").agg(
                 F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("sk")))
    return (past.unionByName(today).groupBy("track_id").agg(
        F.sum("n").cast("long").alias("plays"),
        F.hll_sketch_estimate(F.hll_union_agg("sk")).cast("double").alias("listeners")))


def month_of(date_col: str = "date"):
    return month_key(F.col(date_col))
