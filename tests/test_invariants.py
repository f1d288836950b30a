"""Invariants: partitioning does not change answers; merged rollups equal direct aggregates."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cadenza.operators import charts, rollups, similarity, users
from cadenza.sources.tables import read_table


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repartitioning_changes_nothing(spark, data_root):
    base = os.path.join(data_root, "odd")
    events = read_table(spark, base, "track_events")
    tracks = read_table(spark, base, "tracks")
    for parts in (1, 13):
        shuffled = events.repartition(parts, F.rand(7))
        _same(charts.popular_tracks(shuffled, tracks), charts.popular_tracks(events, tracks))
        _same(users.user_top_tracks(shuffled), users.user_top_tracks(events))
        _same(similarity.similar_users(shuffled, heavy_listeners=20, per_track=5),
              similarity.similar_users(events))


def test_merged_endpoint_rollup_equals_direct_aggregate(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    api = read_table(spark, base, "api_requests")
    first, last = dt.date(2026, 3, 1), dt.date(2026, 3, 31)
    merged = rollups.merge_endpoint_rollup(rollups.daily_endpoint_rollup(api), first, last)
    day = F.to_date("timestamp")
    direct = (api.where((day >= F.lit(first)) & (day <= F.lit(last)))
              .groupBy("endpoint", "status_code").agg(
                  F.count(F.lit(1)).alias("requests"),
                  F.sum("response_time_ms").cast("long").alias("total_response_ms"),
                  F.max("response_time_ms").alias("max_response_ms"),
                  F.sum(F.coalesce("request_size", F.lit(0))).cast("long").alias("request_bytes"),
                  F.sum(F.coalesce("response_size", F.lit(0))).cast("long").alias("response_bytes"))
              .withColumn("avg_response_ms", F.col("total_response_ms") / F.col("requests")))
    _same(merged.select(*direct.columns), direct)
