"""Approximate counts stay within 5%; nested user reports agree with their parts."""

import os

from pyspark.sql import functions as F

from cadenza.jobs import charts as jc
from cadenza.jobs import pipelines as jp
from cadenza.jobs import users as ju


def test_approx_active_users_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    for minutes in (60, 1440):
        approx = jc.approx_active_users(spark, base, minutes=minutes).first()
        exact = jc.active_users(spark, base, minutes=minutes).first()
        assert approx.total_actions == exact.total_actions
        assert abs(approx.active_users - exact.active_users) <= 0.05 * max(exact.active_users, 1)


def test_approx_track_listeners_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    approx = jp.approx_track_listeners(spark, base)
    events = spark.read.parquet(os.path.join(base, "track_events.parquet"))
    exact = (events.where((F.col("action") == "play") & (F.col("timestamp") >= F.lit("2026-03-02 00:00:00").cast("timestamp"))
                          & (F.col("timestamp") <= F.lit("2026-03-31 23:59:59").cast("timestamp")))
             .groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"),
                                      F.countDistinct(F.coalesce("user_id", F.lit(0))).alias("listeners")))
    got = {r.track_id: (r.plays, r.listeners) for r in approx.collect()}
    want = {r.track_id: (r.plays, r.listeners) for r in exact.collect()}
    assert set(got) == set(want)
    for k, (plays, listeners) in want.items():
        assert got[k][0] == plays
        assert abs(got[k][1] - listeners) <= 0.05 * listeners


def test_user_report_and_bundle_agree_with_parts(spark, data_root):
    base = os.path.join(data_root, "odd")
    report = {r.user_id: r for r in ju.user_report(spark, base).collect()}
    history = ju.user_search_history(spark, base).groupBy("user_id").count().collect()
    for r in history:
        assert report[r.user_id].recent_searches == r["count"] <= 50
    for r in report.values():
        shares = [x.share_of_top for x in r.top_tracks]
        assert shares == sorted(shares, reverse=True) and (not shares or shares[0] == 100.0)
    bundle = ju.user_analytics_bundle(spark, base)
    stats = {r.user_id: r for r in ju.user_activity_stats(spark, base).collect()}
    for r in bundle.collect():
        assert r.activity.total_events == stats[r.user_id].total_events
        assert len(r.timeline) == 30
        assert r.search_history is None or len(r.search_history) <= 50
