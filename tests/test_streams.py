"""Streams equal their batch forms, however the input is split and restarted."""

import os

from pyspark.sql import functions as F

from cadenza.operators import ingest, rollups
from cadenza.sources.tables import read_table
from cadenza.streaming import streams


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _split_source(spark, data_root, tmp_path, parts=3):
    events = read_table(spark, os.path.join(data_root, "sf0.01"), "track_events")
    src = str(tmp_path / "src")
    chunks = events.withColumn("_p", F.abs(F.xxhash64("timestamp", "track_id")) % parts)
    paths = []
    for i in range(parts):
        p = os.path.join(src, f"part{i}")
        chunks.where(F.col("_p") == i).drop("_p").write.parquet(p)
        paths.append(p)
    return events, paths


def _land(spark, paths, dest):
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.makedirs(dest, exist_ok=True)
                os.link(os.path.join(p, f), os.path.join(dest, os.path.basename(p) + "-" + f))


def test_ingest_stream_survives_restart(spark, data_root, tmp_path):
    events, paths = _split_source(spark, data_root, tmp_path)
    landing = str(tmp_path / "landing")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, paths[:2], landing)
    streams.stream_ingest(streams.read_track_stream(spark, landing, 1), out, ckpt).awaitTermination()
    _land(spark, paths[2:], landing)
    streams.stream_ingest(streams.read_track_stream(spark, landing, 1), out, ckpt).awaitTermination()
    got = spark.read.parquet(os.path.join(out, "log")).drop("batch")
    want, quarantine = ingest.ingest_track_events(events)
    _same(got.select(*want.columns), want)
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == quarantine.count()


def test_rollup_and_dedup_streams_equal_batch(spark, data_root, tmp_path):
    events, paths = _split_source(spark, data_root, tmp_path)
    landing = str(tmp_path / "landing")
    _land(spark, paths, landing)
    out, ckpt = str(tmp_path / "r"), str(tmp_path / "rc")
    streams.stream_daily_rollups(streams.read_track_stream(spark, landing, 1), out, ckpt).awaitTermination()
    got = spark.read.parquet(os.path.join(out, "rollup")).drop("users_sketch")
    want = rollups.daily_track_rollup(events)
    _same(got.select(*want.columns), want)

    out, ckpt = str(tmp_path / "d"), str(tmp_path / "dc")
    streams.stream_dedup(streams.read_track_stream(spark, landing, 1), out, ckpt).awaitTermination()
    kept = spark.read.parquet(os.path.join(out, "kept"))
    keys = ["user_id", "track_id", "timestamp"]
    assert kept.count() == events.select(*keys).distinct().count()
    assert kept.groupBy(*keys).count().where("count > 1").count() == 0


def test_activity_stream_counts_late_rows(spark, data_root, tmp_path):
    events, paths = _split_source(spark, data_root, tmp_path, parts=2)
    landing = str(tmp_path / "landing")
    _land(spark, paths, landing)
    out, ckpt = str(tmp_path / "a"), str(tmp_path / "ac")
    streams.stream_activity(streams.read_track_stream(spark, landing, 1), out, ckpt).awaitTermination()
    got = spark.read.parquet(os.path.join(out, "windows")).drop("hour")
    _same(got, streams.hourly_activity(events))


def test_streams_write_few_files_for_many_dates(spark, data_root, tmp_path):
    """Each task holds few dates, so files do not grow with dates times tasks."""
    events = read_table(spark, os.path.join(data_root, "sf0.01"), "track_events")
    landing = str(tmp_path / "landing")
    events.repartition(8).write.parquet(landing)
    dates = events.select(F.to_date("timestamp")).distinct().count()
    out = str(tmp_path / "a")
    streams.stream_activity(streams.read_track_stream(spark, landing), out, str(tmp_path / "ac")).awaitTermination()
    for table in ("staged", "windows"):
        files = [f for _, _, names in os.walk(os.path.join(out, table)) for f in names if f.endswith(".parquet")]
        assert len(files) <= dates + 8
