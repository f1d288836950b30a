"""What the batch jobs write: logs by month, rejects, rollups, next snapshots, and reruns."""

import os

import pytest
from pyspark.sql import functions as F

from cadenza.jobs import catalog, history, pipelines
from cadenza.plans import changes
from cadenza.sources.outputs import land
from cadenza.sources.tables import Tables


@pytest.fixture
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_a_batch_landed_again_leaves_the_log_unchanged(spark, small, tmp_path):
    for job in (pipelines.track_event_ingest, pipelines.api_request_ingest, pipelines.listen_enrichment):
        out = str(tmp_path / job.__name__)
        first = job(spark, small, out=out).count()
        assert job(spark, small, out=out).count() == first
        log = spark.read.parquet(out + "/log")
        assert log.count() == first > 0
        assert log.where(F.year("timestamp") * 100 + F.month("timestamp") != F.col("month")).isEmpty()


def test_rejects_are_written_and_batches_add_up(spark, tmp_path):
    rows = spark.sql("select timestamp'2026-01-05 01:00:00' as timestamp, 1L as n union all select null, 2L")
    bad = spark.sql("select 3L as n, 'negative' as reason")
    out = str(tmp_path)
    assert land(rows, out, "a", bad).count() == 2
    assert land(rows.limit(0), out, "b", bad.limit(0)).count() == 0
    assert land(rows, out, "c").count() == 2
    assert spark.read.parquet(out + "/log").count() == 4
    assert [r.reason for r in spark.read.parquet(out + "/rejected").collect()] == ["negative"]


def test_rollups_are_stored_by_month(spark, small, tmp_path):
    rows = pipelines.daily_track_rollup(spark, small, out=str(tmp_path / "tracks"))
    stored = spark.read.parquet(str(tmp_path / "tracks"))
    assert "users_sketch" not in rows.columns
    near = stored.where(F.abs(F.hll_sketch_estimate("users_sketch") - F.col("unique_users")) <= 0.05 * F.col("unique_users"))
    assert near.count() == stored.count() == rows.count()
    assert stored.where(F.date_format("date", "yyyyMM").cast("int") != F.col("month")).isEmpty()


def test_valid_and_rejected_records_are_the_whole_tables(spark, small, tmp_path):
    rejected = catalog.validate_records(spark, small, out=str(tmp_path / "v"))
    kept = sum(spark.read.parquet(str(tmp_path / "v" / n)).count() for n in ("tracks", "users", "listening_history"))
    tables = Tables(spark, small)
    assert kept + rejected.count() == tables.tracks.count() + tables.users.count() + tables.listening_history.count()


def test_accepted_imports_become_tracks(spark, small, tmp_path):
    """Requests made up for the test: one that can be stored and one by an unknown artist."""
    t = Tables(spark, small)
    artist = t.artists.select("id").first()[0]
    requests = spark.createDataFrame(
        [(1, "file", "A new song", artist, "a.mp3"), (2, "file", "Another", -5, "b.mp3")],
        "request_id long, mode string, title string, artist_id long, filename string").selectExpr(
        "*", "null::long as album_id", "null::long as genre_id", "null::int as http_status", "null::string as content_type")
    outcome = changes.import_tracks(requests, t.tracks, t.artists, t.albums, t.genres, str(tmp_path))
    assert {r.request_id: r.outcome for r in outcome.collect()} == {1: "accepted", 2: "unknown_artist"}
    new = spark.read.parquet(str(tmp_path / "new_tracks")).collect()
    assert [(r.title, r.artist_id, r.popularity) for r in new] == [("A new song", artist, 0)]
    assert t.tracks.where(F.col("id") == new[0].id).isEmpty()


def test_registered_users_and_artists_are_stored(spark, small, tmp_path):
    """Sign-ups made up for the test."""
    requests = spark.createDataFrame([(1, "zoe_n", "zoe@n.example", "artist", "Zoe"), (2, "zoe_n", "z@n.example", "listener", None)],
                                     "request_id long, username string, email string, role string, artist_name string")
    outcome = changes.register(requests, Tables(spark, small).users, str(tmp_path))
    assert {r.request_id: r.outcome for r in outcome.collect()} == {1: "created", 2: "username_taken"}
    user = spark.read.parquet(str(tmp_path / "new_users")).collect()
    artist = spark.read.parquet(str(tmp_path / "new_artists")).collect()
    assert [(u.username, u.id) for u in user] == [("zoe_n", artist[0].user_id)]


def test_stored_months_and_days_are_renewed_by_key(spark, small, tmp_path):
    first = history.monthly_user_stats(spark, small, "2025-12-31 23:59:59", out=str(tmp_path / "a"))
    second = history.monthly_user_stats(spark, small, current=str(tmp_path / "a" / "monthly_user_stats"))
    assert second.count() == second.select("month_key").distinct().count() == first.count() + 3
    day = pipelines.daily_upload_stats(spark, small, out=str(tmp_path / "d1"))
    again = pipelines.daily_upload_stats(spark, small, current=str(tmp_path / "d1" / "daily_upload_stats"), out=str(tmp_path / "d2"))
    assert again.collect() == day.collect()
    assert spark.read.parquet(str(tmp_path / "d2" / "daily_upload_stats")).count() == 1


def test_monitoring_writes_its_record_and_plans(spark, small, tmp_path):
    record = pipelines.system_monitoring_run(spark, small, metrics_log=str(tmp_path / "metrics"), out=str(tmp_path / "run"))
    assert spark.read.json(str(tmp_path / "metrics")).first().total_users == record.first().total_users
    logs = spark.read.parquet(str(tmp_path / "run" / "retention")).where("log = 'track_events'")
    assert logs.agg(F.sum(F.col("kept_rows") + F.col("expired_rows"))).first()[0] == record.first().total_track_events
