"""Hand-worked cases of rows that are easily lost, refused or miscounted."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadenza.operators import etl, history, ingest, maintenance
from cadenza.plans import runs
from cadenza.sources.tables import Tables


def test_upload_run_covers_every_staged_file_and_repeats_cleanly(spark, data_root, tmp_path):
    t = Tables(spark, f"{data_root}/sf0.01")
    first = runs.hourly_upload_etl(t.objects, t.file_registry, t.users, str(tmp_path), "a")
    read = spark.read.parquet
    staged = read(first["staged"]).count()
    assert staged > 0
    assert read(first["upload_events"]).count() == read(first["documents"]).count() == staged
    second = runs.hourly_upload_etl(t.objects, read(first["registry"]), t.users, str(tmp_path), "b",
                                    daily_stats=read(first["daily_upload_stats"]))
    assert read(second["staged"]).count() == read(second["upload_events"]).count() == 0
    same = [c for c in read(first["daily_upload_stats"]).columns if c != "updated_at"]
    assert read(second["daily_upload_stats"]).select(same).collect() == read(first["daily_upload_stats"]).select(same).collect()


def test_upsert_inserts_whole_rows(spark):
    current = spark.createDataFrame([(1, 5, 7)], "k int, a int, b int")
    new = spark.createDataFrame([(1, 6, 0), (2, 8, 9)], "k int, a int, b int")
    assert sorted(map(tuple, runs.upsert_by_key(current, new, ["k"], ["a"]).collect())) == [(1, 6, 7), (2, 8, 9)]


def test_many_blank_artist_requests_settle_together(spark):
    # Made-up sign-ups that all share one address.
    rows = [(i, f"user{i}", "same@example.com", "artist", "\t" if i < 200 else "Band") for i in range(202)]
    requests = spark.createDataFrame(rows, "request_id long, username string, email string, role string, artist_name string")
    users = spark.createDataFrame([], "email string, username string")
    outcome = dict(maintenance.register_users(requests, users)["outcome"].groupBy("outcome").count().collect())
    assert outcome == {"artist_name_required": 200, "created": 1, "email_taken": 1}


def test_first_metadata_entry_is_kept_with_its_value(spark):
    raw = spark.createDataFrame([(dt.datetime(2026, 1, 2), 1, "track_upload", 3, '{"title":"A b","x":"y"}'),
                                 (dt.datetime(2026, 1, 2), 1, "track_upload", 3, None)],
                                "timestamp timestamp, artist_id long, action string, target_id long, metadata_json string")
    found = ingest.ingest_artist_events(raw).select("metadata_key", "metadata_value").collect()
    assert sorted(map(tuple, found)) == [("", ""), ("title", "A b")]


def test_huge_duration_counts_as_none(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    staged, _ = etl.stage_uploads(t.objects, t.file_registry)
    huge = staged.withColumn("metadata", F.create_map(F.lit("duration"), F.lit("9223372036854775807")))
    assert {r.duration_played_ms for r in etl.upload_events(huge, hours=None).collect()} == {0}


def test_no_months_before_the_first_user(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    assert history.monthly_user_stats(t.users, t.listening_history, "1999-01-01 00:00:00").count() == 0


def test_cluster_needs_a_shared_checkpoint_folder(monkeypatch):
    from types import SimpleNamespace

    from cadenza.session import checkpoint_root

    none = SimpleNamespace(get=lambda *_: None)
    cluster = SimpleNamespace(conf=none, sparkContext=SimpleNamespace(master="yarn", getConf=lambda: none))
    with pytest.raises(ValueError, match="share"):
        checkpoint_root(cluster)
