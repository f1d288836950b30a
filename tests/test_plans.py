"""Multi-output runs: reruns add nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cadenza.operators import etl, ingest
from cadenza.plans import runs
from cadenza.sources import event_log
from cadenza.sources.tables import Tables


def test_upload_etl_second_run_adds_nothing(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    out = str(tmp_path / "etl")
    first = runs.hourly_upload_etl(t.objects, t.file_registry, t.users, out, "r1")
    staged = spark.read.parquet(first["staged"])
    assert staged.count() == etl.stage_uploads(t.objects, t.file_registry)[0].count()
    registry = spark.read.parquet(first["registry"])
    assert registry.select("file_path").distinct().count() == registry.count()
    assert registry.join(staged.select(F.col("s3_path").alias("file_path")), "file_path", "left_semi") \
        .where(F.col("status") != "processed").count() == 0
    second = runs.hourly_upload_etl(t.objects, registry, t.users, out, "r2",
                                    daily_stats=spark.read.parquet(first["daily_upload_stats"]))
    assert spark.read.parquet(second["staged"]).count() == 0
    assert spark.read.parquet(second["daily_upload_stats"]).count() == 1


def test_log_rerun_is_idempotent(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    stored, _ = ingest.ingest_track_events(t.track_events)
    root = str(tmp_path / "log")
    event_log.write_log(stored, root, "b1")
    event_log.write_log(stored, root, "b1")
    assert spark.read.parquet(root).count() == stored.count()


def test_catalog_snapshot_counts(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "odd"))
    counts = {r["table_name"]: r["row_count"] for r in
              runs.catalog_snapshot({"tracks": t.tracks, "users": t.users}, str(tmp_path / "snap"),
                                    dt.date(2026, 3, 31)).collect()}
    assert counts == {"tracks": t.tracks.count(), "users": t.users.count()}


def test_rollup_refresh_writes_few_files_for_many_dates(spark, data_root, tmp_path):
    t, root = Tables(spark, os.path.join(data_root, "sf0.01")), str(tmp_path)
    names = ("api_requests", "track_events", "search_events")
    rows = {n: getattr(t, n).repartition(8) for n in names}
    done = runs.rollup_refresh(spark, {n: f"{root}/logs/{n}" for n in names}, rows, f"{root}/rollups", "b0").collect()
    want = {rollup: build(rows[log]) for rollup, (log, build) in runs.ROLLUPS.items()}
    for r in done:
        assert (r["dates"], r["rows"]) == (want[r["rollup"]].select("date").distinct().count(), want[r["rollup"]].count())
        files = [f for _, _, found in os.walk(f"{root}/rollups/{r['rollup']}") for f in found if f.endswith(".parquet")]
        assert len(files) <= r["dates"] + 8
