"""Versioned and keyed tables, and the jobs that keep their data in them."""

import os

import pytest
from pyspark.sql import functions as F

from cadenza.jobs import pipelines
from cadenza.plans import runs
from cadenza.sources.tables import Tables
from cadenza.sources.versioned import KeyedTable, VersionConflict, VersionedTable


def numbers(spark, *rows):
    return spark.createDataFrame(list(rows), "month int, n long")


def content(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    rows = numbers(spark, (1, 10), (1, 11), (2, 20), (3, 30))
    table = VersionedTable(spark, str(tmp_path / "t"), rows.schema, "month")
    assert table.read().isEmpty() and table.unused_folders() == []
    table.append(rows)
    return table


def test_partitions_are_replaced_and_dropped(spark, table):
    old = table.read()
    table.replace([1, 2], numbers(spark, (1, 12)))
    assert content(table.read()) == [(1, 12), (3, 30)]
    assert content(table.read([3, 9])) == [(3, 30)]
    assert content(old) == content(table.read(version=1)) == [(1, 10), (1, 11), (2, 20), (3, 30)]
    table.append(numbers(spark, (3, 31)))
    table.replace([1])
    assert content(table.read()) == [(3, 30), (3, 31)]
    assert len(table.unused_folders()) == 3 and not any("month=3" in f for f in table.unused_folders())
    assert len(table.unused_folders(keep=4)) == 0


def test_a_stopped_or_overtaken_run_changes_nothing(spark, table, monkeypatch):
    failing = numbers(spark, (1, 0)).withColumn("n", F.raise_error(F.lit("stop")).cast("long"))
    with pytest.raises(Exception, match="stop"):
        table.replace([1], failing)
    assert content(table.read([1])) == [(1, 10), (1, 11)]
    # Another writer publishes version 2 after this one has looked for the latest.
    table.append(numbers(spark, (4, 40)))
    monkeypatch.setattr(table, "versions", lambda: [1])
    with pytest.raises(VersionConflict):
        table.replace([1])
    monkeypatch.undo()
    assert table.versions() == [1, 2] and len(table.read().collect()) == 5


def test_merges_touch_only_their_buckets(spark, tmp_path):
    rows = spark.sql("select cast(id as string) as path, 'a' as text, map('k', 'v') as more from range(20)")
    table = KeyedTable(spark, str(tmp_path), rows.schema, "path", buckets=8)
    table.merge(rows.union(rows))
    before = table.table.folders()
    table.merge(spark.sql("select * from values ('3', 'b', map()), (null, 'c', map()) t(path, text, more)"))
    table.merge(spark.sql("select * from values (null, 'd', map()) t(path, text, more)"))
    table.merge(rows.limit(0))
    stored = {r.path: r.text for r in table.read().collect()}
    assert table.read().count() == 21 and stored["3"] == "b" and stored[None] == "d" and stored["4"] == "a"
    assert sum(before[b] != names for b, names in table.table.folders().items()) <= 2


@pytest.fixture
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_retention_removes_expired_rows_and_leaves_other_months(spark, small, tmp_path):
    events = Tables(spark, small).track_events
    log = runs.stored_log(events, str(tmp_path / "log"))
    before, total = log.folders(), log.read().count()
    actions = runs.apply_retention(log, "2026-02-10 12:00:00", 1).collect()
    done = {r.month: r.action for r in actions}
    assert {"keep", "drop"} <= set(done.values())
    for month, names in before.items():
        assert (log.folders().get(month) == names) == (done[month] == "keep")
    kept = log.read()
    assert kept.count() == total - sum(r.expired_rows for r in actions) == sum(r.kept_rows for r in actions) < total
    assert kept.where("timestamp < '2025-02-11'").isEmpty()
    assert content(kept.drop("month")) == content(events.where("timestamp >= '2025-02-11'"))
    again = runs.apply_retention(log, "2026-02-10 12:00:00", 1)
    assert again.where("expired_rows > 0").isEmpty() and len(log.versions()) == 2


def test_the_month_of_the_limit_is_written_anew(spark, tmp_path):
    rows = spark.sql("select timestamp(t) as timestamp, n from values ('2024-01-10', 1), ('2024-01-11', 2), ('2023-12-31', 3), (null, 4) v(t, n)")
    log = runs.stored_log(rows, str(tmp_path))
    actions = {r.month: r.action for r in runs.apply_retention(log, "2026-01-10 00:00:00", 2).collect()}
    assert actions == {0: "keep", 202312: "drop", 202401: "rewrite"}
    assert sorted(r.n for r in log.read().collect()) == [2, 4]


def test_monitoring_applies_the_retention(spark, small, tmp_path):
    out = {name: str(tmp_path / name) for name in ("logs", "metrics_log")}
    pipelines.system_monitoring_run(spark, small, "2027-02-10 12:00:00", out=str(tmp_path / "1"), **out)
    first = {r.log: r for r in spark.read.parquet(str(tmp_path / "1" / "retention")).collect()}
    assert first["track_events"].expired_rows > 0
    assert all(r.expired_rows == 0 for r in pipelines.event_retention(spark, small, "2027-02-10 12:00:00", out["logs"]).collect())


def test_uploads_stand_once_after_overlapping_runs(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    for job in (pipelines.upload_events, pipelines.upload_search_documents):
        out = str(tmp_path / job.__name__)
        early = job(spark, folder, "2026-03-31 23:00:00", out)
        n_early = early.count()
        late = job(spark, folder, out=out)
        keys = {r.s3_path for r in early.select("s3_path").union(late.select("s3_path")).collect()}
        assert 0 < n_early and content(late.select("s3_path")) == content(job(spark, folder, out=out).select("s3_path"))
        stored = KeyedTable(spark, out, late.schema, "s3_path").read()
        assert stored.count() == len(keys) == stored.select("s3_path").distinct().count()
