"""Streams that add to stored results: many batches, restarts and repeated batches equal one count over everything."""

import datetime as dt
import os
import random

import pytest

from cadenza.jobs import streams as jobs
from cadenza.operators import sliding
from cadenza.operators.rollups import daily_endpoint_rollup, daily_search_rollup
from cadenza.sources.event_log import write_batch
from cadenza.sources.tables import Tables
from cadenza.streaming import running
from tests.oracle import rows_of_spark


@pytest.fixture
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def arrive(rows, folder, part):
    """Put one part of the rows into a growing source folder."""
    rows.where(f"pmod(xxhash64(timestamp, user_id), 3) = {part}").coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("name,start,table,rollup", [
    ("api_requests", running.stream_endpoint_rollup, running.endpoint_table, daily_endpoint_rollup),
    ("search_events", running.stream_search_rollup, running.search_table, daily_search_rollup)])
def test_rollups_grow_by_batches_and_restarts(spark, small, tmp_path, name, start, table, rollup):
    rows = getattr(Tables(spark, small), name)
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    for part in range(3):
        arrive(rows, source, part)
        start(jobs.read_stream(spark, source, name, 1), out, str(tmp_path / "checkpoint")).awaitTermination()
    stored = table(spark, out).read().drop("day")
    assert len(table(spark, out).versions()) == 3
    assert rows_of_spark(stored) == rows_of_spark(rollup(rows).select(*stored.columns))


def test_a_repeated_batch_counts_once_and_other_days_stay(spark, tmp_path):
    part = spark.sql("select date'2026-01-05' as date, 'q' as query, 'all' as search_type, 2L as searches, 7L as total_results, 1L as unique_users")
    table = running.search_table(spark, str(tmp_path))
    running.add_to_days(table, part, ["date", "query", "search_type"], 0)
    first = table.folders()
    for epoch in (0, 1, 1, 0):
        running.add_to_days(table, part.selectExpr("date_add(date, 1) as date", "* except (date)"), ["date", "query", "search_type"], epoch)
    running.add_to_days(table, part.limit(0), ["date", "query", "search_type"], 2)
    assert table.folders()[20260105] == first[20260105]
    assert sorted(r.searches for r in table.read().collect()) == [2, 2]


def plain_windows(events, minutes, slide):
    found = {}
    for time, user in events:
        minute = int(time.timestamp()) // 60
        for start in range((minute // slide) * slide, minute - minutes, -slide):
            found.setdefault(start, []).append(user or 0)
    return {start: (len(users), len(set(users))) for start, users in found.items()}


@pytest.mark.parametrize("minutes,slide", [(60, 15), (45, 10), (1440, 7), (1, 1), (5, 30), (90, 1440)])
def test_windows_equal_a_plain_count(spark, tmp_path, minutes, slide):
    rng = random.Random(minutes)
    midnight = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
    times = [midnight + dt.timedelta(seconds=rng.choice([rng.randint(-9000, 9000), rng.randint(-300000, 300000)])) for _ in range(300)]
    events = [(t, rng.choice([None, 0, 1, 2, 3, 4])) for t in [*times, midnight, midnight, midnight - dt.timedelta(days=500)]]
    rows = spark.createDataFrame(events, "timestamp timestamp, user_id long")
    # A user stands in the panes of several batches.
    for batch in range(2):
        write_batch(sliding.panes(rows.where(f"second(timestamp) % 2 = {batch}"), minutes, slide), str(tmp_path), f"{batch}", "day")
    found = sliding.windows(spark.read.parquet(str(tmp_path)), minutes, slide).collect()
    assert {int(r.window_start.timestamp()) // 60: (r.total_actions, r.active_users) for r in found} == plain_windows(events, minutes, slide)
    assert len(found) == len({r.window_start for r in found})
    assert all((r.window_end - r.window_start).total_seconds() == 60 * minutes for r in found)


def test_windows_grow_by_batches_and_restarts(spark, small, tmp_path):
    events = Tables(spark, small).track_events
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    for part in range(3):
        arrive(events, source, part)
        stream = jobs.read_stream(spark, source, "track_events", 1)
        running.stream_sliding_activity(stream, out, str(tmp_path / "checkpoint")).awaitTermination()
    whole = sliding.windows(sliding.panes(events, 60, 15), 60, 15)
    stored = spark.read.parquet(out + "/windows").select(*whole.columns)
    assert rows_of_spark(stored) == rows_of_spark(whole)
