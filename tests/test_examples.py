"""Hand-worked cases on small made-up rows (the values are invented for the tests)."""

import datetime as dt

from cadenza.operators import behavior, catalog, charts, etl, ingest
from cadenza.sources.tables import ALBUMS, OBJECTS, TRACK_EVENTS, TRACKS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 30, 12, 0, tzinfo=UTC)


def _events(spark, rows):
    full = []
    for r in rows:
        base = dict(timestamp=T0, track_id=1, artist_id=1, user_id=1, action="play", duration_played_ms=1000,
                    track_position_ms=0, platform="web", device_type="phone", location="US", session_id="s1")
        base.update(r)
        full.append(tuple(base[f.name] for f in TRACK_EVENTS.fields))
    return spark.createDataFrame(full, TRACK_EVENTS)


def test_quality_check_example(spark):
    ev = _events(spark, [
        {}, {"user_id": None}, {"duration_played_ms": -10, "timestamp": T0 + dt.timedelta(minutes=1)},
        {"timestamp": dt.datetime(2020, 1, 1, tzinfo=UTC)}, {}])
    r = behavior.event_quality_check(ev).first()
    assert (r.total_rows, r.null_user, r.negative_duration, r.too_old, r.repeat, r.valid_rows, r.score) == \
        (5, 1, 1, 1, 1, 1, 0.2)


def test_track_reach_example(spark):
    ev = _events(spark, [
        dict(user_id=1, track_id=1, duration_played_ms=180_000, platform="web", location="US"),
        dict(user_id=2, track_id=1, duration_played_ms=150_000, platform="mobile", location="UK"),
        dict(user_id=1, track_id=2, action="skip", duration_played_ms=45_000, platform="web", location="US")])
    got = {r.track_id: tuple(r)[1:] for r in behavior.track_reach(ev).collect()}
    assert got == {1: (2, 330_000, 2, 2, 2), 2: (1, 45_000, 1, 1, 1)}


def test_behavior_profile_example(spark):
    # One user over seven days: 3 web sessions of 15 events on weekdays, 5 mobile sessions of
    # 23 on weekend days; every third event a 60 s skip, the rest 240 s plays.
    rows, n = [], 0
    for day in range(7):
        weekend = day >= 5
        for sess in range(5 if weekend else 3):
            for i in range(23 if weekend else 15):
                skip = n % 3 == 0
                rows.append(dict(timestamp=dt.datetime(2026, 3, 2 + day, 8, tzinfo=UTC) + dt.timedelta(minutes=n),
                                 user_id=7, track_id=1 + n % 9, action="skip" if skip else "play",
                                 duration_played_ms=60_000 if skip else 240_000,
                                 platform="mobile" if weekend else "web", session_id=f"d{day}s{sess}"))
                n += 1
    r = behavior.user_behavior_profile(_events(spark, rows)).first()
    assert (r.events, r.sessions, r.events_per_session, r.platform) == (455, 25, 18.2, "mobile")
    assert r.long_play_share == round(303 / 455, 4)
    assert len(r.top_track_ids) == 5


def test_album_stats_integer_mean(spark):
    tracks = spark.createDataFrame(
        [tuple({"id": i, "title": "t", "artist_id": 1, "album_id": 5, "duration_ms": d,
                "created_at": T0}.get(f.name) for f in TRACKS.fields) for i, d in [(1, 1000), (2, 2001), (3, None)]],
        TRACKS)
    albums = spark.createDataFrame([(5, "a", 1, None, None, None, T0), (6, "b", 1, None, None, None, T0)], ALBUMS)
    got = {r.album_id: tuple(r)[1:] for r in catalog.album_stats(albums, tracks).collect()}
    assert got == {5: (3, 3001, 1000), 6: (0, 0, 0)}


def test_ingest_defaults_and_quarantine(spark):
    ev = _events(spark, [
        dict(user_id=None, artist_id=None, platform=None, location=None, session_id=None, device_type=None),
        dict(duration_played_ms=-5), dict(track_position_ms=-1), dict(action="PLAY ")])
    stored, quarantine = ingest.ingest_track_events(ev)
    rows = stored.collect()
    assert len(rows) == 2
    first = [r for r in rows if r.action == "play"][0]
    assert (first.user_id, first.artist_id, first.platform, first.device_type, first.location, first.session_id,
            first.month) == (0, 0, "web", "unknown", "", "", 202603)
    assert sorted(r.reason for r in quarantine.collect()) == ["negative_duration", "negative_position"]
    assert [r.action for r in rows if r.action != "play"] == ["PLAY "]


def test_fastest_growing_day_period_is_empty(spark):
    ev = _events(spark, [dict(timestamp=dt.datetime(2026, 3, 31, 23, 59, 59, tzinfo=UTC))] * 5)
    assert charts.fastest_growing(ev, period="day").count() == 0


def test_storage_stats_lists_empty_buckets(spark):
    objs = spark.createDataFrame([("audio-tracks", "a.mp3", 1_048_576, T0, "audio/mpeg", {}),
                                  ("archive", "x", 10, T0, None, {})], OBJECTS)
    got = {r.bucket: (r.objects, r.bytes, r.mib) for r in etl.storage_stats(objs).collect()}
    assert got == {"audio-tracks": (1, 1_048_576, 1.0), "cover-images": (0, 0, 0.0), "user-avatars": (0, 0, 0.0),
                   "temp-files": (0, 0, 0.0), "archive": (1, 10, 0.0), None: (2, 1_048_586, 1.0)}


def test_stage_uploads_rejects_bad_uploader(spark):
    objs = spark.createDataFrame([
        ("audio-tracks", "users/1/2026/03/31/ab_a.mp3", 5, T0, "audio/mpeg", {"user-id": " 12 "}),
        ("audio-tracks", "users/1/2026/03/31/ab_b.mp3", 5, T0, "audio/mpeg", {"user-id": "u12"}),
        ("audio-tracks", "users/1/2026/03/31/ab_c.MP3", 5, T0, "audio/mpeg", {}),
        ("audio-tracks", "users/1/2026/03/31/ab_d.flac", 5, T0, None, {"original-filename": "d.flac"})], OBJECTS)
    registry = spark.createDataFrame([], "id long, file_path string, status string")
    staged, rejects = etl.stage_uploads(objs, registry)
    got = {r.s3_path.split("/")[-1]: (r.upload_user_id, r.original_filename) for r in staged.collect()}
    assert got == {"ab_a.mp3": (12, "ab_a.mp3"), "ab_d.flac": (None, "d.flac")}
    assert [r.reason for r in rejects.collect()] == ["bad_user_id"]
