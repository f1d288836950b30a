"""Listings, lookups, cover uploads and user relations on small rows made for each test."""

import datetime as dt
import hashlib

from cadenza.operators import catalog, maintenance, provider
from cadenza.plans import changes
from cadenza.sources.listing import list_objects


def test_listing_reads_names_sizes_and_times_only(spark, tmp_path):
    for name, size in (("users/1/a b.mp3", 3), ("users/1/é.txt", 1), ("empty.mp3", 0), ("top.wav", 5)):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    found = list_objects(spark, str(tmp_path), "audio-tracks")
    assert {(r.bucket, r.key): r.size for r in found.collect()} == {
        ("audio-tracks", "users/1/a b.mp3"): 3, ("audio-tracks", "users/1/é.txt"): 1, ("audio-tracks", "top.wav"): 5}
    assert "content" not in found._jdf.queryExecution().executedPlan().toString().replace("recursiveFileLookup", "")


def test_albums_are_found_by_exact_title_and_artist(spark):
    albums = spark.createDataFrame([(1, "Blue", 7), (2, "Blue", 7), (3, "Red", None)], "id long, title string, artist_id long")
    requests = spark.createDataFrame([(1, "Blue", 7), (2, "blue", 7), (3, "Blue", 8), (4, "Red", None), (5, "Blue", 7)],
                                     "import_id long, title string, artist_id long")
    found = sorted((r.import_id, r.album_id or 0) for r in catalog.album_lookup(requests, albums).collect())
    assert found == [(1, 1), (1, 2), (2, 0), (3, 0), (4, 0), (5, 1), (5, 2)]


def test_cover_uploads(spark):
    day = dt.datetime(2026, 2, 3, 23, 30, tzinfo=dt.timezone.utc)
    big = b"x" * (maintenance.COVER_BYTES + 1)
    rows = [(1, 5, 6, "a b.png", "image/png", b"pic", day), (2, 0, 6, "c.gif", "image/gif", b"", day), (3, 5, None, "d", None, big, day),
            (4, 0, None, "e", "image/webp", big, day), (5, 0, None, "f", "image/webp", big[1:], day), (6, None, None, "g", "image/jpg", b"", day)]
    uploads = spark.createDataFrame(rows, "upload_id long, track_id long, album_id long, filename string, content_type string, content binary, uploaded_at timestamp")
    found = {r.upload_id: r for r in maintenance.cover_uploads(uploads).collect()}
    digest = hashlib.md5(b"pic").hexdigest()[:8]
    assert (found[1].key, found[1].reason, found[1].file_hash) == (f"tracks/5/2026/02/03/{digest}_a b.png", None, digest)
    assert found[2].key == "albums/6/2026/02/03/d41d8cd9_c.gif"
    assert [found[i].reason for i in range(3, 7)] == ["bad_type", "too_large", "no_owner", "bad_type"]
    assert all(found[i].key is None and found[i].file_hash is None for i in range(3, 7))


def test_user_relations(spark):
    users = spark.sql("select id, 'u' || id as username, 'e' as email, 'listener' as role from range(1, 3)")
    artists = spark.sql("select * from values (9L, 1L), (8L, 1L), (7L, null) t(id, user_id)")
    playlists = spark.sql("select 3L as id, 1L as user_id, 'mix' as name, true as is_public")
    ratings = spark.sql("select 4L as id, 1L as user_id, 2L as genre_id, null::long as artist_id, 0.5d as preference_score")
    one, two = catalog.user_relations(users, artists, playlists, ratings).orderBy("user_id").collect()
    assert one.artist_profile_id == 8 and one.artist_ids == [8, 9] and one.playlists[0].name == "mix" and one.preferences[0].genre_id == 2
    assert two.artist_profile_id is None and two.artist_ids == two.playlists == two.preferences == []


def payload_rows(spark, *rows):
    return spark.createDataFrame([(i, k, dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc), p) for i, k, day, p in rows],
                                 "provider_id string, kind string, landed_at timestamp, payload string")


def test_provider_values_replace_stored_ones_field_by_field(spark, tmp_path):
    """Tracks and payloads made up for the test."""
    tracks = spark.sql("""select * from values
        (1L, 'a', 'Old', 5, false, 'url', 1.0d, 0.1d, 0.2d, 0.3d, 'kept'), (2L, 'a', 'Twin', 6, true, null, null, null, null, null, 'kept'),
        (3L, null, 'None', 7, true, null, null, null, null, null, 'kept'), (4L, 'A', 'Case', 8, true, null, null, null, null, null, 'kept')
        t(id, provider_id, title, popularity, explicit, preview_url, tempo, energy, valence, danceability, more)""")
    payloads = payload_rows(
        spark, ("a", "track", 1, '{"name": "First", "popularity": 1}'), ("a", "track", 2, '{"name": "Caf\\u00e9", "popularity": "9", "explicit": null}'),
        ("a", "track", 2, '{"name": "Bar", "popularity": 3}'), ("a", "track", 3, '{"name": "cut'), ("a", "audio_features", 1, '{"tempo": 120, "energy": true}'),
        ("b", "track", 1, '{"name": "New", "popularity": 300, "preview_url": "p"}'), ("b", "track", 1, '{"name": "New", "popularity": 300, "preview_url": "p"}'),
        ("c", "track", 1, '{"name": "x"} trailing'), ("c", "track", 1, '[{"name": "x"}]'), ("c", "track", 1, '{"name": "x"}]'), ("d", "other", 1, "{}"))
    found = {(r.provider_id, r.track_id): r for r in changes.sync_provider_tracks(payloads, tracks, str(tmp_path / "1")).collect()}
    assert set(found) == {("a", 1), ("a", 2), ("b", None), ("d", None)}
    first, twin, new = found["a", 1], found["a", 2], found["b", None]
    assert (first.title, first.popularity, first.explicit, first.preview_url, first.tempo, first.energy) == ("Café", 5, False, "url", 120.0, 0.1)
    assert (twin.title, twin.popularity, twin.tempo, twin.energy) == ("Café", 6, 120.0, None)
    assert (new.title, new.popularity, new.preview_url, new.explicit) == ("New", 300, "p", None)
    after = spark.read.parquet(str(tmp_path / "1" / "tracks"))
    assert after.columns == tracks.columns and after.count() == 4 and {r.title for r in after.where("id > 2").collect()} == {"None", "Case"}
    assert spark.read.parquet(str(tmp_path / "1" / "quarantined")).count() == 4
    changes.sync_provider_tracks(payloads, after, str(tmp_path / "2"))
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "2" / "tracks")).collect()), key=str) == sorted(map(tuple, after.collect()), key=str)


def test_no_payloads_change_nothing(spark):
    whole, others = provider.split_payloads(payload_rows(spark))
    assert provider.latest_details(whole).isEmpty() and others.isEmpty()
