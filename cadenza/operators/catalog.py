"""Catalog queries over tracks, artists, albums, genres and users.

Per-request lookups of the service become set-based jobs: paging, top-k and
per-parent listings run for every parent at once. Rankings always end with
ascending ids, and descending release dates put NULLs first (the order the
service's store returns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.frames import attach, stored_rows
from cadenza.functions.ranking import top_k, top_k_per_group


def _page_start(ids: DataFrame, skip: int, ranges: int, most: int) -> tuple[int | None, int]:
    """An id that starts shortly before a position, and how many rows come before it.

    Rows are counted per range of ids, then within the range that holds the
    position, until at most ``most`` rows or one id are left in it. Only the
    counts of ``ranges`` ranges reach the driver.
    """
    low, high, before = ids.agg(F.min("id"), F.max("id"), F.count_if(F.col("id").isNull())).first()
    if low is None or skip < before:
        return None, 0
    while low < high:
        width = (high - low) // ranges + 1
        counts = (ids.where(F.col("id").between(low, high))
                  .groupBy((F.col("id") - F.pmod("id", F.lit(width))).alias("start")).count().orderBy("start").collect())
        for start, count in counts:
            if before + count > skip:
                break
            before += count
        else:
            before -= count  # past the end: the last range
        low, high = max(low, start), min(high, start + width - 1)
        if count <= most:
            break
    return low, before


def catalog_page(table: DataFrame, skip: int = 0, limit: int = 100, ranges: int = 1000, most: int = 10_000) -> DataFrame:
    """Positions ``skip + 1 .. skip + limit`` of a table in id order, rows without an id first.

    A later page is first located by counting rows per range of ids (see
    ``_page_start``), so that the rows before it are neither sorted nor
    gathered.
    """
    if skip < 0 or limit < 0:
        raise ValueError("skip and limit must not be negative")
    ids, offset = table.select("id"), skip
    if skip:
        low, before = _page_start(ids, skip, ranges, most)
        if low is not None:
            ids, offset = ids.where(F.col("id") >= low), skip - before
    page = ids.orderBy("id").offset(offset).limit(limit)
    return page.select((F.row_number().over(Window.orderBy("id")) + F.lit(skip)).cast("long")
                       .alias("position"), "id")


CATALOG_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS position, id
FROM tracks ORDER BY id LIMIT 100
"""


def _details(tracks: DataFrame, artists: DataFrame, albums: DataFrame, genres: DataFrame) -> DataFrame:
    return (tracks.select(F.col("id").alias("track_id"), "title", "duration_ms", "popularity",
                          "artist_id", "album_id", "genre_id")
            .join(artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name"),
                                 F.col("image_url").alias("artist_image_url")), "artist_id", "left")
            .join(albums.select(F.col("id").alias("album_id"), F.col("title").alias("album_title"),
                                F.col("cover_image_url").alias("album_cover_url")), "album_id", "left")
            .join(genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre_name")),
                  "genre_id", "left"))


def track_details(tracks: DataFrame, artists: DataFrame, albums: DataFrame,
                  genres: DataFrame) -> DataFrame:
    """Every track with artist name and image, album title and cover, genre name."""
    return _details(tracks, artists, albums, genres).select(
        "track_id", "title", "duration_ms", "popularity", "artist_id", "artist_name",
        "artist_image_url", "album_id", "album_title", "album_cover_url", "genre_id", "genre_name")


TRACK_DETAILS_SQL = """
SELECT t.id AS track_id, t.title, t.duration_ms, t.popularity, t.artist_id, a.name AS artist_name,
       a.image_url AS artist_image_url, t.album_id, al.title AS album_title,
       al.cover_image_url AS album_cover_url, t.genre_id, g.name AS genre_name
FROM tracks t LEFT JOIN artists a ON a.id = t.artist_id LEFT JOIN albums al ON al.id = t.album_id
LEFT JOIN genres g ON g.id = t.genre_id
"""


def tracks_by_parent(tracks: DataFrame, skip: int = 0, limit: int = 100) -> DataFrame:
    """Tracks of every artist and every album, paged per parent in id order."""
    by_artist = tracks.select(F.lit("artist").alias("parent_kind"),
                              F.col("artist_id").alias("parent_id"), F.col("id").alias("track_id"))
    by_album = tracks.where(F.col("album_id").isNotNull()).select(
        F.lit("album").alias("parent_kind"), F.col("album_id").alias("parent_id"),
        F.col("id").alias("track_id"))
    ranked = top_k_per_group(by_artist.unionByName(by_album), ["parent_kind", "parent_id"],
                             [F.asc("track_id")], limit, rank_col="position", first=skip)
    return ranked.select("parent_kind", "parent_id", "position", "track_id")


TRACKS_BY_PARENT_SQL = """
WITH p AS (
  SELECT 'artist' AS parent_kind, artist_id AS parent_id, id AS track_id FROM tracks
  UNION ALL
  SELECT 'album', album_id, id FROM tracks WHERE album_id IS NOT NULL
), r AS (SELECT *, row_number() OVER (PARTITION BY parent_kind, parent_id ORDER BY track_id) AS rn FROM p)
SELECT parent_kind, parent_id, CAST(rn AS INTEGER) AS position, track_id FROM r WHERE rn <= 100
"""


def albums_by_artist(albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Every artist's albums, newest release first (NULL dates first)."""
    own = albums.join(artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi")
    ranked = top_k_per_group(own.withColumnRenamed("id", "album_id"), ["artist_id"],
                             [F.desc_nulls_first("release_date"), F.asc("album_id")], None,
                             rank_col="position")
    return ranked.select("artist_id", "position", "album_id", "title", "release_date")


ALBUMS_BY_ARTIST_SQL = """
SELECT al.artist_id, CAST(row_number() OVER (PARTITION BY al.artist_id
         ORDER BY al.release_date DESC NULLS FIRST, al.id) AS INTEGER) AS position,
       al.id AS album_id, al.title, al.release_date
FROM albums al WHERE al.artist_id IN (SELECT id FROM artists)
"""


def catalog_top_tracks(tracks: DataFrame, artists: DataFrame, albums: DataFrame, genres: DataFrame,
                       limit: int = 50) -> DataFrame:
    """Tracks with the highest stored popularity (NULL first), details joined after the cut."""
    ranked = stored_rows(top_k(
        tracks.select(F.col("id").alias("track_id"), "title", "popularity", "artist_id", "album_id", "genre_id"),
        [F.desc_nulls_first("popularity"), F.asc("track_id")], limit))
    named = attach(ranked, artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name")),
                   "artist_id")
    named = attach(named, albums.select(F.col("id").alias("album_id"), F.col("title").alias("album_title")),
                   "album_id")
    named = attach(named, genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre_name")),
                   "genre_id")
    return named.select("rank", "track_id", "title", "popularity", "artist_name", "album_title",
                        "genre_name").orderBy("rank")


CATALOG_TOP_TRACKS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY popularity DESC NULLS FIRST, id) AS rn FROM tracks
)
SELECT CAST(r.rn AS INTEGER) AS rank, r.id AS track_id, r.title, r.popularity, a.name AS artist_name,
       al.title AS album_title, g.name AS genre_name
FROM r LEFT JOIN artists a ON a.id = r.artist_id LEFT JOIN albums al ON al.id = r.album_id
LEFT JOIN genres g ON g.id = r.genre_id
WHERE r.rn <= 50 ORDER BY rank
"""


def catalog_top_artists(artists: DataFrame, tracks: DataFrame, limit: int = 20) -> DataFrame:
    """Artists with the most catalog tracks; artists without tracks are left out."""
    counts = tracks.groupBy("artist_id").agg(F.count(F.lit(1)).alias("track_count"))
    named = counts.join(artists.select(F.col("id").alias("artist_id"), "name"), "artist_id")
    return top_k(named, [F.desc("track_count"), F.asc("artist_id")], limit).select(
        "rank", "artist_id", "name", "track_count").orderBy("rank")


CATALOG_TOP_ARTISTS_SQL = """
WITH c AS (
  SELECT a.id AS artist_id, a.name, count(*) AS track_count
  FROM artists a JOIN tracks t ON t.artist_id = a.id GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY track_count DESC, artist_id) AS INTEGER) AS rank, artist_id, name,
       CAST(track_count AS BIGINT) AS track_count
FROM c ORDER BY rank LIMIT 20
"""


def catalog_top_albums(albums: DataFrame, tracks: DataFrame, limit: int = 20) -> DataFrame:
    """Albums with the most catalog tracks; albums without tracks are left out."""
    counts = (tracks.where(F.col("album_id").isNotNull()).groupBy("album_id")
              .agg(F.count(F.lit(1)).alias("track_count")))
    named = counts.join(albums.select(F.col("id").alias("album_id"), "title"), "album_id")
    return top_k(named, [F.desc("track_count"), F.asc("album_id")], limit).select(
        "rank", "album_id", "title", "track_count").orderBy("rank")


CATALOG_TOP_ALBUMS_SQL = """
WITH c AS (
  SELECT al.id AS album_id, al.title, count(*) AS track_count
  FROM albums al JOIN tracks t ON t.album_id = al.id GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY track_count DESC, album_id) AS INTEGER) AS rank, album_id, title,
       CAST(track_count AS BIGINT) AS track_count
FROM c ORDER BY rank LIMIT 20
"""


def recent_albums(albums: DataFrame, limit: int = 20) -> DataFrame:
    """Albums with the latest release dates (NULL dates first)."""
    return top_k(albums.select(F.col("id").alias("album_id"), "title", "release_date"),
                 [F.desc_nulls_first("release_date"), F.asc("album_id")], limit).select(
        "rank", "album_id", "title", "release_date").orderBy("rank")


RECENT_ALBUMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY release_date DESC NULLS FIRST, id) AS INTEGER) AS rank,
       id AS album_id, title, release_date
FROM albums ORDER BY rank LIMIT 20
"""


def albums_by_year(albums: DataFrame, year: int = 2025, limit: int = 20) -> DataFrame:
    """Albums released in a UTC calendar year, in id order."""
    return top_k(albums.where(F.year("release_date") == F.lit(year))
                 .select(F.col("id").alias("album_id"), "title", "release_date"),
                 [F.asc("album_id")], limit).select(
        "rank", "album_id", "title", "release_date").orderBy("rank")


ALBUMS_BY_YEAR_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, id AS album_id, title, release_date
FROM albums WHERE year(timezone('UTC', release_date)) = 2025 ORDER BY rank LIMIT 20
"""


def artists_by_country(artists: DataFrame, country: str = "DE", limit: int = 20) -> DataFrame:
    """Artists whose country equals the parameter exactly, in id order."""
    return top_k(artists.where(F.col("country") == F.lit(country))
                 .select(F.col("id").alias("artist_id"), "name", "country"),
                 [F.asc("artist_id")], limit).select(
        "rank", "artist_id", "name", "country").orderBy("rank")


ARTISTS_BY_COUNTRY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, id AS artist_id, name, country
FROM artists WHERE country = 'DE' ORDER BY rank LIMIT 20
"""


def catalog_by_genre(genres: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame,
                     genre: str = "Rock", limit: int = 20) -> DataFrame:
    """Albums and artists with at least one track of a genre (matched by exact name)."""
    genre_tracks = tracks.join(
        genres.where(F.col("name") == F.lit(genre)).select(F.col("id").alias("genre_id")),
        "genre_id", "left_semi")
    al = albums.join(genre_tracks.select(F.col("album_id").alias("id")), "id", "left_semi").select(
        F.lit("album").alias("kind"), "id", F.col("title").alias("name"))
    ar = artists.join(genre_tracks.select(F.col("artist_id").alias("id")), "id", "left_semi").select(
        F.lit("artist").alias("kind"), "id", "name")
    return top_k_per_group(al.unionByName(ar), ["kind"], [F.asc("id")], limit).select(
        "kind", "id", "name")


CATALOG_BY_GENRE_SQL = """
WITH gt AS (SELECT * FROM tracks WHERE genre_id IN (SELECT id FROM genres WHERE name = 'Rock')),
e AS (
  SELECT 'album' AS kind, id, title AS name FROM albums WHERE id IN (SELECT album_id FROM gt)
  UNION ALL
  SELECT 'artist' AS kind, id, name FROM artists WHERE id IN (SELECT artist_id FROM gt)
), r AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY id) AS rn FROM e)
SELECT kind, id, name FROM r WHERE rn <= 20
"""


def artist_catalog_stats(artists: DataFrame, tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Per artist: tracks and albums, each counted on its own (no fan-out)."""
    t = tracks.groupBy("artist_id").agg(F.count(F.lit(1)).alias("total_tracks"))
    a = albums.groupBy("artist_id").agg(F.count(F.lit(1)).alias("total_albums"))
    return (artists.select(F.col("id").alias("artist_id")).join(t, "artist_id", "left")
            .join(a, "artist_id", "left")
            .select("artist_id", F.coalesce("total_tracks", F.lit(0)).cast("long").alias("total_tracks"),
                    F.coalesce("total_albums", F.lit(0)).cast("long").alias("total_albums")))


ARTIST_CATALOG_STATS_SQL = """
SELECT a.id AS artist_id,
       CAST((SELECT count(*) FROM tracks t WHERE t.artist_id = a.id) AS BIGINT) AS total_tracks,
       CAST((SELECT count(*) FROM albums al WHERE al.artist_id = a.id) AS BIGINT) AS total_albums
FROM artists a
"""


def album_stats(albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per album: track count, total duration and mean duration by integer division."""
    t = tracks.where(F.col("album_id").isNotNull()).groupBy("album_id").agg(
        F.count(F.lit(1)).alias("track_count"),
        F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("long").alias("total_duration_ms"))
    j = albums.select(F.col("id").alias("album_id")).join(t, "album_id", "left")
    n = F.coalesce("track_count", F.lit(0)).cast("long")
    total = F.coalesce("total_duration_ms", F.lit(0)).cast("long")
    return j.select("album_id", n.alias("track_count"), total.alias("total_duration_ms"),
                    F.when(n > 0, F.floor(total / n)).otherwise(F.lit(0)).cast("long")
                    .alias("avg_duration_ms"))


ALBUM_STATS_SQL = """
WITH t AS (
  SELECT album_id, count(*) AS n, coalesce(sum(duration_ms), 0) AS total FROM tracks
  WHERE album_id IS NOT NULL GROUP BY 1
)
SELECT al.id AS album_id, CAST(coalesce(n, 0) AS BIGINT) AS track_count,
       CAST(coalesce(total, 0) AS BIGINT) AS total_duration_ms,
       CAST(CASE WHEN coalesce(n, 0) > 0 THEN total // n ELSE 0 END AS BIGINT) AS avg_duration_ms
FROM albums al LEFT JOIN t ON t.album_id = al.id
"""


def genre_catalog_stats(genres: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per genre: the number of catalog tracks (0 when none)."""
    t = tracks.where(F.col("genre_id").isNotNull()).groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("track_count"))
    return genres.select(F.col("id").alias("genre_id"), "name").join(t, "genre_id", "left").select(
        "genre_id", "name", F.coalesce("track_count", F.lit(0)).cast("long").alias("track_count"))


GENRE_CATALOG_STATS_SQL = """
SELECT g.id AS genre_id, g.name,
       CAST((SELECT count(*) FROM tracks t WHERE t.genre_id = g.id) AS BIGINT) AS track_count
FROM genres g
"""


def user_relations(users: DataFrame, artists: DataFrame, playlists: DataFrame, preferences: DataFrame) -> DataFrame:
    """Each user with their artist profiles, playlists and stored preferences, all in id order and [] if there are none."""
    profile = artists.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("id").alias("artist_profile_id"),
        F.sort_array(F.collect_list("id")).alias("artist_ids"))
    owned = playlists.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("id", "name", "is_public"))).alias("playlists"))
    rated = preferences.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("id", "genre_id", "artist_id", "preference_score"))).alias("preferences"))
    rows = users.select(F.col("id").alias("user_id"), "username", "email", "role")
    for part in (profile, owned, rated):
        rows = rows.join(part, "user_id", "left")
    return rows.select("user_id", "username", "email", "role", "artist_profile_id", *[
        F.coalesce(c, F.array().cast(rows.schema[c].dataType)).alias(c) for c in ("artist_ids", "playlists", "preferences")])


def album_lookup(requests: DataFrame, albums: DataFrame) -> DataFrame:
    """The albums with exactly the title and artist of each request; NULL where there is none."""
    known = albums.select("title", "artist_id", F.col("id").alias("album_id"))
    return requests.join(known, ["title", "artist_id"], "left").select("import_id", "album_id")


def object_inventory(objects: DataFrame, limit: int = 100) -> DataFrame:
    """Per uploader, the audio objects under ``users/<id>/``, first ``limit`` keys."""
    digits = F.regexp_extract("key", r"^users/([0-9]+)/", 1)
    owned = objects.where((F.col("bucket") == "audio-tracks") & (digits != "")).select(
        digits.try_cast("long").alias("user_id"),
        "key", "size", "last_modified", "metadata")
    ranked = top_k_per_group(owned, ["user_id"], [F.asc("key")], limit, rank_col="position")
    return ranked.select("user_id", "position", "key", "size", "last_modified", "metadata")


OBJECT_INVENTORY_SQL = """
WITH o AS (
  SELECT CAST(regexp_extract(key, '^users/([0-9]+)/', 1) AS BIGINT) AS user_id, key, size,
         last_modified, metadata
  FROM objects WHERE bucket = 'audio-tracks' AND regexp_extract(key, '^users/([0-9]+)/', 1) <> ''
), r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY key) AS rn FROM o)
SELECT user_id, CAST(rn AS INTEGER) AS position, key, size, last_modified, metadata FROM r WHERE rn <= 100
"""
