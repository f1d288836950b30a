"""Catalog query jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import catalog, integrity, maintenance, playlists
from cadenza.plans import changes
from cadenza.session import use_utc
from cadenza.sources.outputs import publish, run_folder
from cadenza.sources.tables import Tables


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(use_utc(spark), base_dir)


def catalog_page(spark: SparkSession, base_dir: str, entity: str = "tracks", skip: int = 0,
                 limit: int = 100) -> DataFrame:
    if entity not in ("tracks", "artists", "albums", "genres", "users"):
        raise ValueError(f"unknown entity {entity!r}")
    return catalog.catalog_page(getattr(_t(spark, base_dir), entity), skip, limit)


def track_details(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return catalog.track_details(t.tracks, t.artists, t.albums, t.genres)


def tracks_by_parent(spark: SparkSession, base_dir: str, skip: int = 0, limit: int = 100) -> DataFrame:
    return catalog.tracks_by_parent(_t(spark, base_dir).tracks, skip, limit)


def albums_by_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return catalog.albums_by_artist(t.albums, t.artists)


def catalog_top_tracks(spark: SparkSession, base_dir: str, limit: int = 50) -> DataFrame:
    t = _t(spark, base_dir)
    return catalog.catalog_top_tracks(t.tracks, t.artists, t.albums, t.genres, limit)


def catalog_top_artists(spark: SparkSession, base_dir: str, limit: int = 20) -> DataFrame:
    t = _t(spark, base_dir)
    return catalog.catalog_top_artists(t.artists, t.tracks, limit)


def catalog_top_albums(spark: SparkSession, base_dir: str, limit: int = 20) -> DataFrame:
    t = _t(spark, base_dir)
    return catalog.catalog_top_albums(t.albums, t.tracks, limit)


def recent_albums(spark: SparkSession, base_dir: str, limit: int = 20) -> DataFrame:
    return catalog.recent_albums(_t(spark, base_dir).albums, limit)


def albums_by_year(spark: SparkSession, base_dir: str, year: int = 2025, limit: int = 20) -> DataFrame:
    return catalog.albums_by_year(_t(spark, base_dir).albums, year, limit)


def artists_by_country(spark: SparkSession, base_dir: str, country: str = "DE",
                       limit: int = 20) -> DataFrame:
    return catalog.artists_by_country(_t(spark, base_dir).artists, country, limit)


def catalog_by_genre(spark: SparkSession, base_dir: str, genre: str = "Rock", limit: int = 20) -> DataFrame:
    t = _t(spark, base_dir)
    return catalog.catalog_by_genre(t.genres, t.tracks, t.albums, t.artists, genre, limit)


def artist_catalog_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return catalog.artist_catalog_stats(t.artists, t.tracks, t.albums)


def album_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return catalog.album_stats(t.albums, t.tracks)


def genre_catalog_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return catalog.genre_catalog_stats(t.genres, t.tracks)


def user_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return catalog.user_relations(t.users, t.artists, t.playlists, t.user_preferences)


def object_inventory(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    return catalog.object_inventory(_t(spark, base_dir).objects, limit)


def validate_records(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    t = _t(spark, base_dir)
    folder = run_folder(spark, "validated", out)
    rejected = publish({"rejected": maintenance.validate_records(t.tracks, t.users, t.listening_history)}, folder)["rejected"]
    tables = {"tracks": t.tracks, "users": t.users, "listening_history": t.listening_history}
    publish({name: maintenance.split_valid(rows, rejected, name) for name, rows in tables.items()}, folder)
    return rejected


def validate_media(spark: SparkSession, base_dir: str) -> DataFrame:
    return maintenance.validate_media(_t(spark, base_dir).objects)


def playlist_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return playlists.playlist_contents(t.playlists, t.playlist_tracks, t.tracks, t.artists)


def catalog_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    names = {name for table, _, target in integrity.REFERENCES for name in (table, target)}
    return integrity.broken_references({name: getattr(t, name) for name in names})


def provider_catalog_sync(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the next tracks with what the external catalog delivered; return delivered and lacking tracks."""
    t = _t(spark, base_dir)
    return changes.sync_provider_tracks(t.provider_payloads, t.tracks, run_folder(spark, "provider-sync", out))
