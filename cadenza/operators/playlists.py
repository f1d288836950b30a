"""Playlists in playing order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def playlist_contents(playlists: DataFrame, playlist_tracks: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Every playlist in playing order, with the time at which each track starts.

    Entries of deleted playlists or unknown tracks are left out before places are
    counted. Equal positions follow the entries' ids; tracks of unknown length
    take no time.
    """
    entries = (playlist_tracks.join(playlists.select(F.col("id").alias("playlist_id")), "playlist_id", "left_semi")
               .join(tracks.select(F.col("id").alias("track_id"), "title", "artist_id", "duration_ms"), "track_id")
               .join(artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name")), "artist_id", "left"))
    order = Window.partitionBy("playlist_id").orderBy("position", "id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    return entries.select(
        "playlist_id", F.row_number().over(order).alias("place"), "track_id", "title", "artist_name", "duration_ms",
        F.coalesce(F.sum(F.coalesce("duration_ms", F.lit(0))).over(earlier), F.lit(0)).cast("long").alias("starts_at_ms"))


PLAYLIST_CONTENTS_SQL = """
SELECT p.playlist_id, CAST(row_number() OVER w AS INTEGER) AS place, p.track_id, t.title, a.name AS artist_name, t.duration_ms,
  CAST(coalesce(sum(coalesce(t.duration_ms, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS starts_at_ms
FROM playlist_tracks p JOIN tracks t ON t.id = p.track_id LEFT JOIN artists a ON a.id = t.artist_id
WHERE p.playlist_id IN (SELECT id FROM playlists)
WINDOW w AS (PARTITION BY p.playlist_id ORDER BY p.position, p.id)
"""
