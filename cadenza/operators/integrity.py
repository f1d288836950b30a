"""References between tables that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Referring table, its column, and the table whose ``id`` the column names.
REFERENCES = (
    ("artists", "user_id", "users"),
    ("albums", "artist_id", "artists"),
    ("tracks", "artist_id", "artists"),
    ("tracks", "album_id", "albums"),
    ("tracks", "genre_id", "genres"),
    ("playlists", "user_id", "users"),
    ("playlist_tracks", "playlist_id", "playlists"),
    ("playlist_tracks", "track_id", "tracks"),
    ("user_preferences", "user_id", "users"),
    ("user_preferences", "genre_id", "genres"),
    ("user_preferences", "artist_id", "artists"),
    ("listening_history", "user_id", "users"),
    ("listening_history", "track_id", "tracks"),
)


def broken_references(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """One row for each reference that is not NULL and names no row of its table.

    All references form one long table, checked at once against one table of ids.
    Only distinct values are checked, so a track that many rows name is looked up
    once, and a missing one is spread over tasks again when its rows are listed.
    """
    found = []
    for name in dict.fromkeys(table for table, _, _ in references):
        own = [(column, target) for table, column, target in references if table == name]
        found.append(tables[name].select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), F.inline(F.array(*[
            F.struct(F.lit(column).alias("column_name"), F.lit(target).alias("target"), F.col(column).alias("missing_id"))
            for column, target in own]))))
    links = reduce(DataFrame.unionByName, found).where("missing_id is not null")
    ids = reduce(DataFrame.unionByName, [tables[name].select(F.lit(name).alias("target"), F.col("id").alias("missing_id"))
                                         for name in dict.fromkeys(target for _, _, target in references)])
    key = ["target", "missing_id"]
    missing = links.select(*key).distinct().join(ids, key, "left_anti")
    return links.join(missing, key).select("table_name", "row_id", "column_name", "missing_id")


CATALOG_INTEGRITY_CHECK_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, id AS row_id, '{column}' AS column_name, {column} AS missing_id FROM {table} "
    f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {target})" for table, column, target in REFERENCES)
