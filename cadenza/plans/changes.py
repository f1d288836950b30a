"""Change runs of the catalog: each writes the next tables to new folders under ``out``.

The current tables are only read, so a failed run leaves them as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators import maintenance, provider, search
from cadenza.operators.ingest import playlist_event_fanout
from cadenza.sources.outputs import land, publish


def insert_tracks(tracks: DataFrame, batch: DataFrame, out: str) -> DataFrame:
    """Write the tracks with the new ones, and refused rows with their reason; return the origin of every track."""
    snapshot, _, rejected = maintenance.catalog_insert(tracks, batch)
    stored = publish({"tracks": snapshot, "rejected": rejected}, out)["tracks"]
    before = tracks.select("id").distinct().withColumn("origin", F.lit("existing"))
    return stored.select("id").join(before, "id", "left").select("id", F.coalesce("origin", F.lit("inserted")).alias("origin"))


def update_tracks(tracks: DataFrame, patches: DataFrame, out: str) -> DataFrame:
    """Write and return the patched tracks; patches of unknown ids are written to ``unknown``."""
    snapshot, unknown = maintenance.catalog_update(tracks, patches)
    return publish({"tracks": snapshot, "unknown": unknown}, out)["tracks"]


def delete_entries(requests: DataFrame, artists: DataFrame, albums: DataFrame, genres: DataFrame,
                   tracks: DataFrame, out: str) -> DataFrame:
    """Write what remains of all four tables; return the outcome of every request."""
    return publish(maintenance.catalog_delete(requests, artists, albums, genres, tracks), out)["outcome"]


def refresh_documents(current: DataFrame, catalog: dict[str, DataFrame], changes: DataFrame, out: str) -> DataFrame:
    """Write and return the next set of search documents."""
    documents = search.refresh_documents(current, catalog["tracks"], catalog["artists"], catalog["albums"],
                                         catalog["genres"], changes)
    return publish({"documents": documents}, out)["documents"]


def import_tracks(requests: DataFrame, tracks: DataFrame, artists: DataFrame, albums: DataFrame,
                  genres: DataFrame, out: str) -> DataFrame:
    """Write accepted imports as new tracks; return the outcome of every request.

    A new track has popularity 0 and takes the largest track id plus its
    request id, so ids stay unique without numbering rows in one task.
    """
    outcome = publish({"outcome": maintenance.validate_track_imports(requests, tracks, artists, albums, genres)}, out)["outcome"]
    accepted = requests.join(outcome.where("outcome = 'accepted'"), "request_id", "left_semi")
    largest = tracks.agg(F.max("id")).first()[0] or 0
    new = {"id": F.lit(largest) + F.col("request_id"), "popularity": F.lit(0), "explicit": F.lit(False)}
    publish({"new_tracks": accepted.select(*[
        new.get(f.name, F.col(f.name) if f.name in requests.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in tracks.schema])}, out)
    return outcome


def register(requests: DataFrame, users: DataFrame, out: str) -> DataFrame:
    """Write the created users and their artist rows; return the outcome of every request.

    New users take the largest user id plus their request id.
    """
    made = maintenance.register_users(requests, users)
    largest = users.agg(F.max("id")).first()[0] or 0
    user_id = F.lit(largest) + F.col("request_id")
    return publish({"outcome": made["outcome"], "new_users": made["users"].withColumn("id", user_id),
                    "new_artists": made["artists"].withColumn("user_id", user_id)}, out)["outcome"]


def log_playlist_actions(actions: DataFrame, out: str, batch_id: str) -> DataFrame:
    """Append playlist actions to the user log and added tracks to the track log; return both."""
    events = playlist_event_fanout(actions)
    return land(events.where("kind = 'user'"), out, batch_id, log="user_log").unionByName(
        land(events.where("kind = 'track'"), out, batch_id, log="track_log"))


def sync_provider_tracks(payloads: DataFrame, tracks: DataFrame, out: str) -> DataFrame:
    """Write the next tracks, provider tracks that the catalog lacks, and quarantined payloads with their reason.

    Returns the tracks that have a payload, and the lacking ones without a
    ``track_id``. Running again with the next tracks changes nothing.
    """
    whole, quarantined = provider.split_payloads(payloads)
    details = publish({"quarantined": quarantined, "details": provider.latest_details(whole)}, out)["details"]
    stored = publish({"tracks": provider.sync_tracks(tracks, details), "unknown": provider.unknown_tracks(tracks, details)}, out)
    delivered = stored["tracks"].join(details.select("provider_id"), "provider_id", "left_semi")
    columns = list(provider.FIELDS)
    return delivered.select("provider_id", F.col("id").alias("track_id"), *columns).unionByName(
        stored["unknown"].withColumn("track_id", F.lit(None).cast("long")))
