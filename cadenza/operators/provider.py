"""The catalog brought up to date from the JSON that an external catalog delivers.

Payloads arrive again and again with other values, and some are cut off. Only the
latest whole payload of each kind counts, and it changes a track field by field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER = r"BIGINT|DECIMAL.*|DOUBLE|FLOAT"
#: Catalog column: kind of payload, key in it, column type and the JSON types that fill it.
FIELDS = {
    "title": ("track", "name", "string", "STRING"),
    "popularity": ("track", "popularity", "int", "BIGINT"),
    "explicit": ("track", "explicit", "boolean", "BOOLEAN"),
    "preview_url": ("track", "preview_url", "string", "STRING"),
    "tempo": ("audio_features", "tempo", "double", _NUMBER),
    "energy": ("audio_features", "energy", "double", _NUMBER),
    "valence": ("audio_features", "valence", "double", _NUMBER),
    "danceability": ("audio_features", "danceability", "double", _NUMBER),
}
# Follows a payload when it is parsed, to see that the payload ended before it.
_END = "end of payload"


def split_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payloads that are one whole JSON object, and the others with a ``reason``.

    An object that repeats a key is among the others.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit(f', "{_END}"]')))
    rows = payloads.withColumn("_parsed", parsed)
    whole = F.coalesce((F.try_variant_get("_parsed", "$[1]", "string") == _END)
                       & F.schema_of_variant(F.try_variant_get("_parsed", "$[0]", "variant")).startswith("OBJECT"), F.lit(False))
    return (rows.where(whole).drop("_parsed"),
            rows.where(~whole).drop("_parsed").withColumn("reason", F.lit("not one complete JSON object")))


def _value(payload: str, key: str, kind: str, accepted: str) -> Column:
    """A top-level value, or NULL if it is absent or of another JSON type."""
    found = F.try_variant_get(payload, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(found).rlike(f"^({accepted})$"), F.try_variant_get(payload, f"$.{key}", kind))


def latest_details(payloads: DataFrame) -> DataFrame:
    """One row per ``provider_id`` with the catalog columns of its latest payloads, NULL where they have none.

    Of payloads that landed at the same time, the one whose text sorts last counts.
    Both kinds are chosen in one aggregation, and only chosen payloads are read.
    """
    kinds = sorted({kind for kind, *_ in FIELDS.values()})
    latest = payloads.groupBy("provider_id").agg(*[
        F.max(F.when(F.col("kind") == kind, F.struct("landed_at", "payload")))["payload"].alias(kind) for kind in kinds])
    parsed = latest.select("provider_id", *[F.try_parse_json(kind).alias(kind) for kind in kinds])
    return parsed.select("provider_id", *[_value(*field).alias(column) for column, field in FIELDS.items()])


def sync_tracks(tracks: DataFrame, details: DataFrame) -> DataFrame:
    """The next tracks: delivered values replace stored ones, everything else stays.

    ``details`` has one row per provider id; a track is known by its exact id.
    """
    new = details.select("provider_id", *[F.col(c).alias(f"_new_{c}") for c in FIELDS])
    return tracks.join(new, "provider_id", "left").select(*[
        F.coalesce(f"_new_{c}", c).alias(c) if c in FIELDS else F.col(c) for c in tracks.columns])


def unknown_tracks(tracks: DataFrame, details: DataFrame) -> DataFrame:
    """The delivered tracks that the catalog does not have."""
    return details.join(tracks.select("provider_id"), "provider_id", "left_anti")


#: One row for each track with a payload, and for each provider track without one in the catalog.
PROVIDER_CATALOG_SYNC_SQL = """
WITH good AS (
  SELECT provider_id, kind, landed_at, payload FROM provider_payloads
  WHERE json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
), latest AS (
  SELECT provider_id, kind, payload FROM good
  QUALIFY row_number() OVER (PARTITION BY provider_id, kind ORDER BY landed_at DESC, encode(payload) DESC) = 1
), p AS (
  SELECT provider_id, max(payload) FILTER (WHERE kind = 'track') AS t, max(payload) FILTER (WHERE kind = 'audio_features') AS f
  FROM latest GROUP BY provider_id
), d AS (
  SELECT provider_id,
    CASE WHEN json_type(t, '$.name') = 'VARCHAR' THEN t ->> '$.name' END AS title,
    CASE WHEN json_type(t, '$.popularity') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(t ->> '$.popularity' AS INTEGER) END AS popularity,
    CASE WHEN json_type(t, '$.explicit') = 'BOOLEAN' THEN CAST(t ->> '$.explicit' AS BOOLEAN) END AS explicit,
    CASE WHEN json_type(t, '$.preview_url') = 'VARCHAR' THEN t ->> '$.preview_url' END AS preview_url,
    CASE WHEN json_type(f, '$.tempo') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(f ->> '$.tempo' AS DOUBLE) END AS tempo,
    CASE WHEN json_type(f, '$.energy') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(f ->> '$.energy' AS DOUBLE) END AS energy,
    CASE WHEN json_type(f, '$.valence') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(f ->> '$.valence' AS DOUBLE) END AS valence,
    CASE WHEN json_type(f, '$.danceability') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(f ->> '$.danceability' AS DOUBLE) END AS danceability
  FROM p
)
SELECT d.provider_id, tr.id AS track_id, coalesce(d.title, tr.title) AS title, coalesce(d.popularity, tr.popularity) AS popularity,
  coalesce(d.explicit, tr.explicit) AS explicit, coalesce(d.preview_url, tr.preview_url) AS preview_url,
  coalesce(d.tempo, tr.tempo) AS tempo, coalesce(d.energy, tr.energy) AS energy, coalesce(d.valence, tr.valence) AS valence,
  coalesce(d.danceability, tr.danceability) AS danceability
FROM d LEFT JOIN tracks tr ON tr.provider_id = d.provider_id
"""
