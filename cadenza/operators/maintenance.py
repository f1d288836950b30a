"""Bulk catalog maintenance and validation jobs.

Single-row create/update/delete calls of the service become set-based jobs
over a batch of requests: each returns the outcome per request and the next
snapshot of the affected tables, to be written to a new path (a snapshot
being read is never overwritten in place).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.session import checkpoint_root

# Field rules of the catalog's record schemas.
UNIT_RANGE_FIELDS = ("energy", "valence", "danceability")
AUDIO_TYPES = ("audio/mpeg", "audio/wav", "audio/flac", "audio/mp4", "audio/m4a")
COVER_TYPES = ("image/jpeg", "image/png", "image/gif", "image/webp")
MAX_AUDIO_BYTES = 100 * 1024 * 1024
MAX_COVER_BYTES = 10 * 1024 * 1024
IMPORT_EXTENSIONS = (".mp3", ".wav", ".flac", ".m4a", ".ogg", ".aac")


def _reasons(*pairs: tuple[Column, str]) -> Column:
    return F.filter(F.array(*[F.when(c, F.lit(r)) for c, r in pairs]), lambda x: x.isNotNull())


def _outside(c: str, lo: float, hi: float) -> Column:
    return F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))


def _email_ok(email: Column) -> Column:
    parts = F.split(email, "@", -1)
    local = F.try_element_at(parts, F.lit(1))
    domain = F.try_element_at(parts, F.lit(2))
    return (email.isNotNull() & (F.size(parts) == 2) & (F.length(local) > 0) & (F.length(domain) > 0)
            & ~email.rlike(r"\s") & domain.rlike(r"^.+\..+$"))


def validate_records(tracks: DataFrame, users: DataFrame, history: DataFrame) -> DataFrame:
    """Rows breaking at least one field rule, with every broken rule in order."""
    t = tracks.select(F.lit("tracks").alias("source_table"), "id", _reasons(
        (F.col("title").isNull() | (F.col("title") == ""), "title_required"),
        (_outside("popularity", 0, 100), "popularity_range"),
        *[(_outside(f, 0.0, 1.0), f + "_range") for f in UNIT_RANGE_FIELDS]).alias("reasons"))
    n = F.length("username")
    u = users.select(F.lit("users").alias("source_table"), "id", _reasons(
        (n.isNull() | (n < 3) | (n > 50), "username_length"),
        (~_email_ok(F.col("email")), "email_shape")).alias("reasons"))
    h = history.select(F.lit("listening_history").alias("source_table"), "id", _reasons(
        (_outside("completion_percentage", 0.0, 100.0), "completion_range")).alias("reasons"))
    return t.unionByName(u).unionByName(h).where(F.size("reasons") > 0)


VALIDATE_RECORDS_SQL = """
WITH r AS (
  SELECT 'tracks' AS source_table, id, list_filter([
      CASE WHEN title IS NULL OR title = '' THEN 'title_required' END,
      CASE WHEN popularity < 0 OR popularity > 100 THEN 'popularity_range' END,
      CASE WHEN energy < 0 OR energy > 1 THEN 'energy_range' END,
      CASE WHEN valence < 0 OR valence > 1 THEN 'valence_range' END,
      CASE WHEN danceability < 0 OR danceability > 1 THEN 'danceability_range' END], lambda x: x IS NOT NULL) AS reasons
  FROM tracks
  UNION ALL
  SELECT 'users', id, list_filter([
      CASE WHEN username IS NULL OR length(username) < 3 OR length(username) > 50 THEN 'username_length' END,
      CASE WHEN NOT (email IS NOT NULL AND len(string_split(email, '@')) = 2
                     AND length(split_part(email, '@', 1)) > 0 AND length(split_part(email, '@', 2)) > 0
                     AND NOT regexp_matches(email, '[ \\t\\n\\r\\f\\v]')
                     AND regexp_matches(split_part(email, '@', 2), '^.+\\..+$'))
           THEN 'email_shape' END], lambda x: x IS NOT NULL)
  FROM users
  UNION ALL
  SELECT 'listening_history', id, list_filter([
      CASE WHEN completion_percentage < 0 OR completion_percentage > 100 THEN 'completion_range' END],
      lambda x: x IS NOT NULL)
  FROM listening_history
)
SELECT source_table, id, reasons FROM r WHERE len(reasons) > 0
"""


def split_valid(table: DataFrame, rejected: DataFrame, source_table: str) -> DataFrame:
    """The valid rows of one table (anti join with its rejected ids)."""
    bad = rejected.where(F.col("source_table") == source_table).select("id")
    return table.join(bad, "id", "left_anti")


def validate_media(objects: DataFrame) -> DataFrame:
    """Audio and cover objects checked for type, size and owner (first failure wins)."""
    audio = F.col("bucket") == "audio-tracks"
    ok_type = F.when(audio, F.col("content_type").isin(*AUDIO_TYPES)).otherwise(
        F.col("content_type").isin(*COVER_TYPES))
    too_large = F.col("size") > F.when(audio, F.lit(MAX_AUDIO_BYTES)).otherwise(F.lit(MAX_COVER_BYTES))
    owned = audio | F.col("key").startswith("tracks/") | F.col("key").startswith("albums/")
    reason = (F.when(~F.coalesce(ok_type, F.lit(False)), F.lit("bad_type"))
              .when(too_large, F.lit("too_large")).when(~owned, F.lit("no_owner")))
    return (objects.where(F.col("bucket").isin("audio-tracks", "cover-images"))
            .select("bucket", "key", reason.isNull().alias("valid"), reason.alias("reason")))


VALIDATE_MEDIA_SQL = """
WITH o AS (
  SELECT bucket, key,
    CASE
      WHEN NOT coalesce(CASE WHEN bucket = 'audio-tracks'
                             THEN content_type IN ('audio/mpeg', 'audio/wav', 'audio/flac', 'audio/mp4', 'audio/m4a')
                             ELSE content_type IN ('image/jpeg', 'image/png', 'image/gif', 'image/webp') END, false)
        THEN 'bad_type'
      WHEN size > CASE WHEN bucket = 'audio-tracks' THEN 104857600 ELSE 10485760 END THEN 'too_large'
      WHEN bucket = 'cover-images' AND NOT (starts_with(key, 'tracks/') OR starts_with(key, 'albums/'))
        THEN 'no_owner'
    END AS reason
  FROM objects WHERE bucket IN ('audio-tracks', 'cover-images')
)
SELECT bucket, key, reason IS NULL AS valid, reason FROM o
"""


def catalog_lookup(lookups: DataFrame, tracks: DataFrame, artists: DataFrame, genres: DataFrame,
                   users: DataFrame) -> DataFrame:
    """Exact lookups by primary or natural key: one row per (lookup, matching row).

    Every key kind becomes (kind, value, entity_id) rows and a single
    equi-join on (kind, value) answers the whole batch.
    """
    keys = (tracks.select(F.lit("track_id").alias("kind"), F.col("id").cast("string").alias("value"),
                          F.col("id").alias("entity_id"))
            .unionByName(artists.select(F.lit("artist_name").alias("kind"), F.col("name").alias("value"),
                                        F.col("id").alias("entity_id")))
            .unionByName(genres.select(F.lit("genre_name").alias("kind"), F.col("name").alias("value"),
                                       F.col("id").alias("entity_id")))
            .unionByName(users.select(F.lit("user_email").alias("kind"), F.col("email").alias("value"),
                                      F.col("id").alias("entity_id")))
            .unionByName(users.select(F.lit("username").alias("kind"), F.col("username").alias("value"),
                                      F.col("id").alias("entity_id")))
            .unionByName(artists.where(F.col("user_id").isNotNull()).select(
                F.lit("artist_user_id").alias("kind"), F.col("user_id").cast("string").alias("value"),
                F.col("id").alias("entity_id"))))
    return lookups.join(keys, ["kind", "value"]).select("lookup_id", "kind", "value", "entity_id")


def catalog_insert(tracks: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Insert a batch of new tracks with caller-supplied ids.

    Returns ``(snapshot, outcome, rejected)``: the next tracks snapshot, one
    (id, origin) row per snapshot row, and rejected batch rows with reasons.
    """
    rows = batch.select(*tracks.columns).distinct()
    id_count = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n_id"))
    pid_count = (rows.where(F.col("provider_id").isNotNull()).groupBy("provider_id")
                 .agg(F.count(F.lit(1)).alias("n_pid")))
    existing_ids = tracks.select("id", F.lit(True).alias("id_exists"))
    existing_pids = (tracks.where(F.col("provider_id").isNotNull()).select("provider_id").distinct()
                     .withColumn("pid_exists", F.lit(True)))
    j = (rows.join(id_count, "id").join(pid_count, "provider_id", "left")
         .join(existing_ids, "id", "left").join(existing_pids, "provider_id", "left"))
    reason = (F.when(F.coalesce("id_exists", F.lit(False)) | (F.col("n_id") > 1), F.lit("id_taken"))
              .when(F.col("provider_id").isNotNull() &
                    (F.coalesce("pid_exists", F.lit(False)) | (F.col("n_pid") > 1)), F.lit("provider_id_taken")))
    tagged = j.withColumn("reason", reason)
    accepted = (tagged.where(F.col("reason").isNull()).select(*tracks.columns)
                .withColumn("popularity", F.coalesce("popularity", F.lit(0)))
                .withColumn("explicit", F.coalesce("explicit", F.lit(False))))
    snapshot = tracks.withColumn("origin", F.lit("existing")).unionByName(
        accepted.withColumn("origin", F.lit("inserted")))
    rejected = tagged.where(F.col("reason").isNotNull()).select(*tracks.columns, "reason")
    return snapshot.drop("origin"), snapshot.select("id", "origin"), rejected


PATCHABLE = ("title", "album_id", "genre_id", "popularity", "explicit")


def catalog_update(tracks: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply partial updates: a field changes only when named in ``set_fields``.

    Patches of one id apply in ``patch_seq`` order, so the last patch naming
    a field wins; an explicit NULL clears the field. Returns the next
    snapshot and the patches of unknown ids.
    """
    named = patches.select("id", "patch_seq", F.explode(F.array_distinct("set_fields")).alias("field"),
                           *PATCHABLE).where(F.col("field").isin(*PATCHABLE))
    last = named.groupBy("id", "field").agg(
        F.max_by(F.struct(*PATCHABLE), F.col("patch_seq")).alias("v"))
    per_id = last.groupBy("id").agg(*[
        F.max(F.when(F.col("field") == f, F.struct(F.col("v")[f].alias("x")))).alias("p_" + f)
        for f in PATCHABLE])
    j = tracks.join(per_id, "id", "left")
    cols = [F.when(F.col("p_" + f).isNotNull(), F.col("p_" + f)["x"]).otherwise(F.col(f)).alias(f)
            if f in PATCHABLE else F.col(f) for f in tracks.columns]
    unknown = patches.join(tracks.select("id"), "id", "left_anti")
    return j.select(*cols), unknown


def catalog_delete(requests: DataFrame, artists: DataFrame, albums: DataFrame, genres: DataFrame,
                   tracks: DataFrame) -> dict[str, DataFrame]:
    """Delete artists, albums and genres without cascade.

    An artist still referenced by a track or album is blocked (required
    keys); deleting an album or genre clears the optional key on tracks.
    Returns the outcomes and the next snapshots.
    """
    req = requests.select("entity", "id").distinct()
    present = (artists.select(F.lit("artist").alias("entity"), "id")
               .unionByName(albums.select(F.lit("album").alias("entity"), "id"))
               .unionByName(genres.select(F.lit("genre").alias("entity"), "id"))
               .withColumn("present", F.lit(True)))
    referenced = (tracks.select(F.col("artist_id").alias("id")).unionByName(
        albums.select(F.col("artist_id").alias("id"))).distinct()
        .select(F.lit("artist").alias("entity"), "id", F.lit(True).alias("referenced")))
    outcome = (req.join(present, ["entity", "id"], "left").join(referenced, ["entity", "id"], "left")
               .select("entity", "id", F.when(F.col("present").isNull(), F.lit("not_found"))
                       .when(F.coalesce("referenced", F.lit(False)), F.lit("blocked"))
                       .otherwise(F.lit("deleted")).alias("outcome")))
    gone = outcome.where(F.col("outcome") == "deleted")

    def gone_ids(entity: str) -> DataFrame:
        return gone.where(F.col("entity") == entity).select("id")

    gone_albums = gone_ids("album").select(F.col("id").alias("album_id"), F.lit(True).alias("_a"))
    gone_genres = gone_ids("genre").select(F.col("id").alias("genre_id"), F.lit(True).alias("_g"))
    next_tracks = (tracks.join(gone_albums, "album_id", "left").join(gone_genres, "genre_id", "left")
                   .withColumn("album_id", F.when(F.col("_a"), F.lit(None).cast("long")).otherwise(F.col("album_id")))
                   .withColumn("genre_id", F.when(F.col("_g"), F.lit(None).cast("long")).otherwise(F.col("genre_id")))
                   .select(*tracks.columns))
    return {"outcome": outcome,
            "artists": artists.join(gone_ids("artist"), "id", "left_anti"),
            "albums": albums.join(gone_ids("album"), "id", "left_anti"),
            "genres": genres.join(gone_ids("genre"), "id", "left_anti"),
            "tracks": next_tracks}


def validate_track_imports(requests: DataFrame, tracks: DataFrame, artists: DataFrame, albums: DataFrame,
                           genres: DataFrame) -> DataFrame:
    """Outcome per import request (by URL or by file); the first failing rule wins."""
    dup = tracks.select("title", "artist_id").distinct().withColumn("_dup", F.lit(True))
    j = (requests.join(dup, ["title", "artist_id"], "left")
         .join(artists.select(F.col("id").alias("artist_id"), F.lit(True).alias("_ar")), "artist_id", "left")
         .join(albums.select(F.col("id").alias("album_id"), F.lit(True).alias("_al")), "album_id", "left")
         .join(genres.select(F.col("id").alias("genre_id"), F.lit(True).alias("_ge")), "genre_id", "left"))
    ctype = F.lower(F.coalesce("content_type", F.lit("")))
    ext = F.lower(F.regexp_extract(F.coalesce("filename", F.lit("")), r"(\.[^.]*)$", 1))
    unknown_artist = F.col("artist_id").isNull() | F.col("_ar").isNull()
    unknown_album = F.col("album_id").isNotNull() & F.col("_al").isNull()
    unknown_genre = F.col("genre_id").isNotNull() & F.col("_ge").isNull()
    url = F.col("mode") == "url"
    outcome = (F.when(url & F.coalesce("_dup", F.lit(False)), F.lit("duplicate"))
               .when(url & ~F.coalesce(F.col("http_status") == 200, F.lit(False)), F.lit("bad_status"))
               .when(url & ~(ctype.contains("audio/") | ctype.contains("application/ogg")), F.lit("bad_type"))
               .when(unknown_artist, F.lit("unknown_artist"))
               .when(unknown_album, F.lit("unknown_album"))
               .when(unknown_genre, F.lit("unknown_genre"))
               .when(~url & ~ext.isin(*IMPORT_EXTENSIONS), F.lit("bad_extension"))
               .otherwise(F.lit("accepted")))
    return j.select("request_id", outcome.alias("outcome"))


def register_users(requests: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """Bulk registration in request_id order.

    A request is refused when its email (then its username) equals an
    existing user's or an earlier *created* request's; an artist sign-up
    needs a non-blank artist name. Which requests are created depends on
    earlier outcomes, so the batch is decided in rounds: each round decides
    every request whose earlier same-email and same-username requests that
    could be created are all decided, so at least one per round. Rounds touch only undecided requests and each round's
    state is checkpointed, so lineage stays short.
    """
    spark = requests.sparkSession
    checkpoint_root(spark)
    emails = users.select(F.col("email").alias("e")).distinct().withColumn("_e", F.lit(True))
    names = users.select(F.col("username").alias("u")).distinct().withColumn("_u", F.lit(True))
    base = (requests.join(emails, requests.email == emails.e, "left")
            .join(names, requests.username == names.u, "left"))
    static = (F.when(F.coalesce("_e", F.lit(False)), F.lit("email_taken"))
              .when(F.coalesce("_u", F.lit(False)), F.lit("username_taken")))
    creatable = ~((F.col("role") == "artist") &
                  ~F.coalesce(F.col("artist_name").rlike(r"\S"), F.lit(False)))
    state = base.select("request_id", "email", "username", "role", "artist_name",
                        creatable.alias("creatable"), static.alias("outcome")).checkpoint()
    while True:  # the first open request settles in every round
        decided = state.where(F.col("outcome").isNotNull())
        open_ = state.where(F.col("outcome").isNull())
        if open_.isEmpty():
            break
        created = decided.where(F.col("outcome") == "created")
        first_created_email = created.groupBy("email").agg(F.min("request_id").alias("ce"))
        first_created_name = created.groupBy("username").agg(F.min("request_id").alias("cu"))
        waiting = open_.where("creatable")  # requests that cannot be created hold up no others
        first_open_email = waiting.groupBy("email").agg(F.min("request_id").alias("oe"))
        first_open_name = waiting.groupBy("username").agg(F.min("request_id").alias("ou"))
        o = (open_.join(first_created_email, "email", "left").join(first_created_name, "username", "left")
             .join(first_open_email, "email", "left").join(first_open_name, "username", "left"))
        rid = F.col("request_id")
        email_blocked = F.coalesce(F.col("ce") < rid, F.lit(False))
        name_blocked = F.coalesce(F.col("cu") < rid, F.lit(False))
        email_settled = F.coalesce(F.col("oe") >= rid, F.lit(True))
        name_settled = F.coalesce(F.col("ou") >= rid, F.lit(True))
        new_outcome = (F.when(email_blocked, F.lit("email_taken"))
                       .when(email_settled & name_blocked, F.lit("username_taken"))
                       .when(email_settled & name_settled & F.col("creatable"), F.lit("created"))
                       .when(email_settled & name_settled, F.lit("artist_name_required")))
        stepped = o.select("request_id", "email", "username", "role", "artist_name", "creatable",
                           new_outcome.alias("outcome"))
        state = decided.unionByName(stepped).checkpoint()
    outcome = state.select("request_id", "outcome")
    created = state.where(F.col("outcome") == "created")
    return {"outcome": outcome,
            "users": created.select("request_id", "username", "email", "role"),
            "artists": created.where(F.col("role") == "artist").select(
                "request_id", F.col("artist_name").alias("name"))}


def object_keys(uploads: DataFrame) -> DataFrame:
    """Object keys and stored metadata of uploaded audio files.

    key = users/<user>/<yyyy/MM/dd>/<first 8 hex of MD5>_<filename>;
    supplied metadata keys are stored with a ``custom-`` prefix.
    """
    file_hash = F.substring(F.md5("content"), 1, 8)
    day = F.date_format("uploaded_at", "yyyy/MM/dd")
    key = F.concat(F.lit("users/"), F.col("user_id").cast("string"), F.lit("/"), day, F.lit("/"),
                   file_hash, F.lit("_"), F.col("filename"))
    ext = F.lower(F.regexp_extract("filename", r"(\.[^.]*)$", 1))
    ctype = (F.when(ext == ".wav", "audio/wav").when(ext == ".flac", "audio/flac")
             .when(ext == ".m4a", "audio/mp4").when(ext == ".ogg", "audio/ogg").when(ext == ".aac", "audio/aac")
             .otherwise("audio/mpeg"))
    base = F.create_map(
        F.lit("user-id"), F.col("user_id").cast("string"), F.lit("original-filename"), F.col("filename"),
        F.lit("file-hash"), file_hash,
        F.lit("upload-timestamp"), F.date_format("uploaded_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
    custom = F.transform_keys(F.coalesce("metadata", F.create_map().cast("map<string,string>")),
                              lambda k, v: F.concat(F.lit("custom-"), k))
    return uploads.select("upload_id", key.alias("key"), file_hash.alias("file_hash"),
                          ctype.alias("content_type"), F.map_concat(base, custom).alias("metadata"))


COVER_TYPES = ("image/jpeg", "image/png", "image/gif", "image/webp")
COVER_BYTES = 10 * 1024 * 1024


def cover_uploads(uploads: DataFrame) -> DataFrame:
    """Check uploaded cover images, and derive where each accepted one is stored.

    ``reason`` is the first rule that an upload breaks. A cover belongs to its
    track, or without one to its album: ``tracks/<id>/<yyyy/MM/dd>/<first 8 hex of
    MD5>_<filename>``. Refused uploads have no key.
    """
    track, album = (F.nullif(c, F.lit(0)) for c in ("track_id", "album_id"))
    reason = (F.when(~F.coalesce(F.col("content_type").isin(*COVER_TYPES), F.lit(False)), "bad_type")
              .when(F.octet_length("content") > COVER_BYTES, "too_large")
              .when(F.coalesce(track, album).isNull(), "no_owner"))
    file_hash = F.when(reason.isNull(), F.substring(F.md5("content"), 1, 8))
    owner = F.coalesce(F.concat(F.lit("tracks/"), track), F.concat(F.lit("albums/"), album))
    key = F.concat_ws("/", owner, F.date_format("uploaded_at", "yyyy/MM/dd"), F.concat(file_hash, F.lit("_"), "filename"))
    return uploads.select("upload_id", reason.alias("reason"), F.when(reason.isNull(), key).alias("key"), file_hash.alias("file_hash"))


def album_import(albums_in: DataFrame, files: DataFrame, delimiter: str = "\n") -> DataFrame:
    """Import albums with their files.

    ``albums_in`` holds (album_key, title, artist_id, genre_id, track_data,
    uploaded_at) where ``track_data`` is a delimited list of JSON entries
    ``{"title": .., "filename": ..}``; ``files`` holds (album_key, filename).
    Each file is matched to the first entry naming it; tracks inherit the
    album's artist and genre; a file without an entry rejects the whole
    album. Returns one row per file with its stored path.
    """
    entries = (albums_in.select("album_key", F.posexplode(F.split("track_data", delimiter)).alias("pos", "raw"))
               .where(F.trim("raw") != "")
               .select("album_key", "pos", F.from_json("raw", "title string, filename string").alias("e"))
               .select("album_key", "pos", F.col("e.title").alias("track_title"),
                       F.col("e.filename").alias("filename")))
    first = entries.groupBy("album_key", "filename").agg(
        F.min_by(F.struct("pos", "track_title"), F.col("pos")).alias("m"))
    j = files.join(first, ["album_key", "filename"], "left").join(
        albums_in.select("album_key", "artist_id", "genre_id", "uploaded_at"), "album_key")
    ext = F.regexp_extract("filename", r"(\.[^.]*)$", 1)
    stamp = F.date_format("uploaded_at", "yyyyMMddHHmmss")
    per_file = j.select(
        "album_key", "filename", F.col("m.pos").alias("entry"), F.col("m.track_title").alias("track_title"),
        "artist_id", "genre_id",
        F.when(F.col("m").isNotNull(), F.concat(F.col("m.track_title"), F.lit("_"), stamp, ext)).alias("path"),
        F.col("m").isNotNull().alias("matched"))
    ok = per_file.groupBy("album_key").agg(F.bool_and("matched").alias("album_ok"))
    return per_file.join(ok, "album_key")


PROVIDER_TRACK_SCHEMA = (
    "id string, name string, artists array<struct<name:string>>, "
    "album struct<name:string, release_date:string, images:array<struct<url:string>>>, "
    "duration_ms int, preview_url string, external_urls struct<spotify:string>, popularity int, "
    "explicit boolean")
AUDIO_FEATURE_SCHEMA = (
    "id string, tempo double, energy double, valence double, danceability double, acousticness double, "
    "instrumentalness double, liveness double, speechiness double")


def flatten_provider_tracks(payloads: DataFrame) -> DataFrame:
    """Landed provider track JSON (column ``json``) as catalog columns.

    The first artist name (or ''), the album name and release date, the
    first image URL (or NULL), and the scalar fields.
    """
    p = payloads.select(F.from_json("json", PROVIDER_TRACK_SCHEMA).alias("t"))
    return p.select(
        F.col("t.id").alias("provider_id"), F.col("t.name").alias("title"),
        F.coalesce(F.try_element_at("t.artists", F.lit(1))["name"], F.lit("")).alias("artist_name"),
        F.col("t.album.name").alias("album_title"), F.col("t.album.release_date").alias("release_date"),
        F.try_element_at("t.album.images", F.lit(1))["url"].alias("image_url"),
        F.col("t.duration_ms").alias("duration_ms"), F.col("t.preview_url").alias("preview_url"),
        F.col("t.external_urls.spotify").alias("external_url"), F.col("t.popularity").alias("popularity"),
        F.col("t.explicit").alias("explicit"))


def flatten_audio_features(payloads: DataFrame, tracks: DataFrame) -> DataFrame:
    """Provider audio-feature JSON joined to tracks by external id (features NULL when absent)."""
    f = payloads.select(F.from_json("json", AUDIO_FEATURE_SCHEMA).alias("f")).select("f.*")
    feats = f.withColumnRenamed("id", "provider_id").dropDuplicates(["provider_id"])
    return tracks.where(F.col("provider_id").isNotNull()).select(F.col("id").alias("track_id"), "provider_id").join(
        feats, "provider_id", "left")
