"""Listener similarity and neighbour-based track recommendations.

``similar_users``: for every target user, the seed set is their top 20
tracks of the last 30 days; another user's ``common_tracks`` is the number
of their plays of seed tracks and ``total_tracks`` the number of distinct
seed tracks they played. The score is not symmetric and may exceed 100.

Scale. A naive plan joins every target's seeds with every listener of the
seed track, which for a hit track (one track may hold a third of all plays)
emits targets x listeners pairs. Instead tracks are split by listener count:

* light tracks (at most ``heavy_listeners`` listeners) are expanded into
  (target, other) pairs; each such track yields at most
  ``heavy_listeners ** 2`` pairs, so the expansion is linear in the data;
* heavy tracks are never expanded per target. First, each heavy track keeps
  only its ``per_track`` most frequent listeners; users on those lists are
  scored exactly. A user on none of the lists of a target's heavy seeds can
  reach at most the sum of the lists' last counts, so a target whose
  ``limit``-th user beats that bound is final.
* only the remaining targets use the second method: targets are grouped by
  their set of heavy seed tracks, and for each distinct set the other users
  are ranked once by their plays of that set, keeping ``limit + 1``. This is
  exact: a user whose only overlap is through heavy tracks has the same
  score in the set ranking as in the target's ranking, and every user ranked
  above it there is also ranked above it for the target (light overlap only
  adds), so it cannot be beyond place ``limit + 1`` (one place may be the
  target itself).

Users with light overlap are scored exactly from the pair expansion plus a
lookup of their heavy plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.numeric import half_up
from cadenza.functions.ranking import check_limit, top_k_per_group
from cadenza.functions.time import AS_OF
from cadenza.operators.common import plays_in, user0
from cadenza.session import checkpoint_root

WINDOW_DAYS = 30
READ_BLOCK = 256


def play_counts(track_events: DataFrame, as_of=AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    """(user_id, track_id, c): plays per user and track, anonymous as user 0."""
    return (plays_in(track_events, as_of, days).select(user0(), "track_id")
            .groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("c")))


def similar_users(track_events: DataFrame, as_of=AS_OF, limit: int = 10, seeds: int = 20,
                  min_common: int = 3, heavy_listeners: int = 1000, per_track: int = 200,
                  counts: DataFrame | None = None) -> DataFrame:
    """Per target user, the ``limit`` users who played most of the target's seed tracks.

    ``counts`` may pass in an already computed ``play_counts`` table. Within
    one plan the branches below share its shuffle (Spark reuses identical
    exchanges), so the events are aggregated once.
    """
    check_limit(limit, 1, 50)
    counts = play_counts(track_events, as_of) if counts is None else counts
    seed = (top_k_per_group(counts.where(F.col("user_id") >= 1), ["user_id"],
                            [F.desc("c"), F.asc("track_id")], seeds)
            .select(F.col("user_id").alias("a"), F.col("track_id").alias("s")))
    seed_n = seed.groupBy("a").agg(F.count(F.lit(1)).alias("n_seeds"))
    others = counts.select(F.col("user_id").alias("b"), F.col("track_id").alias("s"), "c")

    heavy = (counts.groupBy("track_id").agg(F.count(F.lit(1)).alias("listeners"))
             .where(F.col("listeners") > heavy_listeners).select(F.col("track_id").alias("s")))
    seed_heavy = seed.join(heavy, "s", "left_semi")
    seed_light = seed.join(heavy, "s", "left_anti")
    heavy_plays = others.join(heavy, "s", "left_semi")

    # Users sharing a light seed track: exact pair expansion, then their heavy plays.
    light = (seed_light.join(others, "s").where(F.col("a") != F.col("b"))
             .groupBy("a", "b").agg(F.sum("c").alias("lc"), F.count(F.lit(1)).alias("lt")))
    light_heavy = (light.select("a", "b").join(seed_heavy, "a")
                   .join(heavy_plays, ["b", "s"])
                   .groupBy("a", "b").agg(F.sum("c").alias("hc"), F.count(F.lit(1)).alias("ht")))
    light_exact = light.join(light_heavy, ["a", "b"], "left").select(
        "a", "b", (F.col("lc") + F.coalesce("hc", F.lit(0))).alias("common"),
        (F.col("lt") + F.coalesce("ht", F.lit(0))).alias("total"))

    order = [F.desc("common"), F.desc("total"), F.asc("b")]

    # Heavy tracks, first pass: each keeps its ``per_track`` most frequent
    # listeners. A user outside every list of the target's heavy seeds (and
    # without light overlap) has common_tracks <= the sum of the lists' last
    # counts, so a target whose ``limit``-th candidate beats that bound (or
    # whose bound is below ``min_common``) is settled.
    tops = top_k_per_group(heavy_plays, ["s"], [F.desc("c"), F.asc("b")], per_track, rank_col="r")
    tails = tops.groupBy("s").agg(
        F.when(F.count(F.lit(1)) >= per_track, F.min("c")).otherwise(F.lit(0)).alias("tail"))
    bound = seed_heavy.join(tails, "s").groupBy("a").agg(F.sum("tail").alias("bound"))
    listed = (seed_heavy.join(tops.select("s", "b"), "s").select("a", "b").distinct()
              .where(F.col("a") != F.col("b")).join(light_exact.select("a", "b"), ["a", "b"], "left_anti"))
    listed_exact = (listed.join(seed_heavy, "a").join(heavy_plays, ["b", "s"])
                    .groupBy("a", "b").agg(F.sum("c").alias("common"), F.count(F.lit(1)).alias("total")))
    first = top_k_per_group(light_exact.unionByName(listed_exact).where(F.col("common") >= min_common),
                            ["a"], order, limit)
    check = (first.groupBy("a").agg(F.count(F.lit(1)).alias("n"), F.min("common").alias("last"))
             .join(bound, "a", "right"))
    settled = ((F.col("bound") < min_common) |
               ((F.coalesce("n", F.lit(0)) >= limit) & (F.col("last") > F.col("bound"))))
    unsettled = check.where(~settled).select("a")

    # Unsettled targets: one ranking of all listeners per distinct heavy seed set.
    target_sets = (seed_heavy.join(unsettled, "a", "left_semi")
                   .groupBy("a").agg(F.sort_array(F.collect_list("s")).alias("g")))
    set_members = target_sets.select("g").distinct().select("g", F.explode("g").alias("s"))
    set_scores = (set_members.join(heavy_plays, "s")
                  .groupBy("g", "b").agg(F.sum("c").alias("common"),
                                         F.count(F.lit(1)).alias("total")))
    set_top = top_k_per_group(set_scores, ["g"], order, limit + 1).drop("rank")
    heavy_only = (target_sets.join(set_top, "g").where(F.col("a") != F.col("b"))
                  .select("a", "b", "common", "total")
                  .join(light_exact.select("a", "b"), ["a", "b"], "left_anti"))
    second = top_k_per_group(
        light_exact.join(unsettled, "a", "left_semi").unionByName(heavy_only)
        .where(F.col("common") >= min_common), ["a"], order, limit)

    ranked = first.join(unsettled, "a", "left_anti").unionByName(second)
    return ranked.join(seed_n, "a").select(
        F.col("a").alias("user_id"), "rank", F.col("b").alias("similar_user_id"),
        F.col("common").cast("long").alias("common_tracks"),
        F.col("total").cast("long").alias("total_tracks"),
        half_up(F.col("common") / F.col("n_seeds") * F.lit(100.0), 1).alias("score"))


SIMILAR_USERS_SQL = """
WITH c AS (
  SELECT coalesce(user_id, 0) AS user_id, track_id, count(*) AS c
  FROM track_events
  WHERE action = 'play'
    AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
  GROUP BY 1, 2
), s AS (
  SELECT user_id AS a, track_id AS s FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, track_id) AS rn
    FROM c WHERE user_id >= 1) WHERE rn <= 20
), n AS (SELECT a, count(*) AS n_seeds FROM s GROUP BY a),
p AS (
  SELECT s.a, c.user_id AS b, sum(c.c) AS common, count(*) AS total
  FROM s JOIN c ON c.track_id = s.s WHERE c.user_id <> s.a
  GROUP BY 1, 2 HAVING sum(c.c) >= 3
), r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY common DESC, total DESC, b) AS rnk FROM p)
SELECT r.a AS user_id, CAST(rnk AS INTEGER) AS rank, r.b AS similar_user_id,
       CAST(common AS BIGINT) AS common_tracks, CAST(total AS BIGINT) AS total_tracks,
       floor(common / n.n_seeds::DOUBLE * 100.0 * 10 + 0.5) / 10 AS score
FROM r JOIN n ON n.a = r.a WHERE rnk <= 10
"""


def recommend_tracks(track_events: DataFrame, as_of=AS_OF, limit: int = 10,
                     neighbours: int = 10, heavy_listeners: int = 1000,
                     heavy_tracks: int = 1000) -> DataFrame:
    """Tracks the target's similar users played in the window and the target did not.

    A candidate's score is the sum of ``common_tracks`` over the neighbours
    who played it. Neighbours with more than ``heavy_tracks`` distinct
    tracks (the anonymous listener plays most of the catalog) are never
    expanded per target:

    * tracks of light neighbours are expanded and scored exactly, adding
      the weights of heavy neighbours who also played them (a lookup);
    * the remaining candidates are played by heavy neighbours only. Their
      score depends only on which heavy neighbours played them, so the
      tracks of each distinct heavy-neighbour set are split into classes by
      that subset, ranked by id once per class (with a partial limit before
      the shuffle), and a target reads only the first
      ``limit + |own tracks| + |light candidates|`` of each class: a
      heavy-only track beyond that position has at least ``limit`` tracks of
      equal or higher score before it.
    """
    # The neighbour table (at most ``neighbours`` rows per user) is read by
    # several branches; it is written once to the checkpoint folder.
    checkpoint_root(track_events.sparkSession)
    counts = play_counts(track_events, as_of)
    near = similar_users(track_events, as_of, neighbours, heavy_listeners=heavy_listeners,
                         counts=counts).select(
        F.col("user_id").alias("a"), F.col("similar_user_id").alias("b"),
        F.col("common_tracks").alias("w")).checkpoint(eager=True)
    theirs = counts.select(F.col("user_id").alias("b"), "track_id")
    mine = counts.select(F.col("user_id").alias("a"), "track_id")
    heavy_users = (counts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > heavy_tracks).select(F.col("user_id").alias("b")))
    near_heavy = near.join(heavy_users, "b", "left_semi")
    near_light = near.join(heavy_users, "b", "left_anti")
    heavy_plays = theirs.join(heavy_users, "b", "left_semi")

    light = (near_light.join(theirs, "b").join(mine, ["a", "track_id"], "left_anti")
             .groupBy("a", "track_id").agg(F.sum("w").alias("lw")))
    light_heavy = (light.select("a", "track_id").join(near_heavy, "a").join(heavy_plays, ["b", "track_id"])
                   .groupBy("a", "track_id").agg(F.sum("w").alias("hw")))
    light_exact = light.join(light_heavy, ["a", "track_id"], "left").select(
        "a", "track_id", (F.col("lw") + F.coalesce("hw", F.lit(0))).alias("score"))

    sets = near_heavy.groupBy("a").agg(F.sort_array(F.collect_list("b")).alias("g"),
                                       F.map_from_entries(F.collect_list(F.struct("b", "w"))).alias("wmap"))
    own = mine.groupBy("a").agg(F.count(F.lit(1)).alias("n_own"))
    n_light = light.groupBy("a").agg(F.count(F.lit(1)).alias("n_light"))
    need = (sets.join(own, "a", "left").join(n_light, "a", "left")
            .withColumn("n_need", F.lit(limit) + F.coalesce("n_own", F.lit(0)) + F.coalesce("n_light", F.lit(0))))
    n_max = need.agg(F.max("n_need")).first()[0] or 0
    classes = (sets.select("g").distinct().select("g", F.explode("g").alias("b")).join(heavy_plays, "b")
               .groupBy("g", "track_id").agg(F.sort_array(F.collect_list("b")).alias("s")))
    firsts = (top_k_per_group(classes, ["g", "s"], [F.asc("track_id")], n_max, rank_col="r")
              .withColumn("bucket", F.floor((F.col("r") - 1) / READ_BLOCK)))
    # A target joins only the rank blocks it needs, so a target needing few
    # tracks does not read the longest prefix any other target needs.
    wants = need.withColumn("bucket", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("n_need") - 1) / READ_BLOCK))))
    heavy_only = (wants.join(firsts, ["g", "bucket"]).where(F.col("r") <= F.col("n_need"))
                  .select("a", "track_id", F.aggregate("s", F.lit(0).cast("long"),
                                                       lambda acc, h: acc + F.col("wmap")[h]).alias("score"))
                  .join(mine, ["a", "track_id"], "left_anti")
                  .join(light.select("a", "track_id"), ["a", "track_id"], "left_anti"))
    cand = light_exact.unionByName(heavy_only)
    ranked = top_k_per_group(cand, ["a"], [F.desc("score"), F.asc("track_id")], limit)
    return ranked.select(F.col("a").alias("user_id"), "rank", "track_id", F.col("score").cast("long").alias("score"))


RECOMMEND_TRACKS_SQL = """
WITH c AS (
  SELECT coalesce(user_id, 0) AS user_id, track_id, count(*) AS c
  FROM track_events
  WHERE action = 'play'
    AND timestamp BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY
                      AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
  GROUP BY 1, 2
), s AS (
  SELECT user_id AS a, track_id AS s FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, track_id) AS rn
    FROM c WHERE user_id >= 1) WHERE rn <= 20
), p AS (
  SELECT s.a, c.user_id AS b, sum(c.c) AS common, count(*) AS total
  FROM s JOIN c ON c.track_id = s.s WHERE c.user_id <> s.a
  GROUP BY 1, 2 HAVING sum(c.c) >= 3
), nb AS (
  SELECT a, b, common FROM (
    SELECT *, row_number() OVER (PARTITION BY a ORDER BY common DESC, total DESC, b) AS rnk FROM p)
  WHERE rnk <= 10
), cand AS (
  SELECT nb.a, c.track_id, sum(nb.common) AS score
  FROM nb JOIN c ON c.user_id = nb.b
  WHERE NOT EXISTS (SELECT 1 FROM c m WHERE m.user_id = nb.a AND m.track_id = c.track_id)
  GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY score DESC, track_id) AS rnk FROM cand)
SELECT a AS user_id, CAST(rnk AS INTEGER) AS rank, track_id, CAST(score AS BIGINT) AS score
FROM r WHERE rnk <= 10
"""
