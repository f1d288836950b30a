"""Overlapping windows of activity, built from short panes.

A pane holds each user once, however often they acted in it. A window's users are
those of all its panes together. Instead of copying every pane into each window
that covers it, a user adds one to the window in which they first count and takes
it away after the last, and running sums over the window starts give the numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.numeric import half_up
from cadenza.operators.common import user0

DAY = 1440


def panes(track_events: DataFrame, minutes: int, slide: int) -> DataFrame:
    """Actions per user and pane: ``day`` (since 1970), ``pane`` (its first minute since 1970), ``user_id``, ``actions``.

    Panes are as long as possible while every window consists of whole ones.
    """
    length = math.gcd(minutes, slide)
    minute = F.floor(F.unix_seconds("timestamp") / 60)
    return (track_events.select((F.floor(minute / length) * length).alias("pane"), user0())
            .groupBy("pane", "user_id").agg(F.count(F.lit(1)).alias("actions"))
            .select(F.floor(F.col("pane") / DAY).cast("int").alias("day"), "pane", "user_id", "actions"))


def windows(stored: DataFrame, minutes: int, slide: int) -> DataFrame:
    """All windows that hold an event of the panes ``stored``, with ``day``, the day that they start on.

    A user may stand in several rows of one pane. Windows start at whole multiples
    of ``slide`` minutes and may be at most a day long.
    """
    if not (1 <= minutes <= DAY and slide >= 1):
        raise ValueError("minutes must be 1 to 1440 and slide at least 1")
    by_user = Window.partitionBy("user_id").orderBy("pane")
    # Windows are numbered by their start; a pane lies in those from ``first`` to ``last``.
    last = F.floor(F.col("pane") / slide)
    rows = stored.groupBy("pane", "user_id").agg(F.sum("actions").alias("actions")).select(
        "actions", (F.floor((F.col("pane") - minutes) / slide) + 1).alias("first"), last.alias("last"),
        F.lag(last).over(by_user).alias("counted"))
    spans = (rows.select(F.inline(F.array(
        F.struct("first", "last", "actions", F.lit(0).alias("users")),
        F.struct(F.greatest("first", F.col("counted") + 1).alias("first"), "last", F.lit(0).cast("long").alias("actions"),
                 F.lit(1).alias("users")))))
        .where("first <= last").groupBy("first", "last").agg(F.sum("actions").alias("actions"), F.sum("users").alias("users")))

    def day(window: str) -> Column:
        return F.floor(F.col(window) * slide / DAY)

    def first_of(day: Column) -> Column:
        return F.ceil(day * DAY / slide)

    # Each day has running sums of its own, so that no task goes through the whole calendar.
    parts = spans.withColumn("day", F.explode(F.sequence(day("first"), day("last"))))
    steps = parts.select("day", F.inline(F.array(
        F.struct(F.greatest("first", first_of(F.col("day"))).alias("window"), "actions", "users"),
        F.struct((F.col("last") + 1).alias("window"), (-F.col("actions")).alias("actions"), (-F.col("users")).alias("users")))))
    steps = (steps.where(F.col("window") < first_of(F.col("day") + 1))
             .groupBy("day", "window").agg(F.sum("actions").alias("actions"), F.sum("users").alias("users")))
    by_window = Window.partitionBy("day").orderBy("window")
    levels = steps.select(
        "day", "window", F.sum("actions").over(by_window).alias("total_actions"), F.sum("users").over(by_window).alias("active_users"),
        (F.coalesce(F.lead("window").over(by_window), first_of(F.col("day") + 1)) - 1).alias("until"))
    start = F.col("window") * slide * 60
    return (levels.where("total_actions > 0").withColumn("window", F.explode(F.sequence("window", "until")))
            .select(F.timestamp_seconds(start).alias("window_start"), F.timestamp_seconds(start + minutes * 60).alias("window_end"),
                    "active_users", "total_actions",
                    half_up(F.col("total_actions") / F.col("active_users"), 1).alias("actions_per_user"), F.col("day").cast("int").alias("day")))


STREAM_SLIDING_ACTIVITY_SQL = """
WITH e AS (SELECT CAST(floor(epoch(timestamp) / 900) AS BIGINT) AS pane, coalesce(user_id, 0) AS user_id FROM track_events),
w AS (SELECT pane - k AS w, user_id FROM e, unnest([0, 1, 2, 3]) AS t(k))
SELECT timezone('UTC', to_timestamp(w * 900)) AS window_start, timezone('UTC', to_timestamp(w * 900 + 3600)) AS window_end,
  CAST(count(DISTINCT user_id) AS BIGINT) AS active_users, CAST(count(*) AS BIGINT) AS total_actions,
  floor(count(*) / count(DISTINCT user_id) * 10 + 0.5) / 10 AS actions_per_user
FROM w GROUP BY w
"""
