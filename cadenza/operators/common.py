"""Shared projections of the event logs with the stored defaults applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.time import rolling

PLAY = "play"


def user0(c: str = "user_id") -> Column:
    """User id with NULL as 0 (the anonymous listener)."""
    return F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)


def zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)


def is_play() -> Column:
    """Action exactly 'play' (case- and space-sensitive)."""
    return F.col("action") == F.lit(PLAY)


def plays_in(track_events: DataFrame, as_of, days: float) -> DataFrame:
    """Plays of ``[as_of - days, as_of]``; repeats are kept."""
    return track_events.where(is_play() & rolling(F.col("timestamp"), as_of, days))


def known_user() -> Column:
    """A signed-in user: user_id neither NULL nor 0."""
    return F.col("user_id").isNotNull() & (F.col("user_id") != 0)
