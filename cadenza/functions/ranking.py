"""Top-k helpers with complete tie-breaks.

Global top-k sorts with ``orderBy(..).limit(k)``, which plans as a
distributed ``TakeOrderedAndProject``; only the k survivors are numbered.
Per-group top-k uses ``row_number()`` over ``partitionBy(group)``; the
``rank <= k`` filter lets Spark insert a partial ``WindowGroupLimit`` before
the shuffle, so each task forwards at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order``, numbered from 1 in ``rank_col``."""
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int | None,
                    rank_col: str = "rank", first: int = 0) -> DataFrame:
    """Rows ranked within each group; keeps ranks ``first+1 .. first+k``.

    ``k=None`` keeps every rank after ``first``.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    cond = F.col(rank_col) > F.lit(first)
    if k is not None:
        cond = cond & (F.col(rank_col) <= F.lit(first + k))
    return ranked.where(cond)


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """All rows that hold one of the first k different values of ``order`` within their group.

    Repeats of a value count once, so an item found in several ways takes one place;
    each task forwards its own first values only.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_place", F.dense_rank().over(w)).where(F.col("_place") <= k).drop("_place")


def check_limit(limit: int, low: int = 1, high: int = 100) -> int:
    if not (low <= limit <= high):
        raise ValueError(f"limit must be within {low}..{high}: {limit}")
    return limit
