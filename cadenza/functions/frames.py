"""DataFrame-level helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import scratch_path


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row holding all their columns.

    Every column of every frame becomes a (name, value) row; the stacked rows
    are pivoted back with one aggregation, so no cartesian product is planned
    and each input aggregate is computed once. Values are bigint.
    """
    stacked = None
    names: list[str] = []
    for df in frames:
        entries = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("long").alias("v"))
                            for c in df.columns])
        part = df.select(F.explode(entries).alias("e")).select("e.k", "e.v")
        names.extend(df.columns)
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.agg(*[F.max(F.when(F.col("k") == n, F.col("v"))).alias(n) for n in names])


def stored_rows(small: DataFrame) -> DataFrame:
    """Write a few computed rows to the checkpoint folder, so that reading them twice computes them once."""
    path = scratch_path(small.sparkSession, f"rows-{uuid.uuid4().hex}")
    small.coalesce(1).write.parquet(path)
    return small.sparkSession.read.schema(small.schema).parquet(path)


def attach(small: DataFrame, dim: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join columns of a (possibly huge) dimension onto a small frame such as a top-k.

    ``small`` must have a size bound (a limit); ``key`` must be unique in
    ``dim``, which is streamed past the broadcast rows and never shuffled. A
    left join reads ``small`` twice, for the keys to look up and for the rows
    to keep, so pass one that is stored.
    """
    if how == "inner":
        return dim.join(F.broadcast(small), key)
    keys = small.select(key).where(F.col(key).isNotNull()).distinct()
    matched = dim.join(F.broadcast(keys), key, "left_semi")
    return small.join(F.broadcast(matched), key, how)
