"""Streams that keep results current by adding to them.

A batch never reads the raw rows of earlier ones. It adds its own sums to the
stored results of the days that it touches, or its own panes to the stored ones,
and rewrites only those days. Rows count however late they arrive, and a batch
that is repeated after a stop counts once. An output folder belongs to one
checkpoint.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadenza.operators import sliding
from cadenza.operators.common import user0, zero
from cadenza.sources.event_log import write_batch
from cadenza.sources.versioned import VersionedTable
from cadenza.streaming.streams import _start, path_exists

ENDPOINTS = ("date date, endpoint string, status_code int, requests long, total_response_ms long, max_response_ms long, "
             "request_bytes long, response_bytes long")
SEARCHES = "date date, query string, search_type string, searches long, total_results long, unique_users long"


def day_number(date: str = "date"):
    """``yyyyMMdd`` as an integer; rows without a time are on day 0."""
    return F.coalesce(F.date_format(date, "yyyyMMdd").cast("int"), F.lit(0))


def _days(rows: DataFrame, column: str = "day") -> list[int]:
    """The days of a batch, at most as many as the calendar days that its rows span."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def add_to_days(table: VersionedTable, part: DataFrame, keys: list[str], epoch: int) -> None:
    """Add the sums of a batch to the stored rows of its days; columns named ``max_...`` keep the larger value.

    ``part`` has the columns of the table. A batch that the table has already
    taken in is passed over.
    """
    if int(table.mark() or -1) >= epoch:
        return
    part = part.withColumn("day", day_number())
    days = _days(part)
    if days:
        merged = table.read(days).unionByName(part).groupBy("day", *keys).agg(*[
            (F.max if c.startswith("max_") else F.sum)(c).alias(c) for c in part.columns if c not in ("day", *keys)])
        table.replace(days, merged, str(epoch))


def endpoint_table(spark: SparkSession, out: str) -> VersionedTable:
    return VersionedTable(spark, os.path.join(out, "endpoints"), ENDPOINTS, "day")


def search_table(spark: SparkSession, out: str) -> VersionedTable:
    return VersionedTable(spark, os.path.join(out, "searches"), SEARCHES, "day")


def stream_endpoint_rollup(requests: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Keep requests, latency and bytes per date, endpoint and status in ``endpoint_table(spark, out)``."""
    def batch(df: DataFrame, epoch: int) -> None:
        keys = ["date", "endpoint", "status_code"]
        part = df.select(F.to_date("timestamp").alias("date"), "endpoint", "status_code", "response_time_ms",
                         zero("request_size"), zero("response_size")).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("requests"), F.sum("response_time_ms").alias("total_response_ms"),
            F.max("response_time_ms").alias("max_response_ms"), F.sum("request_size").alias("request_bytes"),
            F.sum("response_size").alias("response_bytes"))
        add_to_days(endpoint_table(df.sparkSession, out), part, keys, epoch)
    return _start(requests, batch, checkpoint, available_now, processing_time)


def stream_search_rollup(searches: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Keep searches, results and exact users per date, query and type in ``search_table(spark, out)``.

    ``out/users`` lists who searched what on which day. Users that it does not
    list yet are new and add one each.
    """
    users_path = os.path.join(out, "users")

    def batch(df: DataFrame, epoch: int) -> None:
        spark, tag = df.sparkSession, f"e{epoch}"
        keys = ["date", "query", "search_type"]
        part = df.select(F.to_date("timestamp").alias("date"), "query", F.coalesce("search_type", F.lit("general")).alias("search_type"),
                         zero("results_count"), user0()).groupBy(*keys, "user_id").agg(
            F.count(F.lit(1)).alias("searches"), F.sum("results_count").alias("total_results")).withColumn("day", day_number())
        users = part.select("day", *keys, "user_id")
        if path_exists(spark, users_path):
            known = spark.read.schema(T.StructType([*users.schema, T.StructField("batch", T.StringType())])).parquet(users_path)
            # The days stand in the filter themselves, so only their folders are read.
            known = known.where(F.col("day").isin(_days(part)) & (F.col("batch") != tag))
            same = reduce(lambda a, b: a & b, [users[c].eqNullSafe(known[c]) for c in (*keys, "user_id")])
            users = users.join(known, same & (users["day"] == known["day"]), "left_anti")
        write_batch(users, users_path, tag, "day")
        stored = spark.read.schema(users.schema.add("batch", "string")).parquet(users_path)
        new = stored.where(F.col("day").isin(_days(part)) & (F.col("batch") == tag)).groupBy(*keys).agg(F.count(F.lit(1)).alias("unique_users"))
        nothing = F.lit(0).cast("long")
        sums = part.groupBy(*keys).agg(F.sum("searches").alias("searches"), F.sum("total_results").alias("total_results"))
        both = sums.withColumn("unique_users", nothing).unionByName(new.withColumns({"searches": nothing, "total_results": nothing}))
        add_to_days(search_table(spark, out), both, keys, epoch)
    return _start(searches, batch, checkpoint, available_now, processing_time)


def log_rollups(spark: SparkSession, endpoints_out: str, searches_out: str) -> DataFrame:
    """Both stored rollups in common columns."""
    endpoints = endpoint_table(spark, endpoints_out).read().selectExpr(
        "'endpoint' as rollup", "date", "endpoint as name", "cast(status_code as string) as kind", "requests as events",
        "total_response_ms as total", "cast(null as long) as unique_users")
    searches = search_table(spark, searches_out).read().selectExpr(
        "'search' as rollup", "date", "query as name", "search_type as kind", "searches as events", "total_results as total", "unique_users")
    return endpoints.unionByName(searches)


STREAM_LOG_ROLLUPS_SQL = """
SELECT 'endpoint' AS rollup, CAST(timezone('UTC', timestamp) AS DATE) AS date, endpoint AS name, CAST(status_code AS VARCHAR) AS kind,
  CAST(count(*) AS BIGINT) AS events, CAST(sum(response_time_ms) AS BIGINT) AS total, CAST(NULL AS BIGINT) AS unique_users
FROM api_requests GROUP BY 2, 3, 4
UNION ALL
SELECT 'search', CAST(timezone('UTC', timestamp) AS DATE), query, coalesce(search_type, 'general'),
  CAST(count(*) AS BIGINT), CAST(sum(coalesce(results_count, 0)) AS BIGINT), CAST(count(DISTINCT coalesce(user_id, 0)) AS BIGINT)
FROM search_events GROUP BY 2, 3, 4
"""


def stream_sliding_activity(events: DataFrame, out: str, checkpoint: str, minutes: int = 60, slide: int = 15,
                            available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the windows of ``sliding.windows`` current in ``out/windows``, by the day that they start on."""
    panes_path, windows_path = os.path.join(out, "panes"), os.path.join(out, "windows")

    def batch(df: DataFrame, epoch: int) -> None:
        new = sliding.panes(df, minutes, slide)
        write_batch(new, panes_path, f"e{epoch}", "day")
        # A window that holds one of the new panes starts on its day or on the day before.
        schema = new.schema.add("batch", "string")
        stored = df.sparkSession.read.schema(schema).parquet(panes_path)
        touched = _days(stored.where(F.col("batch") == f"e{epoch}"))
        starts = sorted({day - back for day in touched for back in (0, 1)})
        if starts:
            needed = stored.where(F.col("day").isin(sorted({day + on for day in starts for on in (0, 1)})))
            renewed = sliding.windows(needed, minutes, slide).where(F.col("day").isin(starts))
            renewed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(windows_path)
    return _start(events, batch, checkpoint, available_now, processing_time)
