"""Multi-output batch runs: the hourly upload ETL, the catalog snapshot, the
rollup refresh and the monitoring record.

Every run writes each output as a new version under its own folder
(``<out>/<table>/run=<run_id>``) and the file registry last, so a failed
run is simply repeated: outputs are keyed (by path, date or table) and a
rerun over the same input writes the same rows.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.frames import stored_rows
from cadenza.functions.time import AS_OF, as_utc
from cadenza.operators import etl, retention, rollups
from cadenza.sources import event_log
from cadenza.sources.outputs import month_of, publish
from cadenza.sources.versioned import VersionedTable


def _version(out: str, table: str, run_id: str) -> str:
    return os.path.join(out, table, f"run={run_id}")


def hourly_upload_etl(objects: DataFrame, registry: DataFrame, users: DataFrame, out: str,
                      run_id: str, as_of=AS_OF, daily_stats: DataFrame | None = None) -> dict[str, str]:
    """Discover, stage, emit events, documents and daily counts, then upsert the registry.

    Returns the paths written. The registry version is written after every
    other output; a repeated run over the same listing and the new registry
    finds no new file and adds nothing.
    """
    spark = objects.sparkSession
    staged, rejects = etl.stage_uploads(objects, registry)
    paths = {t: _version(out, t, run_id) for t in
             ("staged", "rejects", "upload_events", "documents", "daily_upload_stats", "registry")}
    staged.write.mode("overwrite").parquet(paths["staged"])
    staged = spark.read.parquet(paths["staged"])
    rejects.write.mode("overwrite").parquet(paths["rejects"])
    etl.upload_events(staged, as_of, hours=None).write.mode("overwrite").parquet(paths["upload_events"])
    etl.upload_search_documents(staged, users, as_of, hours=None).write.mode("overwrite").parquet(paths["documents"])
    # The day's row counts every file staged that day, also by earlier runs.
    of_day, _ = etl.stage_uploads(objects, registry.limit(0))
    today = etl.daily_upload_stats(of_day, as_of).withColumn("updated_at", F.lit(as_utc(as_of)))
    upsert_by_key(daily_stats, today, ["date_key"], ["total_tracks", "unique_listeners", "updated_at"]) \
        .write.mode("overwrite").parquet(paths["daily_upload_stats"])
    etl.registry_upsert(registry, staged, as_of).write.mode("overwrite").parquet(paths["registry"])
    return paths


def upsert_by_key(current: DataFrame | None, updates: DataFrame, keys: list[str],
                  changed: list[str]) -> DataFrame:
    """Keyed upsert: new keys are inserted; existing keys change only ``changed`` columns."""
    if current is None:
        return updates
    cols = current.columns
    u = updates.select(*keys, *[F.col(c).alias("_n_" + c) for c in updates.columns if c not in keys], F.lit(True).alias("_hit"))
    current = current.withColumn("_old", F.lit(True))
    j = current.join(u, keys, "full")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in changed:
            out.append(F.when(F.col("_hit"), F.col("_n_" + c)).otherwise(F.col(c)).alias(c))
        elif "_n_" + c in j.columns:
            out.append(F.when(F.col("_old"), F.col(c)).otherwise(F.col("_n_" + c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def catalog_snapshot(tables: dict[str, DataFrame], out: str, snapshot_date: dt.date) -> DataFrame:
    """Write one dated snapshot per table and return per-table counts and id ranges."""
    counts = None
    for name, df in tables.items():
        path = os.path.join(out, name, f"date={snapshot_date.isoformat()}")
        df.write.mode("overwrite").parquet(path)
        written = df.sparkSession.read.parquet(path)
        c = written.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                        F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


CATALOG_SNAPSHOT_SQL = """
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS row_count, min(id) AS min_id, max(id) AS max_id FROM users
UNION ALL SELECT 'artists', CAST(count(*) AS BIGINT), min(id), max(id) FROM artists
UNION ALL SELECT 'albums', CAST(count(*) AS BIGINT), min(id), max(id) FROM albums
UNION ALL SELECT 'genres', CAST(count(*) AS BIGINT), min(id), max(id) FROM genres
UNION ALL SELECT 'tracks', CAST(count(*) AS BIGINT), min(id), max(id) FROM tracks
UNION ALL SELECT 'listening_history', CAST(count(*) AS BIGINT), min(id), max(id) FROM listening_history
"""


ROLLUPS = {
    "daily_endpoint_stats": ("api_requests", rollups.daily_endpoint_rollup),
    "daily_track_stats": ("track_events", lambda df: rollups.daily_track_rollup(df, with_sketch=True)),
    "daily_search_stats": ("search_events", rollups.daily_search_rollup),
}


def rollup_refresh(spark: SparkSession, logs: dict[str, str], new_rows: dict[str, DataFrame],
                   out: str, batch_id: str) -> DataFrame:
    """Append a batch of log rows and rewrite the rollup dates it touched.

    ``logs`` maps each log name to its month-partitioned root. New rows are
    landed into the log (idempotently by ``batch_id``); each rollup is then
    recomputed for the touched dates only (read back by month and date)
    and those date partitions are overwritten, so late rows update their
    own dates. Returns (rollup, dates, rows) per rollup.
    """
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    summary = None
    for rollup, (log, build) in ROLLUPS.items():
        rows = new_rows[log].withColumn("month", (F.year("timestamp") * 100 + F.month("timestamp")).cast("int"))
        event_log.write_log(rows, logs[log], batch_id)
        # Touched dates and months are bounded by the batch's calendar span; broadcast.
        touched = stored_rows(rows.select(F.to_date("timestamp").alias("date"), "month").distinct())
        dates = F.broadcast(touched.select("date"))
        stored = spark.read.parquet(logs[log]).join(F.broadcast(touched.select("month").distinct()), "month",
                                                     "left_semi")
        again = (stored.withColumn("date", F.to_date("timestamp"))
                 .join(dates, "date", "left_semi").drop("date", "month", "batch"))
        result, path = build(again), os.path.join(out, rollup)
        # One date goes to one task, or to several if it is large, and not to all of them.
        result.hint("rebalance", F.col("date")).write.mode("overwrite").partitionBy("date").parquet(path)
        s = (spark.read.schema(result.schema).parquet(path).join(dates, "date", "left_semi")
             .agg(F.lit(rollup).alias("rollup"), F.countDistinct("date").alias("dates"), F.count(F.lit(1)).alias("rows")))
        summary = s if summary is None else summary.unionByName(s)
    return summary


def apply_retention(log: VersionedTable, as_of=AS_OF, years: int = 2) -> DataFrame:
    """Remove the expired rows of a log kept by month, and return what was done with each month.

    Months whose rows all expired are dropped, months that hold expired and kept
    rows are written anew, all others keep their files. The log changes in one
    step: until then, and if the run stops, readers see it as it was.
    """
    # One row for each month that the log has.
    actions = retention.retention_actions(log.read(), as_of, years).collect()
    changed = {action: [r.month for r in actions if r.action == action] for action in ("drop", "rewrite")}
    if changed["drop"] or changed["rewrite"]:
        kept = retention.kept_rows(log.read(changed["rewrite"]), as_of, years) if changed["rewrite"] else None
        log.replace(changed["drop"] + changed["rewrite"], kept)
    return log.spark.createDataFrame(
        actions, "month int, kept_rows long, expired_rows long, oldest_kept_date date, action string")


def stored_log(rows: DataFrame, root: str) -> VersionedTable:
    """The log kept by month under ``root``, which starts with ``rows`` if it holds nothing yet.

    Rows without a time are in month 0.
    """
    monthly = rows.withColumn("month", F.coalesce(month_of(), F.lit(0)))
    log = VersionedTable(rows.sparkSession, root, monthly.schema, "month")
    if not log.versions():
        log.append(monthly)
    return log


def event_retention(logs: dict[str, VersionedTable], as_of=AS_OF, policy: dict[str, int] | None = None) -> DataFrame:
    """Remove expired rows from all logs; per log, the kept and removed rows and the oldest kept date."""
    policy = {**retention.DEFAULT_POLICY, **(policy or {})}
    done = [apply_retention(log, as_of, policy[name]).agg(
        F.lit(name).alias("log"), F.coalesce(F.sum("kept_rows"), F.lit(0)).alias("kept_rows"),
        F.coalesce(F.sum("expired_rows"), F.lit(0)).alias("expired_rows"), F.min("oldest_kept_date").alias("oldest_kept_date"))
        for name, log in logs.items()]
    return reduce(DataFrame.unionByName, done)


def monitoring_run(users: DataFrame, track_events: DataFrame, user_events: DataFrame, objects: DataFrame,
                   staged: DataFrame, logs: dict[str, VersionedTable], metrics_log: str, out: str, as_of=AS_OF) -> DataFrame:
    """Append the metrics record as JSON to ``metrics_log``, apply the retention, and return the record.

    Expired rows leave ``logs``. Into the new folder ``out`` go what was removed
    from each log, the staged uploads that stay, and the expired temp objects.
    """
    stored = publish({
        "record": etl.monitoring_record(users, track_events, user_events, objects, as_of),
        "expired_temp": etl.expired_temp_objects(objects, as_of),
        "kept_staging": etl.etl_retention(staged, None, as_of)[0]}, out)["record"]
    stored.select(F.to_json(F.struct(*stored.columns))).write.mode("append").text(metrics_log)
    publish({"retention": event_retention(logs, as_of)}, out)
    return stored
