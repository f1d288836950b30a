"""Retention of the event logs.

A row expires when its UTC date plus the log's retention (calendar years)
is on or before ``date(as_of)``. Rows after ``as_of`` are kept. Because the
logs are partitioned by month, only the months that hold both kept and
expired rows need rewriting; months whose rows all expired are dropped
whole and untouched months are left as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.time import AS_OF, as_utc

# Retention in years per event log.
DEFAULT_POLICY = {"track_events": 2, "search_events": 1, "api_requests": 1, "user_events": 2}


def expired(date_col: Column, as_of, years: int) -> Column:
    return F.add_months(date_col, 12 * years) <= F.lit(as_utc(as_of).date())


#: What one run finds in each log, with the default policy and reporting time.
EVENT_RETENTION_SQL = """
WITH t AS (
  SELECT 'track_events' AS log, CAST(timezone('UTC', timestamp) AS DATE) AS d, 2 AS y FROM track_events
  UNION ALL SELECT 'search_events', CAST(timezone('UTC', timestamp) AS DATE), 1 FROM search_events
  UNION ALL SELECT 'api_requests', CAST(timezone('UTC', timestamp) AS DATE), 1 FROM api_requests
  UNION ALL SELECT 'user_events', CAST(timezone('UTC', timestamp) AS DATE), 2 FROM user_events
)
SELECT log,
  CAST(count(*) FILTER (WHERE NOT (d + to_years(y) <= DATE '2026-03-31')) AS BIGINT) AS kept_rows,
  CAST(count(*) FILTER (WHERE d + to_years(y) <= DATE '2026-03-31') AS BIGINT) AS expired_rows,
  min(d) FILTER (WHERE NOT (d + to_years(y) <= DATE '2026-03-31')) AS oldest_kept_date
FROM t GROUP BY log
"""


def retention_actions(stored_log: DataFrame, as_of=AS_OF, years: int = 2) -> DataFrame:
    """Per month of a stored log: 'keep', 'rewrite' or 'drop', with row counts and the oldest kept date."""
    day = F.to_date("timestamp")
    gone = F.coalesce(expired(day, as_of, years), F.lit(False))
    per_month = stored_log.groupBy("month").agg(
        F.count_if(~gone).alias("kept_rows"), F.count_if(gone).alias("expired_rows"),
        F.min(F.when(~gone, day)).alias("oldest_kept_date"))
    return per_month.withColumn(
        "action",
        F.when(F.col("expired_rows") == 0, F.lit("keep"))
        .when(F.col("kept_rows") == 0, F.lit("drop"))
        .otherwise(F.lit("rewrite")))


def kept_rows(stored_log: DataFrame, as_of=AS_OF, years: int = 2) -> DataFrame:
    """The rows that have not expired; rows without a time stay."""
    return stored_log.where(~F.coalesce(expired(F.to_date("timestamp"), as_of, years), F.lit(False)))
