"""All-time totals per raw path: one-day merges and the history of daily merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.functions.timeparts import utc_date
from clickyard.operators import totals
from clickyard.operators.messages import path_messages
from clickyard.plans.common import output_dir, tables
from clickyard.plans.oracle import PATHS_CTE, with_ctes
from clickyard.sources.snapshots import SnapshotTable
from clickyard.sources.tables import TOTALS_SCHEMA

# The day merged by ``totals_merge``.
MERGE_DAY = dt.date(2026, 3, 1)


def totals_merge(spark: SparkSession, data_dir: str, day: dt.date = MERGE_DAY) -> DataFrame:
    """New totals for the paths clicked on ``day``: stored total (0 if none) plus that day's messages.

    The day is a range of ts, so the scan skips row groups of other days; the
    filter runs before de-duplication.
    """
    t = tables(spark, data_dir)
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    on_day = (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(start + dt.timedelta(days=1)))
    batch = path_messages(t.messages().filter(on_day))
    return totals.merge_batch(totals.batch_delta(batch), t.totals())


TOTALS_MERGE_SQL = with_ctes(PATHS_CTE, """
SELECT p.path AS _id, coalesce(max(t.total), 0) + count(*) AS total
FROM paths p LEFT JOIN link_totals t ON t._id = p.path
WHERE CAST(timezone('UTC', p.ts) AS DATE) = DATE '2026-03-01'
GROUP BY p.path""")


def totals_upsert(spark: SparkSession, data_dir: str, day: dt.date = MERGE_DAY) -> DataFrame:
    """The stored totals table after merging ``day``: changed keys replaced, all others kept.

    The merged rows are upserted into the stored totals (read with their
    declared schema) and written as a new snapshot of the totals table.
    """
    t = tables(spark, data_dir)
    stored = t.totals()
    table = SnapshotTable(spark, output_dir(spark, "totals"), TOTALS_SCHEMA)
    table.write(totals.upsert(stored, totals_merge(spark, data_dir, day)), 0)
    return table.read()


TOTALS_UPSERT_SQL = with_ctes(PATHS_CTE + """,
merged AS (
  SELECT p.path AS _id, coalesce(max(t.total), 0) + count(*) AS total
  FROM paths p LEFT JOIN link_totals t ON t._id = p.path
  WHERE CAST(timezone('UTC', p.ts) AS DATE) = DATE '2026-03-01'
  GROUP BY p.path
)""", """
SELECT _id, total FROM link_totals WHERE _id NOT IN (SELECT _id FROM merged)
UNION ALL
SELECT _id, total FROM merged""")


def totals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each path's running total at the end of every UTC day it was clicked."""
    t = tables(spark, data_dir)
    return totals.totals_history(path_messages(t.messages()), t.totals())


TOTALS_HISTORY_SQL = with_ctes(PATHS_CTE, """
SELECT d.date, d._id,
       coalesce(t.total, 0) + sum(d.n) OVER (PARTITION BY d._id ORDER BY d.date) AS total
FROM (SELECT CAST(timezone('UTC', ts) AS DATE) AS date, path AS _id, count(*) AS n FROM paths GROUP BY ALL) d
LEFT JOIN link_totals t ON t._id = d._id""")


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the running totals: stored totals plus every counted message, all keys."""
    t = tables(spark, data_dir)
    return totals.merge_all(totals.batch_delta(path_messages(t.messages())), t.totals())


RUNNING_TOTALS_SQL = with_ctes(PATHS_CTE, """
SELECT coalesce(t._id, c._id) AS _id, coalesce(t.total, 0) + coalesce(c.n, 0) AS total
FROM link_totals t FULL JOIN (SELECT path AS _id, count(*) AS n FROM paths GROUP BY path) c ON c._id = t._id""")
