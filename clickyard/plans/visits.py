"""Reports on mobile visitors: visits, where they go next, related links, audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickyard.operators import reach as R
from clickyard.operators import visits as V
from clickyard.plans.common import materialize, output_dir, tables
from clickyard.plans.oracle import CLICKS_CTE, MESSAGES_CTE, with_ctes

# Clicks of known devices, each with the device's click before (DuckDB).
_DEVICE_CTE = CLICKS_CTE + """,
device_clicks AS (
  SELECT m."key" AS device, c.ts, c."partition", c."offset", c.path,
         lag(c.ts) OVER w AS previous_ts, lag(c.path) OVER w AS previous_path
  FROM clicks c JOIN msgs m ON m.topic = c.topic AND m."partition" = c."partition" AND m."offset" = c."offset"
  WHERE c.topic = 'mobile-clicks-v2' AND m."key" IS NOT NULL
  WINDOW w AS (PARTITION BY m."key" ORDER BY c.ts, c."partition", c."offset")
)"""


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of mobile devices: clicks at most 30 minutes apart, with entry and exit link."""
    return V.sessions(V.device_clicks(tables(spark, data_dir).messages()))


DEVICE_SESSIONS_SQL = with_ctes(_DEVICE_CTE + """,
numbered AS (
  SELECT *, sum(CASE WHEN previous_ts IS NULL OR ts - previous_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY device ORDER BY ts, "partition", "offset") AS visit
  FROM device_clicks)""", """
SELECT device, min(ts) AS session_start, max(ts) AS session_end, count(*) AS clicks, count(DISTINCT path) AS links,
       arg_min(path, (ts, "partition", "offset")) AS entry_path, arg_max(path, (ts, "partition", "offset")) AS exit_path
FROM numbered GROUP BY device, visit""")


def link_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where mobile visitors go next from each link within a visit, how often and with what share."""
    return V.transition_shares(materialize(V.transitions(V.device_clicks(tables(spark, data_dir).messages()))))


LINK_TRANSITIONS_SQL = with_ctes(_DEVICE_CTE, """
SELECT previous_path AS from_path, path AS to_path, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY previous_path) AS share
FROM device_clicks WHERE ts - previous_ts <= INTERVAL 30 MINUTE GROUP BY previous_path, path""")


def related_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each catalog link, the five links that share the most visitors with it.

    The catalog numbers the links; it is a lookup table of bounded size.
    """
    t = tables(spark, data_dir)
    number = (F.row_number().over(Window.orderBy("path")) - 1).cast("long")
    links = materialize(t.catalog().select("path").distinct().withColumn("link", number))
    visits = materialize(V.device_clicks(t.messages()).select("device", "path").distinct()
                         .join(links, "path").select("device", "link"))
    visitors = visits.groupBy("link").agg(F.count(F.lit(1)).alias("visitors"))
    found = V.related_links(V.shared_visitors(visits, max(1, links.count())), visitors)
    related = links.select(F.col("link").alias("related"), F.col("path").alias("related_path"))
    return found.join(links, "link").join(related, "related").select("path", "related_path", "devices", "similarity", "rank")


RELATED_LINKS_SQL = with_ctes(_DEVICE_CTE + """,
visits AS (SELECT DISTINCT device, path FROM device_clicks WHERE path IN (SELECT path FROM link_catalog)),
visitors AS (SELECT path, count(*) AS n FROM visits GROUP BY path),
pairs AS (
  SELECT a.path, b.path AS related_path, count(*) AS devices
  FROM visits a JOIN visits b ON a.device = b.device AND a.path <> b.path GROUP BY ALL),
scored AS (
  SELECT p.*, devices / (a.n + b.n - devices) AS similarity
  FROM pairs p JOIN visitors a ON a.path = p.path JOIN visitors b ON b.path = related_path)""", """
SELECT *, rank() OVER (PARTITION BY path ORDER BY similarity DESC) AS rank FROM scored QUALIFY rank <= 5""")


def rolling_device_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many distinct mobile devices were active in the last 7 and 28 days, for every day.

    One summary per date is stored; both periods are read from the summaries.
    """
    path = f"{output_dir(spark, 'device_reach')}/days"
    R.device_days(tables(spark, data_dir).messages()).write.parquet(path)
    return R.rolling_reach(spark.read.parquet(path))


# Exact counts, which the estimates must come close to.
ROLLING_DEVICE_REACH_SQL = with_ctes(MESSAGES_CTE + """,
days AS (SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS date, "key" AS device FROM msgs
         WHERE topic = 'mobile-clicks-v2' AND "key" IS NOT NULL)""", """
SELECT d.date, count(DISTINCT device) FILTER (WHERE e.date > d.date - 7) AS devices_7d, count(DISTINCT device) AS devices_28d
FROM (SELECT DISTINCT date FROM days) d JOIN days e ON e.date <= d.date AND e.date > d.date - 28 GROUP BY d.date""")
