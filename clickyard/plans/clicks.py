"""Reports over decoded clicks: counts per link, per day, per window, and views.

Every job reads the message log, keeps one row per distinct message and
decodes the JSON payload with built-in variant functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.operators import counts
from clickyard.operators.messages import IDENTITY, decoded, publish_messages, with_date
from clickyard.plans.common import clicks, materialize, output_dir, tables
from clickyard.plans.oracle import CLICKS_CTE, DECODED_CTE, with_ctes


def click_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct message carrying a valid click, with its path and hot flag."""
    return clicks(spark, data_dir).select(*IDENTITY, "ts", "path", "hot")


CLICK_DECODE_SQL = with_ctes(CLICKS_CTE, "SELECT topic, \"partition\", \"offset\", ts, path, hot FROM clicks")


def split_clicks(spark: SparkSession, data_dir: str, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write accepted clicks and quarantined rejects as one table; return (clicks, rejects).

    The log is read and decoded once.  ``out`` is partitioned by ``valid`` and
    UTC ``date``: later reports read narrow decoded columns and prune days
    instead of parsing the log again.  Only rejects keep their payload, with its
    reason, so accepted payloads aren't shuffled.
    """
    out = out or output_dir(spark, "clicks")
    rows = with_date(decoded(tables(spark, data_dir).messages(), keep=("ts", "value")))
    accepted = [F.when(F.col("valid"), F.col(c)).alias(c) for c in ("path", "hot")]
    rejected = [F.when(~F.col("valid"), F.col(c)).alias(c) for c in ("value", "reason")]
    rows = rows.select(*IDENTITY, "ts", *accepted, *rejected, "valid", "date").distinct()
    rows.write.mode("overwrite").partitionBy("valid", "date").parquet(out)
    stored = spark.read.schema(rows.schema).parquet(out)
    return (stored.filter("valid").select(*IDENTITY, "ts", "path", "hot"),
            stored.filter("NOT valid").select(*IDENTITY, "value", "reason"))


def click_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: every distinct message that is not a valid click, with its first failing reason."""
    return split_clicks(spark, data_dir)[1]


CLICK_REJECTS_SQL = with_ctes(
    DECODED_CTE, "SELECT topic, \"partition\", \"offset\", value, reason FROM decoded WHERE reason IS NOT NULL")


def link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time click count per raw link path."""
    return counts.link_counts(clicks(spark, data_dir))


LINK_COUNTS_SQL = with_ctes(CLICKS_CTE, "SELECT path, count(*) AS clicks FROM clicks GROUP BY path")


def link_counts_with_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click count per raw path with the hot flag of its earliest click."""
    return counts.link_counts_with_flag(clicks(spark, data_dir))


LINK_COUNTS_WITH_FLAG_SQL = with_ctes(CLICKS_CTE, """
SELECT path, count(*) AS clicks, arg_min(hot, (ts, "partition", "offset", topic)) AS hot
FROM clicks GROUP BY path""")


def link_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last click time and click count per raw path."""
    return counts.link_first_last_seen(clicks(spark, data_dir))


LINK_FIRST_LAST_SEEN_SQL = with_ctes(CLICKS_CTE, """
SELECT path, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS clicks FROM clicks GROUP BY path""")


def daily_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per raw path per UTC day."""
    return counts.daily_link_counts(clicks(spark, data_dir))


DAILY_LINK_COUNTS_SQL = with_ctes(CLICKS_CTE, """
SELECT CAST(timezone('UTC', ts) AS DATE) AS date, path, count(*) AS clicks FROM clicks GROUP BY ALL""")


def top_links_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most clicked raw paths of each UTC day, ties kept."""
    return counts.top_links_daily(counts.daily_link_counts(clicks(spark, data_dir)), k=10)


TOP_LINKS_DAILY_SQL = with_ctes(CLICKS_CTE, """
SELECT * FROM (
  SELECT date, path, clicks, CAST(rank() OVER (PARTITION BY date ORDER BY clicks DESC) AS INTEGER) AS rank
  FROM (SELECT CAST(timezone('UTC', ts) AS DATE) AS date, path, count(*) AS clicks FROM clicks GROUP BY ALL)
) WHERE rank <= 10""")


# Window bucket of ts in microseconds since the epoch (DuckDB).
def _bucket_sql(width_us: int) -> str:
    return f"make_timestamp(epoch_us(ts) - (epoch_us(ts) % {width_us}))"


def _dotted_sql() -> str:
    return "replace(substring(path, 2), '/', '.')"


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per dotted link key in every 500 ms tumbling window."""
    return counts.window_counts(clicks(spark, data_dir), counts.HALF_SECOND_US)


WINDOW_COUNTS_SQL = with_ctes(CLICKS_CTE, f"""
SELECT window_start, window_start + INTERVAL 500 MILLISECOND AS window_end, _id, count(*) AS total
FROM (SELECT {_bucket_sql(500_000)} AS window_start, {_dotted_sql()} AS _id FROM clicks)
GROUP BY window_start, _id""")


def hourly_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per dotted link key in every one-hour tumbling window."""
    return counts.window_counts(clicks(spark, data_dir), counts.ONE_HOUR_US)


HOURLY_WINDOW_COUNTS_SQL = with_ctes(CLICKS_CTE, f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, _id, count(*) AS total
FROM (SELECT {_bucket_sql(3_600_000_000)} AS window_start, {_dotted_sql()} AS _id FROM clicks)
GROUP BY window_start, _id""")


def latest_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dotted key, its clicks in the latest 500 ms window holding any of them."""
    return counts.latest_view(counts.window_counts(clicks(spark, data_dir))).select("_id", "total")


def hourly_latest_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dotted key, the latest hour holding any of its clicks and its clicks there."""
    return counts.latest_view(counts.window_counts(clicks(spark, data_dir), counts.ONE_HOUR_US))


HOURLY_LATEST_VIEW_SQL = with_ctes(CLICKS_CTE, f"""
SELECT _id, max(window_start) AS window_start, arg_max(total, window_start) AS total FROM (
  SELECT window_start, _id, count(*) AS total
  FROM (SELECT {_bucket_sql(3_600_000_000)} AS window_start, {_dotted_sql()} AS _id FROM clicks)
  GROUP BY ALL) GROUP BY _id""")


LATEST_VIEW_SQL = with_ctes(CLICKS_CTE, f"""
SELECT _id, arg_max(total, window_start) AS total FROM (
  SELECT window_start, _id, count(*) AS total
  FROM (SELECT {_bucket_sql(500_000)} AS window_start, {_dotted_sql()} AS _id FROM clicks)
  GROUP BY ALL) GROUP BY _id""")


def current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dotted key, its clicks in the newest 500 ms window of the whole log."""
    # A key of the newest window has its own latest window there: one row per key is enough.
    return counts.current_view(materialize(counts.latest_view(counts.window_counts(clicks(spark, data_dir)))))


CURRENT_VIEW_SQL = with_ctes(CLICKS_CTE, f"""
SELECT _id, count(*) AS total
FROM (SELECT {_bucket_sql(500_000)} AS window_start, {_dotted_sql()} AS _id FROM clicks)
WHERE window_start = (SELECT max({_bucket_sql(500_000)}) FROM clicks)
GROUP BY _id""")


def window_peak_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dotted key: its largest 500 ms window count, the earliest window reaching it, active windows."""
    return counts.window_peaks(counts.window_counts(clicks(spark, data_dir)))


WINDOW_PEAK_PER_LINK_SQL = with_ctes(CLICKS_CTE, f"""
SELECT _id, max(total) AS peak, arg_min(window_start, (-total, window_start)) AS peak_start, count(*) AS windows
FROM (
  SELECT window_start, _id, count(*) AS total
  FROM (SELECT {_bucket_sql(500_000)} AS window_start, {_dotted_sql()} AS _id FROM clicks)
  GROUP BY ALL) GROUP BY _id""")


def dotted_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dotted view keys reached from several distinct raw paths, with their combined clicks."""
    return counts.dotted_key_collisions(clicks(spark, data_dir))


DOTTED_KEY_COLLISIONS_SQL = with_ctes(CLICKS_CTE, f"""
SELECT _id, list_sort(list(path)) AS paths, sum(n) AS clicks FROM (
  SELECT {_dotted_sql()} AS _id, path, count(*) AS n FROM clicks GROUP BY ALL)
GROUP BY _id HAVING count(*) >= 2""")


def hot_share_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clicks flagged hot in each UTC hour."""
    return counts.hot_share_hourly(clicks(spark, data_dir))


HOT_SHARE_HOURLY_SQL = with_ctes(CLICKS_CTE, f"""
SELECT window_start, count(*) AS clicks, count(*) FILTER (WHERE hot) AS hot_clicks,
       (count(*) FILTER (WHERE hot))::DOUBLE / count(*) AS hot_share
FROM (SELECT {_bucket_sql(3_600_000_000)} AS window_start, hot FROM clicks) GROUP BY window_start""")


def view_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-window view as one JSON document per key, written as JSON lines.

    ``to_json`` escapes quotes, backslashes and control characters in keys.
    """
    view = counts.latest_view(counts.window_counts(clicks(spark, data_dir))).select("_id", "total")
    docs = view.select("_id", F.to_json(F.struct("_id", "total")).alias("doc"))
    out = output_dir(spark, "view_export")
    docs.select(F.col("doc").alias("value")).write.mode("overwrite").text(out)
    exported = spark.read.text(out)
    return exported.select(F.get_json_object("value", "$._id").alias("_id"), F.col("value").alias("doc"))


def click_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid click as a clean keyless JSON message with only path and hot.

    The messages are appended to a folder (the stand-in for a target topic) and
    read back; ``src_*`` columns carry the source identity.
    """
    msgs = publish_messages(clicks(spark, data_dir), ["path", "hot"], IDENTITY)
    out = output_dir(spark, "republish")
    msgs.write.mode("append").parquet(out)
    return spark.read.parquet(out)



def section_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic per site section, with subtotals per day, per section and for the whole log."""
    return counts.section_traffic(clicks(spark, data_dir), tables(spark, data_dir).catalog())


SECTION_TRAFFIC_REPORT_SQL = with_ctes(CLICKS_CTE, """
SELECT CASE GROUPING(date, section) WHEN 0 THEN 'day_section' WHEN 1 THEN 'day' WHEN 2 THEN 'section' ELSE 'all' END AS level,
       date, section, count(*) AS clicks, count(*) FILTER (WHERE hot) AS hot_clicks, count(DISTINCT path) AS links
FROM (SELECT c.*, CAST(timezone('UTC', ts) AS DATE) AS date, section FROM clicks c LEFT JOIN link_catalog l ON l.path = c.path)
GROUP BY GROUPING SETS ((date, section), (date), (section), ()) HAVING count(*) > 0""")
