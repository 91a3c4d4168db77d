"""Session counter jobs: apply increments, seed new sessions, look up and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.operators import counters as C
from clickyard.plans.common import output_dir, tables
from clickyard.sources.snapshots import SnapshotTable
from clickyard.sources.tables import COUNTERS_SCHEMA


def _write_counters(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    table = SnapshotTable(spark, output_dir(spark, name), COUNTERS_SCHEMA)
    table.write(df, 0)
    return table.read()


def counters_apply_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored counters after every increment from every writer task, each applied once."""
    t = tables(spark, data_dir)
    return _write_counters(spark, "counters", C.apply_increments(t.counters(), t.increments()))


COUNTERS_APPLY_INCREMENTS_SQL = """
SELECT coalesce(c._id, d._id) AS _id, coalesce(c."count", 0) + coalesce(d.delta, 0) AS "count"
FROM session_counters c FULL JOIN (
  SELECT _id, sum(coalesce(delta, 0)) AS delta
  FROM (SELECT DISTINCT ON (incr_id) * FROM counter_increments) GROUP BY _id) d ON d._id = c._id"""


def counters_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """A zero counter for each newly opened session; existing counters untouched."""
    t = tables(spark, data_dir)
    return _write_counters(spark, "counters_seed", C.seed(t.counters(), t.sessions()))


COUNTERS_SEED_SQL = """
SELECT _id, "count" FROM session_counters
UNION ALL
SELECT DISTINCT _id, 0 AS "count" FROM new_sessions
WHERE _id NOT IN (SELECT _id FROM session_counters)"""


def counters_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored counters of the sessions just opened (a key opened twice gives one row)."""
    t = tables(spark, data_dir)
    return C.lookup(t.counters(), t.sessions())


COUNTERS_LOOKUP_SQL = """
SELECT _id, "count" FROM session_counters WHERE _id IN (SELECT _id FROM new_sessions)"""


def counters_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored counter as one JSON document, written as JSON lines and read back."""
    docs = C.export_documents(tables(spark, data_dir).counters())
    out = output_dir(spark, "counters_export")
    docs.select(F.col("doc").alias("value")).write.mode("overwrite").text(out)
    lines = spark.read.text(out)
    return lines.select(F.get_json_object("value", "$._id").alias("_id"), F.col("value").alias("doc"))


def feed_increment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per writer task: distinct increments, their summed deltas and sessions touched."""
    return C.feed_summary(tables(spark, data_dir).increments())


FEED_INCREMENT_SUMMARY_SQL = """
SELECT feed, count(*) AS increments, sum(coalesce(delta, 0)) AS delta_sum, count(DISTINCT _id) AS sessions
FROM (SELECT DISTINCT ON (incr_id) * FROM counter_increments) GROUP BY feed"""


def unseeded_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that received increments but have no stored counter."""
    t = tables(spark, data_dir)
    return C.unseeded(t.counters(), t.increments())


UNSEEDED_INCREMENTS_SQL = """
SELECT _id, count(*) AS increments, sum(coalesce(delta, 0)) AS delta_sum, min(ts) AS first_ts
FROM (SELECT DISTINCT ON (incr_id) * FROM counter_increments)
WHERE _id NOT IN (SELECT _id FROM session_counters)
GROUP BY _id"""


def session_counter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's count after every daily batch of increments, for auditing how counters grow."""
    t = tables(spark, data_dir)
    return C.history(t.counters(), t.increments())


SESSION_COUNTER_HISTORY_SQL = """
WITH daily AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS date, _id, count(*) AS increments, CAST(sum(coalesce(delta, 0)) AS BIGINT) AS added
  FROM (SELECT DISTINCT ON (incr_id) * FROM counter_increments) GROUP BY ALL)
SELECT date, d._id, increments, added,
       CAST(coalesce(s."count", 0) + sum(added) OVER (PARTITION BY d._id ORDER BY date) AS BIGINT) AS "count"
FROM daily d LEFT JOIN session_counters s ON s._id = d._id"""
