"""Keyed session counters: seeding, applying increments, lookups and exports.

Increments are rows ``(incr_id, feed, _id, delta, ts)`` sent by many writer
tasks; a redelivered increment repeats its whole row, so applying each
``incr_id`` once makes the result independent of delivery, batching and order.
Increments are summed per session before they meet the counters, so a session
taking a tenth of all increments reaches the join as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyard.functions.timeparts import utc_date


def distinct_increments(increments: DataFrame) -> DataFrame:
    """One row per ``incr_id``: copies repeat the whole row, so this is a hash ``distinct()``."""
    return increments.distinct()


def session_deltas(increments: DataFrame) -> DataFrame:
    """_id, delta: the summed deltas per session (a NULL delta adds 0)."""
    return (increments.groupBy("_id")
            .agg(F.sum(F.coalesce("delta", F.lit(0))).cast("long").alias("delta")))


def apply_deltas(counters: DataFrame, deltas: DataFrame) -> DataFrame:
    """_id, count for every stored or incremented session: stored (NULL reads 0) plus deltas."""
    return (counters.select("_id", F.col("count").alias("_old"))
            .join(deltas, "_id", "full")
            .select("_id", (F.coalesce("_old", F.lit(0)) + F.coalesce("delta", F.lit(0)))
                    .cast("long").alias("count")))


def apply_increments(counters: DataFrame, increments: DataFrame) -> DataFrame:
    """Counters after applying every distinct increment exactly once."""
    return apply_deltas(counters, session_deltas(distinct_increments(increments)))


def seed(counters: DataFrame, sessions: DataFrame) -> DataFrame:
    """_id, count: new sessions get 0; existing counters (NULL included) stay as they are."""
    new_ids = sessions.select("_id").distinct()
    fresh = new_ids.join(counters.select("_id"), "_id", "left_anti").select("_id", F.lit(0).cast("long").alias("count"))
    return counters.select("_id", "count").unionByName(fresh)


def lookup(counters: DataFrame, keys: DataFrame) -> DataFrame:
    """_id, count of stored counters whose id is among ``keys._id`` (one row per stored id)."""
    return counters.join(keys.select("_id"), "_id", "left_semi").select("_id", "count")


def export_documents(counters: DataFrame) -> DataFrame:
    """_id, doc: each counter as a JSON object ``{"_id": ..., "count": ...}`` (null kept)."""
    doc = F.to_json(F.struct("_id", "count"), {"ignoreNullFields": "false"})
    return counters.select("_id", doc.alias("doc"))


def feed_summary(increments: DataFrame) -> DataFrame:
    """feed, increments, delta_sum, sessions per writer task."""
    return (distinct_increments(increments).groupBy("feed").agg(
        F.count(F.lit(1)).alias("increments"),
        F.sum(F.coalesce("delta", F.lit(0))).cast("long").alias("delta_sum"),
        F.count_distinct("_id").alias("sessions")))


def unseeded(counters: DataFrame, increments: DataFrame) -> DataFrame:
    """_id, increments, delta_sum, first_ts for sessions incremented but never stored."""
    per_session = (distinct_increments(increments).groupBy("_id").agg(
        F.count(F.lit(1)).alias("increments"),
        F.sum(F.coalesce("delta", F.lit(0))).cast("long").alias("delta_sum"),
        F.min("ts").alias("first_ts")))
    return per_session.join(counters.select("_id"), "_id", "left_anti")


def history(counters: DataFrame, increments: DataFrame) -> DataFrame:
    """date, _id, increments, added, count: each session's count after every daily batch that touches it.

    Increments are summed per day and session first, so the running sum of even
    the busiest session reads one row per day.
    """
    daily = (distinct_increments(increments).groupBy(utc_date(F.col("ts")).alias("date"), "_id").agg(
        F.count(F.lit(1)).alias("increments"),
        F.sum(F.coalesce("delta", F.lit(0))).cast("long").alias("added")))
    so_far = F.sum("added").over(Window.partitionBy("_id").orderBy("date"))
    return (daily.withColumn("_sum", so_far).join(counters.select("_id", F.col("count").alias("_old")), "_id", "left")
            .select("date", "_id", "increments", "added",
                    (F.coalesce("_old", F.lit(0)) + F.col("_sum")).cast("long").alias("count")))
