"""Merging click counts into stored all-time totals.

Stored totals are keyed by the raw path (``_id``); a NULL stored total reads as
0.  Totals are BIGINT throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyard.functions.timeparts import utc_date


def batch_delta(paths: DataFrame) -> DataFrame:
    """_id, delta: messages per raw path in one batch."""
    return paths.groupBy(F.col("path").alias("_id")).agg(F.count(F.lit(1)).alias("delta"))


def merge_batch(delta: DataFrame, stored: DataFrame) -> DataFrame:
    """_id, total for the keys of the batch only: stored total (0 if none) plus the batch count.

    The batch is on the left of a left outer join, so stored keys the batch does
    not touch give no row (an upsert of the result leaves them as they are).
    """
    return (delta.join(stored.select("_id", F.col("total").alias("_stored")), "_id", "left")
            .select("_id", (F.coalesce("_stored", F.lit(0)) + F.col("delta")).cast("long").alias("total")))


def upsert(current: DataFrame, updates: DataFrame, key: str = "_id") -> DataFrame:
    """Keyed upsert: rows of ``updates`` replace matching keys of ``current``; other keys stay."""
    return current.join(updates.select(key), key, "left_anti").unionByName(updates)


def merge_all(delta: DataFrame, stored: DataFrame) -> DataFrame:
    """_id, total for every stored or counted key (NULL stored totals become 0)."""
    return (stored.select("_id", F.col("total").alias("_stored"))
            .join(delta, "_id", "full")
            .select("_id", (F.coalesce("_stored", F.lit(0)) + F.coalesce("delta", F.lit(0)))
                    .cast("long").alias("total")))


def totals_history(paths: DataFrame, stored: DataFrame) -> DataFrame:
    """date, _id, total: each path's total at the end of every UTC day it was counted.

    Equals the table successive daily merges would store.  The running sum is a
    window per path over its active days only (at most one row per day).
    """
    daily = (paths.withColumn("date", utc_date(F.col("ts")))
             .groupBy("date", F.col("path").alias("_id")).agg(F.count(F.lit(1)).alias("n")))
    base = stored.select("_id", F.col("total").alias("_stored"))
    running = Window.partitionBy("_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.join(base, "_id", "left")
            .select("date", "_id",
                    (F.coalesce("_stored", F.lit(0)) + F.sum("n").over(running)).cast("long").alias("total")))
