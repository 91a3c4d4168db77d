"""Streaming session counters: increments from many writer tasks, each applied once.

The running sums live in Spark's streaming state, not in the output table:

1. increments are de-duplicated by ``incr_id`` (a copy delivered in a later
   batch or after a restart adds nothing);
2. ``groupBy("_id").sum(delta)`` in update mode keeps, per session, the sum of
   its deltas since the stream started, and emits per micro-batch only the
   sessions whose sum changed;
3. the sink records those changed rows for batch ``n`` once (a replay finds
   them committed), and every ``compact_every`` batches folds the changes into
   the latest sum per session (see :mod:`clickyard.sources.changes`).

So a micro-batch writes only what it changed, whatever the number of stored
sessions.  The counters table (stored count, NULL read as 0, plus the summed
deltas) is assembled when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickyard.sources.changes import ChangeLog
from clickyard.streaming.common import Trigger, drop_redelivered, unique_name

SUMS_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("added", T.LongType()),
])


def fold_latest_sum(rows: DataFrame) -> DataFrame:
    """Per session, its running sum from the newest batch (the state emits running sums)."""
    return rows.groupBy("_id").agg(F.max_by("added", "_batch").alias("added"))


class CountersSink:
    """foreachBatch function recording the sessions whose summed deltas changed."""

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame, compact_every: int = 20):
        self.initial = initial.select("_id", F.col("count").alias("_stored"))
        self.sums = ChangeLog(spark, f"{root}/sums", SUMS_SCHEMA, fold_latest_sum, compact_every)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        self.sums.append(changed.select("_id", "added"), batch_id)

    def result(self) -> DataFrame:
        """_id, count for every stored or incremented session."""
        return (self.initial.join(self.sums.current(), "_id", "full")
                .select("_id", (F.coalesce("_stored", F.lit(0)) + F.coalesce("added", F.lit(0)))
                        .cast("long").alias("count")))


def start_counters(increments: DataFrame, stored: DataFrame, root: str, trigger: Trigger | None = None,
                   dedup_horizon: str | None = None, compact_every: int = 20) -> tuple[StreamingQuery, CountersSink]:
    """Start the counters pipeline over a stream of increments, from ``stored`` counters."""
    sink = CountersSink(increments.sparkSession, root, stored, compact_every)
    distinct = drop_redelivered(increments.select("incr_id", "feed", "_id", "delta", "ts"), ["incr_id"],
                                horizon=dedup_horizon)
    sums = distinct.groupBy("_id").agg(F.sum(F.coalesce("delta", F.lit(0))).cast("long").alias("added"))
    writer = (sums.writeStream.queryName(unique_name("counters"))
              .option("checkpointLocation", f"{root}/checkpoint")
              .outputMode("update").foreachBatch(sink))
    return (trigger or Trigger()).apply(writer).start(), sink
