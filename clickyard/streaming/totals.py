"""Streaming all-time totals per raw path, added to the totals already stored.

Each micro-batch counts its messages per raw path and records only those
counts (the keys it changed); the totals table is the stored totals (NULL read
as 0) plus the folded counts, compacted every few batches (see
:mod:`clickyard.sources.changes`).  Counts add up, so the result does not
depend on how the stream is cut into batches.  Messages without a readable
string ``path`` are set aside in a quarantine table; ``hot`` is not needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickyard.functions.payload import decode_clicks
from clickyard.operators.messages import IDENTITY
from clickyard.operators.totals import batch_delta
from clickyard.sources.changes import ChangeLog
from clickyard.streaming.common import Trigger, consume, drop_redelivered, start_foreach_batch
from clickyard.streaming.views import write_quarantine


DELTA_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("delta", T.LongType()),
])


def fold_sum(rows: DataFrame) -> DataFrame:
    """Per key, the sum of its counted messages over the folded batches."""
    return rows.groupBy("_id").agg(F.sum("delta").cast("long").alias("delta"))


class TotalsSink:
    """foreachBatch function maintaining the running totals.

    Each batch writes only its counts per touched path; the totals are the
    stored totals (NULL read as 0) plus the folded counts.
    """

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame, compact_every: int = 20):
        self.root = root
        self.initial = initial.select("_id", F.col("total").alias("_stored"))
        self.counts = ChangeLog(spark, f"{root}/counts", DELTA_SCHEMA, fold_sum, compact_every)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.counts.changes.is_committed(batch_id):
            consume(batch)
            return
        decoded = decode_clicks(batch.select(*IDENTITY, "ts", "value")).persist()
        try:
            write_quarantine(decoded.filter(F.col("path").isNull()), f"{self.root}/quarantine", batch_id)
            self.counts.append(batch_delta(decoded.filter(F.col("path").isNotNull())), batch_id)
        finally:
            decoded.unpersist()

    def result(self) -> DataFrame:
        """_id, total for every stored or counted path."""
        return (self.initial.join(self.counts.current(), "_id", "full")
                .select("_id", (F.coalesce("_stored", F.lit(0)) + F.coalesce("delta", F.lit(0)))
                        .cast("long").alias("total")))


def start_running_totals(log_stream: DataFrame, stored: DataFrame, root: str, trigger: Trigger | None = None,
                         dedup_horizon: str | None = None,
                         compact_every: int = 20) -> tuple[StreamingQuery, TotalsSink]:
    """Start the running-totals pipeline; ``stored`` are the totals to start from."""
    sink = TotalsSink(log_stream.sparkSession, root, stored, compact_every)
    stream = drop_redelivered(log_stream.select(*IDENTITY, "ts", "value"), horizon=dedup_horizon)
    return start_foreach_batch(stream, sink, f"{root}/checkpoint", "running_totals", trigger), sink
