"""Streaming views of window counts per dotted link key.

* latest view: per key, its count in the latest 500 ms window in which it had
  clicks (keys not clicked for a while keep their last count);
* current view: only the newest window of the whole stream.

Each micro-batch decodes its messages, sets invalid payloads aside in a
quarantine table (with their identity and reason), counts valid clicks per
(window, key) and records its rows for the view.  Window counts only ever
grow, so a later batch adding clicks to the view's window adds to it, a newer
window replaces it, and an older one changes nothing: the fold is associative
and the result does not depend on how the stream is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickyard.functions.payload import decode_clicks
from clickyard.operators.counts import HALF_SECOND_US, latest_view, window_counts
from clickyard.operators.messages import IDENTITY
from clickyard.sources.changes import ChangeLog
from clickyard.streaming.common import Trigger, consume, drop_redelivered, start_foreach_batch

VIEW_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("total", T.LongType()),
])


def write_quarantine(rejects: DataFrame, root: str, batch_id: int) -> None:
    """Invalid messages of one batch, into that batch's own folder (replays overwrite it)."""
    (rejects.select(*IDENTITY, "ts", "value", "reason")
     .write.mode("overwrite").parquet(f"{root}/batch={batch_id}"))


def fold_latest(rows: DataFrame) -> DataFrame:
    """Per key, the newest window among the rows, with the totals of that window added up."""
    newest = F.max("window_start").over(Window.partitionBy("_id"))
    return (rows.withColumn("_newest", newest).filter(F.col("window_start") == F.col("_newest"))
            .groupBy("_id", "window_start").agg(F.sum("total").cast("long").alias("total")))


def fold_current(rows: DataFrame) -> DataFrame:
    """Rows of the newest window among all rows, totals added up per key.

    The newest window is a one-row global aggregate, so broadcasting it is bounded.
    """
    newest = rows.agg(F.max("window_start").alias("window_start"))
    return (rows.join(F.broadcast(newest), "window_start", "left_semi")
            .groupBy("_id", "window_start").agg(F.sum("total").cast("long").alias("total")))


class ViewSink:
    """foreachBatch function maintaining a latest or current view.

    Each batch writes only its own rows: for the latest view, each key's newest
    window in the batch; for the current view, the keys of the batch's newest
    window.  Folding them (see :mod:`clickyard.sources.changes`) gives the view.
    """

    def __init__(self, spark: SparkSession, root: str, mode: str = "latest",
                 width_us: int = HALF_SECOND_US, compact_every: int = 20):
        if mode not in ("latest", "current"):
            raise ValueError("mode must be 'latest' or 'current'")
        self.mode = mode
        self.width_us = width_us
        self.root = root
        fold = fold_latest if mode == "latest" else fold_current
        self.view = ChangeLog(spark, f"{root}/view", VIEW_SCHEMA, fold, compact_every)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.view.changes.is_committed(batch_id):
            consume(batch)
            return
        decoded = decode_clicks(batch.select(*IDENTITY, "ts", "value")).persist()
        try:
            write_quarantine(decoded.filter(~F.col("valid")), f"{self.root}/quarantine", batch_id)
            windows = window_counts(decoded.filter("valid").select("ts", "path"), self.width_us)
            rows = latest_view(windows) if self.mode == "latest" else fold_current(windows)
            self.view.append(rows.select("_id", "window_start", "total"), batch_id)
        finally:
            decoded.unpersist()

    def result(self) -> DataFrame:
        """The view as readers see it: _id, total."""
        return self.view.current().select("_id", "total")


def start_view(log_stream: DataFrame, root: str, mode: str = "latest", width_us: int = HALF_SECOND_US,
               trigger: Trigger | None = None, dedup_horizon: str | None = None,
               compact_every: int = 20) -> tuple[StreamingQuery, ViewSink]:
    """Start a view pipeline over an envelope stream; tables and checkpoint live below ``root``."""
    spark = log_stream.sparkSession
    sink = ViewSink(spark, root, mode, width_us, compact_every)
    stream = drop_redelivered(log_stream.select(*IDENTITY, "ts", "value"), horizon=dedup_horizon)
    query = start_foreach_batch(stream, sink, f"{root}/checkpoint", f"{mode}_view", trigger)
    return query, sink
