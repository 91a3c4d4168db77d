"""Hourly clicks on hot links, reported when an hour is complete and corrected afterwards.

The watermark is the newest click seen less a delay.  Once it passes the end of an
hour, the counts of that hour are reported.  Spark's own windowed aggregation
would drop clicks that come later still; here they count in their hour all the
same, and the links they change are reported again.  Per micro-batch ``n``:

1. the clicks per hour and link are added to the counts table;
2. hours completed by this batch, and completed ones that it changes, go to
   ``reports/batch=n`` (a replay overwrites only its own folder);
3. the watermark snapshot ``n`` is written last and marks the batch as done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickyard.functions.payload import decode_clicks
from clickyard.functions.timeparts import window_start
from clickyard.operators.counts import ONE_HOUR_US
from clickyard.operators.messages import IDENTITY
from clickyard.sources.changes import ChangeLog
from clickyard.sources.snapshots import SnapshotTable
from clickyard.streaming.common import Trigger, consume, drop_redelivered, start_foreach_batch

DELAY_US = 2 * ONE_HOUR_US
HOURS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("path", T.StringType()),
    T.StructField("hot_clicks", T.LongType()),
])
REPORTS_SCHEMA = T.StructType([*HOURS_SCHEMA.fields, T.StructField("corrected", T.BooleanType()),
                               T.StructField("batch", T.LongType())])
WATERMARK_SCHEMA = T.StructType([T.StructField("watermark_us", T.LongType())])


def fold_hours(rows: DataFrame) -> DataFrame:
    """Clicks per hour and link, added up over batches."""
    return rows.groupBy("window_start", "path").agg(F.sum("hot_clicks").cast("long").alias("hot_clicks"))


class HotHoursSink:
    """foreachBatch function keeping hourly counts and reporting complete hours."""

    def __init__(self, spark: SparkSession, root: str, delay_us: int = DELAY_US, compact_every: int = 20):
        self.spark, self.root, self.delay_us = spark, root, delay_us
        self.counts = ChangeLog(spark, f"{root}/counts", HOURS_SCHEMA, fold_hours, compact_every)
        self.watermarks = SnapshotTable(spark, f"{root}/watermark", WATERMARK_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.watermarks.is_committed(batch_id):
            consume(batch)
            return
        clicks = decode_clicks(batch.select(*IDENTITY, "ts", "value")).filter("valid").select("ts", "path", "hot").persist()
        try:
            changes = (clicks.filter("hot").groupBy(window_start(F.col("ts"), ONE_HOUR_US).alias("window_start"), "path")
                       .agg(F.count(F.lit(1)).alias("hot_clicks")))
            self.counts.append(changes, batch_id)
            before = self.watermarks.read(below=batch_id).agg(F.max("watermark_us")).first()[0]
            newest = clicks.agg(F.max(F.unix_micros("ts"))).first()[0]
            known = [us for us in (before, None if newest is None else newest - self.delay_us) if us is not None]
            now = max(known, default=None)
            if now is not None:
                self._report(changes, before if before is not None else -2**63, now, batch_id)
            self.watermarks.write(self.spark.createDataFrame([(now,)], WATERMARK_SCHEMA), batch_id)
        finally:
            clicks.unpersist()

    def _report(self, changes: DataFrame, before: int, now: int, batch_id: int) -> None:
        end = F.unix_micros("window_start") + ONE_HOUR_US
        changed = changes.select("window_start", "path", F.lit(True).alias("changed"))
        complete = (self.counts.current(upto=batch_id).filter(end <= now)
                    .join(changed, ["window_start", "path"], "left")
                    .filter((end > before) | F.col("changed")))
        (complete.select("window_start", "path", "hot_clicks", (end <= before).alias("corrected"))
         .write.mode("overwrite").parquet(f"{self.root}/reports/batch={batch_id}"))

    def result(self) -> DataFrame:
        """All hot clicks per hour and link so far, open hours included."""
        return self.counts.current()

    def reports(self) -> DataFrame:
        """What was reported, by batch; the last report of an hour and link holds."""
        done = self.watermarks.latest()
        if done is None:
            return self.spark.createDataFrame([], REPORTS_SCHEMA)
        return self.spark.read.schema(REPORTS_SCHEMA).parquet(f"{self.root}/reports").filter(F.col("batch") <= done)


def start_hot_hours(log_stream: DataFrame, root: str, delay_us: int = DELAY_US, trigger: Trigger | None = None,
                    dedup_horizon: str | None = None, compact_every: int = 20) -> tuple[StreamingQuery, HotHoursSink]:
    """Start the pipeline over an envelope stream; tables and checkpoint live below ``root``."""
    sink = HotHoursSink(log_stream.sparkSession, root, delay_us, compact_every)
    stream = drop_redelivered(log_stream.select(*IDENTITY, "ts", "value"), horizon=dedup_horizon)
    return start_foreach_batch(stream, sink, f"{root}/checkpoint", "hot_hours", trigger), sink
