"""Streams written straight to append-only tables: distinct messages, event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickyard.functions.keys import dotted_key
from clickyard.functions.payload import decode_clicks
from clickyard.operators.messages import IDENTITY, publish_messages
from clickyard.streaming.common import Trigger, drop_redelivered, unique_name

# What the streams write; an empty log leaves no file to tell.
PUBLISHED_SCHEMA = "src_topic string, src_partition int, src_offset bigint, key string, value string"
WINDOWS_SCHEMA = "window_start timestamp, window_end timestamp, _id string, total bigint"


def start_message_dedup(log_stream: DataFrame, root: str, trigger: Trigger | None = None,
                        dedup_horizon: str | None = None) -> StreamingQuery:
    """Append each distinct message once to the Parquet table ``root/messages``.

    The file sink commits each batch in its metadata log, so a replayed batch is
    not written twice; the de-duplication state drops copies across batches.
    """
    distinct = drop_redelivered(log_stream.select(*IDENTITY, "ts", "key", "value"), horizon=dedup_horizon)
    writer = (distinct.writeStream.queryName(unique_name("message_dedup")).format("parquet")
              .option("checkpointLocation", f"{root}/checkpoint").outputMode("append")
              .option("path", f"{root}/messages"))
    return (trigger or Trigger()).apply(writer).start()


def start_click_publish(log_stream: DataFrame, root: str, trigger: Trigger | None = None,
                        dedup_horizon: str | None = None) -> StreamingQuery:
    """Append each valid click once to ``root/messages``, as a JSON message with only path and hot.

    As in :func:`start_message_dedup`, neither copies nor replayed batches are
    written twice.  ``src_*`` columns name the message that a click came from.
    """
    clicks = decode_clicks(log_stream.select(*IDENTITY, "ts", "value")).filter("valid").select(*IDENTITY, "ts", "path", "hot")
    messages = publish_messages(drop_redelivered(clicks, horizon=dedup_horizon), ["path", "hot"], IDENTITY)
    writer = (messages.writeStream.queryName(unique_name("click_publish")).format("parquet")
              .option("checkpointLocation", f"{root}/checkpoint").outputMode("append")
              .option("path", f"{root}/messages"))
    return (trigger or Trigger()).apply(writer).start()


def start_event_time_windows(log_stream: DataFrame, root: str, width: str = "1 hour",
                             delay: str = "10 minutes", trigger: Trigger | None = None) -> StreamingQuery:
    """Clicks per dotted key per event-time tumbling window, with a watermark.

    Rows whose window has closed (window end before the watermark, max event
    time seen minus ``delay``) are dropped by Spark's streaming aggregation (a
    row is late once the watermark of the previous micro-batch has passed its
    window, so a window still open in the current batch can take it); a
    window is appended to ``root/windows`` once the watermark passes its end,
    and its state is then released.  Redelivered copies are dropped as long as
    their window is open, so all state stays bounded by ``width`` and ``delay``.
    Windows still open when the stream ends are not written; a later run goes on
    with them.
    """
    decoded = decode_clicks(log_stream.select(*IDENTITY, "ts", "value"))
    clicks = (decoded.filter("valid").select(*IDENTITY, "ts", dotted_key(F.col("path")).alias("_id"))
              .withWatermark("ts", delay)
              # With the window among the keys, copies are dropped as long as their window is open.
              .withColumn("w", F.window("ts", width)).dropDuplicates([*IDENTITY, "w"]))
    counts = (clicks.groupBy("w", "_id")
              .agg(F.count(F.lit(1)).alias("total"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "_id", "total"))
    writer = (counts.writeStream.queryName(unique_name("event_time_windows")).format("parquet")
              .option("checkpointLocation", f"{root}/checkpoint").outputMode("append")
              .option("path", f"{root}/windows"))
    return (trigger or Trigger()).apply(writer).start()
