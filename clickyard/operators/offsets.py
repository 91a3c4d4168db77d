"""Consumer positions and per-partition views of the log.

Stored positions are documents ``{_id: "<topic>-<partition>", offset}`` holding
the last offset already consumed.  A consumer resumes strictly after it; a
partition without a valid stored row starts at its first logged offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickyard.functions.keys import partition_key, split_partition_key
from clickyard.operators.messages import IDENTITY
from clickyard.operators.sequence import gaps, ordinal, prior_max

PARTITION = ["topic", "partition"]
EARLIEST = -2  # what the message log takes for the first offset it still has

# Pending messages with the round that archives them.
PLAN_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
    T.StructField("round", T.IntegerType()),
])


def parse_stored_offsets(stored: DataFrame) -> DataFrame:
    """_id, topic, partition, offset, valid for every stored position row."""
    topic, partition = split_partition_key(F.col("_id"))
    return stored.select("_id", topic.alias("topic"), partition.alias("partition"), "offset",
                         (topic.isNotNull()).alias("valid"))


def valid_positions(stored: DataFrame) -> DataFrame:
    """topic, partition, stored_offset for the well-formed stored rows.

    One row per partition: keys are unique in the stored table and a key maps
    to one (topic, partition) (``007`` and ``7`` would both be partition 7, so
    the greatest wins).
    """
    return (parse_stored_offsets(stored).filter("valid")
            .groupBy(*PARTITION).agg(F.max("offset").alias("stored_offset")))


def _with_positions(log: DataFrame, stored: DataFrame) -> DataFrame:
    # One row per partition: bounded by the number of log partitions.
    positions = valid_positions(stored)
    return log.join(positions, PARTITION, "left")


def after_positions(log: DataFrame, stored: DataFrame) -> DataFrame:
    """Log rows past the stored position of their partition (all rows of unstored partitions)."""
    joined = _with_positions(log, stored)
    keep = F.col("stored_offset").isNull() | (F.col("offset") > F.col("stored_offset"))
    return joined.filter(keep).drop("stored_offset")


def resume_scan(log: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct messages a restarted consumer must read, with all envelope columns."""
    return after_positions(log, stored).select(*log.columns).distinct()


def partition_lag(log: DataFrame, stored: DataFrame) -> DataFrame:
    """topic, partition, stored_offset, latest_offset, pending per logged partition.

    ``pending`` counts distinct offsets above the stored one.  Offsets are first
    de-duplicated per (topic, partition, offset), a balanced shuffle; the per-
    partition aggregate then works on partial counts.
    """
    offsets = log.select(*IDENTITY).distinct()
    joined = _with_positions(offsets, stored)
    ahead = F.col("stored_offset").isNull() | (F.col("offset") > F.col("stored_offset"))
    return joined.groupBy(*PARTITION).agg(
        F.max("stored_offset").alias("stored_offset"),
        F.max("offset").alias("latest_offset"),
        F.count_if(ahead).alias("pending"))


def latest_offsets(log: DataFrame) -> DataFrame:
    """_id, offset: the highest logged offset per partition, keyed ``<topic>-<partition>``."""
    return (log.groupBy(*PARTITION).agg(F.max("offset").alias("offset"))
            .select(partition_key(F.col("topic"), F.col("partition")).alias("_id"), "offset"))


def commit_offsets(stored: DataFrame, consumed: DataFrame) -> DataFrame:
    """_id, offset after consuming ``consumed`` (rows with topic, partition, offset).

    The stored position never moves back (``greatest``); stored rows that are
    malformed or name no consumed partition stay as they are.
    """
    batch = latest_offsets(consumed).withColumnRenamed("offset", "_new")
    return (stored.select("_id", F.col("offset").alias("_old"))
            .join(batch, "_id", "full")
            .select("_id", F.greatest("_old", "_new").cast("long").alias("offset")))


def catch_up_plan(log: DataFrame, stored: DataFrame, round_size: int = 50_000) -> DataFrame:
    """round, topic, partition, offset: the round in which each pending message is archived.

    Round r takes, from every partition, the next ``round_size`` pending offsets
    in ascending order.  Positions come from :func:`ordinal`, which never sorts
    a whole partition in one task.
    """
    pending = after_positions(log.select(*IDENTITY), stored).distinct()
    ranked = ordinal(pending, PARTITION, "offset", "_pos")
    return ranked.select(
        (((F.col("_pos") - 1) / F.lit(round_size)).cast("long") + 1).cast("int").alias("round"),
        *IDENTITY)


def catch_up_messages(log: DataFrame, stored: DataFrame, round_size: int = 50_000) -> DataFrame:
    """The pending messages themselves (``PLAN_SCHEMA``), each with its round."""
    plan = catch_up_plan(log, stored, round_size)
    return log.select(*IDENTITY, "ts", "value").join(plan, IDENTITY).select(*PLAN_SCHEMA.names).distinct()


def catch_up_rounds(plan: DataFrame) -> DataFrame:
    """round, topic, partition, messages, first_offset, last_offset."""
    return plan.groupBy("round", *PARTITION).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))


def redelivery_report(log: DataFrame) -> DataFrame:
    """topic, partition, deliveries, messages, redelivered, extra_copies."""
    per_message = log.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_message.groupBy(*PARTITION).agg(
                F.sum("_copies").cast("long").alias("deliveries"),
                F.count(F.lit(1)).alias("messages"),
                F.count_if(F.col("_copies") > 1).alias("redelivered"))
            .withColumn("extra_copies", F.col("deliveries") - F.col("messages")))


def offset_gaps(log: DataFrame) -> DataFrame:
    """topic, partition, gap_start, gap_end, missing: runs of offsets no row holds."""
    return gaps(log.select(*IDENTITY).distinct(), PARTITION, "offset")


def lateness(log: DataFrame) -> DataFrame:
    """Distinct messages with ``prior_max`` (greatest ts at a smaller offset) and ``lateness_us``."""
    msgs = log.select(*IDENTITY, "ts").distinct()
    with_prior = prior_max(msgs, PARTITION, "offset", "ts", "prior_max")
    return with_prior.withColumn("lateness_us", F.unix_micros("prior_max") - F.unix_micros("ts"))


def late_arrivals(log: DataFrame, threshold_us: int = 60_000_000) -> DataFrame:
    """Messages lagging more than ``threshold_us`` behind earlier offsets of their partition."""
    return (lateness(log).filter(F.col("lateness_us") > threshold_us)
            .select(*IDENTITY, "ts", "prior_max", "lateness_us"))



def start_positions(log: DataFrame, stored: DataFrame) -> DataFrame:
    """topic, partition, start_offset for every partition of the log.

    That is the offset after the stored one, or EARLIEST if none is stored or
    the stored one is negative.  Stored partitions that the log lacks give no row.
    """
    start = F.when(F.col("stored_offset") >= 0, F.col("stored_offset") + 1).otherwise(F.lit(EARLIEST))
    return _with_positions(log.select(*PARTITION).distinct(), stored).select(*PARTITION, start.cast("long").alias("start_offset"))
