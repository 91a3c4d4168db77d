"""How many distinct devices were active in periods that end on each day.

Distinct devices of several days don't add up, and counting them exactly would
read 28 days of clicks for every day.  So each day keeps a small sketch of its
devices.  Sketches merge without loss: a period is the union of its days, and
late messages are merged into the sketch of their own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.functions.timeparts import utc_date
from clickyard.operators.visits import MOBILE_TOPIC

# 2 ** 14 registers: a standard error of 0.8 %, in at most 16 KB a day.
LG_REGISTERS = 14


def device_days(log: DataFrame, topic: str = MOBILE_TOPIC) -> DataFrame:
    """date, devices: a sketch of the devices (non-null keys) with a message on each UTC date."""
    return (log.filter((F.col("topic") == topic) & F.col("key").isNotNull())
            .groupBy(utc_date(F.col("ts")).alias("date"))
            # Hashed, as sketches leave out empty strings.
            .agg(F.hll_sketch_agg(F.xxhash64("key"), F.lit(LG_REGISTERS)).alias("devices")))


def merge_days(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The stored sketches with those of newly arrived messages merged in."""
    return stored.unionByName(new).groupBy("date").agg(F.hll_union_agg("devices").alias("devices"))


def rolling_reach(days: DataFrame, short: int = 7, long: int = 28) -> DataFrame:
    """date, devices_7d, devices_28d for every date with a sketch, over that date and those before it.

    Each sketch is sent to the ``long`` dates whose periods hold it.
    """
    sent = days.select("devices", F.explode(F.sequence(F.lit(0), F.lit(long - 1))).alias("age"), F.col("date").alias("from"))
    sent = sent.select("devices", "age", F.date_add("from", F.col("age")).alias("date"))
    recent = F.when(F.col("age") < short, F.col("devices"))
    periods = sent.groupBy("date").agg(
        F.count_if(F.col("age") == 0).alias("own"),
        F.hll_sketch_estimate(F.hll_union_agg(recent)).alias(f"devices_{short}d"),
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias(f"devices_{long}d"))
    return periods.filter(F.col("own") > 0).drop("own")
