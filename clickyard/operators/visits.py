"""What mobile devices do in sequence: visits, next links, and links that share visitors.

A device's clicks are ordered by (ts, partition, offset).  A window over a whole
device would sort all its clicks in one task, and one busy crawler may send a
third of the log.  So clicks are ordered within each hour of a device, and what
an hour takes over from earlier ones comes from a window over one row per hour.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyard.functions.timeparts import MICROS_PER_HOUR
from clickyard.operators.messages import IDENTITY, decoded

MOBILE_TOPIC = "mobile-clicks-v2"
GAP_US = 30 * 60 * 1_000_000  # a longer pause ends a visit
ORDER = ["ts", "partition", "offset"]

# Links per tile and devices per step of the count of shared visitors: bounds its arrays.
TILE = 2048
# Visits (device, link) that one task counts at a time, on average.
BLOCK_VISITS = 500_000


def device_clicks(log: DataFrame, topic: str = MOBILE_TOPIC) -> DataFrame:
    """Distinct valid clicks of known devices: device, ts, partition, offset, path."""
    mobile = log.filter((F.col("topic") == topic) & F.col("key").isNotNull())
    return (decoded(mobile, keep=("ts", "key")).filter(F.col("valid"))
            .select(*IDENTITY, "ts", F.col("key").alias("device"), "path").distinct().drop("topic"))


def with_previous(clicks: DataFrame) -> DataFrame:
    """Add ``hour`` and ``previous``, the device's click before (ts, partition, offset, path), or NULL."""
    hour = F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_HOUR)).cast("long")
    click = F.struct(*ORDER, "path")
    rows = clicks.withColumn("hour", hour)
    inside = Window.partitionBy("device", "hour").orderBy(*ORDER)
    hours = (rows.groupBy("device", "hour").agg(F.max(click).alias("last"))
             .withColumn("before", F.lag("last").over(Window.partitionBy("device").orderBy("hour")))
             .select("device", "hour", "before"))
    return (rows.withColumn("within", F.lag(click).over(inside))
            .join(hours, ["device", "hour"])
            .withColumn("previous", F.coalesce("within", "before")).drop("within", "before"))


def _pause_us():
    return F.unix_micros("ts") - F.unix_micros("previous.ts")


def sessions(clicks: DataFrame, gap_us: int = GAP_US) -> DataFrame:
    """One row per visit: device, session_start, session_end, clicks, links, entry_path, exit_path.

    A visit starts at a device's first click and at each one more than
    ``gap_us`` after the one before.  Every click is given the start of its
    visit first; a visit of any length is then a plain aggregate.
    """
    opened = F.when(F.col("previous").isNull() | (_pause_us() > gap_us), F.col("ts"))
    rows = with_previous(clicks).withColumn("opened", opened)
    inside = Window.partitionBy("device", "hour").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("device").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy("device", "hour").agg(F.max("opened").alias("last"))
             .withColumn("before", F.max("last").over(earlier)).select("device", "hour", "before"))
    started = (rows.withColumn("within", F.max("opened").over(inside)).join(hours, ["device", "hour"])
               .withColumn("session_start", F.coalesce("within", "before")))
    place = F.struct(*ORDER)
    return started.groupBy("device", "session_start").agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("clicks"), F.count_distinct("path").alias("links"),
        F.min_by("path", place).alias("entry_path"), F.max_by("path", place).alias("exit_path"))


def transitions(clicks: DataFrame, gap_us: int = GAP_US) -> DataFrame:
    """from_path, to_path, transitions: pairs of a device's consecutive clicks at most ``gap_us`` apart."""
    return (with_previous(clicks).filter(_pause_us() <= gap_us)
            .groupBy(F.col("previous.path").alias("from_path"), F.col("path").alias("to_path"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def transition_shares(pairs: DataFrame) -> DataFrame:
    """Add ``share``: the part of all transitions leaving ``from_path``.  ``pairs`` is read twice."""
    leaving = pairs.groupBy("from_path").agg(F.sum("transitions").alias("_all"))
    return pairs.join(leaving, "from_path").select(
        "from_path", "to_path", "transitions", (F.col("transitions") / F.col("_all")).alias("share"))


def shared_visitors(visits: DataFrame, links: int, tile: int = TILE, block_visits: int = BLOCK_VISITS) -> DataFrame:
    """a, b, devices: how many devices visit both links, for links numbered 0 to ``links`` - 1, a < b.

    ``visits`` holds distinct (device, link).  A device with n links stands for
    n * n / 2 pairs, so pairs are never made one by one: devices are dealt into
    blocks, and a task multiplies the visit matrices of two tiles of links for
    one block.  Its cost per device is the same however many links it visits.
    """
    tiles = -(-links // tile)
    blocks = 1 + visits.count() // block_visits
    own = F.floor(F.col("link") / tile).cast("int")
    dealt = visits.select("device", "link", F.pmod(F.xxhash64("device"), F.lit(blocks)).alias("block"),
                          own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("other"))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def count(group: pa.Table) -> pa.Table:
        low, high = group["low"][0].as_py() * tile, group["high"][0].as_py() * tile
        link = group["link"].to_numpy()
        device = group["device"].combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(device, kind="stable")
        link, device = link[order], device[order]
        total = np.zeros((tile, tile))
        cuts = np.searchsorted(device, np.arange(0, device[-1] + 1 + tile, tile))
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            sides = []
            for first in (low, high):
                side = np.zeros((tile, tile), np.float32)
                at = start + np.flatnonzero((link[start:end] >= first) & (link[start:end] < first + tile))
                side[device[at] % tile, link[at] - first] = 1
                sides.append(side)
            total += sides[0].T @ sides[1]
        a, b = np.nonzero(total)
        keep = a + low < b + high
        a, b = a[keep], b[keep]
        return pa.table({"a": a + low, "b": b + high, "devices": total[a, b].astype(np.int64)})

    return (dealt.groupBy("block", "low", "high").applyInArrow(count, "a bigint, b bigint, devices bigint")
            .groupBy("a", "b").agg(F.sum("devices").alias("devices")))


def related_links(pairs: DataFrame, visitors: DataFrame, most: int = 5) -> DataFrame:
    """link, related, devices, similarity, rank: each link's ``most`` most similar ones, ties kept.

    ``pairs`` comes from :func:`shared_visitors`, ``visitors`` holds (link, visitors).
    """
    both = pairs.select(F.col("a").alias("link"), F.col("b").alias("related"), "devices").union(
        pairs.select(F.col("b").alias("link"), F.col("a").alias("related"), "devices"))
    either = F.col("visitors") + F.col("others") - F.col("devices")
    scored = (both.join(visitors, "link")
              .join(visitors.select(F.col("link").alias("related"), F.col("visitors").alias("others")), "related")
              .withColumn("similarity", F.col("devices") / either))
    rank = F.rank().over(Window.partitionBy("link").orderBy(F.desc("similarity"))).cast("int")
    return (scored.withColumn("rank", rank).filter(F.col("rank") <= most)
            .select("link", "related", "devices", "similarity", "rank"))
