"""Click counts per link, per day and per tumbling window.

Inputs are distinct valid clicks (``valid_clicks``).  Grouping uses Spark's
two-phase hash aggregate, so a hot link such as ``/home`` is summed inside each
map task before the shuffle and never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyard.functions.keys import dotted_key
from clickyard.functions.timeparts import MICROS_PER_HOUR, utc_date, window_end, window_start

HALF_SECOND_US = 500_000
ONE_HOUR_US = MICROS_PER_HOUR

# Sub-groups per day for the first round of the daily top-k ranking.
TOPK_SPREAD = 64


def link_counts(clicks: DataFrame) -> DataFrame:
    """path, clicks: distinct valid messages per raw path."""
    return clicks.groupBy("path").agg(F.count(F.lit(1)).alias("clicks"))


def link_counts_with_flag(clicks: DataFrame) -> DataFrame:
    """path, clicks, hot: the flag of the earliest click by (ts, partition, offset, topic)."""
    first = F.struct("ts", "partition", "offset", "topic")
    return clicks.groupBy("path").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min_by("hot", first).alias("hot"))


def link_first_last_seen(clicks: DataFrame) -> DataFrame:
    """path, first_ts, last_ts, clicks."""
    return clicks.groupBy("path").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("clicks"))


def daily_link_counts(clicks: DataFrame) -> DataFrame:
    """date, path, clicks per UTC day of ts."""
    return (clicks.withColumn("date", utc_date(F.col("ts")))
            .groupBy("date", "path").agg(F.count(F.lit(1)).alias("clicks")))


def top_links_daily(daily: DataFrame, k: int = 10, spread: int = TOPK_SPREAD) -> DataFrame:
    """date, path, clicks, rank: paths ranked by clicks per day, rank <= k, ties kept.

    ``rank`` is 1 + the number of paths with strictly more clicks that day.  The
    ranking runs in two rounds so that no single task sorts every path of a day:
    first within ``spread`` hash sub-groups per day, keeping each sub-group's
    rank <= k (a path outside its sub-group's top k has at least k paths above it
    overall), then once per day over those survivors.
    """
    by_clicks = F.col("clicks").desc()
    local = (daily.withColumn("_g", F.pmod(F.xxhash64("path"), F.lit(spread)))
             .withColumn("_r", F.rank().over(Window.partitionBy("date", "_g").orderBy(by_clicks)))
             .filter(F.col("_r") <= k)
             .drop("_g", "_r"))
    return (local.withColumn("rank", F.rank().over(Window.partitionBy("date").orderBy(by_clicks)).cast("int"))
            .filter(F.col("rank") <= k))


def keyed_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks with their dotted view key ``_id``."""
    return clicks.withColumn("_id", dotted_key(F.col("path")))


def window_counts(clicks: DataFrame, width_us: int = HALF_SECOND_US) -> DataFrame:
    """window_start, window_end, _id, total: clicks per dotted key per tumbling window.

    Windows are [start, start + width) on ts, aligned to the Unix epoch; paths with
    the same dotted key add up.  Windows without clicks give no row.
    """
    return (keyed_clicks(clicks)
            .withColumn("window_start", window_start(F.col("ts"), width_us))
            .groupBy("window_start", "_id").agg(F.count(F.lit(1)).alias("total"))
            .select("window_start", window_end(F.col("window_start"), width_us).alias("window_end"),
                    "_id", "total"))


def latest_view(windows: DataFrame) -> DataFrame:
    """_id, window_start, total: per key, its count in the latest window where it has clicks."""
    latest = F.max_by(F.struct("window_start", "total"), F.col("window_start"))
    return (windows.groupBy("_id").agg(latest.alias("_w"))
            .select("_id", F.col("_w.window_start").alias("window_start"), F.col("_w.total").alias("total")))


def latest_windows(clicks: DataFrame, width_us: int = HALF_SECOND_US) -> DataFrame:
    """_id, window_start, total: per key, its clicks in the latest window where it has any.

    For an already decoded click table: each key's newest window is a per-key
    max (map-side combined, one row per key), and only the clicks of that
    window are counted, through a semi join on (key, window) that AQE turns
    into a broadcast filter when the per-key table is small.  This avoids
    shuffling one partial count per (window, key), but reads ``clicks`` twice,
    so over the raw log (where reading means decoding) the single pass of
    ``latest_view(window_counts(...))`` is cheaper.
    """
    keyed = keyed_clicks(clicks).withColumn("window_start", window_start(F.col("ts"), width_us))
    newest = keyed.groupBy("_id").agg(F.max("window_start").alias("window_start"))
    return (keyed.join(newest, ["_id", "window_start"], "left_semi")
            .groupBy("_id", "window_start").agg(F.count(F.lit(1)).alias("total")))


def newest_window(clicks: DataFrame, width_us: int = HALF_SECOND_US) -> DataFrame:
    """_id, total for the newest window holding any click (only its clicks are counted).

    Like :func:`latest_windows`, meant for an already decoded click table.
    """
    keyed = keyed_clicks(clicks).withColumn("window_start", window_start(F.col("ts"), width_us))
    newest = keyed.agg(F.max("window_start").alias("window_start"))
    # One-row global aggregate: broadcasting it is bounded.
    return (keyed.join(F.broadcast(newest), "window_start", "left_semi")
            .groupBy("_id").agg(F.count(F.lit(1)).alias("total")))


def current_view(windows: DataFrame) -> DataFrame:
    """_id, total for the newest window holding any click; other keys give no row.

    The newest window is a one-row global aggregate, so broadcasting it is bounded.
    ``windows`` is read twice; pass a materialized table when it is expensive.
    """
    newest = windows.agg(F.max("window_start").alias("window_start"))
    return windows.join(F.broadcast(newest), "window_start", "left_semi").select("_id", "total")


def window_peaks(windows: DataFrame) -> DataFrame:
    """_id, peak, peak_start, windows: largest window count, its earliest start, active windows."""
    best = F.min_by("window_start", F.struct((-F.col("total")).alias("n"), F.col("window_start").alias("w")))
    return windows.groupBy("_id").agg(
        F.max("total").alias("peak"), best.alias("peak_start"),
        F.count(F.lit(1)).alias("windows"))


def dotted_key_collisions(clicks: DataFrame) -> DataFrame:
    """_id, paths, clicks for dotted keys reached from two or more distinct raw paths.

    Clicks are summed per raw path first, so the per-key list holds one entry
    per distinct path, never one per click.
    """
    per_path = link_counts(clicks).withColumn("_id", dotted_key(F.col("path")))
    return (per_path.groupBy("_id").agg(
                F.sort_array(F.collect_list("path")).alias("paths"),
                F.sum("clicks").cast("long").alias("clicks"),
                F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= 2).drop("_n"))


def hot_share_hourly(clicks: DataFrame) -> DataFrame:
    """window_start, clicks, hot_clicks, hot_share per UTC hour."""
    return (clicks.withColumn("window_start", window_start(F.col("ts"), ONE_HOUR_US))
            .groupBy("window_start").agg(
                F.count(F.lit(1)).alias("clicks"),
                F.count_if(F.col("hot")).alias("hot_clicks"))
            .withColumn("hot_share", F.col("hot_clicks") / F.col("clicks")))


def section_traffic(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """level, date, section, clicks, hot_clicks, links: per day and section, with all subtotals.

    ``level`` names the grouping (``day_section``, ``day``, ``section``, ``all``), so
    clicks of links without a section are told apart from subtotals.  Clicks are
    counted per day and path first: the catalog join and the distinct links of
    all four levels work on these counts.
    """
    per_link = (clicks.groupBy(utc_date(F.col("ts")).alias("date"), "path")
                .agg(F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("hot")).alias("hot_clicks")))
    level = F.element_at(F.array(*map(F.lit, ("day_section", "day", "section", "all"))), F.grouping_id().cast("int") + 1)
    return (per_link.join(catalog.select("path", "section"), "path", "left")
            .cube("date", "section").agg(
                level.alias("level"), F.sum("clicks").alias("clicks"), F.sum("hot_clicks").alias("hot_clicks"),
                F.count_distinct("path").alias("links"))
            .select("level", "date", "section", "clicks", "hot_clicks", "links"))
