"""Approximate aggregates with bounded error and bounded memory per group.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles use a
mergeable rank sketch (``percentile_approx``).  Neither needs the input
de-duplicated: a redelivered copy repeats a value already counted, and the
lateness input is de-duplicated for its own reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.functions.timeparts import utc_date
from clickyard.operators.offsets import lateness

# Relative standard deviation of the HyperLogLog++ sketches (1%: about 2.5% at 2.5 sigma).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def distinct_paths_daily(click_rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """date, paths: estimated distinct raw paths of valid clicks per UTC day."""
    return (click_rows.withColumn("date", utc_date(F.col("ts")))
            .groupBy("date").agg(F.approx_count_distinct("path", rsd).alias("paths")))


def daily_devices(log: DataFrame, topic: str = "mobile-clicks-v2", rsd: float = DISTINCT_RSD) -> DataFrame:
    """date, devices: estimated distinct message keys of one topic per UTC day."""
    return (log.filter((F.col("topic") == topic) & F.col("key").isNotNull())
            .withColumn("date", utc_date(F.col("ts")))
            .groupBy("date").agg(F.approx_count_distinct("key", rsd).alias("devices")))


def heavy_links(clicks: DataFrame, share: float = 0.01) -> DataFrame:
    """path, clicks for raw paths holding at least ``share`` of all distinct valid clicks.

    Counting per path is a map-side-combined aggregate whose output is one row
    per distinct path, so the counts are exact; the one global total is joined
    as a one-row broadcast.
    """
    per_path = clicks.groupBy("path").agg(F.count(F.lit(1)).alias("clicks")).withColumn("_k", F.lit(1))
    total = clicks.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    return (per_path.join(F.broadcast(total), "_k", "inner")
            .filter(F.col("clicks") >= F.lit(share) * F.col("_n"))
            .select("path", "clicks"))


def lateness_quantiles(log: DataFrame, fractions=(0.5, 0.9, 0.99),
                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """topic, p50, p90, p99: quantiles of message lateness (0 when not late) per topic."""
    late = lateness(log).select(
        "topic", F.greatest(F.coalesce("lateness_us", F.lit(0)), F.lit(0)).cast("long").alias("late"))
    q = F.percentile_approx("late", list(fractions), accuracy)
    names = [f"p{int(round(f * 100))}" for f in fractions]
    return (late.groupBy("topic").agg(q.alias("_q"))
            .select("topic", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)]))
