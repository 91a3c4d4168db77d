"""Next-day click forecast per link from its daily history.

For each path, the daily click counts of the last ``window`` days of the log
(days without clicks count as 0) are fitted with a least-squares line; the
forecast for the day after the log ends is that line's value there, floored
at 0, blended half-and-half with the mean of the last 7 days.  A link without
clicks in the window has a row too, with a forecast of 0.

The fit needs only sums over the days a path *was* clicked: with x the day
index in the window and y the count, ``sum(x)`` and ``sum(x*x)`` over all
window days are constants, and zero days add nothing to ``sum(y)`` or
``sum(x*y)``.  So there is no path-by-day expansion, only one aggregate per
path over its active days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_WINDOW = 28
RECENT_DAYS = 7


def forecast_next_day(daily: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """path, forecast_date, forecast, trend, recent_mean, active_days from (date, path, clicks)."""
    # ``daily`` is read twice (here and below); callers pass a materialized table.
    end = daily.agg(F.max("date").alias("_end")).withColumn("_k", F.lit(1))
    n = float(window)
    sx = n * (n - 1) / 2.0
    sxx = (n - 1) * n * (2 * n - 1) / 6.0
    x = (F.lit(window - 1) - F.datediff(F.col("_end"), F.col("date"))).cast("double")
    in_window = F.datediff(F.col("_end"), F.col("date")) < window
    recent = F.datediff(F.col("_end"), F.col("date")) < RECENT_DAYS
    # ``end`` is a one-row global aggregate, so broadcasting it is bounded.
    sums = (daily.withColumn("_k", F.lit(1)).join(F.broadcast(end), "_k")
            .groupBy("path").agg(
                F.sum(F.when(in_window, F.col("clicks")).otherwise(0)).cast("double").alias("_sy"),
                F.sum(F.when(in_window, x * F.col("clicks")).otherwise(0.0)).alias("_sxy"),
                F.sum(F.when(recent, F.col("clicks")).otherwise(0)).cast("double").alias("_recent"),
                F.count_if(in_window).alias("active_days"),
                F.first("_end").alias("_end")))
    slope = (F.lit(n) * F.col("_sxy") - F.lit(sx) * F.col("_sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("_sy") - slope * F.lit(sx)) / F.lit(n)
    line = F.greatest(intercept + slope * F.lit(n), F.lit(0.0))
    recent_mean = F.col("_recent") / F.lit(float(RECENT_DAYS))
    return sums.select(
        "path",
        F.date_add(F.col("_end"), 1).alias("forecast_date"),
        ((line + recent_mean) / 2.0).alias("forecast"),
        slope.alias("trend"),
        recent_mean.alias("recent_mean"),
        "active_days")
