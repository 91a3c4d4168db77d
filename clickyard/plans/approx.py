"""Approximate reports: distinct counts, heavy hitters and lateness quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.operators import approx as X
from clickyard.operators.messages import decoded
from clickyard.plans.common import clicks, tables


def approx_distinct_paths_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raw paths of valid clicks per UTC day.

    Copies repeat a path already counted, so the sketch needs no de-duplication
    shuffle: valid rows go straight into per-day HyperLogLog++ sketches.
    """
    rows = decoded(tables(spark, data_dir).messages()).filter(F.col("valid")).select("ts", "path")
    return X.distinct_paths_daily(rows)


def approx_daily_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct mobile devices (message keys of the mobile topic) per UTC day."""
    return X.daily_devices(tables(spark, data_dir).messages())


def approx_heavy_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw paths holding at least one percent of all distinct valid clicks, with their clicks."""
    return X.heavy_links(clicks(spark, data_dir), 0.01)


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of message lateness behind its partition, per topic."""
    return X.lateness_quantiles(tables(spark, data_dir).messages())
