"""Model-based reports: next-day traffic forecast and the hot-link classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickyard.operators.classifier import hot_link_scores
from clickyard.operators.counts import daily_link_counts
from clickyard.operators.forecast import forecast_next_day
from clickyard.plans.common import clicks, materialize, tables


def link_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clicked link's forecast clicks for the day after the log ends."""
    return forecast_next_day(materialize(daily_link_counts(clicks(spark, data_dir))))


def hot_link_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog link scored by a model of its click traffic for being hot."""
    return hot_link_scores(clicks(spark, data_dir), tables(spark, data_dir).catalog())
