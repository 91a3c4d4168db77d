"""Shared plumbing for the jobs in ``clickyard.plans``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickyard.operators.messages import valid_clicks
from clickyard.session import new_work_dir, work_root
from clickyard.sources.tables import ClickTables


def tables(spark: SparkSession, data_dir: str) -> ClickTables:
    return ClickTables(spark, data_dir)


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid clicks of the log in ``data_dir``."""
    return valid_clicks(tables(spark, data_dir).messages())


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of job ``name`` below the shared work root."""
    return new_work_dir(spark, name)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For an intermediate that two branches of a plan read: without it, Spark may
    plan each branch differently (pushing filters into one), lose the exchange
    reuse, and scan and decode the log twice.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
