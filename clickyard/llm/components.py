"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.llm.tables import Workspace


def _joined_to_least(edges: DataFrame) -> DataFrame:
    """Join every node's larger neighbours to the least node around it."""
    both = edges.union(edges.select("low", "high"))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    least = least.select("high", F.least("high", "least").alias("least"))
    return both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))


def _lowered(edges: DataFrame) -> DataFrame:
    """Join every node's smaller neighbours, and itself, to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    others = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.union(least.select("high", F.col("least").alias("low")))


def components(edges: DataFrame, work: Workspace) -> DataFrame:
    """(node, root) of every node that isn't the least of its component; root is the least.

    ``edges`` has the integer columns ``high`` and ``low``, high > low.
    Alternates two local steps that keep the components and turn each into a
    star; their number grows with the logarithm of the graph's diameter.  Each
    step sees a node's neighbours as rows of a join, never as one list.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    now = work.keep(edges.select("high", "low").distinct())
    before, after = None, state(now)
    while before != after:
        now = work.keep(_lowered(_joined_to_least(now).distinct()).distinct())
        before, after = after, state(now)
    return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
