"""Ordered scans within a log partition that stay balanced under skew.

A window ``PARTITION BY topic, partition ORDER BY offset`` sorts a whole log
partition in one task; one partition may hold a third of all rows.  These
helpers split every log partition into blocks of ``BLOCK`` consecutive offsets.
Row-level windows run per block (bounded size), and a second, tiny window over
one summary row per block carries what earlier blocks contribute.  The result
equals the single-window form exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets per block: bounds the rows any one task sorts in a row-level window.
BLOCK = 1 << 16


def _block(order_col: str, block: int):
    o = F.col(order_col)
    b = F.lit(block).cast("long")
    return ((o - F.pmod(o, b)) / b).cast("long")


def prior_max(df: DataFrame, keys: list[str], order_col: str, value_col: str, out: str,
              block: int = BLOCK) -> DataFrame:
    """Add ``out`` = max of ``value_col`` over rows with the same keys and a smaller ``order_col``.

    NULL for the first row of each key.  ``order_col`` must be unique within keys.
    """
    blk = "_blk"
    with_b = df.withColumn(blk, _block(order_col, block))
    inside = Window.partitionBy(*keys, blk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    rows = with_b.withColumn("_in", F.max(value_col).over(inside))
    earlier = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (with_b.groupBy(*keys, blk).agg(F.max(value_col).alias("_bmax"))
              .withColumn("_before", F.max("_bmax").over(earlier))
              .select(*keys, blk, "_before"))
    return (rows.join(blocks, [*keys, blk], "left")
            .withColumn(out, F.greatest("_in", "_before"))
            .drop(blk, "_in", "_before"))


def ordinal(df: DataFrame, keys: list[str], order_col: str, out: str,
            block: int = BLOCK) -> DataFrame:
    """Add ``out``, the 1-based position of each row by ``order_col`` within its keys."""
    blk = "_blk"
    with_b = df.withColumn(blk, _block(order_col, block))
    rows = with_b.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, blk).orderBy(order_col)))
    earlier = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (with_b.groupBy(*keys, blk).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("long"))
              .select(*keys, blk, "_before"))
    return (rows.join(blocks, [*keys, blk], "left")
            .withColumn(out, (F.col("_before") + F.col("_local")).cast("long"))
            .drop(blk, "_local", "_before"))


def gaps(df: DataFrame, keys: list[str], order_col: str, block: int = BLOCK) -> DataFrame:
    """Maximal runs of integers missing between consecutive values of ``order_col`` per keys.

    ``df`` must hold distinct (keys, order_col).  Returns keys, gap_start, gap_end, missing.
    """
    blk = "_blk"
    with_b = df.select(*keys, order_col).withColumn(blk, _block(order_col, block))
    inside = Window.partitionBy(*keys, blk).orderBy(order_col)
    within = (with_b.withColumn("_prev", F.lag(order_col).over(inside))
              .filter(F.col("_prev").isNotNull())
              .select(*keys, (F.col("_prev") + 1).alias("gap_start"), (F.col(order_col) - 1).alias("gap_end")))
    earlier = Window.partitionBy(*keys).orderBy(blk)
    across = (with_b.groupBy(*keys, blk).agg(F.min(order_col).alias("_lo"), F.max(order_col).alias("_hi"))
              .withColumn("_prev_hi", F.lag("_hi").over(earlier))
              .filter(F.col("_prev_hi").isNotNull())
              .select(*keys, (F.col("_prev_hi") + 1).alias("gap_start"), (F.col("_lo") - 1).alias("gap_end")))
    return (within.unionByName(across)
            .filter(F.col("gap_start") <= F.col("gap_end"))
            .withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1))
