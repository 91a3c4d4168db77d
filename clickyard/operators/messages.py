"""Distinct messages of the log and their decoded payloads.

A message is identified by (topic, partition, offset); a redelivered copy is an
identical row, so de-duplication is a ``distinct()`` over the kept columns: a
hash aggregate with map-side combining.  The payload is decoded *before*
de-duplication and only narrow columns go through the shuffle, so the long raw
payloads are shuffled only by jobs that must output them.  Copies decode
identically, so a filter on validity may also run before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.functions.payload import decode_clicks
from clickyard.functions.timeparts import utc_date

IDENTITY = ["topic", "partition", "offset"]


def distinct_messages(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per message identity, keeping ``columns`` (default: all)."""
    cols = columns or log.columns
    return log.select(*cols).distinct()


def decoded(log: DataFrame, keep: tuple[str, ...] = ("ts",)) -> DataFrame:
    """Log rows (copies included) with ``reason``, ``path``, ``hot``, ``isHot``, ``valid``."""
    cols = [*IDENTITY, *keep] + ([] if "value" in keep else ["value"])
    return decode_clicks(log.select(*cols))


def valid_clicks(log: DataFrame) -> DataFrame:
    """Distinct messages carrying a valid click: topic, partition, offset, ts, path, hot."""
    return (decoded(log)
            .filter(F.col("valid"))
            .select(*IDENTITY, "ts", "path", "hot")
            .distinct())


def rejected_messages(log: DataFrame) -> DataFrame:
    """Distinct messages whose payload is not a valid click, with the first failing reason."""
    return (decoded(log, keep=("ts", "value"))
            .filter(~F.col("valid"))
            .select(*IDENTITY, "ts", "value", "reason")
            .distinct())


def path_messages(log: DataFrame) -> DataFrame:
    """Distinct messages whose payload has a readable string ``path`` (``hot`` not needed).

    This is what the running totals count: the path decides, the flag does not.
    """
    return (decoded(log)
            .filter(F.col("path").isNotNull())
            .select(*IDENTITY, "ts", "path")
            .distinct())


def publish_messages(df: DataFrame, fields: list[str], source: list[str] | None = None) -> DataFrame:
    """Rows as keyless messages: ``value`` is a JSON object of ``fields`` (escaped by ``to_json``).

    ``source`` columns are carried as ``src_<name>`` to identify where each
    message came from.  The result can be appended to a folder or, with the
    Kafka connector, to a topic (``key`` and ``value`` columns).
    """
    carried = [F.col(c).alias(f"src_{c}") for c in (source or [])]
    return df.select(*carried, F.lit(None).cast("string").alias("key"),
                     F.to_json(F.struct(*fields)).alias("value"))


def with_date(df: DataFrame, ts_col: str = "ts", name: str = "date") -> DataFrame:
    """Add the UTC date of ``ts_col``."""
    return df.withColumn(name, utc_date(F.col(ts_col)))
