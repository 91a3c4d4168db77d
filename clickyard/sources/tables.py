"""Declared schemas and readers for the message log and the stored tables.

Every table is read with an explicit schema: no inference pass over the data,
and a drifted file fails loudly instead of silently changing types.  Column
pruning and predicate pushdown reach the Parquet scan as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The message envelope: identity (topic, partition, offset), producer time,
# optional key and the raw payload.
LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("hot", T.BooleanType()),
    T.StructField("section", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

TOTALS_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("total", T.LongType()),
])

OFFSETS_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("offset", T.LongType()),
])

COUNTERS_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("count", T.LongType()),
])

INCREMENTS_SCHEMA = T.StructType([
    T.StructField("incr_id", T.LongType()),
    T.StructField("feed", T.IntegerType()),
    T.StructField("_id", T.StringType()),
    T.StructField("delta", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])

SESSIONS_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
])

# Table name -> schema, for the tables a click-stream deployment keeps.
SCHEMAS = {
    "click_messages": LOG_SCHEMA,
    "link_catalog": CATALOG_SCHEMA,
    "link_totals": TOTALS_SCHEMA,
    "consumer_offsets": OFFSETS_SCHEMA,
    "session_counters": COUNTERS_SCHEMA,
    "counter_increments": INCREMENTS_SCHEMA,
    "new_sessions": SESSIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Keys a coarse scan is spread by: the identity of a row, so that the
# de-duplication that follows finds its input already clustered.
SPREAD_KEYS = {
    "click_messages": ("topic", "partition", "offset"),
    "counter_increments": ("incr_id",),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def spread(df: DataFrame, keys: tuple[str, ...], min_partitions: int) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` if its scan yields fewer than ``min_partitions`` tasks.

    A large table is read as many splits and is returned unchanged.  A table
    stored as a few large row groups would otherwise run its whole CPU-heavy
    decode in one or two tasks; spreading it by the row identity costs one
    shuffle that the following de-duplication then reuses instead of its own.
    """
    try:
        n = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    if n >= min_partitions:
        return df
    return df.repartition(min_partitions, *keys)


class ClickTables:
    """The tables of one deployment, all in one folder (``<name>.parquet`` each)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def read(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, name)
        if name in SPREAD_KEYS:
            df = spread(df, SPREAD_KEYS[name], self.spark.sparkContext.defaultParallelism)
        return df

    def messages(self) -> DataFrame:
        return self.read("click_messages")

    def catalog(self) -> DataFrame:
        return self.read("link_catalog")

    def totals(self) -> DataFrame:
        return self.read("link_totals")

    def offsets(self) -> DataFrame:
        return self.read("consumer_offsets")

    def counters(self) -> DataFrame:
        return self.read("session_counters")

    def increments(self) -> DataFrame:
        return self.read("counter_increments")

    def sessions(self) -> DataFrame:
        return self.read("new_sessions")

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a stream of its files (the folder-based stand-in for a topic).

        A table is one file or a folder of them.  Spark streams a single file only
        through a pattern, so the name is given as one.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")
