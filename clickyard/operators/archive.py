"""The archive of raw messages and its secondary indexes.

The archive keeps one record per distinct message, whatever its payload, keyed
by ``<topic>-<partition>-<offset>``; the record's time comes from the message
``ts`` (never a clock), so a rerun rebuilds the same ids.  It is written as
Parquet partitioned by UTC ``date``.  Indexes are narrow tables keyed by the
same ``_id`` and also partitioned by date, so a lookup prunes partitions and
fetching through an index is a semi join on (date, _id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickyard.functions.keys import message_id
from clickyard.functions.payload import decode_clicks
from clickyard.functions.timeparts import calendar_parts, utc_date
from clickyard.operators.messages import IDENTITY

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("isHot", T.BooleanType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("date", T.DateType()),
])

TIME_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("time", T.StructType([
        T.StructField(n, T.IntegerType()) for n in ("year", "month", "day", "hour", "minute")])),
])

HOT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("isHot", T.BooleanType()),
])

PATH_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("path", T.StringType()),
])


def archive_records(messages: DataFrame) -> DataFrame:
    """_id, content, isHot, ts, date for distinct messages (topic, partition, offset, ts, value)."""
    return decode_clicks(messages.select(*IDENTITY, "ts", "value")).select(
        message_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("_id"),
        F.col("value").alias("content"),
        "isHot",
        "ts",
        utc_date(F.col("ts")).alias("date"))


def time_index(records: DataFrame) -> DataFrame:
    """_id, date, time<year, month, day, hour, minute> (UTC) per archived record."""
    return records.select("_id", "date", calendar_parts(F.col("ts")).alias("time"))


def time_index_from_log(log: DataFrame) -> DataFrame:
    """The time index straight from a log: one row per distinct message identity.

    The index needs only identity and time, so no payload is parsed; it holds
    exactly the ids the archive holds (one record per distinct message).
    """
    msgs = log.select(*IDENTITY, "ts").distinct()
    return msgs.select(message_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("_id"),
                       utc_date(F.col("ts")).alias("date"), calendar_parts(F.col("ts")).alias("time"))


def hot_index_from_log(log: DataFrame) -> DataFrame:
    """The hot index straight from a log: decoded flags of the distinct messages.

    Decoding happens before de-duplication and only (_id, date, isHot) is
    shuffled, not the payloads.
    """
    decoded = decode_clicks(log.select(*IDENTITY, "ts", "value"))
    return (decoded.select(message_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("_id"),
                           utc_date(F.col("ts")).alias("date"), "isHot")
            .distinct())


def hot_index(records: DataFrame) -> DataFrame:
    """_id, date, isHot per archived record; cold records included."""
    return records.select("_id", "date", "isHot")


def path_index(records: DataFrame) -> DataFrame:
    """_id, date, path: a new index over the archive, on the payload's string ``path``.

    Records without a readable path are indexed with a NULL path.
    """
    return decode_clicks(records.select("_id", "date", "content"), "content").select("_id", "date", "path")


def reindex(records: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """A new index from a caller-chosen set of columns over archive records."""
    return records.select("_id", "date", *[c.alias(name) for name, c in exprs.items()])


def write_partitioned(df: DataFrame, path: str) -> None:
    """Write a table partitioned by ``date``, replacing only what ``path`` holds."""
    df.write.mode("overwrite").partitionBy("date").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a date-partitioned table (any batch sub-folders are ignored as columns)."""
    cols = [f.name for f in schema.fields]
    return spark.read.schema(schema).parquet(path).select(*cols)


def lookup(index: DataFrame, condition: Column) -> DataFrame:
    """_id of the index rows meeting ``condition`` (a Column over the index)."""
    return index.filter(condition).select("_id")


def fetch(archive: DataFrame, index: DataFrame, condition: Column) -> DataFrame:
    """Archive records whose index row meets ``condition``.

    A left semi join on (date, _id): each record comes out once, and the date key
    lets Spark prune archive partitions from the index side.
    """
    hits = index.filter(condition).select("date", "_id")
    return archive.join(hits, ["date", "_id"], "left_semi").select(*[f.name for f in ARCHIVE_SCHEMA.fields])


def coverage(archive: DataFrame, time_idx: DataFrame, hot_idx: DataFrame) -> DataFrame:
    """_id, missing_from: ids present in one of archive, time index, hot index but not another.

    One shuffle on ``_id``: the three id sets are tagged, grouped once, and each
    id missing somewhere yields one row per table it is missing from.
    """
    tagged = (archive.select("_id", F.lit(1).alias("a"), F.lit(0).alias("t"), F.lit(0).alias("h"))
              .unionByName(time_idx.select("_id", F.lit(0).alias("a"), F.lit(1).alias("t"), F.lit(0).alias("h")))
              .unionByName(hot_idx.select("_id", F.lit(0).alias("a"), F.lit(0).alias("t"), F.lit(1).alias("h"))))
    seen = tagged.groupBy("_id").agg(F.max("a").alias("a"), F.max("t").alias("t"), F.max("h").alias("h"))
    missing = F.filter(
        F.array(F.when(F.col("a") == 0, F.lit("archive")),
                F.when(F.col("t") == 0, F.lit("time_index")),
                F.when(F.col("h") == 0, F.lit("hot_index"))),
        lambda x: x.isNotNull())
    return seen.select("_id", F.explode(missing).alias("missing_from"))


def archive_from_log(log: DataFrame) -> DataFrame:
    """Archive records of every distinct message of a log."""
    return archive_records(log.select(*IDENTITY, "ts", "value").distinct())


# Folders that the archive by path is dealt into.
PATH_BUCKETS = 64
BY_PATH_SCHEMA = T.StructType([*ARCHIVE_SCHEMA.fields, T.StructField("path", T.StringType())])


def path_bucket(path: Column) -> Column:
    """The folder that records of a path lie in."""
    return F.pmod(F.xxhash64(path), F.lit(PATH_BUCKETS)).cast("int")


def write_by_path(records: DataFrame, location: str, files: int = 4) -> None:
    """Write archive records with their decoded ``path``, so that a lookup opens few files.

    A path's records lie in one folder, sorted by path, with a Bloom filter on it.
    Each folder is dealt over up to ``files`` tasks by record, so a hot path doesn't
    end in one.  Records without a readable path are left out.
    """
    rows = decode_clicks(records.select("_id", "content", "ts", "date"), "content").filter(F.col("path").isNotNull()).select(*BY_PATH_SCHEMA.names)
    rows = rows.withColumn("bucket", path_bucket(F.col("path")))
    (rows.repartition("bucket", F.pmod(F.xxhash64("_id"), F.lit(files))).sortWithinPartitions("bucket", "path")
     .write.partitionBy("bucket").option("parquet.bloom.filter.enabled#path", "true").parquet(location))


def fetch_by_path(spark: SparkSession, location: str, path: str) -> DataFrame:
    """The archive records of exactly one path; only its folder is listed and read."""
    schema = T.StructType([*BY_PATH_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])
    bucket = spark.range(1).select(path_bucket(F.lit(path))).first()[0]
    found = spark.read.schema(schema).parquet(location).filter((F.col("bucket") == bucket) & (F.col("path") == path))
    return found.select(*ARCHIVE_SCHEMA.names)
