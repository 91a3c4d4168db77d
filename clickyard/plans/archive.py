"""The archive job and the lookups its indexes serve.

``build_archive`` writes the archive and its indexes, each partitioned by UTC
date, from every distinct message of the log.  A job that needs only one
index writes just that index from the log's distinct messages (the same ids
the archive holds): the time index needs no payload parsing at all.  The
lookups then read the written indexes: a filter on ``time.hour`` or
``time.day`` is pushed into the Parquet scan as a nested-field predicate, and
a filter on ``date`` prunes partitions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.operators import archive as A
from clickyard.plans.common import output_dir, tables
from clickyard.plans.oracle import ARCHIVE_CTE, with_ctes

# The date looked up by ``hot_index_lookup``.
HOT_LOOKUP_DATE = dt.date(2026, 3, 24)
# The link looked up by ``path_index_lookup``.
PATH_LOOKUP = "/home"


@dataclass
class ArchiveLocation:
    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def time_index(self) -> str:
        return f"{self.root}/time_index"

    @property
    def hot_index(self) -> str:
        return f"{self.root}/hot_index"

    def index(self, name: str) -> str:
        return f"{self.root}/{name}"


def build_archive(spark: SparkSession, data_dir: str, root: str | None = None,
                  indexes: tuple[str, ...] = ("time", "hot")) -> ArchiveLocation:
    """Archive every distinct message of the log, then write the requested indexes.

    The records are written once; each index is derived by reading back only
    the narrow columns it needs from the written archive, so every index id
    resolves to a stored record and the payloads are decoded only once.
    """
    loc = ArchiveLocation(root or output_dir(spark, "archive"))
    records = A.archive_from_log(tables(spark, data_dir).messages())
    A.write_partitioned(records, loc.archive)
    stored = read_archive(spark, loc)
    if "time" in indexes:
        A.write_partitioned(A.time_index(stored), loc.time_index)
    if "hot" in indexes:
        A.write_partitioned(A.hot_index(stored), loc.hot_index)
    return loc


def read_archive(spark: SparkSession, loc: ArchiveLocation) -> DataFrame:
    return A.read_partitioned(spark, loc.archive, A.ARCHIVE_SCHEMA)


def read_time_index(spark: SparkSession, loc: ArchiveLocation) -> DataFrame:
    return A.read_partitioned(spark, loc.time_index, A.TIME_SCHEMA)


def read_hot_index(spark: SparkSession, loc: ArchiveLocation) -> DataFrame:
    return A.read_partitioned(spark, loc.hot_index, A.HOT_SCHEMA)


def write_time_index(spark: SparkSession, data_dir: str, root: str | None = None) -> ArchiveLocation:
    """Write only the time index, partitioned by date, from the log's distinct messages.

    Its rows are the archive's ids with their calendar parts; as the index
    needs no payload, no JSON is parsed and the archive itself is not rewritten.
    """
    loc = ArchiveLocation(root or output_dir(spark, "archive"))
    A.write_partitioned(A.time_index_from_log(tables(spark, data_dir).messages()), loc.time_index)
    return loc


def time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time index: one row per archived message with its UTC calendar parts."""
    return read_time_index(spark, write_time_index(spark, data_dir))


TIME_INDEX_SQL = with_ctes(ARCHIVE_CTE, """
SELECT _id, date, {'year': CAST(year(timezone('UTC', ts)) AS INTEGER), 'month': CAST(month(timezone('UTC', ts)) AS INTEGER),
                   'day': CAST(day(timezone('UTC', ts)) AS INTEGER), 'hour': CAST(hour(timezone('UTC', ts)) AS INTEGER),
                   'minute': CAST(minute(timezone('UTC', ts)) AS INTEGER)} AS time
FROM archive""")


def write_hot_index(spark: SparkSession, data_dir: str, root: str | None = None) -> ArchiveLocation:
    """Write only the hot index, partitioned by date, from the log's distinct messages."""
    loc = ArchiveLocation(root or output_dir(spark, "archive"))
    A.write_partitioned(A.hot_index_from_log(tables(spark, data_dir).messages()), loc.hot_index)
    return loc


def hot_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot index: one row per archived message with its resolved hot flag, cold ones included."""
    return read_hot_index(spark, write_hot_index(spark, data_dir))


HOT_INDEX_SQL = with_ctes(ARCHIVE_CTE, "SELECT _id, date, \"isHot\" FROM archive")


def _time_lookup(spark: SparkSession, data_dir: str, condition: Column) -> DataFrame:
    return A.lookup(read_time_index(spark, write_time_index(spark, data_dir)), condition)


def index_lookup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of archived messages stamped in hour 10 (UTC) of any day."""
    return _time_lookup(spark, data_dir, F.col("time.hour") == 10)


INDEX_LOOKUP_HOUR_SQL = with_ctes(ARCHIVE_CTE, "SELECT _id FROM archive WHERE hour(timezone('UTC', ts)) = 10")


def index_lookup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of archived messages stamped on day 24 of any month (an equality, not a range)."""
    return _time_lookup(spark, data_dir, F.col("time.day") == 24)


INDEX_LOOKUP_DAY_SQL = with_ctes(ARCHIVE_CTE, "SELECT _id FROM archive WHERE day(timezone('UTC', ts)) = 24")


def index_lookup_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of archived messages stamped on day 24 of any month and in hour 12."""
    return _time_lookup(spark, data_dir, (F.col("time.day") == 24) & (F.col("time.hour") == 12))


INDEX_LOOKUP_DAY_HOUR_SQL = with_ctes(ARCHIVE_CTE, "SELECT _id FROM archive WHERE day(timezone('UTC', ts)) = 24 AND hour(timezone('UTC', ts)) = 12")


def index_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full archive records of day 24, hour 12 in any month, fetched through the time index."""
    loc = build_archive(spark, data_dir, indexes=("time",))
    cond = (F.col("time.day") == 24) & (F.col("time.hour") == 12)
    return A.fetch(read_archive(spark, loc), read_time_index(spark, loc), cond)


INDEX_FETCH_SQL = with_ctes(ARCHIVE_CTE, """
SELECT _id, content, "isHot", ts, date FROM archive WHERE day(timezone('UTC', ts)) = 24 AND hour(timezone('UTC', ts)) = 12""")


def hot_index_lookup(spark: SparkSession, data_dir: str, date: dt.date = HOT_LOOKUP_DATE) -> DataFrame:
    """Ids of hot messages of one UTC date, from the hot index (one date partition is read)."""
    idx = read_hot_index(spark, write_hot_index(spark, data_dir))
    return A.lookup(idx, (F.col("date") == F.lit(date)) & F.col("isHot"))


HOT_INDEX_LOOKUP_SQL = with_ctes(ARCHIVE_CTE, """
SELECT _id FROM archive WHERE date = DATE '2026-03-24' AND "isHot" """)


def index_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids present in one of archive, time index and hot index but missing from another.

    The archive and the two indexes are written by their own jobs (the indexes
    straight from the log), so the check compares independent builds.
    """
    root = output_dir(spark, "archive")
    loc = build_archive(spark, data_dir, root, indexes=())
    write_time_index(spark, data_dir, root)
    write_hot_index(spark, data_dir, root)
    return A.coverage(read_archive(spark, loc), read_time_index(spark, loc), read_hot_index(spark, loc))


def archive_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new index on link path, built from the whole archive and written beside the others."""
    loc = build_archive(spark, data_dir)
    A.write_partitioned(A.path_index(read_archive(spark, loc)), loc.index("path_index"))
    return A.read_partitioned(spark, loc.index("path_index"), A.PATH_SCHEMA)


ARCHIVE_REINDEX_SQL = with_ctes(ARCHIVE_CTE, """
SELECT _id, date,
       CASE WHEN coalesce(json_valid(content), false) AND NOT starts_with(content, chr(65279))
                 AND json_type(content) = 'OBJECT'
                 AND len(json_keys(content)) = len(list_distinct(json_keys(content)))
                 AND json_type(content, '$.path') = 'VARCHAR'
            THEN json_extract_string(content, '$.path') END AS path
FROM archive""")


def path_index_lookup(spark: SparkSession, data_dir: str, path: str = PATH_LOOKUP) -> DataFrame:
    """Ids of archived messages whose payload path is exactly ``path``, served by the path index.

    The path index is built over the whole archive (as ``archive_reindex``
    does); the equality is pushed into the index scan.
    """
    loc = build_archive(spark, data_dir, indexes=())
    A.write_partitioned(A.path_index(read_archive(spark, loc)), loc.index("path_index"))
    idx = A.read_partitioned(spark, loc.index("path_index"), A.PATH_SCHEMA)
    return A.lookup(idx, F.col("path") == F.lit(path))


PATH_INDEX_LOOKUP_SQL = with_ctes(ARCHIVE_CTE, """
SELECT a._id FROM archive a JOIN decoded d
  ON a._id = d.topic || '-' || CAST(d."partition" AS VARCHAR) || '-' || CAST(d."offset" AS VARCHAR)
WHERE (d.reason IS NULL OR d.reason = 'bad_hot') AND json_extract_string(d.value, '$.path') = '/home'""")


def path_archive_fetch(spark: SparkSession, data_dir: str, path: str = PATH_LOOKUP) -> DataFrame:
    """Full archive records of one path, from a copy of the archive that is laid out by path."""
    loc = build_archive(spark, data_dir, indexes=())
    A.write_by_path(read_archive(spark, loc), loc.index("by_path"))
    return A.fetch_by_path(spark, loc.index("by_path"), path)


PATH_ARCHIVE_FETCH_SQL = PATH_INDEX_LOOKUP_SQL.replace("SELECT a._id", "SELECT a.*")
