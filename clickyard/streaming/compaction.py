"""Rewriting the streamed archive's many small files into few, while readers and the stream go on.

The stream writes each micro-batch to ``archive/batch=n/date=.../``.  A run of the
compaction takes the batches finished since the last run, writes their records
to ``compacted/batch=<last>/date=.../`` and checks them: none lost, none doubled,
every id of the time and hot indexes found.  Only then the snapshot
``compactions/batch=<last>`` is written, and from then on readers take the new
files in place of the old ones.  A run that dies before leaves the archive as it
was, and the next run starts over.  Old files are never deleted here: readers may
still be at work on them, so removing ``replaced()`` is left to the operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickyard.operators import archive as A
from clickyard.sources.snapshots import SnapshotTable
from clickyard.sources.tables import OFFSETS_SCHEMA

# Records per file: about 128 to 512 MB of click payloads.
FILE_RECORDS = 4_000_000
RUN_SCHEMA = T.StructType([T.StructField("records", T.LongType())])


class ArchiveFiles:
    """The files that hold the archive of a stream below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.batches = SnapshotTable(spark, f"{root}/offsets", OFFSETS_SCHEMA)
        self.runs = SnapshotTable(spark, f"{root}/compactions", RUN_SCHEMA, keep=0)

    def _read(self, table: str, batches: list[int], schema: T.StructType = A.ARCHIVE_SCHEMA) -> DataFrame:
        """Records of some batches with the ``file`` that each lies in."""
        if not batches:
            return self.spark.createDataFrame([], schema).withColumn("file", F.lit(None).cast("string"))
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}")
        rows = reader.parquet(*[f"{self.root}/{table}/batch={n}" for n in batches])
        return rows.select(*schema.names, F.col("_metadata.file_path").alias("file"))

    def records(self) -> DataFrame:
        """Every archived record once, with its ``file``."""
        runs = self.runs.committed()
        newer = [n for n in self.batches.committed() if not runs or n > runs[-1]]
        return self._read("compacted", runs).unionByName(self._read("archive", newer))

    def replaced(self) -> list[str]:
        """Folders that no new reader uses any more."""
        last = self.runs.latest()
        return [f"{self.root}/archive/batch={n}" for n in self.batches.committed() if last is not None and n <= last]

    def compact(self, file_records: int = FILE_RECORDS) -> bool:
        """Rewrite the batches finished since the last run; False if there are none."""
        last = self.runs.latest()
        new = [n for n in self.batches.committed() if last is None or n > last]
        if not new:
            return False
        small, target = self._read("archive", new), f"{self.root}/compacted/batch={new[-1]}"
        # One row per date.  A busy date is dealt over several files, never more than it had.
        dates = small.groupBy("date").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("file").alias("files")).select(
            "date", F.least("files", F.ceil(F.col("n") / file_records)).alias("parts"))
        dealt = small.join(dates, "date").withColumn("part", F.pmod(F.xxhash64("_id"), F.col("parts")))
        A.write_partitioned(dealt.repartition("date", "part").select(*A.ARCHIVE_SCHEMA.names), target)
        self._check(small, new)
        self.runs.write(self.spark.range(1).select(F.lit(small.count()).cast("long").alias("records")), new[-1])
        return True

    def _check(self, small: DataFrame, batches: list[int]) -> None:
        """Fail unless the new files hold the records of ``small`` and all that the indexes name."""
        written = self._read("compacted", batches[-1:])
        if written.count() != small.count():
            raise RuntimeError("the rewritten archive has another number of records; it is not used")
        indexes = [self._read(name, batches, schema) for name, schema in (("time_index", A.TIME_SCHEMA), ("hot_index", A.HOT_SCHEMA))]
        missing = A.coverage(written, *indexes).limit(1).collect()
        if missing:
            raise RuntimeError(f"record {missing[0]['_id']} is missing from {missing[0]['missing_from']}; the rewritten archive is not used")


def files_by_date(records: DataFrame) -> DataFrame:
    """date, files: how many files hold records of each date."""
    return records.groupBy("date").agg(F.count_distinct("file").alias("files"))


def contents_by_date(records: DataFrame) -> DataFrame:
    """date, records, null_contents, content_chars (code points of all payloads), files."""
    return records.groupBy("date").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("content").isNull()).alias("null_contents"),
        F.coalesce(F.sum(F.char_length("content")), F.lit(0)).cast("long").alias("content_chars"),
        F.count_distinct("file").alias("files"))
