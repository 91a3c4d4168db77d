"""Streaming archive of raw messages with time and hot indexes and consumer positions.

The stored positions are read once when the pipeline starts (and checkpointed,
so later batches do not re-read them); each message past its partition's
position is archived once.  Per micro-batch ``n``, in this order:

1. the archive records go to ``archive/batch=n/date=.../`` (a replay overwrites
   only its own folder);
2. the time and hot indexes are derived from the records just written, so
   every index id resolves to an archived record;
3. the positions snapshot ``offsets/batch=n`` is written last, never moving a
   position back.  A crash before step 3 makes a restart re-read, never skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickyard.operators import archive as A
from clickyard.operators.messages import IDENTITY
from clickyard.operators.offsets import commit_offsets, valid_positions
from clickyard.sources.snapshots import SnapshotTable
from clickyard.sources.tables import OFFSETS_SCHEMA
from clickyard.streaming.compaction import ArchiveFiles
from clickyard.streaming.common import Trigger, consume, drop_redelivered, start_foreach_batch


class ArchiveSink:
    """foreachBatch function writing the archive, both indexes and the positions."""

    def __init__(self, spark: SparkSession, root: str, stored_offsets: DataFrame):
        self.spark = spark
        self.root = root
        self.initial = stored_offsets.select("_id", "offset")
        self.offsets = SnapshotTable(spark, f"{root}/offsets", OFFSETS_SCHEMA)

    def _dir(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.offsets.is_committed(batch_id):
            consume(batch)
            return
        # Used for the records and again for the positions: keep it for this batch.
        batch = batch.persist()
        try:
            A.write_partitioned(A.archive_records(batch), self._dir("archive", batch_id))
            written = A.read_partitioned(self.spark, self._dir("archive", batch_id), A.ARCHIVE_SCHEMA)
            A.write_partitioned(A.time_index(written), self._dir("time_index", batch_id))
            A.write_partitioned(A.hot_index(written), self._dir("hot_index", batch_id))
            prev = self.offsets.read(below=batch_id, initial=self.initial)
            self.offsets.write(commit_offsets(prev, batch.select(*IDENTITY)), batch_id)
        finally:
            batch.unpersist()

    def _table(self, name: str, schema) -> DataFrame:
        path = f"{self.root}/{name}"
        if not self.offsets.committed():
            return self.spark.createDataFrame([], schema)
        return A.read_partitioned(self.spark, path, schema)

    def archive(self) -> DataFrame:
        """All records; see :mod:`clickyard.streaming.compaction` for the files they lie in."""
        return ArchiveFiles(self.spark, self.root).records().drop("file")

    def time_index(self) -> DataFrame:
        return self._table("time_index", A.TIME_SCHEMA)

    def hot_index(self) -> DataFrame:
        return self._table("hot_index", A.HOT_SCHEMA)

    def positions(self) -> DataFrame:
        return self.offsets.read(initial=self.initial)


def start_archive(log_stream: DataFrame, stored_offsets: DataFrame, root: str,
                  trigger: Trigger | None = None, dedup_horizon: str | None = None) -> tuple[StreamingQuery, ArchiveSink]:
    """Start the archive pipeline over an envelope stream, resuming after ``stored_offsets``."""
    spark = log_stream.sparkSession
    # Read once: later micro-batches join against this checkpointed copy.
    positions = valid_positions(stored_offsets).checkpoint(eager=True)
    pending = (log_stream.select(*IDENTITY, "ts", "value")
               .join(positions, ["topic", "partition"], "left")
               .filter(F.col("stored_offset").isNull() | (F.col("offset") > F.col("stored_offset")))
               .drop("stored_offset"))
    sink = ArchiveSink(spark, root, stored_offsets)
    stream = drop_redelivered(pending, horizon=dedup_horizon)
    return start_foreach_batch(stream, sink, f"{root}/checkpoint", "archive", trigger), sink
