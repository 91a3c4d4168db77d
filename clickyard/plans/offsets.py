"""Consumer positions and per-partition health of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.operators import archive as A
from clickyard.operators import offsets as O
from clickyard.operators.messages import IDENTITY
from clickyard.plans.common import output_dir, tables
from clickyard.plans.oracle import MESSAGES_CTE, with_ctes
from clickyard.session import list_subdirs
from clickyard.sources.snapshots import SnapshotTable
from clickyard.sources.tables import OFFSETS_SCHEMA

# Largest number of offsets per partition archived in one catch-up round.
ROUND_SIZE = 50_000

# Stored keys split at the last hyphen (DuckDB).
_VALID_POSITIONS_SQL = """
positions AS (
  SELECT topic, CAST(part AS INTEGER) AS "partition", max("offset") AS stored_offset
  FROM (
    SELECT regexp_extract(_id, '^(.+)-([0-9]+)$', 1) AS topic,
           try_cast(regexp_extract(_id, '^(.+)-([0-9]+)$', 2) AS INTEGER) AS part, "offset"
    FROM consumer_offsets)
  WHERE topic <> '' AND part IS NOT NULL
  GROUP BY ALL
)"""


def stored_offsets_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored positions split into topic, partition and offset; malformed keys marked invalid."""
    return O.parse_stored_offsets(tables(spark, data_dir).offsets())


STORED_OFFSETS_PARSE_SQL = """
SELECT _id,
       CASE WHEN ok THEN topic END AS topic, CASE WHEN ok THEN part END AS "partition",
       "offset", ok AS valid
FROM (
  SELECT *, coalesce(topic <> '' AND part IS NOT NULL, false) AS ok FROM (
    SELECT _id, "offset", regexp_extract(_id, '^(.+)-([0-9]+)$', 1) AS topic,
           try_cast(regexp_extract(_id, '^(.+)-([0-9]+)$', 2) AS INTEGER) AS part
    FROM consumer_offsets))"""


def partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged partition: stored position, highest logged offset and distinct offsets pending."""
    t = tables(spark, data_dir)
    return O.partition_lag(t.messages(), t.offsets())


PARTITION_LAG_SQL = with_ctes(MESSAGES_CTE + "," + _VALID_POSITIONS_SQL, """
SELECT m.topic, m."partition", p.stored_offset, max(m."offset") AS latest_offset,
       count(*) FILTER (WHERE p.stored_offset IS NULL OR m."offset" > p.stored_offset) AS pending
FROM msgs m LEFT JOIN positions p ON p.topic = m.topic AND p."partition" = m."partition"
GROUP BY m.topic, m."partition", p.stored_offset""")


def archive_resume_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages after the stored position of their partition (all of unstored ones)."""
    t = tables(spark, data_dir)
    return O.resume_scan(t.messages(), t.offsets())


ARCHIVE_RESUME_SCAN_SQL = with_ctes(MESSAGES_CTE + "," + _VALID_POSITIONS_SQL, """
SELECT m.topic, m."partition", m."offset", m.ts, m."key", m.value
FROM msgs m LEFT JOIN positions p ON p.topic = m.topic AND p."partition" = m."partition"
WHERE p.stored_offset IS NULL OR m."offset" > p.stored_offset""")


def archive_offsets_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored positions after the archive has consumed the whole log.

    The archive data is written first; the new positions are written only after
    it, so a crash in between re-reads rather than skips messages.
    """
    t = tables(spark, data_dir)
    root = output_dir(spark, "archive_commit")
    log = t.messages()
    A.write_partitioned(A.archive_from_log(log), f"{root}/archive")
    offsets = SnapshotTable(spark, f"{root}/offsets", OFFSETS_SCHEMA)
    offsets.write(O.commit_offsets(t.offsets(), log.select(*IDENTITY)), 0)
    return offsets.read()


ARCHIVE_OFFSETS_COMMIT_SQL = with_ctes(MESSAGES_CTE, """
SELECT coalesce(s._id, l._id) AS _id, greatest(s."offset", l."offset") AS "offset"
FROM consumer_offsets s FULL JOIN (
  SELECT topic || '-' || CAST("partition" AS VARCHAR) AS _id, max("offset") AS "offset"
  FROM msgs GROUP BY topic, "partition") l ON l._id = s._id""")


def archive_catch_up_rounds(spark: SparkSession, data_dir: str, round_size: int = ROUND_SIZE,
                            root: str | None = None) -> DataFrame:
    """Catch the archive up in rounds of at most ``round_size`` offsets per partition.

    All pending messages are written once, in one folder per round, so the log is
    read as often for many rounds as for one.  Then, round by round, that folder
    is archived to ``root/archive/round=<r>``, and the positions snapshot ``r`` is
    written after it.  Given the same ``root``, a restarted run goes on with the
    first round without positions.  If there is none, it plans what has been
    logged since, and round numbers go on.  Returns one row per round and
    partition of the plan it worked on.
    """
    t = tables(spark, data_dir)
    root = root or output_dir(spark, "catch_up")
    positions = SnapshotTable(spark, f"{root}/offsets", OFFSETS_SCHEMA)
    stored = positions.read(initial=t.offsets())
    done, last = positions.latest() or 0, 0
    plans = SnapshotTable(spark, f"{root}/plans", O.PLAN_SCHEMA)
    if plans.committed():
        last = plans.read().agg(F.max("round")).first()[0] or 0
    if last <= done:
        pending = O.catch_up_messages(t.messages(), stored, round_size).withColumn("round", F.col("round") + done)
        # Numbers of plans that were begun are not used again.
        folder = plans.path(len(list_subdirs(spark, f"{root}/plans")) + 1)
        pending.repartition("round", "topic", "partition").write.partitionBy("round").parquet(folder)
    plan = plans.read()
    rounds = O.catch_up_rounds(plan)
    for r in range(done + 1, (rounds.agg(F.max("round")).first()[0] or 0) + 1):
        taken = plan.filter(F.col("round") == r)
        A.write_partitioned(A.archive_records(taken), f"{root}/archive/round={r}")
        positions.write(O.commit_offsets(positions.read(below=r, initial=stored), taken), r)
    return rounds.select("round", "topic", "partition", "messages", "first_offset", "last_offset")


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: deliveries, distinct messages, redelivered messages and extra copies."""
    return O.redelivery_report(tables(spark, data_dir).messages())


REDELIVERY_REPORT_SQL = """
SELECT topic, "partition", sum(c) AS deliveries, count(*) AS messages,
       count(*) FILTER (WHERE c > 1) AS redelivered, sum(c) - count(*) AS extra_copies
FROM (SELECT topic, "partition", "offset", count(*) AS c FROM click_messages GROUP BY ALL)
GROUP BY topic, "partition\""""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets missing between each partition's first and last logged offsets."""
    return O.offset_gaps(tables(spark, data_dir).messages())


OFFSET_GAPS_SQL = """
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM (
  SELECT topic, "partition", "offset",
         lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM click_messages))
WHERE prev IS NOT NULL AND "offset" - prev > 1"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages lagging more than a minute behind earlier offsets of their partition."""
    return O.late_arrivals(tables(spark, data_dir).messages())


LATE_ARRIVALS_SQL = with_ctes(MESSAGES_CTE, """
SELECT topic, "partition", "offset", ts, prior_max, epoch_us(prior_max) - epoch_us(ts) AS lateness_us
FROM (
  SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM msgs)
WHERE epoch_us(prior_max) - epoch_us(ts) > 60000000""")


def archive_start_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a restarted archive consumer starts in every partition: after its stored offset, else at the earliest."""
    t = tables(spark, data_dir)
    return O.start_positions(t.messages(), t.offsets())


ARCHIVE_START_POSITIONS_SQL = with_ctes(MESSAGES_CTE + "," + _VALID_POSITIONS_SQL, """
SELECT DISTINCT m.topic, m."partition", CASE WHEN stored_offset >= 0 THEN stored_offset + 1 ELSE -2 END AS start_offset
FROM msgs m LEFT JOIN positions p ON p.topic = m.topic AND p."partition" = m."partition\"""")
