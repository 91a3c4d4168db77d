"""Reference SQL building blocks (DuckDB dialect) for the plans' own tests.

Each report in ``clickyard.plans`` that can be stated in plain SQL has a
``*_SQL`` constant beside its code; the tests run that SQL in DuckDB over the
same Parquet tables (registered as views under their table names, session time
zone UTC) and compare it with the Spark job.  The fragments below state, once,
what a distinct message and a valid click are.
"""

# Distinct messages: one row per (topic, partition, offset); copies are identical.
MESSAGES_CTE = """
msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", ts, "key", value
  FROM click_messages
)"""

# First failing reason of each distinct message, NULL for a valid click.
DECODED_CTE = MESSAGES_CTE + """,
decoded AS (
  SELECT *,
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN NOT coalesce(try(json_valid(value)), false) OR starts_with(value, chr(65279)) THEN 'unparsable'
      WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
      WHEN len(json_keys(value)) <> len(list_distinct(json_keys(value))) THEN 'duplicate_key'
      WHEN coalesce(json_type(value, '$.path'), '') <> 'VARCHAR' THEN 'bad_path'
      WHEN coalesce(json_type(value, '$.hot'), '') <> 'BOOLEAN' THEN 'bad_hot'
    END AS reason
  FROM msgs
)"""

# Distinct valid clicks with decoded path and flag.
CLICKS_CTE = DECODED_CTE + """,
clicks AS (
  SELECT topic, "partition", "offset", ts,
         json_extract_string(value, '$.path') AS path,
         CAST(json_extract(value, '$.hot') AS BOOLEAN) AS hot
  FROM decoded WHERE reason IS NULL
)"""

# Distinct messages whose payload has a string path (hot not needed), for totals.
PATHS_CTE = DECODED_CTE + """,
paths AS (
  SELECT topic, "partition", "offset", ts, json_extract_string(value, '$.path') AS path
  FROM decoded WHERE reason IS NULL OR reason = 'bad_hot'
)"""

# Archive records: id, content, resolved hot flag, ts, UTC date.
ARCHIVE_CTE = DECODED_CTE + """,
archive AS (
  SELECT topic || '-' || CAST("partition" AS VARCHAR) || '-' || CAST("offset" AS VARCHAR) AS _id,
         value AS content,
         CASE WHEN reason IS NULL OR reason IN ('bad_path', 'bad_hot') THEN
           coalesce(json_type(value, '$.isHot') = 'BOOLEAN' AND CAST(json_extract(value, '$.isHot') AS BOOLEAN), false)
           OR coalesce(json_type(value, '$.hot') = 'BOOLEAN' AND CAST(json_extract(value, '$.hot') AS BOOLEAN), false)
         ELSE false END AS "isHot",
         ts, CAST(timezone('UTC', ts) AS DATE) AS date
  FROM decoded
)"""


def with_ctes(cte: str, body: str) -> str:
    """Prefix ``body`` with a WITH clause made of ``cte``."""
    return f"WITH {cte.strip()}\n{body.strip()}\n"
