"""Reading the message log and stored tables; snapshot tables for keyed state."""
from clickyard.sources.tables import (
    CATALOG_SCHEMA,
    COUNTERS_SCHEMA,
    INCREMENTS_SCHEMA,
    LOG_SCHEMA,
    OFFSETS_SCHEMA,
    SCHEMAS,
    SESSIONS_SCHEMA,
    TOTALS_SCHEMA,
    ClickTables,
    read_table,
    table_path,
)

__all__ = [
    "CATALOG_SCHEMA", "COUNTERS_SCHEMA", "ClickTables", "INCREMENTS_SCHEMA", "LOG_SCHEMA",
    "OFFSETS_SCHEMA", "SCHEMAS", "SESSIONS_SCHEMA", "TOTALS_SCHEMA",
    "read_table", "table_path",
]
