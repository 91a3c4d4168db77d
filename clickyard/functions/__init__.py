"""Column expressions: payload decoding, document keys, UTC time parts, path forms."""

from clickyard.functions.keys import dotted_key, message_id, partition_key, split_partition_key
from clickyard.functions.payload import (
    REJECT_REASONS,
    decode_clicks,
    is_object_text,
    json_type_name,
    object_path,
    parse_document,
    resolved_hot,
)
from clickyard.functions.timeparts import calendar_parts, utc_date, window_end, window_start

__all__ = [
    "REJECT_REASONS", "calendar_parts", "decode_clicks", "dotted_key", "is_object_text",
    "json_type_name", "message_id", "object_path", "parse_document", "partition_key",
    "resolved_hot", "split_partition_key", "utc_date", "window_end", "window_start",
]
