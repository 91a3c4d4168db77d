"""Keys used by the stored documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``<topic>-<partition>``: everything up to the last hyphen is the topic (which
# may itself hold hyphens), the rest must be decimal digits.
_PARTITION_KEY = r"(?s)^(.+)-([0-9]+)\z"


def dotted_key(path: Column) -> Column:
    """View key of a path: drop its first character, whatever it is, and turn ``/`` into ``.``.

    ``/products/1`` gives ``products.1``; ``/`` and the empty path give the empty key;
    ``/a/b`` and ``/a.b`` both give ``a.b``.
    """
    return F.translate(F.substring(path, 2, 2147483647), "/", ".")


def message_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Record identity ``<topic>-<partition>-<offset>``, e.g. ``web-clicks-3-1207``."""
    return F.concat_ws("-", topic, partition.cast("string"), offset.cast("string"))


def partition_key(topic: Column, partition: Column) -> Column:
    """Stored-offset key ``<topic>-<partition>``, partition in plain decimal."""
    return F.concat_ws("-", topic, partition.cast("string"))


def split_partition_key(key: Column) -> tuple[Column, Column]:
    """(topic, partition) of a ``<topic>-<partition>`` key, both NULL if malformed.

    Malformed: no hyphen, an empty topic, a partition that is not all digits or
    does not fit INT.  ``a-1-2`` is topic ``a-1``, partition 2.
    """
    topic = F.regexp_extract(key, _PARTITION_KEY, 1)
    digits = F.regexp_extract(key, _PARTITION_KEY, 2)
    partition = F.when(digits != "", digits).try_cast("int")
    valid = (topic != "") & partition.isNotNull()
    return F.when(valid, topic), F.when(valid, partition)
