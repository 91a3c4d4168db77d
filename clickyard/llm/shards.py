"""Documents packed into shards, for jobs that ask a large table about what each shard holds.

A corpus-wide table (counts of words or of byte sequences) may be too large to
send to every task.  Such a job packs documents into shards once, writes down
the distinct keys of each shard, joins these with the table, and brings the
answers back to the shard.  Keys meet the table once per shard, not once per place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDGE = b"\xff"  # in no UTF-8 text


def pack(docs: DataFrame, text: str, most: int) -> DataFrame:
    """(shard, texts, one array per other column): rows in shards of at most ``most`` bytes or so, or one row.

    ``texts`` holds the shard's texts compressed, A-Z in lower case; see
    :func:`unpack`.  Null texts become empty ones.  No row moves between tasks.
    """
    others = [c for c in docs.columns if c != text]
    docs = docs.select(F.coalesce(text, F.lit("")).alias(text), *others)
    schema = T.StructType([T.StructField("shard", T.LongType()), T.StructField("texts", T.BinaryType())]
                          + [T.StructField(c, T.ArrayType(docs.schema[c].dataType)) for c in others])

    def run(batches):
        made = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not len(batch):
                continue
            total = np.cumsum(pc.binary_length(batch.column(0)).to_numpy(zero_copy_only=False).astype(np.int64))
            parts = max(1, -(-int(total[-1]) // most))
            cuts = np.unique([0, *np.searchsorted(total, total[-1] * np.arange(1, parts) / parts) + 1, len(total)])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                texts = EDGE.join(t.encode() for t in batch.column(0).slice(a, b - a).to_pylist()).lower()
                rows = [pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), c.slice(a, b - a)) for c in batch.columns[1:]]
                packed = pa.array([squeeze(texts)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([made]), packed, *rows], names=schema.names)
                made += 1

    return docs.mapInArrow(run, schema)


def unpack(texts: pa.BinaryScalar) -> list[bytes]:
    """The texts of a shard in UTF-8."""
    return unsqueeze(texts).split(EDGE)


def squeeze(data: bytes | np.ndarray) -> bytes:
    """Compress what a shard carries between tasks."""
    return pa.compress(data, "zstd", asbytes=True)


def unsqueeze(data: pa.BinaryScalar) -> bytes:
    return pa.input_stream(data.as_buffer(), compression="zstd").read()
