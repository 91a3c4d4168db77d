"""Token ids of a corpus in compressed shards that can be searched.

A shard is a wavelet matrix: one plane of bits per bit of a token id, from the
highest; before the next plane, tokens with bit 0 move in front of those with
bit 1.  With the number of ones before every block of bits, the token at a
position, the count of a token before a position and the place of its k-th
occurrence each take one or two looks into every plane.

A stored shard is a row, and a file of its own, of a Parquet table, so it lies
in any store that Spark reaches and appears whole or not at all.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickyard.llm.bpe import ByteBpe, Encoder
from clickyard.llm.textcodes import slices

BLOCK = 512  # bits for each entry of a plane's directory
SHARD_TOKENS = 2_000_000
SHARDS = "shard bigint, doc_ids array<bigint>, doc_tokens array<bigint>, n_tokens bigint, planes binary"


class WaveletMatrix:
    """Access, counting and search in the tokens of a shard, straight from its bits."""

    def __init__(self, data: bytes):
        self.length, self.depth = (int(x) for x in np.frombuffer(data, "<u8", 2))
        blocks = -(-self.length // BLOCK)
        size = 4 * (blocks + 1) + blocks * BLOCK // 8
        self.before, self.bits = [], []
        for level in range(self.depth):
            at = 16 + level * size
            self.before.append(np.frombuffer(data, "<u4", blocks + 1, at))
            self.bits.append(np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at + 4 * (blocks + 1)))

    @staticmethod
    def pack(tokens: np.ndarray) -> bytes:
        """The file form: length, number of planes, then each plane's directory and bits."""
        tokens = tokens.astype(np.uint32 if len(tokens) and tokens.max() >= 2**16 else np.uint16)
        depth = int(tokens.max()).bit_length() if len(tokens) else 0
        parts = [np.array([len(tokens), depth], "<u8").tobytes()]
        for level in range(depth - 1, -1, -1):
            ones = (tokens & tokens.dtype.type(1 << level)) != 0
            bits = np.zeros(-(-len(tokens) // BLOCK) * BLOCK // 8, np.uint8)
            packed = np.packbits(ones)
            bits[:len(packed)] = packed
            counts = np.bitwise_count(bits.view(np.uint64)).reshape(-1, BLOCK // 64).sum(1)
            parts += [np.append(0, np.cumsum(counts)).astype("<u4").tobytes(), bits.tobytes()]
            tokens = np.concatenate([tokens[~ones], tokens[ones]])
        return b"".join(parts)

    def rank(self, level: int, at: int) -> int:
        """Ones of a plane before a position."""
        block = at // BLOCK
        part = self.bits[level][block * BLOCK // 8:(at + 7) // 8]
        ones = int(np.bitwise_count(part).sum())
        if at % 8:
            ones -= int(part[-1] & (0xFF >> at % 8)).bit_count()
        return int(self.before[level][block]) + ones

    def select(self, level: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) such bit of a plane."""
        before = self.before[level] if bit else np.arange(len(self.before[level])) * BLOCK - self.before[level]
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.bits[level][block * BLOCK // 8:(block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def zeros(self, level: int) -> int:
        return self.length - int(self.before[level][-1])

    def token(self, at: int) -> int:
        value = 0
        for level in range(self.depth):
            ones = self.rank(level, at)
            bit = self.rank(level, at + 1) - ones
            value = value << 1 | bit
            at = self.zeros(level) + ones if bit else at - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        if token >> self.depth:
            return 0, 0
        for level in range(self.depth):
            a, b = self.rank(level, start), self.rank(level, end)
            if token >> (self.depth - 1 - level) & 1:
                start, end = self.zeros(level) + a, self.zeros(level) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before a position (by default, in the whole shard)."""
        a, b = self._range(token, self.length if end is None else end)
        return b - a

    def find(self, token: int, k: int) -> int:
        """Position of the k-th (from 0) occurrence of a token."""
        start, end = self._range(token, self.length)
        if not 0 <= k < end - start:
            raise IndexError("the token doesn't occur so often")
        at = start + k
        for level in range(self.depth - 1, -1, -1):
            bit = token >> (self.depth - 1 - level) & 1
            at = self.select(level, bit, at - self.zeros(level) if bit else at)
        return at

    def tokens(self) -> np.ndarray:
        """All tokens, by undoing the moves from the last plane to the first."""
        values = np.zeros(self.length, np.uint16 if self.depth <= 16 else np.uint32)
        for level in range(self.depth - 1, -1, -1):
            ones = np.unpackbits(self.bits[level], count=self.length).view(bool)
            moved, zeros = np.empty_like(values), self.zeros(level)
            moved[~ones] = values[:zeros]
            moved[ones] = values[zeros:] | values.dtype.type(1 << (self.depth - 1 - level))
            values = moved
        return values


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_: str = "doc_id", text: str = "text",
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode documents and write their ids, each document ended by ``end_id``, in ascending id order.

    Range partitions keep the order across shards; ``shard`` numbers ascend with
    it.  A null text counts as empty and has the end id only.  Rows without an
    id come first; rows that share one follow each other by text.
    """
    bpe = ByteBpe(tokenizer)

    def run(batches):
        encoder, number = Encoder(bpe), TaskContext.get().partitionId() << 32
        ids, sizes, parts, held = [], [], [], 0

        def shard():
            row = [[number], [ids], [sizes], [held], [WaveletMatrix.pack(np.concatenate(parts))]]
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(row, (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(),
                                                      pa.binary()), strict=True)],
                names=["shard", "doc_ids", "doc_tokens", "n_tokens", "planes"])

        for batch in batches:
            own, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in slices(texts):
                tokens, lengths = encoder.encode(texts[a:b])
                ends = np.cumsum(lengths)
                parts.append(np.insert(tokens, ends, end_id).astype(np.uint32))
                ids += own[a:b]
                sizes += (lengths + 1).tolist()
                held += len(parts[-1])
                if held >= shard_tokens:
                    yield shard()
                    ids, sizes, parts, held, number = [], [], [], 0, number + 1
        if ids:
            yield shard()

    ordered = docs.select(id_, text).repartitionByRange(id_, text).sortWithinPartitions(id_, text)
    (ordered.mapInArrow(run, SHARDS).write.option("maxRecordsPerFile", 1)
     .option("compression", "zstd").parquet(path))


def read_documents(spark: SparkSession, path: str, id_: str = "doc_id") -> DataFrame:
    """(id, start, ids) of every document in the shards: the ids as little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before it, in all shards.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    # One row per shard of some million tokens: a window over all of them is small.
    starts = shards.select("shard", (F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")).alias("before"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                tokens = WaveletMatrix(row["planes"]).tokens().astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                parts = [x.tobytes() for x in np.split(tokens, ends[:-1])]
                for a in range(0, len(parts), 500):
                    own = parts[a:a + 500]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["shard"]] * len(own)), pa.array(row["doc_ids"][a:a + 500], pa.int64()),
                         pa.array((ends - row["doc_tokens"])[a:a + 500]), pa.array(own, pa.binary())],
                        names=["shard", id_, "at", "ids"])

    documents = shards.mapInArrow(run, f"shard bigint, {id_} bigint, at bigint, ids binary")
    return (documents.join(F.broadcast(starts), "shard")
            .select(id_, (F.col("before") + F.col("at")).alias("start"), "ids"))
