"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed from left to right into the shortest phrases that it has not
had before, as a dictionary compressor does.  Texts that share much of their
phrase sets would compress well together.  A fingerprint holds the least hashes
of the phrase set; two fingerprints give an estimate of the sets' overlap.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.llm.textcodes import RangeHasher, mix

HASHES = 128


def phrase_ends(text: str, known: set[str] | None = None, start: int = 0) -> list[int]:
    """Where each new phrase ends; ``known`` holds phrases of the text before ``start`` and takes in the new ones.

    Every beginning of a phrase is a phrase too, so the search starts at three
    characters, about the usual length, and goes up or down from there.
    """
    known = set() if known is None else known
    ends, n = [], len(text)
    while start < n:
        end = start + 3
        if text[start:end] in known:
            end += 1
            while end <= n and text[start:end] in known:
                end += 1
        elif text[start:start + 1] not in known:
            end = start + 1
        elif text[start:start + 2] not in known:
            end = start + 2
        if end > n:
            break
        known.add(text[start:end])
        ends.append(end)
        start = end
    return ends


class Fingerprints:
    """Fingerprints of texts; made once per task."""

    def __init__(self):
        self.ranges = RangeHasher()

    def of(self, text: str, ends: list[int]) -> np.ndarray:
        """The least 32-bit hashes of the phrases, ascending."""
        if not ends:
            return np.zeros(0, np.uint32)
        values = mix(np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
        ends = np.array(ends)
        hashes = (self.ranges(values, np.append(0, ends[:-1]), ends) >> np.uint64(32)).astype(np.uint32)
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])][:HASHES]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated overlap of two phrase sets, 0 to 1; two empty ones are equal."""
    both = np.concatenate([a, b])
    both.sort()
    shared = both[1:] == both[:-1]  # neither holds a hash twice
    distinct = len(both) - int(shared.sum())
    if not distinct:
        return 1.0
    if distinct > HASHES:
        shared = shared[np.cumsum(~shared) < HASHES]  # of the least hashes of both
    return float(shared.sum() / min(distinct, HASHES))


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Deal rows (id, key, text) by ascending key into parts; the first row of the next part closes each.

    Returns (extra, id, text), sorted by part and key within tasks; ``extra`` marks
    the closing rows, of which the first counts.  After the last part comes the
    first.  One row per part is sent twice, and the driver sees the parts' bounds only.
    """
    docs = docs.withColumn("at", F.col("key").cast("double"))
    cuts = docs.approxQuantile("at", [i / parts for i in range(1, parts)], 0.25 / parts)
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) > 2:
        docs = Bucketizer(splits=splits, inputCol="at", outputCol="part").transform(docs)
    else:
        docs = docs.withColumn("part", F.lit(0.0))
    firsts = sorted((r.part, r.key) for r in docs.groupBy("part").agg(F.min("key").alias("key")).collect())
    closes = [(key, firsts[i - 1][0]) for i, (_, key) in enumerate(firsts)]
    own = F.struct("part", F.lit(False).alias("extra"))
    copies = F.array(own)
    if closes:
        part = F.element_at(F.create_map(*[F.lit(x) for pair in closes for x in pair]), F.col("key"))
        copies = F.when(F.col("key").isin([key for key, _ in closes]),
                        F.array(own, F.struct(part.alias("part"), F.lit(True).alias("extra")))).otherwise(copies)
    return (docs.select("id", "key", "text", F.inline(copies)).repartition("part")
            .sortWithinPartitions("part", "extra", "key", "text").select("extra", "id", "text"))


def compare_with_edits(docs: DataFrame, id_: str = "doc_id", text: str = "text", parts: int | None = None) -> DataFrame:
    """Fingerprint each document, and a copy of it that ends like the next document begins.

    In the copy, the last half of the code points (rounded down) is replaced by
    the first as many of the next document by ascending id, or all of them.
    Returns id, n_chars, edited_sha256, fingerprint, edited_fingerprint, and the
    likeness of the fingerprint to the copy's (near_edited) and to the next
    document's (near_next).  A null text counts as empty.  Rows without an id
    come first; rows that share one follow each other by text.  ``parts`` is the
    number of ranges of ids, by default twice the session's shuffle partitions.
    """
    parts = parts or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_).cast("long"), F.lit(-2**63))
    rows = with_next(docs.select(F.col(id_).alias("id"), key.alias("key"), F.coalesce(text, F.lit("")).alias("text")), parts)

    def run(batches):
        prints, waiting = Fingerprints(), None
        for batch in batches:
            done = []
            for extra, own, whole in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if extra and waiting is None:
                    continue
                cut, known = len(whole) - len(whole) // 2, set()
                ends = phrase_ends(whole[:cut], known)
                start, half = ends[-1] if ends else 0, None if extra else known.copy()
                mark = prints.of(whole, ends + phrase_ends(whole, known, start))
                if waiting is not None:
                    before, text_, cut_, ends_, half_, mark_ = waiting
                    edited = text_[:cut_] + whole[:len(text_) // 2]
                    edited_mark = prints.of(edited, ends_ + phrase_ends(edited, half_, ends_[-1] if ends_ else 0))
                    done.append((before, len(text_), hashlib.sha256(edited.encode()).hexdigest(),
                                 mark_.astype(">u4").tobytes().hex(), edited_mark.astype(">u4").tobytes().hex(),
                                 likeness(mark_, edited_mark), likeness(mark_, mark)))
                waiting = None if extra else (own, whole, cut, ends, half, mark)
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate(types)], names=names)

    names = [id_, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return rows.mapInArrow(run, f"{id_} bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                "edited_fingerprint string, near_edited double, near_next double")
