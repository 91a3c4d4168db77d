"""Near-duplicate documents by MinHash with one permutation.

Each document's word shingles are hashed once and dealt into bins; a bin keeps
its least value.  Empty bins borrow from a full bin that a random order of the
bins, their own, names first, which keeps the chance of equal values at the
similarity.  Runs of bins (bands) give the bucket keys.

Within a bucket, documents are first paired with its least document only, a
star instead of all pairs.  Exact similarities confirm these pairs.  Where a
bucket still holds several components, its members are measured by one of their
roots.  What each has in common with that document, and what it has beyond it,
rules out nearly all other pairs; the rest are compared, so links that the star
lacks are found too.  Documents with equal shingle sets count as one throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.llm.components import components
from clickyard.llm.tables import Workspace, map_texts, small_enough
from clickyard.llm.textcodes import WordHasher, mix

BANDS, ROWS = 36, 6  # at a similarity of 0.8, one pair in 50,000 shares no bucket
BINS = BANDS * ROWS
MOST_SENT = 2_000_000  # ids that are broadcast at most
EMPTY = np.uint64(2**64 - 1)


class Sketcher:
    """Shingle sets, their identities and bucket keys, for batches of texts."""

    def __init__(self, size: int):
        self.size, self.words = size, WordHasher()
        self.turns = np.random.default_rng(7).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)

    def sets(self, texts: list[str]) -> list[np.ndarray]:
        codes, at, _ = self.words.shingles(texts, self.size)
        return [np.unique(codes[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        codes = np.concatenate(sets)
        text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        least = np.full((len(sets), BINS), EMPTY)
        np.minimum.at(least.reshape(-1), text * BINS + (codes % np.uint64(BINS)).astype(np.int64), mix(codes))
        full = least != EMPTY
        row, bin_ = np.nonzero(~full & full.any(1)[:, None])
        turn = 0
        while len(row):
            source = self.turns[bin_, turn]
            found = full[row, source]
            least[row[found], bin_[found]] = least[row[found], source[found]]
            row, bin_, turn = row[~found], bin_[~found], turn + 1
        return least

    def sketches(self, texts: list[str]) -> list:
        sets = self.sets(texts)
        least = self.signatures(sets).reshape(len(texts), BANDS, ROWS)
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
        for j in range(ROWS):
            keys = mix(keys * np.uint64(3) + least[:, :, j])
        keys = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.reshape(-1).view(np.int64))
        return [[len(s) for s in sets], [s.sum().astype(np.int64) for s in sets],
                [mix(s ^ np.uint64(5)).sum().astype(np.int64) for s in sets], keys]


def _with_sets(pairs: DataFrame, docs: DataFrame, work: Workspace, id_: str, text: str, size: int) -> DataFrame:
    """The pairs (high, low) with the full shingle sets of low, ``a``, and of high, ``b``."""
    ends = work.keep(pairs.select(F.explode(F.array("high", "low")).alias("id")).distinct())
    chosen = docs.select(F.col(id_).alias("id"), F.col(text).alias("text")).join(small_enough(ends, MOST_SENT), "id", "left_semi")

    def make():
        sketcher = Sketcher(size)
        return lambda texts: [[s.tobytes() for s in sketcher.sets(texts)]]

    sets = map_texts(chosen, "text", ["id"], "codes binary", make)
    both = (pairs.join(sets.select(F.col("id").alias("low"), F.col("codes").alias("a")), "low")
            .join(sets.select(F.col("id").alias("high"), F.col("codes").alias("b")), "high"))
    return both.select("high", "low", "a", "b")


def _compared(both: DataFrame, percent: int) -> DataFrame:
    """Each pair with the size of high's set, ``n``, what the sets have in common, and whether they are similar.

    ``tokens`` are the shingles that only high has, in one order for all, without
    the last ones: a similar set shares more of them than these, or has none to share.
    """
    def compare(batches):
        for batch in batches:
            rows = []
            for a, b in zip(batch.column("a"), batch.column("b"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                own = np.setdiff1d(b, a, assume_unique=True)
                n, common = len(b), len(b) - len(own)
                least = -(-percent * n // 100)  # size of the smallest set that can be similar to b
                needed = max(1, -(-percent * (n + least) // (100 + percent)) - common)
                rows.append((n, common, 100 * common >= percent * (len(a) + n - common),
                             own[:max(0, len(own) - needed + 1)].view(np.int64)))
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column("high"), batch.column("low"), *columns], names=names)

    names = ["high", "low", "n", "common", "similar", "tokens"]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64())]
    return both.mapInArrow(compare, "high bigint, low bigint, n bigint, common bigint, similar boolean, tokens array<bigint>")


def _confirmed(pairs: DataFrame, docs: DataFrame, work: Workspace, id_: str, text: str, size: int, percent: int) -> DataFrame:
    """The pairs (high, low) whose full shingle sets are similar enough."""
    return _compared(_with_sets(pairs, docs, work, id_, text, size), percent).where("similar").select("high", "low")


def _across(group: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that can still be similar, from what each has in common with one document.

    ``group`` is the result of ``_compared`` with each high's ``root``; low is the
    document that the members of a group are measured by.  Two similar sets
    either share a shingle that low lacks, or both have enough in common with
    low to need none.  No other pair is made.
    """
    close = f"100 * least(n, m) >= {percent} * greatest(n, m) AND root <> other"
    ends = [F.greatest("high", "mate").alias("high"), F.least("high", "mate").alias("low")]
    token = group.select("low", "high", "n", "root", F.explode("tokens").alias("token"))
    partner = token.select("low", "token", F.col("high").alias("mate"), F.col("n").alias("m"), F.col("root").alias("other"))
    sharing = token.join(partner, ["low", "token"]).where(f"high > mate AND {close}").select(*ends)

    # Set sizes fall into steps of 5 %, so that members only meet those of a fitting size.
    inside = group.where("NOT similar").withColumn(
        "most", F.expr(f"least({100 + percent} * common div {percent} - n, 100 * n div {percent})"))
    inside = (inside.where(f"100 * most >= {percent} * n")
              .withColumn("step", F.explode(F.expr(f"sequence(int(20 * ln(ceil({percent} * n / 100))), int(20 * ln(most)))"))))
    partner = group.select("low", F.expr("int(20 * ln(n))").alias("step"), F.col("high").alias("mate"), F.col("n").alias("m"),
                           F.col("common").alias("common2"), F.col("root").alias("other"))
    fitting = f"{percent} * (n + m) <= {100 + percent} * least(common, common2)"
    return sharing.union(inside.join(partner, ["low", "step"]).where(f"{fitting} AND {close}").select(*ends)).distinct()


def near_duplicates(docs: DataFrame, id_: str = "doc_id", text: str = "text", size: int = 5,
                    percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept) of every document.

    Two documents are linked if their sets of ``size``-word shingles overlap in
    at least ``percent`` percent of their union; ``component_id`` is the least
    id that links reach, and ``kept`` tells whether it is the document's own.
    A text with fewer words has its whole sequence as one shingle; a null or
    blank text has none and is linked with nothing.  Ids are integers.  A row
    without one is kept and in no component; rows that share one are returned
    each, and links of either text count for both.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    sketches = work.keep(map_texts(docs, text, [id_], "n bigint, s1 bigint, s2 bigint, keys array<bigint>",
                                   lambda: Sketcher(size).sketches).withColumnRenamed(id_, "id"))
    with_set = sketches.where("n > 0 AND id IS NOT NULL")
    classes = work.keep(with_set.groupBy("s1", "s2", "n").agg(F.min("id").alias("rep")))
    # A set and another of at most 3 shingles can't reach 80 %: they differ in one at least.
    least = next(n for n in range(1, 102) if 100 * n >= percent * (n + 1) or n > 100)
    buckets = work.keep(with_set.where(F.col("n") >= least)
                        .join(classes.select("rep").distinct(), F.col("id") == F.col("rep"), "left_semi")
                        .select("id", "n", F.explode("keys").alias("key")))
    shared = buckets.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("last")).where("low < last")
    members = work.keep(buckets.join(shared.select("key", "low"), "key"))
    close = f"100 * least(n, m) >= {percent} * greatest(n, m)"
    sizes = with_set.select(F.col("id").alias("low"), F.col("n").alias("m"))
    star = (members.where("id > low").select(F.col("id").alias("high"), "low", "n").distinct()
            .join(sizes, "low").where(close).select("high", "low").distinct())
    star = work.keep(star)
    links = work.keep(_confirmed(star, docs, work, id_, text, size, percent))
    roots = components(links, work)

    labelled = (members.join(roots.withColumnRenamed("node", "id"), "id", "left")
                .select("key", "id", F.coalesce("root", "id").alias("root")))
    mixed = (labelled.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("last"), F.count("*").alias("size"))
             .where("low < last AND size > 2").select("key", "low"))
    measured = work.keep(labelled.join(mixed, "key").where("id > low").select(F.col("id").alias("high"), "low").distinct())
    group = work.keep(_compared(_with_sets(measured, docs, work, id_, text, size), percent)
                      .join(roots.withColumnRenamed("node", "high"), "high", "left")
                      .withColumn("root", F.coalesce("root", "high")))
    rest = work.keep(_across(group, percent).join(star, ["high", "low"], "left_anti"))
    links = links.union(group.where("similar").select("high", "low")).union(_confirmed(rest, docs, work, id_, text, size, percent))
    roots = components(links, work).withColumnRenamed("node", "rep")
    classes = classes.join(roots, "rep", "left").select("s1", "s2", "n", F.coalesce("root", "rep").alias("root"))
    return (sketches.select("id", "n", "s1", "s2").join(classes, ["s1", "s2", "n"], "left")
            .select(F.col("id").alias(id_), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("root", "id")).alias("component_id"),
                    (F.col("id").isNull() | F.col("root").isNull() | (F.col("root") == F.col("id"))).alias("kept")))
