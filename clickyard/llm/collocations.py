"""Phrases whose words stand together more often than apart, from compressed text indexes.

Documents are packed into shards.  The words of a shard become numbers, and the
shard is indexed by its Burrows-Wheeler transform: the word before each place,
places in the order of the words that follow.  All places of a phrase are one
interval of that order, as wide as the phrase is frequent.  The intervals of
phrases of one more word are found for all at once: to the left by the
transform, to the right by the order itself.

Only counts over all shards matter, so the counts of the shards are added up.  A
phrase can't be more frequent than its parts: rare words are left out of the
index, and longer phrases are followed only where all their pairs are frequent.
Pairs are dealt into groups and shuffled packed; what adds up their counts also
tells each shard which of its own are frequent.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyard.llm.shards import EDGE, pack, squeeze, unpack, unsqueeze
from clickyard.llm.tables import Workspace
from clickyard.llm.textcodes import mix

SHARD = 10_000_000  # bytes of text in a shard
GROUP = 3  # shards for which there is one group of pairs
PARTS = 1024  # words are numbered in so many parts
BREAK = 0  # stands for rare words and for what ends a piece of text
#: Ends of pieces become a byte that no text holds, and tabs become blanks.
MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", EDGE * 10 + b" ")


def _numbered(shards: DataFrame) -> DataFrame:
    """(shard, places, vocabulary): every shard's words as numbers, BREAK or the place in its vocabulary from 1."""
    def run(batches):
        for batch in batches:
            for shard, texts, langs in zip(*batch.columns, strict=True):
                known, places, size, langs = {}, [], 0, langs.values.to_pylist()
                for lang, text in zip(langs, unpack(texts), strict=True):
                    words = text.translate(MARKS).replace(EDGE, b" \xff ").split()
                    number = known.setdefault(lang, {EDGE: BREAK})
                    for word in words:
                        if word not in number:
                            number[word] = size = size + 1
                    places.append(np.fromiter(chain(map(number.__getitem__, words), [BREAK]), np.int32, len(words) + 1))
                places = np.concatenate(places)
                count = np.bincount(places, minlength=size + 1)
                listed = sorted((i, lang, word) for lang, number in known.items() for word, i in number.items() if i)
                words = pa.StructArray.from_arrays(
                    [pa.array([x[1] for x in listed], pa.string()), pa.array([x[2].decode() for x in listed], pa.string()),
                     pa.array(count[1:])], names=["lang", "word", "n"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard.as_py()]), pa.array([squeeze(places)]),
                     pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)], names=["shard", "places", "vocabulary"])

    return shards.mapInArrow(run, "shard bigint, places binary, vocabulary array<struct<lang:string,word:string,n:bigint>>")


def transform(words: np.ndarray) -> np.ndarray:
    """The word before each place, places in the order of the four words from there on; the last word comes before the first."""
    order = words.astype(np.int64)
    for step in (1, 2):
        pairs = order << 32
        pairs |= np.roll(order, -step)
        order = np.unique(pairs, return_inverse=True)[1]
    return words[np.argsort(order, kind="stable") - 1]


class Index:
    """The places of a shard in the order of the words from there on, given the word before each."""

    def __init__(self, before: np.ndarray):
        self.next = np.argsort(before, kind="stable").astype(np.int32)  # where the place after each one stands in the order
        self.first = before[self.next]

    def longer(self, intervals: np.ndarray) -> np.ndarray:
        """Number the intervals of phrases of one more word, given the number of each place's interval."""
        rest = intervals[self.next]
        return np.cumsum(np.append(False, (np.diff(self.first) != 0) | (np.diff(rest) != 0)))

    def phrases(self, intervals: np.ndarray, wanted: np.ndarray, size: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The words and counts of the intervals of phrases of ``size`` words whose places are wanted."""
        at = np.flatnonzero(np.diff(intervals, prepend=-1))
        count, at = np.diff(at, append=len(intervals))[wanted[at]], at[wanted[at]]
        words = []
        for _ in range(size):
            words.append(self.first[at].astype(np.int64))
            at = self.next[at]
        return words, count


def _pairs(indexes: DataFrame, groups: int) -> DataFrame:
    """(group, shard, pairs, n): the different pairs of words of every shard and their counts, packed by groups of pairs.

    The first word of a pair is in the upper half of its number.
    """
    def run(batches):
        for batch in batches:
            for shard, before in zip(*batch.columns, strict=True):
                index = Index(np.frombuffer(unsqueeze(before), np.int32))
                intervals = index.longer(index.longer(np.zeros(len(index.first), np.int64)))
                wanted = (index.first != BREAK) & (index.first[index.next] != BREAK)
                (a, b), count = index.phrases(intervals, wanted, 2)
                pairs = a << 32 | b
                group = (mix(pairs.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
                order = np.argsort(group, kind="stable")
                pairs, count, group = pairs[order], count[order], group[order]
                begins = np.flatnonzero(np.diff(group, prepend=-1))
                packed = [pa.array([squeeze(c[i:j]) for i, j in zip(begins, np.append(begins, len(group))[1:], strict=True)], pa.binary())
                          for c in (pairs, count)]
                yield pa.RecordBatch.from_arrays([pa.array(group[begins]), pa.repeat(shard, len(begins)), *packed], names=["group", "shard", "pairs", "n"])

    return indexes.mapInArrow(run, "group bigint, shard bigint, pairs binary, n binary")


def _frequent(pairs: DataFrame, least: int) -> DataFrame:
    """The pairs found ``least`` times over all shards: packed for every shard that holds them, and with their counts once, without a shard."""
    def run(group: pa.Table) -> pa.Table:
        held, counts = ([np.frombuffer(unsqueeze(x), np.int64) for x in group[c]] for c in ("pairs", "n"))
        distinct, at = np.unique(np.concatenate(held), return_inverse=True)
        n = np.zeros(len(distinct), np.int64)
        np.add.at(n, at, np.concatenate(counts))
        often = n >= least
        kept = np.split(often[at], np.cumsum([len(x) for x in held])[:-1])
        packed = [squeeze(x[y]) if y.any() else None for x, y in zip(held, kept, strict=True)]
        counted = pa.StructArray.from_arrays([pa.array(distinct[often]), pa.array(n[often])], names=["pair", "n"])
        return pa.table({"shard": pa.array([*group["shard"].to_pylist(), None], pa.int64()), "pairs": pa.array([*packed, None], pa.binary()),
                         "counted": pa.ListArray.from_arrays(pa.array([0] * (len(held) + 1) + [len(counted)], pa.int32()), counted)})

    return pairs.groupBy("group").applyInArrow(run, "shard bigint, pairs binary, counted array<struct<pair:bigint,n:bigint>>")


def _longer_phrases(index: pa.Table, frequent: pa.Table) -> pa.Table:
    """(phrase, n): a shard's phrases of three and four words all of whose pairs are frequent."""
    found, counts = [], []
    if len(index) and len(frequent):
        index = Index(np.frombuffer(unsqueeze(index["before"][0]), np.int32))
        intervals = index.longer(index.longer(np.zeros(len(index.first), np.int64)))
        pairs = np.sort(np.concatenate([np.frombuffer(unsqueeze(x), np.int64) for x in frequent["pairs"]]))
        own = index.first.astype(np.int64) << 32 | index.first[index.next]
        wanted = pairs[np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)] == own
        for size in (3, 4):
            intervals, wanted = index.longer(intervals), wanted & wanted[index.next]
            words, count = index.phrases(intervals, wanted, size)
            found += [pa.ListArray.from_arrays(np.arange(0, size * len(count) + 1, size, dtype=np.int32), np.stack(words, 1).reshape(-1))]
            counts.append(count)
    return pa.table({"phrase": pa.chunked_array(found, pa.list_(pa.int64())), "n": pa.chunked_array(counts, pa.int64())})


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, most: int = 2000,
                 percent: int = 80) -> DataFrame:
    """The strongest phrases of every language: (lang, rank, phrase, a, l, r, n, score).

    Words are what blanks and tabs part, A-Z in lower case.  A phrase is two to four words
    in a row with none of ``. , ; : ! ?`` or a line break between them, found ``a``
    times, at least ``least``.  Cut in two, its parts are found ``l`` and ``r``
    times by themselves or in it; its score is 2,000,000 a / (l + r), rounded
    down, at the cut that makes it least, the first of these.  ``n`` counts all words.

    A phrase is left out if a longer one holds it and is at least ``percent``
    percent as frequent.  The first ``most`` of each language by score, count and
    text are returned.  A null language is ``und``; null texts are empty;
    repeated rows count each.
    """
    work = Workspace(docs.sparkSession, "collocations")
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    texts = work.keep(pack(rows, "text", SHARD))  # kept, or each task would run two Python processes
    shards = work.keep(_numbered(texts))
    listed = shards.select("shard", F.posexplode("vocabulary").alias("place", "w")).select("shard", "place", "w.*")
    counts = work.keep(listed.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    part = F.pmod(F.xxhash64("lang", "word"), F.lit(PARTS))
    number = F.row_number().over(Window.partitionBy("part").orderBy("lang", "word")) * PARTS + F.col("part")
    words = work.keep(counts.where(F.col("n") >= least).withColumn("part", part).select("lang", "word", "n", number.cast("long").alias("id")))

    def index(shard: pa.Table, ids: pa.Table) -> pa.Table:
        if not len(shard):
            return pa.table({"shard": pa.array([], pa.int64()), "before": pa.array([], pa.binary())})
        places = np.frombuffer(unsqueeze(shard["places"][0]), np.int32)
        to = np.zeros(places.max() + 1, np.int32)
        to[ids["place"].to_numpy() + 1] = ids["id"].to_numpy()
        places = to[places]
        places = places[(places != BREAK) | (np.roll(places, 1) != BREAK)]  # one break is as good as many
        places = places if len(places) else np.zeros(1, np.int32)
        return pa.table({"shard": shard["shard"], "before": pa.array([squeeze(transform(places))])})

    ids = listed.join(words.drop("n"), ["lang", "word"]).select(F.col("shard").alias("shard"), "place", "id")
    indexes = work.keep(shards.select("shard", "places").groupBy("shard").cogroup(ids.groupBy("shard"))
                        .applyInArrow(index, "shard bigint, before binary"))
    frequent = work.keep(_frequent(work.keep(_pairs(indexes, 1 + indexes.count() // GROUP)), least))
    of_shard = frequent.where("pairs IS NOT NULL").select(F.col("shard").alias("shard"), "pairs")
    longer = (indexes.groupBy("shard").cogroup(of_shard.groupBy("shard"))
              .applyInArrow(_longer_phrases, "phrase array<bigint>, n bigint")
              .groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    both = F.array(F.shiftright("pair", 32), F.col("pair").bitwiseAND(2**32 - 1))
    phrases = work.keep(longer.union(frequent.select(F.inline("counted")).select(both, "n")).union(words.select(F.array("id"), "n")))
    return _strongest(phrases, words, counts, most, percent)


def _strongest(phrases: DataFrame, words: DataFrame, counts: DataFrame, most: int, percent: int) -> DataFrame:
    """Score, choose and rank phrases, given (phrase, n) of all frequent ones, single words included."""
    several = phrases.where("size(phrase) > 1")
    cuts = several.select("phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("k"))
    for name, part in (("l", "slice(phrase, 1, k)"), ("r", "slice(phrase, k + 1, size(phrase) - k)")):
        cuts = cuts.withColumn("part", F.expr(part)).join(phrases.select(F.col("phrase").alias("part"), F.col("n").alias(name)), "part").drop("part")
    score = F.expr("cast(2000000BD * a div (cast(l AS decimal(20, 0)) + r) AS bigint)")
    best = cuts.withColumn("score", score).groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = several.where("size(phrase) > 2").select("n", F.explode(F.expr(
        "flatten(transform(sequence(2, size(phrase) - 1), m -> transform(sequence(1, size(phrase) - m + 1), i -> slice(phrase, i, m))))"))
        .alias("phrase")).groupBy("phrase").agg(F.max("n").alias("longer"))
    kept = best.join(inside, "phrase", "left").where(f"longer IS NULL OR 100BD * longer < {percent}BD * a")

    # Ties are kept until the phrases' texts decide.
    order = [F.desc("score"), F.desc("a")]
    kept = (kept.select("phrase", "a", "cut.*", F.col("phrase")[0].alias("id")).join(words.select("id", "lang"), "id")
            .withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= most))
    spelt = (kept.select("phrase", F.posexplode("phrase").alias("at", "id")).join(words.select("id", "word"), "id")
             .groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "text"))
    ranked = (kept.join(spelt, "phrase").withColumn("text", F.array_join("words.word", " ")).withColumn("rank", rank)
              .where(F.col("rank") <= most))
    return ranked.join(counts.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
