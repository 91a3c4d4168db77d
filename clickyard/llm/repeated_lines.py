"""Remove lines that repeat earlier lines of the corpus, edited copies included.

Equal lines go first.  Those left are compared as sets of words by an exact
similarity join.  A line's words are dealt into parts by their hashes.  Lines
that are similar differ in few words, so most of their parts are equal: a line is
listed under its longest parts, just as many that a similar one must share one.

Lines listed under an equal part are measured by their numbers of words and by
parities, a lower bound of the words in which they differ.  Long lines have more
parities, or chance would leave them no bound.  A line goes if any earlier line is
like it, so one partner is enough: the earliest that fits is compared in full
first, and only where it fails are all others.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickyard.llm.shards import squeeze, unsqueeze
from clickyard.llm.tables import Workspace, small_enough
from clickyard.llm.textcodes import RangeHasher, byte_values, mix, text_slices

LEAST = 5  # words of a line from which it counts
LONG = 20  # characters from which a line of fewer words counts too, such as one in a script without blanks
#: White space other than the blank and the end of a line.
WHITE = "\t\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
MOST_SENT = 2_000_000  # rows of a few numbers that are broadcast at most
GROUP = 30_000  # lines for which there is one group of parts
WAITING = 600_000  # listed parts that a task gathers before it passes them on
BLOCK = 1 << 19  # lines that are sorted at once
WIDE, WIDEST = 80, 180  # different words from which a line has 128 and 256 parities instead of 64
PARITIES = ["p0", "p1", "p2", "p3"]  # all of them folded to 64; the first half folded; the first and the third quarter


def _even(text: str) -> Column:
    """The text in lower case, with single blanks."""
    uneven = reduce(or_, [F.contains(F.col(text), F.lit(x)) for x in ["  ", *WHITE]])  # much faster than the expression
    return F.lower(F.when(uneven, F.regexp_replace(text, f"[ {WHITE}]+", " ")).otherwise(F.col(text)))


def _least_apart(n: np.ndarray, own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """In how many words lines differ at least, given the size of the smaller one and the parities of both."""
    def count(x):
        return np.bitwise_count(x.view(np.uint64)).astype(np.int64)  # of signed numbers, numpy counts the bits of the absolute value

    a, b, c, d = own ^ other
    return np.select([n >= WIDEST, n >= WIDE], [count(c) + count(b ^ c) + count(d) + count(a ^ b ^ d), count(b) + count(a ^ b)], count(a))


#: The same in SQL, for the columns n, p0 to p3 of one line and m, q0 to q3 of the other.
LEAST_APART = f"""CASE
    WHEN least(n, m) >= {WIDEST} THEN bit_count(p2 ^ q2) + bit_count(p1 ^ q1 ^ p2 ^ q2) + bit_count(p3 ^ q3) + bit_count(p0 ^ q0 ^ p1 ^ q1 ^ p3 ^ q3)
    WHEN least(n, m) >= {WIDE} THEN bit_count(p1 ^ q1) + bit_count(p0 ^ q0 ^ p1 ^ q1)
    ELSE bit_count(p0 ^ q0) END"""


class Lister:
    """Lists lines under parts of their sets of words, for a similarity of ``percent``."""

    def __init__(self, percent: int):
        self.percent, self.values, self.ranges = percent, byte_values(), RangeHasher()
        starts = [LEAST]
        while starts[-1] < 1 << 31:
            starts.append(2 * starts[-1])
        self.starts = np.array(starts)  # sizes from which lines have more parts
        differ = self.most_apart(2 * (self.starts[1:] - 1))
        self.parts = differ + 1 + -(-(differ + 1) // 4)

    def most_apart(self, sizes: np.ndarray) -> np.ndarray:
        """In how many words two similar lines differ at most, given the sum of their sizes."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(code of each word, its line, first line of each text); the last four bits are the word's length, up to 15."""
        parts = [t.encode() for t in texts]
        data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
        ends = np.flatnonzero((data == 32) | (data == 10))
        starts = np.append(0, ends[:-1] + 1)
        breaks = data[ends] == 10
        line = np.cumsum(breaks) - breaks
        first = np.searchsorted(ends[breaks], np.cumsum([0] + [len(p) + 1 for p in parts[:-1]]))
        full = ends > starts
        starts, ends, line = starts[full], ends[full], line[full]
        codes = self.ranges(self.values[data], starts, ends) >> np.uint64(24) << np.uint64(4)
        return codes | np.minimum(ends - starts, 15).astype(np.uint64), line, first

    def listed(self, codes: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, ...]:
        """(part, line, number of different words, rows of parities) for lines of enough words, given their words by line."""
        found = [self._block(codes[a:b], line[a:b]) for a, b in self._blocks(line)]
        return tuple(np.concatenate(c, axis=-1) for c in zip(*found, strict=True)) if found else ()

    @staticmethod
    def _blocks(line: np.ndarray):
        cuts = np.searchsorted(line, np.arange(0, line[-1] + BLOCK + 1, BLOCK)) if len(line) else []
        return [(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if a < b]

    def _block(self, codes: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, ...]:
        base = line[0]
        keys = (line - base).astype(np.uint64) << np.uint64(44) | codes
        keys.sort()
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
        line = (keys >> np.uint64(44)).astype(np.int64)
        n = np.bincount(line)
        keys, line = keys[n[line] >= LEAST], line[n[line] >= LEAST]
        if not len(keys):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((len(PARITIES), 0), np.int64)
        codes = keys & np.uint64(2**44 - 1)
        values, length, place = mix(codes), (codes & np.uint64(15)).astype(np.int64), (codes >> np.uint64(4)).astype(np.int64)
        begins = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
        bits, quarter = np.uint64(1) << (values >> np.uint64(58)), values >> np.uint64(56) & np.uint64(3)
        first, second, third, all_ = (np.bitwise_xor.reduceat(np.where(x, bits, np.uint64(0)), begins)
                                      for x in (quarter == 0, quarter == 1, quarter == 2, True))
        wide, widest = n[line[begins]] >= WIDE, n[line[begins]] >= WIDEST
        parities = np.zeros((len(PARITIES), len(n)), np.int64)
        parities[:, line[begins]] = np.stack([all_, (first ^ second) * wide, first * widest, third * widest]).view(np.int64)
        # Similar lines have the number of parts of the longer one: those near the next step are listed for both.
        longest = n * 100 // self.percent
        own, next_ = (np.searchsorted(self.starts, np.maximum(x, LEAST), "right") - 1 for x in (n, longest))
        found = []
        for step, used in ((own, None), (next_, next_ > own)):
            chosen = slice(None) if used is None else used[line]
            if len(line[chosen]):
                apart = self.most_apart(n + np.minimum(longest, self.starts[step + 1] - 1))
                found.append(self._longest(values[chosen], length[chosen], place[chosen], line[chosen], step, apart))
        parts, lines = (np.concatenate(c) for c in zip(*found, strict=True))
        return parts, lines + base, n[lines], parities[:, lines]

    def _longest(self, values, length, place, line, step, apart) -> tuple[np.ndarray, np.ndarray]:
        """The longest parts of each line, one more than similar lines can have apart, and their lines."""
        def code(content, part, line):
            return mix(content + mix(part.astype(np.uint64) << np.uint64(8) | step[line].astype(np.uint64)))

        count = self.parts[step]
        part = (place * count[line]) >> 40
        begins = np.flatnonzero(np.append(True, (line[1:] != line[:-1]) | (part[1:] != part[:-1])))
        line, part = line[begins], part[begins]
        parts = code(np.add.reduceat(values, begins), part, line)
        order = np.lexsort((parts, -np.add.reduceat(length, begins), line))
        held = np.bincount(line, minlength=len(count))
        rank = np.arange(len(line)) - np.repeat(np.cumsum(held) - held, held)
        found = [(parts[order][rank <= apart[line]], line[rank <= apart[line]])]
        for i in np.flatnonzero((held > 0) & (held <= apart)):  # all their parts can differ from a similar line's but for empty ones
            empty = np.setdiff1d(np.arange(count[i]), part[line == i])
            at = np.full(len(empty), i)
            found.append((code(np.zeros(len(empty), np.uint64), empty, at), at))
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _packed(rows: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, compressed byte by byte."""
    return squeeze(np.ascontiguousarray(np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), -1, 8).transpose(0, 2, 1)))


def _unpacked(data: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(unsqueeze(data), np.uint8).reshape(4 + len(PARITIES), 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def _listed(docs: DataFrame, groups: int, percent: int) -> DataFrame:
    """(group, rows): lines under their parts, given (doc, text, gone); rows are packed columns of part, doc, at, n and parities."""
    def run(batches):
        lister, waiting, size = Lister(percent), [], 0

        def passed_on():
            rows = np.concatenate(waiting, axis=1)
            waiting.clear()  # or the rows would be held three times
            group = (rows[0].view(np.uint64) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            rows, group = rows[:, order], group[order]
            cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            for a, b in zip(cuts, np.append(cuts[1:], len(group)), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array([group[a]]), pa.array([_packed(rows[:, a:b])], pa.binary())], names=["group", "rows"])

        for batch in batches:
            ids, gone = batch.column(0).to_numpy(), batch.column(2)
            for a, b, texts in text_slices(batch.column(1)):
                codes, line, first = lister.words(texts)
                own = gone.slice(a, b - a)
                stays = np.ones(max(first[-1], line[-1] if len(line) else 0) + 1, bool)
                for i, places in enumerate(own):
                    if places.is_valid:
                        places = first[i] + places.values.to_numpy()
                        stays[places[places < len(stays)]] = False
                codes, line = codes[stays[line]], line[stays[line]]
                if len(line):
                    parts, line, n, parities = lister.listed(codes, line)
                    text = np.searchsorted(first, line, "right") - 1
                    waiting.append(np.stack([parts.view(np.int64), ids[a:b][text], line - first[text], n, *parities]))
                    size += len(parts)
                if size > WAITING:
                    yield from passed_on()
                    size = 0
        if size:
            yield from passed_on()

    return docs.select("doc", _even("text").alias("text"), "gone").mapInArrow(run, "group bigint, rows binary")


def _fitting(listed: DataFrame, percent: int) -> DataFrame:
    """(part, doc, at, n, p0 to p3, doc2, at2): lines under parts where some fit, each with the earliest before it that does."""
    names = ["part", "doc", "at", "n", *PARITIES, "doc2", "at2"]

    def run(group: pa.Table) -> pa.Table:
        rows = np.concatenate([_unpacked(x) for x in group["rows"]], axis=1)
        rows = rows[:, np.lexsort((rows[2], rows[1], rows[0]))]
        (part, doc, at, n), parities = rows[:4], rows[4:]
        begins = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        size = np.diff(np.append(begins, len(part)))
        begin = np.repeat(begins, size)
        partner = np.full(len(part), -1)
        left, other = np.arange(len(part)), begin
        while len(left):
            left, other = left[other < left], other[other < left]
            smaller, both = np.minimum(n[left], n[other]), n[left] + n[other]
            fits = ((100 * smaller >= percent * (both - smaller))
                    & ((100 + percent) * _least_apart(smaller, parities[:, left], parities[:, other]) <= (100 - percent) * both)
                    & ((doc[left] != doc[other]) | (at[left] != at[other])))
            partner[left[fits]] = other[fits]
            left, other = left[~fits], other[~fits] + 1
        kept = np.repeat(np.maximum.reduceat(partner, begins) >= 0, size)
        alone = partner[kept] < 0
        columns = [*rows[:, kept], *(pa.array(c[partner[kept]], mask=alone) for c in (doc, at))]
        return pa.table(dict(zip(names, map(pa.array, columns), strict=True)))

    return listed.groupBy("group").applyInArrow(run, ", ".join(f"{c} bigint" for c in names))


def similar_lines(texts: DataFrame, listed: DataFrame, work: Workspace, percent: int = 80) -> DataFrame:
    """(doc, at): the lines that are like an earlier one, given (doc, text) and the lines under their parts."""
    place, ends = ["doc", "at"], ["doc", "at", "doc2", "at2"]

    def confirmed(pairs: DataFrame) -> DataFrame:
        needed = pairs.select(F.expr("inline(array(struct(doc, at), struct(doc2 AS doc, at2 AS at)))")).groupBy("doc").agg(F.collect_set("at").alias("places"))
        chosen = texts.join(small_enough(work.keep(needed), MOST_SENT), "doc").select("doc", "places", _even("text").alias("text"))
        lines = work.keep(chosen.select("doc", F.expr(
            "inline(filter(transform(split(text, '\\n'), (x, i) -> struct(bigint(i) AS at, trim(x) AS line)), x -> array_contains(places, x.at)))")))
        both = (pairs.join(lines.withColumnRenamed("line", "a"), place)
                .join(lines.select(F.col("doc").alias("doc2"), F.col("at").alias("at2"), F.col("line").alias("b")), ["doc2", "at2"]))
        a, b = F.split("a", " "), F.split("b", " ")
        return work.keep(both.where(100 * F.size(F.array_intersect(a, b)) >= percent * F.size(F.array_union(a, b))).select(*place).distinct())

    fitting = work.keep(_fitting(listed, percent))
    first = work.keep(fitting.where("doc2 IS NOT NULL").select(*ends).distinct())
    near = confirmed(first)
    later = fitting.join(work.keep(first.select(*place).distinct().join(near, place, "left_anti")), place).drop("doc2", "at2")
    earlier = fitting.select("part", F.col("doc").alias("doc2"), F.col("at").alias("at2"), F.col("n").alias("m"),
                             *[F.col(p).alias(p.replace("p", "q")) for p in PARITIES])
    rest = later.join(earlier, "part").where(f"""(doc2 < doc OR doc2 = doc AND at2 < at) AND 100 * least(n, m) >= {percent} * greatest(n, m)
        AND {100 + percent} * ({LEAST_APART}) <= {100 - percent} * (n + m)""").select(*ends).distinct()
    return near.union(confirmed(work.keep(rest.join(first, ends, "left_anti"))))


def _numbers(docs: DataFrame, id_: str) -> DataFrame:
    """(id, doc): the ids in ascending order, numbered."""
    ids = docs.select(F.col(id_).alias("id")).where("id IS NOT NULL").distinct().sort("id")
    schema = T.StructType([*ids.schema.fields, T.StructField("doc", T.LongType())])
    return docs.sparkSession.createDataFrame(ids.rdd.zipWithIndex().map(lambda x: (x[0][0], x[1])), schema)


def remove_repeated_lines(docs: DataFrame, id_: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """The documents without lines that repeat an earlier one, and the number of these, ``removed_lines``.

    Lines are earlier by document id, then by place.  They repeat if they are
    equal but for case and white space, or if their sets of words overlap in
    ``percent`` percent of their union, whatever the words' order.  Lines of
    under five different words only go if they are equal, and stay if they have
    under five words and 20 characters.

    No row is dropped.  Null texts stay null.  Documents without an id stay as
    they are; rows that share one count as one document with equal lines once.
    """
    work = Workspace(docs.sparkSession, "repeated-lines")
    texts = docs.select(F.col(id_).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    whole = isinstance(docs.schema[id_].dataType, T.IntegralType)
    numbers = None if whole else work.keep(_numbers(docs, id_))
    texts = texts.select(F.col("id").cast("long").alias("doc"), "text") if whole else texts.join(numbers, "id").select("doc", "text")

    lines = texts.select("doc", F.posexplode(F.split(_even("text"), "\n")).alias("at", "line")).withColumn("line", F.trim("line"))
    counted = lines.where(f"length(line) >= {LONG} OR size(split(line, ' ')) >= {LEAST}")
    places = work.keep(counted.select("doc", F.col("at").cast("long").alias("at"), F.xxhash64("line").alias("id"),
                                      F.xxhash64(F.lit(1), "line").alias("id2")))
    firsts = work.keep(places.groupBy("id", "id2").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("times"))
                       .where("times > 1").drop("times"))
    equal = work.keep(places.join(small_enough(firsts, MOST_SENT), ["id", "id2"]).where(F.struct("doc", "at") != F.col("first"))
                      .groupBy("doc").agg(F.collect_set("at").alias("gone")))

    groups = 1 + places.count() // GROUP
    listed = _listed(texts.join(small_enough(equal, MOST_SENT), "doc", "left"), groups, percent)
    near = similar_lines(texts, listed, work, percent)
    gone = work.keep(equal.select("doc", F.explode("gone").alias("at")).union(near).groupBy("doc").agg(F.collect_set("at").alias("__gone")))
    gone = small_enough(gone, MOST_SENT)  # else the texts are shuffled
    gone = gone.withColumnRenamed("doc", id_) if whole else gone.join(numbers, "doc").drop("doc").withColumnRenamed("id", id_)

    kept = [c for c in docs.columns if c not in ("removed_lines", "__gone")]
    left = F.expr(f"array_join(filter(split({text}, '\\n'), (x, i) -> NOT array_contains(__gone, bigint(i))), '\\n')")
    edited = F.when(F.col("__gone").isNotNull() & F.col(text).isNotNull(), left).otherwise(F.col(text))
    removed = F.when(F.col(text).isNotNull(), F.size("__gone"))
    return docs.select(*kept).join(gone, id_, "left").select(
        *[edited.alias(text) if c == text else F.col(c) for c in kept],
        F.when(F.col("__gone").isNotNull(), F.coalesce(removed, F.lit(0))).otherwise(0).alias("removed_lines"))
