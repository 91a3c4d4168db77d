"""How likely texts are, by prediction by partial matching over bytes.

The model counts which byte follows each context of up to ``ORDER`` bytes in the
texts that it learns from.  A byte is predicted by its longest known context.
If it never followed that one, the model escapes to the next shorter context,
which then leaves out all bytes that the longer one knows.  Half a count of each
known byte goes to the escape.  Texts begin in a context of END bytes, and END,
which no UTF-8 text holds, closes each.

The contexts form a tree that may outgrow any machine, so it is kept as a table
of (context, byte, count).  Probabilities are worked out by the context's last
two bytes and are brought to the shards that hold the sequence.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyard.llm.shards import pack, unpack
from clickyard.llm.tables import Workspace
from clickyard.llm.textcodes import ragged

ORDER = 4  # bytes of the longest context
END = 255
END_WORD = b""  # closes the words of each text
SHARD = 18_000_000  # bytes of text in a shard
CHUNK = 2_000_000  # bytes that are looked at together
PLACE_BITS = 63 - 8 * (ORDER + 1)  # bits of a number that a sequence leaves free


def chunks(texts: list[bytes]):
    """Lists of texts of about CHUNK bytes together, or of one."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > CHUNK:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def sequences(texts: list[bytes]) -> np.ndarray:
    """Every byte of the texts, and each one's END, with the ORDER bytes before it, as one number."""
    edge = bytes([END]) * ORDER
    data = np.frombuffer(edge + b"".join(t + edge for t in texts), np.uint8)
    codes = np.zeros(len(data) - ORDER, np.int64)
    for j in range(ORDER + 1):
        codes <<= 8
        codes |= data[j:j + len(codes)]
    lengths = np.array([len(t) for t in texts])
    return codes[ragged(np.cumsum(lengths + ORDER) - lengths - ORDER, lengths + 1)]


def looked_up(wanted: np.ndarray, codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each wanted sequence, given all sequences in ascending order and their values.

    Places are sorted along with the sequences, in the bits that these leave free,
    as a search for each place by itself takes several times as long.
    """
    found = np.empty(len(wanted), values.dtype)
    for start in range(0, len(wanted), 1 << PLACE_BITS):
        part = wanted[start:start + (1 << PLACE_BITS)]
        keys = part << PLACE_BITS
        keys |= np.arange(len(part))
        keys.sort()
        place = keys & (1 << PLACE_BITS) - 1
        keys >>= PLACE_BITS
        begins = np.flatnonzero(np.diff(keys, prepend=-1))
        each = values[np.searchsorted(codes, keys[begins])]
        found[start + place] = np.repeat(each, np.diff(begins, append=len(keys)))
    return found


def log_probabilities(codes: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the probability of each sequence's last byte after the others.

    ``codes`` are distinct and hold every known sequence whose context ends like
    theirs in two bytes; ``pairs`` counts (byte before, byte) over all sequences.
    """
    last, before = codes & 255, codes >> 8 & 255
    result, open_ = np.zeros(len(codes)), np.ones(len(codes), bool)
    known_longer = shared = 0
    for m in range(ORDER, -1, -1):  # contexts of m bytes
        if m > 1:
            distinct, one, at = np.unique(codes & (1 << 8 * (m + 1)) - 1, return_index=True, return_inverse=True)
            n, context = np.bincount(at, counts), np.unique(distinct >> 8, return_inverse=True)[1]
            seen, total, known = n[at], np.bincount(context, n)[context][at], np.bincount(context, n > 0)[context][at]
        else:
            table, row = (pairs, before) if m else (pairs.sum(0, keepdims=True), 0 * before)
            seen, total, known = table[row, last], table.sum(1)[row], (table > 0).sum(1)[row]
        if m == 0:
            shared = ((pairs > 0) @ pairs.sum(0))[before]
        elif m < ORDER:  # how often the bytes that the longer context knows follow this one
            one_, n_, context_, at_ = longer
            shared = np.bincount(context_, seen[one_] * (n_ > 0))[context_][at_]
        longer = one, n, context, at
        left, new = total - shared, known - known_longer
        hit = open_ & (seen > 0)
        result[hit] += np.log10((seen[hit] - 0.5) / left[hit])
        open_ &= ~hit
        escape = open_ & (new > 0)
        result[escape] += np.log10(new[escape] / 2 / left[escape])
        known_longer = known
    result[open_] -= np.log10(256 - known[open_])
    return result


def _keys(shards: DataFrame) -> DataFrame:
    """(shard, code, word, n): the distinct sequences and words of every shard, and how often texts to learn from hold them."""
    def run(batches):
        for batch in batches:
            for shard, texts, learn in zip(*batch.columns, strict=True):
                whole, learn = unpack(texts), learn.as_py()
                words, others, codes, counts = Counter({END_WORD: sum(learn)}), set(), [], []
                for own in (True, False):
                    for part in chunks([t for t, x in zip(whole, learn, strict=True) if x == own]):
                        found, n = np.unique(sequences(part), return_counts=True)
                        codes.append(found)
                        counts.append(n * own)
                        for text in part:
                            (words if own else others).update(text.split())
                codes, at = np.unique(np.concatenate(codes), return_inverse=True)
                counts = np.bincount(at, np.concatenate(counts)).astype(np.int64)
                listed = [*words, *(others - words.keys())]
                for key, values, n in (("code", codes, counts), ("word", listed, [words[w] for w in listed])):
                    rows = {"shard": pa.repeat(shard, len(n)), "code": pa.nulls(len(n), pa.int64()), "word": pa.nulls(len(n), pa.binary())}
                    rows[key] = pa.array(values)
                    yield pa.RecordBatch.from_pydict(rows | {"n": pa.array(n, pa.int64())})

    return shards.select("shard", "texts", "learn").mapInArrow(run, "shard bigint, code bigint, word binary, n bigint")


def text_likelihoods(docs: DataFrame, learn: Column, id_: str = "doc_id", text: str = "text") -> DataFrame:
    """How likely every text is under models of those rows that ``learn`` is true of.

    Returns (id, learnt, n_tokens, n_known, train_tokens, base_score, score).
    ``score`` is the model's log10 probability of the text in lower case (A-Z
    only), its end included.  ``base_score`` is that of its words and an end
    under their frequencies, half a count added to each word and to an unknown
    one; ``n_known`` of its ``n_tokens`` occur in the ``train_tokens`` learnt from.

    Null texts count as empty and have an end only.  Repeated rows count and are
    scored each; rows without an id too.  Without rows to learn from, all bytes are equally likely.
    """
    work = Workspace(docs.sparkSession, "likelihood")
    rows = docs.select(F.col(id_).alias("id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    shards = work.keep(pack(rows, "text", SHARD))
    keys = work.keep(_keys(shards), "zstd")
    coded, worded = keys.where("code IS NOT NULL"), keys.where("word IS NOT NULL")

    pairs = np.zeros((256, 256))
    for r in coded.groupBy(F.expr("int(code & 65535)").alias("pair")).agg(F.sum("n").alias("n")).collect():  # 65,536 at most
        pairs[r.pair >> 8, r.pair & 255] = r.n

    def predict(group: pa.Table) -> pa.Table:
        codes = group["code"].to_numpy()
        return pa.table({"code": codes, "value": log_probabilities(codes, group["n"].to_numpy(), pairs).astype(np.float32)})

    codes = coded.groupBy("code").agg(F.sum("n").alias("n"))
    values = codes.groupBy(F.expr("code >> 8 & 65535")).applyInArrow(predict, "code bigint, value float")
    words = work.keep(worded.groupBy("word").agg(F.sum("n").alias("n")))
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    columns = ["shard", "code", "value", "word", "n"]
    answers = (coded.drop("n").join(values, "code").withColumn("n", F.lit(None).cast("long")).select(*columns)
               .union(worded.drop("n").join(words, "word").withColumn("value", F.lit(None).cast("float")).select(*columns)))

    def score(shard: pa.Table, answers: pa.Table) -> pa.Table:
        of_code = answers.filter(pc.is_valid(answers["code"])).sort_by("code")
        codes, values = of_code["code"].to_numpy(), of_code["value"].to_numpy()
        of_word = answers.filter(pc.is_valid(answers["word"]))
        count = list(zip(of_word["word"].to_pylist(), of_word["n"].to_pylist(), strict=True))
        unit = math.log10(size.tokens + 0.5 * (size.distinct + 1))
        base, unknown = {w: math.log10(n + 0.5) - unit for w, n in count}, {w for w, n in count if not n}
        rows = []
        for part in chunks(unpack(shard["texts"][0])):
            each = looked_up(sequences(part), codes, values)
            scores = np.add.reduceat(each, np.cumsum([0, *(len(t) + 1 for t in part[:-1])]), dtype=float)
            for text, value in zip(part, scores.tolist(), strict=True):
                tokens = [*text.split(), END_WORD]
                rows.append((len(tokens), len(tokens) - sum(map(unknown.__contains__, tokens)), size.tokens,
                             math.fsum(map(base.__getitem__, tokens)), value))
        own = [shard[c].chunk(0).values for c in ("id", "learn")]
        return pa.table([*own, *map(pa.array, zip(*rows, strict=True))], names=names)

    names = [id_, "learnt", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = rows.schema["id"].dataType.simpleString()
    return (shards.groupBy("shard").cogroup(answers.groupBy("shard"))
            .applyInArrow(score, f"`{id_}` {kind}, learnt boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                                 "base_score double, score double"))
