"""Likelihoods of texts against a plain model that keeps its contexts in a dictionary."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickyard.llm import likelihood as L
from clickyard.llm.queries import text_likelihoods

SCHEMA = "doc_id bigint, text string, score string, learnt string"  # the last two clash with added columns


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return [w for w in re.split("[ \t-\r]+", lower(text)) if w] + [None]


def plain_score(texts, learn, order):
    """A function from a text to its log10 probability, one byte after the other."""
    follow = defaultdict(Counter)

    def steps(text):
        data = [L.END] * order + list(lower(text).encode()) + [L.END]
        return [(tuple(data[i - order:i]), data[i]) for i in range(order, len(data))]

    for text in (t for t, x in zip(texts, learn, strict=True) if x):
        for context, byte in steps(text):
            for m in range(order + 1):
                follow[context[order - m:]][byte] += 1

    def score(text):
        total = 0.0
        for context, byte in steps(text):
            left_out = set()
            for m in range(order, -1, -1):
                seen = {b: n for b, n in follow[context[order - m:]].items() if b not in left_out}
                if byte in seen:
                    total += math.log10((seen[byte] - 0.5) / sum(seen.values()))
                    break
                if seen:
                    total += math.log10(len(seen) / 2 / sum(seen.values()))
                left_out |= set(seen)
            else:
                total -= math.log10(256 - len(left_out))
        return total
    return score


def check(spark, texts, learn):
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in L.text_likelihoods(table, F.col("doc_id").isin([i for i, x in enumerate(learn) if x])).collect()}
    count = Counter(w for t, x in zip(texts, learn, strict=True) if x for w in words(t))
    tokens, score = sum(count.values()), plain_score(texts, learn, L.ORDER)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        own = words(text)
        base = sum(math.log10((count[w] + 0.5) / (tokens + 0.5 * (len(count) + 1))) for w in own)
        assert got[i][1:5] == (learn[i], len(own), sum(count[w] > 0 for w in own), tokens)
        assert got[i].base_score == pytest.approx(base) and got[i].score == pytest.approx(score(text))


def test_equal_to_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(L, "SHARD", 4000)
    monkeypatch.setattr(L, "CHUNK", 500)
    rng = np.random.default_rng(1)
    parts = ["the", " ", "The", "\n", "and", ", ", "é", "日本", "\t", "\x0b", "ab", " ", "\U0001f600", "an"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 60))) for _ in range(150)] + [None, "", "  ", "a" * 9000, None, "the and"]
    check(spark, texts, [i % 4 != 1 for i in range(len(texts))])


def test_sequences_are_looked_up_in_sorted_runs(monkeypatch):
    rng = np.random.default_rng(5)
    codes = np.unique(np.append(rng.integers(0, 1 << 40, 500), [0, (1 << 40) - 1]))
    values, wanted = rng.random(len(codes)).astype(np.float32), rng.integers(0, len(codes), 5000)
    assert (L.looked_up(codes[wanted], codes, values) == values[wanted]).all()
    monkeypatch.setattr(L, "PLACE_BITS", 10)  # several runs
    assert (L.looked_up(codes[wanted], codes, values) == values[wanted]).all()


def test_nothing_to_learn_from(spark):
    check(spark, ["ab", None], [False, False])
    empty = spark.createDataFrame([], SCHEMA)
    assert L.text_likelihoods(empty, F.lit(True)).collect() == []


def test_held_out_texts_are_told_from_shuffled_ones(spark, small_dir):
    """The query's columns on real rows, and a model that prefers texts to their letters in random order."""
    rows = text_likelihoods(spark, small_dir)
    assert rows.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert rows.where("held_out = (crc32(string(doc_id)) % 5 = 1)").count() == docs.count()
    rng = np.random.default_rng(2)
    held = docs.where("crc32(string(doc_id)) % 5 = 1 AND length(text) > 100").select("doc_id", "text").collect()
    mixed = [(-1 - r.doc_id, "".join(rng.permutation(list(r.text)))) for r in held]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(mixed, "doc_id bigint, text string"))
    learn = F.expr("doc_id >= 0 AND crc32(string(doc_id)) % 5 <> 1")
    score = {r.doc_id: r.score for r in L.text_likelihoods(both, learn).collect()}
    assert held and all(score[r.doc_id] > score[-1 - r.doc_id] for r in held)
