"""Phrases against plain counting of all word sequences, over small made-up texts and the odd tables."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest import data_dir

from clickyard.llm import collocations as C
from clickyard.llm.queries import phrase_collocations

SCHEMA = "doc_id bigint, text string, lang string, n string, phrase string"  # the last two clash with added columns


def by_counting(rows, least, most=2000):
    counts, size, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            size[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = [p for p in f if len(p) > 1 and f[p] >= least]
        covered = set()
        for p in frequent:
            for m in range(2, len(p)):
                covered |= {p[i:i + m] for i in range(len(p) - m + 1) if 100 * f[p] >= 80 * f[p[i:i + m]]}
        found = []
        for p in frequent:
            if p not in covered:
                score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, t.decode(), -a, l, r, size[lang], -s) for i, (s, a, t, l, r) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("most", [7, 2000])
def test_equal_to_counting(spark, monkeypatch, most):
    monkeypatch.setattr(C, "SHARD", 3000)
    rng = np.random.default_rng(4)
    parts = ["New", "york", "city", "the", "of", "é", "日本", "a\x1cb", "x,", "y. ", "z\n", "\t", "\x0b", "hall"]
    rows = [(" ".join(rng.choice(parts, rng.integers(0, 40), p=rng.dirichlet(np.ones(len(parts))))), rng.choice(["en", "de"]))
            for _ in range(400)]
    rows += [("new york city hall " * 30, None), (None, "en"), ("", "fr"), (" , ", None), ("a " * 5000, "en"), rows[0], rows[0]]
    rows = [(t, None if g is None else str(g)) for t, g in rows]
    table = spark.createDataFrame([(i, t, g, "x", "y") for i, (t, g) in enumerate(rows)], SCHEMA)
    want = by_counting(rows, 5, most)
    assert len(want) > 10 and rows_of(C.collocations(table, least=5, most=most)) == want


def test_pairs_are_shuffled_packed_and_return_to_their_shards(spark):
    words = [np.array(w, np.int32) for w in ([1, 2, 1, 2, 3, 0], [1, 2, 4, 0], [5, 6, 0])]
    indexes = spark.createDataFrame([(i, bytearray(C.squeeze(C.transform(w)))) for i, w in enumerate(words)], "shard bigint, before binary")
    pairs = C._pairs(indexes, 2)
    assert pairs.count() <= 2 * len(words)
    rows = C._frequent(pairs, 3).collect()
    assert {(p.pair, p.n) for r in rows for p in r.counted} == {(1 << 32 | 2, 3)}
    assert {r.shard for r in rows if r.pairs is not None} == {0, 1}


def test_no_rows_and_no_phrases(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert C.collocations(spark.createDataFrame([(1, "a b c", "en", "x", "y"), (2, None, None, "x", "y")], SCHEMA)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_equals_counting(spark, scale):
    docs = spark.read.parquet(os.path.join(data_dir(scale), "documents.parquet")).select("text", "lang").collect()
    got = phrase_collocations(spark, data_dir(scale))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert rows_of(got) == by_counting(docs, 30)
