"""Similar lines always meet under one part of their words, and few other lines do; ids can be text."""

import numpy as np

from clickyard.llm.repeated_lines import Lister, _least_apart, remove_repeated_lines


def listed(lister, texts):
    codes, line, _ = lister.words(texts)
    parts, line, *_ = lister.listed(codes, line)
    return [set(parts[line == i].tolist()) for i in range(len(texts))]


def test_similar_lines_share_a_part_and_others_of_common_words_rarely_do():
    rng, lister = np.random.default_rng(1), Lister(80)
    words = [f"w{i}" for i in range(300)]
    firsts = []
    for _ in range(400):
        line = list(rng.choice(words, rng.integers(6, 90), replace=False))
        other = line[rng.integers(0, 1 + len(line) // 10):] + [f"new{i}" for i in range(rng.integers(0, 1 + len(line) // 10))]
        if len(other) >= 5 and 100 * len({*line} & {*other}) >= 80 * len({*line} | {*other}):
            a, b = listed(lister, [" ".join(line), " ".join(other)])
            assert a & b
            firsts.append(a)
    pairs = [bool(a & b) for i, a in enumerate(firsts) for b in firsts[:i]]
    assert len(firsts) > 200 and sum(pairs) < len(pairs) / 10


def test_parities_tell_long_lines_apart_and_never_similar_ones():
    rng, lister = np.random.default_rng(2), Lister(80)
    for size in (30, 79, 80, 130, 179, 180, 220, 400):
        line = [f"a{i}" for i in range(size)]
        near = line[size // 10:] + [f"b{i}" for i in range(rng.integers(0, size // 10))]
        codes, at, _ = lister.words([" ".join(line), " ".join(near), " ".join(f"c{i}" for i in range(size))])
        _, at, n, parities = lister.listed(codes, at)
        a, b, c = (np.flatnonzero(at == i)[:1] for i in range(3))
        assert _least_apart(np.minimum(n[a], n[b]), parities[:, a], parities[:, b])[0] <= len({*line} ^ {*near})
        assert 180 * _least_apart(np.minimum(n[a], n[c]), parities[:, a], parities[:, c])[0] > 20 * (n[a] + n[c])[0]


def test_ids_that_are_text(spark):
    line = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([("b", line + " more"), ("a", line), (None, line), ("c", None)], "doc_id string, text string")
    rows = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(docs).collect()}
    assert rows == {"a": (line, 0), "b": ("", 1), None: (line, 0), "c": (None, 0)}
