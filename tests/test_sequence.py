"""Block-split ordered scans equal a brute-force scan, for block sizes that split partitions."""

import datetime as dt
import random

import pytest

from clickyard.operators.sequence import gaps, ordinal, prior_max

KEYS = ["topic", "partition"]


def _rows(seed):
    # Made-up offsets: gaps, a lone offset, a partition far above 2^53, shuffled times.
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 1)
    rows = []
    layout = [("t-1", 0, 0, 300), ("t-1", 1, 9_007_199_254_740_000, 120), ("t", 2, 5, 1), ("t", 3, 40, 60)]
    for topic, part, start, n in layout:
        offset = start
        for _ in range(n):
            offset += rnd.choice([1, 1, 1, 2, 5, 40])
            ts = base + dt.timedelta(seconds=rnd.randint(0, 7200))
            rows.append((topic, part, offset, ts))
    return rows


def _brute(rows):
    by_part = {}
    for topic, part, offset, ts in rows:
        by_part.setdefault((topic, part), []).append((offset, ts))
    prior, order, holes = {}, {}, set()
    for key, items in by_part.items():
        items.sort()
        best = None
        for i, (offset, ts) in enumerate(items):
            prior[key + (offset,)] = best
            order[key + (offset,)] = i + 1
            best = ts if best is None else max(best, ts)
            if i and offset - items[i - 1][0] > 1:
                holes.add(key + (items[i - 1][0] + 1, offset - 1, offset - items[i - 1][0] - 1))
    return prior, order, holes


@pytest.mark.parametrize("block", [1, 4, 7, 64, 1 << 16])
def test_block_scans_match_brute_force(spark, block):
    rows = _rows(block)
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp")
    prior, order, holes = _brute(rows)
    got = {(r["topic"], r["partition"], r["offset"]): r["prior"]
           for r in prior_max(df, KEYS, "offset", "ts", "prior", block).collect()}
    assert got == prior
    got = {(r["topic"], r["partition"], r["offset"]): r["n"]
           for r in ordinal(df, KEYS, "offset", "n", block).collect()}
    assert got == order
    got = {(r["topic"], r["partition"], r["gap_start"], r["gap_end"], r["missing"])
           for r in gaps(df, KEYS, "offset", block).collect()}
    assert got == holes
