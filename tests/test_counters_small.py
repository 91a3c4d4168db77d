"""Session counters on hand-made rows (made-up session ids and increments)."""

import datetime as dt
import os

from clickyard.operators import counters as C
from clickyard.sources.tables import COUNTERS_SCHEMA, INCREMENTS_SCHEMA, SESSIONS_SCHEMA

T0 = dt.datetime(2026, 3, 1)


def _increments(spark, rows):
    return spark.createDataFrame([(i, feed, sid, delta, T0) for i, (feed, sid, delta) in enumerate(rows)],
                                 INCREMENTS_SCHEMA)


def test_twenty_feeds_of_ten_add_two_hundred(spark):
    counters = spark.createDataFrame([("001", 0)], COUNTERS_SCHEMA)
    increments = _increments(spark, [(feed, "001", 1) for feed in range(20) for _ in range(10)])
    # Every increment delivered twice: applied once.
    doubled = increments.unionByName(increments)
    got = {r["_id"]: r["count"] for r in C.apply_increments(counters, doubled).collect()}
    assert got == {"001": 200}


def test_seed_lookup_and_unseeded(spark):
    counters = spark.createDataFrame([("001", 5), ("nul", None)], COUNTERS_SCHEMA)
    sessions = spark.createDataFrame([("001", T0, "web"), ("002", T0, None), ("002", T0, "ios")], SESSIONS_SCHEMA)
    assert {r["_id"]: r["count"] for r in C.seed(counters, sessions).collect()} == {"001": 5, "nul": None, "002": 0}
    incr = _increments(spark, [(1, "003", 1), (1, "003", 1), (2, "003", None), (2, "003", 1)])
    got = {r["_id"]: r["count"] for r in C.apply_increments(counters, incr).collect()}
    assert got == {"001": 5, "nul": 0, "003": 3}
    keys = spark.createDataFrame([("999",), ("001",), ("001",)], "_id string")
    assert [tuple(r) for r in C.lookup(counters, keys).collect()] == [("001", 5)]
    unseeded = C.unseeded(counters, incr).collect()
    assert [(r["_id"], r["increments"], r["delta_sum"]) for r in unseeded] == [("003", 4, 3)]
