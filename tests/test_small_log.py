"""A nine-message log built by hand (made-up clicks), with results worked out by hand.

It holds two messages in one millisecond, both sides of a 500 ms window
boundary and day 24 in two different months.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from clickyard.operators import archive as A
from clickyard.operators import counts as K
from clickyard.operators import offsets as O
from clickyard.operators.messages import valid_clicks
from clickyard.operators.totals import batch_delta, merge_all
from clickyard.operators.messages import path_messages
from clickyard.sources.tables import LOG_SCHEMA, OFFSETS_SCHEMA, TOTALS_SCHEMA

UTC = dt.timezone.utc

# batch, partition, offset, time, path, hot
LOG = [
    (0, 0, 0, "2024-01-24 10:59:59.100", "/home", True),
    (0, 1, 0, "2024-01-24 10:59:59.100", "/products/1", False),
    (0, 0, 1, "2024-01-24 10:59:59.499", "/home", True),
    (1, 1, 1, "2024-01-24 10:59:59.500", "/home", True),
    (1, 0, 2, "2024-01-24 10:59:59.900", "/about", False),
    (2, 1, 2, "2024-01-24 12:00:00.000", "/products/2", True),
    (2, 0, 3, "2024-01-24 12:00:00.200", "/products/2", True),
    (3, 0, 4, "2024-02-24 12:30:00.000", "/about", False),
    (4, 1, 3, "2024-02-25 10:00:00.000", "/home", True),
]


def _ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=UTC)


def _rows(entries):
    return [("web-clicks", p, o, _ts(t), None, json.dumps({"path": path, "hot": hot}))
            for _, p, o, t, path, hot in entries]


@pytest.fixture()
def log(spark):
    return spark.createDataFrame(_rows(LOG), LOG_SCHEMA)


def test_window_counts_and_views(spark, log):
    clicks = valid_clicks(log)
    windows = K.window_counts(clicks)
    assert windows.count() == 7
    first = {r["_id"]: r["total"] for r in windows.filter(
        F.col("window_start") == F.lit(_ts("2024-01-24 10:59:59.000"))).collect()}
    assert first == {"home": 2, "products.1": 1}
    latest = {r["_id"]: r["total"] for r in K.latest_view(windows).collect()}
    assert latest == {"home": 1, "about": 1, "products.1": 1, "products.2": 2}
    assert {r["_id"]: r["total"] for r in K.current_view(windows).collect()} == {"home": 1}


def test_totals_from_stored(spark, log):
    stored = spark.createDataFrame([("/home", 10), ("/legacy", 7)], TOTALS_SCHEMA)
    got = {r["_id"]: r["total"] for r in merge_all(batch_delta(path_messages(log)), stored).collect()}
    assert got == {"/home": 14, "/legacy": 7, "/about": 2, "/products/1": 1, "/products/2": 2}


def test_archive_lookups_and_offsets(spark, log):
    records = A.archive_from_log(log)
    assert records.count() == 9 and records.filter("isHot").count() == 6
    idx = A.time_index(records)
    assert A.lookup(idx, F.col("time.hour") == 10).count() == 6
    assert A.lookup(idx, F.col("time.day") == 24).count() == 8
    assert A.lookup(idx, (F.col("time.day") == 24) & (F.col("time.hour") == 12)).count() == 3
    empty = spark.createDataFrame([], OFFSETS_SCHEMA)
    got = {r["_id"]: r["offset"] for r in O.commit_offsets(empty, log).collect()}
    assert got == {"web-clicks-0": 4, "web-clicks-1": 3}
    stored = spark.createDataFrame([("web-clicks-0", 2)], OFFSETS_SCHEMA)
    resumed = sorted((r["partition"], r["offset"]) for r in O.resume_scan(log, stored).collect())
    assert resumed == [(0, 3), (0, 4), (1, 0), (1, 1), (1, 2), (1, 3)]


def test_reindex_with_caller_columns(spark, log):
    records = A.archive_from_log(log)
    by_hand = A.reindex(records, {"isHot": F.col("isHot")})
    assert sorted(by_hand.collect()) == sorted(A.hot_index(records).collect())
    paths = {r["_id"]: r["path"] for r in A.path_index(records).collect()}
    assert paths["web-clicks-0-0"] == "/home" and len(paths) == 9


def test_latest_windows_on_decoded_clicks(spark, log):
    clicks = valid_clicks(log)
    want = {(r["_id"], r["total"]) for r in K.latest_view(K.window_counts(clicks)).collect()}
    assert {(r["_id"], r["total"]) for r in K.latest_windows(clicks).collect()} == want
    assert {r["_id"]: r["total"] for r in K.newest_window(clicks).collect()} == {"home": 1}
    hourly = {r["_id"]: r["total"] for r in K.latest_windows(clicks, K.ONE_HOUR_US).collect()}
    assert hourly == {"home": 1, "about": 1, "products.1": 1, "products.2": 2}
