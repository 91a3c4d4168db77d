"""Jobs without plain reference SQL: brute force, tolerances, round trips and laws."""

import json
import math
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from compare import duck
from conftest import data_dir

from clickyard.operators.catalog import normal_form
from clickyard.plans import approx as AP
from clickyard.plans import archive as AR
from clickyard.plans import clicks as C
from clickyard.plans import counters as CO
from clickyard.plans import models as MO
from clickyard.plans import offsets as OF
from clickyard.plans.oracle import CLICKS_CTE, MESSAGES_CTE, with_ctes

SCALES = ["sf0.01", "odd"]


def _clicks(con, body):
    return con.execute(with_ctes(CLICKS_CTE, body)).fetchall()


@pytest.mark.parametrize("raw,norm", [
    ("/Home", "/home"), (" /home/ ", "/home"), ("//a///b/", "/a/b"), ("/", "/"), ("", ""),
    ("/caf%C3%A9", "/café"), ("/café", "/café"), ("/a+b", "/a+b"), ("/%zz", "/%zz"),
])
def test_normal_form(raw, norm):
    assert normal_form(raw) == norm


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_within_five_percent(spark, scale):
    d = data_dir(scale)
    con = duck(d)
    exact = dict(_clicks(con, "SELECT CAST(timezone('UTC', ts) AS DATE), count(DISTINCT path) FROM clicks GROUP BY 1"))
    got = {r["date"]: r["paths"] for r in AP.approx_distinct_paths_daily(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    devices = dict(con.execute(with_ctes(MESSAGES_CTE, """
        SELECT CAST(timezone('UTC', ts) AS DATE), count(DISTINCT "key") FROM msgs
        WHERE topic = 'mobile-clicks-v2' AND "key" IS NOT NULL GROUP BY 1""")).fetchall())
    got = {r["date"]: r["devices"] for r in AP.approx_daily_devices(spark, d).collect()}
    assert set(got) == set(devices)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in devices.items())


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_links_bounds(spark, scale):
    d = data_dir(scale)
    exact = dict(_clicks(duck(d), "SELECT path, count(*) FROM clicks GROUP BY path"))
    n = sum(exact.values())
    got = {r["path"]: r["clicks"] for r in AP.approx_heavy_links(spark, d).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(c - exact[p]) <= 0.001 * n for p, c in got.items())


@pytest.mark.parametrize("scale", SCALES)
def test_lateness_quantiles_rank_error(spark, scale):
    d = data_dir(scale)
    rows = duck(d).execute(with_ctes(MESSAGES_CTE, """
        SELECT topic, greatest(coalesce(epoch_us(max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(ts), 0), 0) FROM msgs""")).fetchall()
    per_topic = defaultdict(list)
    for topic, late in rows:
        per_topic[topic].append(late)
    got = {r["topic"]: r for r in AP.approx_lateness_quantiles(spark, d).collect()}
    assert set(got) == set(per_topic)
    for topic, values in per_topic.items():
        values.sort()
        m = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = values[max(0, math.floor((q - 0.01) * m) - 1)]
            hi = values[min(m - 1, math.ceil((q + 0.01) * m))]
            assert lo <= got[topic][col] <= hi, (topic, col)


def test_forecast_brute_force(spark):
    d = data_dir("odd")
    daily = _clicks(duck(d), "SELECT CAST(timezone('UTC', ts) AS DATE) AS date, path, count(*) FROM clicks GROUP BY ALL")
    end = max(r[0] for r in daily)
    series = defaultdict(lambda: np.zeros(28))
    for date, path, n in daily:
        age = (end - date).days
        series[path]  # links that were idle for the whole window are forecast too
        if age < 28:
            series[path][27 - age] += n
    got = {r["path"]: r for r in MO.link_traffic_forecast(spark, d).collect()}
    assert set(got) == set(series)
    for path, y in series.items():
        slope, intercept = np.polyfit(np.arange(28.0), y, 1)
        want = (max(intercept + slope * 28, 0.0) + y[-7:].mean()) / 2
        assert got[path]["forecast"] == pytest.approx(want, abs=1e-6)
        assert got[path]["trend"] == pytest.approx(slope, abs=1e-6)


def test_classifier_beats_majority_on_held_out_links(spark):
    d = data_dir("sf0.01")
    scored = MO.hot_link_classifier(spark, d).collect()
    assert len(scored) == len({r["path"] for r in scored}) == 3000
    test = [r for r in scored if r["split"] == "test"]
    accuracy = sum(r["predicted"] == r["hot"] for r in test) / len(test)
    majority = max(sum(r["hot"] for r in test), sum(not r["hot"] for r in test)) / len(test)
    assert accuracy >= 0.9 and accuracy > majority


@pytest.mark.parametrize("scale", SCALES)
def test_exports_round_trip(spark, scale):
    d = data_dir(scale)
    view = {r["_id"]: r["total"] for r in C.latest_view(spark, d).collect()}
    docs = C.view_export(spark, d).collect()
    assert len(docs) == len(view)
    for r in docs:
        doc = json.loads(r["doc"])
        assert set(doc) == {"_id", "total"} and doc["_id"] == r["_id"] and view[r["_id"]] == doc["total"]
    stored = {r[0]: r[1] for r in duck(d).execute('SELECT _id, "count" FROM session_counters').fetchall()}
    docs = CO.counters_export(spark, d).collect()
    assert len(docs) == len(stored)
    for r in docs:
        doc = json.loads(r["doc"])
        assert set(doc) == {"_id", "count"} and stored[doc["_id"]] == doc["count"] and doc["_id"] == r["_id"]


@pytest.mark.parametrize("scale", SCALES)
def test_republish_round_trip(spark, scale):
    d = data_dir(scale)
    want = {(r[0], r[1], r[2]): (r[3], r[4]) for r in _clicks(
        duck(d), 'SELECT topic, "partition", "offset", path, hot FROM clicks')}
    got = C.click_republish(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        msg = json.loads(r["value"])
        assert r["key"] is None and set(msg) == {"path", "hot"}
        assert want[(r["src_topic"], r["src_partition"], r["src_offset"])] == (msg["path"], msg["hot"])


@pytest.mark.parametrize("scale", SCALES)
def test_index_coverage_is_empty(spark, scale):
    assert AR.index_coverage_check(spark, data_dir(scale)).count() == 0


def test_catch_up_rounds_law(spark):
    d = data_dir("sf0.01")
    rounds = OF.archive_catch_up_rounds(spark, d, round_size=1000).collect()
    pending = {(r["topic"], r["partition"]): r["pending"] for r in OF.partition_lag(spark, d).collect()}
    taken = defaultdict(int)
    per_part = defaultdict(list)
    for r in rounds:
        assert 0 < r["messages"] <= 1000 and r["first_offset"] <= r["last_offset"]
        taken[(r["topic"], r["partition"])] += r["messages"]
        per_part[(r["topic"], r["partition"])].append((r["round"], r["first_offset"], r["last_offset"]))
    assert {k: v for k, v in pending.items() if v} == dict(taken)
    for parts in per_part.values():
        parts.sort()
        assert [p[0] for p in parts] == list(range(1, len(parts) + 1))
        assert all(a[2] < b[1] for a, b in zip(parts, parts[1:]))
