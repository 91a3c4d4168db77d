"""Visitor reports against reference SQL, a walk through each device's clicks, and all pairs of links."""

import datetime as dt
import itertools
import json
from collections import defaultdict

import numpy as np
import pytest
from compare import assert_same, duck
from conftest import data_dir

from clickyard.operators import reach as R
from clickyard.operators import visits as V
from clickyard.plans import visits as P
from clickyard.sources.tables import LOG_SCHEMA

START = dt.datetime(2024, 3, 1, 23, 0, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (P.device_sessions, P.DEVICE_SESSIONS_SQL), (P.link_transitions, P.LINK_TRANSITIONS_SQL),
    (P.related_links, P.RELATED_LINKS_SQL)], ids=lambda x: getattr(x, "__name__", "sql"))
def test_report_matches_reference(spark, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), duck(data_dir(scale)), sql)


def made_up_log(spark):
    """Clicks (made up) of a crawler, of devices with pauses of about 30 minutes, and with ties in ts."""
    rng = np.random.default_rng(8)
    pauses = [0, 1, 60, 1799, 1800, 1801, 4000, 90_000]
    rows, clicks = [], defaultdict(list)
    for device in ("Crawler", "a", "A", " a", ""):
        at = START
        for i in range(300 if device == "Crawler" else 40):
            at += dt.timedelta(seconds=int(rng.choice(pauses[:3] if device == "Crawler" else pauses)))
            partition, path = int(rng.integers(3)), f"/{rng.integers(6)}"
            offset = 1000 * len(clicks[device]) + int(rng.integers(900)) + 10**6 * len(clicks)
            rows.append(("mobile-clicks-v2", partition, offset, at, device, json.dumps({"path": path, "hot": False})))
            clicks[device].append((at, partition, offset, path))
    rows += [("mobile-clicks-v2", 9, 1, START, None, '{"path": "/x", "hot": true}'),
             ("web-clicks", 9, 1, START, "a", '{"path": "/x", "hot": true}'), ("mobile-clicks-v2", 9, 2, START, "a", "ping")]
    order = rng.permutation(len(rows))
    return spark.createDataFrame([rows[i] for i in order] + rows[:50], LOG_SCHEMA), clicks


def test_visits_and_transitions_equal_a_walk(spark):
    log, clicks = made_up_log(spark)
    want, steps = set(), 0
    for device, own in clicks.items():
        visit = []
        for click in sorted(own) + [None]:
            if visit and (click is None or click[0] - visit[-1][0] > dt.timedelta(minutes=30)):
                want.add((device, visit[0][0], visit[-1][0], len(visit), len({c[3] for c in visit}), visit[0][3], visit[-1][3]))
                steps += len(visit) - 1
                visit = []
            visit.append(click)
    found = V.device_clicks(log)
    got = [(r[0], r[1].astimezone(dt.timezone.utc), r[2].astimezone(dt.timezone.utc), *r[3:]) for r in V.sessions(found).collect()]
    assert len(got) == len(want) and set(got) == want
    pairs = V.transition_shares(V.transitions(found)).collect()
    # Every click but the first of a visit is a transition.
    assert sum(r.transitions for r in pairs) == steps == found.count() - len(want)
    shares = defaultdict(float)
    for r in pairs:
        shares[r.from_path] += r.share
    assert all(abs(s - 1) < 1e-9 for s in shares.values())


def test_shared_visitors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    visits = {("crawler", i) for i in range(50)} | {(f"d{rng.integers(60)}", int(rng.integers(50))) for _ in range(600)}
    want = defaultdict(int)
    for _, own in itertools.groupby(sorted(visits), key=lambda v: v[0]):
        for a, b in itertools.combinations(sorted(i for _, i in own), 2):
            want[a, b] += 1
    table = spark.createDataFrame(sorted(visits), "device string, link bigint")
    got = V.shared_visitors(table, 50, tile=16, block_visits=100)
    assert {(r.a, r.b): r.devices for r in got.collect()} == want
    assert V.shared_visitors(table.limit(0), 1).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reach_is_close_to_exact_counts(spark, scale):
    want = {r[0]: r[1:] for r in duck(data_dir(scale)).execute(P.ROLLING_DEVICE_REACH_SQL).fetchall()}
    got = {r.date: (r.devices_7d, r.devices_28d) for r in P.rolling_device_reach(spark, data_dir(scale)).collect()}
    assert got.keys() == want.keys() and len(want) > 30
    assert all(abs(g - w) <= 0.05 * w for d in want for g, w in zip(got[d], want[d], strict=True))


def test_reach_of_days_that_arrive_in_parts(spark):
    log, _ = made_up_log(spark)
    first, second = (R.device_days(log.filter(f"pmod(partition, 2) = {i}")) for i in (0, 1))
    merged = sorted(R.rolling_reach(R.merge_days(first, second)).collect())
    assert merged == sorted(R.rolling_reach(R.device_days(log)).collect()) and merged[0].devices_28d == 5
