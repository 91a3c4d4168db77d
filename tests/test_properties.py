"""Properties over small generated logs (all messages are made up by the test)."""

import datetime as dt
import json
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickyard.operators import archive as A
from clickyard.operators import counts as K
from clickyard.operators.messages import valid_clicks
from clickyard.operators.totals import batch_delta, merge_all
from clickyard.sources.tables import LOG_SCHEMA

PATHS = ["/", "", "/home", "/Home", "/a/b", "/a.b", "/café", "/café"]
BAD = ["", "ping", "null", "{}", '{"path":7,"hot":true}', '{"path":"/x","hot":"true"}',
       '{"path":"/x","path":"/y","hot":true}', '[{"path":"/x","hot":true}]', '{"path":']
BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

message = st.tuples(
    st.integers(0, 2),                                    # partition
    st.integers(0, 40),                                   # offset
    st.integers(0, 3 * 3600 * 1000),                      # milliseconds after BASE
    st.one_of(st.tuples(st.sampled_from(PATHS), st.booleans()), st.sampled_from(BAD)),
)


def _rows(msgs):
    seen = {}
    for part, offset, ms, payload in msgs:
        # One identity, one payload: later draws of the same identity become copies.
        if (part, offset) not in seen:
            value = payload if isinstance(payload, str) else json.dumps({"path": payload[0], "hot": payload[1]})
            seen[(part, offset)] = ("web-clicks", part, offset, BASE + dt.timedelta(milliseconds=ms), None, value)
    return [seen[(p, o)] for p, o, _, _ in msgs]


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(message, min_size=1, max_size=60))
def test_window_counts_add_up_to_link_counts(spark, msgs):
    log = spark.createDataFrame(_rows(msgs), LOG_SCHEMA)
    clicks = valid_clicks(log)
    n = clicks.count()
    for width in (K.HALF_SECOND_US, K.ONE_HOUR_US):
        assert (K.window_counts(clicks, width).agg(F.sum("total")).first()[0] or 0) == n
    assert (K.link_counts(clicks).agg(F.sum("clicks")).first()[0] or 0) == n
    records = A.archive_from_log(log)
    ids = {r["_id"] for r in records.select("_id").collect()}
    assert ids == {r["_id"] for r in A.time_index(records).select("_id").collect()}
    assert len(ids) == log.select("topic", "partition", "offset").distinct().count()
