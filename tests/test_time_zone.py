"""Dates, hours and windows are UTC whatever the session time zone."""

import pytest
from compare import assert_same, duck
from conftest import data_dir

from clickyard.plans import archive as AR
from clickyard.plans import clicks as C
from clickyard.plans import totals as TO


@pytest.fixture()
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("job,sql", [
    (C.daily_link_counts, C.DAILY_LINK_COUNTS_SQL),
    (C.hot_share_hourly, C.HOT_SHARE_HOURLY_SQL),
    (TO.totals_merge, TO.TOTALS_MERGE_SQL),
    (AR.time_index, AR.TIME_INDEX_SQL),
    (AR.hot_index_lookup, AR.HOT_INDEX_LOOKUP_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_utc_in_another_session_zone(new_york, job, sql):
    d = data_dir("odd")
    assert_same(job(new_york, d), duck(d), sql)
