"""Click reports against their reference SQL, on a regular and an odd data set."""

import pytest
from compare import assert_same, duck
from conftest import data_dir

from clickyard.plans import clicks as P

REPORTS = [
    (P.click_decode, P.CLICK_DECODE_SQL),
    (P.click_rejects, P.CLICK_REJECTS_SQL),
    (P.link_counts, P.LINK_COUNTS_SQL),
    (P.link_counts_with_flag, P.LINK_COUNTS_WITH_FLAG_SQL),
    (P.link_first_last_seen, P.LINK_FIRST_LAST_SEEN_SQL),
    (P.daily_link_counts, P.DAILY_LINK_COUNTS_SQL),
    (P.top_links_daily, P.TOP_LINKS_DAILY_SQL),
    (P.window_counts, P.WINDOW_COUNTS_SQL),
    (P.hourly_window_counts, P.HOURLY_WINDOW_COUNTS_SQL),
    (P.latest_view, P.LATEST_VIEW_SQL),
    (P.hourly_latest_view, P.HOURLY_LATEST_VIEW_SQL),
    (P.current_view, P.CURRENT_VIEW_SQL),
    (P.window_peak_per_link, P.WINDOW_PEAK_PER_LINK_SQL),
    (P.dotted_key_collisions, P.DOTTED_KEY_COLLISIONS_SQL),
    (P.hot_share_hourly, P.HOT_SHARE_HOURLY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_report_matches_reference(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same(job(spark, d), duck(d), sql)
