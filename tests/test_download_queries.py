"""Download counts against plain SQL over the same tables."""

import pytest

from adoption_mart.plans import download_queries as q
from tests.compare import assert_same, duck

CASES = [
    (q.downloads_alltime, q.DOWNLOADS_ALLTIME_SQL),
    (q.downloads_last_month, q.DOWNLOADS_LAST_MONTH_SQL),
    (q.downloads_last_year, q.DOWNLOADS_LAST_YEAR_SQL),
    (q.package_name_lookup, q.PACKAGE_NAME_LOOKUP_SQL),
    (q.download_snapshot, q.DOWNLOAD_SNAPSHOT_SQL),
    (q.download_log_scan, q.DOWNLOAD_LOG_SCAN_SQL),
    (q.tracked_package_filter, q.TRACKED_PACKAGE_FILTER_SQL),
    (q.shared_package_entries, q.SHARED_PACKAGE_ENTRIES_SQL),
    (q.project_download_totals, q.PROJECT_DOWNLOAD_TOTALS_SQL),
    (q.download_window_bounds, q.DOWNLOAD_WINDOW_BOUNDS_SQL),
    (q.download_backfill_rows, q.DOWNLOAD_BACKFILL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, root), duck(root), sql)
