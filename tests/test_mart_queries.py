"""History selections and checks against plain SQL over the same tables."""

import os

import pytest

from adoption_mart.plans import mart_queries as q
from tests.compare import assert_same, duck

CASES = [
    (q.max_collected_at, q.MAX_COLLECTED_AT_SQL),
    (q.max_downloads_last_year, q.MAX_DOWNLOADS_LAST_YEAR_SQL),
    (q.latest_repo_snapshot, q.LATEST_REPO_SNAPSHOT_SQL),
    (q.peak_download_snapshot, q.PEAK_DOWNLOAD_SNAPSHOT_SQL),
    (q.mart_rows, q.MART_SQL),
    (q.language_summary, q.LANGUAGE_SUMMARY_SQL),
    (q.orphaned_mart_names, q.ORPHANED_MART_NAMES_SQL),
    (q.repo_history_quarantine, q.REPO_HISTORY_QUARANTINE_SQL),
    (q.download_stats_invariant_violations, q.DOWNLOAD_STATS_INVARIANT_VIOLATIONS_SQL),
    (q.library_identity_components, q.LIBRARY_IDENTITY_COMPONENTS_SQL),
    (q.stale_repositories, q.STALE_REPOSITORIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, root), duck(root), sql)
