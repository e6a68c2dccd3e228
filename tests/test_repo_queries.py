"""Response reductions against plain SQL over the same tables."""

import os

import pytest

from adoption_mart.plans import repo_queries as q
from tests.compare import assert_same, duck

CASES = [
    (q.response_archive_dedup, q.RESPONSE_ARCHIVE_DEDUP_SQL),
    (q.failed_repo_calls, q.FAILED_REPO_CALLS_SQL),
    (q.repo_payload_flatten, q.REPO_PAYLOAD_FLATTEN_SQL),
    (q.contributor_stats, q.CONTRIBUTOR_STATS_SQL),
    (q.commit_activity_stats, q.COMMIT_ACTIVITY_STATS_SQL),
    (q.endpoint_assemble, q.ENDPOINT_ASSEMBLE_SQL),
    (q.endpoint_urls, q.ENDPOINT_URLS_SQL),
    (q.response_body_validation, q.RESPONSE_BODY_VALIDATION_SQL),
    (q.weekly_commit_series, q.WEEKLY_COMMIT_SERIES_SQL),
    (q.top_contributor_share, q.TOP_CONTRIBUTOR_SHARE_SQL),
    (q.repo_metric_deltas, q.REPO_METRIC_DELTAS_SQL),
    (q.repo_snapshot, q.REPO_SNAPSHOT_SQL),
    (q.repo_snapshots_all_runs, q.REPO_SNAPSHOTS_ALL_RUNS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = query(spark, root)
    if query is q.repo_snapshots_all_runs:
        df = df.drop("run_id")
    assert_same(df, duck(root), sql)
