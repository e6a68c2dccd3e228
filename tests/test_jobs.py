"""Write jobs: staging appends, publishing and refreshes against SQL."""

import os

import pytest

from adoption_mart.plans import download_queries as dq
from adoption_mart.plans import jobs
from adoption_mart.plans import mart_queries as mq
from adoption_mart.plans import repo_queries as rq
from tests.compare import assert_same, duck

CASES = [
    (jobs.repo_ingest, rq.REPO_SNAPSHOT_SQL),
    (jobs.download_ingest, dq.DOWNLOAD_SNAPSHOT_SQL),
    (jobs.repo_ingest_backfill, rq.REPO_SNAPSHOTS_ALL_RUNS_SQL),
    (jobs.download_ingest_backfill, dq.DOWNLOAD_BACKFILL_SQL),
    (jobs.mart_build, mq.MART_SQL),
    (jobs.full_refresh, jobs.FULL_REFRESH_SQL),
    (jobs.full_refresh_restart, jobs.FULL_REFRESH_RESTART_SQL),
    (jobs.mart_full_refresh, jobs.MART_FULL_REFRESH_SQL),
    (jobs.mart_incremental_merge, jobs.MART_INCREMENTAL_MERGE_SQL),
    (jobs.mart_refresh_rollback, mq.MART_SQL),
    (jobs.repo_snapshot_append, jobs.REPO_SNAPSHOT_APPEND_SQL),
    (jobs.download_snapshot_append, jobs.DOWNLOAD_SNAPSHOT_APPEND_SQL),
    (jobs.staging_scan, jobs.STAGING_SCAN_SQL),
    (jobs.empty_batch_skip, jobs.EMPTY_BATCH_SKIP_SQL),
    (jobs.repo_history_compaction, mq.REPO_HISTORY_COMPACTION_SQL),
    (jobs.download_history_compaction, mq.DOWNLOAD_HISTORY_COMPACTION_SQL),
    (jobs.full_refresh_report, jobs.FULL_REFRESH_REPORT_SQL),
    (jobs.historical_mart_replay, jobs.HISTORICAL_MART_REPLAY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, root), duck(root), sql)


def test_restart_skips_committed_append(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    wh = jobs.Warehouse.seeded(spark, root, "restart_check")
    rid = "refresh-1"
    jobs.refresh(wh, root, 24, "2024-06-30", refresh_id=rid, stages=("repo_ingest",))
    assert jobs.completed_stages(wh, rid) == ["repo_ingest"]
    repo_rows = wh.repo_staging.read().count()
    outcomes = jobs.refresh(wh, root, 24, "2024-06-30", refresh_id=rid)
    assert [o.succeeded for o in outcomes] == [True, True, True]
    assert wh.repo_staging.read().count() == repo_rows
    assert jobs.completed_stages(wh, rid) == ["repo_ingest", "download_ingest", "mart_build"]
    published = wh.mart.current_version()
    again = jobs.refresh(wh, root, 24, "2024-06-30", refresh_id=rid)
    assert [o.rows_written for o in again] == [0, 0, 0]
    assert wh.mart.current_version() == published


def test_failed_ingest_still_publishes(spark):
    """A rejected repository run fails its stage; the mart is still built."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    wh = jobs.Warehouse.seeded(spark, root, "failed_ingest_check")
    outcomes = {o.stage: o for o in jobs.refresh(wh, root, 17, "2023-11-30")}
    assert not outcomes["repo_ingest"].succeeded
    assert outcomes["download_ingest"].succeeded and outcomes["mart_build"].succeeded
    assert wh.mart.read().count() == outcomes["mart_build"].rows_written
