"""Plan shape and algebraic properties of the download counts."""

import contextlib
import io
import os

from pyspark.sql import functions as F

from adoption_mart import schemas
from adoption_mart.operators import downloads as dl
from adoption_mart.plans import download_queries as dq
from adoption_mart.sources.tables import Tables
from tests.compare import spark_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_snapshot_scans_the_log_once_with_two_fields(spark):
    plan = _plan(dq.download_snapshot(spark, _root()))
    scans = [line for line in plan.splitlines() if line.startswith("Location:") and "package_downloads" in line]
    assert len(scans) == 1
    assert "ReadSchema: struct<timestamp:timestamp,file:struct<project:string>>" in plan
    assert "PushedFilters: [In(file.project," in plan
    assert not any(node in plan for node in PYTHON_NODES)
    # The small catalog is an IN-list filter on the scan; partial
    # aggregation runs before the shuffle.
    assert "partial_count" in plan
    assert "In(file.project" in plan or "INSET" in plan.upper()
    assert "LeftSemi" not in plan


def test_breakdowns_prune_the_nested_record(spark):
    from adoption_mart.plans import series_queries as sq
    plan = _plan(sq.installer_share(spark, _root()))
    assert "ReadSchema: struct<timestamp:timestamp,file:struct<project:string>,details:struct<installer:struct<name:string>>>" in plan


def test_responses_are_reduced_in_one_scan(spark):
    """What is shuffled for the repository rows comes from stored, reduced entries."""
    from adoption_mart.plans import repo_queries as rq
    plan = _plan(rq.repo_snapshots_all_runs(spark, _root()))
    assert "api_responses" not in plan and "run-entries" in plan
    assert "body" not in _plan(rq.endpoint_assemble(spark, _root()))


def test_counts_obey_month_le_year_le_alltime(spark):
    rows = dq.download_snapshot(spark, _root()).collect()
    assert rows
    for r in rows:
        assert 0 <= r.downloads_last_month <= r.downloads_last_year <= r.total_downloads_alltime


def test_counts_do_not_depend_on_partitioning(spark):
    t = Tables(spark, _root())
    events = dl.download_events(t.download_log(schemas.DOWNLOAD_LOG_COUNTS))
    base = sorted(dl.download_snapshot(events, t.catalog(), "2024-06-30").collect())
    shuffled = events.repartition(7, F.rand(seed=11))
    assert sorted(dl.download_snapshot(shuffled, t.catalog(), "2024-06-30").collect()) == base
    merged = events.coalesce(1)
    assert sorted(dl.download_snapshot(merged, t.catalog(), "2024-06-30").collect()) == base


def test_every_catalog_size_path_gives_the_same_counts(spark):
    """IN-list, broadcast semi-join and aggregate-first agree."""
    t = Tables(spark, _root())
    events = dl.download_events(t.download_log(schemas.DOWNLOAD_LOG_COUNTS))
    from adoption_mart.operators.catalog import tracked_packages
    aggs = dl.window_counts("2024-06-30")
    pk = tracked_packages(t.catalog())
    inlist = sorted(dl.tracked_aggregate(events, pk, [], aggs).collect())
    broadcast = dl.tracked_aggregate(events, pk, [], aggs, inlist_limit=0)
    shuffled = dl.tracked_aggregate(events, pk, [], aggs, inlist_limit=0, broadcast_limit=0)
    assert "BroadcastHashJoin LeftSemi" in _plan(broadcast)
    assert sorted(broadcast.collect()) == inlist
    assert sorted(shuffled.collect()) == inlist
    rows = spark_rows(dl.only_tracked(events, pk))
    assert spark_rows(dl.only_tracked(events, pk, inlist_limit=0)) == rows
    assert spark_rows(dl.only_tracked(events, pk, inlist_limit=0, broadcast_limit=0)) == rows
