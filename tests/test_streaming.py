"""Streaming jobs equal their batch counterparts, also when the input
arrives in several files, out of order, and the job is restarted."""

import os
import random

import pytest
from pyspark.sql import functions as F

from adoption_mart import schemas
from adoption_mart.operators.downloads import download_events, download_snapshot
from adoption_mart.plans import download_queries as dq
from adoption_mart.plans import repo_queries as rq
from adoption_mart.plans import series_queries as sq
from adoption_mart.plans import streaming_queries as q
from adoption_mart.sources.tables import Tables
from adoption_mart.streaming import downloads as sd
from adoption_mart.streaming.responses import ResponseIngest
from tests.compare import assert_same, duck, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (q.download_counts_streaming, dq.DOWNLOAD_SNAPSHOT_SQL),
    (q.download_daily_counts_streaming, sq.DOWNLOAD_DAILY_COUNTS_SQL),
    (q.response_stream_ingest, rq.REPO_SNAPSHOTS_ALL_RUNS_SQL),
], ids=["download_counts_streaming", "download_daily_counts_streaming", "response_stream_ingest"])
def test_matches_sql(spark, scale, query, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, root), duck(root), sql)


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in shuffled row order."""
    for i, chunk in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        chunk.coalesce(1).write.parquet(f"{folder}/part{i}")


def test_downloads_restart_and_late_rows(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = Tables(spark, root)
    log = t.download_log(schemas.DOWNLOAD_LOG_COUNTS)
    src = str(tmp_path / "log")
    first, second = log.randomSplit([0.5, 0.5], seed=3)
    _split(spark, first, f"{src}/a", 3)
    delta_root, ckpt = str(tmp_path / "delta"), str(tmp_path / "ckpt")
    sd.run_daily_counts(spark, f"{src}/*/*", delta_root, ckpt, file_glob="*.parquet", max_files_per_trigger=1)
    # More rows (older dates included) arrive after a stop; the job resumes.
    _split(spark, second, f"{src}/b", 2)
    delta = sd.run_daily_counts(spark, f"{src}/*/*", delta_root, ckpt, file_glob="*.parquet",
                                max_files_per_trigger=1)
    assert_same(sd.current_snapshot(delta, t.catalog(), "2024-06-30"), duck(root), dq.DOWNLOAD_SNAPSHOT_SQL)
    sd.compact_deltas(delta)
    assert_same(sd.current_snapshot(delta, t.catalog(), "2024-06-30"), duck(root), dq.DOWNLOAD_SNAPSHOT_SQL)
    # The same counts serve another date and a changed catalog.
    renamed = t.catalog().withColumn("name", F.concat(F.lit("new "), "name"))
    assert spark_rows(sd.current_snapshot(delta, renamed, "2023-03-31")) == spark_rows(
        download_snapshot(download_events(log), renamed, "2023-03-31"))


def test_responses_split_with_copies(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    responses = Tables(spark, root).responses()
    src = str(tmp_path / "responses")
    runs = sorted(r[0] for r in responses.select("run_id").distinct().collect())
    for i, lo in enumerate(range(0, len(runs), 5)):
        part = responses.where(responses.run_id.isin(runs[lo:lo + 5]))
        part.coalesce(1).write.parquet(f"{src}/p{i:03d}")
    # Copies of earlier rows arrive again in a later file.
    responses.sample(0.2, seed=1).coalesce(1).write.parquet(f"{src}/p999")
    ingest = ResponseIngest(spark, str(tmp_path / "wh"), Tables(spark, root).catalog())
    ingest.run(f"{src}/*", file_glob="*.parquet", max_files_per_trigger=1)
    assert_same(ingest.staging.read(), duck(root), rq.REPO_SNAPSHOTS_ALL_RUNS_SQL)


def test_run_with_a_lost_call(spark, tmp_path):
    tables = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    first = tables.responses().where("run_id = 1")
    lost = first.where("endpoint = 'contributors'").agg({"ord": "min"}).first()[0]
    src = str(tmp_path / "responses")
    first.where(f"endpoint <> 'contributors' or ord <> {lost}").coalesce(1).write.parquet(src)
    ingest = ResponseIngest(spark, str(tmp_path / "wh"), tables.catalog())
    ingest.run(src, file_glob="*.parquet")
    assert ingest.staging.batch_ids() == set()
    (run_id, rows), = ingest.stage_runs([1])
    assert run_id == 1 and rows == ingest.staging.read().count() > 0
    assert ingest.stage_runs([1]) == []


def test_daily_counts_take_late_rows(spark, tmp_path):
    """Rows for days already counted arrive later; their days are updated."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = Tables(spark, root)
    log = t.download_log(schemas.DOWNLOAD_LOG_COUNTS)
    src = str(tmp_path / "log")
    recent, older = log.where("timestamp >= '2024-01-01'"), log.where("timestamp < '2024-01-01' OR timestamp IS NULL")
    _split(spark, recent, f"{src}/a", 2)
    delta_root, ckpt = str(tmp_path / "daily"), str(tmp_path / "ckpt")
    sd.run_daily_counts(spark, f"{src}/*/*", delta_root, ckpt, file_glob="*.parquet")
    _split(spark, older, f"{src}/b", 2)
    delta = sd.run_daily_counts(spark, f"{src}/*/*", delta_root, ckpt, file_glob="*.parquet")
    assert_same(sd.current_daily(delta, t.catalog()), duck(root), sq.DOWNLOAD_DAILY_COUNTS_SQL)
