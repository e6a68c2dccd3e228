"""Tables reached by name: refreshes, deliveries of the log and their plans."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from adoption_mart.plans import jobs
from adoption_mart.plans import named_jobs as nj
from adoption_mart.sources.tables import Tables
from tests.compare import assert_same, duck, spark_rows
from tests.test_fetch import Api


def plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(mode="formatted")
    return text.getvalue()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_named_refresh_matches_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(nj.named_table_refresh(spark, root), duck(root), nj.NAMED_TABLE_REFRESH_SQL)


def test_the_name_shows_one_whole_mart_at_a_time(spark, sf001):
    wh = nj.NamedWarehouse.new(spark, "one_at_a_time")
    wh.load(Tables(spark, sf001))
    by_name = f"SELECT * FROM {wh.schema}.tech_metrics"
    wh.publish_mart("first")
    first = spark_rows(spark.sql(by_name))
    assert first == spark_rows(wh.build_mart()) and wh.mart.has_batch("first")
    with pytest.raises(Exception):
        wh.mart.replace(wh.build_mart().withColumn("name", F.raise_error(F.lit("made-up failure"))))
    assert spark_rows(spark.sql(by_name)) == first
    wh.mart.replace(wh.build_mart().limit(3), "second")
    assert spark.sql(by_name).count() == 3 and not wh.mart.has_batch("first")


def test_mart_is_built_without_shuffling_the_histories(spark, sf001):
    wh = nj.NamedWarehouse.new(spark, "bucketed")
    wh.load(Tables(spark, sf001))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(nj.snapshots.build_mart(wh.repo_staging.read(), wh.download_staging.read(), bucketed=True))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SelectedBucketsCount: 16 out of 16" in text and "Exchange" not in text


def test_log_counts_once_and_skips_other_days(spark, sf001):
    log_rows = Tables(spark, sf001).download_log()
    log = nj.NamedWarehouse.new(spark, "log").log
    old, new = log_rows.where("timestamp < '2024-01-01'"), log_rows.where("timestamp is null or timestamp >= '2024-01-01'")
    assert log.add(old, "old") == old.count()
    assert log.add(new, "new") == new.count() and log.add(new, "new") == 0
    catalog = Tables(spark, sf001).catalog()
    recount = jobs.download_batch(Tables(spark, sf001), "2024-06-30")
    assert spark_rows(log.snapshot(catalog, "2024-06-30")) == spark_rows(recount)
    week = log.between("2024-03-01", "2024-03-07")
    assert "PartitionFilters: [isnotnull(day" in plan(week)
    read = {r[0] for r in week.select(F.regexp_extract(F.input_file_name(), "day=([^/]+)", 1)).distinct().collect()}
    assert read <= {f"2024-03-0{n}" for n in range(1, 8)}
    assert week.count() == log_rows.where(F.to_date("timestamp").between("2024-03-01", "2024-03-07")).count()


class BadBody(Api):
    """One made-up answer that is cut off."""

    def get(self, url, run_id):
        status, body = super().get(url, run_id)
        return status, '{"size": ' if url.endswith("/b") else body


def test_live_run_is_appended_whole_or_not_at_all(spark, tmp_path):
    wh = jobs.Warehouse(spark, str(tmp_path / "warehouse"))
    entries = ",".join(f'{{"name":"{n}","github_owner":"o","github_repo":"{n}","pypi_package":"p"}}' for n in "abc")
    good, bad = tmp_path / "good.json", tmp_path / "bad.json"
    good.write_text(f'{{"libraries":[{entries}]}}')
    bad.write_text('{"libraries":[{"name":"x"}]}')

    def run(file, api, run_id):
        return nj.ingest_live_run(wh, str(file), api, run_id, str(tmp_path / "answers"))

    assert not run(good, BadBody(tmp_path), 1).succeeded
    assert not run(good, Api(tmp_path, down=["o/c"]), 2).succeeded
    assert not run(bad, Api(tmp_path), 3).succeeded
    assert wh.repo_staging.read().count() == 0
    calls = len(Api(tmp_path).calls())
    outcome = run(good, Api(tmp_path), 2)
    assert outcome.succeeded and outcome.rows_written == 3
    assert len(Api(tmp_path).calls()) == calls + 3
    assert run(good, Api(tmp_path), 2).rows_written == 0 and wh.repo_staging.read().count() == 3
    assert {(r.name, r.size_kb, r.total_commits) for r in wh.repo_staging.read().collect()} == {(n, 3, 0) for n in "abc"}
