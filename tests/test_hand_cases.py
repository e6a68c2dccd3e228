"""Hand-worked cases for the rules the pipeline must keep, on small rows
built here (all values made up for the tests)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adoption_mart import schemas
from adoption_mart.functions import json as J
from adoption_mart.operators import downloads as dl
from adoption_mart.operators import repos, snapshots
from adoption_mart.sinks.tables import VersionedTable

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def _responses(spark, rows):
    full = [(i + 1, 1, ord_, ep, f"u{i}", status, body, T0) for i, (ord_, ep, status, body) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.API_RESPONSES)


def test_repo_payload_defaults(spark):
    df = _responses(spark, [
        (1, "repo", 200, '{"stargazers_count":10,"size":512,"language":"Python"}'),
        (2, "repo", 200, "{}"),
        (3, "repo", 200, '{"stargazers_count":null,"created_at":"2020-01-02T03:04:05.250Z"}'),
        (4, "repo", 404, '{"message":"Not Found"}'),
        (5, "repo", 200, "oops"),
    ])
    got = {r.ord: r for r in repos.flatten_repo(df).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].stars, got[1].size_kb, got[1].forks, got[1].language, got[1].created_at) == (10, 512, 0, "Python", None)
    assert (got[2].stars, got[2].watchers, got[2].open_issues, got[2].language) == (0, 0, 0, None)
    assert got[3].stars is None and got[3].forks == 0
    assert got[3].created_at == dt.datetime(2020, 1, 2, 3, 4, 5, 250000)


def test_repeated_keys_and_trailing_text(spark):
    df = _responses(spark, [
        (1, "repo", 200, '{"stargazers_count":1,"stargazers_count":2}'),
        (2, "repo", 200, '{"stargazers_count":3} trailing'),
    ])
    assert [(r.ord, r.stars) for r in repos.flatten_repo(df).collect()] == [(1, 2)]


def test_statistics_reductions(spark):
    df = _responses(spark, [
        (1, "contributors", 200, '[{"total":5},{"total":3},{}]'),
        (2, "contributors", 200, "[]"),
        (3, "contributors", 200, "{}"),
        (4, "contributors", 202, "{}"),
        (1, "commit_activity", 200, '[{"total":1},{"total":2},{"total":3},{"total":4},{"total":5},{"total":6}]'),
        (2, "commit_activity", 200, '[{"total":1},{"total":2},{"total":3}]'),
        (3, "commit_activity", 200, "{}"),
        (4, "commit_activity", 204, None),
    ])
    c = {r.ord: (r.total_contributors, r.total_commits) for r in repos.contributor_stats(df).collect()}
    assert c == {1: (3, 8), 2: (0, 0), 3: (0, 0), 4: (None, None)}
    a = {r.ord: (r.commits_last_year, r.commits_last_month) for r in repos.activity_stats(df).collect()}
    assert a == {1: (21, 18), 2: (6, 6), 3: (0, 0), 4: (None, None)}


def test_unparsable_body_rejects_run(spark):
    df = _responses(spark, [(1, "repo", 200, '{"stargazers_count": 1}'), (2, "repo", 200, '{"cut": ')])
    catalog = spark.createDataFrame([(1, "A", "o", "a", "a", None), (2, "B", "o", "b", "b", None)],
                                    schemas.CATALOG)
    assert repos.repo_snapshot_rows(repos.run_entries(df), catalog).count() == 0


def test_download_windows_on_a_leap_day(spark):
    ts = [("alpha", dt.datetime(2024, 2, 29, 23, 59, 59)), ("alpha", dt.datetime(2024, 2, 1)),
          ("alpha", dt.datetime(2024, 1, 31, 23, 59, 59)), ("alpha", dt.datetime(2023, 2, 28)),
          ("alpha", dt.datetime(2023, 2, 27, 23, 59, 59)), ("alpha", dt.datetime(2024, 3, 1)),
          ("alpha", None), ("beta", dt.datetime(2020, 1, 1)),
          ("Alpha", dt.datetime(2024, 2, 15)), ("other", dt.datetime(2024, 2, 15)),
          (None, dt.datetime(2024, 2, 15))]
    events = spark.createDataFrame(ts, "pypi_name string, timestamp timestamp")
    catalog = spark.createDataFrame([(1, "A", "o", "a", "alpha", None), (2, "B", "o", "b", "beta", None),
                                     (3, "G", "o", "g", "gamma", None), (4, "A2", "o", "a2", "alpha", None)],
                                    schemas.CATALOG)
    snap = {r.pypi_name: r for r in dl.download_snapshot(events, catalog, "2024-02-29").collect()}
    assert set(snap) == {"alpha", "beta"}
    alpha = snap["alpha"]
    assert (alpha.total_downloads_alltime, alpha.downloads_last_month, alpha.downloads_last_year) == (7, 2, 4)
    assert alpha.name == "A2"
    beta = snap["beta"]
    assert (beta.total_downloads_alltime, beta.downloads_last_month, beta.downloads_last_year) == (1, 0, 0)


def test_snapshot_selection_ties_and_nulls(spark):
    t1, t2 = dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1)
    repo_rows = [("A", t1, 10), ("A", t2, 12), ("B", t2, 20), ("B", t2, 21), ("C", t2, 30),
                 ("D", None, 40), (None, t2, 50)]
    repo = spark.createDataFrame(
        [(n, "o", "r", s, 0, 0, 0, None, 0, None, None, c, None, None, None, None) for n, c, s in repo_rows],
        schemas.REPO_STAGING)
    dl_rows = [("A", 1000, 500), ("A", 1100, 450), ("B", 70, 7), ("B", 71, 7), ("E", 9, 9), (None, 1, 1)]
    downloads = spark.createDataFrame([(n, "p", a, 0, y) for n, a, y in dl_rows], schemas.DOWNLOAD_STAGING)
    mart = snapshots.build_mart(repo, downloads)
    got = sorted((r.name, r.stars, r.total_downloads_alltime, r.downloads_last_year) for r in mart.collect())
    assert got == [("A", 12, 1000, 500), ("B", 20, 70, 7), ("B", 20, 71, 7), ("B", 21, 70, 7),
                   ("B", 21, 71, 7), ("C", 30, None, None)]


def test_staging_and_publish_semantics(spark, tmp_path):
    rows = spark.createDataFrame([("a", "p", 1, 1, 1), ("b", "q", 2, 2, 2), ("c", "r", 3, 3, 3)],
                                 schemas.DOWNLOAD_STAGING)
    staging = VersionedTable(spark, str(tmp_path / "staging"), schemas.DOWNLOAD_STAGING)
    assert staging.read().count() == 0
    assert staging.read().schema == schemas.DOWNLOAD_STAGING
    assert staging.append(rows).rows_written == 3
    assert staging.append(rows).rows_written == 3
    assert staging.read().count() == 6
    batches = len(staging.committed_batches())
    assert staging.append(rows.limit(0)).rows_written == 0
    assert len(staging.committed_batches()) == batches
    assert staging.append(rows, batch_id="x").rows_written == 3
    assert staging.append(rows, batch_id="x").skipped
    assert staging.read().count() == 9

    mart = VersionedTable(spark, str(tmp_path / "mart"), schemas.DOWNLOAD_STAGING)
    assert mart.replace(rows).rows_written == 3
    five = rows.unionByName(rows.limit(2))
    assert mart.replace(five).rows_written == 5
    assert mart.read().count() == 5
    failing = rows.withColumn("name", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        mart.replace(failing)
    assert mart.read().count() == 5
    assert mart.replace(rows.limit(0)).rows_written == 0
    assert mart.read().count() == 0


def test_write_order(spark):
    from adoption_mart.plans import download_queries, mart_queries
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    names = [r.pypi_name for r in download_queries.download_snapshot(spark, root).collect()]
    assert names == sorted(names)
    mart = [r.name for r in mart_queries.mart_rows(spark, root).collect()]
    assert mart == sorted(mart)


def test_many_batches_in_one_write(spark, tmp_path):
    rows = spark.createDataFrame(
        [("a", "p", 1, 1, 1, 1), ("b", "q", 2, 2, 2, 1), ("c", "r", 3, 3, 3, 2)],
        "name string, pypi_name string, total_downloads_alltime bigint, "
        "downloads_last_month bigint, downloads_last_year bigint, run_id bigint")
    table = VersionedTable(spark, str(tmp_path / "t"), schemas.DOWNLOAD_STAGING)
    batch = F.format_string("run-%06d", F.col("run_id"))
    assert table.append_batches(rows, batch) == {"run-000001": 2, "run-000002": 1}
    assert table.batch_ids() == {"run-000001", "run-000002"}
    assert table.read().count() == 3
    # A restart appends only batches not committed yet.
    more = rows.unionByName(spark.createDataFrame([("d", "s", 4, 4, 4, 3)], rows.schema))
    assert table.append_batches(more, batch) == {"run-000001": 0, "run-000002": 0, "run-000003": 1}
    assert table.read().count() == 4
    assert table.append(rows.drop("run_id"), batch_id="run-000003").skipped


def test_identity_components_follow_chains(spark):
    from adoption_mart.operators.catalog import identity_components
    # Made-up entries: 1-2 share a name, 2-3 a package, 3-4 a repository,
    # 5 stands alone, 6-7 share a package.
    rows = [(1, "A", "o1", "r1", "p1", None), (2, "A", "o2", "r2", "p2", None),
            (3, "C", "o3", "r3", "p2", None), (4, "D", "o3", "r3", "p4", None),
            (5, "E", "o5", "r5", "p5", None), (6, "F", "o6", "r6", "p6", None),
            (7, "G", "o7", "r7", "p6", None)]
    catalog = spark.createDataFrame(rows, schemas.CATALOG)
    got = {r.ord: (r.component_ord, r.component_size) for r in identity_components(catalog).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 2), 7: (6, 2)}


def test_quarantine_reasons_in_order(spark):
    from adoption_mart.operators import quality
    t1, t2 = dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1)
    base = ("o", "r", 1, 1, 1, 1, None, 1, t1, t2, t2, 1, 1, 1, 1)

    def row(name, **kw):
        values = dict(zip(schemas.REPO_STAGING_COLUMNS, (name,) + base))
        values.update(kw)
        return tuple(values[c] for c in schemas.REPO_STAGING_COLUMNS)

    rows = [row(None), row("A", collected_at=None), row("B\t"), row(" C"), row("D", forks=-1),
            row("E", created_at=t2, updated_at=t1), row("F"), row("G", total_commits=None)]
    history = spark.createDataFrame(rows, schemas.REPO_STAGING)
    bad, good = quality.split_repo_history(history)
    reasons = {r.name: r.reason for r in bad.collect()}
    assert reasons == {None: "null_name", "A": "null_collected_at", "B\t": "blank_padded_name",
                       " C": "blank_padded_name", "D": "negative_count", "E": "updated_before_created"}
    assert sorted(r.name for r in good.collect()) == ["F", "G"]


def test_star_deltas_skip_runs_without_a_count(spark):
    bodies = ['{"stargazers_count":10}', "{}", '{"stargazers_count":12}', '{"stargazers_count":null}']
    rows = [(i, i, 1, "repo", "u", 200, body, T0) for i, body in enumerate(bodies, 1)]
    got = repos.repo_metric_deltas(spark.createDataFrame(rows, schemas.API_RESPONSES)).collect()
    assert sorted((r.run_id, r.stars, r.stars_delta) for r in got) == [(1, 10, None), (3, 12, 2)]


def test_json_validity(spark):
    valid = ['{"a":1}', " [1,2] ", '{"a":1,"a":2}', "[]", "null", '"x"', "3"]
    invalid = ['{"a":1} trailing', '{"libraries":[]} junk', "", " ", '{"a":', "[1],[2]", '{"a":1},"b":2', "oops", None]
    df = spark.createDataFrame([(b,) for b in valid + invalid], "body string")
    assert [r[0] for r in df.select(J.is_valid_json("body")).collect()] == [True] * len(valid) + [False] * len(invalid)


def test_retry_after_a_failed_first_append_keeps_the_base(spark, tmp_path):
    schema = "id int"
    spark.range(2).selectExpr("cast(id as int) id").write.parquet(str(tmp_path / "base"))
    struct = spark.createDataFrame([], schema).schema
    table = VersionedTable(spark, str(tmp_path / "t"), struct, [str(tmp_path / "base")])
    # What a write that broke off leaves: a version that was never shown.
    (tmp_path / "t" / "v00000001" / "batch=a").mkdir(parents=True)
    table.append(spark.createDataFrame([(7,)], schema), batch_id="a")
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 7]
    # Compacted, then the same batch arrives again.
    table.replace(table.read().distinct().checkpoint())
    assert table.append(spark.createDataFrame([(7,)], schema), batch_id="a").skipped
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 7]
