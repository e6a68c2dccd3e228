"""Download series and breakdowns against plain SQL; sketches against
exact values within their stated error."""

import math
import os

import pytest

from adoption_mart.operators.download_series import quality_report
from adoption_mart.plans import series_queries as q
from tests.compare import assert_same, duck

CASES = [
    (q.download_daily_counts, q.DOWNLOAD_DAILY_COUNTS_SQL),
    (q.download_monthly_counts, q.DOWNLOAD_MONTHLY_COUNTS_SQL),
    (q.download_rolling_28d, q.DOWNLOAD_ROLLING_28D_SQL),
    (q.download_year_over_year, q.DOWNLOAD_YEAR_OVER_YEAR_SQL),
    (q.top_libraries_by_downloads, q.TOP_LIBRARIES_BY_DOWNLOADS_SQL),
    (q.version_adoption, q.VERSION_ADOPTION_SQL),
    (q.installer_share, q.INSTALLER_SHARE_SQL),
    (q.python_version_share, q.PYTHON_VERSION_SHARE_SQL),
    (q.release_adoption_lag, q.RELEASE_ADOPTION_LAG_SQL),
    (q.version_support_tail, q.VERSION_SUPPORT_TAIL_SQL),
    (q.download_country_breakdown, q.DOWNLOAD_COUNTRY_BREAKDOWN_SQL),
    (q.new_package_first_seen, q.NEW_PACKAGE_FIRST_SEEN_SQL),
    (q.case_variant_projects, q.CASE_VARIANT_PROJECTS_SQL),
    (q.download_log_quality_report, q.DOWNLOAD_LOG_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, root), duck(root), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_versions_within_bound(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = dict(duck(root).execute(q.EXACT_DISTINCT_VERSIONS_SQL).fetchall())
    got = {r.project: r.versions_estimate for r in q.approx_distinct_versions_by_project(spark, root).collect()}
    assert set(got) == set(exact)
    for project, n in exact.items():
        if n < 10:
            assert got[project] == n, project
        else:
            assert abs(got[project] - n) <= 0.05 * n, project


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_by_rank(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    lists = dict(duck(root).execute(q.DAILY_COUNT_LISTS_SQL).fetchall())
    rows = q.approx_daily_download_percentiles(spark, root).collect()
    assert {r.pypi_name for r in rows} == set(lists)
    for r in rows:
        counts = lists[r.pypi_name]
        n = len(counts)
        assert r.days == n
        slack = max(1, math.ceil(0.01 * n))
        for qv, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, c in enumerate(counts) if c == got]
            assert ranks, (r.pypi_name, qv, got)
            assert any(abs(k - qv * n) <= slack for k in ranks), (r.pypi_name, qv, got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = {p: (n, t) for p, n, t in duck(root).execute(q.PROJECT_COUNTS_SQL).fetchall()}
    total = next(iter(exact.values()))[1]
    got = {r.project: r.downloads_estimate for r in q.heavy_hitter_projects(spark, root).collect()}
    for project, (n, _) in exact.items():
        if n >= 0.01 * total:
            assert project in got, project
        if project in got:
            assert n >= 0.009 * total
            assert n - 0.001 * total <= got[project] <= n
    assert "tablewright" in got


def test_heavy_hitters_small_summary(spark):
    """With very few counters the estimates still stay within the bound."""
    from adoption_mart.operators.heavy_hitters import heavy_hitters
    # Made-up project names: one hot project, a long tail and NULLs.
    rows = [("hot",)] * 400 + [(f"p{i % 150}",) for i in range(600)] + [(None,)] * 7
    df = spark.createDataFrame(rows, "pypi_name string").repartition(3)
    got = {r.project: r.downloads_estimate for r in heavy_hitters(df, share=0.2, error=0.05).collect()}
    assert set(got) == {"hot"}
    assert 400 - 0.05 * 1000 <= got["hot"] <= 400


def test_repeats_are_equal_in_every_nested_field(spark):
    """Made-up rows that differ only in which field of a struct holds the value, or in a struct without values."""
    files = ["'a', cast(null as string)", "cast(null as string), 'a'", "'a', cast(null as string)"]
    log = spark.sql(" union all ".join(
        f"select timestamp'2024-07-01 00:00:00' as timestamp, struct('p' as project, {file}) as file, {details} as details"
        for file in files for details in ("struct(cast(null as string) as x)", "cast(null as struct<x: string>)")))
    packages = spark.createDataFrame([("p",)], "pypi_name string")
    report = quality_report(log, packages, "2024-06-30").first()
    assert tuple(report) == ("p", 6, 0, 6, 2)
