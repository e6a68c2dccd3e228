"""Download series, breakdowns and log-quality reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adoption_mart import schemas
from adoption_mart.functions import dates
from adoption_mart.operators import download_series as ds
from adoption_mart.operators import downloads as dl
from adoption_mart.operators.heavy_hitters import heavy_hitters
from adoption_mart.operators.catalog import tracked_packages
from adoption_mart.plans import DEFAULT_AS_OF
from adoption_mart.session import shared_root
from adoption_mart.sources.tables import Tables

# First date of the recorded download log; the rolling series starts here.
SERIES_START = dt.date(2022, 7, 1)


def _events(t: Tables) -> DataFrame:
    return dl.download_events(t.download_log(schemas.DOWNLOAD_LOG_COUNTS))


def download_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Downloads per tracked package and UTC date."""
    t = Tables(spark, root)
    return ds.daily_counts(_events(t), tracked_packages(t.catalog()))


def download_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Downloads per tracked package and calendar month."""
    t = Tables(spark, root)
    return ds.monthly_counts(_events(t), tracked_packages(t.catalog()))


def download_rolling_28d(spark: SparkSession, root: str, start=SERIES_START,
                         end=DEFAULT_AS_OF) -> DataFrame:
    """Trailing four-week (29-date) downloads per tracked package and date."""
    t = Tables(spark, root)
    return ds.rolling_counts(_events(t), tracked_packages(t.catalog()), start, end)


def download_year_over_year(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Last-year downloads against the year before."""
    t = Tables(spark, root)
    return ds.year_over_year(_events(t), tracked_packages(t.catalog()), as_of)


def top_libraries_by_downloads(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                               k: int = 20) -> DataFrame:
    """The top ``k`` tracked libraries by last-year downloads, ties kept."""
    t = Tables(spark, root)
    shared_root(spark)
    # One row per package, read twice by the top-k (border and rows):
    # materialised once so the log is scanned once.
    snap = dl.download_snapshot(_events(t), t.catalog(), as_of).checkpoint()
    return (ds.top_by(snap, "downloads_last_year", k)
            .select("name", "pypi_name", "downloads_last_year", "rank"))


def _breakdown(spark, root, key, key_name, window, as_of, with_share=True):
    t = Tables(spark, root)
    start = dates.month_start(as_of) if window == "month" else dates.year_start(as_of)
    return ds.window_breakdown(t.download_log(), tracked_packages(t.catalog()), key, key_name,
                               start, as_of, with_share)


def version_adoption(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Downloads and share per released version over the last four weeks."""
    return _breakdown(spark, root, F.col("file.version"), "version", "month", as_of)


def installer_share(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Downloads and share per installer over the last four weeks."""
    return _breakdown(spark, root, F.col("details.installer.name"), "installer", "month", as_of)


def download_country_breakdown(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Last-year downloads per country."""
    return _breakdown(spark, root, F.col("country_code"), "country_code", "year", as_of,
                      with_share=False)


def new_package_first_seen(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First download date of every project and its first four weeks."""
    return ds.first_seen(_events(Tables(spark, root)), as_of)


def approx_distinct_versions_by_project(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct version count per project."""
    return ds.distinct_versions(Tables(spark, root).download_log())


def approx_daily_download_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of each tracked package's daily downloads."""
    t = Tables(spark, root)
    return ds.daily_percentiles(_events(t), tracked_packages(t.catalog()))


def case_variant_projects(spark: SparkSession, root: str) -> DataFrame:
    """Log names missing a tracked package only by case or blanks."""
    t = Tables(spark, root)
    return ds.case_variant_projects(_events(t), t.catalog())


def download_log_quality_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Timeless, future-dated and repeated log rows per tracked package."""
    t = Tables(spark, root)
    return ds.quality_report(t.download_log(), tracked_packages(t.catalog()), as_of)


_TRACKED = "file.project IN (SELECT pypi_package FROM library_catalog)"

DOWNLOAD_DAILY_COUNTS_SQL = f"""
SELECT file.project AS pypi_name, CAST(timestamp AS DATE) AS day, count(*) AS downloads
FROM package_downloads WHERE {_TRACKED} AND timestamp IS NOT NULL GROUP BY 1, 2
"""

DOWNLOAD_MONTHLY_COUNTS_SQL = f"""
SELECT file.project AS pypi_name, CAST(date_trunc('month', timestamp) AS DATE) AS month, count(*) AS downloads
FROM package_downloads WHERE {_TRACKED} AND timestamp IS NOT NULL GROUP BY 1, 2
"""

# Every tracked package with rows, every date 2022-07-01..2024-06-30, trailing 29 dates.
DOWNLOAD_ROLLING_28D_SQL = f"""
WITH p AS (SELECT DISTINCT file.project AS pypi_name FROM package_downloads WHERE {_TRACKED}),
d AS ({DOWNLOAD_DAILY_COUNTS_SQL}),
cal AS (SELECT CAST(unnest(generate_series(DATE '2022-07-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT p.pypi_name, cal.day,
  (SELECT CAST(coalesce(sum(d.downloads), 0) AS BIGINT) FROM d WHERE d.pypi_name = p.pypi_name
     AND d.day BETWEEN cal.day - 28 AND cal.day) AS downloads_29d
FROM p, cal
"""

DOWNLOAD_YEAR_OVER_YEAR_SQL = f"""
SELECT pypi_name, last_year, prior_year,
  CASE WHEN prior_year <> 0 THEN last_year / prior_year - 1 END AS growth
FROM (SELECT file.project AS pypi_name,
  count(*) FILTER (WHERE CAST(timestamp AS DATE) BETWEEN DATE '2023-06-30' AND DATE '2024-06-30') AS last_year,
  count(*) FILTER (WHERE CAST(timestamp AS DATE) BETWEEN DATE '2022-06-30' AND DATE '2023-06-29') AS prior_year
  FROM package_downloads WHERE {_TRACKED} GROUP BY 1)
"""

TOP_LIBRARIES_BY_DOWNLOADS_SQL = f"""
SELECT * FROM (
  SELECT n.name, c.pypi_name, c.downloads_last_year,
    CAST(rank() OVER (ORDER BY c.downloads_last_year DESC) AS INTEGER) AS rank
  FROM (SELECT file.project AS pypi_name,
          count(*) FILTER (WHERE CAST(timestamp AS DATE) BETWEEN DATE '2023-06-30' AND DATE '2024-06-30') AS downloads_last_year
        FROM package_downloads WHERE {_TRACKED} GROUP BY 1) c
  LEFT JOIN (SELECT pypi_package, arg_max(name, ord) AS name FROM library_catalog GROUP BY 1) n
    ON n.pypi_package = c.pypi_name)
WHERE rank <= 20
"""


def _breakdown_sql(key: str, alias: str, start: str, share: bool) -> str:
    share_col = (", downloads / sum(downloads) OVER (PARTITION BY pypi_name) AS share" if share else "")
    return f"""
SELECT pypi_name, {alias}, downloads{share_col} FROM (
  SELECT file.project AS pypi_name, {key} AS {alias}, count(*) AS downloads
  FROM package_downloads WHERE {_TRACKED}
    AND CAST(timestamp AS DATE) BETWEEN DATE '{start}' AND DATE '2024-06-30'
  GROUP BY 1, 2)
"""


VERSION_ADOPTION_SQL = _breakdown_sql("file.version", "version", "2024-06-02", True)
INSTALLER_SHARE_SQL = _breakdown_sql("details.installer.name", "installer", "2024-06-02", True)
DOWNLOAD_COUNTRY_BREAKDOWN_SQL = _breakdown_sql("country_code", "country_code", "2023-06-30", False)

NEW_PACKAGE_FIRST_SEEN_SQL = """
WITH d AS (SELECT file.project AS project, CAST(timestamp AS DATE) AS day FROM package_downloads
           WHERE file.project IS NOT NULL AND CAST(timestamp AS DATE) <= DATE '2024-06-30'),
f AS (SELECT project, min(day) AS first_day FROM d GROUP BY 1)
SELECT f.project, f.first_day, count(*) AS first_29d_downloads
FROM f JOIN d ON d.project = f.project AND d.day BETWEEN f.first_day AND f.first_day + 28
GROUP BY 1, 2
"""

# Exact distinct versions; the sketch must agree within its error bound.
EXACT_DISTINCT_VERSIONS_SQL = """
SELECT file.project AS project, count(DISTINCT file.version) AS versions
FROM package_downloads WHERE file.project IS NOT NULL GROUP BY 1
"""

# Daily counts per tracked package; the percentiles are checked by rank.
DAILY_COUNT_LISTS_SQL = f"""
SELECT pypi_name, list(downloads ORDER BY downloads) AS counts FROM ({DOWNLOAD_DAILY_COUNTS_SQL}) GROUP BY 1
"""

CASE_VARIANT_PROJECTS_SQL = """
WITH p AS (SELECT file.project AS project, count(*) AS downloads FROM package_downloads
           WHERE file.project IS NOT NULL GROUP BY 1),
t AS (SELECT DISTINCT pypi_package AS tracked_package FROM library_catalog)
SELECT p.project, t.tracked_package, p.downloads FROM p JOIN t
  ON lower(regexp_replace(p.project, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(t.tracked_package, '^\\s+|\\s+$', '', 'g'))
WHERE p.project <> t.tracked_package
"""

DOWNLOAD_LOG_QUALITY_REPORT_SQL = f"""
SELECT pypi_name, CAST(sum(n) AS BIGINT) AS rows,
  CAST(coalesce(sum(n) FILTER (WHERE timestamp IS NULL), 0) AS BIGINT) AS null_timestamp_rows,
  CAST(coalesce(sum(n) FILTER (WHERE CAST(timestamp AS DATE) > DATE '2024-06-30'), 0) AS BIGINT) AS future_rows,
  CAST(sum(n - 1) AS BIGINT) AS repeated_rows
FROM (SELECT file.project AS pypi_name, timestamp, count(*) AS n
      FROM package_downloads WHERE {_TRACKED}
      GROUP BY timestamp, country_code, file, details, tls_protocol)
GROUP BY 1
"""


def heavy_hitter_projects(spark: SparkSession, root: str) -> DataFrame:
    """Projects holding at least 1% of all downloads (bounded-memory pass)."""
    return heavy_hitters(_events(Tables(spark, root)))


# Exact per-project counts and the total, to check the heavy-hitter bounds.
PROJECT_COUNTS_SQL = """
SELECT file.project AS project, count(*) AS n, sum(count(*)) OVER () AS total
FROM package_downloads WHERE file.project IS NOT NULL GROUP BY 1
"""


def python_version_share(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Downloads and share per Python minor version (``3.11`` from
    ``3.11.9``; NULL when unknown) over the last four weeks, per tracked
    package, to plan which interpreter versions to keep supporting."""
    minor = F.regexp_extract(F.col("details.python"), r"^(\d+\.\d+)", 1)
    key = F.when(minor != "", minor)
    return _breakdown(spark, root, key, "python_minor", "month", as_of)


PYTHON_VERSION_SHARE_SQL = _breakdown_sql(
    "CASE WHEN regexp_extract(details.python, '^(\\d+\\.\\d+)', 1) <> '' "
    "THEN regexp_extract(details.python, '^(\\d+\\.\\d+)', 1) END",
    "python_minor", "2024-06-02", True)


def release_adoption_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from each version's first download to the first day it takes
    half of its package's daily downloads, per tracked package."""
    t = Tables(spark, root)
    return ds.release_adoption_lag(t.download_log(), tracked_packages(t.catalog()))


RELEASE_ADOPTION_LAG_SQL = f"""
WITH v AS (SELECT file.project AS pypi_name, file.version AS version, CAST(timestamp AS DATE) AS day, count(*) AS n
           FROM package_downloads WHERE {_TRACKED} AND timestamp IS NOT NULL AND file.version IS NOT NULL
           GROUP BY 1, 2, 3),
t AS (SELECT pypi_name, day, sum(n) AS total FROM v GROUP BY 1, 2),
f AS (SELECT pypi_name, version, min(day) AS first_day FROM v GROUP BY 1, 2),
k AS (SELECT v.pypi_name, v.version, min(v.day) AS takeover_day FROM v JOIN t USING (pypi_name, day)
      WHERE v.n >= t.total * 0.5 GROUP BY 1, 2)
SELECT f.pypi_name, f.version, f.first_day, k.takeover_day,
       CAST(date_diff('day', f.first_day, k.takeover_day) AS INTEGER) AS lag_days
FROM f LEFT JOIN k USING (pypi_name, version)
"""


def version_support_tail(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                         coverage: float = 0.9) -> DataFrame:
    """Per tracked package: how many of its most-downloaded versions it
    takes to cover ``coverage`` of its last-four-week downloads, to size
    how many releases need support."""
    counts = _breakdown(spark, root, F.col("file.version"), "version", "month", as_of,
                        with_share=False)
    w = Window.partitionBy("pypi_name").orderBy(F.desc("downloads"), F.asc_nulls_last("version"))
    ranked = counts.select(
        "pypi_name", "downloads",
        F.sum("downloads").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running"),
        F.sum("downloads").over(Window.partitionBy("pypi_name")).alias("total"),
        F.row_number().over(w).alias("position"))
    return (ranked.groupBy("pypi_name")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min(F.when(F.col("running") >= F.col("total") * coverage, F.col("position")))
                 .cast("bigint").alias("versions_for_coverage"),
                 F.max("total").cast("bigint").alias("downloads")))


VERSION_SUPPORT_TAIL_SQL = f"""
WITH c AS ({_breakdown_sql("file.version", "version", "2024-06-02", False)}),
r AS (SELECT pypi_name, downloads,
        sum(downloads) OVER (PARTITION BY pypi_name ORDER BY downloads DESC, version ASC NULLS LAST
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
        sum(downloads) OVER (PARTITION BY pypi_name) AS total,
        row_number() OVER (PARTITION BY pypi_name ORDER BY downloads DESC, version ASC NULLS LAST) AS position
      FROM c)
SELECT pypi_name, count(*) AS versions,
       CAST(min(CASE WHEN running >= total * 0.9 THEN position END) AS BIGINT) AS versions_for_coverage,
       CAST(max(total) AS BIGINT) AS downloads
FROM r GROUP BY pypi_name
"""
