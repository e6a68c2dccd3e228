"""Queries over the download log and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoption_mart import schemas
from adoption_mart.functions.dates import event_date
from adoption_mart.operators import catalog as cat_ops
from adoption_mart.operators import downloads as dl
from adoption_mart.plans import DEFAULT_AS_OF
from adoption_mart.sources.tables import Tables


def _events(t: Tables) -> DataFrame:
    return dl.download_events(t.download_log(schemas.DOWNLOAD_LOG_COUNTS))


def download_log_scan(spark: SparkSession, root: str) -> DataFrame:
    """Package name and time of every log row; reads only those two fields."""
    return _events(Tables(spark, root))


def tracked_package_filter(spark: SparkSession, root: str) -> DataFrame:
    """Log rows (name and time) of the packages the catalog tracks."""
    t = Tables(spark, root)
    return dl.only_tracked(_events(t), cat_ops.tracked_packages(t.catalog()))


def package_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Display name each tracked package is reported under."""
    return cat_ops.package_name_lookup(Tables(spark, root).catalog())


def shared_package_entries(spark: SparkSession, root: str) -> DataFrame:
    """Packages listed by several catalog entries and the winning entry."""
    return cat_ops.shared_package_entries(Tables(spark, root).catalog())


def _counts(spark, root, as_of) -> DataFrame:
    t = Tables(spark, root)
    return dl.download_counts(_events(t), t.catalog(), as_of)


def downloads_alltime(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All-time download count of each tracked package."""
    return _counts(spark, root, as_of).select("pypi_name", "total_downloads_alltime")


def downloads_last_month(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Downloads of each tracked package in the 29 dates ending on ``as_of``."""
    return _counts(spark, root, as_of).select("pypi_name", "downloads_last_month")


def downloads_last_year(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Downloads of each tracked package in the calendar year ending on ``as_of``."""
    return _counts(spark, root, as_of).select("pypi_name", "downloads_last_year")


def download_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The download staging batch as of ``as_of`` (not written)."""
    t = Tables(spark, root)
    return dl.download_snapshot(_events(t), t.catalog(), as_of)


def project_download_totals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The three counts for every project in the log, tracked or not."""
    return dl.project_totals(_events(Tables(spark, root)), as_of)


def download_window_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Window dates of every collection run."""
    return dl.window_bounds(Tables(spark, root).runs())


def download_backfill_rows(spark: SparkSession, root: str) -> DataFrame:
    """Download snapshots as of every collection run's date (not written)."""
    t = Tables(spark, root)
    counts = dl.backfill_counts(_events(t), t.catalog(), t.runs())
    return (dl.attach_names(counts, t.catalog())
            .select("run_id", "name", "pypi_name", "total_downloads_alltime",
                    "downloads_last_month", "downloads_last_year"))


def download_counts_sql(as_of: str = "2024-06-30") -> str:
    """Tracked packages and their three counts as of ``as_of``."""
    return f"""
SELECT file.project AS pypi_name,
       count(*) AS total_downloads_alltime,
       count(*) FILTER (WHERE CAST(timestamp AS DATE) BETWEEN CAST(DATE '{as_of}' - INTERVAL 28 DAY AS DATE) AND DATE '{as_of}')
           AS downloads_last_month,
       count(*) FILTER (WHERE CAST(timestamp AS DATE) BETWEEN CAST(DATE '{as_of}' - INTERVAL 1 YEAR AS DATE) AND DATE '{as_of}')
           AS downloads_last_year
FROM package_downloads
WHERE file.project IN (SELECT pypi_package FROM library_catalog)
GROUP BY 1
"""


def download_snapshot_sql(as_of: str = "2024-06-30") -> str:
    """The download staging batch as of ``as_of``."""
    return f"""
SELECT l.name, c.pypi_name, c.total_downloads_alltime, c.downloads_last_month, c.downloads_last_year
FROM ({download_counts_sql(as_of)}) c
LEFT JOIN ({PACKAGE_NAME_LOOKUP_SQL}) l ON l.pypi_package = c.pypi_name
"""


DOWNLOAD_COUNTS_SQL = download_counts_sql()

DOWNLOADS_ALLTIME_SQL = f"SELECT pypi_name, total_downloads_alltime FROM ({DOWNLOAD_COUNTS_SQL})"
DOWNLOADS_LAST_MONTH_SQL = f"SELECT pypi_name, downloads_last_month FROM ({DOWNLOAD_COUNTS_SQL})"
DOWNLOADS_LAST_YEAR_SQL = f"SELECT pypi_name, downloads_last_year FROM ({DOWNLOAD_COUNTS_SQL})"

# Latest catalog entry's name per package, and how many entries list it.
PACKAGE_NAME_LOOKUP_SQL = """
SELECT pypi_package, arg_max(name, ord) AS name, count(*) AS entries
FROM library_catalog GROUP BY pypi_package
"""

# The download staging batch as of 2024-06-30.
DOWNLOAD_SNAPSHOT_SQL = download_snapshot_sql()

DOWNLOAD_LOG_SCAN_SQL = "SELECT file.project AS pypi_name, timestamp FROM package_downloads"

TRACKED_PACKAGE_FILTER_SQL = """
SELECT file.project AS pypi_name, timestamp FROM package_downloads
WHERE file.project IN (SELECT pypi_package FROM library_catalog)
"""

SHARED_PACKAGE_ENTRIES_SQL = """
SELECT pypi_package, count(*) AS entries, max(ord) AS winning_ord, arg_max(name, ord) AS winning_name
FROM library_catalog GROUP BY pypi_package HAVING count(*) >= 2
"""

# Counts of every project in the log as of 2024-06-30.
PROJECT_DOWNLOAD_TOTALS_SQL = """
SELECT file.project AS project,
       count(*) AS downloads_alltime,
       count(*) FILTER (WHERE CAST(timestamp AS DATE) BETWEEN DATE '2024-06-02' AND DATE '2024-06-30')
           AS downloads_last_month,
       count(*) FILTER (WHERE CAST(timestamp AS DATE) BETWEEN DATE '2023-06-30' AND DATE '2024-06-30')
           AS downloads_last_year
FROM package_downloads WHERE file.project IS NOT NULL GROUP BY 1
"""

DOWNLOAD_WINDOW_BOUNDS_SQL = """
SELECT run_id, as_of,
       CAST(as_of - INTERVAL 28 DAY AS DATE) AS month_start,
       CAST(as_of - INTERVAL 1 YEAR AS DATE) AS year_start,
       CAST(date_diff('day', CAST(as_of - INTERVAL 28 DAY AS DATE), as_of) + 1 AS INTEGER) AS month_days,
       CAST(date_diff('day', CAST(as_of - INTERVAL 1 YEAR AS DATE), as_of) + 1 AS INTEGER) AS year_days
FROM collection_runs
"""

# Snapshots as of every run's date.
DOWNLOAD_BACKFILL_SQL = """
WITH tracked AS (
  SELECT file.project AS pypi_name, CAST(timestamp AS DATE) AS d
  FROM package_downloads WHERE file.project IN (SELECT pypi_package FROM library_catalog)
), names AS (
  SELECT pypi_package, arg_max(name, ord) AS name FROM library_catalog GROUP BY 1
)
SELECT r.run_id, n.name, t.pypi_name,
       count(*) AS total_downloads_alltime,
       count(*) FILTER (WHERE t.d BETWEEN CAST(r.as_of - INTERVAL 28 DAY AS DATE) AND r.as_of) AS downloads_last_month,
       count(*) FILTER (WHERE t.d BETWEEN CAST(r.as_of - INTERVAL 1 YEAR AS DATE) AND r.as_of) AS downloads_last_year
FROM tracked t CROSS JOIN collection_runs r LEFT JOIN names n ON n.pypi_package = t.pypi_name
GROUP BY r.run_id, n.name, t.pypi_name
"""


def download_event_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every log row's package and UTC date (NULL without a timestamp)."""
    return _events(Tables(spark, root)).select("pypi_name", "timestamp",
                                               event_date("timestamp").alias("day"))


DOWNLOAD_EVENT_DATES_SQL = ("SELECT file.project AS pypi_name, timestamp, CAST(timestamp AS DATE) AS day "
                            "FROM package_downloads")
