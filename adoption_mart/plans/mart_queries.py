"""Queries over the two staging histories and the mart built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoption_mart import schemas
from adoption_mart.operators import catalog as cat_ops
from adoption_mart.operators import downloads as dl
from adoption_mart.operators import quality, snapshots
from adoption_mart.operators.download_series import year_over_year
from adoption_mart.plans import DEFAULT_AS_OF
from adoption_mart.session import shared_root, work_dir
from adoption_mart.sinks.tables import VersionedTable
from adoption_mart.sources.tables import Tables


def max_collected_at(spark: SparkSession, root: str) -> DataFrame:
    """Newest collection time of each name in the repository history."""
    return snapshots.group_max(Tables(spark, root).repo_history(), "name", "collected_at")


def max_downloads_last_year(spark: SparkSession, root: str) -> DataFrame:
    """Highest yearly download count of each name in the download history."""
    return snapshots.group_max(Tables(spark, root).download_history(), "name", "downloads_last_year")


def latest_repo_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each name's newest repository rows, ties kept."""
    return snapshots.latest_repo_snapshot(Tables(spark, root).repo_history())


def peak_download_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each name's download rows with the highest yearly count, ties kept."""
    return snapshots.peak_download_snapshot(Tables(spark, root).download_history())


def mart_rows(spark: SparkSession, root: str) -> DataFrame:
    """The adoption mart over the given histories, sorted by name (not published)."""
    t = Tables(spark, root)
    return snapshots.sort_mart(snapshots.build_mart(t.repo_history(), t.download_history()))


def language_summary(spark: SparkSession, root: str) -> DataFrame:
    """The mart summarised per repository language."""
    t = Tables(spark, root)
    return snapshots.language_summary(snapshots.build_mart(t.repo_history(), t.download_history()))


def orphaned_mart_names(spark: SparkSession, root: str) -> DataFrame:
    """History names no catalog entry carries any more."""
    t = Tables(spark, root)
    return cat_ops.orphaned_names(t.repo_history(), t.catalog())


QUARANTINE_SCHEMA = T.StructType(list(schemas.REPO_STAGING.fields)
                                  + [T.StructField("reason", T.StringType())])


def quarantine_repo_history(spark: SparkSession, root: str, target: str) -> tuple[VersionedTable, VersionedTable]:
    """Write the repository history's failing rows (with a reason) and its
    clean rows, unchanged, as two tables under ``target``."""
    shared_root(spark)
    quarantined, clean = quality.split_repo_history(Tables(spark, root).repo_history().checkpoint())
    bad = VersionedTable(spark, f"{target}/repo_history_quarantine", QUARANTINE_SCHEMA)
    good = VersionedTable(spark, f"{target}/repo_history_clean", schemas.REPO_STAGING)
    bad.replace(quarantined)
    good.replace(clean)
    return bad, good


def repo_history_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Repository history rows failing a check, with the first reason
    (written apart from the clean rows)."""
    bad, _ = quarantine_repo_history(spark, root, work_dir(spark, "repo_history_quarantine"))
    return bad.read()


def download_stats_invariant_violations(spark: SparkSession, root: str) -> DataFrame:
    """Download history rows breaking month <= year <= all-time."""
    return quality.download_invariant_violations(Tables(spark, root).download_history())


def library_identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Catalog entries grouped by shared name, package or repository."""
    return cat_ops.identity_components(Tables(spark, root).catalog())


MAX_COLLECTED_AT_SQL = "SELECT name, max(collected_at) AS max_collected_at FROM repo_metrics_history GROUP BY name"

MAX_DOWNLOADS_LAST_YEAR_SQL = ("SELECT name, max(downloads_last_year) AS max_downloads_last_year "
                               "FROM download_stats_history GROUP BY name")

def leading_rows_sql(table: str, measure: str, per: str = "name") -> str:
    """Rows of ``table`` that rank first by ``measure`` within ``per``, ties included."""
    return (f"SELECT * FROM {table} WHERE name IS NOT NULL AND {measure} IS NOT NULL "
            f"QUALIFY rank() OVER (PARTITION BY {per} ORDER BY {measure} DESC) = 1")


def latest_repo_sql(repo: str = "repo_metrics_history") -> str:
    return leading_rows_sql(repo, "collected_at")


def peak_download_sql(downloads: str = "download_stats_history") -> str:
    return leading_rows_sql(downloads, "downloads_last_year")


def mart_sql(repo: str = "repo_metrics_history", downloads: str = "download_stats_history") -> str:
    """The mart's columns over each name's leading rows of both histories."""
    return (f"WITH newest AS ({latest_repo_sql(repo)}), peak AS ({peak_download_sql(downloads)}) "
            f"SELECT {', '.join(schemas.MART.names)} FROM newest LEFT JOIN peak USING (name)")


LATEST_REPO_SNAPSHOT_SQL = latest_repo_sql()
PEAK_DOWNLOAD_SNAPSHOT_SQL = peak_download_sql()
MART_SQL = mart_sql()

LANGUAGE_SUMMARY_SQL = f"""
SELECT language, count(*) AS mart_rows, count(DISTINCT name) AS libraries,
       max(stars) AS max_stars, max(downloads_last_year) AS max_downloads_last_year
FROM ({MART_SQL}) GROUP BY language
"""

ORPHANED_MART_NAMES_SQL = """
SELECT name, count(*) AS rows, max(collected_at) AS last_collected_at
FROM repo_metrics_history
WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM library_catalog WHERE name IS NOT NULL)
GROUP BY name
"""

REPO_HISTORY_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN name IS NULL THEN 'null_name'
    WHEN collected_at IS NULL THEN 'null_collected_at'
    WHEN name <> regexp_replace(name, '^\\s+|\\s+$', '', 'g') THEN 'blank_padded_name'
    WHEN coalesce(stars < 0, false) OR coalesce(forks < 0, false) OR coalesce(watchers < 0, false)
      OR coalesce(open_issues < 0, false) OR coalesce(size_kb < 0, false)
      OR coalesce(total_contributors < 0, false) OR coalesce(total_commits < 0, false)
      OR coalesce(commits_last_year < 0, false) OR coalesce(commits_last_month < 0, false)
      THEN 'negative_count'
    WHEN updated_at < created_at THEN 'updated_before_created'
  END AS reason FROM repo_metrics_history)
WHERE reason IS NOT NULL
"""

DOWNLOAD_STATS_INVARIANT_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN downloads_last_year IS NULL THEN 'null_year'
    WHEN coalesce(total_downloads_alltime < 0, false) OR coalesce(downloads_last_month < 0, false)
      OR coalesce(downloads_last_year < 0, false) THEN 'negative'
    WHEN downloads_last_month > downloads_last_year THEN 'month_above_year'
    WHEN downloads_last_year > total_downloads_alltime THEN 'year_above_alltime'
  END AS reason FROM download_stats_history)
WHERE reason IS NOT NULL
"""

REPO_HISTORY_COMPACTION_SQL = "SELECT DISTINCT * FROM repo_metrics_history"
DOWNLOAD_HISTORY_COMPACTION_SQL = "SELECT DISTINCT * FROM download_stats_history"

# Connected components over shared name, package or repository (recursive reachability).
LIBRARY_IDENTITY_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (
  SELECT a.ord AS src, b.ord AS dst FROM library_catalog a JOIN library_catalog b
    ON a.name = b.name OR a.pypi_package = b.pypi_package
    OR (a.github_owner = b.github_owner AND a.github_repo = b.github_repo)
), reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
), comp AS (
  SELECT src AS ord, min(dst) AS component_ord FROM reach GROUP BY src
)
SELECT ord, component_ord, count(*) OVER (PARTITION BY component_ord) AS component_size FROM comp
"""


def stale_repositories(spark: SparkSession, root: str, as_of=None, ratio: float = 0.5) -> DataFrame:
    """Libraries whose newest repository snapshot shows commit activity in
    the last four weeks below ``ratio`` of their average four weeks over the
    last year (a year holds 13 such periods) while their package's
    last-year downloads grew over the year before: adoption outpacing
    maintenance."""
    t = Tables(spark, root)
    mart = snapshots.build_mart(t.repo_history(), t.download_history())
    quiet = (mart.where((F.col("commits_last_month") * 13 < F.col("commits_last_year") * ratio)
                        & F.col("pypi_name").isNotNull())
             .select("name", "pypi_name", "commits_last_month", "commits_last_year").distinct())
    events = dl.download_events(t.download_log(schemas.DOWNLOAD_LOG_COUNTS))
    growth = year_over_year(events, quiet.select("pypi_name").distinct(),
                            DEFAULT_AS_OF if as_of is None else as_of)
    return (quiet.join(growth, "pypi_name")
            .where(F.col("growth") > 0)
            .select("name", "pypi_name", "commits_last_month", "commits_last_year",
                    "last_year", "prior_year", "growth"))


STALE_REPOSITORIES_SQL = f"""
WITH m AS ({MART_SQL}),
q AS (SELECT DISTINCT name, pypi_name, commits_last_month, commits_last_year FROM m
      WHERE commits_last_month * 13 < commits_last_year * 0.5 AND pypi_name IS NOT NULL),
g AS (SELECT file.project AS pypi_name,
        count(*) FILTER (WHERE CAST(timestamp AS DATE) BETWEEN DATE '2023-06-30' AND DATE '2024-06-30') AS last_year,
        count(*) FILTER (WHERE CAST(timestamp AS DATE) BETWEEN DATE '2022-06-30' AND DATE '2023-06-29') AS prior_year
      FROM package_downloads WHERE file.project IN (SELECT pypi_name FROM q) GROUP BY 1)
SELECT q.name, q.pypi_name, q.commits_last_month, q.commits_last_year, g.last_year, g.prior_year,
       g.last_year / g.prior_year - 1 AS growth
FROM q JOIN g ON g.pypi_name = q.pypi_name
WHERE g.prior_year <> 0 AND g.last_year / g.prior_year - 1 > 0
"""
