"""Declared schemas of every table the jobs read or write.

Nothing is inferred: each reader passes one of these, so a changed file
layout fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T


S, L, I, B, D, TS = (T.StringType(), T.LongType(), T.IntegerType(),
                     T.BooleanType(), T.DateType(), T.TimestampType())


def _struct(*fields) -> T.StructType:
    """A nullable struct from ``(name, type)`` pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATALOG = _struct(("ord", L), ("name", S), ("github_owner", S), ("github_repo", S),
                  ("pypi_package", S), ("notes", S))

COLLECTION_RUNS = _struct(("run_id", L), ("as_of", D), ("started_at", TS), ("trigger", S))

API_RESPONSES = _struct(("response_id", L), ("run_id", L), ("ord", L), ("endpoint", S),
                        ("url", S), ("status", I), ("body", S), ("fetched_at", TS))

# The full download log record. Readers normally ask for a pruned subset.
DOWNLOAD_LOG = _struct(
    ("timestamp", TS), ("country_code", S),
    ("file", _struct(("filename", S), ("project", S), ("version", S), ("type", S))),
    ("details", _struct(("installer", _struct(("name", S), ("version", S))),
                        ("python", S),
                        ("system", _struct(("name", S), ("release", S))),
                        ("ci", B))),
    ("tls_protocol", S))

# The two fields the snapshot counts need.
DOWNLOAD_LOG_COUNTS = _struct(("timestamp", TS), ("file", _struct(("project", S))))

REPO_STAGING = _struct(
    ("name", S), ("github_owner", S), ("github_repository_name", S),
    ("stars", L), ("forks", L), ("watchers", L), ("open_issues", L),
    ("language", S), ("size_kb", L), ("created_at", TS), ("updated_at", TS),
    ("collected_at", TS), ("total_contributors", L), ("total_commits", L),
    ("commits_last_year", L), ("commits_last_month", L))

DOWNLOAD_STAGING = _struct(
    ("name", S), ("pypi_name", S), ("total_downloads_alltime", L),
    ("downloads_last_month", L), ("downloads_last_year", L))

MART = _struct(
    ("name", S), ("github_owner", S), ("github_repository_name", S),
    ("pypi_name", S), ("language", S), ("stars", L), ("forks", L),
    ("watchers", L), ("open_issues", L), ("size_kb", L),
    ("created_at", TS), ("updated_at", TS), ("total_contributors", L),
    ("total_commits", L), ("total_downloads_alltime", L),
    ("commits_last_year", L), ("downloads_last_year", L),
    ("commits_last_month", L), ("downloads_last_month", L))

CATALOG_SUBMISSIONS = _struct(("submission_id", L), ("submitted_at", TS), ("path", S),
                              ("content", S))

# One library entry of a submitted catalog file.
CATALOG_ENTRY = _struct(("name", S), ("github_owner", S), ("github_repo", S),
                        ("pypi_package", S), ("notes", S))

RUN_REPORT = _struct(("stage", S), ("succeeded", B), ("rows_written", L))

REPO_STAGING_COLUMNS = REPO_STAGING.fieldNames()
DOWNLOAD_STAGING_COLUMNS = DOWNLOAD_STAGING.fieldNames()
MART_COLUMNS = MART.fieldNames()

# Table file names inside a data folder.
TABLES = {
    "library_catalog": CATALOG,
    "collection_runs": COLLECTION_RUNS,
    "api_responses": API_RESPONSES,
    "package_downloads": DOWNLOAD_LOG,
    "repo_metrics_history": REPO_STAGING,
    "download_stats_history": DOWNLOAD_STAGING,
    "catalog_submissions": CATALOG_SUBMISSIONS,
}
