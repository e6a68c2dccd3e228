"""Queries over recorded API responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoption_mart import schemas
from adoption_mart.functions import urls
from adoption_mart.operators import repos
from adoption_mart.session import work_dir
from adoption_mart.sinks.tables import VersionedTable
from adoption_mart.sources.tables import Tables

log = logging.getLogger(__name__)


def _responses(spark, root) -> DataFrame:
    return repos.dedup_responses(Tables(spark, root).responses())


def _calls(spark, root) -> DataFrame:
    """The calls without their bodies, which are then neither read nor shuffled."""
    return repos.dedup_responses(Tables(spark, root).responses().drop("body"))


def latest_run_id(responses: DataFrame) -> int:
    """The newest run in a response archive (one aggregated value)."""
    return responses.agg(F.max("run_id")).first()[0]


def archive_responses_once(spark: SparkSession, root: str, target: str) -> VersionedTable:
    """Store every recorded response once (the recorder's repeated rows
    removed) as the table later stages read."""
    archive = VersionedTable(spark, f"{target}/response_archive", schemas.API_RESPONSES)
    archive.replace(_responses(spark, root))
    return archive


def response_archive_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each recorded response once, read back from the stored archive."""
    return archive_responses_once(spark, root, work_dir(spark, "response_archive_dedup")).read()


def repo_payload_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Repository fields of every successful repo response."""
    return repos.flatten_repo(_responses(spark, root)).drop("fetched_at")


def failed_repo_calls(spark: SparkSession, root: str) -> DataFrame:
    """Repo calls that did not return 200."""
    return repos.failed_repo_calls(_calls(spark, root))


def contributor_stats(spark: SparkSession, root: str) -> DataFrame:
    """Contributor count and commit total per contributors response."""
    return repos.contributor_stats(_responses(spark, root))


def commit_activity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Yearly and last-four-week commit totals per activity response."""
    return repos.activity_stats(_responses(spark, root))


def endpoint_assemble(spark: SparkSession, root: str) -> DataFrame:
    """Response ids of the three endpoints per run and entry."""
    return repos.assemble_endpoints(_calls(spark, root))


def runs_with_failing_bodies(spark: SparkSession, root: str) -> list[int]:
    """Runs holding a status-200 body that is not usable JSON (one id per
    run), logged as a warning: such a run appends no repository rows."""
    runs = sorted(r[0] for r in repos.body_validation(Tables(spark, root).responses())
                  .where("fails_run").select("run_id").distinct().collect())
    if runs:
        log.warning("runs with unparsable status-200 bodies: %s", runs)
    return runs


def response_body_validation(spark: SparkSession, root: str) -> DataFrame:
    """Shape of every body and whether it fails its run; the failing runs
    are reported."""
    runs_with_failing_bodies(spark, root)
    return repos.body_validation(_responses(spark, root))


def weekly_commit_series(spark: SparkSession, root: str) -> DataFrame:
    """One row per reported week of every activity response."""
    return repos.weekly_commit_series(_responses(spark, root))


def top_contributor_share(spark: SparkSession, root: str) -> DataFrame:
    """How concentrated each repository's commits are."""
    return repos.top_contributor_share(_responses(spark, root))


def repo_metric_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Run-to-run star and fork changes per entry."""
    return repos.repo_metric_deltas(_responses(spark, root))


def endpoint_urls(spark: SparkSession, root: str, base: str = urls.DEFAULT_API_BASE) -> DataFrame:
    """The three API URLs of every catalog entry."""
    cat = Tables(spark, root).catalog()
    owner, repo = F.col("github_owner"), F.col("github_repo")
    pairs = F.array(*[F.struct(F.lit(name).alias("endpoint"),
                               urls.endpoint_url(owner, repo, suffix, base).alias("url"))
                      for name, suffix in urls.ENDPOINT_SUFFIXES])
    return cat.select("ord", F.inline(pairs))


def repo_snapshot(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Repository staging rows of one run (default: the newest), not written."""
    t = Tables(spark, root)
    if run_id is None:
        run_id = latest_run_id(t.responses())
    entries = repos.run_entries(t.responses().where(F.col("run_id") == run_id))
    rows = repos.repo_snapshot_rows(entries, t.catalog())
    return rows.drop("run_id")


def repo_snapshots_all_runs(spark: SparkSession, root: str) -> DataFrame:
    """Repository staging rows of every recorded run, with ``run_id``."""
    t = Tables(spark, root)
    return repos.repo_snapshot_rows(repos.run_entries(t.responses()), t.catalog())


# Responses, each once.
DEDUP_SQL = "SELECT DISTINCT * FROM api_responses"

RESPONSE_ARCHIVE_DEDUP_SQL = DEDUP_SQL

FAILED_REPO_CALLS_SQL = f"""
SELECT response_id, run_id, ord, status FROM ({DEDUP_SQL})
WHERE endpoint = 'repo' AND status <> 200
"""

# Repository fields: an absent key gives 0 (texts NULL), explicit null gives NULL.
REPO_PAYLOAD_FLATTEN_SQL = f"""
SELECT response_id, run_id, ord,
  CASE WHEN json_extract(body, '$.stargazers_count') IS NULL THEN 0 ELSE TRY_CAST(json_extract_string(body, '$.stargazers_count') AS BIGINT) END AS stars,
  CASE WHEN json_extract(body, '$.forks_count') IS NULL THEN 0 ELSE TRY_CAST(json_extract_string(body, '$.forks_count') AS BIGINT) END AS forks,
  CASE WHEN json_extract(body, '$.watchers_count') IS NULL THEN 0 ELSE TRY_CAST(json_extract_string(body, '$.watchers_count') AS BIGINT) END AS watchers,
  CASE WHEN json_extract(body, '$.open_issues_count') IS NULL THEN 0 ELSE TRY_CAST(json_extract_string(body, '$.open_issues_count') AS BIGINT) END AS open_issues,
  json_extract_string(body, '$.language') AS language,
  CASE WHEN json_extract(body, '$.size') IS NULL THEN 0 ELSE TRY_CAST(json_extract_string(body, '$.size') AS BIGINT) END AS size_kb,
  TRY_CAST(replace(json_extract_string(body, '$.created_at'), 'Z', '') AS TIMESTAMP) AS created_at,
  TRY_CAST(replace(json_extract_string(body, '$.updated_at'), 'Z', '') AS TIMESTAMP) AS updated_at
FROM ({DEDUP_SQL})
WHERE endpoint = 'repo' AND status = 200 AND json_valid(body)
"""

# Statistics arrays decoded as lists of totals; objects give an empty list.
_TOTALS = ("CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY' "
           "THEN list_transform(CAST(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS JSON[]), "
           "lambda e: coalesce(TRY_CAST(json_extract_string(e, '$.total') AS BIGINT), 0)) "
           "ELSE CAST([] AS BIGINT[]) END")

CONTRIBUTOR_STATS_SQL = f"""
SELECT response_id, run_id, ord,
  CASE WHEN status = 200 AND json_valid(body) THEN CAST(len({_TOTALS}) AS BIGINT) END AS total_contributors,
  CASE WHEN status = 200 AND json_valid(body) THEN CAST(coalesce(list_sum({_TOTALS}), 0) AS BIGINT) END AS total_commits
FROM ({DEDUP_SQL}) WHERE endpoint = 'contributors'
"""

COMMIT_ACTIVITY_STATS_SQL = f"""
SELECT response_id, run_id, ord,
  CASE WHEN status = 200 AND json_valid(body) THEN CAST(coalesce(list_sum({_TOTALS}), 0) AS BIGINT) END AS commits_last_year,
  CASE WHEN status = 200 AND json_valid(body)
       THEN CAST(coalesce(list_sum(list_slice({_TOTALS}, greatest(len({_TOTALS}) - 3, 1), len({_TOTALS}))), 0) AS BIGINT) END
       AS commits_last_month
FROM ({DEDUP_SQL}) WHERE endpoint = 'commit_activity'
"""

ENDPOINT_ASSEMBLE_SQL = f"""
WITH r AS ({DEDUP_SQL})
SELECT a.run_id, a.ord, a.response_id AS repo_response_id,
       c.response_id AS contributors_response_id, w.response_id AS activity_response_id
FROM r a
LEFT JOIN r c ON c.run_id = a.run_id AND c.ord = a.ord AND c.endpoint = 'contributors'
LEFT JOIN r w ON w.run_id = a.run_id AND w.ord = a.ord AND w.endpoint = 'commit_activity'
WHERE a.endpoint = 'repo' AND a.status = 200
"""

ENDPOINT_URLS_SQL = """
SELECT ord, 'repo' AS endpoint, 'https://api.repohost.test/repos/' || github_owner || '/' || github_repo AS url FROM library_catalog
UNION ALL
SELECT ord, 'contributors', 'https://api.repohost.test/repos/' || github_owner || '/' || github_repo || '/stats/contributors' FROM library_catalog
UNION ALL
SELECT ord, 'commit_activity', 'https://api.repohost.test/repos/' || github_owner || '/' || github_repo || '/stats/commit_activity' FROM library_catalog
"""

RESPONSE_BODY_VALIDATION_SQL = f"""
SELECT response_id, run_id, endpoint, status,
  CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'none'
       WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN 'object'
       WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY' THEN 'array' ELSE 'none' END AS shape,
  status = 200 AND (body IS NULL OR NOT json_valid(body) OR json_type(CASE WHEN json_valid(body) THEN body END) NOT IN ('OBJECT', 'ARRAY')) AS fails_run
FROM ({DEDUP_SQL})
"""

WEEKLY_COMMIT_SERIES_SQL = f"""
SELECT response_id, run_id, ord, CAST(i - 1 AS INTEGER) AS position,
  make_timestamp(TRY_CAST(json_extract_string(e, '$.week') AS BIGINT) * 1000000) AS week_start,
  coalesce(TRY_CAST(json_extract_string(e, '$.total') AS BIGINT), 0) AS commits
FROM (
  SELECT response_id, run_id, ord, unnest(els) AS e, unnest(range(1, len(els) + 1)) AS i
  FROM (SELECT *, CAST(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS JSON[]) AS els FROM ({DEDUP_SQL})
        WHERE endpoint = 'commit_activity' AND status = 200 AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY')
)
"""

TOP_CONTRIBUTOR_SHARE_SQL = f"""
SELECT response_id, run_id, ord, CAST(list_max(t) AS BIGINT) AS top_commits, CAST(list_sum(t) AS BIGINT) AS total_commits,
  CASE WHEN list_sum(t) <> 0 THEN list_max(t) / list_sum(t) END AS share
FROM (SELECT response_id, run_id, ord, {_TOTALS} AS t FROM ({DEDUP_SQL})
      WHERE endpoint = 'contributors' AND status = 200 AND json_valid(body))
WHERE len(t) > 0
"""

REPO_METRIC_DELTAS_SQL = f"""
SELECT ord, run_id, stars, forks,
  stars - lag(stars) OVER (PARTITION BY ord ORDER BY run_id) AS stars_delta,
  forks - lag(forks) OVER (PARTITION BY ord ORDER BY run_id) AS forks_delta
FROM ({REPO_PAYLOAD_FLATTEN_SQL}) WHERE response_id IN (
  SELECT response_id FROM api_responses WHERE TRY_CAST(body AS JSON) ->> '$.stargazers_count' IS NOT NULL)
"""

# Repository staging rows of every run; a run with an unparsable 200 body yields none.
_REPO_ROWS_ALL_RUNS_SQL = f"""
WITH d AS ({DEDUP_SQL}),
bad AS (SELECT DISTINCT run_id FROM d WHERE status = 200 AND (body IS NULL OR NOT json_valid(body))),
f AS ({REPO_PAYLOAD_FLATTEN_SQL}),
c AS ({CONTRIBUTOR_STATS_SQL}),
a AS ({COMMIT_ACTIVITY_STATS_SQL})
SELECT f.run_id, k.name, k.github_owner, k.github_repo AS github_repository_name,
  f.stars, f.forks, f.watchers, f.open_issues, f.language, f.size_kb, f.created_at, f.updated_at,
  (SELECT fetched_at FROM d WHERE d.response_id = f.response_id) AS collected_at,
  c.total_contributors, c.total_commits, a.commits_last_year, a.commits_last_month
FROM f JOIN library_catalog k ON k.ord = f.ord
LEFT JOIN c ON c.run_id = f.run_id AND c.ord = f.ord
LEFT JOIN a ON a.run_id = f.run_id AND a.ord = f.ord
WHERE f.run_id NOT IN (SELECT run_id FROM bad)
"""

_REPO_COLS = ("name, github_owner, github_repository_name, stars, forks, watchers, open_issues, "
              "language, size_kb, created_at, updated_at, collected_at, total_contributors, "
              "total_commits, commits_last_year, commits_last_month")

REPO_ROWS_ALL_RUNS_SQL = _REPO_ROWS_ALL_RUNS_SQL


def repo_rows_of_run_sql(run_id: int) -> str:
    """Repository staging rows of one run."""
    return f"SELECT {_REPO_COLS} FROM ({_REPO_ROWS_ALL_RUNS_SQL}) WHERE run_id = {int(run_id)}"


# Repository staging rows of run 24.
REPO_SNAPSHOT_SQL = repo_rows_of_run_sql(24)

# Repository staging rows of every run.
REPO_SNAPSHOTS_ALL_RUNS_SQL = f"SELECT {_REPO_COLS} FROM ({_REPO_ROWS_ALL_RUNS_SQL})"


def successful_repo_calls(spark: SparkSession, root: str) -> DataFrame:
    """Repo calls that returned exactly 200: the entries a run's snapshot keeps."""
    r = _calls(spark, root)
    return (r.where((F.col("endpoint") == "repo") & (F.col("status") == repos.OK))
            .select("response_id", "run_id", "ord", "status"))


SUCCESSFUL_REPO_CALLS_SQL = f"""
SELECT response_id, run_id, ord, status FROM ({DEDUP_SQL}) WHERE endpoint = 'repo' AND status = 200
"""
