"""Single pipeline operators exposed on their own over the tables, so each
step of the refresh can be inspected and tested in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoption_mart import schemas
from adoption_mart.functions import dates
from adoption_mart.functions import json as J
from adoption_mart.operators import downloads as dl
from adoption_mart.operators import repos, snapshots
from adoption_mart.operators.conform import conform
from adoption_mart.plans import DEFAULT_AS_OF
from adoption_mart.plans.download_queries import DOWNLOAD_COUNTS_SQL
from adoption_mart.plans.mart_queries import latest_repo_sql, peak_download_sql
from adoption_mart.plans.repo_queries import COMMIT_ACTIVITY_STATS_SQL, CONTRIBUTOR_STATS_SQL
from adoption_mart.sources.tables import Tables

# Names the collected records use for the identity columns, and their
# staging names.
RAW_RENAMES = {"library_name": "name", "owner": "github_owner", "repo_name": "github_repository_name"}

COUNT_KEYS = ["stargazers_count", "forks_count", "watchers_count", "open_issues_count", "size"]


def _responses(spark, root) -> DataFrame:
    return repos.dedup_responses(Tables(spark, root).responses())


def statistics_if_ok(spark: SparkSession, root: str) -> DataFrame:
    """Per statistics response: element count and total of ``total``, both
    NULL unless the call returned 200 with a JSON body."""
    r = _responses(spark, root).where(F.col("endpoint").isin("contributors", "commit_activity"))
    ok_body = F.when(J.is_valid_json("body"), F.col("body"))
    elems = J.stats_elements(ok_body)
    return r.select("response_id", "run_id", "ord", "endpoint", "status",
                    J.if_ok(F.col("status"), F.when(ok_body.isNotNull(), J.array_length_or_zero(ok_body))).alias("elements"),
                    J.if_ok(F.col("status"), F.when(ok_body.isNotNull(), J.sum_totals(elems))).alias("total"))


def stamped_repo_rows(spark: SparkSession, root: str) -> DataFrame:
    """Successful repo responses stamped with the time the call returned."""
    flat = repos.flatten_repo(_responses(spark, root))
    return flat.select("response_id", "run_id", "ord", F.col("fetched_at").alias("collected_at"))


def conformed_repo_rows(spark: SparkSession, root: str) -> DataFrame:
    """Collected repository records of every run, conformed to the staging
    schema (renamed identity columns, declared order, ISO text as timestamps)."""
    t = Tables(spark, root)
    raw = repos.raw_repo_records(repos.run_entries(t.responses()), t.catalog())
    return conform(raw, schemas.REPO_STAGING, RAW_RENAMES)


def mart_projection(spark: SparkSession, root: str) -> DataFrame:
    """The joined snapshots projected to the mart's 19 columns (unsorted)."""
    t = Tables(spark, root)
    return snapshots.build_mart(t.repo_history(), t.download_history())


def mart_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Newest repository rows left-joined to peak download rows on name,
    before the projection: all 16 repository columns plus 4 download ones."""
    t = Tables(spark, root)
    repo = snapshots.latest_repo_snapshot(t.repo_history())
    dl = snapshots.peak_download_snapshot(t.download_history()).select(
        "name", "pypi_name", "total_downloads_alltime", "downloads_last_month", "downloads_last_year")
    return repo.join(dl, "name", "left").select(*schemas.REPO_STAGING_COLUMNS, "pypi_name",
                                                 "total_downloads_alltime", "downloads_last_month",
                                                 "downloads_last_year")


def contributor_count(spark: SparkSession, root: str) -> DataFrame:
    """Contributors per contributors response (array length, NULL on failure)."""
    return repos.contributor_stats(_responses(spark, root)).drop("total_commits")


def contributor_commit_sum(spark: SparkSession, root: str) -> DataFrame:
    """Commits summed over contributors per contributors response."""
    return repos.contributor_stats(_responses(spark, root)).drop("total_contributors")


def commits_last_year(spark: SparkSession, root: str) -> DataFrame:
    """Commits over every reported week per activity response."""
    return repos.activity_stats(_responses(spark, root)).drop("commits_last_month")


def commits_last_month(spark: SparkSession, root: str) -> DataFrame:
    """Commits over the last four reported weeks per activity response."""
    return repos.activity_stats(_responses(spark, root)).drop("commits_last_year")


def json_decode(spark: SparkSession, root: str) -> DataFrame:
    """Whether every body parses as JSON, its top-level kind and size."""
    shape = J.shape(F.col("body"))
    return _responses(spark, root).select(
        "response_id", "run_id", "endpoint", "status",
        J.is_valid_json("body").alias("valid_json"),
        F.when(shape != "none", shape).alias("kind"),
        F.when(shape != "none", J.top_level_size(F.col("body"))).cast("bigint").alias("size"))


def json_default_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """For every count key of every successful repo body: absent, null or a
    value, and the value the snapshot takes (0 when absent)."""
    rows = (_responses(spark, root)
            .where((F.col("endpoint") == "repo") & (F.col("status") == repos.OK) & J.is_valid_json("body"))
            .select("response_id", J.object_fields("body", COUNT_KEYS).alias("v")))
    per_key = F.array(*[F.struct(F.lit(k).alias("key"), J.key_state(F.col("v"), k).alias("state"),
                                 J.count_or_zero(F.col("v"), k).alias("value"))
                        for k in COUNT_KEYS])
    return rows.select("response_id", F.inline(per_key))


def nested_field(spark: SparkSession, root: str) -> DataFrame:
    """Nested fields of every log row: package name, version and installer."""
    log = Tables(spark, root).download_log()
    return log.select(F.col("file.project").alias("pypi_name"), F.col("file.version").alias("version"),
                      F.col("details.installer.name").alias("installer"))


def as_of_date(spark: SparkSession, root: str) -> DataFrame:
    """The UTC date each run started on, which anchors its windows."""
    return Tables(spark, root).runs().select("run_id", "started_at",
                                            dates.event_date("started_at").alias("as_of_date"))


def date_minus_weeks(spark: SparkSession, root: str, weeks: int = 4) -> DataFrame:
    """Each run's date and the date ``weeks`` weeks before it."""
    return Tables(spark, root).runs().select(
        "run_id", "as_of", dates.minus_weeks(F.col("as_of"), weeks).alias("weeks_before"))


def date_minus_years(spark: SparkSession, root: str, years: int = 1) -> DataFrame:
    """Each run's date and the same date ``years`` calendar years before
    (29 February becomes 28 February)."""
    return Tables(spark, root).runs().select(
        "run_id", "as_of", dates.minus_years(F.col("as_of"), years).alias("years_before"))


def date_between(spark: SparkSession, root: str) -> DataFrame:
    """Per run: log rows (all projects) dated inside its four-week and
    one-year windows, both ends included. The log is reduced to daily
    counts once; window dates come from an equi-join on the date."""
    t = Tables(spark, root)
    daily = (t.download_log(schemas.DOWNLOAD_LOG_COUNTS)
             .select(dates.event_date("timestamp").alias("day")).where(F.col("day").isNotNull())
             .groupBy("day").agg(F.count(F.lit(1)).alias("n")))
    runs = t.runs()
    run_days = runs.select(
        "run_id", "as_of",
        F.explode(F.sequence(dates.year_start(F.col("as_of")), F.col("as_of"))).alias("day"))
    in_month = dates.in_window(F.col("day"), dates.month_start(F.col("as_of")), F.col("as_of"))
    counts = (run_days.join(daily, "day")
              .groupBy("run_id")
              .agg(F.sum(F.when(in_month, F.col("n")).otherwise(0)).alias("month_rows"),
                   F.sum("n").alias("year_rows")))
    return (runs.select("run_id").join(counts, "run_id", "left")
            .select("run_id", F.coalesce("month_rows", F.lit(0)).cast("bigint").alias("month_rows"),
                    F.coalesce("year_rows", F.lit(0)).cast("bigint").alias("year_rows")))


def array_tail(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """The weekly totals of the last ``n`` elements of every successful
    activity response (all of them when fewer)."""
    r = _responses(spark, root).where((F.col("endpoint") == "commit_activity")
                                      & (F.col("status") == repos.OK)
                                      & (F.json_array_length("body").isNotNull()))
    tail = J.array_tail(J.stats_elements(F.col("body")), n)
    return r.select("response_id", "run_id", "ord",
                    F.transform(tail, lambda e: F.coalesce(e["total"], F.lit(0).cast("bigint"))).alias("last_weeks"))


_DEDUP = "(SELECT DISTINCT * FROM api_responses)"
_VB = "CASE WHEN json_valid(body) THEN body END"
_TOTALS = (f"CASE WHEN json_type({_VB}) = 'ARRAY' "
           f"THEN list_transform(CAST(json_extract({_VB}, '$[*]') AS JSON[]), "
           "lambda e: coalesce(TRY_CAST(json_extract_string(e, '$.total') AS BIGINT), 0)) "
           "ELSE CAST([] AS BIGINT[]) END")

STATISTICS_IF_OK_SQL = f"""
SELECT response_id, run_id, ord, endpoint, status,
  CASE WHEN status = 200 AND json_valid(body) THEN CAST(len({_TOTALS}) AS BIGINT) END AS elements,
  CASE WHEN status = 200 AND json_valid(body) THEN CAST(coalesce(list_sum({_TOTALS}), 0) AS BIGINT) END AS total
FROM {_DEDUP} WHERE endpoint IN ('contributors', 'commit_activity')
"""

STAMPED_REPO_ROWS_SQL = f"""
SELECT response_id, run_id, ord, fetched_at AS collected_at FROM {_DEDUP}
WHERE endpoint = 'repo' AND status = 200 AND json_valid(body)
"""

JSON_DECODE_SQL = f"""
SELECT response_id, run_id, endpoint, status, coalesce(json_valid(body), false) AS valid_json,
  CASE json_type({_VB}) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END AS kind,
  CASE json_type({_VB}) WHEN 'OBJECT' THEN CAST(len(json_keys({_VB})) AS BIGINT)
                        WHEN 'ARRAY' THEN CAST(json_array_length({_VB}) AS BIGINT) END AS size
FROM {_DEDUP}
"""

JSON_DEFAULT_IF_ABSENT_SQL = f"""
SELECT response_id, k AS key,
  CASE WHEN json_extract({_VB}, '$.' || k) IS NULL THEN 'absent'
       WHEN json_type({_VB}, '$.' || k) = 'NULL' THEN 'null' ELSE 'value' END AS state,
  CASE WHEN json_extract({_VB}, '$.' || k) IS NULL THEN 0
       ELSE TRY_CAST(json_extract_string({_VB}, '$.' || k) AS BIGINT) END AS value
FROM {_DEDUP}, (SELECT unnest(['{"', '".join(COUNT_KEYS)}']) AS k)
WHERE endpoint = 'repo' AND status = 200 AND json_valid(body)
"""

NESTED_FIELD_SQL = ("SELECT file.project AS pypi_name, file.version AS version, "
                    "details.installer.name AS installer FROM package_downloads")

AS_OF_DATE_SQL = "SELECT run_id, started_at, CAST(started_at AS DATE) AS as_of_date FROM collection_runs"
DATE_MINUS_WEEKS_SQL = "SELECT run_id, as_of, CAST(as_of - INTERVAL 28 DAY AS DATE) AS weeks_before FROM collection_runs"
DATE_MINUS_YEARS_SQL = "SELECT run_id, as_of, CAST(as_of - INTERVAL 1 YEAR AS DATE) AS years_before FROM collection_runs"

DATE_BETWEEN_SQL = """
SELECT r.run_id,
  count(d.day) FILTER (WHERE d.day BETWEEN CAST(r.as_of - INTERVAL 28 DAY AS DATE) AND r.as_of) AS month_rows,
  count(d.day) FILTER (WHERE d.day BETWEEN CAST(r.as_of - INTERVAL 1 YEAR AS DATE) AND r.as_of) AS year_rows
FROM collection_runs r LEFT JOIN (SELECT CAST(timestamp AS DATE) AS day FROM package_downloads) d
  ON d.day BETWEEN CAST(r.as_of - INTERVAL 1 YEAR AS DATE) AND r.as_of
GROUP BY r.run_id
"""

ARRAY_TAIL_SQL = f"""
SELECT response_id, run_id, ord, list_slice(t, greatest(len(t) - 3, 1), len(t)) AS last_weeks
FROM (SELECT response_id, run_id, ord, {_TOTALS} AS t FROM {_DEDUP}
      WHERE endpoint = 'commit_activity' AND status = 200 AND json_type({_VB}) = 'ARRAY')
"""

MART_LEFT_JOIN_SQL = f"""
WITH peak AS ({peak_download_sql()})
SELECT newest.*, peak.* EXCLUDE (name) FROM ({latest_repo_sql()}) newest LEFT JOIN peak USING (name)
"""


def _columns_of(sql: str, cols: str) -> str:
    return f"SELECT {cols} FROM ({sql})"


_CONTRIB, _ACTIVITY = CONTRIBUTOR_STATS_SQL, COMMIT_ACTIVITY_STATS_SQL
CONTRIBUTOR_COUNT_SQL = _columns_of(_CONTRIB, "response_id, run_id, ord, total_contributors")
CONTRIBUTOR_COMMIT_SUM_SQL = _columns_of(_CONTRIB, "response_id, run_id, ord, total_commits")
COMMITS_LAST_YEAR_SQL = _columns_of(_ACTIVITY, "response_id, run_id, ord, commits_last_year")
COMMITS_LAST_MONTH_SQL = _columns_of(_ACTIVITY, "response_id, run_id, ord, commits_last_month")


def count_cast(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The three download counts of each tracked package, cast to bigint as
    staging stores them."""
    t = Tables(spark, root)
    counts = dl.download_counts(dl.download_events(t.download_log(schemas.DOWNLOAD_LOG_COUNTS)),
                                t.catalog(), DEFAULT_AS_OF if as_of is None else as_of)
    return counts.select("pypi_name", *[F.col(c).cast("bigint").alias(c) for c in
                                        ("total_downloads_alltime", "downloads_last_month",
                                         "downloads_last_year")])

COUNT_CAST_SQL = DOWNLOAD_COUNTS_SQL
