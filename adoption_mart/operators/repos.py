"""Operators over recorded repository-host API responses.

A collection run calls three endpoints per catalog entry: ``repo``, then,
after a 200, ``contributors`` and ``commit_activity``. Every body is parsed
by Spark's own JSON functions.
The grain of every operator is one response (or one run and entry), so the
work spreads by ``response_id`` or ``(run_id, ord)`` and no group is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adoption_mart.functions import json as J
from adoption_mart.operators.joins import broadcast_if_small
from adoption_mart.schemas import REPO_STAGING_COLUMNS
from adoption_mart.session import store

OK = 200

# Counts of a repository, under their key in the response body.
REPO_COUNTS = {"stars": "stargazers_count", "forks": "forks_count", "watchers": "watchers_count",
               "open_issues": "open_issues_count", "size_kb": "size"}
REPO_TEXTS = ["language", "created_at", "updated_at"]
REPO_STATISTICS = ["total_contributors", "total_commits", "commits_last_year", "commits_last_month"]


def dedup_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``. The recorder stores some calls twice as
    identical rows, so whole-row ``distinct`` is exact; it plans as a hash
    aggregation, where keeping the first row per id would sort the wide
    bodies."""
    return responses.distinct()


def failed_repo_calls(responses: DataFrame) -> DataFrame:
    """Repo calls whose status is not exactly 200."""
    return (responses.where((F.col("endpoint") == "repo") & (F.col("status") != OK))
            .select("response_id", "run_id", "ord", "status"))


def body_validation(responses: DataFrame) -> DataFrame:
    """Shape of every body and whether it would fail its run (a 200 whose
    body is not usable JSON)."""
    shape = J.shape(F.col("body"))
    return responses.select(
        "response_id", "run_id", "endpoint", "status", shape.alias("shape"),
        ((F.col("status") == OK) & (shape == "none")).alias("fails_run"))


def repo_fields(fields: Column) -> list[Column]:
    """The repository columns of a decoded repo body, dates as they were sent."""
    return ([J.count_or_zero(fields, key).alias(name) for name, key in REPO_COUNTS.items()]
            + [fields["value"][name].alias(name) for name in REPO_TEXTS])


def flatten_repo(responses: DataFrame) -> DataFrame:
    """Repository fields of every 200 repo response with a valid JSON body.
    Counts default to 0 when the key is absent and stay NULL when it is an
    explicit ``null``; texts are NULL when absent."""
    usable = (F.col("endpoint") == "repo") & (F.col("status") == OK) & J.is_valid_json("body")
    return (responses.where(usable)
            .withColumn("v", J.object_fields("body", [*REPO_COUNTS.values(), *REPO_TEXTS]))
            .select("response_id", "run_id", "ord", "fetched_at", *repo_fields(F.col("v")))
            .select("response_id", "run_id", "ord", "fetched_at", "stars", "forks", "watchers", "open_issues",
                    "language", "size_kb", J.iso_timestamp(F.col("created_at")).alias("created_at"),
                    J.iso_timestamp(F.col("updated_at")).alias("updated_at")))


def contributor_values(body: Column) -> dict[str, Column]:
    """Contributor count and commit total of a contributors body."""
    return {"total_contributors": J.array_length_or_zero(body),
            "total_commits": J.sum_totals(J.stats_elements(body))}


def activity_values(body: Column, recent_weeks: int = 4) -> dict[str, Column]:
    """Commits of all weeks in a commit-activity body, and of the last
    ``recent_weeks`` elements by position."""
    weeks = J.stats_elements(body)
    return {"commits_last_year": J.sum_totals(weeks),
            "commits_last_month": J.sum_totals(J.array_tail(weeks, recent_weeks))}


def _statistics(responses: DataFrame, endpoint: str, values: dict[str, Column]) -> DataFrame:
    ok = (F.col("status") == OK) & J.is_valid_json("body")
    return (responses.where(F.col("endpoint") == endpoint)
            .select("response_id", "run_id", "ord", *[F.when(ok, value).alias(name) for name, value in values.items()]))


def contributor_stats(responses: DataFrame) -> DataFrame:
    """``contributor_values`` per contributors response, NULL unless the call
    returned 200 with a JSON body."""
    return _statistics(responses, "contributors", contributor_values(F.col("body")))


def activity_stats(responses: DataFrame, recent_weeks: int = 4) -> DataFrame:
    """``activity_values`` per commit-activity response, NULL unless the call
    returned 200 with a JSON body."""
    return _statistics(responses, "commit_activity", activity_values(F.col("body"), recent_weeks))


def weekly_commit_series(responses: DataFrame) -> DataFrame:
    """One row per week element of every 200 commit-activity response."""
    return (responses.where((F.col("endpoint") == "commit_activity") & (F.col("status") == OK))
            .select("response_id", "run_id", "ord",
                    F.posexplode(J.stats_elements(F.col("body"))).alias("position", "e"))
            .select("response_id", "run_id", "ord", F.col("position").cast("int"),
                    F.timestamp_seconds(F.col("e.week")).alias("week_start"),
                    F.coalesce(F.col("e.total"), F.lit(0).cast("bigint")).alias("commits")))


def top_contributor_share(responses: DataFrame) -> DataFrame:
    """Largest contributor's commits against the total, per non-empty 200
    contributors response."""
    elems = J.stats_elements(F.col("body"))
    rows = (responses.where((F.col("endpoint") == "contributors") & (F.col("status") == OK))
            .select("response_id", "run_id", "ord", elems.alias("e"))
            .where(F.size("e") > 0))
    top = J.max_total(F.col("e"))
    total = J.sum_totals(F.col("e"))
    return rows.select("response_id", "run_id", "ord", top.alias("top_commits"),
                       total.alias("total_commits"),
                       F.when(total != 0, top / total).alias("share"))


def repo_metric_deltas(responses: DataFrame) -> DataFrame:
    """Star and fork changes of each entry from one run to its previous run
    with a usable star count."""
    counted = F.array_contains(F.json_object_keys("body"), REPO_COUNTS["stars"])
    flat = flatten_repo(responses.where(counted)).where(F.col("stars").isNotNull())
    w = Window.partitionBy("ord").orderBy("run_id")
    return flat.select(
        "ord", "run_id", "stars", "forks",
        (F.col("stars") - F.lag("stars").over(w)).alias("stars_delta"),
        (F.col("forks") - F.lag("forks").over(w)).alias("forks_delta"))


def assemble_endpoints(responses: DataFrame) -> DataFrame:
    """Per (run, entry) with a 200 repo call: the ids of its repo, contributor
    and activity responses, matched by ``ord`` so repeated names never
    multiply rows."""
    repo = (responses.where((F.col("endpoint") == "repo") & (F.col("status") == OK))
            .select("run_id", "ord", F.col("response_id").alias("repo_response_id")))
    contrib = (responses.where(F.col("endpoint") == "contributors")
               .select("run_id", "ord", F.col("response_id").alias("contributors_response_id")))
    activity = (responses.where(F.col("endpoint") == "commit_activity")
                .select("run_id", "ord", F.col("response_id").alias("activity_response_id")))
    return (repo.join(contrib, ["run_id", "ord"], "left")
            .join(activity, ["run_id", "ord"], "left"))


def run_entries(responses: DataFrame) -> DataFrame:
    """One stored row per run and catalog entry (``ord``) with all that was collected.

    Every response is read once and reduced to its few numbers before anything
    is shuffled; responses recorded twice fall together. ``collected`` tells
    whether the repo call returned 200, ``rejected`` whether a 200 body was no
    JSON object or array.
    """
    body, ok = F.col("body"), F.col("status") == OK
    read = responses.select("run_id", "ord", "fetched_at", "endpoint", "body", ok.alias("ok"),
                            J.shape(body).alias("shape"))

    def of(endpoint: str, value: Column) -> Column:
        return F.when(F.col("ok") & (F.col("shape") != "none") & (F.col("endpoint") == endpoint), value)

    fields = of("repo", J.object_fields(body, [*REPO_COUNTS.values(), *REPO_TEXTS]))
    statistics = ([of("contributors", value).alias(name) for name, value in contributor_values(body).items()]
                  + [of("commit_activity", value).alias(name) for name, value in activity_values(body).items()])
    reduced = read.select("run_id", "ord", (F.col("ok") & (F.col("shape") == "none")).alias("rejected"),
                          of("repo", F.lit(True)).alias("collected"), of("repo", F.col("fetched_at")).alias("fetched_at"),
                          fields.alias("v"), *statistics)
    # An entry without a repo body has no counts, not counts of 0.
    repo = [F.when(F.col("collected"), column).alias(name)
            for name, column in zip([*REPO_COUNTS, *REPO_TEXTS], repo_fields(F.col("v")))]
    flat = reduced.select("run_id", "ord", "rejected", "collected", "fetched_at", *repo, *REPO_STATISTICS)
    return store(flat.groupBy("run_id", "ord").agg(*[F.max(name).alias(name) for name in flat.columns[2:]]),
                 "run-entries")


def rejected_runs(entries: DataFrame) -> DataFrame:
    """Runs of ``run_entries`` holding a status-200 body that is no JSON object
    or array; such a run yields no repository rows at all."""
    return entries.where("rejected").select("run_id").distinct()


def entry_metrics(entries: DataFrame) -> DataFrame:
    """The ``run_entries`` with a 200 repo call, without those of rejected runs."""
    return entries.where("collected").join(rejected_runs(entries), "run_id", "left_anti")


def repo_rows_by_entry(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Repository staging rows for every run in ``run_entries``, with ``run_id`` and ``ord``.

    A run with any unparsable 200 body yields nothing; an entry whose repo
    call failed yields nothing; a failed statistics call leaves its two
    metrics NULL. Identity columns come from the catalog entry (by ``ord``);
    ``collected_at`` is the time the repo call returned.
    """
    names = broadcast_if_small(catalog.select(
        "ord", "name", "github_owner", F.col("github_repo").alias("github_repository_name")))
    rows = entry_metrics(entries).join(names, "ord").withColumnRenamed("fetched_at", "collected_at")
    return (rows.withColumns({name: J.iso_timestamp(F.col(name)) for name in ("created_at", "updated_at")})
            .select("run_id", "ord", *REPO_STAGING_COLUMNS))


def repo_snapshot_rows(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """``repo_rows_by_entry`` without the entries' ``ord``."""
    return repo_rows_by_entry(entries, catalog).drop("ord")


def raw_repo_records(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per run and entry, the record as collected before it is conformed to
    staging: identity under ``library_name``, ``owner`` and ``repo_name``,
    dates still ISO text, ``collected_at`` the repo call's return time."""
    names = catalog.select("ord", F.col("name").alias("library_name"), F.col("github_owner").alias("owner"),
                           F.col("github_repo").alias("repo_name"))
    return entry_metrics(entries).join(names, "ord").withColumnRenamed("fetched_at", "collected_at")
