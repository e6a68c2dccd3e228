"""Views of libraries over time and by their catalog ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adoption_mart.functions import dates
from adoption_mart.functions.bags import hash_sums
from adoption_mart.operators.catalog import tracked_packages
from adoption_mart.operators.downloads import backfill_counts, tracked_aggregate
from adoption_mart.operators.repos import entry_metrics, weekly_commit_series
from adoption_mart.operators.snapshots import top_rows
from adoption_mart.schemas import MART_COLUMNS

PANEL_METRICS = ["stars", "forks", "watchers", "open_issues", "size_kb", "total_contributors",
                 "total_commits", "commits_last_year", "commits_last_month"]


def mart_by_id(catalog: DataFrame, repo_history: DataFrame, download_history: DataFrame) -> DataFrame:
    """The adoption mart with one ``library_id`` per catalog entry.

    Histories are matched by repository and by package, never by the display
    names stored in them, so a renamed library keeps its history.
    """
    entries = catalog.select(F.col("ord").alias("library_id"), "name", "github_owner",
                             F.col("github_repo").alias("github_repository_name"),
                             F.col("pypi_package").alias("pypi_name"))
    repository = ["github_owner", "github_repository_name"]
    newest = top_rows(repo_history, repository, "collected_at").drop("name")
    peak = top_rows(download_history, "pypi_name", "downloads_last_year").drop("name")
    return (entries.join(newest, repository).join(peak, "pypi_name", "left")
            .select("library_id", *MART_COLUMNS))


def validity_periods(repo_history: DataFrame) -> DataFrame:
    """Periods in which each name's newest snapshot stayed the same.

    A snapshot is the set of a name's rows of one ``collected_at``. Windows run
    over one row per snapshot, not over the history's rows.
    """
    rows = repo_history.where(F.col("name").isNotNull() & F.col("collected_at").isNotNull()).distinct()
    state = [c for c in rows.columns if c not in ("name", "collected_at")]
    by_time = Window.partitionBy("name").orderBy("collected_at")
    starts = (rows.groupBy("name", "collected_at").agg(hash_sums(state).alias("state"))
              .withColumn("before", F.lag("state").over(by_time))
              .where(~F.col("state").eqNullSafe(F.col("before")))
              .select("name", "collected_at", F.lead("collected_at").over(by_time).alias("valid_to")))
    return (rows.join(starts, ["name", "collected_at"])
            .select("name", *state, F.col("collected_at").alias("valid_from"), "valid_to"))


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Names whose rows differ between two marts, and the columns that differ.

    One aggregation over both marts: rows before count -1, rows after 1, so
    the sums of equal rows cancel out.
    """
    side = F.col("side")
    both = before.withColumn("side", F.lit(-1)).unionByName(after.withColumn("side", F.lit(1)))
    same = F.array(F.lit(0), F.lit(0)).cast("array<decimal(38,0)>")

    def differs(columns: list[str]):
        return hash_sums(columns, side).cast("array<decimal(38,0)>") != same

    names = (both.groupBy("name").agg(
        F.count_if(side < 0).alias("rows_before"), F.count_if(side > 0).alias("rows_after"),
        differs(MART_COLUMNS).alias("differs"),
        F.array_compact(F.array(*[F.when(differs([c]), F.lit(c)) for c in MART_COLUMNS])).alias("columns"))
        .where("differs"))
    change = (F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed")
              .otherwise("changed"))
    return names.select("name", change.alias("change"), "rows_before", "rows_after",
                        F.when(change == "changed", F.col("columns")).alias("changed_columns"))


def adoption_panel(entries: DataFrame, catalog: DataFrame, events: DataFrame, runs: DataFrame) -> DataFrame:
    """Every library's repository metrics and downloads as of every run.

    The result has a row for each run and entry, metrics or not, so the runs
    are paired with all entries first. ``entries`` come from ``run_entries``.
    """
    frame = catalog.select("ord", "name", F.col("pypi_package").alias("pypi_name")).crossJoin(
        runs.select("run_id", "as_of"))
    counts = backfill_counts(events, catalog, runs).drop("total_downloads_alltime")
    return (frame.join(entry_metrics(entries).select("run_id", "ord", *PANEL_METRICS), ["run_id", "ord"], "left")
            .join(counts, ["run_id", "pypi_name"], "left")
            .select("run_id", "as_of", "ord", "name", "pypi_name", *PANEL_METRICS,
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("downloads_last_month", "downloads_last_year")]))


def metric_correlations(panel: DataFrame) -> DataFrame:
    """Spearman's rank correlation of each metric with yearly downloads, per run.

    Equal values share the mean of their ranks. NULL if a side has fewer than
    two distinct values.
    """
    rows = (panel.unpivot(["run_id", "downloads_last_year"], PANEL_METRICS, "metric", "value")
            .withColumn("known", F.col("value").isNotNull()))
    group = ["run_id", "metric", "known"]

    def mean_rank(column: str):
        ties = F.count(F.lit(1)).over(Window.partitionBy(*group, column))
        return F.rank().over(Window.partitionBy(*group).orderBy(column)) + (ties - 1) / 2

    x, y = (F.when(F.col("known"), F.col(c)) for c in ("x", "y"))
    varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # ``corr`` itself fails where a side has no spread.
    ratio = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    correlation = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), ratio))
    return (rows.withColumn("x", mean_rank("value")).withColumn("y", mean_rank("downloads_last_year"))
            .groupBy("run_id", "metric")
            .agg(F.count("value").alias("libraries"), F.when(varied, correlation).alias("correlation")))


WEEK_SECONDS = 7 * 24 * 3600


def weekly_adoption(responses: DataFrame, catalog: DataFrame, events: DataFrame) -> DataFrame:
    """One weekly series per library out of the overlapping yearly commit reports of
    all runs, next to the downloads of the same seven days.

    The newest report of a week counts. Downloads are NULL for weeks that start
    before the log does. The log is counted by week before it meets the reports.
    """
    newest = F.struct("run_id", "response_id", "position")
    weeks = (weekly_commit_series(responses).where(F.col("week_start").isNotNull())
             .groupBy("ord", "week_start").agg(F.max_by("commits", newest).alias("commits"))
             .join(catalog.select("ord", "name", F.col("pypi_package").alias("pypi_name")), "ord"))
    # Seconds by which reported weeks start after a whole number of weeks: one value unless hosts count differently.
    starts = [row[0] for row in weeks.select(F.pmod(F.unix_seconds("week_start"), F.lit(WEEK_SECONDS))).distinct().collect()]
    first = events.agg(F.min("timestamp")).first()[0]
    start = F.explode(F.array(*[F.lit(s) for s in starts]).cast("array<bigint>"))
    seconds = F.unix_seconds("timestamp")
    in_week = (events.where(F.col("timestamp").isNotNull()).select("pypi_name", "timestamp", start.alias("start"))
               .select("pypi_name", F.timestamp_seconds(seconds - F.pmod(seconds - F.col("start"), F.lit(WEEK_SECONDS)))
                       .alias("week_start")))
    downloads = tracked_aggregate(in_week, tracked_packages(catalog), ["week_start"], [F.count("*").alias("downloads")])
    covered = F.col("week_start") >= F.lit(first).cast("timestamp")
    return weeks.join(downloads, ["pypi_name", "week_start"], "left").select(
        "ord", "week_start", "name", "pypi_name", "commits",
        F.when(covered, F.coalesce("downloads", F.lit(0))).cast("bigint").alias("downloads"))


def outdated_downloads(mart: DataFrame, events: DataFrame, as_of) -> DataFrame:
    """Packages whose yearly downloads in the mart differ from those of the year up to ``as_of``."""
    published = (mart.where(F.col("pypi_name").isNotNull()).groupBy("name", "pypi_name")
                 .agg(F.max("downloads_last_year").alias("published_downloads")))
    in_year = events.where(dates.in_last_year(dates.event_date("timestamp"), as_of))
    current = tracked_aggregate(in_year, published.select("pypi_name").distinct(), [], [F.count("*").alias("n")])
    counted = published.join(current, "pypi_name", "left").withColumn(
        "current_downloads", F.coalesce("n", F.lit(0)).cast("bigint"))
    excess = F.col("published_downloads") - F.col("current_downloads")
    return counted.select("name", "pypi_name", "published_downloads", "current_downloads",
                          excess.alias("excess")).where(F.col("excess") != 0)
