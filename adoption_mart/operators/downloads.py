"""Download-log operators: scan projection, tracked filter and counts.

The log is the only input whose size grows with traffic, so every operator
here is shaped for it:

* only ``file.project`` and ``timestamp`` (plus whatever a breakdown needs)
  are read; the nested struct is pruned at the Parquet scan;
* the tracked-package filter is an IN-list on the scan for a small
  catalog, a broadcast semi-join when the catalog's size is checked to fit,
  so the log is never shuffled for it; past that limit the log is
  aggregated first and the (much smaller) counts are joined, so a hot
  package never meets a skewed join;
* every count is decomposable, so aggregation is partial per task before
  the shuffle, which absorbs a package holding a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoption_mart.functions import dates
from adoption_mart.operators.catalog import package_name_lookup, tracked_packages
from adoption_mart.operators.joins import BROADCAST_ROW_LIMIT, fits_broadcast
from adoption_mart.session import shared_root


def download_events(log: DataFrame) -> DataFrame:
    """The two fields the counts need: ``pypi_name`` (``file.project``, NULL
    when ``file`` is NULL) and ``timestamp``. No filter."""
    return log.select(F.col("file.project").alias("pypi_name"), "timestamp")


# Up to this many tracked packages the filter is an IN-list on the scan
# (a hash-set test inside the scan's generated code, ~3x faster here than
# a broadcast hash semi-join); beyond it a checked broadcast, then a shuffle.
INLIST_LIMIT = 10_000


def few_package_names(packages: DataFrame, limit: int = INLIST_LIMIT) -> list[str] | None:
    """The tracked names when there are at most ``limit`` of them (only
    ``limit + 1`` rows are ever fetched), else None."""
    rows = packages.select("pypi_name").limit(limit + 1).collect()
    return None if len(rows) > limit else [r[0] for r in rows]


def only_tracked(rows: DataFrame, packages: DataFrame,
                 inlist_limit: int = INLIST_LIMIT,
                 broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows whose ``pypi_name`` equals a tracked package exactly.

    ``packages`` has one column ``pypi_name``. A small catalog becomes an
    IN-list filter on the scan, a larger one a broadcast semi-join after
    its size is checked, else a shuffled semi-join (adaptive execution
    splits a hot package's partition).
    """
    names = few_package_names(packages, inlist_limit)
    if names is not None:
        return rows.where(F.col("pypi_name").isin(names))
    keys = packages.select("pypi_name")
    if fits_broadcast(keys, broadcast_limit):
        keys = F.broadcast(keys)
    return rows.join(keys, "pypi_name", "left_semi")


def tracked_aggregate(rows: DataFrame, packages: DataFrame,
                      keys: Sequence[str | Column], aggs: Sequence[Column],
                      inlist_limit: int = INLIST_LIMIT,
                      broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``groupBy(pypi_name, *keys).agg(*aggs)`` over tracked packages only.

    ``aggs`` must be decomposable counts or sums. A small catalog filters
    the rows on the scan (IN-list, or a checked broadcast semi-join) before
    the partial aggregation; past the broadcast limit the rows are
    aggregated first and the result is semi-joined, which moves only
    partial counts through the shuffle and never joins the hot package's
    raw rows.
    """
    keys = list(keys)
    names = few_package_names(packages, inlist_limit)
    if names is not None:
        return rows.where(F.col("pypi_name").isin(names)).groupBy("pypi_name", *keys).agg(*aggs)
    pkg = packages.select("pypi_name")
    if fits_broadcast(pkg, broadcast_limit):
        return (rows.join(F.broadcast(pkg), "pypi_name", "left_semi")
                .groupBy("pypi_name", *keys).agg(*aggs))
    return (rows.where(F.col("pypi_name").isNotNull())
            .groupBy("pypi_name", *keys).agg(*aggs)
            .join(pkg, "pypi_name", "left_semi"))


def window_counts(as_of) -> list[Column]:
    """All-time, last-four-week and last-year counts of a group of events.

    All-time counts every row (NULL and future timestamps included); the
    windows test the UTC date of ``timestamp`` against inclusive bounds.
    """
    day = dates.event_date("timestamp")
    return [
        F.count(F.lit(1)).alias("total_downloads_alltime"),
        F.count_if(dates.in_last_month(day, as_of)).alias("downloads_last_month"),
        F.count_if(dates.in_last_year(day, as_of)).alias("downloads_last_year"),
    ]


def download_counts(events: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Per tracked package with at least one row: the three counts.

    Columns: pypi_name, total_downloads_alltime, downloads_last_month,
    downloads_last_year. One pass over the log.
    """
    return tracked_aggregate(events, tracked_packages(catalog), [], window_counts(as_of))


def attach_names(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the display ``name`` of each ``pypi_name`` (the latest catalog
    entry listing it). The lookup is unique per package, so rows are
    neither added nor dropped."""
    lookup = package_name_lookup(catalog).select(
        F.col("pypi_package").alias("pypi_name"), "name")
    if fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
    return counts.join(lookup, "pypi_name", "left")


def download_snapshot(events: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """The download staging batch: one row per tracked package with rows,
    in staging column order, sorted by ``pypi_name``."""
    counts = download_counts(events, catalog, as_of)
    return (attach_names(counts, catalog)
            .select("name", "pypi_name",
                    F.col("total_downloads_alltime").cast("bigint"),
                    F.col("downloads_last_month").cast("bigint"),
                    F.col("downloads_last_year").cast("bigint"))
            .orderBy("pypi_name", F.desc("total_downloads_alltime")))


def project_totals(events: DataFrame, as_of) -> DataFrame:
    """The three counts for every non-NULL project in the log, tracked or
    not; names are compared exactly."""
    return (events.where(F.col("pypi_name").isNotNull())
            .groupBy(F.col("pypi_name").alias("project"))
            .agg(*window_counts(as_of))
            .select("project",
                    F.col("total_downloads_alltime").alias("downloads_alltime"),
                    "downloads_last_month", "downloads_last_year"))


def window_bounds(runs: DataFrame) -> DataFrame:
    """First and last dates of both snapshot windows for every run."""
    return runs.select(
        "run_id", "as_of",
        dates.month_start(F.col("as_of")).alias("month_start"),
        dates.year_start(F.col("as_of")).alias("year_start"),
        (F.datediff("as_of", dates.month_start(F.col("as_of"))) + 1).cast("int").alias("month_days"),
        (F.datediff("as_of", dates.year_start(F.col("as_of"))) + 1).cast("int").alias("year_days"))


def backfill_counts(events: DataFrame, catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """Download snapshots as of every run's date, in one job.

    The log is reduced once to daily counts per tracked package. Each run's
    windows are expanded into the dates they cover (29 and up to 367 per run),
    an equi-join on the date attaches every daily count to the runs whose
    windows hold it, and a second aggregation sums per (run, package). The
    all-time count does not depend on the date and is computed once.
    """
    packages = tracked_packages(catalog)
    day = dates.event_date("timestamp")
    # The small per-day result feeds two branches; checkpointing it keeps
    # the log to a single scan.
    shared_root(events.sparkSession)
    daily = tracked_aggregate(events, packages, [day.alias("day")],
                              [F.count(F.lit(1)).alias("n")]).checkpoint()
    alltime = daily.groupBy("pypi_name").agg(F.sum("n").alias("total_downloads_alltime"))
    run_days = (runs.select("run_id", "as_of")
                .select("run_id", "as_of",
                        F.explode(F.sequence(dates.year_start(F.col("as_of")), F.col("as_of"))).alias("day"))
                .select("run_id", "day",
                        (F.col("day") >= dates.month_start(F.col("as_of"))).alias("in_month")))
    windowed = (daily.where(F.col("day").isNotNull()).join(run_days, "day")
                .groupBy("run_id", "pypi_name")
                .agg(F.sum(F.when(F.col("in_month"), F.col("n")).otherwise(0)).alias("downloads_last_month"),
                     F.sum("n").alias("downloads_last_year")))
    # The result has a row for every run and package with rows, 0 for empty
    # windows, so the pairs are no more than the rows returned.
    base = alltime.crossJoin(runs.select("run_id").distinct())
    return (base.join(windowed, ["run_id", "pypi_name"], "left")
            .select("run_id", "pypi_name", "total_downloads_alltime",
                    F.coalesce("downloads_last_month", F.lit(0)).cast("bigint").alias("downloads_last_month"),
                    F.coalesce("downloads_last_year", F.lit(0)).cast("bigint").alias("downloads_last_year")))
