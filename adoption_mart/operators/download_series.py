"""Time series and breakdowns of tracked-package downloads.

Every operator first reduces the log with a partially aggregated count
(per package and day, version, installer or country), so the shuffle moves
one row per group per task whatever the share of a hot package. Windows
and joins then run on those small aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adoption_mart.functions import dates
from adoption_mart.functions.bags import nested_values
from adoption_mart.functions.text import fold
from adoption_mart.operators.downloads import only_tracked, tracked_aggregate
from adoption_mart.session import shared_root


def _n() -> Column:
    return F.count(F.lit(1)).alias("downloads")


def daily_counts(events: DataFrame, packages: DataFrame) -> DataFrame:
    """Rows per tracked package and UTC date (NULL timestamps left out)."""
    dated = events.where(F.col("timestamp").isNotNull())
    return tracked_aggregate(dated, packages, [dates.event_date("timestamp").alias("day")], [_n()])


def monthly_counts(events: DataFrame, packages: DataFrame) -> DataFrame:
    """Rows per tracked package and calendar month (first day of month)."""
    dated = events.where(F.col("timestamp").isNotNull())
    month = F.trunc(dates.event_date("timestamp"), "month").alias("month")
    return tracked_aggregate(dated, packages, [month], [_n()])


def _daily_with_presence(events: DataFrame, packages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(packages with any row, daily counts) from one pass over the log:
    rows without a timestamp form a NULL day, which marks presence only.
    The small per-day result is checkpointed so both outputs read it
    instead of scanning the log twice."""
    shared_root(events.sparkSession)
    counts = tracked_aggregate(events, packages, [dates.event_date("timestamp").alias("day")],
                               [_n()]).checkpoint()
    return counts.select("pypi_name").distinct(), counts.where(F.col("day").isNotNull())


def rolling_counts(events: DataFrame, packages: DataFrame, start, end,
                   window_days: int = dates.MONTH_WINDOW_DAYS) -> DataFrame:
    """For every tracked package with rows and every date D in
    [start, end]: rows dated D - window_days .. D (zero-download days
    included). A dense calendar per package (from ``start - window_days``)
    carries the daily counts; a row-based window then sums the trailing
    ``window_days + 1`` dates. The window is per package over at most a few
    thousand daily rows, so a hot package costs no more than any other."""
    start_c, end_c = dates.as_date(start), dates.as_date(end)
    present, daily = _daily_with_presence(events, packages)
    calendar = present.select(
        "pypi_name",
        F.explode(F.sequence(F.date_sub(start_c, window_days), end_c)).alias("day"))
    dense = (calendar.join(daily, ["pypi_name", "day"], "left")
             .select("pypi_name", "day", F.coalesce("downloads", F.lit(0)).alias("downloads")))
    w = Window.partitionBy("pypi_name").orderBy("day").rowsBetween(-window_days, 0)
    return (dense.select("pypi_name", "day", F.sum("downloads").over(w).cast("bigint").alias("downloads_29d"))
            .where(F.col("day") >= start_c))


def year_over_year(events: DataFrame, packages: DataFrame, as_of) -> DataFrame:
    """Last calendar year against the year before it; growth is
    last / prior - 1, NULL when the prior year is empty."""
    day = dates.event_date("timestamp")
    last_start = dates.year_start(as_of)
    prior_start = dates.minus_years(as_of, 2)
    prior_end = F.date_sub(last_start, 1)
    counts = tracked_aggregate(events, packages, [], [
        F.count_if(day.between(last_start, dates.as_date(as_of))).alias("last_year"),
        F.count_if(day.between(prior_start, prior_end)).alias("prior_year")])
    return counts.select("pypi_name", "last_year", "prior_year",
                         F.when(F.col("prior_year") != 0,
                                F.col("last_year") / F.col("prior_year") - 1).alias("growth"))


def top_by(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows ranked by ``value`` descending with rank = 1 + rows strictly
    above; rows with rank <= k are kept, so border ties all stay.

    The k-th largest value is found with a bounded top-k (``limit`` after a
    sort keeps k rows per task); every row at or above it is kept. Ranks
    come from the counts of the at most k distinct values above the border.
    """
    border = df.select(value).orderBy(F.desc(value)).limit(k).agg(F.min(value)).scalar()
    kept = df.where(F.col(value) >= border)
    per_value = kept.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(value, (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    return kept.join(ranks, value)


def window_breakdown(log: DataFrame, packages: DataFrame, key: Column, key_name: str,
                     start, end, with_share: bool = True) -> DataFrame:
    """Rows of each tracked package per ``key`` value (NULL is a group) in
    the dates ``start`` .. ``end``; optionally the share of the package's
    rows in the window."""
    rows = (log.select(F.col("file.project").alias("pypi_name"), "timestamp", key.alias(key_name))
            .where(dates.event_date("timestamp").between(dates.as_date(start), dates.as_date(end))))
    counts = tracked_aggregate(rows, packages, [key_name], [_n()])
    if not with_share:
        return counts
    total = F.sum("downloads").over(Window.partitionBy("pypi_name"))
    return counts.withColumn("share", F.col("downloads") / total)


def first_seen(events: DataFrame, as_of, window_days: int = dates.MONTH_WINDOW_DAYS) -> DataFrame:
    """First download date of every project (dates up to ``as_of``) and its
    downloads over that date and the next ``window_days`` dates."""
    as_of_c = dates.as_date(as_of)
    daily = (events.where(F.col("pypi_name").isNotNull())
             .select("pypi_name", dates.event_date("timestamp").alias("day"))
             .where(F.col("day") <= as_of_c)
             .groupBy("pypi_name", "day").agg(_n()))
    w = Window.partitionBy("pypi_name")
    return (daily.withColumn("first_day", F.min("day").over(w))
            .where(F.col("day") <= F.date_add("first_day", window_days))
            .groupBy(F.col("pypi_name").alias("project"), "first_day")
            .agg(F.sum("downloads").cast("bigint").alias("first_29d_downloads")))


def distinct_versions(log: DataFrame) -> DataFrame:
    """Distinct non-NULL versions per project. Counting the pairs of project
    and version first keeps it a hash aggregation that shrinks a hot project
    to its versions before the shuffle, with an exact result."""
    return (log.where(F.col("file.project").isNotNull())
            .groupBy(F.col("file.project").alias("project"), F.col("file.version").alias("version")).agg(_n())
            .groupBy("project").agg(F.count("version").alias("versions_estimate")))


def daily_percentiles(events: DataFrame, packages: DataFrame,
                      accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of each package's daily counts,
    over days with downloads. ``percentile_approx`` returns an actual daily
    count whose rank is within ``days / accuracy`` of the exact one."""
    daily = daily_counts(events, packages)
    pct = F.percentile_approx("downloads", [0.5, 0.9, 0.99], accuracy)
    return (daily.groupBy("pypi_name")
            .agg(F.count(F.lit(1)).alias("days"), pct.alias("p"))
            .select("pypi_name", "days", F.col("p")[0].cast("bigint").alias("p50"),
                    F.col("p")[1].cast("bigint").alias("p90"),
                    F.col("p")[2].cast("bigint").alias("p99")))


def case_variant_projects(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Log project names that differ from a tracked package but equal it
    after trimming and lower-casing, with the variant's row count."""
    projects = (events.where(F.col("pypi_name").isNotNull())
                .groupBy(F.col("pypi_name").alias("project")).agg(_n())
                .withColumn("__k", fold(F.col("project"))))
    tracked = (catalog.where(F.col("pypi_package").isNotNull())
               .select(F.col("pypi_package").alias("tracked_package")).distinct()
               .withColumn("__k", fold(F.col("tracked_package"))))
    return (projects.join(tracked, "__k")
            .where(F.col("project") != F.col("tracked_package"))
            .select("project", "tracked_package", "downloads"))


def quality_report(log: DataFrame, packages: DataFrame, as_of) -> DataFrame:
    """Per tracked package: rows, rows without a timestamp, rows dated after
    ``as_of`` and exact repeats (rows minus distinct rows, every column
    compared). Rows are told apart by two 64-bit hashes of all their fields, so
    only those cross the shuffle, and a hot package is spread over all tasks."""
    values = nested_values(log.schema)
    rows = log.select(F.col("file.project").alias("pypi_name"), F.col("timestamp").isNull().alias("timeless"),
                      F.coalesce(dates.event_date("timestamp") > dates.as_date(as_of), F.lit(False)).alias("future"),
                      *[F.xxhash64(F.lit(seed), *values).alias(f"hash{seed}") for seed in (1, 2)])
    distinct_rows = (only_tracked(rows, packages).groupBy("pypi_name", "timeless", "future", "hash1", "hash2")
                     .agg(F.count(F.lit(1)).alias("n")))
    total = lambda c: F.sum(c).cast("bigint")
    return distinct_rows.groupBy("pypi_name").agg(
        total("n").alias("rows"), total(F.when(F.col("timeless"), F.col("n")).otherwise(0)).alias("null_timestamp_rows"),
        total(F.when(F.col("future"), F.col("n")).otherwise(0)).alias("future_rows"),
        total(F.col("n") - 1).alias("repeated_rows"))


def release_adoption_lag(log: DataFrame, packages: DataFrame, share: float = 0.5) -> DataFrame:
    """Per tracked package and version: its first download date, the first
    date on which it took at least ``share`` of the package's downloads,
    and the days in between (NULL while it never did). NULL timestamps and
    NULL versions are left out; daily counts come from one aggregation."""
    rows = (log.select(F.col("file.project").alias("pypi_name"), F.col("file.version").alias("version"),
                       dates.event_date("timestamp").alias("day"))
            .where(F.col("day").isNotNull() & F.col("version").isNotNull()))
    # Read by three branches; materialised so the log is scanned once.
    shared_root(log.sparkSession)
    per_version = tracked_aggregate(rows, packages, ["version", "day"], [_n()]).checkpoint()
    per_day = per_version.groupBy("pypi_name", "day").agg(F.sum("downloads").alias("day_total"))
    firsts = per_version.groupBy("pypi_name", "version").agg(F.min("day").alias("first_day"))
    takeover = (per_version.join(per_day, ["pypi_name", "day"])
                .where(F.col("downloads") >= F.col("day_total") * share)
                .groupBy("pypi_name", "version").agg(F.min("day").alias("takeover_day")))
    return (firsts.join(takeover, ["pypi_name", "version"], "left")
            .select("pypi_name", "version", "first_day", "takeover_day",
                    F.datediff("takeover_day", "first_day").alias("lag_days")))
