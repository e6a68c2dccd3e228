"""Snapshot selection over the staging histories and the mart join.

The newest repository row and the peak download row of each name are found
the way a self-join to a grouped maximum states it: a partially aggregated
``max`` per name, then an equi-join on (name, value). Because the join key
includes the value, the rows of a name holding a large share of the history
spread over many partitions instead of meeting in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adoption_mart.schemas import MART_COLUMNS


def group_max(history: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """Largest non-NULL ``value`` per ``key``; a NULL key is its own group
    and a group with no value gets NULL."""
    return history.groupBy(key).agg(F.max(value).alias(alias or f"max_{value}"))


def top_rows(history: DataFrame, key: str | list[str], value: str, bucketed: bool = False) -> DataFrame:
    """Every row whose ``value`` equals the largest of its ``key`` (one
    column or several), ties and repeated rows kept. Rows with a NULL key
    or value never qualify.

    A history stored in buckets by ``key`` is joined on the key alone
    (``bucketed``), so that it need not be shuffled.
    """
    keys = [key] if isinstance(key, str) else list(key)
    usable = history.where(F.col(value).isNotNull())
    for k in keys:
        usable = usable.where(F.col(k).isNotNull())
    # The maxima are derived data: adaptive execution measures them at run
    # time and broadcasts them only when they are small.
    renamed = {k: f"__key_{i}" for i, k in enumerate(keys)}
    best = (usable.groupBy(*keys).agg(F.max(value).alias("__best"))
            .withColumnsRenamed(renamed))
    cond = F.col(value) >= F.col("__best") if bucketed else F.col(value) == F.col("__best")
    for k, alias in renamed.items():
        cond = cond & (F.col(k) == F.col(alias))
    return usable.join(best, cond).select(*history.columns)


def latest_repo_snapshot(repo_history: DataFrame, bucketed: bool = False) -> DataFrame:
    """Each name's newest repository rows (ties kept)."""
    return top_rows(repo_history, "name", "collected_at", bucketed)


def peak_download_snapshot(download_history: DataFrame, bucketed: bool = False) -> DataFrame:
    """Each name's download rows with the highest yearly count (ties kept)."""
    return top_rows(download_history, "name", "downloads_last_year", bucketed)


def combine(repos: DataFrame, downloads: DataFrame) -> DataFrame:
    """Left-join repository rows to download rows on ``name``: repository-only
    names get NULL download columns, download-only names vanish, ties
    multiply. Columns in mart order; ``collected_at`` is not carried."""
    d = downloads.select("name", "pypi_name", "total_downloads_alltime",
                         "downloads_last_year", "downloads_last_month")
    return repos.join(d, "name", "left").select(*MART_COLUMNS)


def build_mart(repo_history: DataFrame, download_history: DataFrame, bucketed: bool = False) -> DataFrame:
    """The adoption mart from both staging histories (unsorted)."""
    return combine(latest_repo_snapshot(repo_history, bucketed), peak_download_snapshot(download_history, bucketed))


def sort_mart(mart: DataFrame) -> DataFrame:
    return mart.orderBy("name")


def language_summary(mart: DataFrame) -> DataFrame:
    """Per repository language (NULL is a group): rows, distinct names and
    the largest star and yearly download counts."""
    return (mart.groupBy("language")
            .agg(F.count(F.lit(1)).alias("mart_rows"),
                 F.count_distinct("name").alias("libraries"),
                 F.max("stars").alias("max_stars"),
                 F.max("downloads_last_year").alias("max_downloads_last_year")))


def merge_mart(published: DataFrame, repo_history: DataFrame, download_history: DataFrame,
               names: DataFrame) -> DataFrame:
    """Upsert by name: keep published rows of names not in ``names`` and
    rebuild the rows of the touched names from the (appended) histories.

    A mart row depends only on its own name's history rows, so the result
    equals a full rebuild while reading only the touched names' rows.
    """
    keep = published.join(names, "name", "left_anti")
    rebuilt = build_mart(repo_history.join(names, "name", "left_semi"),
                         download_history.join(names, "name", "left_semi"))
    return keep.unionByName(rebuilt)


def rows_leading_by_run(history: DataFrame, key: str, value: str, runs: list[int]) -> DataFrame:
    """``top_rows`` after each of the ``runs``, with a ``run_id`` column.

    ``since`` is the run that brought a row. The highest value of each name is
    followed from run to run; while it stays the same, the rows holding it lead.
    The whole history is read once, and only leading rows are repeated.
    """
    usable = history.where(F.col(value).isNotNull() & F.col(key).isNotNull())
    in_order = Window.partitionBy("__key").orderBy("__from")
    highest = (usable.groupBy(F.col(key).alias("__key"), F.col("since").alias("__from")).agg(F.max(value).alias("__best"))
               .withColumn("__best", F.max("__best").over(in_order))
               .groupBy("__key", "__best").agg(F.min("__from").alias("__from"))
               .withColumn("__until", F.lead("__from", 1, max(runs) + 1).over(in_order)))
    leading = usable.join(highest, (F.col(key) == F.col("__key")) & (F.col(value) == F.col("__best")))
    led = F.filter(F.array(*[F.lit(run).cast("bigint") for run in runs]),
                   lambda run: (run >= F.greatest("since", "__from")) & (run < F.col("__until")))
    return leading.select(F.explode(led).alias("run_id"), *[c for c in history.columns if c != "since"])


def build_mart_per_run(repo_history: DataFrame, download_history: DataFrame, runs: list[int]) -> DataFrame:
    """The mart after each run in one plan. Both histories carry ``since``:
    the run that brought the row, which is part of staging from then on."""
    repos = rows_leading_by_run(repo_history, "name", "collected_at", runs)
    downloads = rows_leading_by_run(download_history, "name", "downloads_last_year", runs).select(
        "run_id", "name", "pypi_name", "total_downloads_alltime", "downloads_last_year",
        "downloads_last_month")
    return repos.join(downloads, ["run_id", "name"], "left").select("run_id", *MART_COLUMNS)
