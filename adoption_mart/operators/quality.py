"""Checks and clean-up of the staging histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoption_mart.functions.text import strip_blanks

REPO_COUNT_COLUMNS = ["stars", "forks", "watchers", "open_issues", "size_kb",
                      "total_contributors", "total_commits", "commits_last_year",
                      "commits_last_month"]


def _any_negative(cols) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c) < 0, F.lit(False))
    return cond


def repo_history_reason() -> F.Column:
    """The first failed check of a repository staging row, else NULL."""
    return (F.when(F.col("name").isNull(), "null_name")
            .when(F.col("collected_at").isNull(), "null_collected_at")
            .when(F.col("name") != strip_blanks(F.col("name")), "blank_padded_name")
            .when(_any_negative(REPO_COUNT_COLUMNS), "negative_count")
            .when(F.col("updated_at") < F.col("created_at"), "updated_before_created"))


def split_repo_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with a ``reason``, clean rows unchanged)."""
    tagged = history.withColumn("reason", repo_history_reason())
    bad = tagged.where(F.col("reason").isNotNull())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    return bad, good


def download_history_reason() -> F.Column:
    """The first broken count invariant of a download staging row, else NULL."""
    counts = ["total_downloads_alltime", "downloads_last_month", "downloads_last_year"]
    return (F.when(F.col("downloads_last_year").isNull(), "null_year")
            .when(_any_negative(counts), "negative")
            .when(F.col("downloads_last_month") > F.col("downloads_last_year"), "month_above_year")
            .when(F.col("downloads_last_year") > F.col("total_downloads_alltime"), "year_above_alltime"))


def download_invariant_violations(history: DataFrame) -> DataFrame:
    return (history.withColumn("reason", download_history_reason())
            .where(F.col("reason").isNotNull()))


def compact(history: DataFrame) -> DataFrame:
    """Distinct rows over every column (NULLs equal). The shuffle hashes the
    whole row, so one name's many rows still spread over partitions."""
    return history.distinct()
