"""Read the project's Parquet tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adoption_mart import schemas
from adoption_mart.session import ensure_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with a declared schema (never inferred).

    A pruned schema reads only the listed (possibly nested) columns.
    """
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


class Tables:
    """The tables of one data folder, each read with its declared schema.

    Timestamps hold UTC wall-clock values and event dates are UTC dates, so
    the session time zone is pinned to UTC before anything is read.
    """

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root

    def catalog(self) -> DataFrame:
        return read_table(self.spark, self.root, "library_catalog")

    def runs(self) -> DataFrame:
        return read_table(self.spark, self.root, "collection_runs")

    def responses(self) -> DataFrame:
        return read_table(self.spark, self.root, "api_responses")

    def download_log(self, schema: T.StructType | None = None) -> DataFrame:
        return read_table(self.spark, self.root, "package_downloads",
                          schema or schemas.DOWNLOAD_LOG)

    def repo_history(self) -> DataFrame:
        return read_table(self.spark, self.root, "repo_metrics_history")

    def download_history(self) -> DataFrame:
        return read_table(self.spark, self.root, "download_stats_history")

    def submissions(self) -> DataFrame:
        return read_table(self.spark, self.root, "catalog_submissions")
