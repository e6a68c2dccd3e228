"""Streaming jobs run to completion over the tables available now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adoption_mart.plans import DEFAULT_AS_OF
from adoption_mart.session import work_dir
from adoption_mart.sources.tables import Tables
from adoption_mart.streaming import downloads as sd
from adoption_mart.streaming.responses import ResponseIngest


def download_counts_streaming(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The download snapshot maintained from the log read as a stream."""
    work = work_dir(spark, "download_counts_streaming")
    delta = sd.run_daily_counts(spark, root, f"{work}/daily_deltas", f"{work}/_checkpoint",
                                file_glob="package_downloads.parquet")
    return sd.current_snapshot(delta, Tables(spark, root).catalog(), as_of)


def download_daily_counts_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Daily download counts maintained from the log read as a stream."""
    work = work_dir(spark, "download_daily_counts_streaming")
    delta = sd.run_daily_counts(spark, root, f"{work}/daily_deltas", f"{work}/_checkpoint",
                                file_glob="package_downloads.parquet")
    return sd.current_daily(delta, Tables(spark, root).catalog())


def response_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Repository staging filled from the responses read as a stream."""
    ingest = ResponseIngest(spark, work_dir(spark, "response_stream_ingest"),
                            Tables(spark, root).catalog())
    ingest.run(root, file_glob="api_responses.parquet")
    return ingest.staging.read()
