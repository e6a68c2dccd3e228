"""Learned views: automated-traffic share, forecast, anomalies, clusters."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoption_mart import schemas
from adoption_mart.operators import downloads as dl
from adoption_mart.operators import models, snapshots
from adoption_mart.operators.catalog import tracked_packages
from adoption_mart.operators.download_series import year_over_year
from adoption_mart.plans import DEFAULT_AS_OF
from adoption_mart.plans.series_queries import SERIES_START
from adoption_mart.session import store
from adoption_mart.sources.tables import Tables

log = logging.getLogger(__name__)


def ci_traffic_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Estimated share of each tracked package's downloads that comes from
    continuous integration, learned from the rows marked as CI."""
    t = Tables(spark, root)
    return models.ci_share(t.download_log(), tracked_packages(t.catalog()))


def download_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                      horizon_days: int = 28) -> DataFrame:
    """Daily download forecast of each tracked package for the four weeks
    after ``as_of``."""
    t = Tables(spark, root)
    events = dl.download_events(t.download_log(schemas.DOWNLOAD_LOG_COUNTS))
    return models.forecast(events, tracked_packages(t.catalog()), SERIES_START, as_of,
                           horizon_days=horizon_days)


def download_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What would have been forecast after every past run, next to the downloads that followed."""
    t = Tables(spark, root)
    events = dl.download_events(t.download_log(schemas.DOWNLOAD_LOG_COUNTS))
    past = t.runs().where(F.col("as_of") <= F.date_sub(F.lit(DEFAULT_AS_OF), 28))
    found = store(models.forecast_past_runs(events, tracked_packages(t.catalog()), past), "forecasts")
    error, naive = found.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))),
                             F.sum(F.abs(F.col("naive") - F.col("actual")))).first()
    log.info("total error %s, of the naive forecast %s", error, naive)
    return found


def download_anomaly_flags(spark: SparkSession, root: str, start=SERIES_START,
                           end=DEFAULT_AS_OF) -> DataFrame:
    """Days on which a tracked package's downloads depart from the same
    weekday of the eight weeks before, or after for the first eight weeks."""
    t = Tables(spark, root)
    events = dl.download_events(t.download_log(schemas.DOWNLOAD_LOG_COUNTS))
    return models.anomalies(events, tracked_packages(t.catalog()), start, end)


def library_adoption_clusters(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                              k: int = 4) -> DataFrame:
    """Libraries grouped by stars, commits, downloads and download growth."""
    t = Tables(spark, root)
    mart = snapshots.build_mart(t.repo_history(), t.download_history())
    events = dl.download_events(t.download_log(schemas.DOWNLOAD_LOG_COUNTS))
    packages = mart.select("pypi_name").where(F.col("pypi_name").isNotNull()).distinct()
    growth = year_over_year(events, packages, as_of).select("pypi_name", "growth")
    out, _ = models.cluster_libraries(models.adoption_features(mart, growth), k=k)
    return out.drop("features")
