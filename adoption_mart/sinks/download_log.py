"""The download log as a named table, with the daily counts of all it holds.

The log grows by deliveries. Each is counted once, right after it was added;
snapshots are sums of these counts and read no log rows. Late rows simply count
for their day when they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoption_mart import schemas
from adoption_mart.functions import dates
from adoption_mart.sinks.catalog_tables import BatchTable
from adoption_mart.streaming.downloads import DAILY_DELTA, current_snapshot

LOG = T.StructType([*schemas.DOWNLOAD_LOG.fields, T.StructField("day", T.DateType())])


class DownloadLog:
    """``<schema>.package_downloads``, partitioned by ``day`` (the UTC date, null
    for rows without a time), and ``<schema>.daily_downloads``."""

    def __init__(self, spark: SparkSession, schema: str):
        self.rows = BatchTable(spark, f"{schema}.package_downloads", LOG, partition_by=("day",))
        self.daily = BatchTable(spark, f"{schema}.daily_downloads", DAILY_DELTA)

    def add(self, rows: DataFrame, delivery: str) -> int:
        """Add one delivery and count it. One that is there already is left as
        it is, and only counted if an interrupted call didn't get to that. Returns the rows added."""
        added = self.rows.append(rows.withColumn("day", dates.event_date("timestamp")), delivery).rows_written
        new = self.rows.read_batch(delivery).where(F.col("file.project").isNotNull())
        self.daily.append(new.groupBy(F.col("file.project").alias("pypi_name"), "day")
                          .agg(F.count("*").alias("downloads")), delivery)
        return added

    def between(self, first, last) -> DataFrame:
        """Log rows of the days ``first`` to ``last``; only their folders are read."""
        return self.rows.read().where(F.col("day").between(dates.as_date(first), dates.as_date(last)))

    def snapshot(self, catalog: DataFrame, as_of) -> DataFrame:
        """Download staging rows as of ``as_of`` from all deliveries so far."""
        return current_snapshot(self.daily, catalog, as_of)
