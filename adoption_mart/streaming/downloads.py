"""Download counts kept current from the log read as a stream.

Each micro-batch is reduced to daily counts per project, appended to a delta
table under the micro-batch's epoch id. The append is idempotent per epoch, so
a batch replayed after a restart is not counted twice, and no streaming state
is kept: a row that arrives days late simply adds to its day in a later delta.
Which packages are tracked, their names and the date windows are applied on
reading, so the same counts serve every date and every state of the catalog.
:func:`compact_deltas` folds the deltas into one version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoption_mart import schemas
from adoption_mart.functions import dates
from adoption_mart.operators.catalog import tracked_packages
from adoption_mart.operators.downloads import attach_names, tracked_aggregate
from adoption_mart.sinks.tables import VersionedTable

# ``day`` is NULL for rows without a timestamp, which count all-time only.
DAILY_DELTA = T.StructType([
    T.StructField("pypi_name", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("downloads", T.LongType())])


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in the folder ``path`` (optionally only those
    whose name matches ``file_glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def log_stream(spark: SparkSession, path: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The download log files as a stream of (pypi_name, timestamp)."""
    return (file_stream(spark, path, schemas.DOWNLOAD_LOG_COUNTS, file_glob, max_files_per_trigger)
            .select(F.col("file.project").alias("pypi_name"), "timestamp"))


def run_daily_counts(spark: SparkSession, log_path: str, delta_root: str, checkpoint: str,
                     file_glob: str | None = None, max_files_per_trigger: int | None = None) -> VersionedTable:
    """Process every log row available now into daily-count deltas.
    Re-running with the same ``checkpoint`` picks up where it stopped."""
    delta = VersionedTable(spark, delta_root, DAILY_DELTA)

    def write(batch: DataFrame, epoch_id: int) -> None:
        counts = (batch.where(F.col("pypi_name").isNotNull())
                  .groupBy("pypi_name", dates.event_date("timestamp").alias("day"))
                  .agg(F.count(F.lit(1)).alias("downloads")))
        delta.append(counts, batch_id=f"epoch-{epoch_id:012d}")

    (log_stream(spark, log_path, file_glob, max_files_per_trigger).writeStream.foreachBatch(write)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return delta


def current_snapshot(delta: VersionedTable, catalog: DataFrame, as_of) -> DataFrame:
    """The download snapshot of the tracked packages as of ``as_of``, from the counts so far."""
    def total(inside: Column) -> Column:
        return F.sum(F.when(inside, F.col("downloads")).otherwise(0)).cast("bigint")

    day = F.col("day")
    counts = tracked_aggregate(delta.read(), tracked_packages(catalog), [], [
        F.sum("downloads").cast("bigint").alias("total_downloads_alltime"),
        total(dates.in_last_month(day, as_of)).alias("downloads_last_month"),
        total(dates.in_last_year(day, as_of)).alias("downloads_last_year")])
    return attach_names(counts, catalog).select(
        "name", "pypi_name", "total_downloads_alltime", "downloads_last_month", "downloads_last_year")


def current_daily(delta: VersionedTable, catalog: DataFrame) -> DataFrame:
    """Daily counts of the tracked packages so far."""
    return tracked_aggregate(delta.read().where(F.col("day").isNotNull()), tracked_packages(catalog), ["day"],
                             [F.sum("downloads").cast("bigint").alias("downloads")])


def compact_deltas(delta: VersionedTable) -> None:
    """Replace the accumulated deltas by their sum (one new version)."""
    delta.replace(delta.read().groupBy("pypi_name", "day").agg(F.sum("downloads").alias("downloads")))
