"""Jobs on tables that are reached by name, and on a live repository host."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoption_mart import schemas
from adoption_mart.operators import repos, snapshots
from adoption_mart.plans import jobs
from adoption_mart.session import ensure_utc, work_dir
from adoption_mart.sinks.catalog_tables import BatchTable, PublishedTable, create_schema
from adoption_mart.sinks.download_log import DownloadLog
from adoption_mart.sinks.tables import VersionedTable
from adoption_mart.sources import fetch
from adoption_mart.sources.catalog import read_catalog_files
from adoption_mart.sources.tables import Tables

log = logging.getLogger(__name__)


class NamedWarehouse(jobs.Warehouse):
    """The log, both staging histories and the mart as tables of one schema.

    Both histories are bucketed by name, so the mart is built without shuffling them.
    """

    def __init__(self, spark: SparkSession, schema: str, location: str | None = None):
        ensure_utc(spark)
        create_schema(spark, schema, location)
        self.spark, self.schema = spark, schema
        self.log = DownloadLog(spark, schema)
        self.repo_staging = BatchTable(spark, f"{schema}.repo_metrics_history", schemas.REPO_STAGING, bucket_by="name")
        self.download_staging = BatchTable(spark, f"{schema}.download_stats_history", schemas.DOWNLOAD_STAGING,
                                           bucket_by="name")
        self.mart = PublishedTable(spark, f"{schema}.tech_metrics")

    @classmethod
    def new(cls, spark: SparkSession, label: str) -> NamedWarehouse:
        """Empty tables in a new schema, stored in the shared work folder."""
        return cls(spark, f"{label}_{uuid.uuid4().hex[:12]}", work_dir(spark, label))

    def load(self, tables: Tables) -> None:
        """Take over a log and histories kept as files."""
        self.log.add(tables.download_log(), "loaded")
        self.repo_staging.append(tables.repo_history(), "loaded")
        self.download_staging.append(tables.download_history(), "loaded")

    def download_rows(self, tables: Tables, as_of) -> DataFrame:
        """The download staging batch as of ``as_of``, from the daily counts of the log."""
        return self.log.snapshot(tables.catalog(), as_of)

    def build_mart(self) -> DataFrame:
        return snapshots.sort_mart(snapshots.build_mart(self.repo_staging.read(), self.download_staging.read(),
                                                        bucketed=True))


def named_table_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full refreshes of the last two runs on named tables; returns the mart as an SQL query by name finds it."""
    warehouse = NamedWarehouse.new(spark, "named_table_refresh")
    tables = Tables(spark, root)
    warehouse.load(tables)
    last_two = tables.runs().orderBy(F.desc("run_id")).limit(2).collect()
    for run in reversed(last_two):
        jobs.require_mart(jobs.refresh(warehouse, root, run.run_id, run.as_of))
    return spark.sql(f"SELECT * FROM {warehouse.schema}.tech_metrics")


# The histories with the repository rows and download snapshots of both runs, then the mart over them.
NAMED_TABLE_REFRESH_SQL = jobs.appended_mart_sql(
    f"{jobs.repo_rows_of_run_sql(23)} UNION ALL {jobs.repo_rows_of_run_sql(24)}",
    f"{jobs.download_snapshot_sql('2024-05-31')} UNION ALL {jobs.download_snapshot_sql('2024-06-30')}")


def ingest_deliveries(warehouse: NamedWarehouse, catalog: DataFrame, deliveries: list[tuple[int, object, DataFrame]]) -> None:
    """Add each run's delivery of log rows and append the download snapshot as of its date.

    ``deliveries`` are (run, date, log rows) in order. A delivery or snapshot that
    is there already is skipped, so an interrupted job can be repeated.
    """
    for run_id, as_of, rows in deliveries:
        batch = f"run-{run_id:06d}"
        added = warehouse.log.add(rows, batch)
        written = warehouse.download_staging.append(warehouse.log.snapshot(catalog, as_of), batch).rows_written
        log.info("run %d: %d log rows added, %d snapshot rows written", run_id, added, written)


def ingest_live_run(warehouse: jobs.Warehouse, catalog_file: str, transport: fetch.Transport, run_id: int,
                    archive_root: str) -> jobs.StageOutcome:
    """Collect a run for the libraries of a catalog file and append its snapshot to staging.

    All answers are archived first and judged as a whole: the run is appended
    once, or reported as failed if the file is rejected, a call got no answer or a
    status-200 body is no JSON. A repeated run makes only the calls still missing.
    """
    entries, rejected = read_catalog_files(warehouse.spark, catalog_file)
    try:
        reasons = [row.reason for row in rejected.select("reason").distinct().collect()]
        if reasons:
            raise ValueError(f"{catalog_file}: {', '.join(reasons)}")
        responses = fetch.fetch_run(entries, transport, run_id, archive_root)
        batch = jobs.repo_rows_of_run(responses, entries, run_id)
        outcome = jobs.StageOutcome("repo_ingest", True, warehouse.repo_staging.append(
            batch, batch_id=f"run-{run_id}").rows_written)
    except (ValueError, fetch.RunIncomplete, jobs.RunRejected) as error:
        outcome = jobs.StageOutcome("repo_ingest", False, 0, str(error))
    log.info("run %d: %d rows written%s", run_id, outcome.rows_written, f" ({outcome.error})" if outcome.error else "")
    return outcome


def complete_runs(tables: Tables, transport: fetch.Transport, archive: VersionedTable, staging: VersionedTable) -> DataFrame:
    """Make the calls that all recorded runs still miss, then append each run's snapshot to staging once.

    Returns the rows with ``run_id``, ``ord`` and ``new_calls``: the calls made for the run and entry.
    """
    runs, catalog = tables.runs(), tables.catalog()
    answers = fetch.fetch_runs(catalog, runs, transport, archive, tables.responses(), fetch.usable_answer)
    rows = repos.repo_rows_by_entry(repos.run_entries(answers), catalog)
    written = staging.append_batches(rows, F.format_string("run-%06d", F.col("run_id")))
    calls = archive.read().groupBy("run_id", "ord").agg(F.count("*").alias("new_calls"))
    made = {row.run_id: row.calls for row in calls.groupBy("run_id").agg(F.sum("new_calls").alias("calls")).collect()}
    for run in runs.orderBy("run_id").collect():
        log.info("run %d: %d calls made, %d rows written", run.run_id, made.get(run.run_id, 0),
                 written.get(f"run-{run.run_id:06d}", 0))
    return rows.join(calls, ["run_id", "ord"], "left").withColumn("new_calls", F.coalesce("new_calls", F.lit(0).cast("bigint")))
