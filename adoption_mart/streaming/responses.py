"""Repository snapshots ingested from API responses read as a stream.

Every micro-batch first archives its responses not seen before, by run and
under the epoch id, so a replayed batch is not archived twice. Copies share
their run, so only the archived responses of the batch's own runs are compared.
A run is complete once its last call has arrived; it is then reduced from its
part of the archive and appended to repository staging under a run batch id,
exactly once. Work per micro-batch thus follows the runs it touches, not the
archive. A run holding an unparsable status-200 body appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoption_mart import schemas
from adoption_mart.operators import repos
from adoption_mart.session import shared_root
from adoption_mart.sinks.tables import VersionedTable
from adoption_mart.streaming.downloads import file_stream


class ResponseIngest:
    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame):
        self.spark = spark
        shared_root(spark)
        self.catalog = catalog
        self.archive = VersionedTable(spark, f"{root}/response_archive", schemas.API_RESPONSES)
        self.staging = VersionedTable(spark, f"{root}/repo_metrics_history", schemas.REPO_STAGING)
        self.checkpoint = f"{root}/_checkpoints/responses"

    def _archived(self, run_ids: list[int]) -> DataFrame:
        """The archived responses of these runs, read from their folders alone."""
        wanted = {f"run-{run_id:06d}" for run_id in run_ids}
        return self.archive.read(lambda batch_id: batch_id[batch_id.index("run-"):] in wanted)

    def _archive_batch(self, batch: DataFrame, epoch_id: int) -> None:
        touched = [row.run_id for row in batch.select("run_id").dropna().distinct().collect()]
        if not touched:
            return
        fresh = (batch.where(F.col("run_id").isNotNull()).dropDuplicates(["response_id"])
                 .join(self._archived(touched).select("response_id"), "response_id", "left_anti"))
        self.archive.append_batches(fresh, F.format_string(f"epoch-{epoch_id:012d}-run-%06d", F.col("run_id")))
        self.stage_runs(self.complete_runs(self._open(touched)))

    def _open(self, run_ids: list[int]) -> list[int]:
        """Those of the runs that are not staged yet."""
        staged = self.staging.batch_ids()
        return [run_id for run_id in run_ids if f"run-{run_id:06d}" not in staged]

    def complete_runs(self, run_ids: list[int]) -> list[int]:
        """Those of the runs of which every call has arrived: the repo call of each
        catalog entry and, where that returned 200, both statistics calls."""
        arrived = lambda endpoint: F.max(F.when(F.col("endpoint") == endpoint, 1).otherwise(0))
        failed = F.max(F.when((F.col("endpoint") == "repo") & (F.col("status") != repos.OK), 1).otherwise(0))
        entries = (self._archived(run_ids).groupBy("run_id", "ord")
                   .agg(arrived("repo").alias("repo"), failed.alias("failed"),
                        (arrived("contributors") + arrived("commit_activity")).alias("statistics"))
                   .where((F.col("repo") == 1) & ((F.col("failed") == 1) | (F.col("statistics") == 2)))
                   .join(self.catalog.select("ord"), "ord", "left_semi"))
        counts = entries.groupBy("run_id").count().where(F.col("count") == self.catalog.count())
        return sorted(row.run_id for row in counts.collect())

    def stage_runs(self, run_ids: list[int]) -> list[tuple[int, int]]:
        """Append those of the runs that are not staged yet; returns (run, rows).

        They are reduced together and written by one job, each run as its own
        batch (so a run is staged exactly once). The stream passes complete runs
        only. Call this for a run that will never be complete, because a call was
        lost, to stage what has arrived of it."""
        pending = self._open(run_ids)
        if not pending:
            return []
        entries = repos.run_entries(self._archived(pending))
        bad = {r[0] for r in repos.rejected_runs(entries).collect()}
        rows = repos.repo_snapshot_rows(entries, self.catalog)
        written = self.staging.append_batches(rows, F.format_string("run-%06d", F.col("run_id")))
        return [(run_id, 0 if run_id in bad else written.get(f"run-{run_id:06d}", 0))
                for run_id in pending]

    def run(self, path: str, file_glob: str | None = None,
            max_files_per_trigger: int | None = None) -> None:
        """Process every response file available now, staging
        each run once its last call has arrived."""
        stream = file_stream(self.spark, path, schemas.API_RESPONSES, file_glob, max_files_per_trigger)
        query = (stream.writeStream.foreachBatch(self._archive_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
