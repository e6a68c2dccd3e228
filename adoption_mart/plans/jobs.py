"""The write jobs: staging appends, mart publishing and full refreshes.

A :class:`Warehouse` names the three tables of one deployment (repository
staging, download staging, published mart), each a :class:`VersionedTable`
under one folder. Jobs compute their batch as a DataFrame, append or
publish it, and report ``(stage, succeeded, rows_written)``.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoption_mart import schemas
from adoption_mart.operators import downloads as dl
from adoption_mart.operators import quality, repos, snapshots
from adoption_mart.sinks.tables import VersionedTable, WriteResult
from adoption_mart.session import shared_root, work_dir
from adoption_mart.plans import DEFAULT_AS_OF
from adoption_mart.plans.download_queries import (
    DOWNLOAD_BACKFILL_SQL, DOWNLOAD_SNAPSHOT_SQL, download_backfill_rows, download_snapshot_sql)
from adoption_mart.plans.mart_queries import leading_rows_sql, mart_sql
from adoption_mart.plans.repo_queries import (
    REPO_ROWS_ALL_RUNS_SQL, REPO_SNAPSHOT_SQL, repo_rows_of_run_sql)
from adoption_mart.sources.tables import Tables, table_path

log = logging.getLogger(__name__)

STAGES = ("repo_ingest", "download_ingest", "mart_build")


class RunRejected(RuntimeError):
    """A collection run holds a status-200 body that is not valid JSON."""


@dataclass
class StageOutcome:
    stage: str
    succeeded: bool
    rows_written: int
    error: str | None = None


class Warehouse:
    """Repository staging, download staging and the mart under one folder."""

    def __init__(self, spark: SparkSession, root: str, repo_base: list[str] | None = None,
                 download_base: list[str] | None = None):
        self.spark = spark
        shared_root(spark)
        self.root = root.rstrip("/")
        self.repo_staging = VersionedTable(spark, f"{self.root}/repo_metrics_history",
                                           schemas.REPO_STAGING, repo_base)
        self.download_staging = VersionedTable(spark, f"{self.root}/download_stats_history",
                                               schemas.DOWNLOAD_STAGING, download_base)
        self.mart = VersionedTable(spark, f"{self.root}/tech_metrics", schemas.MART)

    @classmethod
    def seeded(cls, spark: SparkSession, data_root: str, label: str) -> "Warehouse":
        """A new warehouse in the shared work folder whose staging tables
        start as the histories stored in ``data_root`` (read in place, never
        copied or modified)."""
        return cls(spark, work_dir(spark, label),
                   repo_base=[table_path(data_root, "repo_metrics_history")],
                   download_base=[table_path(data_root, "download_stats_history")])

    def download_rows(self, tables: Tables, as_of) -> DataFrame:
        """The download staging batch as of ``as_of``, sorted by package."""
        return download_batch(tables, as_of)

    def build_mart(self) -> DataFrame:
        return snapshots.sort_mart(snapshots.build_mart(self.repo_staging.read(),
                                                        self.download_staging.read()))

    def publish_mart(self, batch_id: str | None = None) -> WriteResult:
        """Replace the mart with one built from both staging histories."""
        return self.mart.replace(self.build_mart(), batch_id)


# -- batches ----------------------------------------------------------------

def repo_batch(spark: SparkSession, data_root: str, run_id: int) -> DataFrame:
    """Repository staging rows of one run; raises :class:`RunRejected` when
    the run holds an unparsable status-200 body."""
    t = Tables(spark, data_root)
    return repo_rows_of_run(t.responses(), t.catalog(), run_id)


def repo_rows_of_run(responses: DataFrame, catalog: DataFrame, run_id: int) -> DataFrame:
    """Repository staging rows of one run; raises :class:`RunRejected` for an unparsable one."""
    entries = repos.run_entries(responses.where(F.col("run_id") == run_id))
    if not repos.rejected_runs(entries).isEmpty():
        raise RunRejected(f"run {run_id} holds an unparsable status-200 body")
    return repos.repo_snapshot_rows(entries, catalog).drop("run_id")


def download_batch(tables: Tables, as_of) -> DataFrame:
    """The download staging batch counted from the whole log, sorted by package."""
    events = dl.download_events(tables.download_log(schemas.DOWNLOAD_LOG_COUNTS))
    return dl.download_snapshot(events, tables.catalog(), as_of)


def latest_run(spark: SparkSession, data_root: str) -> int:
    return Tables(spark, data_root).responses().agg(F.max("run_id")).first()[0]


def run_as_of(spark: SparkSession, data_root: str, run_id: int) -> dt.date:
    row = Tables(spark, data_root).runs().where(F.col("run_id") == run_id).select("as_of").first()
    if row is None:
        raise ValueError(f"unknown run {run_id}")
    return row[0]


def last_as_of(spark: SparkSession, data_root: str) -> dt.date:
    """The date of the last collection run."""
    return Tables(spark, data_root).runs().agg(F.max("as_of")).first()[0]


# -- full refresh -----------------------------------------------------------

def refresh(wh: Warehouse, data_root: str, run_id: int, as_of,
            refresh_id: str | None = None,
            stages: tuple[str, ...] = STAGES) -> list[StageOutcome]:
    """Repository ingest, download ingest and mart publish in one session.

    A failing stage is reported and the next stages still run over whatever
    staging holds. With a ``refresh_id`` the appends are idempotent: a
    restart of the same refresh skips batches already committed, so no
    batch is appended twice.
    """
    spark = wh.spark
    outcomes = []
    finished = set(completed_stages(wh, refresh_id)) if refresh_id else set()
    for stage in stages:
        if stage in finished:
            log.info("stage %s of %s already completed; skipped", stage, refresh_id)
            outcomes.append(StageOutcome(stage, True, 0))
            continue
        try:
            if stage == "repo_ingest":
                res = wh.repo_staging.append(
                    repo_batch(spark, data_root, run_id),
                    batch_id=f"{refresh_id}-repo" if refresh_id else None)
            elif stage == "download_ingest":
                res = wh.download_staging.append(
                    wh.download_rows(Tables(spark, data_root), as_of),
                    batch_id=f"{refresh_id}-downloads" if refresh_id else None)
            elif stage == "mart_build":
                # Only a mart that holds both appends completes the refresh.
                whole = refresh_id and {"repo_ingest", "download_ingest"} <= set(completed_stages(wh, refresh_id))
                res = wh.publish_mart(batch_id=f"{refresh_id}-mart" if whole else None)
            else:
                raise ValueError(f"unknown stage {stage}")
            outcomes.append(StageOutcome(stage, True, res.rows_written))
        except Exception as exc:  # a failed stage must not stop the others
            outcomes.append(StageOutcome(stage, False, 0, f"{type(exc).__name__}: {exc}"))
    for o in outcomes:
        log.info("stage %s: %s, %d rows written%s", o.stage,
                 "succeeded" if o.succeeded else "failed", o.rows_written,
                 f" ({o.error})" if o.error else "")
    return outcomes


def require_mart(outcomes: list[StageOutcome]) -> None:
    """Raise if the refresh could not publish its mart."""
    for outcome in outcomes:
        if outcome.stage == "mart_build" and not outcome.succeeded:
            raise RuntimeError(f"the mart was not published: {outcome.error}")


def completed_stages(wh: Warehouse, refresh_id: str) -> list[str]:
    """Stages of refresh ``refresh_id`` whose write is committed; a
    restart skips them."""
    done = []
    if wh.repo_staging.has_batch(f"{refresh_id}-repo"):
        done.append("repo_ingest")
    if wh.download_staging.has_batch(f"{refresh_id}-downloads"):
        done.append("download_ingest")
    if wh.mart.has_batch(f"{refresh_id}-mart"):
        done.append("mart_build")
    return done


def report_frame(spark: SparkSession, outcomes: list[StageOutcome]) -> DataFrame:
    return spark.createDataFrame([(o.stage, o.succeeded, o.rows_written) for o in outcomes],
                                 schemas.RUN_REPORT)


# -- registered jobs ----------------------------------------------------------

def repo_ingest(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Append one run's repository snapshot (default: the newest run) to
    repository staging; returns the rows appended."""
    run_id = latest_run(spark, root) if run_id is None else run_id
    wh = Warehouse.seeded(spark, root, "repo_ingest")
    try:
        batch = repo_batch(spark, root, run_id)
    except RunRejected:
        batch = spark.createDataFrame([], schemas.REPO_STAGING)
    res = wh.repo_staging.append(batch, batch_id=f"run-{run_id}")
    return _read_batch(spark, res, schemas.REPO_STAGING)


def download_ingest(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Append the download snapshot as of ``as_of`` (default: the date of
    the last collection run) to download staging; returns the rows appended."""
    as_of = last_as_of(spark, root) if as_of is None else as_of
    wh = Warehouse.seeded(spark, root, "download_ingest")
    res = wh.download_staging.append(download_batch(Tables(spark, root), as_of), batch_id=f"as-of-{as_of}")
    return _read_batch(spark, res, schemas.DOWNLOAD_STAGING)


def _read_batch(spark, res: WriteResult, schema) -> DataFrame:
    if res.location is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(res.location)


def replay_repo_runs(wh: Warehouse, root: str) -> list[StageOutcome]:
    """Append every recorded run's repository rows as one batch per run
    (idempotent per run), all runs in one write. A rejected run appends
    nothing and is reported as failed. The responses are reduced once for
    all runs."""
    spark = wh.spark
    t = Tables(spark, root)
    entries = repos.run_entries(t.responses())
    bad = {r[0] for r in repos.rejected_runs(entries).collect()}
    rows = repos.repo_snapshot_rows(entries, t.catalog())
    written = wh.repo_staging.append_batches(rows, F.format_string("run-%06d", F.col("run_id")))
    outcomes = []
    for run_id in [r[0] for r in t.runs().select("run_id").orderBy("run_id").collect()]:
        if run_id in bad:
            outcomes.append(StageOutcome(f"repo_ingest run {run_id}", False, 0,
                                         "unparsable status-200 body"))
        else:
            outcomes.append(StageOutcome(f"repo_ingest run {run_id}", True,
                                         written.get(f"run-{run_id:06d}", 0)))
    return outcomes


def repo_ingest_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Replay every recorded run in ascending order, one append per run
    that is not rejected; returns the rows appended by the replay."""
    wh = Warehouse(spark, work_dir(spark, "repo_ingest_backfill"))
    for o in replay_repo_runs(wh, root):
        log.info("%s: %s, %d rows%s", o.stage, "appended" if o.succeeded else "rejected",
                 o.rows_written, f" ({o.error})" if o.error else "")
    return wh.repo_staging.read()


def download_ingest_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Download snapshots as of every run's date from one pass over the log,
    appended to staging as one batch per run (one write for all runs);
    returns the rows with run_id."""
    wh = Warehouse(spark, work_dir(spark, "download_ingest_backfill"))
    rows = download_backfill_rows(spark, root).checkpoint()
    wh.download_staging.append_batches(rows, F.format_string("run-%06d", F.col("run_id")))
    return rows


def mart_build(spark: SparkSession, root: str) -> DataFrame:
    """Publish the mart built from the given histories; returns the
    published mart as readers see it."""
    wh = Warehouse.seeded(spark, root, "mart_build")
    wh.publish_mart()
    return wh.mart.read()


def full_refresh(spark: SparkSession, root: str, run_id: int | None = None,
                 as_of=None) -> DataFrame:
    """Ingest the newest run's repositories and the downloads as of
    ``as_of`` (by default that run's date), then publish the mart; returns the published mart."""
    run_id = latest_run(spark, root) if run_id is None else run_id
    as_of = run_as_of(spark, root, run_id) if as_of is None else as_of
    wh = Warehouse.seeded(spark, root, "full_refresh")
    require_mart(refresh(wh, root, run_id, as_of))
    return wh.mart.read()


def full_refresh_report(spark: SparkSession, root: str, run_id: int = 17) -> DataFrame:
    """Outcome of each stage of a full refresh of ``run_id`` (with that
    run's date as ``as_of``)."""
    wh = Warehouse.seeded(spark, root, "full_refresh_report")
    return report_frame(spark, refresh(wh, root, run_id, run_as_of(spark, root, run_id)))


def full_refresh_restart(spark: SparkSession, root: str, run_id: int | None = None,
                         as_of=None) -> DataFrame:
    """A refresh that stopped after its repository append, restarted under
    the same refresh id: the committed append is skipped, the rest runs."""
    run_id = latest_run(spark, root) if run_id is None else run_id
    as_of = DEFAULT_AS_OF if as_of is None else as_of
    wh = Warehouse.seeded(spark, root, "full_refresh_restart")
    refresh_id = f"refresh-run-{run_id}-{as_of}"
    refresh(wh, root, run_id, as_of, refresh_id=refresh_id, stages=("repo_ingest",))
    outcomes = refresh(wh, root, run_id, as_of, refresh_id=refresh_id)
    failed = [o for o in outcomes if not o.succeeded]
    if failed:
        raise RuntimeError(f"restart failed: {failed}")
    return wh.mart.read()


def staging_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole repository staging history read with its declared schema."""
    wh = Warehouse.seeded(spark, root, "staging_scan")
    return wh.repo_staging.read()


def repo_snapshot_append(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Repository staging after appending one run's batch."""
    run_id = latest_run(spark, root) if run_id is None else run_id
    wh = Warehouse.seeded(spark, root, "repo_snapshot_append")
    wh.repo_staging.append(repo_batch(spark, root, run_id))
    return wh.repo_staging.read()


def download_snapshot_append(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Download staging after appending the snapshot as of ``as_of``."""
    as_of = DEFAULT_AS_OF if as_of is None else as_of
    wh = Warehouse.seeded(spark, root, "download_snapshot_append")
    wh.download_staging.append(download_batch(Tables(spark, root), as_of))
    return wh.download_staging.read()


def empty_batch_skip(spark: SparkSession, root: str) -> DataFrame:
    """Append a batch with no rows (a run whose repo calls all failed): it
    succeeds, writes nothing and leaves staging unchanged."""
    wh = Warehouse.seeded(spark, root, "empty_batch_skip")
    t = Tables(spark, root)
    # The rows of a run in which every repo call failed: no 200 repo responses.
    no_success = t.responses().where((F.col("endpoint") == "repo") & (F.col("status") != 200))
    batch = repos.repo_snapshot_rows(repos.run_entries(no_success), t.catalog()).drop("run_id")
    before = len(wh.repo_staging.committed_batches())
    res = wh.repo_staging.append(batch)
    if len(wh.repo_staging.committed_batches()) != before:
        raise AssertionError("an empty batch created a new batch folder")
    rows = wh.repo_staging.read().count()
    return spark.createDataFrame([("repo_metrics_history", res.rows_written, rows)],
                                 "target string, rows_written bigint, table_rows bigint")


def mart_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish the mart of the given histories, then a full refresh's mart:
    the second replaces the first completely."""
    wh = Warehouse.seeded(spark, root, "mart_full_refresh")
    wh.publish_mart()
    require_mart(refresh(wh, root, latest_run(spark, root), DEFAULT_AS_OF))
    return wh.mart.read()


def mart_refresh_rollback(spark: SparkSession, root: str) -> DataFrame:
    """Publish the mart, then a publish whose query fails at run time: the
    error reaches the caller and the first mart stays visible."""
    wh = Warehouse.seeded(spark, root, "mart_refresh_rollback")
    wh.publish_mart()
    failing = wh.build_mart().withColumn(
        "name", F.when(F.col("name").isNotNull(), F.raise_error(F.lit("publish aborted"))))
    try:
        wh.mart.replace(failing)
    except Exception:
        pass
    else:
        raise AssertionError("the failing publish did not raise")
    return wh.mart.read()


def mart_incremental_merge(spark: SparkSession, root: str, run_id: int | None = None,
                           as_of=None) -> DataFrame:
    """Merge a new pair of staging batches into the published mart by
    rebuilding only the names the batches touch."""
    run_id = latest_run(spark, root) if run_id is None else run_id
    as_of = DEFAULT_AS_OF if as_of is None else as_of
    wh = Warehouse.seeded(spark, root, "mart_incremental_merge")
    wh.publish_mart()
    repo_res = wh.repo_staging.append(repo_batch(spark, root, run_id), batch_id=f"run-{run_id}")
    dl_res = wh.download_staging.append(download_batch(Tables(spark, root), as_of), batch_id=f"as-of-{as_of}")
    touched = [spark.read.schema(schemas.REPO_STAGING).parquet(r.location).select("name")
               for r in (repo_res,) if r.location]
    touched += [spark.read.schema(schemas.DOWNLOAD_STAGING).parquet(r.location).select("name")
                for r in (dl_res,) if r.location]
    if not touched:
        return wh.mart.read()
    names = touched[0]
    for extra in touched[1:]:
        names = names.unionByName(extra)
    names = names.where(F.col("name").isNotNull()).distinct().checkpoint()
    merged = snapshots.merge_mart(wh.mart.read(), wh.repo_staging.read(),
                                  wh.download_staging.read(), names)
    wh.mart.replace(snapshots.sort_mart(merged))
    return wh.mart.read()


def repo_history_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite repository staging without exact duplicate rows, as a new
    version shown only once written."""
    wh = Warehouse.seeded(spark, root, "repo_history_compaction")
    wh.repo_staging.replace(quality.compact(wh.repo_staging.read()))
    return wh.repo_staging.read()


def download_history_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite download staging without exact duplicate rows."""
    wh = Warehouse.seeded(spark, root, "download_history_compaction")
    wh.download_staging.replace(quality.compact(wh.download_staging.read()))
    return wh.download_staging.read()


def historical_mart_replay(spark: SparkSession, root: str) -> DataFrame:
    """The mart as each recorded run would have published it: each run
    appends its repository rows (none for a rejected run) and its download
    snapshot to the histories, and the mart is built over the histories as
    they stand after that run.

    The log is scanned once for all runs' download snapshots and the
    responses once for all runs' repository rows. Each run's rows are
    committed to staging as that run's batch (one write per table for all
    runs); the staging state after run R is the base history plus the
    batches of runs up to R. One plan finds from which run to which a row led
    its name, and only these rows are repeated for the runs they led in.
    """
    wh = Warehouse.seeded(spark, root, "historical_mart_replay")
    replay = VersionedTable(spark, f"{wh.root}/mart_replay", _with_run_id(schemas.MART))
    t = Tables(spark, root)
    batch = F.format_string("run-%06d", F.col("run_id"))
    wh.repo_staging.append_batches(
        repos.repo_snapshot_rows(repos.run_entries(t.responses()), t.catalog()), batch)
    wh.download_staging.append_batches(download_backfill_rows(spark, root), batch)
    runs = [r[0] for r in t.runs().select("run_id").orderBy("run_id").collect()]
    marts = snapshots.build_mart_per_run(_with_first_run(wh.repo_staging.read()),
                                         _with_first_run(wh.download_staging.read()), runs)
    replay.append_batches(marts, batch)
    return replay.read()


def _with_first_run(staging: DataFrame) -> DataFrame:
    """Add ``since``: the run whose batch brought the row (``run-<r>`` in its
    file path), 0 for a row of the history from before."""
    written = F.regexp_extract(F.col("_metadata.file_path"), r"batch=run-(\d+)", 1)
    return staging.select(*staging.columns,
                          F.when(written == "", F.lit(0)).otherwise(written.cast("bigint")).alias("since"))


def _with_run_id(schema):
    from pyspark.sql import types as T
    return T.StructType([T.StructField("run_id", T.LongType(), True)] + list(schema.fields))


# -- the same results in SQL ------------------------------------------------

def appended_mart_sql(repo_batch_sql: str | None, download_batch_sql: str | None) -> str:
    repo = "repo_metrics_history" if repo_batch_sql is None else \
        f"(SELECT * FROM repo_metrics_history UNION ALL {repo_batch_sql})"
    downloads = "download_stats_history" if download_batch_sql is None else \
        f"(SELECT * FROM download_stats_history UNION ALL {download_batch_sql})"
    return mart_sql(repo, downloads)


_REPO24, _DL = REPO_SNAPSHOT_SQL, DOWNLOAD_SNAPSHOT_SQL

# Histories with run 24's repository rows and the 2024-06-30 download
# snapshot appended, then the mart over them.
FULL_REFRESH_SQL = appended_mart_sql(_REPO24, _DL)
FULL_REFRESH_RESTART_SQL = FULL_REFRESH_SQL
MART_FULL_REFRESH_SQL = FULL_REFRESH_SQL
MART_INCREMENTAL_MERGE_SQL = FULL_REFRESH_SQL

REPO_SNAPSHOT_APPEND_SQL = f"SELECT * FROM repo_metrics_history UNION ALL {_REPO24}"
DOWNLOAD_SNAPSHOT_APPEND_SQL = f"SELECT * FROM download_stats_history UNION ALL {_DL}"
STAGING_SCAN_SQL = "SELECT * FROM repo_metrics_history"
EMPTY_BATCH_SKIP_SQL = ("SELECT 'repo_metrics_history' AS target, CAST(0 AS BIGINT) AS rows_written, "
                        "count(*) AS table_rows FROM repo_metrics_history")

# A refresh of run 17 (as of 2023-11-30): the repository stage is rejected
# when the run holds an unparsable 200 body; the mart is built over the
# histories with whatever was appended.
_RUN17_BAD = ("(SELECT count(*) > 0 FROM (SELECT DISTINCT * FROM api_responses) "
              "WHERE run_id = 17 AND status = 200 AND (body IS NULL OR NOT json_valid(body)))")


def _report_sql() -> str:
    repo17 = repo_rows_of_run_sql(17)
    dl = download_snapshot_sql("2023-11-30")
    mart_ok = appended_mart_sql(repo17, dl)
    mart_bad = appended_mart_sql(None, dl)
    return f"""
SELECT 'repo_ingest' AS stage, NOT {_RUN17_BAD} AS succeeded,
       CASE WHEN {_RUN17_BAD} THEN 0 ELSE (SELECT count(*) FROM ({repo17})) END AS rows_written
UNION ALL
SELECT 'download_ingest', true, (SELECT count(*) FROM ({dl}))
UNION ALL
SELECT 'mart_build', true,
       CASE WHEN {_RUN17_BAD} THEN (SELECT count(*) FROM ({mart_bad})) ELSE (SELECT count(*) FROM ({mart_ok})) END
"""


FULL_REFRESH_REPORT_SQL = _report_sql()


def _replay_sql() -> str:
    cols = ", ".join(schemas.REPO_STAGING_COLUMNS)
    dcols = ", ".join(schemas.DOWNLOAD_STAGING_COLUMNS)
    return f"""
WITH rr AS ({REPO_ROWS_ALL_RUNS_SQL}), dd AS ({DOWNLOAD_BACKFILL_SQL}),
rh AS (
  SELECT r.run_id AS upto, h.* FROM collection_runs r, repo_metrics_history h
  UNION ALL SELECT r.run_id, {", ".join("x." + c for c in schemas.REPO_STAGING_COLUMNS)}
  FROM collection_runs r JOIN rr x ON x.run_id <= r.run_id),
dh AS (
  SELECT r.run_id AS upto, h.* FROM collection_runs r, download_stats_history h
  UNION ALL SELECT r.run_id, {", ".join("x." + c for c in schemas.DOWNLOAD_STAGING_COLUMNS)}
  FROM collection_runs r JOIN dd x ON x.run_id <= r.run_id),
newest AS ({leading_rows_sql("rh", "collected_at", "upto, name")}),
peak AS ({leading_rows_sql("dh", "downloads_last_year", "upto, name")})
SELECT upto AS run_id, {", ".join(schemas.MART.names)} FROM newest LEFT JOIN peak USING (upto, name)
"""


HISTORICAL_MART_REPLAY_SQL = _replay_sql()


def load_row_counts(spark: SparkSession, root: str, run_id: int | None = None,
                    as_of=None) -> DataFrame:
    """Rows each write of a full refresh reported, next to the rows its
    target holds afterwards (staging appends add to the history; the mart
    publish replaces it)."""
    run_id = latest_run(spark, root) if run_id is None else run_id
    as_of = DEFAULT_AS_OF if as_of is None else as_of
    wh = Warehouse.seeded(spark, root, "load_row_counts")
    outcomes = {o.stage: o for o in refresh(wh, root, run_id, as_of)}
    targets = [("repo_metrics_history", "repo_ingest", wh.repo_staging),
               ("download_stats_history", "download_ingest", wh.download_staging),
               ("tech_metrics", "mart_build", wh.mart)]
    rows = [(target, outcomes[stage].rows_written, table.read().count())
            for target, stage, table in targets]
    return spark.createDataFrame(rows, "target string, rows_written bigint, table_rows bigint")


# Rows written per target by a refresh of run 24 as of 2024-06-30.
LOAD_ROW_COUNTS_SQL = f"""
SELECT 'repo_metrics_history' AS target, (SELECT count(*) FROM ({_REPO24})) AS rows_written,
       (SELECT count(*) FROM repo_metrics_history) + (SELECT count(*) FROM ({_REPO24})) AS table_rows
UNION ALL
SELECT 'download_stats_history', (SELECT count(*) FROM ({_DL})),
       (SELECT count(*) FROM download_stats_history) + (SELECT count(*) FROM ({_DL}))
UNION ALL
SELECT 'tech_metrics', (SELECT count(*) FROM ({FULL_REFRESH_SQL})), (SELECT count(*) FROM ({FULL_REFRESH_SQL}))
"""
