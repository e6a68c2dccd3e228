"""Versioned Parquet tables on any Hadoop-compatible file system.

Layout of a table folder::

    <root>/v00000001/_VISIBLE
    <root>/v00000001/batch=<id>/part-*.parquet   (+ _SUCCESS)
    <root>/v00000001/group=<uuid>/batch=<id>/part-*.parquet   (_SUCCESS in group=)

* A version becomes visible only after all its data is committed; readers
  use the highest visible version. Replacing a table (publishing the mart,
  compacting staging) writes a whole new version, so a failed replace
  leaves the previous version in place.
* An append adds one committed batch folder to the current version. A
  batch id given by the caller makes the append idempotent: a batch that
  is already committed is not written again, which lets a restarted job
  skip the appends it had finished.
* An empty batch writes nothing.
* Many batches can be appended by one write (``append_batches``): they are
  committed together as one group folder.
* ``base_paths`` name existing Parquet data holding the table's rows from
  before this folder was first written (for example a history kept
  elsewhere). They are read until the table is first replaced, and never
  modified; a replace starts a version without them.
* A replace takes over what the table held, so batches of earlier versions
  stay known and are not appended again.

Old versions are kept; removing them is left to the table's owner. A
table has one writer at a time (the job that owns it); readers may run
concurrently and always see whole versions.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

VISIBLE_MARKER = "_VISIBLE"
COMMIT_MARKER = "_SUCCESS"
# In a version that goes on from the base data instead of replacing it.
BASE_MARKER = "_BASE"


@dataclass
class WriteResult:
    rows_written: int
    skipped: bool = False
    location: str | None = None


class _FS:
    """Thin access to the Hadoop FileSystem of a path."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._root = self._Path(root)
        self.fs = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, p: str) -> bool:
        return self.fs.exists(self._Path(p))

    def list_dirs(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self.fs.listStatus(self._Path(p))
                      if s.isDirectory())

    def touch(self, p: str) -> None:
        self.fs.create(self._Path(p), True).close()

    def delete(self, p: str) -> None:
        self.fs.delete(self._Path(p), True)


class VersionedTable:
    """A table of committed batches inside numbered, atomically shown versions."""

    FIRST_VERSION = "v00000001"

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 base_paths: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.base_paths = list(base_paths or [])
        self._fs = _FS(spark, self.root)

    # -- reading -------------------------------------------------------
    def _versions(self) -> list[str]:
        return [d for d in self._fs.list_dirs(self.root) if d.startswith("v") and d[1:].isdigit()]

    def current_version(self) -> str | None:
        visible = [v for v in self._versions()
                   if self._fs.exists(f"{self.root}/{v}/{VISIBLE_MARKER}")]
        return visible[-1] if visible else None

    def committed_batches(self, version: str | None = None) -> list[str]:
        """Folders of the committed batches of a version, by default the current one."""
        version = version or self.current_version()
        if version is None:
            return []
        base = f"{self.root}/{version}"
        paths = []
        for d in self._fs.list_dirs(base):
            if not self._fs.exists(f"{base}/{d}/{COMMIT_MARKER}"):
                continue
            if d.startswith("group="):
                paths += [f"{base}/{d}/{b}" for b in self._fs.list_dirs(f"{base}/{d}")
                          if b.startswith("batch=")]
            elif d.startswith("batch="):
                paths.append(f"{base}/{d}")
        return paths

    @staticmethod
    def _batch_id(path: str) -> str:
        return unquote(path.rsplit("/", 1)[-1].removeprefix("batch=").split("~", 1)[0])

    def read(self, batches=None) -> DataFrame:
        """Every committed row of the current version with the declared
        schema; an empty typed result when nothing was written yet.
        ``batches``, a predicate on batch ids, reads only the batches it
        accepts (plus the base data), e.g. the table as it stood after a
        given run."""
        paths = self.committed_batches()
        if batches is not None:
            paths = [p for p in paths if batches(self._batch_id(p))]
        version = self.current_version()
        if version in (None, self.FIRST_VERSION) or self._fs.exists(f"{self.root}/{version}/{BASE_MARKER}"):
            paths = self.base_paths + paths
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def batch_ids(self) -> set[str]:
        """Ids of the batches committed in any version that was shown."""
        return {self._batch_id(p) for v in self._versions()
                if self._fs.exists(f"{self.root}/{v}/{VISIBLE_MARKER}") for p in self.committed_batches(v)}

    def has_batch(self, batch_id: str) -> bool:
        """True when a batch with this id is committed
        (an attempt that failed mid-write left no commit marker)."""
        return batch_id in self.batch_ids()

    # -- writing -------------------------------------------------------
    def _new_version(self, replacing: bool = False) -> str:
        versions = self._versions()
        n = int(versions[-1][1:]) + 1 if versions else 1
        if replacing and self.base_paths:
            n = max(n, 2)
        return f"v{n:08d}"

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema])

    def _write(self, rows: DataFrame, target: str, partition_by: list[str]) -> int:
        """Write a new folder in one pass over ``rows``; returns how many there were.
        A folder that stayed without rows is removed again."""
        seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        (rows.observe(seen, F.count(F.lit(1)).alias("rows"))
         .write.partitionBy(*partition_by).mode("errorifexists").parquet(target))
        written = int(seen.get.get("rows", 0))
        if written == 0:
            self._fs.delete(target)
        return written

    def _new_folder(self, name: str) -> tuple[str, str]:
        """The version appends go to, and a folder in it that doesn't exist yet."""
        version = self.current_version() or self._new_version()
        target = f"{self.root}/{version}/{name}"
        if self._fs.exists(target):
            # Left by an attempt that never committed: write beside it, so
            # nothing written earlier is removed.
            target = f"{target}~{uuid.uuid4().hex[:12]}"
        return version, target

    def _show(self, version: str) -> None:
        """Make the first version of a table visible once it holds a batch."""
        if self.current_version() is None:
            self._fs.touch(f"{self.root}/{version}/{BASE_MARKER}")
            self._fs.touch(f"{self.root}/{version}/{VISIBLE_MARKER}")

    def append(self, batch: DataFrame, batch_id: str | None = None) -> WriteResult:
        """Append one batch without deduplication, evaluated once and counted
        while it is written. An empty batch leaves nothing behind."""
        if batch_id is not None and self.has_batch(batch_id):
            log.info("batch %s already committed to %s; not appended again", batch_id, self.root)
            return WriteResult(0, skipped=True)
        version, target = self._new_folder(f"batch={batch_id or uuid.uuid4().hex}")
        rows = self._write(self._conform(batch), target, [])
        if rows == 0:
            log.info("empty batch for %s; nothing written", self.root)
            return WriteResult(0)
        self._show(version)
        log.info("appended %d rows to %s", rows, target)
        return WriteResult(rows, location=target)

    def append_batches(self, rows: DataFrame, batch_id: Column) -> dict[str, int]:
        """Append many batches with one write: ``batch_id`` gives each row's
        batch. Batches already committed are left out (so a restart appends
        only the missing ones); returns the rows written per batch, 0 for
        every batch committed before."""
        done = sorted(self.batch_ids())
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema]
        new = rows.select(*columns, batch_id.cast("string").alias("batch")).where(
            F.col("batch").isNotNull() & ~F.col("batch").isin(done))
        version, target = self._new_folder(f"group={uuid.uuid4().hex}")
        if self._write(new, target, ["batch"]) == 0:
            return dict.fromkeys(done, 0)
        stored = T.StructType([*self.schema.fields, T.StructField("batch", T.StringType())])
        written = {row.batch: row["count"] for row in
                   self.spark.read.schema(stored).parquet(target).groupBy("batch").count().collect()}
        self._show(version)
        log.info("appended %d batches (%d rows) to %s", len(written), sum(written.values()), target)
        return dict.fromkeys(done, 0) | written

    def replace(self, df: DataFrame, batch_id: str | None = None) -> WriteResult:
        """Write ``df`` as a new version and show it only once committed.
        If the write fails, the error propagates and the old version stays."""
        version = self._new_version(replacing=True)
        target = f"{self.root}/{version}/batch={batch_id or 'full'}"
        obs = Observation(f"replace_{uuid.uuid4().hex[:8]}")
        self._conform(df).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(
            "errorifexists").parquet(target)
        rows = int(obs.get.get("rows", 0))
        self._fs.touch(f"{self.root}/{version}/{VISIBLE_MARKER}")
        log.info("published %d rows as %s", rows, target)
        return WriteResult(rows, location=target)
