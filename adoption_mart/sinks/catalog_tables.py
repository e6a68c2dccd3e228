"""Tables that are reached by name through Spark's catalog.

Staging tables and logs grow by batches, each a partition of its own; a published
table is replaced as a whole. Their names last, so any SQL user of the catalog can
query them. A table has one writer at a time.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoption_mart.sinks.tables import WriteResult

log = logging.getLogger(__name__)

# Files that each batch of a bucketed table is dealt to.
BUCKETS = 16

# Up to this many partitions, Spark writes rows to shuffle files as they come. For
# more it gathers all rows of a task in memory first.
STREAMED_PARTITIONS = 200


def create_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create a schema unless it exists, by default in the session's warehouse folder."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}" + (f" LOCATION '{location}'" if location else ""))


def rebalanced(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` dealt out by ``columns`` to tasks of bounded size; large partitions are split.

    However many partitions the session asks for, no task gathers its rows in memory to deal them out.
    """
    return rows.hint("rebalance", STREAMED_PARTITIONS, *columns)


def _counted(rows: DataFrame) -> tuple[DataFrame, Observation]:
    seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    return rows.observe(seen, F.count(F.lit(1)).alias("rows")), seen


class BatchTable:
    """A table that only grows: its last column ``batch`` names the batch of each row.

    ``bucket_by`` deals the rows of every batch to buckets by one column, which saves
    grouping and joining by it a shuffle. ``partition_by`` lists columns whose
    values get folders of their own, so that filters on them skip the rest.
    """

    def __init__(self, spark: SparkSession, name: str, schema: T.StructType, bucket_by: str | None = None,
                 partition_by: tuple[str, ...] = ()):
        self.spark, self.name, self.bucket_by = spark, name, bucket_by
        self.partition_by = list(partition_by)
        plain = [f for f in schema if f.name not in partition_by]
        folders = [f for f in schema if f.name in partition_by]
        self.columns = schema.fieldNames()
        self.schema = T.StructType([*plain, *folders, T.StructField("batch", T.StringType())])
        if not spark.catalog.tableExists(name):
            empty = spark.createDataFrame([], self.schema).write.format("parquet").partitionBy(*partition_by, "batch")
            (empty.bucketBy(BUCKETS, bucket_by) if bucket_by else empty).saveAsTable(name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.columns)

    def read_batch(self, batch_id: str) -> DataFrame:
        """The rows of one batch; no other files are read."""
        return self.spark.table(self.name).where(F.col("batch") == batch_id).select(*self.columns)

    def has_batch(self, batch_id: str) -> bool:
        return not self.spark.sql(f"SHOW PARTITIONS {self.name} PARTITION (batch = '{batch_id}')").isEmpty()

    def append(self, rows: DataFrame, batch_id: str | None = None) -> WriteResult:
        """Add a batch, unless it is there already; one without rows leaves no trace."""
        if batch_id is not None and self.has_batch(batch_id):
            log.info("batch %s is already in %s", batch_id, self.name)
            return WriteResult(0, skipped=True)
        batch = rows.withColumn("batch", F.lit(batch_id or uuid.uuid4().hex)).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema])
        if self.bucket_by:
            batch = batch.repartition(BUCKETS, self.bucket_by)
        elif self.partition_by:
            # Few files for each folder, and several tasks for a large one.
            batch = rebalanced(batch, *self.partition_by)
        batch, seen = _counted(batch)
        batch.write.insertInto(self.name)
        written = int(seen.get.get("rows", 0))
        log.info("appended %d rows to %s", written, self.name)
        return WriteResult(written)


class PublishedTable:
    """A result under one lasting name, replaced as a whole.

    The name is a view. Each result is written to a table of its own, and the view moves there once
    that table is complete: a query reads one result or the other, never a
    mix, and a failed write changes nothing. Earlier tables stay until their owner drops them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def has_batch(self, batch_id: str) -> bool:
        """Whether the result shown is the one written as ``batch_id``."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        shown = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").where(F.col("key") == "batch").first()
        return shown is not None and shown.value == batch_id

    def replace(self, result: DataFrame, batch_id: str | None = None) -> WriteResult:
        table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        rows, seen = _counted(result)
        rows.write.format("parquet").saveAsTable(table)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ('batch' = '{batch_id or table}')"
                       f" AS SELECT * FROM {table}")
        written = int(seen.get.get("rows", 0))
        log.info("published %d rows as %s", written, self.name)
        return WriteResult(written)
