"""Projects taking at least a given share of all downloads, in one pass.

Each task keeps a Misra-Gries summary of at most ``k`` counters over its
rows: every Arrow batch is counted with Arrow compute kernels, added to the
summary, and the summary is trimmed by its (k+1)-th largest counter, with
no per-row Python. A trimmed counter undercounts its item by at most
``rows / (k + 1)`` and never overcounts, and summaries add up across tasks
with the same guarantee, so the summed estimate of any project is at most
``N / (k + 1)`` below its true count. The shuffle moves at most ``k + 1``
rows per task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoption_mart.session import shared_root

SUMMARY_SCHEMA = "project string, n bigint, total bigint"
SUMMARY_ARROW_SCHEMA = pa.schema([("project", pa.string()), ("n", pa.int64()), ("total", pa.int64())])


def _summaries(k: int):
    def summarize(batches):
        names = pa.array([], pa.string())
        counts = pa.array([], pa.int64())
        total = 0
        for batch in batches:
            projects = pc.drop_null(batch.column(0)).cast(pa.string())
            total += len(projects)
            vc = pc.value_counts(projects)
            merged = pa.table({
                "p": pa.concat_arrays([names, vc.field("values")]),
                "n": pa.concat_arrays([counts, vc.field("counts").cast(pa.int64())]),
            }).group_by("p").aggregate([("n", "sum")])
            names = merged.column("p").combine_chunks()
            counts = merged.column("n_sum").combine_chunks()
            if len(counts) > k:
                cut = int(np.partition(counts.to_numpy(), len(counts) - k - 1)[len(counts) - k - 1])
                keep = pc.greater(counts, cut)
                names = pc.filter(names, keep)
                counts = pc.subtract(pc.filter(counts, keep), cut)
        # The task's row count travels on a row of its own (project NULL).
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([names, pa.array([None], pa.string())]),
             pa.concat_arrays([counts, pa.array([0], pa.int64())]),
             pa.concat_arrays([pa.array(np.zeros(len(counts), dtype=np.int64)),
                               pa.array([total], pa.int64())])],
            schema=SUMMARY_ARROW_SCHEMA)
    return summarize


def heavy_hitters(events: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Every project with at least ``share`` of the non-NULL rows, none
    below ``share - error``; ``downloads_estimate`` is never above the true
    count and at most ``error`` of all rows below it."""
    k = math.ceil(1 / error)
    shared_root(events.sparkSession)
    merged = (events.select(F.col("pypi_name").alias("project"))
              .mapInArrow(_summaries(k), SUMMARY_SCHEMA)
              .groupBy("project")
              .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
              .checkpoint())
    n_rows = merged.where(F.col("project").isNull()).select(F.sum("total")).scalar()
    return (merged.where(F.col("project").isNotNull()
                         & (F.col("n") >= F.lit(share - error) * n_rows))
            .select("project", F.col("n").cast("bigint").alias("downloads_estimate")))
