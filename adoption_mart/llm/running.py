"""Running totals over a whole table, without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adoption_mart.session import store


def with_running_total(df: DataFrame, order: list[str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows up to and including this one in ``order``.

    The rows are range-sorted into partitions, each partition is summed once,
    and only those sums (one row per partition) are added up in sequence.
    ``order`` should tell rows apart: rows equal in it take their places among
    themselves in no particular order. Null amounts count as zero.
    """
    ranged = store(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
                   "ranges")
    sums = ranged.groupBy("_range").agg(F.coalesce(F.sum(amount), F.lit(0)).alias("_sum"))
    before = sums.select("_range", (F.sum("_sum").over(Window.orderBy("_range")) - F.col("_sum"))
                         .alias("_before"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(F.broadcast(before), "_range")
            .withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_range", "_before", "_within"))
