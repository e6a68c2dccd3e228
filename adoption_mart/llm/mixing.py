"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's
virtual finish time is the number of words its queue has handed out with it,
divided by the source's target. Sorting all queues by that time and cutting
the result at the total budget gives each source its share, but for the
document at the cut. What that one leaves open or takes too much is made up for by
one more or one less copy of the document whose length comes nearest to it.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adoption_mart.llm.running import with_running_total
from adoption_mart.session import store

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_repeats: int) -> DataFrame:
    """Words each source should give: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in
    code-point order, null last, take the weights in turn. Together they get
    ``share`` times all words, split by weight; what would exceed
    ``max_repeats`` times a source's size goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.lit([float(w) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    # In order of the level at which a source is full, the first one that stays
    # below its limit fixes the level for itself and all that follow.
    full = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_repeats))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    ahead = by_level.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(whole) * share - F.coalesce(F.sum("limit").over(ahead), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(ahead), F.lit(0.0))))
    levels = full.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("limit") >= F.col("weight") * F.col("level"), F.struct(
            F.col("limit") / F.col("weight"), F.col("level").alias("level")))).over(whole)["level"])
    return levels.select("source", "source_size", F.least(
        "limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))).alias("target"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.0, max_repeats: int = 1,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``id_col``, ``shuffle_key``, ``size``
    (words), ``source_size``, ``target`` (words of its source), ``copies`` (0
    to ``max_repeats``) and ``taken`` (words, copies included). Documents are
    taken whole. The order of each queue depends on the documents alone, so
    every run gives the same mix. Null texts have no words; null sources form
    a source of their own.
    """
    sized = store(docs.select(id_col, F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                              F.xxhash64(id_col, text_col).alias("shuffle_key")), "document-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = store(source_targets(sizes, weights, share, max_repeats), "source-targets")
    queued = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        sized["*"], "source_size", "target")
    queues = with_running_total(queued, ["source", "shuffle_key", id_col], "size", "through")
    starts = queues.groupBy("source").agg(F.min(F.col("through") - F.col("size")).alias("start"))
    queues = store(queues.join(starts, queues["source"].eqNullSafe(starts["source"])).select(
        queues["*"], (F.col("through") - F.col("start")).alias("served")), "source-queues")

    def turn(copy: Column | int) -> Column:
        """When a copy is served; the other fields only order copies served at once."""
        served = F.col("served") + copy * F.col("source_size")
        return F.struct(F.try_divide(served.cast("double"), "target").alias("finish"), F.col("source").alias("source"),
                        F.col("shuffle_key").alias("shuffle_key"), F.lit(copy).cast("int").alias("copy"))

    copies = (queues.where(F.col("size") > 0)
              .select("*", F.explode(F.lit(list(range(max_repeats)))).alias("copy"))
              .select("size", turn(F.col("copy")).alias("turn")).select("size", "turn.*"))
    merged = with_running_total(copies, ["finish", "source", "shuffle_key", "copy"], "size", "mixed")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    order = F.struct("finish", "source", "shuffle_key", "copy")
    last = merged.where(F.col("mixed") <= budget + 0.5).agg(F.max(order).alias("last")).first()["last"]
    if last is None:
        last = (None, None, None, None)
    cut = F.struct(*[F.lit(value).cast(kind).alias(name) for value, (name, kind) in zip(
        last, merged.select("finish", "source", "shuffle_key", "copy").dtypes)])
    taken = reduce(add, [F.when(turn(copy) <= cut, 1).otherwise(0) for copy in range(max_repeats)])
    cut_queues = queues.withColumn("copies", F.when(F.col("size") > 0, taken).otherwise(0))
    missing = (cut_queues.groupBy("source").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("missing")))
    # Within a source, ``served`` tells documents with words apart.
    one_more = F.when(F.col("copies") < max_repeats, F.struct(
        F.abs(F.col("missing") - F.col("size")).alias("rest"), "served", F.lit(1).alias("change")))
    one_less = F.when(F.col("copies") > 0, F.struct(
        F.abs(F.col("missing") + F.col("size")).alias("rest"), "served", F.lit(-1).alias("change")))
    changes = (cut_queues.where(F.col("size") > 0)
               .join(missing.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
               .groupBy("_source", "missing").agg(F.least(F.min(one_more), F.min(one_less)).alias("best"))
               .where(F.col("best.rest") < F.abs("missing"))
               .select("_source", F.col("best.served").alias("_served"), "best.change"))
    copies = F.col("copies") + F.coalesce("change", F.lit(0))
    changed = F.col("source").eqNullSafe(F.col("_source")) & (F.col("served") == F.col("_served")) & (F.col("size") > 0)
    return (cut_queues.join(changes, changed, "left").withColumn("copies", copies)
            .select(id_col, "shuffle_key", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mixed_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The documents as often as ``mix`` takes them, with the columns of ``docs``.

    Rows repeated in ``docs`` are all taken as often as the one taken most.
    """
    copies = (mix.where(F.col("copies") > 0).groupBy(F.col(id_col).alias("_id"), F.col("shuffle_key").alias("_key"))
              .agg(F.max("copies").alias("_copies")))
    keyed = docs.withColumn("_hash", F.xxhash64(id_col, text_col))
    return (keyed.join(copies, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_key")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))
