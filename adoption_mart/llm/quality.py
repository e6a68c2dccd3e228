"""Quality classifier by importance resampling.

Two generative models over hashed word n-grams, one of texts labelled good and
one of all texts, give every document an importance weight: how much more
likely the good texts' model makes it. The documents to keep are drawn by
these weights without replacement, as the top of their Gumbel-perturbed logs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoption_mart.llm.running import with_running_total
from adoption_mart.session import store

BUCKETS = 1 << 16
# Counts that each bucket of the good model borrows from the model of all texts.
PRIOR = 2.0
# Labelled documents the good model is fitted on, about; more are sampled by id.
MAX_LABELS = 200_000
# Scale of the Gumbel noise, in mean log weight per n-gram.
TEMPERATURE = 0.01
# Width of the steps in which the cut between good and bad is sought.
STEP = 0.005
SEED = 17


def ngrams(text: bytes | None) -> np.ndarray:
    """Buckets of a text's words and word pairs; all pairs of equal words share one."""
    words = text.split() if text else []
    single = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    mixed = single * np.uint64(0x9E3779B97F4A7C15)
    pairs = np.where(single[1:] == single[:-1], np.uint64(0),
                     mixed[1:] + single[:-1] * np.uint64(0xC2B2AE3D27D4EB4F))
    return (np.concatenate([mixed, pairs]) >> np.uint64(40)).astype(np.int64) % BUCKETS


def ngram_counts(texts: DataFrame) -> DataFrame:
    """Sums of ``bucket`` in all texts (``n``) and in the good ones (``good_n``)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, good = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text, is_good in zip(batch["text"], batch["good"]):
                seen = np.bincount(ngrams(text), minlength=BUCKETS)
                total += seen
                if is_good:
                    good += seen
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used], "good_n": good[used]})

    return (texts.mapInPandas(count, "bucket int, n long, good_n long")
            .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("good_n").alias("good_n")))


def log_ratios(counts: pd.DataFrame) -> np.ndarray:
    """Log ratio of the good model to that of all texts, per bucket."""
    n, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    n[counts["bucket"]], good[counts["bucket"]] = counts["n"], counts["good_n"]
    expected = n * good.sum() / max(1.0, n.sum())
    return np.log((good + PRIOR) / (expected + PRIOR))


def best_cut(steps: pd.DataFrame) -> float:
    """The weight that parts good from bad labels best; the middle if several do."""
    steps = steps.sort_values("step")
    good, bad = steps["good"].to_numpy(), steps["bad"].to_numpy()
    if not good.sum() or not bad.sum():
        return -np.inf
    # With the cut before step i, the bad ones below it and the good ones from it on are right.
    right = (np.append(0, bad.cumsum()) / bad.sum() + 1 - np.append(0, good.cumsum()) / good.sum())
    best = np.flatnonzero(right >= right.max() - 1e-12)
    edges = np.append(steps["step"], steps["step"].iloc[-1] + 1)
    low = steps["step"].iloc[best[0] - 1] + 1 if best[0] else edges[0]
    return float(low + edges[best[-1]]) / 2 * STEP


def classify(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """Decide for every document whether it is kept.

    ``labels`` marks some ids 1 (good) or 0 (bad). As many documents are drawn
    as have a weight above the cut that separates the labelled ones best.
    Returns one row per row of ``docs``: ``id_col``, ``log_weight`` (mean per
    n-gram) and ``keep``. The draw depends on ids and texts alone, so it can be
    repeated. A text without words, null included, has weight 0 and is judged
    like any other. Without labels of both kinds everything is kept. Of an id
    labelled several times the lowest label counts.
    """
    marks = (labels.select(F.col(label_id_col).alias("_id"), F.col(label_col).alias("_label")).dropna()
             .groupBy("_id").agg(F.min("_label").alias("_label")))
    share = min(1.0, MAX_LABELS / max(1, marks.count()))
    marks = store(marks.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1_000_000), "labels")
    # One half of the labels fits the model. Its own texts look better to it than
    # others do, so the cut is sought with the other half.
    fits = F.pmod(F.xxhash64(F.lit(SEED), "_id"), F.lit(2)) == 0
    texts = (docs.join(F.broadcast(marks.where(fits)), F.col(id_col) == F.col("_id"), "left")
             .select(F.col(text_col).cast("binary").alias("text"),
                     F.coalesce(F.col("_label") == 1, F.lit(False)).alias("good")))
    ratios = log_ratios(ngram_counts(texts).toPandas())

    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = map(ngrams, batch)
            yield pd.Series([ratios[buckets].mean() if len(buckets) else 0.0 for buckets in found], dtype=float)

    # A draw from (0, 1) that belongs to the document.
    uniform = (F.pmod(F.xxhash64(F.lit(SEED), id_col, text_col), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = store(docs.select(
        id_col, weigh(F.col(text_col).cast("binary")).alias("log_weight"),
        (-F.log(-F.log(uniform))).alias("_gumbel")), "importance-weights")
    steps = (weighed.join(F.broadcast(marks.where(~fits)), F.col(id_col) == F.col("_id"))
             .groupBy(F.floor(F.col("log_weight") / STEP).alias("step"))
             .agg(F.count_if(F.col("_label") == 1).alias("good"), F.count_if(F.col("_label") == 0).alias("bad")))
    drawn = weighed.where(F.col("log_weight") >= best_cut(steps.toPandas())).count()
    keyed = weighed.select("*", (-F.col("log_weight") - TEMPERATURE * F.col("_gumbel")).alias("_key"),
                           F.lit(1).alias("_one"))
    return (with_running_total(keyed, ["_key", id_col], "_one", "_place")
            .select(id_col, "log_weight", (F.col("_place") <= drawn).alias("keep")))
