"""Exact top-k inner products from an impact-ordered index.

Each component of a vector is a posting whose impact is its size. Postings are
quantised by magnitude into segments, and a query works through the segments
from the highest impact down. What is left can add only so much to any score,
so before the last segments most vectors are proven to be out of the running;
the rest are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of a block of vectors and of a block of queries; each pair of blocks is one group.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 32768
# Queries of a block that are scored at a time.
STEP = 256


class ImpactIndex:
    """Posting segments of one block of integer vectors, highest impact first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        size = np.ceil(np.log2(np.abs(vectors) + 1)).astype(int)
        levels = sorted(set(size[size > 0].tolist()), reverse=True)
        self.segments = [np.where(size == level, vectors, 0).astype(float) for level in levels]
        # Length of what each vector has left below a segment.
        self.rest = [np.sqrt((np.where(size < level, vectors, 0).astype(float) ** 2).sum(axis=1))
                     for level in levels]

    def possible(self, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
        """Which vectors (columns) may be among the ``k`` best of each query (row)."""
        scores = np.zeros((len(queries), len(self.ids)))
        open_ = ~own
        lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))[:, None]
        for segment, rest in zip(self.segments, self.rest):
            scores += queries @ segment.T
            slack = lengths * rest * (1 + 1e-9)
            if len(self.ids) > k:
                least = np.where(own, -np.inf, scores - slack)
                kth = np.partition(least, len(self.ids) - k, axis=1)[:, len(self.ids) - k, None]
                open_ = ~own & (scores + slack >= kth)
            if open_.sum() <= 4 * k * len(queries):
                break
        return open_

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
        own = query_ids[:, None] == self.ids
        rows, columns = np.nonzero(self.possible(queries, own, k))
        scores = (queries[rows] * self.vectors[columns]).sum(axis=1)
        found = pd.DataFrame({"query_id": query_ids[rows], "vec_id": self.ids[columns], "score": scores})
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found[found.groupby("query_id").cumcount() < k]


def search_block(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best of one block of vectors for one block of queries, per vector length."""
    by_length = {n: group for n, group in queries.groupby(queries["vector"].map(len))}
    for n, group in vectors.groupby(vectors["vector"].map(len)):
        if n in by_length:
            index = ImpactIndex(group["vec_id"].to_numpy(), np.stack(group["vector"]).astype(np.int64))
            ids, asked = by_length[n]["vec_id"].to_numpy(), np.stack(by_length[n]["vector"]).astype(np.int64)
            for start in range(0, len(ids), STEP):
                yield index.search(ids[start:start + STEP], asked[start:start + STEP], k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
          vector_col: str = "vector") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, its own id left out.

    Both tables have a long id and an array of longs. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id, and
    a query with fewer candidates gets them all. Null or empty vectors, those
    with a null component and null ids take no part; only vectors of a query's
    own length are candidates. Of an id given several times the smallest
    vector counts. Scores are exact while they fit 53 bits.
    """
    def usable(table: DataFrame) -> DataFrame:
        whole = F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
        return (table.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<bigint>").alias("vector"))
                .where(F.col("vec_id").isNotNull() & whole).groupBy("vec_id").agg(F.min("vector").alias("vector")))

    vectors, queries = usable(vectors), usable(queries)
    vector_blocks = max(1, -(-vectors.count() // VECTOR_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def blocks(table: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = list(search_block(left, right, k))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    best = (blocks(vectors, "v", vector_blocks, "q", query_blocks).groupBy("v", "q")
            .cogroup(blocks(queries, "q", query_blocks, "v", vector_blocks).groupBy("v", "q"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
