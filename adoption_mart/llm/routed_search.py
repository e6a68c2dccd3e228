"""Nearest vectors by cosine, looked for only where they are likely to be.

A bounded sample is linked into a graph of nearest neighbours, the graph is
halved again and again along its weakest links into equally large partitions,
and a small classifier learns to tell a vector's partition. It places every
vector, and sends each query to the few partitions it finds most probable; there
the query meets all vectors. How many partitions that takes is measured on
vectors of the sample that the classifier has not seen.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adoption_mart.session import store

# Vectors the partitions are learned from, and about how many of all go to one partition.
SAMPLE, PARTITION = 8192, 512
# Share of the true neighbours in the sample that the visited partitions must hold.
RECALL = 0.97
# Rows of a block of vectors and of a block of queries; each pair of blocks is one group.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 8192
NEIGHBOURS = 10
STEP = 256


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, whatever their size."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def nearest_in_sample(vectors: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` vectors nearest to each of the rows ``queries``, without the row itself."""
    found = []
    for start in range(0, len(queries), STEP):
        rows = queries[start:start + STEP]
        scores = vectors[rows] @ vectors.T
        scores[np.arange(len(rows)), rows] = -np.inf
        found.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def halve(links: np.ndarray, members: np.ndarray, depth: int) -> list[np.ndarray]:
    """Cut the graph of ``members`` into 2^depth equal parts with few links between them.

    Values that spread along the links settle to be alike where links are
    dense; the graph is cut at their median.
    """
    if depth == 0:
        return [members]
    place = np.full(len(links), -1)
    place[members] = np.arange(len(members))
    to = place[links[members]]
    from_ = np.repeat(np.arange(len(members)), to.shape[1])[to.ravel() >= 0]
    to = to[to >= 0]
    degree = 1 + np.bincount(from_, minlength=len(members)) + np.bincount(to, minlength=len(members))
    value = np.random.default_rng(depth).normal(size=len(members))
    for _ in range(100):
        value = value - np.average(value, weights=degree)
        value = (value + np.bincount(from_, value[to], len(members)) + np.bincount(to, value[from_], len(members))) / degree
        value /= np.abs(value).max() or 1
    order = np.argsort(value, kind="stable")
    middle = len(order) // 2
    return halve(links, members[order[:middle]], depth - 1) + halve(links, members[order[middle:]], depth - 1)


def train_classifier(vectors: np.ndarray, partition: np.ndarray, partitions: int, steps: int = 200) -> np.ndarray:
    """Weights of a softmax classifier from a vector to its partition, the last row being the bias."""
    inputs = np.hstack([vectors, np.ones((len(vectors), 1))])
    weights = np.zeros((inputs.shape[1], partitions))
    drift, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        scores = inputs @ weights
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        odds /= odds.sum(axis=1, keepdims=True)
        odds[np.arange(len(odds)), partition] -= 1
        slope = inputs.T @ odds / len(inputs) + 1e-5 * weights
        drift, spread = 0.9 * drift + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights -= 0.3 * drift / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    return weights


class Router:
    """Partitions learned from a sample, and how many of them a query has to visit."""

    def __init__(self, sample: np.ndarray, partitions: int, k: int):
        sample = unit(sample)
        depth = max(0, min(int(np.log2(max(1, partitions))), int(np.log2(max(1, len(sample) // 32)))))
        self.visits, self.weights = 1, np.zeros((sample.shape[1] + 1, 1))
        if depth == 0:
            return
        seen = np.arange(len(sample)) % 10 > 0
        known = sample[seen]
        links = nearest_in_sample(known, np.arange(len(known)), min(NEIGHBOURS, len(known) - 1))
        partition = np.empty(len(known), int)
        for number, members in enumerate(halve(links, np.arange(len(known)), depth)):
            partition[members] = number
        self.weights = train_classifier(known, partition, 2 ** depth)
        unseen = np.flatnonzero(~seen)
        true = nearest_in_sample(sample, unseen, k)
        order = self.most_probable(sample[unseen], 2 ** depth)
        own = self.most_probable(sample, 1)[:, 0]
        # The how-manieth partition of the query holds each true neighbour.
        needed = (order[:, None, :] == own[true][:, :, None]).argmax(axis=2) + 1
        self.visits = int(np.quantile(needed, RECALL, method="higher"))

    def most_probable(self, vectors: np.ndarray, n: int) -> np.ndarray:
        scores = vectors @ self.weights[:-1] + self.weights[-1]
        return np.argsort(-scores, axis=1, kind="stable")[:, :n]


def search_block(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of one block of vectors to each query of a block."""
    ids, asked = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    ours, theirs = np.stack(vectors["vector"]), np.stack(queries["vector"])
    our_lengths, their_lengths = [np.sqrt((v * v).sum(axis=1)) for v in (ours, theirs)]
    found = []
    for start in range(0, len(asked), STEP):
        rows = slice(start, start + STEP)
        about = theirs[rows] @ ours.T / (their_lengths[rows, None] * our_lengths)
        about[asked[rows, None] == ids] = -np.inf
        least = -np.inf
        if len(ids) > k:
            least = np.partition(about, len(ids) - k, axis=1)[:, len(ids) - k, None]
        # The order of additions differs in a product of matrices, so all that come close are scored anew.
        row, column = np.nonzero((about >= least - 1e-9) & (about > -np.inf))
        row += start
        score = (theirs[row] * ours[column]).sum(axis=1) / (their_lengths[row] * our_lengths[column])
        best = pd.DataFrame({"query_id": asked[row], "vec_id": ids[column], "score": score})
        best = best.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        found.append(best[best.groupby("query_id").cumcount() < k])
    return pd.concat(found)


def nearest_by_cosine(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                      vector_col: str = "vector") -> DataFrame:
    """For every query the ``k`` vectors found with the largest cosine, its own id left out.

    Both tables have a long id and an array of numbers. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id. A query
    finds fewer if it has fewer candidates. All vectors are searchable; about
    ``RECALL`` of the true neighbours are found.

    Null ids take no part, nor do vectors that are null, empty or zero, hold null or
    non-finite components, or are so long or short that the square of their length is not a
    normal double. The length of most vectors in the sample is the one
    searched. Of an id given several times the smallest vector counts.
    """
    def usable(table: DataFrame) -> DataFrame:
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        return (table.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
                .where(F.col("vec_id").isNotNull() & square.between(1e-300, 1e300))
                .groupBy("vec_id").agg(F.min("vector").alias("vector")))

    vectors, queries = store(usable(vectors), "vectors"), store(usable(queries), "vector-queries")
    sample = [np.array(row.vector) for row in
              vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()]
    dims = int(np.bincount([len(v) for v in sample]).argmax()) if sample else 0
    vectors, queries = vectors.where(F.size("vector") == dims), queries.where(F.size("vector") == dims)
    sample = np.array([v for v in sample if len(v) == dims]).reshape(-1, max(1, dims))
    router = Router(sample, vectors.count() // PARTITION, k)

    def routed(table: DataFrame, visits: int) -> DataFrame:
        @F.pandas_udf("array<int>")
        def partitions(column: pd.Series) -> pd.Series:
            return pd.Series(list(router.most_probable(unit(np.stack(column)), visits)))
        return store(table.withColumn("partition", F.explode(partitions("vector"))), "routed-vectors")

    placed, asked = routed(vectors, 1), routed(queries, router.visits)

    def blocks(table: DataFrame, rows: int, name: str) -> DataFrame:
        """How many blocks the rows of each partition are dealt to."""
        return table.groupBy("partition").agg(F.ceil(F.count("*") / rows).alias(name))

    # One row for each partition.
    sizes = F.broadcast(blocks(placed, VECTOR_BLOCK, "v_blocks").join(blocks(asked, QUERY_BLOCK, "q_blocks"), "partition"))

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        return (table.join(sizes, "partition")
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)))
                .select("partition", "v", "q", "vec_id", "vector"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(left, right, k)

    key = ["partition", "v", "q"]
    found = (dealt(placed, "v", "q").groupBy(*key).cogroup(dealt(asked, "q", "v").groupBy(*key))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
