"""Vectors compressed to short codes: one codebook entry for each part of a vector.

The codebooks are fitted by alternating assignment and averaging, in whole
numbers. Blocks of vectors are arranged once as trees of balls: anchors are
spread over a block's parts, merged upwards and divided further downwards. Every
ball keeps the sum and the number of its parts. An assignment hands each ball the
entries that could still own one of its parts; a ball with one entry left counts
as a whole, without a look at its parts.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoption_mart.llm.spans import spans
from adoption_mart.session import store

# Vectors of one set of trees, and parts of a ball that is not divided further.
BLOCK, LEAF = 2048, 16
# Components must be smaller for the errors to fit a long; below EXACT, doubles hold all distances exactly.
LIMIT, EXACT = 1 << 27, 1 << 22


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number points to all entries."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    kind = float if largest < EXACT and points.shape[1] <= 128 else object
    points, entries = points.astype(kind), entries.astype(kind)
    return (points * points).sum(1)[:, None] - 2 * points @ entries.T + (entries * entries).sum(1)


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def spread_anchors(points: np.ndarray) -> list[np.ndarray]:
    """Points by anchor, for about as many anchors as an anchor has points.

    Each new anchor is the point farthest from its own one, and takes over the
    points that are nearer to it.
    """
    anchors, owner = [points[0]], np.zeros(len(points), int)
    distance = lengths(points - points[0])
    while len(anchors) ** 2 < len(points) and distance.max() > 0:
        new = points[distance.argmax()]
        # Only points more than half as far from their anchor as the new one is can change.
        near = np.flatnonzero(2 * distance > lengths(np.array(anchors) - new)[owner])
        to_new = lengths(points[near] - new)
        taken = to_new < distance[near]
        owner[near[taken]], distance[near[taken]] = len(anchors), to_new[taken]
        anchors.append(new)
    return [np.flatnonzero(owner == a) for a in range(len(anchors))]


class Ball:
    def __init__(self, points: np.ndarray, rows: np.ndarray, children: list[Ball]):
        own = points[rows]
        self.rows, self.children, self.sum = rows, children, own.sum(axis=0)
        self.centre = self.sum / len(rows)
        self.radius = lengths(own - self.centre).max()


def grow_ball(points: np.ndarray, rows: np.ndarray) -> Ball:
    """The tree over ``rows``: balls around anchors, divided in turn and merged in pairs."""
    groups = spread_anchors(points[rows].astype(float)) if len(rows) > LEAF else []
    if len(groups) < 2:
        return Ball(points, rows, [])
    balls = [grow_ball(points, rows[group]) for group in groups]
    while len(balls) > 2:
        centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
        smallest = radii.argmin()
        merged = lengths(centres - centres[smallest]) + radii
        merged[smallest] = np.inf
        pair = [balls[smallest], balls[merged.argmin()]]
        balls = [b for b in balls if b not in pair]
        balls.append(Ball(points, np.concatenate([b.rows for b in pair]), pair))
    return Ball(points, np.concatenate([b.rows for b in balls]), balls)


class BallTree:
    """The balls over one part of a block of vectors, as arrays from the root down."""

    def __init__(self, points: np.ndarray):
        balls = [grow_ball(points, np.arange(len(points)))]
        self.rows = balls[0].rows
        self.points = points[self.rows].astype(np.int32)
        start, self.child = [0], []
        for at, ball in enumerate(balls):
            self.child.append(len(balls))
            balls += ball.children
            start += [start[at] + sum(len(c.rows) for c in ball.children[:n]) for n in range(len(ball.children))]
        self.start, self.child = np.array(start), np.array(self.child)
        self.children = np.array([len(b.children) for b in balls])
        self.size = np.array([len(b.rows) for b in balls])
        self.sum = np.array([b.sum for b in balls])
        self.centre = np.array([b.centre for b in balls])
        self.radius = np.array([b.radius for b in balls])

    def owners(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Wholly owned balls with their entry, and the other points with theirs."""
        # Of equal entries only the first can own anything.
        _, distinct = np.unique(entries, axis=0, return_index=True)
        distinct.sort()
        entries = entries[distinct]
        real = entries.astype(float)
        gaps = np.sqrt(np.maximum(squared_distances(entries, entries).astype(float), 0))
        balls, possible = np.zeros(1, int), np.ones((1, len(entries)), bool)
        found = []
        while len(balls):
            centre = self.centre[balls]
            squares = (centre * centre).sum(1)[:, None] - 2 * centre @ real.T + (real * real).sum(1)
            best = np.where(possible, squares, np.inf).argmin(axis=1)
            least = squares[np.arange(len(balls)), best][:, None]
            # An entry is out if even the ball's point most in its favour is nearer to the best one.
            lead = squares - least - 2 * self.radius[balls][:, None] * gaps[best]
            possible &= lead <= 1e-9 * (squares + (centre * centre).sum(1)[:, None] + 1)
            possible[np.arange(len(balls)), best] = True
            owned = possible.sum(axis=1) == 1
            leaf = ~owned & (self.children[balls] == 0)
            points = spans(self.start[balls[leaf]], self.size[balls[leaf]])
            columns = np.flatnonzero(possible[leaf].any(axis=0))
            nearest = (columns[squared_distances(self.points[points], entries[columns]).argmin(axis=1)]
                       if len(points) else points)
            found.append((balls[owned], distinct[best[owned]], points, distinct[nearest]))
            inner = ~owned & ~leaf
            children = self.children[balls[inner]]
            possible = np.repeat(possible[inner], children, axis=0)
            balls = spans(self.child[balls[inner]], children)
        return tuple(np.concatenate(part) for part in zip(*found))

    def add_sums(self, entries: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> None:
        """Add up and count the points of every entry."""
        balls, by_ball, points, by_point = self.owners(entries)
        np.add.at(sums, by_ball, self.sum[balls])
        np.add.at(sums, by_point, self.points[points])
        counts += np.bincount(by_ball, self.size[balls], len(counts)).astype(np.int64)
        counts += np.bincount(by_point, minlength=len(counts))

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every point in the order given, and its squared distance."""
        balls, by_ball, points, by_point = self.owners(entries)
        code = np.empty(len(self.rows), int)
        code[spans(self.start[balls], self.size[balls])] = np.repeat(by_ball, self.size[balls])
        code[points] = by_point
        apart = self.points.astype(np.int64) - entries[code]
        codes, errors = np.empty_like(code), np.empty(len(code), np.int64)
        codes[self.rows], errors[self.rows] = code, (apart * apart).sum(axis=1)
        return codes, errors


def plant_trees(parts: int):
    """One row for each block of vectors: ids, labels and a tree for each part."""
    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                vectors = block.column("vector").flatten().to_numpy().reshape(block.num_rows, -1)
                trees = [pickle.dumps(BallTree(part)) for part in np.array_split(vectors, parts, axis=1)]
                ends = pa.array([0, block.num_rows], pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.ListArray.from_arrays(ends, block.column("id")),
                    "labels": pa.ListArray.from_arrays(ends, block.column("label")),
                    "trees": pa.array([trees], pa.list_(pa.binary()))})
    return plant


def part_sums(codebooks: list[np.ndarray]):
    """Sum and number of the parts each entry owns, over all blocks of a task."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(entries.shape, np.int64) for entries in codebooks]
        counts = [np.zeros(len(entries), np.int64) for entries in codebooks]
        for batch in batches:
            for trees in batch.column("trees"):
                for part, tree in enumerate(trees):
                    pickle.loads(tree.as_py()).add_sums(codebooks[part], sums[part], counts[part])
        rows = [(part, entry, counts[part][entry], sums[part][entry])
                for part in range(len(codebooks)) for entry in np.flatnonzero(counts[part])]
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([r[0] for r in rows], pa.int32()), "entry": pa.array([r[1] for r in rows], pa.int32()),
            "n": pa.array([r[2] for r in rows], pa.int64()),
            "sums": pa.array([r[3] for r in rows], pa.list_(pa.int64()))})
    return add_up


def encode(codebooks: list[np.ndarray]):
    """Id, label, code and error of every vector."""
    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = [pickle.loads(tree.as_py()).nearest(entries)
                         for tree, entries in zip(batch.column("trees")[row], codebooks)]
                codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("ids")[row].values, "label": batch.column("labels")[row].values,
                    "code": pa.array([code.tobytes().hex() for code in codes], pa.string()),
                    "error": pa.array(sum(errors for _, errors in found), pa.int64())})
    return encode_blocks


def vector_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", label_col: str = "label",
                 parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Code of every vector: for each of its ``parts`` the nearest codebook entry, as two hex digits.

    Vectors are arrays of whole numbers, cut into consecutive parts as equal as
    possible. Each part's codebook (of up to 256 ``entries``) starts as the parts of
    the vectors with the smallest ids. In each of the ``rounds`` every part goes to its nearest
    entry (the first of equally near ones), and each entry becomes the average of
    its parts, rounded down; an entry without parts stays.

    Returns ``vec_id``, ``code``, ``error`` (squared distance from the codebooks'
    entries), ``label_error`` (the errors of all vectors with the same label, null
    being one) and ``codebooks_sha256`` (of all final components in decimal, by part, entry
    and position, separated by commas). Repeated rows are coded each. Left out
    are null ids, vectors that are null or empty, hold a null or a component of 2^27 or
    more, or differ in length from the one with the smallest id. No vectors give no rows.
    """
    spark = vectors.sparkSession
    fits = (F.col("id").isNotNull() & (F.size("vector") > 0)
            & F.forall("vector", lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False))))
    usable = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                            F.col(vector_col).cast("array<bigint>").alias("vector")).where(fits)
    first = [row.vector for row in usable.orderBy("id", "vector").limit(entries).collect()]
    dims = len(first[0]) if first else 0
    start = usable.where(F.size("vector") == dims)
    if any(len(vector) != dims for vector in first):
        first = [row.vector for row in start.orderBy("id", "vector").limit(entries).collect()]
    codebooks = np.array_split(np.array(first, np.int64).reshape(len(first), dims), parts, axis=1)

    kinds = {field.name: field.dataType.simpleString() for field in usable.schema}
    trees = store(start.mapInArrow(
        plant_trees(parts), f"ids array<{kinds['id']}>, labels array<{kinds['label']}>, trees array<binary>"), "ball-trees")
    for _ in range(rounds if first else 0):
        sums = trees.mapInArrow(part_sums(codebooks), "part int, entry int, n long, sums array<long>")
        totals = (sums.select("part", "entry", "n", F.posexplode("sums").alias("at", "value"))
                  .groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("value").alias("value")))
        # As many rows as the codebooks have components.
        new = [entries_.copy() for entries_ in codebooks]
        for row in totals.collect():
            new[row.part][row.entry, row.at] = row.value // row.n
        codebooks = new

    digest = hashlib.sha256(",".join(str(x) for part in codebooks for x in part.ravel()).encode()).hexdigest()
    coded = store(trees.mapInArrow(encode(codebooks), T.StructType([
        T.StructField("vec_id", usable.schema["id"].dataType), T.StructField("label", usable.schema["label"].dataType),
        T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
