"""Clusters of vectors around centroids, by exact k-means that leaves out most distances.

Each vector remembers its nearest and second-nearest centroid, with an upper bound for the
distance to the first and a lower one for all others. While the bounds stay apart, nothing is
computed. Otherwise the search starts from whichever of the two is closer now and goes through
that centroid's neighbours, nearest first. It ends where the next neighbour is too far away to
beat the second-best centroid found so far, so the ball that is searched shrinks on the way.

Vectors are put on an integer grid first. What the bounds leave over is compared in integers, so
the result is the same on any cluster, however the rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.storage import discard, saved

#: Grid components of this size or more would overflow a squared distance.
LARGEST = 1 << 27
#: Relative room that bounds leave for rounding errors.
_ROOM = 1e-9


class Centroids:
    """Integer centroids with their distances from each other and how far each has just moved."""

    def __init__(self, points: np.ndarray, before: np.ndarray | None = None):
        self.points = points
        self.moved = np.zeros(len(points)) if before is None else np.sqrt(_squared(points, before))
        self.apart = np.sqrt(np.stack([_squared(points, p) for p in points]))
        others = self.apart + np.diag(np.full(len(points), np.inf))
        self.neighbours = np.argsort(others, axis=1, kind="stable")[:, :-1]
        self.half = others.min(axis=1) / 2
        order = np.argsort(self.moved)
        #: The furthest that any centroid but this one has moved.
        self.others_moved = np.full(len(points), self.moved[order[-1]])
        self.others_moved[order[-1]] = self.moved[order[-2]] if len(points) > 1 else 0.0


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a - b
    return np.einsum("ij,ij->i", difference, difference)


def nearest(
    vectors: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray, centroids: Centroids
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """New ``near, second, upper, lower`` of the vectors, after the centroids have moved. Of equally near ones the smaller number wins."""
    points = centroids.points
    near, second = near.copy(), second.copy()
    upper, lower = upper + centroids.moved[near], lower - centroids.others_moved[near]

    def undecided(rows: np.ndarray) -> np.ndarray:
        bar = np.maximum(lower[rows], centroids.half[near[rows]])
        return rows[~(upper[rows] * (1 + _ROOM) < bar * (1 - _ROOM))]

    rows = undecided(np.arange(len(vectors)))
    squared = _squared(vectors[rows], points[near[rows]])
    upper[rows] = np.sqrt(squared)
    left = undecided(rows)
    squared, rows = squared[np.isin(rows, left)], left
    if len(points) == 1 or not len(rows):
        return near, second, upper, lower

    # start from the closer one of the two remembered centroids
    x, a, b = vectors[rows], near[rows], second[rows]
    da, db = squared, _squared(x, points[b])
    swap = (db < da) | ((db == da) & (b < a))
    a, b, da, db = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, db, da), np.where(swap, da, db)
    start, known, radius = a.copy(), b.copy(), np.sqrt(da)
    inside = np.arange(len(rows))
    for rank in range(len(points) - 1):
        c = centroids.neighbours[start[inside], rank]
        reach = (radius[inside] + np.sqrt(db[inside])) * (1 + _ROOM)
        within = centroids.apart[start[inside], c] * (1 - _ROOM) <= reach
        inside, c = inside[within], c[within]
        if not len(inside):
            break
        new = c != known[inside]
        at, c = inside[new], c[new]
        d = _squared(x[at], points[c])
        first = (d < da[at]) | ((d == da[at]) & (c < a[at]))
        later = ~first & (d < db[at])
        b[at[first]], db[at[first]] = a[at[first]], da[at[first]]
        a[at[first]], da[at[first]] = c[first], d[first]
        b[at[later]], db[at[later]] = c[later], d[later]
    near[rows], second[rows], upper[rows], lower[rows] = a, b, np.sqrt(da), np.sqrt(db)
    return near, second, upper, lower


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    vectors = batch.column("vector")
    return vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), -1)


def _assign(state: DataFrame, centroids: Centroids) -> DataFrame:
    """``state`` after one search; also adds the exact squared ``distance`` to the nearest centroid."""
    shared = state.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch)
            found = nearest(vectors, *(batch.column(c).to_numpy() for c in ("near", "second", "upper", "lower")), shared.value)
            distance = _squared(vectors, shared.value.points[found[0]])
            columns = [batch.column("id"), batch.column("vector"), *map(pa.array, found), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "near", "second", "upper", "lower", "distance"])

    return state.mapInArrow(run, state.schema)


def _means(state: DataFrame, before: np.ndarray) -> np.ndarray:
    """Rounded-down mean of every cluster's vectors; a cluster without any keeps its centroid.

    Each task adds up its own vectors, so what is shuffled depends on the clusters and not on the rows.
    """
    k, size = before.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            near = batch.column("near").to_numpy()
            np.add.at(sums, near, _matrix(batch))
            counts += np.bincount(near, minlength=k)
        cluster, component = np.divmod(np.arange(k * size), size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(component), pa.array(sums.ravel()), pa.array(counts[cluster])],
            names=["cluster", "component", "total", "n"],
        )

    sums = state.select("near", "vector").mapInArrow(run, "cluster long, component long, total long, n long")
    sums = sums.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    after = before.copy()
    for row in sums.where("n > 0").collect():  # one number for each component of a centroid
        after[row.cluster, row.component] = row.total // row.n
    return after


def cluster_vectors(
    vectors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    clusters: int = 8,
    rounds: int = 10,
    dimensions: int = 64,
    scale: int = 1024,
    seed: int = 3,
) -> tuple[DataFrame, np.ndarray]:
    """Each vector's ``id, cluster, distance`` (squared, on the grid), and the centroids it was compared with.

    A component ``x`` becomes the integer ``floor(scale * x)``. The first centroids are the vectors
    with the smallest SHA-256 of ``seed:id``, in that order. Every round assigns all vectors and
    moves the centroids to the rounded-down means; at the end the vectors are assigned once more.

    Left out are vectors that are null, have another number of components, hold null or
    non-finite ones, or are too large for the grid (``scale * x`` of 2**27 or more). Repeated rows
    count as often as they occur. Fewer vectors than clusters give as many centroids as vectors;
    an empty table gives no rows and no centroids. Other columns are ignored.
    """
    spark = vectors.sparkSession
    bound = LARGEST / scale
    usable = (F.size(vector) == dimensions) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < bound, F.lit(False)))
    rows = vectors.where(usable).select(
        F.col(id).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector")
    )
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(key.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return rows.select(F.col("id").alias(id), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, dimensions), np.int64)
    centroids = Centroids(np.array([r.vector for r in first], np.int64))
    state = rows.select(
        "id",
        "vector",
        F.lit(0).cast("long").alias("near"),
        F.lit(min(1, len(first) - 1)).cast("long").alias("second"),
        F.lit(float("inf")).alias("upper"),
        F.lit(0.0).alias("lower"),
        F.lit(0).cast("long").alias("distance"),
    )
    state, previous = saved(_assign(state, centroids)), None
    for _ in range(rounds):
        points = _means(state, centroids.points)
        if np.array_equal(points, centroids.points):
            break  # all further rounds would change nothing
        centroids = Centroids(points, centroids.points)
        previous, state = state, saved(_assign(state, centroids))
        discard(previous)
    return state.select(F.col("id").alias(id), F.col("near").cast("int").alias("cluster"), "distance"), centroids.points
