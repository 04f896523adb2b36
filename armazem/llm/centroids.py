"""Clustering of vectors around centroids, each vector's nearest one found by the threshold algorithm.

For every dimension the centroids are sorted by their component. From a vector's own
value the list is walked outward, nearest components first; a centroid met for the
first time in any dimension gets its exact distance. Those not met yet are at least
as far as the frontier in every dimension, so the walk ends once the summed squares
of the frontier's distances exceed the best distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.llm.frames import stored

#: Vectors that are walked together.
_CHUNK = 2048
#: Components beyond this have squared distances that no long can hold.
_LARGEST = 1 << 27


class SortedCentroids:
    """Centroids (integers, a row each) with their order in every dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        edge = np.full((1, centroids.shape[1]), 1 << 29)  # farther than any component, so that the walk turns back
        self.values = np.r_[-edge, np.take_along_axis(centroids, self.order, 0), edge]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Number and squared distance of each vector's nearest centroid, and how many distances were computed.

        Of equally near centroids, the one with the smallest number is taken.
        """
        n, d = vectors.shape
        dims, none = np.arange(d), np.iinfo(np.int64).max
        label, best = np.full(n, len(self.centroids)), np.full(n, none)
        met, computed = np.zeros((n, len(self.centroids)), bool), 0
        # The next component to the left and to the right of the vector's own; values has an edge at either end.
        right = np.stack([np.searchsorted(self.values[1:-1, k], vectors[:, k]) + 1 for k in dims], 1)
        left, active = right - 1, np.arange(n)
        while len(active):
            x = vectors[active]
            below, above = x - self.values[left[active], dims], self.values[right[active], dims] - x
            go = np.square(np.minimum(below, above)).sum(1) <= best[active]
            active, x, up = active[go], x[go], above[go] < below[go]
            place = np.where(up, right[active], left[active])
            right[active] += up
            left[active] -= ~up
            found = np.zeros((len(active), len(self.centroids)), bool)
            found[np.arange(len(active))[:, None], self.order[place - 1, dims]] = True
            found &= ~met[active]
            met[active] |= found
            computed += int(found.sum())
            for c in np.flatnonzero(found.any(0)).tolist():  # by rising number, so that ties stay with the smaller
                rows = np.flatnonzero(found[:, c])
                apart = (x if len(rows) == len(x) else x[rows]) - self.centroids[c]
                distance, rows = np.einsum("ij,ij->i", apart, apart), active[rows]
                better = (distance < best[rows]) | ((distance == best[rows]) & (c < label[rows]))
                label[rows[better]], best[rows[better]] = c, distance[better]
            active = active[~met[active].all(1)]
        return label, best, computed


def integer_vectors(batch: pa.RecordBatch, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of `vector` (no nulls, equal lengths) are finite throughout, and floor(scale * x) of their components."""
    flat = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = flat.reshape(batch.num_rows, -1)
    good = np.isfinite(x).all(1)
    return good, np.floor(scale * x[good])


def cluster(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", dimensions: int = 64, scale: int = 64,
            clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """The cluster of every vector of the given length without null or non-finite components; others take no part.

    Components become floor(scale * x). The first centroids are the vectors with the smallest SHA-256 of `seed:id`; each
    round assigns all vectors and moves every centroid to the rounded-down mean of its own. Fewer vectors than clusters
    give fewer centroids, none give no rows. Rows with equal or null ids are kept and count each. Returns vec_id,
    cluster, distance (squared), cluster_inertia, inertia and centroid_sha256. Components must be within 2**27 / scale.
    """
    key = F.col(id_column).cast("long")
    sized = vectors.where(F.size(vector_column) == dimensions).select(key.alias("vec_id"), F.col(vector_column).alias("vector"))

    def mapped(fn, schema: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, batch.num_rows, _CHUNK):
                    part = batch.slice(first, _CHUNK)
                    good, x = integer_vectors(part, scale)
                    if np.abs(x).max(initial=0) > _LARGEST:
                        raise ValueError(f"a component is beyond {_LARGEST / scale:g}")
                    if len(x):
                        yield fn(part["vec_id"].filter(pa.array(good)), x.astype(np.int64))
        return sized.mapInArrow(run, schema)

    def rows(ids: pa.Array, x: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([ids, pa.array(list(x), pa.list_(pa.int64()))], ["vec_id", "v"])

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = mapped(rows, "vec_id long, v array<long>").orderBy(draw.asc_nulls_last(), "v").limit(clusters).collect()
    centroids = np.array([r.v for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        index = SortedCentroids(centroids)

        def sums(ids: pa.Array, x: np.ndarray) -> pa.RecordBatch:
            label = index.nearest(x)[0]
            own = np.unique(label)
            totals = np.stack([x[label == c].sum(0) for c in own])
            cells = (own[:, None] * dimensions + np.arange(dimensions)).ravel()
            return pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.ravel()), pa.array(np.bincount(label)[own].repeat(dimensions))],
                                              ["cell", "total", "n"])

        # One row for each component of each centroid reaches the driver.
        moved = mapped(sums, "cell long, total long, n long").groupBy("cell").agg(F.sum(F.col("total").cast("decimal(20,0)")), F.sum("n"))
        centroids = centroids.copy()
        for cell, total, n in moved.collect():
            centroids[cell // dimensions, cell % dimensions] = int(total) // n
    index = SortedCentroids(centroids)

    def assign(ids: pa.Array, x: np.ndarray) -> pa.RecordBatch:
        label, distance, _ = index.nearest(x)
        return pa.RecordBatch.from_arrays([ids, pa.array(label.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stored(mapped(assign, "vec_id long, cluster int, distance long"), "clusters")
    names = [(c, sha256(",".join(map(str, row)).encode()).hexdigest()) for c, row in enumerate(centroids.tolist())]
    names = vectors.sparkSession.createDataFrame(names, "cluster int, centroid_sha256 string")
    within = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = assigned.agg(F.sum("distance").alias("inertia"))
    totals = within.join(names, "cluster").crossJoin(whole)  # a row for each cluster
    return assigned.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
