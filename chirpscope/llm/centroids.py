"""Exact k-means over whole-number vectors, with a vantage-point tree over the centroids.

Each round builds the tree anew and sends it to all tasks; it holds nothing but the
centroids.  A vector visits the tree best first: the open node with the least possible distance
is next, until none can hold a centroid as near as the nearest found.  A branch that
could only tie is still visited, because a tie goes to the centroid of smaller number.
Branches are cut by real distances with a margin for rounding; the distances that
decide are squared and whole, so the result does not depend on how rows are split.

Tasks send one sum for each cluster, never vectors, so neither a round's shuffle nor
the driver sees more than the centroids of each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpscope.llm.textwords import bound_batches

# Whole numbers up to this size keep squared distances of up to 256 dimensions within 64 bits.
LARGEST = 1 << 26
_VECTORS_AT_ONCE = 4096


@dataclass
class VantageTree:
    """Nodes in the order they were made; each holds a centroid and splits the rest by distance from it."""

    points: np.ndarray      # the centroid of each node
    number: np.ndarray      # its number
    near: np.ndarray        # child whose centroids lie within the node's radius, or -1
    far: np.ndarray         # child of the others, or -1
    reach: np.ndarray       # least and greatest distance of the near child's centroids, then of the far one's

    @staticmethod
    def build(centroids: np.ndarray) -> VantageTree:
        n = len(centroids)
        number, children, reach = np.zeros(n, int), np.full((2, n), -1), np.zeros((n, 4))
        waiting, made = [(np.arange(n), None)] if n else [], 0
        while waiting:
            members, above = waiting.pop()
            node, made = made, made + 1
            if above:
                children[above] = node
            # the member farthest from the first one divides the others best
            vantage = members[squared_distances(centroids[members], centroids[members[0]]).argmax()]
            number[node], rest = vantage, members[members != vantage]
            away = np.sqrt(squared_distances(centroids[rest], centroids[vantage]).astype(float))
            order = np.argsort(away, kind="stable")
            half = (len(rest) + 1) // 2
            for side, part in enumerate((order[:half], order[half:])):
                if len(part):
                    reach[node, 2 * side:2 * side + 2] = away[part].min(), away[part].max()
                    waiting.append((rest[part], (side, node)))
        return VantageTree(centroids[number], number, children[0], children[1], reach)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; of the smallest number on ties."""
        n = len(vectors)
        best, chosen = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        least = np.full((n, len(self.number)), np.inf)             # least possible distance of each open node
        least[:, :1] = 0
        active = np.arange(n) if len(self.number) else np.zeros(0, int)
        while len(active):
            node = least[active].argmin(1)
            radius = np.sqrt(best[active].astype(float))
            going = least[active, node] <= radius * (1 + 1e-9) + 1e-6  # ties included
            active, node = active[going], node[going]
            for at in np.unique(node):
                rows = active[node == at]
                away = squared_distances(vectors[rows], self.points[at])
                better = (away < best[rows]) | ((away == best[rows]) & (self.number[at] < chosen[rows]))
                best[rows[better]], chosen[rows[better]] = away[better], self.number[at]
                bound, distance = least[rows, at], np.sqrt(away.astype(float))
                least[rows, at] = np.inf
                for side, child in enumerate((self.near[at], self.far[at])):
                    if child >= 0:
                        low, high = self.reach[at, 2 * side:2 * side + 2]
                        least[rows, child] = np.maximum(bound, np.maximum(low - distance, distance - high))
            active = active[np.isfinite(least[active]).any(1)]
        return chosen, best


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def whole_vectors(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with ``size`` finite components in range, and these as floor(scale * component)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    fit = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == size)
    values = column.take(pa.array(fit)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    scaled = np.floor(values * scale)
    good = (np.abs(scaled) <= LARGEST).all(1)                       # false for what is null or not finite
    return fit[good], scaled[good].astype(np.int64)


def _assigned(tree: VantageTree, column: pa.Array, size: int, scale: int) -> Iterator[tuple[np.ndarray, ...]]:
    rows, vectors = whole_vectors(column, size, scale)
    for k in range(0, len(rows), _VECTORS_AT_ONCE):
        part = vectors[k:k + _VECTORS_AT_ONCE]
        yield rows[k:k + _VECTORS_AT_ONCE], part, *tree.nearest(part)


def _totals(vectors: DataFrame, tree: VantageTree, size: int, scale: int) -> dict[int, tuple[int, int, list[int]]]:
    """Members, squared distances and component sums of every cluster that has members."""
    shared = vectors.sparkSession.sparkContext.broadcast(tree)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(shared.value.number)
        sums = np.zeros((k, size + 2), object)                      # Python's whole numbers cannot overflow
        for batch in batches:
            for _, part, cluster, distance in _assigned(shared.value, batch.column(0), size, scale):
                order = np.argsort(cluster, kind="stable")
                here, first = np.unique(cluster[order], return_index=True)
                added = np.add.reduceat(part[order], first)
                sums[here, 2:] += added
                sums[here, 0] += np.diff(np.append(first, len(order)))
                sums[here, 1] += np.array([sum(distance[cluster == c].tolist()) for c in here], object)
        some = np.flatnonzero(sums[:, 0] > 0)
        cells = [(int(c), at, str(sums[c, at])) for c in some for at in range(size + 2)]
        yield pa.RecordBatch.from_arrays([pa.array([c[i] for c in cells], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.string()))],
                                         ["cluster", "at", "value"])

    added = (vectors.mapInArrow(add_up, "cluster int, at int, value string")
             .groupBy("cluster", "at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect())
    shared.unpersist()
    found: dict[int, list[int]] = {}
    for row in added:
        found.setdefault(row["cluster"], [0] * (size + 2))[row["at"]] = int(row["value"])
    return {c: (v[0], v[1], v[2:]) for c, v in found.items()}


def first_centroids(vectors: DataFrame, key: str, vector: str, k: int, size: int, scale: int, seed: int) -> np.ndarray:
    """The ``k`` usable vectors of least SHA-256 of seed and key, in that order."""
    usable = ((F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(F.floor(x.cast("double") * scale)) <= LARGEST, F.lit(False))
                                                                     & ~F.isnan(x)))
    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")).cast("binary"), 256)
    rows = vectors.where(usable).select(named.alias("name"), F.col(vector).alias("vector")).orderBy("name", "vector").limit(k).collect()
    return whole_vectors(pa.array([r["vector"] for r in rows], pa.list_(pa.float64())), size, scale)[1]


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 8, size: int = 64,
                    scale: int = 1024, rounds: int = 10, seed: int = 3) -> DataFrame:
    """``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Components become floor(scale * component).  The first centroids are the ``k`` vectors of least
    hash; each round moves every centroid that has members to the rounded-down mean of these, and
    one that has none stays.  Rows whose vector is null, has another size, or holds a null, a number that is
    not finite or one beyond ``LARGEST / scale`` are left out; equal rows come back as often as they are there.
    With fewer than ``k`` usable vectors there are fewer clusters, and none for an empty table.
    """
    bound_batches(vectors.sparkSession)
    column = vectors.select(vector)
    centroids = first_centroids(vectors, key, vector, k, size, scale, seed)
    for _ in range(rounds):
        moved = centroids.copy()
        for number, (members, _, sums) in _totals(column, VantageTree.build(centroids), size, scale).items():
            moved[number] = [total // members for total in sums]
        if (moved == centroids).all():                              # further rounds would change nothing
            break
        centroids = moved
    tree = VantageTree.build(centroids)
    inertia = {c: distance for c, (_, distance, _) in _totals(column, tree, size, scale).items()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    shared = vectors.sparkSession.sparkContext.broadcast((tree, inertia, names))
    key_type = vectors.schema[key].dataType

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, inertia, names = shared.value
        whole = sum(inertia.values())
        for batch in batches:
            for rows, _, cluster, distance in _assigned(own, batch.column(1), size, scale):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(cluster, pa.int32()), pa.array(distance),
                     pa.array([inertia[c] for c in cluster.tolist()], pa.int64()), pa.array([whole] * len(rows), pa.int64()),
                     pa.array([names[c] for c in cluster.tolist()], pa.string())],
                    [key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return vectors.select(key, vector).mapInArrow(assign, T.StructType([
        T.StructField(key, key_type), T.StructField("cluster", T.IntegerType()), *(T.StructField(n, T.LongType()) for n in (
            "distance", "cluster_inertia", "inertia")), T.StructField("centroid_sha256", T.StringType())]))
