"""K-means over integer vectors that measures again only the vectors that may have changed sides.

For each vector the lead of its own centroid over the runner-up is known when it is measured. When
centroids move, that lead shrinks by no more than they moved. So each cluster keeps a heap of its
vectors, ordered by the total movement that would use up their lead. A round pops those whose lead
is gone, measures them exactly, and leaves the rest of the heap untouched.

Vectors are packed into blocks, one row each, and stay in their partition for all rounds. Only the
sums of each cluster travel, and a lost partition is rebuilt from its own input.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import saved

# Components beyond this are cut to it, so that every squared distance fits in 64 bits.
LARGEST = 1 << 27
STATE = "vectors binary, expiries binary, members binary, sizes array<int>, sums array<long>"
STATE_SCHEMA = pa.schema(
    {"vectors": pa.binary(), "expiries": pa.binary(), "members": pa.binary(), "sizes": pa.list_(pa.int32()), "sums": pa.list_(pa.int64())}
)


def _integers(vectors: np.ndarray, scale: float) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * scale).clip(-LARGEST, LARGEST).astype(np.int64)


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector from every centroid, exact."""
    return np.stack([np.square(vectors - c).sum(axis=1) for c in centroids], axis=1)


class Heaps:
    """The members of each cluster, ordered by the movement at which they need another look."""

    def __init__(self, vectors: np.ndarray, heaps: list[list[tuple[float, int]]], sums: np.ndarray):
        self.vectors, self.heaps, self.sums = vectors, heaps, sums

    def place(self, rows: np.ndarray, centroids: np.ndarray, moved: np.ndarray) -> None:
        """Measure ``rows`` and push each onto the heap of its nearest centroid."""
        found = self.vectors[rows].astype(np.int64)
        squares = _distances(found, centroids)
        nearest = squares.argmin(axis=1)
        ordered = np.sqrt(np.sort(squares, axis=1))
        lead = ordered[:, 1] - ordered[:, 0] if len(centroids) > 1 else np.full(len(rows), np.inf)
        for expiry, row, cluster in zip((lead + moved[nearest]).tolist(), rows.tolist(), nearest.tolist()):
            heapq.heappush(self.heaps[cluster], (expiry, row))
        self._count(found, nearest, 1)

    def expire(self, moved: np.ndarray) -> np.ndarray:
        """Pop the rows whose lead may be gone now that centroids have ``moved`` this far in all."""
        rows, clusters = [], []
        for cluster, heap in enumerate(self.heaps):
            limit = moved[cluster] + 1e-6 * (1 + moved[cluster])  # leaves room for rounding
            while heap and heap[0][0] <= limit:
                rows.append(heapq.heappop(heap)[1])
                clusters.append(cluster)
        popped = np.array(rows, np.int64)
        self._count(self.vectors[popped].astype(np.int64), np.array(clusters, np.int64), -1)
        return popped

    def _count(self, vectors: np.ndarray, clusters: np.ndarray, sign: int) -> None:
        for cluster in np.unique(clusters):
            inside = vectors[clusters == cluster]
            self.sums[cluster, 0] += sign * len(inside)
            self.sums[cluster, 1:] += sign * inside.sum(axis=0)

    def row(self) -> dict:
        entries = [entry for heap in self.heaps for entry in heap]
        return {
            "vectors": self.vectors.tobytes(),
            "expiries": np.array([e for e, _ in entries], np.float64).tobytes(),
            "members": np.array([r for _, r in entries], np.int32).tobytes(),
            "sizes": [len(heap) for heap in self.heaps],
            "sums": self.sums.ravel().tolist(),
        }

    @classmethod
    def restored(cls, row: dict, k: int) -> Heaps:
        entries = list(zip(np.frombuffer(row["expiries"], np.float64).tolist(), np.frombuffer(row["members"], np.int32).tolist()))
        ends = np.cumsum([0, *row["sizes"]])
        sums = np.array(row["sums"], np.int64).reshape(k, -1)
        vectors = np.frombuffer(row["vectors"], np.int32).reshape(-1, sums.shape[1] - 1)
        return cls(vectors, [entries[a:b] for a, b in zip(ends, ends[1:])], sums)


def _first_round(centroids: np.ndarray, scale: float) -> Callable:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
                vectors = _integers(values.reshape(batch.num_rows, -1), scale).astype(np.int32)
                state = Heaps(vectors, [[] for _ in centroids], np.zeros((len(centroids), vectors.shape[1] + 1), np.int64))
                state.place(np.arange(len(vectors)), centroids, np.zeros(len(centroids)))
                ids = pa.ListArray.from_arrays([0, batch.num_rows], batch.column("id"))
                packed = pa.RecordBatch.from_pylist([state.row()], schema=STATE_SCHEMA)
                yield pa.RecordBatch.from_arrays([ids, *packed.columns], names=["ids", *STATE_SCHEMA.names])

    return blocks


def _next_round(centroids: np.ndarray, moved: np.ndarray) -> Callable:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.select(STATE_SCHEMA.names).to_pylist():
                state = Heaps.restored(row, len(centroids))
                state.place(state.expire(moved), centroids, moved)
                rows.append(state.row())
            packed = pa.RecordBatch.from_pylist(rows, schema=STATE_SCHEMA)
            yield pa.RecordBatch.from_arrays([batch.column("ids"), *packed.columns], names=["ids", *STATE_SCHEMA.names])

    return blocks


def _members(centroids: np.ndarray) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(STATE_SCHEMA.names).to_pylist()):
                state = Heaps.restored(row, len(centroids))
                clusters = np.zeros(len(state.vectors), np.int32)
                clusters[np.frombuffer(row["members"], np.int32)] = np.repeat(np.arange(len(centroids), dtype=np.int32), row["sizes"])
                distances = np.square(state.vectors - centroids[clusters]).sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("ids")[i].values, pa.array(clusters), pa.array(distances)], names=["id", "cluster", "distance"])

    return rows


def cluster_vectors(
    df: DataFrame, id: str = "vec_id", vector: str = "embedding", k: int = 8, rounds: int = 10, dimensions: int = 64, scale: float = 1024, seed: int = 3
) -> DataFrame:
    """Cluster vectors around ``k`` centroids by ``rounds`` rounds of exact k-means.

    Components become integers, ``floor(scale * x)``, cut to 2**27 either way. Centroids start as
    the ``k`` vectors whose id has the smallest hash with ``seed`` and move to the rounded-down mean
    of their vectors; one without vectors stays. Of equally near centroids the smaller number wins.

    Returns one row per vector: its id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over its cluster and over all; null beyond 64 bits) and the
    ``centroid``. Other columns are not kept. Left out are vectors that are null, hold a null or
    non-finite component, or do not have ``dimensions`` components. Repeated rows and ids each count.
    Fewer vectors than ``k`` make as many clusters; none give an empty result.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size("vector") == dimensions)
    vectors = df.select(F.col(id).alias("id"), F.col(vector).alias("vector")).where(usable)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = [row.vector for row in vectors.orderBy(rank, "vector").limit(k).collect()]
    id_type = vectors.schema["id"].dataType.simpleString()
    output = f"id {id_type}, cluster int, distance long"
    if not first:
        empty = df.sparkSession.createDataFrame([], f"{output}, cluster_inertia long, inertia long, centroid array<long>")
        return empty.withColumnRenamed("id", id)

    centroids = _integers(np.array(first), scale)
    moved = np.zeros(len(centroids))
    layout = f"ids array<{id_type}>, {STATE}"
    state = vectors.mapInArrow(_first_round(centroids, scale), layout).persist()
    for _ in range(rounds):
        totals = state.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
        sums = [int(row.total) for row in totals]
        width = dimensions + 1
        means = [[s // sums[i] for s in sums[i + 1 : i + width]] if sums[i] else list(centroids[i // width]) for i in range(0, len(sums), width)]
        steps = np.sqrt(np.square(np.array(means, np.int64) - centroids).sum(axis=1))
        if not steps.any():
            break
        centroids = np.array(means, np.int64)
        others = [np.delete(steps, i).max(initial=0) for i in range(len(steps))]
        moved = moved + steps + others
        before, state = state, state.mapInArrow(_next_round(centroids, moved), layout).persist()
        state.count()
        before.unpersist()

    members = saved(state.mapInArrow(_members(centroids), output))
    state.unpersist()
    inertia = {row.cluster: row.sum for row in members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    whole = [_long(inertia[i]) if i in inertia else 0 for i in range(len(centroids))]
    rows = [(i, whole[i], _long(sum(inertia.values())), c.tolist()) for i, c in enumerate(centroids)]
    clusters = df.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    joined = members.join(F.broadcast(clusters), "cluster")
    return joined.select(F.col("id").alias(id), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _long(value: int) -> int | None:
    return int(value) if value < 1 << 63 else None
