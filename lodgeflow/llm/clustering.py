"""Centroid clustering that rescans only vectors whose nearest centroid may have changed.

A vector's gap is the distance to its second nearest centroid less that to its
nearest.  When centroids move, the gap shrinks at most by how far they moved.
Each cluster therefore keeps a heap of its vectors, ordered by the gap offset
by what the cluster's gaps had shrunk when the vector was put in.  After every
move only vectors whose gap has run out are popped from the heap and compared
with all centroids again; no other vector can have changed sides.

Vectors are kept in blocks, each with its own part of every cluster's heap.
Blocks don't depend on the clusters, so one that holds most of the vectors is
spread over all tasks.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.tables import bound_batches, read_table, stored

#: Components must stay below this for squared distances to fit 64 bits.
LARGEST = 1 << 27
# Distances are rounded numbers: gaps count as this much smaller and moves as this much larger.
_MARGIN = 1e-12

_BLOCK = ("ids array<long>, vectors array<int>, clusters array<int>, heap_sizes array<int>, "
          "expiries array<double>, members array<int>, sums array<long>")


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors (rows) to centroids (columns)."""
    return (vectors ** 2).sum(axis=1)[:, None] - 2 * (vectors @ centroids.T) + (centroids ** 2).sum(axis=1)


class Block:
    """Vectors with their clusters, each cluster's heap, and its sums with the number of vectors last."""

    def __init__(self, ids, vectors: np.ndarray, clusters: np.ndarray, heaps: list[list[tuple[float, int]]], sums: np.ndarray):
        self.ids, self.vectors, self.clusters, self.heaps, self.sums = ids, vectors, clusters, heaps, sums

    @classmethod
    def of(cls, ids, vectors: np.ndarray, centroids: np.ndarray) -> Block:
        count, width = centroids.shape
        block = cls(ids, vectors, np.full(len(vectors), -1), [[] for _ in range(count)], np.zeros((count, width + 1), np.int64))
        block.scan(np.arange(len(vectors)), centroids, np.zeros(count))
        return block

    @classmethod
    def read(cls, row, count: int) -> Block:
        vectors = np.asarray(row.vectors, np.int64).reshape(len(row.ids), -1)
        entries, ends = list(zip(row.expiries.tolist(), row.members.tolist())), np.cumsum(row.heap_sizes)
        heaps = [entries[end - size:end] for size, end in zip(row.heap_sizes, ends)]
        return cls(row.ids, vectors, np.array(row.clusters), heaps, np.array(row.sums).reshape(count, -1))

    def row(self) -> tuple:
        expiries, members = zip(*(entry for heap in self.heaps for entry in heap))
        return (self.ids, self.vectors.ravel(), self.clusters, [len(heap) for heap in self.heaps],
                expiries, members, self.sums.ravel())

    def scan(self, rows: np.ndarray, centroids: np.ndarray, shrunk: np.ndarray) -> None:
        """Compare ``rows`` with all centroids and put each into the heap of the nearest."""
        distances = squared_distances(self.vectors[rows], centroids)
        nearest = distances.argmin(axis=1)   # of equal ones the first
        at = np.arange(len(rows))
        own = np.sqrt(distances[at, nearest])
        rest = distances.astype(float)
        rest[at, nearest] = np.inf
        expiries = np.sqrt(rest.min(axis=1)) * (1 - _MARGIN) - own * (1 + _MARGIN) + shrunk[nearest]
        for expiry, row, cluster in zip(expiries.tolist(), rows.tolist(), nearest.tolist()):
            heapq.heappush(self.heaps[cluster], (expiry, row))
        moved = nearest != self.clusters[rows]
        changed = np.column_stack((self.vectors[rows[moved]], np.ones(moved.sum(), np.int64)))
        before = self.clusters[rows[moved]]
        np.subtract.at(self.sums, before[before >= 0], changed[before >= 0])
        np.add.at(self.sums, nearest[moved], changed)
        self.clusters[rows] = nearest

    def follow(self, centroids: np.ndarray, shrunk: np.ndarray) -> None:
        """Pop the vectors whose gap has run out and scan them."""
        popped = []
        for heap, limit in zip(self.heaps, shrunk.tolist()):
            while heap and heap[0][0] <= limit:
                popped.append(heapq.heappop(heap)[1])
        if popped:
            self.scan(np.array(popped), centroids, shrunk)


def _frame(blocks: list[Block]) -> pd.DataFrame:
    return pd.DataFrame([block.row() for block in blocks], columns=[part.split()[0] for part in _BLOCK.split(", ")])


def _first(centroids: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield _frame([Block.of(batch["vec_id"].to_numpy(), np.stack(batch["vector"]).astype(np.int64), centroids)])
    return run


def _next(centroids: np.ndarray, shrunk: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = Block.read(row, len(centroids))
                block.follow(centroids, shrunk)
                yield _frame([block])
    return run


def _members(centroids: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, vectors, clusters in zip(batch["ids"], batch["vectors"], batch["clusters"]):
                apart = vectors.reshape(len(ids), -1).astype(np.int64) - centroids[clusters]
                yield pd.DataFrame({"vec_id": ids, "cluster": clusters, "distance": (apart ** 2).sum(axis=1)})
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64,
                    seed: int = 1, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Assign vectors to ``clusters`` centroids that move to their vectors' mean ``rounds`` times.

    Components count as floor(``scale`` * x), and all sums and distances are
    exact, so the result doesn't depend on how the table is split.  The first
    centroids are the vectors whose hash of ``seed`` and id is smallest.  Ties
    between centroids go to the smaller number; a centroid without vectors
    stays where it is.

    Rows without an id, null vectors, vectors of another width than ``width``
    and those with a null or non-finite component take no part.  Repeated rows
    count as often as they occur.  With fewer vectors than ``clusters`` each
    becomes a centroid; an empty table gives no rows.  Components of 2^27 and
    more stop the job, as their distances don't fit.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all), and centroid_sha256.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    usable = ((F.size(vector_column) == width)
              & F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = lambda x: F.when(F.abs(x * scale) < LARGEST, F.floor(x * scale)).otherwise(
        F.raise_error(F.lit("a vector's components are too large for exact distances"))).cast("int")
    rows = vectors.where(F.col(id_column).isNotNull() & usable).select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.transform(vector_column, lambda x: whole(x.cast("double"))).alias("vector"))
    first = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector").limit(clusters)
    centroids = np.array([row.vector for row in first.collect()], np.int64).reshape(-1, width)
    if not len(centroids):
        return rows.select("vec_id", F.lit(0).alias("cluster"), *(F.lit(0).cast("long").alias(c) for c in (
            "distance", "cluster_inertia", "inertia")), F.lit("").alias("centroid_sha256"))

    shrunk = np.zeros(len(centroids))
    blocks = stored(rows.mapInPandas(_first(centroids), _BLOCK), "clusters")
    for _ in range(rounds):
        # One sum for every component of a centroid, however many vectors there are.
        sums = blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum")).collect()
        totals = np.array([row.sum for row in sorted(sums)], np.int64).reshape(len(centroids), -1)
        filled = totals[:, -1] > 0
        moved = centroids.copy()
        moved[filled] = totals[filled, :-1] // totals[filled, -1:]
        steps = np.sqrt(((moved - centroids) ** 2).sum(axis=1)) * (1 + _MARGIN)
        if not steps.any():
            break
        others = np.array([np.delete(steps, i).max(initial=0) for i in range(len(steps))])
        shrunk, centroids = shrunk + steps + others, moved
        blocks = stored(blocks.mapInPandas(_next(centroids, shrunk), _BLOCK), "clusters")

    found = stored(blocks.select("ids", "vectors", "clusters")
                   .mapInPandas(_members(centroids), "vec_id long, cluster int, distance long"), "cluster-members")
    inertia = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    about = spark.createDataFrame(
        [(i, inertia[i], sum(inertia.values()), digest(centroids[i].tolist())) for i in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(   # one row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of ``embeddings``."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
