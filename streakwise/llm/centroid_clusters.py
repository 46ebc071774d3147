"""Clusters vectors around centroids, finding each vector's nearest centroid in a vantage-point tree.

Components are scaled to whole numbers, so distances, sums and means are exact
and every rerun gives the same clusters, however the rows are dealt out.

Each round builds a tree over the centroids and broadcasts it: a centroid is the
vantage point of a node, and the others fall into a near and a far half by their
distance from it; a few centroids make up a leaf. A vector searches the tree
best first. By the triangle inequality its distance from the vantage point
bounds the distances to both halves from below, and the half with the lowest
bound comes next. The search ends when no bound is within the smallest distance
found. A bound equal to it still counts, since a centroid with a smaller number
may be just as near. The vectors of a batch search together: those that stand at
the same node are compared with its centroids at once.

A task sends one row of sums for each cluster, so rounds shuffle next to
nothing. The driver holds the centroids, whose number is a parameter.

Defined results: vectors that are null, have another length, or have a null or
non-finite component get no row. Repeated rows are vectors of their own. With
fewer vectors than clusters each is a centroid. Components must stay below
2^27 after scaling, as distances would not fit a long; larger ones are an error.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 256
_LARGEST = 1 << 27
_LEAF = 4
_BATCH = 4096


@dataclass(frozen=True)
class Node:
    """``points`` to compare with; below an inner node, children with the distances they span from its one point."""

    points: np.ndarray
    children: tuple[tuple[int, float, float], ...] = ()


def squared(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors (rows) to all points (columns)."""
    return np.stack([((vectors - point) ** 2).sum(axis=1) for point in points], axis=1)


def build_tree(centroids: np.ndarray) -> list[Node]:
    """Nodes of a vantage-point tree over the centroids; the first one is the root."""
    nodes: list[Node | None] = []

    def add(points: np.ndarray) -> int:
        number = len(nodes)
        nodes.append(None)
        if len(points) <= _LEAF:
            nodes[number] = Node(points)
            return number
        # The point farthest from the first one sees the others at the most varied distances.
        at = squared(centroids[points], centroids[points[:1]])[:, 0].argmax()
        vantage, others = points[at], np.delete(points, at)
        far = np.sqrt(squared(centroids[others], centroids[[vantage]])[:, 0])
        order = np.argsort(far, kind="stable")
        halves = [half for half in np.array_split(order, 2) if len(half)]
        nodes[number] = Node(
            np.array([vantage]), tuple((add(np.sort(others[half])), far[half].min(), far[half].max()) for half in halves)
        )
        return number

    add(np.arange(len(centroids)))
    return nodes


def nearest(vectors: np.ndarray, centroids: np.ndarray, tree: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """``(numbers, squared distances)`` of the nearest centroids; the smallest number among equally near ones."""
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    numbers = np.full(len(vectors), len(centroids))
    bounds = np.full((len(vectors), len(tree)), np.inf)
    bounds[:, 0] = 0
    searching = np.arange(len(vectors))
    while len(searching):
        nodes = bounds[searching].argmin(axis=1)
        bound = bounds[searching, nodes]
        # The margin is far above rounding errors: a bound equal to the smallest distance must not be cut off.
        within = bound <= np.sqrt(best[searching]) * (1 + 1e-9) + 1e-9
        searching, nodes = searching[within], nodes[within]
        bounds[searching, nodes] = np.inf
        for number in np.unique(nodes):
            rows, node, low = searching[nodes == number], tree[number], bound[within][nodes == number]
            distances = squared(vectors[rows], centroids[node.points])
            for point, distance in zip(node.points, distances.T, strict=True):
                nearer = (distance < best[rows]) | ((distance == best[rows]) & (point < numbers[rows]))
                best[rows[nearer]], numbers[rows[nearer]] = distance[nearer], point
            for child, least, most in node.children:
                away = np.sqrt(distances[:, 0])
                bounds[rows, child] = np.maximum(low, np.maximum(away - most, least - away))
    return numbers, best


def usable(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id, embedding`` of the vectors with ``size`` finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf)))
    return vectors.where((F.size("embedding") == size) & finite).select("vec_id", "embedding")


def whole_numbers(components: np.ndarray, size: int) -> np.ndarray:
    """Components as rows of scaled whole numbers."""
    scaled = np.floor(components.astype(np.float64) * SCALE)
    if len(scaled) and np.abs(scaled).max() >= _LARGEST:
        raise ValueError(f"components must stay below {_LARGEST // SCALE}: squared distances would not fit a long")
    return scaled.astype(np.int64).reshape(-1, size)


def _searched(
    batches: Iterable[pa.RecordBatch], size: int, model: tuple[np.ndarray, list[Node]]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _BATCH):
            part = batch.slice(at, _BATCH)
            vectors = whole_numbers(part.column("embedding").flatten().to_numpy(), size)
            yield part, vectors, *nearest(vectors, *model)


def cluster_totals(kept: DataFrame, size: int, centroids: np.ndarray) -> dict[int, list[int]]:
    """For each cluster with vectors: their number, the sum of their squared distances, and the sum of each component."""
    model = kept.sparkSession.sparkContext.broadcast((centroids, build_tree(centroids)))

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(model.value[0]), size + 2), np.int64)
        for _, vectors, numbers, distances in _searched(batches, size, model.value):
            order = np.argsort(numbers, kind="stable")
            own, starts = np.unique(numbers[order], return_index=True)
            columns = np.column_stack([np.ones(len(vectors), np.int64), distances, vectors])
            totals[own] += np.add.reduceat(columns[order], starts, axis=0)
        found = np.flatnonzero(totals[:, 0])
        lists = pa.array(list(totals[found]), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(found), lists], ["cluster", "totals"])

    # Sums as decimals, since distances over very many vectors may pass the range of a long.
    sums = [F.sum(F.col("totals")[i].cast("decimal(20,0)")).alias(f"t{i}") for i in range(size + 2)]
    rows = kept.select("embedding").mapInArrow(total, "cluster long, totals array<long>").groupBy("cluster").agg(*sums)
    return {row[0]: [int(value) for value in row[1:]] for row in rows.collect()}


def first_centroids(kept: DataFrame, size: int, count: int, salt: str) -> np.ndarray:
    """The vectors with the smallest hashes of ``<salt>:<vec_id>``, in the order of these hashes."""
    hashed = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256)
    rows = kept.orderBy(hashed.asc_nulls_last(), "embedding").limit(count).select("embedding").collect()
    return whole_numbers(np.array([row[0] for row in rows]), size)


def cluster(
    vectors: DataFrame, size: int = 64, count: int = 40, rounds: int = 5, salt: str = "2"
) -> tuple[DataFrame, DataFrame]:
    """``(members, clusters)`` after a number of rounds from centroids that depend on ids and ``salt`` only.

    ``members`` has ``vec_id, cluster, distance`` (squared) for each usable
    vector; ``clusters`` has ``cluster, cluster_inertia, centroid`` for each
    cluster with vectors.
    """
    spark, kept = vectors.sparkSession, usable(vectors, size)
    centroids = first_centroids(kept, size, count, salt)
    for _ in range(rounds):
        for number, (n, _, *sums) in cluster_totals(kept, size, centroids).items():
            centroids[number] = [value // n for value in sums]
    totals = cluster_totals(kept, size, centroids)
    rows = [(number, inertia, centroids[number].tolist()) for number, (_, inertia, *_) in totals.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, centroid array<long>")
    model = spark.sparkContext.broadcast((centroids, build_tree(centroids)))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, numbers, distances in _searched(batches, size, model.value):
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(numbers, pa.int32()), pa.array(distances)], ["vec_id", "cluster", "distance"]
            )

    kind = kept.schema["vec_id"].dataType.simpleString()
    return kept.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), clusters


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's cluster, with the sums of squared distances and a digest of the centroid."""
    members, clusters = cluster(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    found = clusters.collect()  # one row for each cluster
    inertia = sum(row.cluster_inertia for row in found)
    rows = [
        (row.cluster, row.cluster_inertia, inertia, hashlib.sha256(",".join(map(str, row.centroid)).encode()).hexdigest())
        for row in found
    ]
    described = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", *described.columns[1:])
