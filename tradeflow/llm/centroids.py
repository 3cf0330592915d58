"""Centroid clustering of integer vectors that skips vectors whose nearest centroid can't have changed.

Each vector carries an upper bound on the distance to its own centroid and a
lower bound on the distance to any other. When centroids move, the lower bound
has to be loosened. By how much follows from plane geometry: seen from the
middle of a centroid's way, only vectors in the direction of its move get
nearer, by at most the way times the cosine of their angle to it. The sphere
around a cluster covers a known range of angles, so all of its vectors are
bounded at once, mostly by far less than the whole way. Vectors whose bounds
cross are compared with all centroids, in exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.vector_blocks import matrix
from tradeflow.session import broadcast_bounded, delete_own, scratch_path

STATE = "id bigint, vector array<int>, cluster int, upper double, lower double"
# Bounds closer than this share of their size count as crossed: they are rounded.
SLACK = 1e-9


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to integer centroids."""
    reach = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    # Doubles hold these sums exactly up to 2^53, and are multiplied much faster.
    kind = np.float64 if 4 * vectors.shape[1] * reach**2 < 2**53 else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    return ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype(np.int64)


def approach(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, the most by which any other moved centroid can have come nearer to one of its vectors.

    ``radius`` bounds the distance of a cluster's vectors from its old centroid.
    """
    way = new - old
    length = np.sqrt((way**2).sum(1))
    middle = old + way / 2
    sight = old[:, None] - middle[None]  # from the middle of each way to each cluster
    far = np.sqrt((sight**2).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((sight * way).sum(2) / (far * length), -1, 1))
        spread = np.arcsin(np.clip(radius[:, None] / far, 0, 1))
        nearest = np.where(far > radius[:, None], np.maximum(angle - spread, 0), 0)
    gain = length * np.maximum(np.cos(nearest), 0)
    np.fill_diagonal(gain, 0)
    return np.where(length > 0, gain, 0).max(1, initial=0)


def assigned(state: dict[str, np.ndarray], centroids: np.ndarray, moved: np.ndarray, nearer: np.ndarray) -> dict[str, np.ndarray]:
    """Clusters and bounds of a batch after the centroids have moved to ``centroids``.

    ``moved`` is each centroid's way, ``nearer`` the :func:`approach` of the others.
    """
    vectors, cluster = state["vector"], state["cluster"].copy()
    upper, lower = state["upper"] + moved[cluster], state["lower"] - nearer[cluster]
    unsure = np.flatnonzero(~(upper * (1 + SLACK) + SLACK < lower))
    if len(unsure):
        # The true distance to the own centroid often settles it.
        apart = vectors[unsure].astype(np.int64) - centroids[cluster[unsure]]
        upper[unsure] = np.sqrt((apart * apart).sum(1))
        unsure = unsure[~(upper[unsure] * (1 + SLACK) + SLACK < lower[unsure])]
    if len(unsure):
        scanned = squared_distances(vectors[unsure], centroids)
        rows = np.arange(len(unsure))
        cluster[unsure] = scanned.argmin(1)  # ties: the smaller number
        upper[unsure] = np.sqrt(scanned[rows, cluster[unsure]])
        others = scanned.astype(np.float64)
        others[rows, cluster[unsure]] = np.inf
        lower[unsure] = np.sqrt(others.min(1))
    return {**state, "cluster": cluster, "upper": upper, "lower": lower}


def _assign(centroids: np.ndarray, moved: np.ndarray, nearer: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                state = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in ("cluster", "upper", "lower")}
                state = assigned({**state, "vector": matrix(batch.column("vector"))}, centroids, moved, nearer)
                new = [pa.array(state[c]) for c in ("cluster", "upper", "lower")]
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), *new], names=["id", "vector", "cluster", "upper", "lower"])

    return run


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and cluster: vectors, the largest upper bound, and component sums."""
    for batch in batches:
        if batch.num_rows:
            clusters, upper = np.asarray(batch.column("cluster")), np.asarray(batch.column("upper"))
            order = np.argsort(clusters, kind="stable")
            found, heads, counts = np.unique(clusters[order], return_index=True, return_counts=True)
            sums = np.add.reduceat(matrix(batch.column("vector"))[order].astype(np.int64), heads, axis=0)
            radius = np.maximum.reduceat(upper[order], heads)
            yield pa.RecordBatch.from_pydict({"cluster": found, "n": counts, "radius": radius, "sums": sums.tolist()})


def _first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose seeded id has the smallest SHA-256; the same ones whatever the partitions."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return np.array([r.vector for r in vectors.select(rank.alias("rank"), "vector").orderBy(F.asc_nulls_last("rank"), "vector").limit(count).collect()], np.int64)


def _moved_centroids(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each cluster's mean, rounded down, and its radius; clusters without vectors stay where they are."""
    parts = state.select("cluster", "upper", "vector").mapInArrow(_partial_sums, "cluster int, n bigint, radius double, sums array<bigint>")
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    totals = parts.select("cluster", "n", "radius", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(
        exact("n").alias("n"), F.max("radius").alias("radius"), exact("part").alias("total")
    )
    centroids, radius = centroids.copy(), np.zeros(len(centroids))
    for row in totals.collect():  # one row for each centroid component
        centroids[row.cluster, row.place] = int(row.total) // int(row.n)
        radius[row.cluster] = row.radius
    return centroids, radius


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2,
    key: str = "vec_id", column: str = "embedding",
) -> DataFrame:
    """Cluster every vector around ``clusters`` centroids and measure how close the clusters are.

    Components become ``floor(scale * x)``. Centroids start as vectors chosen by the
    hash of their ids. Every round assigns each vector to its nearest centroid (ties: the
    smaller number) and moves centroids to their vectors' mean, rounded down; after the
    last round vectors are assigned once more. Distances are squared and exact.

    Returns ``key``, ``cluster``, ``distance``, ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all) and ``centroid_sha256``, a digest of the
    centroid's components. Vectors that are null, have another number of dimensions or hold
    null or non-finite components take no part, nor do components so large that a distance
    could exceed a bigint. Repeated rows stay. With fewer vectors than ``clusters`` each
    starts one. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    reach = isqrt((2**63 - 1) // dimensions) // 2
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < reach / scale))
    whole = vectors.where(F.size(column) == dimensions).where(finite).select(F.col(key).cast("bigint").alias("id"), scaled.cast("array<int>").alias("vector"))
    # Upper bounds without a limit have every vector compared with all centroids at first.
    state = whole.select("*", F.lit(0).alias("cluster"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    centroids = _first_centroids(whole, clusters, seed)
    moved = nearer = np.zeros(max(1, len(centroids)))
    previous = None
    for round_ in range(rounds + 1 if len(centroids) else 0):
        path = scratch_path(spark, f"clusters-{round_}")
        state.mapInArrow(_assign(centroids, moved, nearer), STATE).write.option("compression", "zstd").parquet(path)
        state = spark.read.schema(STATE).parquet(path)
        if previous:
            delete_own(spark, previous)
        previous = path
        if round_ < rounds:
            new, radius = _moved_centroids(state, centroids)
            old, centroids = centroids.astype(np.float64), new
            moved, nearer = np.sqrt(((new - old) ** 2).sum(1)), approach(old, new.astype(np.float64), radius)

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = matrix(batch.column("vector")).astype(np.int64) - centroids[np.asarray(batch.column("cluster"))]
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("cluster"), pa.array((apart * apart).sum(1))], names=["id", "cluster", "distance"])

    found = state.mapInArrow(distances, "id bigint, cluster int, distance bigint")
    exact = F.sum(F.col("distance").cast("decimal(38,0)"))
    by_cluster = found.groupBy("cluster").agg(exact.alias("part")).collect()  # one row for each cluster
    total = sum(int(r.part) for r in by_cluster)
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    summary = spark.createDataFrame(
        [(r.cluster, int(r.part), total, digest(r.cluster)) for r in by_cluster], "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    )
    return found.join(broadcast_bounded(summary, len(by_cluster)), "cluster").select(
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
