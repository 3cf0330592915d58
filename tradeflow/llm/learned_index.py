"""Approximate nearest neighbours over partitions learned from a neighbour graph.

A bounded sample of the vectors is linked to its nearest neighbours, and the
graph is cut into balanced parts that keep neighbours together. A small
classifier learns to tell a vector's part. It files every row in its most
probable part and sends a query to several; their rows are ranked exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.vector_blocks import Found, best_rows, finite_vectors, matrix, search_cells

# Vectors that the partition is learned from, at most; vectors to a part, and parts at most.
SAMPLE, PART_ROWS, PARTS = 8192, 8192, 256
# Smaller tables have this many parts, if each gets so many vectors.
FEW_PARTS, FEW_ROWS = 16, 100
NEIGHBOURS = 10
# Recall that decides how many parts a query visits, and the share of the sample kept aside to measure it.
RECALL, ASIDE = 0.97, 5
# Rows of one part that are searched together; a larger part is dealt into more blocks.
BLOCK = 8192


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows with the largest inner product for each row, itself left out."""
    k = min(k, len(vectors) - 1)
    out = np.zeros((len(vectors), k), np.int64)
    for at in range(0, len(vectors), 1024):
        scores = vectors[at : at + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        out[at : at + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k else out[at : at + 1024]
    return out


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12, slack: float = 1.1) -> np.ndarray:
    """Cut the graph into parts of near-equal size with few links between them.

    Starts from halving along the widest direction, then moves vertices to the
    part that holds most of their neighbours while it has room.
    """
    part = np.zeros(len(vectors), np.int64)
    blocks = [(np.arange(len(vectors)), 0, parts)]
    while blocks:
        rows, first, count = blocks.pop()
        if count == 1 or len(rows) < 2:
            part[rows] = first
            continue
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        left = count // 2
        order = np.argsort(along, kind="stable")
        edge = len(rows) * left // count
        blocks += [(rows[order[:edge]], first, left), (rows[order[edge:]], first + left, count - left)]
    room = int(np.ceil(slack * len(vectors) / parts))
    both = np.concatenate([graph, np.full((len(graph), 0), 0)], axis=1)
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts), np.int32)
        np.add.at(votes, (np.repeat(np.arange(len(graph)), graph.shape[1]), part[both].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        want = votes.argmax(axis=1)
        gain = votes[np.arange(len(part)), want] - votes[np.arange(len(part)), part]
        sizes = np.bincount(part, minlength=parts)
        moved = 0
        for row in np.argsort(-gain, kind="stable")[: (gain > 0).sum()]:
            if sizes[want[row]] < room:
                sizes[part[row]] -= 1
                sizes[want[row]] += 1
                part[row] = want[row]
                moved += 1
        if not moved:
            break
    return part


@dataclass
class Router:
    """Softmax classifier from vectors to parts, and how many parts a query visits."""

    weights: np.ndarray
    visits: int

    @property
    def parts(self) -> int:
        return self.weights.shape[1]

    def odds(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights[:-1] + self.weights[-1]


def fit_router(vectors: np.ndarray, part: np.ndarray, parts: int, steps: int = 150) -> np.ndarray:
    """Weights of a softmax regression (last row: bias), by gradient steps (Adam)."""
    x = np.column_stack([vectors, np.ones(len(vectors))])
    weights = np.zeros((x.shape[1], parts))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    truth = np.zeros((len(x), parts))
    truth[np.arange(len(x)), part] = 1
    for step in range(1, steps + 1):
        odds = x @ weights
        p = np.exp(odds - odds.max(axis=1, keepdims=True))
        slope = x.T @ (p / p.sum(axis=1, keepdims=True) - truth) / len(x)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights


def fit(vectors: DataFrame, rows: int, sample: int = SAMPLE) -> Router:
    """Learn parts and router for ``rows`` vectors (``id``, ``vector``) from about ``sample`` of them, chosen by a hash."""
    share = min(1.0, sample / max(1, rows))
    chosen = vectors.where(F.pmod(F.xxhash64("vector", "id"), F.lit(1_000_000)) < int(np.ceil(share * 1_000_000)))
    known = matrix(chosen.orderBy("id").select("vector").toArrow()["vector"])
    aside = np.arange(len(known)) % ASIDE == 0
    asked, known = known[aside], known[~aside]
    parts = int(min(PARTS, max(1, -(-rows // PART_ROWS), min(FEW_PARTS, rows // FEW_ROWS)), max(1, len(known) // 32)))
    if parts == 1:
        return Router(np.zeros((known.shape[1] + 1, 1)), 1)
    # Scaled alike, so that steps of one size suit any data.
    scale = np.sqrt((known**2).sum(axis=1).mean()) or 1.0
    part = balanced_parts(known, neighbour_graph(known, NEIGHBOURS), parts)
    weights = fit_router(known / scale, part, parts)
    weights[:-1] /= scale
    router = Router(weights, parts)
    # Vectors that neither the parts nor the router have seen ask for their neighbours.
    near = np.argpartition(-(asked @ known.T), NEIGHBOURS - 1, axis=1)[:, :NEIGHBOURS]
    turn = np.argsort(np.argsort(-router.odds(asked), axis=1), axis=1)
    found = turn[np.arange(len(asked))[:, None], router.odds(known).argmax(axis=1)[near]]
    reached = np.array([(found < visits).mean() for visits in range(1, parts + 1)])
    router.visits = int(np.argmax(reached >= RECALL)) + 1
    return router


def rerank(k: int):
    def run(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray) -> Found:
        """Exact scores, each row summed in the same order, so equal vectors tie."""
        out: list[Found] = []
        size = np.linalg.norm(candidates, axis=1).max()
        for at in range(0, len(queries), 512):
            for query, rough in enumerate(queries[at : at + 512] @ candidates.T, at):
                rough[ids == query_ids[query]] = -np.inf
                edge = np.partition(rough, len(rough) - k)[len(rough) - k] if len(rough) > k else -np.inf
                near = np.flatnonzero((rough >= edge - 1e-12 * size * np.linalg.norm(queries[query])) & (rough > -np.inf))
                scores = (candidates[near] * queries[query]).sum(axis=1)
                best = best_rows(scores, ids[near], k)
                out.append((np.full(len(best), query), near[best], scores[best]))
        return tuple(np.concatenate(x) for x in zip(*out))

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest rows found, by largest inner product in double precision.

    Queries are the rows where ``is_query`` holds (an expression over ``id``);
    every other row is a candidate. Vectors with a null key, null or non-finite
    components, or only zeros take no part. Ties go to the smaller id. A query
    visits its most probable parts until these hold four times ``k`` rows at
    least, so small tables are searched whole. Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``.
    """
    whole = finite_vectors(vectors, key, column).where(F.exists("vector", lambda x: x != 0))
    router = fit(whole, whole.count())

    def filed(batches):
        for batch in batches:
            part = router.odds(matrix(batch.column("vector"))).argmax(axis=1) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part)], names=["id", "vector", "part"])

    index = whole.mapInArrow(filed, "id bigint, vector array<double>, part bigint")
    # One row for each part.
    sizes = np.zeros(router.parts, np.int64)
    for row in index.groupBy("part").count().collect():
        sizes[row["part"]] = row["count"]
    blocks = np.maximum(1, -(-sizes // BLOCK))
    first = np.concatenate([[0], np.cumsum(blocks)])

    def routed(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            order = np.argsort(-router.odds(matrix(batch.column("vector"))), axis=1, kind="stable")
            held = np.cumsum(sizes[order], axis=1) - sizes[order]
            visit = (np.arange(router.parts) < router.visits) | (held <= 4 * k)
            row, rank = np.nonzero(visit)
            part = order[row, rank]
            row, cell = np.repeat(row, blocks[part]), np.concatenate([np.arange(first[p], first[p + 1]) for p in part])
            yield pa.RecordBatch.from_arrays([pa.array(cell), *(c.take(pa.array(row)) for c in batch.columns)], names=["_cell", "id", "vector"])

    starts = F.element_at(F.array(*map(F.lit, first[:-1].tolist())), (F.col("part") + 1).cast("int"))
    spread = F.element_at(F.array(*map(F.lit, blocks.tolist())), (F.col("part") + 1).cast("int"))
    candidates = index.select((starts + F.pmod(F.xxhash64("id", "vector"), spread)).alias("_cell"), F.lit(False).alias("_query"), "id", "vector")
    queries = whole.where(is_query).dropDuplicates(["id"]).mapInArrow(routed, "_cell bigint, id bigint, vector array<double>")
    return search_cells(candidates.unionByName(queries.withColumn("_query", F.lit(True))), rerank(k), k, "double")
