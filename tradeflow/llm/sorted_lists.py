"""Exact top-k inner products by aggregation without random access.

For each component there is a list of the candidates, sorted by it. A query
reads a list from its high end where its own component is positive, from its
low end where it is negative, so contributions only fall. After some depth
every candidate has a lower and an upper bound: what was seen of it, plus the
least and the most that its unseen components can still add. Candidates whose
upper bound lies under the k-th lower bound are out; once few are left, or the
lists end, their final scores are resolved.

All queries of a cell read their lists together. Replacing unseen components by
the value last read (upper bound) or by the far end of the list (lower bound)
turns the bounds of all queries into matrix products. Depths that settle few
queries of a block are skipped by the blocks after it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.vector_blocks import Found, best_rows, finite_vectors, search_cells

# Candidates and queries that meet in one cell.
CANDIDATES, QUERIES = 8192, 4096
# Parts of the lists after which bounds are taken. Dense vectors settle late: most of a
# score's doubt lies in the far ends of the lists.
DEPTHS = (1 / 2, 15 / 16)
# Queries that take bounds together.
BLOCK = 512
# Queries with at most this share of candidates left resolve them right away.
FEW = 0.1


def exact_type(queries: np.ndarray, candidates: np.ndarray) -> type:
    """The narrowest float type in which inner products of these whole numbers are exact."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(1, queries.shape[1])
    if most >= 2**53:
        raise ValueError("components are too large for exact scores")
    return np.float32 if most < 2**24 else np.float64


def search(k: int):
    def run(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray) -> Found:
        kind = exact_type(queries, candidates)
        queries, candidates = queries.astype(kind), candidates.astype(kind)
        lists = np.sort(candidates, axis=0)
        rising, falling = np.maximum(queries, 0), np.minimum(queries, 0)
        out: list[Found] = []

        def resolve(query: int, places: np.ndarray) -> None:
            places = places[ids[places] != query_ids[query]]
            scores = candidates[places] @ queries[query]
            best = best_rows(scores, ids[places], k)
            out.append((np.full(len(best), query), places[best], scores[best]))

        depths = [read for read in (int(len(ids) * depth) for depth in DEPTHS) if read > k]
        for at in range(0, len(queries), BLOCK):
            still_open = np.arange(at, min(at + BLOCK, len(queries)))
            for read in list(depths):
                high, low = lists[-read], lists[read - 1]
                up, down = rising[still_open], falling[still_open]
                most = up @ np.maximum(candidates, high).T + down @ np.minimum(candidates, low).T
                least = up @ np.where(candidates >= high, candidates, lists[0]).T + down @ np.where(candidates <= low, candidates, lists[-1]).T
                # Rows with the query's own id are no candidates, however many there are.
                own = query_ids[still_open][:, None] == ids
                least[own] = -np.inf
                least.partition(len(ids) - k, axis=1)
                within = (most >= least[:, len(ids) - k, None]) & ~own
                done = within.sum(axis=1) <= max(k, FEW * len(ids))
                for place in np.flatnonzero(done):
                    resolve(still_open[place], np.flatnonzero(within[place]))
                still_open = still_open[~done]
                if not len(still_open):
                    break
                if 2 * done.sum() < len(done):  # too early for these vectors: later queries read on past this depth
                    depths.remove(read)
            for query, scores in zip(still_open, queries[still_open] @ candidates.T):  # the lists are read to their end
                scores[ids == query_ids[query]] = -np.inf
                best = best_rows(scores, ids, k)
                best = best[scores[best] > -np.inf]
                out.append((np.full(len(best), query), best, scores[best]))
        return tuple(np.concatenate(x) for x in zip(*out))

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, scale: float = 64.0, k: int = 20, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Each query's ``k`` highest integer inner products among all other rows.

    Components become floor(``scale`` * x). Queries are the rows where
    ``is_query`` holds (an expression over ``id``). Ties go to the smaller id; a
    query with fewer candidates gets them all. Rows with a null key, or with null
    or non-finite components, take no part; rows that share a query's key are
    not its candidates. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries and candidates are dealt into blocks of bounded size, and each pair
    of blocks is searched in a task of its own.
    """
    whole = finite_vectors(vectors, key, column).select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    asked = whole.where(is_query)
    columns = max(1, -(-whole.count() // CANDIDATES))
    rows = max(1, -(-asked.count() // QUERIES))
    block = lambda n, salt: F.pmod(F.xxhash64("id", "vector", F.lit(salt)), F.lit(n))
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    candidates = whole.withColumn("_column", block(columns, 1)).withColumn("_row", spread(rows)).withColumn("_query", F.lit(False))
    queries = asked.dropDuplicates(["id"]).withColumn("_row", block(rows, 2)).withColumn("_column", spread(columns)).withColumn("_query", F.lit(True))
    cells = candidates.unionByName(queries).select((F.col("_row") * columns + F.col("_column")).alias("_cell"), "_query", "id", "vector")
    return search_cells(cells, search(k), k, "bigint")
