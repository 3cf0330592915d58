"""Top-k search in blocks: queries meet candidates in bounded cells, whose best rows are merged."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Scores of candidates, as (query row, candidate row, score) arrays.
Found = tuple[np.ndarray, np.ndarray, np.ndarray]
CELL_FIELDS = "_cell bigint, _query boolean, id bigint, vector array<double>"


def finite_vectors(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows with a key and without null or non-finite components."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(key).isNotNull() & F.col(column).isNotNull() & (F.size(column) > 0)).where(~bad).select(
        F.col(key).cast("bigint").alias("id"), F.col(column).cast("array<double>").alias("vector")
    )


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    if len(column) == 0:
        return np.zeros((0, 0))
    return np.asarray(pc.list_flatten(column)).reshape(len(column), -1)


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= edge)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def search_cells(cells: DataFrame, search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Found], k: int, score: str) -> DataFrame:
    """Run ``search(queries, query ids, candidates, candidate ids)`` in every cell and rank the merged results.

    ``cells`` has the columns of ``CELL_FIELDS``. Returns ``query_id``,
    ``rank``, ``vec_id`` and ``score``, at most ``k`` rows for each query.
    """

    def run(cell: pa.Table) -> pa.Table:
        asked = cell["_query"].combine_chunks()
        queries, candidates = cell.filter(asked), cell.filter(pc.invert(asked))
        query_ids, ids = np.asarray(queries["id"]), np.asarray(candidates["id"])
        if not len(query_ids) or not len(ids):
            q, c, s = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        else:
            q, c, s = search(matrix(queries["vector"]), query_ids, matrix(candidates["vector"]), ids)
        return pa.table({"query_id": query_ids[q], "vec_id": ids[c], "score": s.astype(np.int64 if score == "bigint" else np.float64)})

    found = cells.groupBy("_cell").applyInArrow(run, f"query_id bigint, vec_id bigint, score {score}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
