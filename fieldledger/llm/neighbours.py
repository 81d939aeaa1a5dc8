"""Exact nearest neighbour search by inner product, using a block matrix join on int8-quantized vectors.

Queries and candidates are hash-partitioned into blocks by id, and each task processes one block of each. It multiplies
tiles of int8 codes and bounds the quantization error of each product. Only pairs whose upper bound reaches the query's
k-th best lower bound are rescored in double precision, so no neighbour is missed. The per-block top-k lists are then
combined with a heap merge for each query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.arrays import to_list_array, find_equal_runs, ranges

BLOCK_VALUES = 1 << 21
_TILE_QUERIES, _TILE_CANDIDATES = 256, 2048
_RESULT_BATCH_ROWS = 10_000
_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)
_CANDIDATES_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "found": pa.list_(pa.struct({"score": pa.float64(), "vec_id": pa.int64()})),
    }
)


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` inner products. Ties go to the smaller id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query's candidates are the vectors with
    the same dimension and a different id; if there are fewer than ``k``, all are returned. Each block holds about
    ``block_values`` vector components. Rows with a null id are dropped, as are vectors that are null, empty or all
    zero, or that contain a null or non-finite value. Duplicate ids count once, with their highest score. Empty input
    gives an empty result.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour")
    n_rows = _n_blocks(queries, block_values)
    n_columns = max(
        _n_blocks(vectors, block_values),
        vectors.sparkSession.sparkContext.defaultParallelism // n_rows,
    )
    query_blocks = _replicate_to_grid(
        _filter_valid_vectors(queries), "row", n_rows, "column", n_columns
    )
    blocks = query_blocks.cogroup(
        _replicate_to_grid(
            _filter_valid_vectors(vectors), "column", n_columns, "row", n_rows
        )
    )
    block_top_k = blocks.applyInArrow(
        lambda query_block, candidate_block: _search_block(
            query_block, candidate_block, k
        ),
        "query_id long, found array<struct<score: double, vec_id: long>>",
    )
    by_query = block_top_k.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        lambda batches: _merge_top_k(batches, k),
        "query_id long, rank int, vec_id long, score double",
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    embeddings = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return embeddings.where(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
    )


def _n_blocks(vectors: DataFrame, block_values: int) -> int:
    return (
        vectors.agg(F.ceil(F.sum(F.array_size("embedding")) / block_values)).first()[0]
        or 1
    )


def _replicate_to_grid(
    vectors: DataFrame,
    block_axis: str,
    n_blocks: int,
    replica_axis: str,
    n_replicas: int,
):
    """Hash-partition vectors along one axis of the block grid and replicate them along the other."""
    bucketed = vectors.withColumn(block_axis, F.pmod(F.hash("vec_id"), F.lit(n_blocks)))
    return bucketed.withColumn(
        replica_axis, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    ).groupBy("row", "column")


class _QuantizedVectors:
    """Vectors with their int8 codes, code norms and error norms, where ``values = scale * (codes + error)``."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids = ids
        self.components = np.ascontiguousarray(values.T)
        self.scales = np.abs(values).max(axis=1) / 127
        scaled = values / self.scales[:, None]
        self.codes = np.rint(scaled).astype(np.int8)
        self.norms = np.linalg.norm(self.codes, axis=1)
        # Add a tolerance for double-precision rounding error.
        self.errors = np.linalg.norm(scaled - self.codes, axis=1) + 1e-9 * self.norms

    @classmethod
    def tiles(
        cls, ids: np.ndarray, values: np.ndarray, size: int
    ) -> list[_QuantizedVectors]:
        return [
            cls(ids[start : start + size], values[start : start + size])
            for start in range(0, len(ids), size)
        ]

    def products(self, other: _QuantizedVectors) -> np.ndarray:
        # NumPy has no fast integer matmul. Float matmul is exact as long as the sums fit in the significand.
        dtype = np.float32 if 127**2 * self.codes.shape[1] < 2**24 else np.float64
        return self.codes.astype(dtype) @ other.codes.astype(dtype).T

    def bounds(
        self, other: _QuantizedVectors, products: np.ndarray, side: int
    ) -> np.ndarray:
        """Return Cauchy-Schwarz upper (``side=1``) or lower (``side=-1``) bounds on the true inner products."""
        bounds = (
            side
            * np.column_stack((self.norms + self.errors, self.errors))
            @ np.stack((other.errors, other.norms))
        )
        bounds += products
        bounds *= other.scales
        bounds *= self.scales[:, None]
        return bounds


def _to_ids_and_matrix(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    table = table.filter(
        pc.equal(pc.list_value_length(table["embedding"]), length)
    ).sort_by("vec_id")
    values = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(-1, length)


def _prune_duplicate_vectors(
    ids: np.ndarray, values: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``k + 1`` smallest ids in each group of identical vectors.

    Only ``k`` of them can rank for any query; the extra one is needed when the query's own id is excluded.
    """
    _, group_ids = np.unique(
        values.view(f"V{values[0].nbytes}").ravel(), return_inverse=True
    )
    _, rows = np.unique(np.column_stack((group_ids, ids)), axis=0, return_index=True)
    rows = np.sort(rows[ranges(0, find_equal_runs(group_ids[rows])[1]) <= k])
    return ids[rows], values[rows]


def _search_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    batches = []
    for dim in np.intersect1d(
        *(
            pc.list_value_length(table["embedding"]).to_numpy()
            for table in (queries, vectors)
        )
    ):
        candidate_tiles = _QuantizedVectors.tiles(
            *_prune_duplicate_vectors(*_to_ids_and_matrix(vectors, dim), k),
            _TILE_CANDIDATES,
        )
        for query_tile in _QuantizedVectors.tiles(
            *_to_ids_and_matrix(queries, dim), _TILE_QUERIES
        ):
            rows, scores, ids = _search_tiles(query_tile, candidate_tiles, k)
            neighbours = to_list_array(
                rows, len(query_tile.ids), score=scores, vec_id=ids
            )
            batches.append(
                pa.record_batch([query_tile.ids, neighbours], _CANDIDATES_SCHEMA)
            )
    return pa.Table.from_batches(batches, _CANDIDATES_SCHEMA)


def _search_tiles(
    queries: _QuantizedVectors, candidate_tiles: list[_QuantizedVectors], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query row indices, scores and candidate ids of each query's top ``k`` matches, ordered by row."""
    top_k = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    for tile in candidate_tiles:
        products = queries.products(tile)
        # Once every query has k exact scores, the k-th is its pruning threshold and lower bounds aren't needed.
        if np.isneginf(thresholds).any():
            thresholds = np.maximum(
                thresholds, _kth_score_lower_bounds(queries, tile, products, k)
            )
        rows, columns = np.divmod(
            np.flatnonzero(queries.bounds(tile, products, 1) >= thresholds[:, None]),
            len(tile.ids),
        )
        not_self_match = queries.ids[rows] != tile.ids[columns]
        rows, columns = rows[not_self_match], columns[not_self_match]
        # Sum in component order so that a score doesn't depend on which tile it is computed in.
        scores = sum(
            left[rows] * right[columns]
            for left, right in zip(queries.components, tile.components)
        )
        *top_k, ranks = _select_top_k(
            *map(np.concatenate, zip(top_k, (rows, scores, tile.ids[columns]))), k
        )
        thresholds[top_k[0][ranks == k]] = top_k[1][ranks == k]
    return top_k


def _kth_score_lower_bounds(
    queries: _QuantizedVectors, tile: _QuantizedVectors, products: np.ndarray, k: int
) -> np.ndarray:
    """Return a lower bound on each query's k-th best score in the tile, or -inf if it has under ``k`` other ids."""
    n_required = k + len(tile.ids) - len(np.unique(tile.ids))
    if n_required > len(tile.ids):
        return np.full(len(queries.ids), -np.inf)
    lower_bounds = queries.bounds(tile, products, -1)
    lower_bounds[queries.ids[:, None] == tile.ids] = -np.inf
    lower_bounds.partition(-n_required, axis=1)
    return lower_bounds[:, -n_required]


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Select the top ``k`` distinct ids for each query row, with their 1-based ranks."""
    order = np.lexsort((ids, -scores, rows))
    pair_keys = rows * len(ids) + np.unique(ids, return_inverse=True)[1]
    order = order[np.sort(np.unique(pair_keys[order], return_index=True)[1])]
    ranks = ranges(1, find_equal_runs(rows[order])[1])
    order = order[ranks <= k]
    return rows[order], scores[order], ids[order], ranks[ranks <= k]


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's per-block top-k lists, two at a time. A query's rows must be contiguous in the input."""

    def iter_neighbours() -> Iterator[tuple]:
        block_results = (row for batch in batches for row in batch.to_pylist())
        for query_id, rows in groupby(block_results, itemgetter("query_id")):
            top_k = {}
            for row in rows:
                candidates = (
                    (-entry["score"], entry["vec_id"]) for entry in row["found"]
                )
                merged, top_k = heapq.merge(top_k.values(), candidates), {}
                while len(top_k) < k and (entry := next(merged, None)):
                    top_k.setdefault(entry[1], entry)
            yield from (
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(top_k.values(), 1)
            )

    rows = iter_neighbours()
    while chunk := list(islice(rows, _RESULT_BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), _NEIGHBOURS_SCHEMA)
