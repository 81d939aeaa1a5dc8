import math

import numpy as np
import pytest

from fieldledger.llm import neighbours
from fieldledger.llm.neighbours import find_nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<float>, score string, row int"


def make_vector_rows() -> list[tuple]:
    rng = np.random.default_rng(8)
    vectors = (
        rng.normal(size=(300, 16)) * 10.0 ** rng.integers(-2, 2, (300, 1))
    ).astype(np.float32)
    vectors[100:200] = vectors[100] / np.abs(vectors[100]).max() * 40
    vectors[200:240] = vectors[100] * (1 + 1e-6 * rng.normal(size=(40, 16)))
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [None] + [1.0] * 15,
        [math.nan] * 16,
        [-math.inf] * 16,
        [1.0, 2.0],
        [3.0, -4.0],
    ]
    rows = [
        *enumerate(vectors.tolist()),
        *((1_000 + 10 * index, vector) for index, vector in enumerate(edge_cases)),
    ]
    return [*rows, rows[10], rows[101], (20, rows[21][1]), (None, rows[100][1])]


def brute_force_knn(rows: list[tuple], k: int) -> list[tuple]:
    rows = [
        (i, v)
        for i, v in rows
        if i is not None
        and v
        and None not in v
        and any(v)
        and all(map(math.isfinite, v))
    ]
    scores_by_query = {}
    for query_id, query in (row for row in rows if row[0] % 10 == 0):
        for vec_id, vector in rows:
            if vec_id != query_id and len(vector) == len(query):
                scores = scores_by_query.setdefault(query_id, {})
                scores[vec_id] = max(
                    np.cumsum(np.multiply(query, vector))[-1],
                    scores.get(vec_id, -math.inf),
                )
    return sorted(
        (query_id, rank, vec_id, score)
        for query_id, scores in scores_by_query.items()
        for rank, (vec_id, score) in enumerate(
            sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k], 1
        )
    )


@pytest.mark.parametrize(
    ("k", "block_values"), [(20, neighbours.BLOCK_VALUES), (3, 300)]
)
def test_neighbours_and_scores_match_brute_force(spark, monkeypatch, k, block_values):
    monkeypatch.setattr(neighbours, "_TILE_CANDIDATES", 25)
    vectors_df = spark.createDataFrame(
        [(*row, "mine", 0) for row in make_vector_rows()], VECTORS_SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, k, block_values
    )
    assert sorted(neighbours_df.collect()) == brute_force_knn(make_vector_rows(), k)


@pytest.mark.parametrize("length", [1, 64, 1_500])
def test_exact_dot_products_are_within_quantization_bounds(length):
    rng = np.random.default_rng(length)
    vectors = rng.normal(size=(60, length)) * 10.0 ** rng.integers(-30, 30, (60, 1))
    quantized = neighbours._QuantizedVectors(np.arange(60), vectors)
    lower, upper = (
        quantized.bounds(quantized, quantized.products(quantized), sign)
        for sign in (-1, 1)
    )
    assert (lower <= vectors @ vectors.T).all() and (vectors @ vectors.T <= upper).all()


def test_empty_queries_or_candidates_return_no_neighbours(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1.0], None, None)], VECTORS_SCHEMA)
    assert (
        find_nearest_neighbours(empty_df, single_row_df).collect()
        == find_nearest_neighbours(single_row_df, empty_df).collect()
        == []
    )
