import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES
from tests.support import assert_rows_equal, create_df
from threadflow.llm.dimension_scan import prune_candidate_pairs
from threadflow.llm.neighbours import build_index, measure_recall, search


def table(spark, rows):
    vectors = create_df(spark, rows, "vec_id long, embedding array<float>")
    return vectors.withColumns(
        {
            name: lit(0)
            for name in [*CONFLICTING_COLUMN_NAMES, "list", "part", "query_id"]
        }
    )


def brute_force_neighbours(
    rows: list[tuple], queries: list[tuple], k: int = 10
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        neighbours = sorted(
            (math.dist(query, vector), i) for i, vector in rows if i != query_id
        )
        results += [
            (query_id, n + 1, i, score) for n, (score, i) in enumerate(neighbours[:k])
        ]
    return results


def generate_vectors(
    n_vectors: int, spread: float, dimensions: int = 40
) -> list[tuple]:
    rng = np.random.default_rng(n_vectors)
    centroids = spread * rng.normal(size=(30, dimensions))
    vectors = centroids[rng.integers(30, size=n_vectors)] + rng.normal(
        size=(n_vectors, dimensions)
    )
    return list(enumerate(vectors.astype(np.float32).tolist()))


def test_prunes_distant_vectors_before_scanning_all_dimensions():
    rng = np.random.default_rng(0)
    near = rng.normal(size=(64, 500))
    far = 3 * rng.normal(size=(64, 50_000))
    near *= 8 / np.linalg.norm(near, axis=0)
    far[32:] = 1e200
    blocks = np.split(np.hstack([near, far]), 4)
    with np.errstate(over="raise"):
        _, candidate_indices = prune_candidate_pairs(
            np.zeros((1, 64)), np.array([8.0]), blocks, 2.5
        )
    assert 495 <= len(candidate_indices) and candidate_indices.max() < 500


@pytest.mark.parametrize("spread", [0, 3])
def test_recall_against_brute_force(spark, spread):
    rows = generate_vectors(4000, spread)
    index = build_index(table(spark, rows))
    queries = table(spark, rows[::50])
    expected = {(row[0], row[2]) for row in brute_force_neighbours(rows, rows[::50])}
    actual = search(index, queries).collect()
    recall = len({(row.query_id, row.vec_id) for row in actual} & expected) / len(
        expected
    )
    assert len(actual) == len(expected) and recall >= 0.93
    assert measure_recall(index, queries) == pytest.approx(recall)
    assert index.probes < len(index.layout.sizes) / (4 if spread else 1)
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(rows[row.query_id][1], rows[row.vec_id][1]), 1e-14
        )


def test_heavily_duplicated_vector_is_split_across_cells_and_ties_break_by_lowest_id(
    spark,
):
    rows = generate_vectors(1500, 3)
    rows = [
        (vec_id, rows[0][1] if vec_id % 3 == 0 else vector) for vec_id, vector in rows
    ]
    index = build_index(table(spark, rows), cell_values=40 * 50)
    assert index.cells.selectExpr(
        "sum(size(ids)) = 1500 AND max(size(ids)) <= 100"
    ).first()[0]
    assert_rows_equal(
        search(index, table(spark, rows[::300])),
        brute_force_neighbours(rows, rows[::300]),
    )


def test_handles_edge_case_vectors_and_tiny_tables(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (3, [0.0, -1.0]),
        (4, [2.0**100, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    vectors = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    assert_rows_equal(
        search(build_index(vectors), vectors),
        brute_force_neighbours(valid_rows, list(dict(valid_rows).items())),
    )
    for rows in ([], valid_rows[:1]):
        assert (
            search(build_index(table(spark, rows)), table(spark, rows)).collect() == []
        )
