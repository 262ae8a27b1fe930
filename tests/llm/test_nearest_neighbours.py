"""Tests for nearest neighbour search over learned partitions, checked against brute force."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from routeworks.llm import queries
from routeworks.llm.nearest_neighbours import (
    IndexConfig,
    build_index,
    get_probed_cells,
    search,
)
from routeworks.llm.vector_cells import (
    assign_balanced_cells,
    train_router,
    build_knn_graph,
)
from tests.llm.corpus import with_colliding_columns
from tests.results import collect_sorted


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)


def make_clustered_vectors(count: int, clusters: int = 32) -> np.ndarray:
    rng = np.random.default_rng(5)
    points = rng.normal(size=(clusters, 24))[
        rng.integers(clusters, size=count)
    ] + 0.4 * rng.normal(size=(count, 24))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int = 5
) -> list[tuple]:
    def dot(left, right):
        total = 0.0
        for a, b in zip(left, right):
            total += a * b
        return total

    norms = {
        vec_id: math.sqrt(dot(vector, vector)) for vec_id, vector in vectors.items()
    }
    neighbours = []
    for query_id in query_ids:
        scores = (
            (
                -dot(vectors[query_id], vectors[vec_id])
                / (norms[query_id] * norms[vec_id]),
                vec_id,
            )
            for vec_id in vectors.keys() - {query_id}
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(neighbours)


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved, counting only those whose score matches exactly."""
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def count_vectors_per_cell(df) -> Counter:
    return Counter(tuple(cell) for (cell,) in df.select("cell").collect())


def test_partitioning_is_balanced_preserves_locality_and_is_learned_by_router():
    points = make_clustered_vectors(2048).astype(np.float32)
    graph = build_knn_graph(points, 10)
    assert [set(row) for row in graph[:9]] == [
        set(np.argsort(-points @ point)[:11]) for point in points[:9]
    ]
    cells = assign_balanced_cells(points, graph, 16)
    assert np.bincount(cells).tolist() == [128] * 16
    assert np.mean(cells[graph] == cells[:, None]) > 0.8
    assert np.mean(train_router(points, 16, 10).ranking(points)[:, 0] == cells) > 0.8


def test_few_probes_give_high_recall_on_out_of_sample_clustered_vectors(spark):
    vectors = dict(enumerate(make_clustered_vectors(4000).tolist()))
    vectors_df = make_vectors_df(spark, vectors.items())
    index = build_index(
        vectors_df, partitioning=IndexConfig(sample_rows=1024, rows_per_cell=32)
    )
    cell_sizes, (probes,) = index.routers[0].first().sizes, index.probes
    assert sum(cell_sizes) == len(vectors) and len(cell_sizes) == 32
    assert probes <= 6 and index.pilot_recall >= 0.97
    assert (
        recall(
            collect_sorted(search(index, vectors_df.filter("vec_id % 20 = 0"))),
            brute_force_neighbours(vectors, range(0, 4000, 20)),
        )
        > 0.93
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_tiled_search_matches_brute_force_and_breaks_ties_by_id(spark):
    points = make_clustered_vectors(600).tolist()
    vectors = {vec_id: points[vec_id if vec_id % 3 else 0] for vec_id in range(600)}
    vectors_df = make_vectors_df(spark, vectors.items())
    index = build_index(
        vectors_df, partitioning=IndexConfig(recall=1, tile_numbers=24 * 40)
    )
    assert max(count_vectors_per_cell(index.rows).values()) > 5 * index.tile_rows
    assert collect_sorted(search(index, vectors_df)) == brute_force_neighbours(
        vectors, vectors
    )


def test_splitting_large_cells_reduces_comparisons(spark):
    vectors = dict(enumerate(make_clustered_vectors(4000, clusters=128).tolist()))
    vectors_df = make_vectors_df(spark, vectors.items())
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    config_kwargs = {"sample_rows": 256, "rows_per_cell": 32, "degree": 4}
    flat_index, tree_index = (
        build_index(vectors_df, 5, IndexConfig(leaf_rows=max_rows, **config_kwargs))
        for max_rows in (4000, 150)
    )

    def count_comparisons(index) -> int:
        cell_sizes = count_vectors_per_cell(index.rows)
        return sum(
            cell_sizes[cell] * n_probes
            for cell, n_probes in count_vectors_per_cell(
                get_probed_cells(index, queries_df)
            ).items()
        )

    assert collect_sorted(tree_index.rows, "vec_id") == [
        (vec_id,) for vec_id in vectors
    ]
    assert max(count_vectors_per_cell(tree_index.rows).values()) <= 150 and len(
        flat_index.routers
    ) == 1 < len(tree_index.routers)
    assert (
        count_comparisons(tree_index) < count_comparisons(flat_index) / 2
        and tree_index.pilot_recall >= 0.97
    )
    assert (
        recall(
            collect_sorted(search(tree_index, queries_df)),
            brute_force_neighbours(vectors, range(0, 4000, 20)),
        )
        > 0.93
    )


def test_splitting_stops_at_collinear_vectors_and_unbalanced_tree_preserves_all_rows(
    spark,
):
    points = make_clustered_vectors(300)
    vectors = {
        vec_id: (points[vec_id] if vec_id % 3 else points[0] * 2.0**vec_id).tolist()
        for vec_id in range(300)
    }
    vectors_df = make_vectors_df(spark, vectors.items())
    index = build_index(
        vectors_df, 5, IndexConfig(rows_per_cell=16, leaf_rows=60, recall=1)
    )
    cell_sizes = count_vectors_per_cell(index.rows)
    assert (
        max(cell_sizes.values()) >= 100
        and len({*map(len, cell_sizes)}) > 1
        and len(index.routers) <= 4
    )
    assert collect_sorted(search(index, vectors_df)) == brute_force_neighbours(
        vectors, vectors
    )


def test_handles_edge_case_rows(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [2.0, 0.0],
        3: [0.0, -1.0],
        4: [3.0],
        5: [1.0] * 5000,
        -(2**62): [0.5, 0.25],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, start=10),
        (None, [1.0, 0.0]),
        (1, valid_vectors[1]),
        (2, [9.0, 9.0]),
    ]
    vectors_df = with_colliding_columns(
        make_vectors_df(spark, rows), "cell", "score", "rank", "query_id"
    )
    assert collect_sorted(
        search(build_index(vectors_df, 9, IndexConfig(rows_per_cell=2)), vectors_df)
    ) == brute_force_neighbours(valid_vectors, valid_vectors, 9)


def test_search_probes_extra_cells_until_it_has_enough_candidates(spark):
    vectors_df = make_vectors_df(spark, enumerate(make_clustered_vectors(40).tolist()))
    index = build_index(vectors_df, 7, IndexConfig(rows_per_cell=2, recall=0.01))
    assert index.probes == [1] and search(index, vectors_df).count() == 40 * 7


def test_handles_extreme_magnitudes_single_row_and_empty_input(spark):
    extremes_df = make_vectors_df(spark, [(1, [3e300, 4e300]), (2, [3e-310, 0.0])])
    assert [
        row.score for row in search(build_index(extremes_df), extremes_df).collect()
    ] == pytest.approx([0.6, 0.6])
    assert collect_sorted(
        search(build_index(extremes_df.limit(1)), extremes_df), "query_id", "vec_id"
    ) == [(2, 1)]
    assert search(build_index(make_vectors_df(spark, [])), extremes_df).isEmpty()
    assert search(build_index(extremes_df), make_vectors_df(spark, [])).isEmpty()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_query_achieves_90_percent_recall(spark, data_root, size):
    columns = pq.read_table(data_root / size / "embeddings.parquet").to_pydict()
    vectors = dict(zip(columns["vec_id"], columns["embedding"], strict=True))
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    result = queries.find_nearest_vectors(spark, str(data_root / size))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = collect_sorted(result)
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.9
