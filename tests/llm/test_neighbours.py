import numpy as np
import pandas as pd
import pytest

from orderstrata.llm.kmeans_tree import KMeansTree
from orderstrata.llm.neighbours import TreeIndex
from orderstrata.llm.queries import nearest_embeddings
from tests.helpers import setting
from tests.llm.corpus import table, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def find_exact_neighbours(points: np.ndarray, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1))
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return neighbours


def compute_recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_best_bins_covers_all_leaves_and_ranks_own_leaf_in_top_two():
    points = np.random.default_rng(0).normal(size=(500, 4))
    tree = KMeansTree.fit(points, branching=600, leaf_size=50)
    bins = list(tree.best_bins(points[7]))
    assert len(bins) == len(set(bins)) >= 10 and set(bins) >= set(
        tree.leaves_of(points)
    )
    assert tree.leaves_of(points)[7] in bins[:2]


def test_exhaustive_search_is_exact_with_ties_and_skew(spark):
    points = np.random.default_rng(1).integers(1, 5, size=(600, 3)) + 1e7
    points[::3] = points[0]
    vectors = with_clashing_columns(
        table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    )
    index = TreeIndex(vectors, branching=3, leaf_size=10, sample_rows=200, cell_rows=40)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "17"):
        neighbours = index.search(
            vectors.where("vec_id % 20 = 0"), 10, index.leaves
        ).collect()
    assert sorted(neighbours) == find_exact_neighbours(points, range(0, 600, 20), 10)


def test_clustered_vectors_reach_high_recall_with_few_leaf_visits(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=4_000)] + 0.2 * rng.normal(
        size=(4_000, 16)
    )
    vectors = table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = TreeIndex(vectors, sample_rows=2_000, leaf_size=32)
    queries = vectors.where("vec_id % 10 = 0")
    visits = index.calibrate(queries, 10, 0.95, sample_queries=80)
    assert visits < index.leaves / 4
    assert (
        compute_recall(
            index.search(queries, 10, visits).collect(),
            find_exact_neighbours(points, range(0, 4_000, 10), 10),
        )
        >= 0.93
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [9.0, 9.0]),
        (2, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors = table(
        spark,
        [*rows, *((100 * i, vector) for i, vector in enumerate(invalid_vectors, 1))],
        VECTORS_SCHEMA,
    )
    neighbours = TreeIndex(vectors).nearest(vectors.where("vec_id % 100 = 0")).collect()
    assert sorted(neighbours) == [(0, 1, 2, 0), (0, 2, 1, 5)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    assert (
        TreeIndex(table(spark, rows, VECTORS_SCHEMA))
        .nearest(table(spark, [(0, [1.0])], VECTORS_SCHEMA))
        .collect()
        == []
    )


def test_recall_on_sample_embeddings(spark, data_root):
    embeddings = pd.read_parquet(
        data_root / "sf0.1" / "embeddings.parquet"
    ).sort_values("vec_id")
    points = np.stack(embeddings.embedding).astype(float)
    neighbours = nearest_embeddings(spark, str(data_root / "sf0.1")).collect()
    assert (
        compute_recall(
            neighbours, find_exact_neighbours(points, range(0, len(points), 100), 10)
        )
        >= 0.95
        and len(neighbours) == len(points) / 10
    )
    distances = [
        np.linalg.norm(points[row.query_id] - points[row.vec_id]) for row in neighbours
    ]
    assert [row.score for row in neighbours] == pytest.approx(distances, rel=1e-14)
