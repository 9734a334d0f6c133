from collections import defaultdict

import numpy as np
import pytest

from shoptrail.llm.neighbours import GraphSettings, build_index, find_nearest_neighbours
from tests.llm.corpus import make_corpus_df
from tests.support import assert_rows_equal, collect_rows

pytestmark = pytest.mark.side_by_side


def make_point_cloud(distribution: str, num_points: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(num_points, 32))
    if distribution == "clusters":
        points = (
            points / 20 + rng.normal(size=(60, 32))[rng.integers(60, size=num_points)]
        )
    if distribution == "uneven":
        points *= rng.lognormal(size=(num_points, 1))
        points[: num_points // 3] = points[0]
    return points.astype(np.float32).astype(np.float64)


@pytest.mark.parametrize("shape", ["even", "clusters", "uneven"])
def test_recall_against_brute_force_across_shards(spark, shape):
    points = make_point_cloud(shape, 6000)
    vectors_df = make_corpus_df(spark, "embeddings", list(enumerate(points.tolist())))
    settings = GraphSettings(shard_rows=3000, beam=64)
    neighbours_by_query = defaultdict(list)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), 20, settings
    )
    for query_id, rank, neighbour_id, score in sorted(collect_rows(neighbours_df)):
        assert rank == len(
            neighbours_by_query[query_id]
        ) + 1 and score == pytest.approx(
            points[query_id] @ points[neighbour_id], rel=1e-9
        )
        neighbours_by_query[query_id].append(neighbour_id)
    recalls = []
    for query_id in range(0, 6000, 50):
        exact_ids = [
            vec_id
            for vec_id in np.argsort(
                -(points * points[query_id]).sum(axis=1), kind="stable"
            )
            if vec_id != query_id
        ]
        recalls.append(
            len(set(exact_ids[:20]) & set(neighbours_by_query[query_id])) / 20
        )
    assert np.mean(recalls) >= 0.9


def test_nn_descent_finds_most_true_neighbours(spark):
    points = make_point_cloud("even", 1500)
    inner_products = points @ points.T - 1e9 * np.eye(len(points))
    index_df = build_index(
        make_corpus_df(spark, "embeddings", list(enumerate(points.tolist()))), 1
    )
    graph = collect_rows(index_df.select("node", "neighbours"))
    assert len(graph) == len(points)
    assert (
        np.mean(
            [
                np.isin(np.argsort(-inner_products[node])[:24], neighbours).mean()
                for node, neighbours in graph
            ]
        )
        > 0.85
    )


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0, 0]),
        (13, [1, None]),
        (14, [1, np.nan]),
        (15, [-np.inf, 1]),
    ]
    invalid_rows.append((None, [9, 9]))
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [1, 0]),
        (3, [1, 5]),
        (4, [-2, 0]),
        (5, [1, 2, 3]),
        (6, [1]),
        (7, [2]),
    ]
    vectors_df = make_corpus_df(
        spark, "embeddings", invalid_rows + valid_rows, clashing=True
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3, 7) OR vec_id IS NULL"), 20
    )
    expected = [
        (1, 1, 2, 1),
        (1, 2, 3, 1),
        (1, 3, 4, -2),
        (4, 1, 1, -2),
        (4, 2, 2, -2),
        (4, 3, 3, -2),
        (6, 1, 7, 2),
    ]
    assert_rows_equal(neighbours_df, expected)
