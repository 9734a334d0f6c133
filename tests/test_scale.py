"""Tests for physical plan properties that affect performance on large inputs."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail import workspace
from shoptrail.catalog import QUERIES
from shoptrail.jobs.loading import SHOP_TABLES
from shoptrail.models import product_vectors
from shoptrail.operators import communities, skew
from shoptrail.operators.skew import lookup_join
from shoptrail.plans import categories, queries
from shoptrail.plans.audit import find_failing_rows
from shoptrail.plans.ingest import load_actions
from shoptrail.plans.trails import build_page_transitions, build_session_steps
from shoptrail.sources.tables import read_table
from shoptrail.workspace import materialize, get_shared_folder
from tests.support import (
    make_action,
    assert_matches_sql_definition,
    get_physical_plan,
    collect_rows,
    get_shuffle_metrics,
    write_tables,
)

ANALYSIS_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == queries.__name__
]


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_analysis_plans_avoid_cross_joins_and_python_udfs(spark, odd_shop, name):
    plan = get_physical_plan(QUERIES[name](spark, odd_shop))
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")
        if operator in plan
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_shop):
    plan = get_physical_plan(queries.category_counts(spark, odd_shop))
    assert "GreaterThanOrEqual(action_time,2024-01-05)" in plan
    columns = "action_time:string,click_category_id:bigint,order_category_ids:string,pay_category_ids:string"
    assert f"ReadSchema: struct<{columns}>" in plan
    assert plan.count("RLIKE") == 1


def test_top_n_limits_are_applied_before_shuffle(spark, odd_shop):
    actions_df = load_actions(spark, odd_shop)
    plan = get_physical_plan(
        categories.get_top_sessions(
            actions_df, categories.get_top_categories(actions_df)
        )
    )
    assert "TakeOrderedAndProject" in plan and "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (queries.top_page_paths, 1),
        (queries.search_click_through, 2),
        (queries.ad_order_attribution, 3),
    ],
)
def test_sliced_windows_do_not_rescan_input(spark, odd_shop, query, scans):
    result_df = query(spark, odd_shop)
    result_df.collect()
    assert (
        get_physical_plan(result_df)
        .split("== Initial Plan ==")[0]
        .count("Scan parquet")
        == scans
    )


def test_skewed_session_is_spread_across_partitions_and_duplicates_are_aggregated(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    crawler_df = session.range(300_000).selectExpr(
        "'crawler' AS session_id",
        "1L AS page_id",
        "timestamp_seconds(least(id, 100000) * 20) AS action_ts",
    )
    partition_stats_df = (
        build_page_transitions(build_session_steps(crawler_df))
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("hops"))
    )
    _, row_counts, transition_counts = zip(*collect_rows(partition_stats_df))
    assert sum(transition_counts) == 299_999 and max(row_counts) < 20_000


def test_lookup_is_broadcast_only_within_size_limit(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    facts_df = session.range(100)
    lookup_df = materialize(session.range(10))
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(facts_df, lookup_df, ["id"])
    )
    request.getfixturevalue("as_if_large")
    assert "BroadcastHashJoin" not in get_physical_plan(
        lookup_join(facts_df, lookup_df, ["id"])
    )


@pytest.mark.parametrize(
    "name", ["ad_rolling_offenders", "products_ordered_together", "similar_sessions"]
)
def test_results_match_sql_when_lookups_are_too_large_to_broadcast(
    spark, odd_shop, as_if_large, name
):
    assert_matches_sql_definition(
        QUERIES[name](spark, odd_shop), QUERIES[name], odd_shop
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture
def stored_shuffles(monkeypatch) -> list[tuple[list[str], list[dict[str, int]]]]:
    """Record the columns and shuffle metrics of each intermediate table materialized during the test."""
    recorded, original_store = [], workspace._store

    def record_and_store(df):
        recorded.append((df.columns, get_shuffle_metrics(df)))
        return original_store(df)

    monkeypatch.setattr(workspace, "_store", record_and_store)
    return recorded


def generate_random_vectors(spark, count: int):
    """Return a DataFrame of loosely clustered unit vectors and their exact top-5 ``(product, rank, neighbor)`` tuples."""
    rng = np.random.default_rng(3)
    points = rng.normal(size=(12, product_vectors.DIMENSIONS))[
        rng.integers(12, size=count)
    ]
    points += rng.normal(size=points.shape)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    nearest = np.argsort(2 * np.eye(count) - points @ points.T)[:, :5].tolist()
    vectors_df = spark.createDataFrame(
        list(enumerate(points.tolist())), "product_id long, vector array<double>"
    )
    return vectors_df, {
        (product, *ranked_neighbor)
        for product, neighbors in enumerate(nearest)
        for ranked_neighbor in enumerate(neighbors, start=1)
    }


def test_vectors_too_large_to_broadcast_are_not_shuffled_once_per_pair(
    spark, as_if_large, stored_shuffles
):
    vectors_df, exact_neighbors = generate_random_vectors(spark, 100)
    rows = collect_rows(
        product_vectors.find_nearest_products(vectors_df).drop("similarity")
    )
    shuffle_bytes = sum(
        shuffle["bytes"] for _, shuffles in stored_shuffles for shuffle in shuffles
    )
    assert shuffle_bytes < 64 * 100 * product_vectors.DIMENSIONS * 8
    assert sorted(rows) == sorted(exact_neighbors)


def test_approximate_nearest_neighbor_search_has_high_recall_with_many_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(product_vectors, "_TILE_SEARCHERS", 300)
    monkeypatch.setattr(product_vectors, "_TILE_MEMBERS", 20)
    vectors_df, exact_neighbors = generate_random_vectors(spark, 1200)
    rows = collect_rows(
        product_vectors.find_nearest_products(vectors_df, cell_products=20).drop(
            "similarity"
        )
    )
    assert (
        len(
            {
                (product, neighbor)
                for product, _, neighbor in rows
                if product != neighbor
            }
        )
        == len(rows)
        == len(exact_neighbors)
    )
    assert len(exact_neighbors.intersection(rows)) >= 0.9 * len(exact_neighbors)


def test_audit_shuffles_once_and_scales_partitions_with_input_size(
    spark, odd_shop, monkeypatch
):
    actions_df, *dimension_dfs = (
        read_table(spark, odd_shop, table) for table in SHOP_TABLES
    )
    monkeypatch.setattr(skew, "TASK_BYTES", skew.stored_bytes(actions_df) // 20)
    (shuffle,) = get_shuffle_metrics(find_failing_rows(actions_df, *dimension_dfs))
    assert (shuffle["rows"], shuffle["partitions"]) == (actions_df.count(), 20)
    assert (
        get_shuffle_metrics(
            find_failing_rows(actions_df.union(actions_df), *dimension_dfs)
        )[0]["partitions"]
        == 40
    )


def test_cube_does_not_shuffle_sessions_once_per_grouping_set(spark, tmp_path):
    actions = [make_action(f"s{i}", 1, 0, user=i) for i in range(1000)] + [
        make_action(None, 1, 86400)
    ]
    input_dir = write_tables(tmp_path, user_visit_action=actions)
    cube_df = queries.traffic_cube(spark, input_dir)
    assert max(shuffle["rows"] for shuffle in get_shuffle_metrics(cube_df)) <= len(
        actions
    )
    assert_matches_sql_definition(cube_df, queries.traffic_cube, input_dir)


def test_community_iteration_shuffles_each_edge_once_with_sharded_hubs(
    spark, stored_shuffles, monkeypatch
):
    monkeypatch.setattr(communities, "_SHARD_OFFERS", 20)
    pairs_df = spark.range(80 * 80).selectExpr(
        "id div 80 AS source", "id % 80 AS target", "1L AS weight"
    )
    cliques_df = pairs_df.where("source < target AND source % 2 = target % 2")
    rows = collect_rows(
        communities.find_communities(cliques_df).select("node", "label")
    )
    assert (
        len(rows) == 80
        and len({(node % 2, label) for node, label in rows})
        == len({row[1] for row in rows})
        == 2
    )
    iteration_shuffles = [
        shuffles for columns, shuffles in stored_shuffles if "gain" in columns
    ]
    assert iteration_shuffles and all(
        shuffles[-1]["rows"] <= 2 * 80 for shuffles in iteration_shuffles
    )
