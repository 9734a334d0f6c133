"""Tests comparing the skew-resistant operators with built-in or brute-force equivalents."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoptrail.operators.communities import find_communities
from shoptrail.operators.graphs import connected_components, page_rank
from shoptrail.operators.intervals import with_run_number
from shoptrail.operators.markov import compute_success_probability
from shoptrail.operators.ordered import (
    SlicedWindowSpec,
    fill_forward,
    with_group_aggregate,
    with_lead_lag,
    with_running_sum,
)
from shoptrail.operators.pairs import generate_candidate_pairs, count_cooccurrences
from shoptrail.operators.skew import Salt, lookup_join
from tests.support import assert_rows_equal, collect_rows, count_scanned_rows, table

SLICED_ORDER = SlicedWindowSpec(["key"], "slice", ["time"])


def reference_window():
    return Window.partitionBy("key").orderBy("time")


def group_by_label(labels_df) -> set[frozenset]:
    groups = defaultdict(set)
    for node, label in collect_rows(labels_df.select("node", "label")):
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


@pytest.fixture(scope="module")
def events(spark):
    """Return events covering a single-row key and keys with sparse and dense slices."""
    rng = random.Random(1)
    records = [
        (key, time // 10, time, rng.choice([None, None, rng.randint(-9, 9)]))
        for key, size in enumerate([1, 2, 12, 60, 200])
        for time in rng.sample(range(-100, 100), size)
    ]
    return table(spark, "key slice time value", records)


@pytest.mark.parametrize("distances", [(1,), (-1,), (3, 1, -2)])
def test_lead_lag_matches_builtin_window(events, distances):
    result_df = with_lead_lag(
        events,
        SLICED_ORDER,
        {f"n{index}": ("value", d) for index, d in enumerate(distances)},
    )
    assert_rows_equal(
        result_df,
        collect_rows(
            events.select(
                "*", *(F.lead("value", d).over(reference_window()) for d in distances)
            )
        ),
    )


def test_running_sum_and_group_aggregate_match_builtin_window(events):
    value = F.coalesce("value", F.lit(0))
    key_window = Window.partitionBy("key")
    expected_df = events.select(
        "*", F.sum(value).over(key_window), F.sum(value).over(reference_window())
    )
    assert_rows_equal(
        with_running_sum(events, SLICED_ORDER, "running", value, total="total"),
        collect_rows(expected_df),
    )
    min_df = with_group_aggregate(events, SLICED_ORDER, "least", F.min, F.col("value"))
    assert_rows_equal(
        min_df, collect_rows(events.select("*", F.min("value").over(key_window)))
    )


def test_fill_forward_matches_builtin_window(events):
    expected_df = events.withColumn(
        "value", F.last("value", ignorenulls=True).over(reference_window())
    )
    assert_rows_equal(
        fill_forward(events, SLICED_ORDER, "value"), collect_rows(expected_df)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_builtin_join(spark, events, as_if_large, how):
    lookup_df = table(
        spark, "key name", [(0, "cold"), (4, "hot"), (4, "hot again"), (9, "unused")]
    )
    assert_rows_equal(
        lookup_join(events, lookup_df, ["key"], how),
        collect_rows(events.join(lookup_df, "key", how)),
    )


def test_salt_shards_hot_keys_by_row_count(events, as_if_large):
    salt = Salt(events, ["key"])
    shards = collect_rows(salt.scatter(events).groupBy(*salt.keys).count())
    assert max(size for _, _, size in shards) < 15
    assert {shard for key, shard, _ in shards if key < 2} == {0}


def test_run_number_groups_intervals_overlapping_or_within_max_gap(spark):
    intervals_df = table(
        spark,
        "key first last",
        [(1, 0, 50), (1, 5, 6), (1, 60, 61), (1, 72, 72), (2, 55, 55)],
    )
    runs_df = with_run_number(intervals_df, ["key"], "first", "last", max_gap=10)
    assert_rows_equal(
        runs_df.select("first", "run"), [(0, 1), (5, 1), (60, 1), (72, 2), (55, 1)]
    )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_cooccurrence_counts_are_exact_with_large_groups_and_tiling(spark, min_shared):
    rng = random.Random(2)
    groups = [
        (
            rng.sample(range(40), rng.choice([1, 2, 3, 3, 8, 30])),
            rng.choice([1, 1, 1, 2]),
        )
        for _ in range(40)
    ]
    members = [
        (group_id, item, weight)
        for group_id, (items, weight) in enumerate(groups)
        for item in items
    ]
    expected = Counter(
        pair
        for items, weight in groups
        for pair in list(combinations(sorted(items), 2)) * weight
    )
    result_df = count_cooccurrences(
        table(spark, "group item weight", members),
        min_shared,
        crowd_size=4,
        tile_size=5,
    )
    assert_rows_equal(
        result_df,
        [(*pair, count) for pair, count in expected.items() if count >= min_shared],
    )


def test_cooccurrences_avoid_pair_explosion_for_two_large_groups(spark):
    large_groups_df = spark.range(200_000).selectExpr(
        "id % 2 AS group", "id div 2 AS item"
    )
    members_df = large_groups_df.unionByName(
        table(spark, "group item", [(2, 5), (2, 6)])
    )
    assert_rows_equal(count_cooccurrences(members_df, 3), [(5, 6, 3)])


def test_passive_members_of_tiled_group_pair_only_with_active_members(spark):
    members_df = table(
        spark, "group item passive", [(0, item, item >= 7) for item in range(30)]
    )
    expected = [pair for pair in combinations(range(30), 2) if pair[0] < 7]
    assert_rows_equal(
        generate_candidate_pairs(members_df, tile_size=4).select("item_a", "item_b"),
        expected,
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 1050)),
        (2000, 2000),
    ]
    expected = {frozenset(range(300)), frozenset(range(1000, 1050)), frozenset([2000])}
    assert (
        group_by_label(connected_components(table(spark, "source target", edges)))
        == expected
    )


def test_page_rank_handles_sharded_hub_dangling_and_isolated_nodes(spark, as_if_large):
    rng, num_nodes = random.Random(3), 30
    weights = {(0, target): 1 for target in range(1, 25)}
    weights |= {
        (source, target): rng.randint(1, 5)
        for source in range(1, 18)
        for target in rng.sample(range(27), 4)
    }
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for edge, weight in weights.items():
        transition_matrix[edge] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    edges_df = table(
        spark,
        "source target weight",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    result_df = page_rank(spark.range(num_nodes).toDF("node"), edges_df)
    assert dict(collect_rows(result_df)) == pytest.approx(
        dict(enumerate(expected)), rel=1e-3
    )


def test_find_communities_recovers_each_clique_in_ring(spark):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(clique[0], (clique[0] + 7) % 30, 1) for clique in cliques]
    assert group_by_label(
        find_communities(table(spark, "source target weight", edges))
    ) == set(map(frozenset, cliques))


@pytest.mark.side_by_side
@pytest.mark.parametrize("block_states", [128, 1])
def test_absorption_probability_is_independent_of_block_size(spark, block_states):
    states_df = table(spark, "node success", [(1, 0.0), (2, 0.5), (3, 0.0), (4, 0.0)])
    transitions_df = table(
        spark,
        "source target chance",
        [(1, 2, 0.5), (2, 1, 0.5), (1, 3, 0.25), (3, 3, 0.5), (4, 1, 1.0)],
    )
    actual = dict(
        collect_rows(
            compute_success_probability(
                states_df, transitions_df, block_states=block_states
            )
        )
    )
    assert actual == pytest.approx(
        {1: 1 / 3, 2: 2 / 3, 3: 0, 4: 1 / 3}, rel=1e-5, abs=0
    )


@pytest.mark.side_by_side
def test_absorption_probability_converges_on_large_slowly_absorbing_chain(spark):
    rng, num_states = np.random.default_rng(1), 1100
    transition_matrix = np.zeros((num_states, num_states))
    for source in range(4, num_states):
        transition_matrix[
            source, rng.choice(np.arange(4, num_states), 12, replace=False)
        ] = (0.999 / 12)
    # Add a self-loop (a page reload) and a three-page cycle.
    transition_matrix[[0, 1, 2, 3], [0, 2, 3, 1]] = 0.999
    success_probs = rng.uniform(0, 0.001, num_states)
    transitions = [
        (int(source), int(target), transition_matrix[source, target].item())
        for source, target in np.argwhere(transition_matrix)
    ]
    states_df = table(spark, "node success", list(enumerate(success_probs.tolist())))
    actual = dict(
        collect_rows(
            compute_success_probability(
                states_df, table(spark, "source target chance", transitions)
            )
        )
    )
    assert actual == pytest.approx(
        dict(
            enumerate(
                np.linalg.solve(np.eye(num_states) - transition_matrix, success_probs)
            )
        ),
        rel=1e-5,
    )


def test_cooccurrences_avoid_pair_explosion_for_large_duplicated_basket(spark):
    duplicated_basket_df = spark.range(20_000).selectExpr(
        "0L AS group", "id AS item", "2L AS weight"
    )
    pairs_df = count_cooccurrences(
        duplicated_basket_df.union(
            table(spark, "group item weight", [(1, 5, 1), (1, 6, 1)])
        ),
        3,
    )
    assert pairs_df.collect() == [(5, 6, 3)] and count_scanned_rows(pairs_df) < 50_000
