"""Tests comparing the mining jobs with brute-force reference implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from shoptrail.mining import queries
from shoptrail.mining.ad_networks import fraud_rings
from shoptrail.mining.sequences import frequent_page_sequences, prune_session_steps
from shoptrail.mining.similar_sessions import similar_sessions
from shoptrail.plans.ingest import load_actions, load_ad_clicks
from shoptrail.plans.trails import build_session_steps
from shoptrail.sources.tables import read_table
from tests.odd_shop import odd_tables
from tests.support import (
    make_action,
    make_ad_records,
    assert_matches_sql_definition,
    assert_rows_equal,
    collect_rows,
    count_output_rows,
    select,
    create_actions_df,
    write_tables,
)

pytestmark = pytest.mark.side_by_side

PRODUCT_SEQUENCES_SQL = """
    SELECT list(click_product_id ORDER BY ts, click_product_id)
    FROM session_rows WHERE click_product_id <> -1 GROUP BY session_id"""


def contains(sequence, pattern) -> bool:
    remaining = iter(sequence)
    return all(page in remaining for page in pattern)


def find_sequential_patterns(sequence) -> set[tuple]:
    return {
        p
        for length in (2, 3, 4)
        for p in product(set(sequence), repeat=length)
        if contains(sequence, p)
    }


def count_product_transitions(input_dir) -> Counter:
    return Counter(
        (a, b)
        for (sequence,) in select(input_dir, PRODUCT_SEQUENCES_SQL)
        for a, b in pairwise(sequence)
        if a != b
    )


def test_frequent_category_sets(spark, odd_shop):
    orders = select(
        odd_shop, "SELECT order_category_ids FROM typed_actions WHERE kind = 'order'"
    )
    baskets = [sorted(set(ids)) for (ids,) in orders if ids]
    counts = Counter(
        subset
        for ids in baskets
        for size in range(2, len(ids) + 1)
        for subset in combinations(ids, size)
    )
    expected = [
        (",".join(subset), len(subset), n, n / len(baskets))
        for subset, n in counts.items()
        if n >= 5
    ]
    assert {size for _, size, _, _ in expected} >= {2, 3}
    assert_rows_equal(queries.frequent_category_sets(spark, odd_shop), expected)


@pytest.mark.parametrize("long_session", [1000, 5])
def test_frequent_page_sequences(spark, odd_shop, long_session):
    sequences = select(
        odd_shop,
        "SELECT list(page_id ORDER BY position) FROM session_rows GROUP BY session_id",
    )
    counts = Counter(
        pattern
        for (sequence,) in sequences
        for pattern in find_sequential_patterns(sequence)
    )
    expected = [
        (",".join(map(str, p)), len(p), n, n / len(sequences))
        for p, n in counts.items()
        if n * 5 >= len(sequences)
    ]
    result_df = frequent_page_sequences(
        load_actions(spark, odd_shop),
        min_share=Fraction(1, 5),
        long_session=long_session,
    )
    assert expected
    assert_rows_equal(result_df, expected)


def test_pruning_limits_session_length_and_preserves_sequential_patterns(spark):
    rng = random.Random(4)
    # Page IDs drift upward over time so that many possible patterns never occur.
    sequences = {
        f"s{size}": [time * 6 // size + rng.randint(0, 2) for time in range(size)]
        for size in (9, 30, 60, 3000)
    }
    actions = [
        make_action(session_id, page, time * 100)
        for session_id, sequence in sequences.items()
        for time, page in enumerate(sequence)
    ]
    pruned_steps = sorted(
        collect_rows(
            prune_session_steps(
                build_session_steps(create_actions_df(spark, actions))
            ).select("session_id", "second", "page_id")
        )
    )
    for session_id, sequence in sequences.items():
        pruned_sequence = [
            page
            for step_session_id, _, page in pruned_steps
            if step_session_id == session_id
        ]
        assert len(pruned_sequence) < 100 and find_sequential_patterns(
            pruned_sequence
        ) == find_sequential_patterns(sequence)


def test_product_click_rank(spark, odd_shop):
    products = sorted(
        {
            product
            for (sequence,) in select(odd_shop, PRODUCT_SEQUENCES_SQL)
            for product in sequence
        }
    )
    counts = count_product_transitions(odd_shop)
    size = len(products)
    transitions = np.array([[counts[a, b] for b in products] for a in products])
    expected_scores = np.linalg.solve(
        np.eye(size) - 0.85 * (transitions.T / transitions.sum(axis=1)),
        np.full(size, 0.15 / size),
    )
    ids, scores, incoming_counts = zip(
        *sorted(collect_rows(queries.product_click_rank(spark, odd_shop)))
    )
    assert list(ids) == products and list(incoming_counts) == list(
        transitions.sum(axis=0)
    )
    assert scores == pytest.approx(tuple(expected_scores), rel=1e-3)


def test_page_order_probability(spark, odd_shop):
    transitions = Counter()
    sessions_sql = "SELECT list((ts, page_id, kind = 'order')) FROM session_rows GROUP BY session_id"
    for (steps,) in select(odd_shop, sessions_sql):
        for (_, page, is_order), (_, next_page, _) in pairwise(
            [*sorted(steps), (None, "exit", None)]
        ):
            transitions[page, "order" if is_order else next_page] += 1
            if is_order:
                break
    pages = sorted({page for page, _ in transitions})
    counts = np.array(
        [
            [transitions[page, target] for target in [*pages, "exit", "order"]]
            for page in pages
        ]
    )
    transition_probs = counts / counts.sum(axis=1, keepdims=True)
    order_probs = np.linalg.solve(
        np.eye(len(pages)) - transition_probs[:, :-2], transition_probs[:, -1]
    )
    expected = zip(
        pages, counts.sum(axis=1).tolist(), counts[:, -1].tolist(), order_probs.tolist()
    )
    assert_rows_equal(queries.page_order_probability(spark, odd_shop), expected)


def test_community_modularity_is_at_least_90_percent_of_category_baseline(
    spark, data_dir
):
    input_dir = str(data_dir / "sf0.01")
    transitions = count_product_transitions(input_dir)
    degrees = Counter()
    for edge, weight in transitions.items():
        degrees.update(dict.fromkeys(edge, weight))

    def compute_modularity(labels) -> float:
        volumes = Counter()
        for node, degree in degrees.items():
            volumes[labels[node]] += degree
        internal_weight = sum(
            weight for (a, b), weight in transitions.items() if labels[a] == labels[b]
        )
        return internal_weight / transitions.total() - sum(
            (volume / degrees.total()) ** 2 for volume in volumes.values()
        )

    rows = collect_rows(queries.product_communities(spark, input_dir))
    community_by_node = {node: community for node, _, community, _ in rows}
    sizes = Counter(community_by_node.values())
    assert {node: degree for node, degree, _, _ in rows} == degrees
    assert all(
        community_by_node[label] == label <= node and size == sizes[label]
        for node, _, label, size in rows
    )
    category_by_node = dict(
        select(
            input_dir,
            "SELECT click_product_id, mode(click_category_id) FROM session_rows GROUP BY 1",
        )
    )
    assert compute_modularity(community_by_node) >= 0.9 * compute_modularity(
        category_by_node
    )


def test_communities_do_not_span_disconnected_components(spark, tmp_path):
    isolated_pair_actions = [
        make_action(f"island{n}", 1, time, product=100 + 2 * n + time % 2)
        for n in range(3)
        for time in range(4)
    ]
    self_loop_actions = [
        make_action("alone", 1, time, product=200) for time in range(3)
    ]
    input_dir = write_tables(
        tmp_path,
        user_visit_action=odd_tables()["user_visit_action"]
        + isolated_pair_actions
        + self_loop_actions,
    )
    rows = collect_rows(queries.product_communities(spark, input_dir))
    assert {row[0] for row in rows} == {
        product for edge in count_product_transitions(input_dir) for product in edge
    }
    assert sorted(row for row in rows if 100 <= row[0] < 200) == [
        (p, 3, p - p % 2, 2) for p in range(100, 106)
    ]


def test_fraud_rings_are_exact_with_large_co_click_groups(spark, tmp_path):
    rng = random.Random(5)
    click_farms = [[f"farm{farm}_{i}" for i in range(25)] for farm in range(2)]
    organic_users = [f"user{i}" for i in range(60)]
    co_click_groups = [
        rng.sample(click_farms[second % 2], 15) + rng.sample(organic_users, 4)
        for second in range(14)
    ]
    co_click_groups += [
        [f"chain{link}", f"chain{link + 1}"] for link in range(6) for _ in range(3)
    ]
    lines = [
        (f"{second * 1000} north a {user} 1", 0)
        for second, users in enumerate(co_click_groups)
        for user in users
    ]
    input_dir = write_tables(
        tmp_path,
        ad_click_log=make_ad_records(lines),
        ad_blacklist=[{"user_id": "chain3"}],
    )
    rings_df = fraud_rings(
        load_ad_clicks(spark, input_dir),
        read_table(spark, input_dir, "ad_blacklist"),
        crowd_size=6,
    )
    assert assert_matches_sql_definition(rings_df, queries.click_fraud_rings, input_dir)


def test_similar_sessions_with_many_duplicates_and_near_threshold_overlaps(
    spark, tmp_path
):
    product_sets = {f"copy{i}": range(100, 110 - i % 4) for i in range(300)}
    product_sets |= {
        "ten": range(10),
        "seven": range(7),
        "six": range(6),
        "four": range(4),
        "also_four": range(4),
    }
    actions = [
        make_action(session_id, 1, None, product=item)
        for session_id, items in product_sets.items()
        for item in items
    ]
    input_dir = write_tables(tmp_path, user_visit_action=actions)
    expected = assert_matches_sql_definition(
        queries.similar_sessions(spark, input_dir), queries.similar_sessions, input_dir
    )
    assert ("seven", "ten", 7, 0.7) in expected


def test_detects_large_click_farm_without_pairwise_join(spark):
    clicks_df = (
        spark.range(200_000)
        .filter("id % 19 != 0")
        .selectExpr(
            "concat('farm', id div 4) AS user_id",
            "'1' AS ad_id",
            "'north' AS area",
            "'a' AS city",
            "id % 4 AS second",
        )
    )
    rings_df = fraud_rings(clicks_df, spark.sql("SELECT 'farm7' AS user_id"))
    assert_rows_equal(
        rings_df.groupBy("ring_id", "ring_size", "listed_members").count(),
        [("farm0", 50_000, 1, 50_000)],
    )


def test_identical_sessions_are_paired_once_rather_than_per_product(spark):
    actions = [
        make_action(f"copy{i}", 1, None, product=item)
        for i in range(1000)
        for item in range(60)
    ]
    totals_df = (
        similar_sessions(create_actions_df(spark, actions))
        .groupBy("shared_products", "jaccard")
        .count()
    )
    assert (
        totals_df.collect() == [(60, 1.0, 499_500)]
        and 499_500 <= count_output_rows(totals_df, "GenerateExec") < 700_000
    )
