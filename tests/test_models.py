"""Tests for model accuracy on held-out sample data and for model guarantees on edge-case data."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from shoptrail.models import anomalies, product_vectors, queries
from shoptrail.plans.ingest import load_actions
from tests.odd_shop import BAD_LINES, BAD_TIMES, odd_tables
from tests.support import (
    make_action,
    make_ad_records,
    assert_rows_equal,
    collect_rows,
    select,
    parse_utc,
    write_tables,
)

pytestmark = pytest.mark.side_by_side

SECONDS_PER_DAY = 86400
MIDNIGHT_MS = int(parse_utc("2024-01-22").timestamp() * 1000)

PAGE_SAMPLES_SQL = """
    SELECT min(ts) OVER (PARTITION BY session_id) < TIMESTAMP '2024-01-22',
        lag(page_id) OVER (PARTITION BY session_id ORDER BY position), page_id, next_page
    FROM session_rows QUALIFY next_page IS NOT NULL"""
PRODUCT_CLICKS_SQL = """
    SELECT DISTINCT ts < TIMESTAMP '2024-01-22', user_id, click_product_id
    FROM actions WHERE ts IS NOT NULL AND click_product_id <> -1"""


@pytest.fixture(scope="module")
def shop(data_dir) -> str:
    return str(data_dir / "sf0.01")


def area_under_roc(scored_df) -> float:
    labels, scores = map(
        np.array, zip(*collect_rows(scored_df.select("label", "score")))
    )
    assert ((scores >= 0) & (scores <= 1)).all()
    positives = labels.sum()
    return (pd.Series(scores).rank()[labels == 1].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def collect_ranked_lists(ranked_df) -> dict:
    """Collect ``(key, rank, item, score)`` rows into an item list per key, asserting that ranks match score order."""
    ranked_items = defaultdict(list)
    for key, rank, item, score in sorted(collect_rows(ranked_df)):
        assert (
            math.isfinite(score)
            and rank == len(ranked_items[key]) + 1
            and (rank == 1 or score <= ranked_items[key][-1][1])
        )
        ranked_items[key].append((item, score))
    return {key: [item for item, _ in entries] for key, entries in ranked_items.items()}


def get_clicked_products(input_dir) -> tuple[dict, dict]:
    train_clicks = defaultdict(set)
    test_clicks = defaultdict(set)
    for is_train, user, product in select(input_dir, PRODUCT_CLICKS_SQL):
        (train_clicks if is_train else test_clicks)[user].add(product)
    return train_clicks, test_clicks


def test_session_order_model_beats_random_baseline(spark, shop):
    assert area_under_roc(queries.session_order_model(spark, shop)) > 0.62


def test_session_score_ignores_actions_after_feature_window(spark, odd_shop, tmp_path):
    labels_sql = """
        SELECT session_id, bool_or(kind = 'order' AND ts > opened + INTERVAL 60 SECOND)::INT
        FROM (SELECT *, min(ts) OVER (PARTITION BY session_id) AS opened FROM session_rows)
        WHERE opened >= TIMESTAMP '2024-01-22' GROUP BY session_id"""
    before_df = queries.session_order_model(spark, odd_shop)
    assert_rows_equal(before_df.drop("score"), select(odd_shop, labels_sql))
    scores = dict(collect_rows(before_df.drop("label")))
    actions = odd_tables()["user_visit_action"] + [
        make_action(session, 5, 30 * SECONDS_PER_DAY, order="1", user=0)
        for session in scores
    ]
    after_df = queries.session_order_model(
        spark, write_tables(tmp_path, **{**odd_tables(), "user_visit_action": actions})
    )
    assert dict(collect_rows(after_df.drop("label"))) == pytest.approx(scores)


def test_click_fraud_model_detects_held_out_blacklisted_users(spark, shop):
    scored_df = queries.click_fraud_model(spark, shop)
    holdout_sql = """
        SELECT user_id, (user_id IN (SELECT user_id FROM ad_blacklist))::INT, count(*)
        FROM ad_clicks WHERE right(user_id, 1) IN ('0', '1', '2') GROUP BY user_id"""
    assert_rows_equal(scored_df.drop("score"), select(shop, holdout_sql))
    assert area_under_roc(scored_df) > 0.82


def test_next_page_hit_counts_are_exact(spark, odd_shop):
    result_df = queries.next_page_model(spark, odd_shop)
    predictions = {
        (prev_page, page): prediction
        for prev_page, page, _, prediction, _ in collect_rows(result_df)
    }
    outcomes = defaultdict(list)
    for is_train, prev_page, page, next_page in select(odd_shop, PAGE_SAMPLES_SQL):
        if not is_train:
            outcomes[prev_page, page].append(next_page)
    assert None not in predictions.values()
    assert_rows_equal(
        result_df,
        [
            (
                *context,
                len(pages),
                predictions[context],
                pages.count(predictions[context]),
            )
            for context, pages in outcomes.items()
        ],
    )


def test_next_page_model_beats_first_order_baseline(spark, shop):
    samples = select(shop, PAGE_SAMPLES_SQL)
    transition_counts = defaultdict(Counter)
    for is_train, _, page, next_page in samples:
        transition_counts[page][next_page] += is_train
    baseline_hits = sum(
        transition_counts[page].most_common(1)[0][0] == actual
        for is_train, _, page, actual in samples
        if not is_train
    )
    assert (
        sum(row[-1] for row in collect_rows(queries.next_page_model(spark, shop)))
        > 1.1 * baseline_hits
    )


def test_recommendations_beat_popularity_baseline(spark, shop):
    train_clicks, test_clicks = get_clicked_products(shop)
    recommendations = collect_ranked_lists(queries.product_recommendations(spark, shop))
    assert all(
        len(set(recommendations[user]) - seen) == 10
        for user, seen in train_clicks.items()
    )
    popular_products = [
        product
        for product, _ in Counter(
            p for seen in train_clicks.values() for p in seen
        ).most_common()
    ]
    baseline = {
        user: [product for product in popular_products if product not in seen][:10]
        for user, seen in train_clicks.items()
    }
    model_hits, baseline_hits = (
        sum(not test_clicks[u].isdisjoint(recs[u]) for u in train_clicks)
        for recs in (recommendations, baseline)
    )
    assert model_hits > 1.15 * baseline_hits


def test_recommends_all_unseen_products_when_few_remain(spark, odd_shop):
    train_clicks, _ = get_clicked_products(odd_shop)
    all_products = set().union(*train_clicks.values())
    recommendations = collect_ranked_lists(
        queries.product_recommendations(spark, odd_shop)
    )
    assert {user: sorted(products) for user, products in recommendations.items()} == {
        user: sorted(all_products - seen)
        for user, seen in train_clicks.items()
        if all_products - seen
    }


@pytest.mark.parametrize("awkward", [False, True])
def test_user_segments_are_compact_with_exact_centroid_distances(
    spark, shop, odd_shop, awkward
):
    input_dir = odd_shop if awkward else shop
    clicks = pd.DataFrame(
        select(
            input_dir,
            "SELECT user_id, click_category_id FROM actions WHERE kind = 'click'",
        )
    )
    counts = pd.crosstab(clicks[0], clicks[1])
    users, totals, segments, distances = map(
        np.array, zip(*sorted(collect_rows(queries.user_segments(spark, input_dir))))
    )
    assert list(users) == list(counts.index) and list(totals) == list(
        counts.sum(axis=1)
    )
    assert set(segments) == set(range(8))
    vectors = counts.to_numpy() / totals[:, None]
    centroids = np.array(
        [vectors[segments == segment].mean(axis=0) for segment in range(8)]
    )
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(users)), segments]
    )
    assert (centroid_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (distances**2).sum() <= 0.85 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_forecast_beats_constant_baseline(spark, shop):
    baseline_sql = """
        SELECT area, count(*) / 144 FROM ad_clicks
        WHERE click_date BETWEEN '2024-01-22' AND '2024-01-27' AND received_at < '2024-01-28' GROUP BY area"""
    actuals_sql = "SELECT (area, hour(event_time)), count(*) FROM ad_clicks WHERE click_date = '2024-01-28' GROUP BY 1"
    hourly_clicks = dict(select(shop, actuals_sql))
    baseline = dict(select(shop, baseline_sql))
    rows = collect_rows(queries.ad_click_forecast(spark, shop))
    assert len(rows) == 24 * len(baseline)
    assert all(
        actual == hourly_clicks.get((area, start.hour), 0)
        for area, start, _, actual in rows
    )
    error = sum(abs(forecast - actual) for _, _, forecast, actual in rows)
    assert error < 0.8 * sum(
        abs(baseline[area] - actual) for area, _, _, actual in rows
    )


def test_similar_products_mostly_share_a_category(spark, shop):
    eligible_sql = """
        SELECT click_product_id, mode(click_category_id) FROM session_rows
        WHERE click_product_id <> -1 GROUP BY 1 HAVING count(*) >= 20"""
    category = dict(select(shop, eligible_sql))
    neighbors = collect_ranked_lists(queries.similar_products_learned(spark, shop))
    assert neighbors.keys() == category.keys()
    assert all(
        len(set(neighbor_ids) - {product}) == 5
        for product, neighbor_ids in neighbors.items()
    )
    assert (
        np.mean(
            [
                category[product] == category[neighbor]
                for product in neighbors
                for neighbor in neighbors[product]
            ]
        )
        > 0.7
    )


def test_crawler_session_has_highest_anomaly_score_and_is_dropped(spark, shop):
    action_counts = dict(
        select(shop, "SELECT session_id, count(*) FROM session_rows GROUP BY 1")
    )
    crawler_id = max(action_counts, key=action_counts.get)
    scores_df = queries.session_anomaly_scores(spark, shop)
    assert (
        dict(collect_rows(scores_df.select("session_id", "action_count")))
        == action_counts
    )
    assert max(
        collect_rows(scores_df.select("anomaly_score", "session_id", "is_suspect"))
    )[1:] == (crawler_id, True)
    assert scores_df.where("is_suspect").count() < 0.02 * len(action_counts)
    assert (
        anomalies.drop_suspect_sessions(load_actions(spark, shop), scores_df)
        .where(f"session_id = '{crawler_id}'")
        .isEmpty()
    )


def test_synthetic_click_bots_score_highest_regardless_of_held_out_labels(
    spark, tmp_path
):
    rng, lines = random.Random(6), list(BAD_LINES)
    for i in range(30):
        start_ms = MIDNIGHT_MS + rng.randrange(SECONDS_PER_DAY * 1000)
        lines += [
            f"{start_ms + click * 900} north a bot{i} 1"
            for click in range(rng.randint(20, 40))
        ]
        for _ in range(rng.randint(1, 25)):
            lines.append(
                f"{MIDNIGHT_MS + rng.randrange(6 * SECONDS_PER_DAY * 1000)} 南 a guest_{i} {rng.randint(1, 30)}"
            )
    blacklist = [{"user_id": f"bot{i}"} for i in range(30) if i % 10 > 2]
    input_dir = write_tables(
        tmp_path,
        ad_click_log=make_ad_records((line, 0) for line in lines),
        ad_blacklist=blacklist,
    )
    ranked = sorted(
        collect_rows(
            queries.click_fraud_model(spark, input_dir).select("score", "user_id")
        ),
        reverse=True,
    )
    assert [user.startswith("bot") for _, user in ranked] == [True] * 9 + [False] * 9


def test_forecast_reproduces_daily_seasonality_and_ignores_late_data(spark, tmp_path):
    def make_click(
        day: int, hour: int, area: str, arrival_day: int = 0
    ) -> tuple[str, int]:
        return (
            f"{MIDNIGHT_MS + (day * SECONDS_PER_DAY + hour * 3600) * 1000} {area} a 1 1",
            MIDNIGHT_MS + arrival_day * SECONDS_PER_DAY * 1000,
        )

    messages = [
        make_click(day, hour, "南") for day in range(6) for hour in (9, 9, 20)
    ] + [(line, 0) for line in BAD_LINES]
    messages += [
        make_click(5, 3, "南", arrival_day=6),
        make_click(-1, 3, "南"),
        make_click(6, 9, "南"),
        make_click(6, 9, "new"),
    ]
    result_df = queries.ad_click_forecast(
        spark, write_tables(tmp_path, ad_click_log=make_ad_records(messages))
    )
    expected = {9: (2.0, 1), 20: (1.0, 0)}
    assert_rows_equal(
        result_df,
        [
            ("南", parse_utc(f"2024-01-28 {hour:02}:00"), *expected.get(hour, (0.0, 0)))
            for hour in range(24)
        ],
    )


def test_co_viewed_products_are_mutual_nearest_neighbors(spark, tmp_path):
    rng = random.Random(8)
    actions = [
        make_action(f"s{n}", 1, time, product=n % 3 + 3 * rng.randrange(6))
        for n in range(60)
        for time in range(20)
    ]
    actions += [make_action("alone", 1, 0, product=99)] * 20 + [
        make_action("rare", 1, 0, product=98)
    ] * 19
    actions += [
        make_action(None, 1, 0, product=98),
        *(make_action("rare", 1, time, product=98) for time in BAD_TIMES),
    ]
    neighbors = collect_ranked_lists(
        queries.similar_products_learned(
            spark, write_tables(tmp_path, user_visit_action=actions)
        )
    )
    assert len(neighbors.pop(99)) == 5
    assert {p: set(neighbor_ids) for p, neighbor_ids in neighbors.items()} == {
        p: set(range(p % 3, 18, 3)) - {p} for p in range(18)
    }


def test_fast_fixed_interval_bot_is_most_anomalous_in_edge_case_data(spark, tmp_path):
    actions = odd_tables()["user_visit_action"] + [
        make_action("script", second * 3 % 7 + 1, second) for second in range(2000)
    ]
    scores_df = queries.session_anomaly_scores(
        spark, write_tables(tmp_path, user_visit_action=actions)
    )
    ranked = sorted(
        collect_rows(scores_df.select("anomaly_score", "session_id", "is_suspect"))
    )
    assert ranked[-1][1:] == ("script", True) and all(
        math.isfinite(score) and score >= 0 for score, _, _ in ranked
    )


def test_top_categories_exclude_bot_clicks(spark, tmp_path):
    actions = odd_tables()["user_visit_action"] + [
        make_action("script", 1, second, click=999) for second in range(2000)
    ]
    actions += [make_action(None, 1, None, click=888)] * 500
    top_df = queries.category_top10_without_crawlers(
        spark, write_tables(tmp_path, user_visit_action=actions)
    )
    ranks = dict(collect_rows(top_df.select("category_id", "rank")))
    assert len(ranks) == 10 and ranks["888"] == 1 and "999" not in ranks


def test_nearest_product_search_has_high_recall(spark, data_dir):
    vectors_df = product_vectors.learn_vectors(
        load_actions(spark, str(data_dir / "sf0.1"))
    )
    ids, points = map(np.array, zip(*collect_rows(vectors_df)))
    exact_neighbors = ids[np.argsort(2 * np.eye(len(ids)) - points @ points.T)[:, :5]]
    neighbors = collect_ranked_lists(product_vectors.find_nearest_products(vectors_df))
    assert (
        np.mean(
            [
                np.isin(nearest, neighbors[product])
                for product, nearest in zip(ids, exact_neighbors)
            ]
        )
        >= 0.9
    )


def test_user_segments_separate_cohorts_with_high_category_cardinality(spark, tmp_path):
    """Two user cohorts click uniformly across disjoint sets of 700 categories each."""
    actions = [
        make_action("s", 1, 0, user=user, click=user % 2 * 700 + offset)
        for user in range(10)
        for offset in range(700)
    ]
    rows = collect_rows(
        queries.user_segments(spark, write_tables(tmp_path, user_visit_action=actions))
    )
    assert (
        len({(user % 2, segment) for user, _, segment, _ in rows})
        == len({row[2] for row in rows})
        == 2
    )
    assert max(distance for *_, distance in rows) < 1e-6
