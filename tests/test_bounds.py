"""Boundary tests for query time windows and thresholds, with hand-computed expected results."""

from datetime import date

import pytest

from shoptrail.plans import queries
from tests.support import (
    make_action,
    make_ad_records,
    assert_rows_equal,
    parse_utc,
    write_tables,
)

pytestmark = pytest.mark.side_by_side

HOUR, DAY = 3600, 86400
# Base timestamp for action time offsets, in epoch milliseconds.
START_MS = int(parse_utc("2024-01-10").timestamp() * 1000)


def make_ad_click_log(*clicks: tuple[int, object, object]) -> list[dict]:
    """Build ad click records with increasing IDs from (milliseconds after ``START_MS``, user, ad) tuples."""
    return make_ad_records(
        (f"{START_MS + offset_ms} north a {user} {ad}", 0)
        for offset_ms, user, ad in clicks
    )


def test_attributes_order_to_last_click_within_24_hour_lookback(spark, tmp_path):
    clicks = make_ad_click_log(
        (-DAY * 1000, 1, "a_day_before"),
        (1, 1, "after"),
        (-DAY * 1000 - 1, 2, "too_early"),
        (0, "02", "other_user"),
        (0, 3, "tie_lost"),
        (0, 3, "tie_won"),
    )
    orders = [make_action("s", 1, 0, order="1", user=user) for user in (1, 2, 3, 3)]
    result_df = queries.ad_order_attribution(
        spark, write_tables(tmp_path, ad_click_log=clicks, user_visit_action=orders)
    )
    ads_without_orders = [
        (ad, 1, 0, 0) for ad in ("after", "too_early", "other_user", "tie_lost")
    ]
    assert_rows_equal(
        result_df,
        [("a_day_before", 1, 1, 1), ("tie_won", 1, 2, 1), *ads_without_orders],
    )


def test_attributes_click_to_latest_strictly_earlier_search(spark, tmp_path):
    searches = [(0, " Red\tLAMP "), (10, "sofa"), (10, "chair"), (15, "  ")]
    actions = [
        make_action("s", 1, time, search_keyword=keyword) for time, keyword in searches
    ]
    actions += [
        make_action("s", 1, time, click=category)
        for time, category in [(0, 1), (10, 2), (11, 10), (20, 9)]
    ]
    actions.append(make_action("other", 1, 30, click=10))
    result_df = queries.search_click_through(
        spark, write_tables(tmp_path, user_visit_action=actions)
    )
    assert_rows_equal(
        result_df, [("red lamp", 1, 1, 2), ("chair", 1, 2, 9), ("sofa", 1, 0, None)]
    )


def test_concurrent_sessions_use_inclusive_start_and_end_times(spark, tmp_path):
    spans = {
        "long": (10, 2 * HOUR),
        "touches": (0, 10),
        "misses": (2 * HOUR + 1,),
        "late": (4 * HOUR,),
    }
    actions = [
        make_action(session, 1, time)
        for session, times in spans.items()
        for time in times
    ]
    result_df = queries.concurrent_sessions(
        spark, write_tables(tmp_path, user_visit_action=actions)
    )
    hourly_counts = {0: (2, 2, 2), 1: (1, 0, 1), 2: (2, 1, 1), 4: (1, 1, 1)}
    assert_rows_equal(
        result_df,
        [
            (parse_utc(f"2024-01-10 0{hour}:00"), *counts)
            for hour, counts in hourly_counts.items()
        ],
    )


def test_rank_uses_seven_day_window_and_previous_rank_requires_prior_day(
    spark, tmp_path
):
    clicks = [(0, 9), (0, 9), (6, 10), (6, 10), (7, 3), (7, 3), (7, 3)]
    actions = [
        make_action("s", 1, day * DAY, click=category) for day, category in clicks
    ]
    result_df = queries.category_rank_movement(
        spark, write_tables(tmp_path, user_visit_action=actions)
    )
    expected = [
        (10, "9", 1, 2, 2, None),
        (16, "10", 1, 2, 2, None),
        (16, "9", 2, 2, 0, None),
    ]
    expected += [(17, "3", 1, 3, 3, None), (17, "10", 2, 2, 0, 1)]
    assert_rows_equal(
        result_df, [(date(2024, 1, day), *rest) for day, *rest in expected]
    )


def test_spike_requires_ten_clicks_and_five_times_trailing_hour_mean(spark, tmp_path):
    prior_clicks = {"just": (60, 120), "not_quite": (60, 121), "forgotten": (61, 121)}
    clicks = [
        (-minutes * 60_000, 1, ad)
        for ad, (minutes, count) in prior_clicks.items()
        for _ in range(count)
    ]
    clicks += [(59_999 * (n % 2), n % 3, ad) for ad in prior_clicks for n in range(10)]
    clicks += [(0, 1, "nine")] * 9 + [(60_000, 1, "nine")]
    result_df = queries.ad_click_spikes(
        spark, write_tables(tmp_path, ad_click_log=make_ad_click_log(*clicks))
    )
    expected = [
        ("just", "09 23:00", 120, 0, 1),
        ("not_quite", "09 23:00", 121, 0, 1),
        ("just", "10 00:00", 10, 120, 3),
    ]
    expected += [
        ("forgotten", "09 22:59", 121, 0, 1),
        ("forgotten", "10 00:00", 10, 0, 3),
    ]
    assert_rows_equal(
        result_df,
        [
            (ad, parse_utc(f"2024-01-{minute}"), *counts)
            for ad, minute, *counts in expected
        ],
    )


def test_rolling_window_excludes_clicks_exactly_24_hours_old(spark, tmp_path):
    noon_ms = 12 * HOUR * 1000
    end_offsets_ms = {"inside": DAY * 1000 - 1, "outside": DAY * 1000}
    clicks = [
        (noon_ms + offset, user, 1)
        for user, end in end_offsets_ms.items()
        for offset in [0] * 60 + [end] * 40
    ]
    result_df = queries.ad_rolling_offenders(
        spark, write_tables(tmp_path, ad_click_log=make_ad_click_log(*clicks))
    )
    assert_rows_equal(
        result_df, [("inside", "1", 100, parse_utc("2024-01-11 11:59:59.999"), 60)]
    )
