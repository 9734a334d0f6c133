"""Tests that streaming results are independent of micro-batch boundaries and job restarts."""

from collections import Counter

import pytest

from shoptrail.params import InvalidParameters
from shoptrail.plans.queries import ad_area_ranking_json
from shoptrail.sinks import layout
from shoptrail.sources.streams import stream_table, parse_kafka_messages
from shoptrail.sources.tables import read_table
from shoptrail.streaming import queries
from shoptrail.streaming.audience import AudienceCounts
from shoptrail.streaming.bans import BanFeedback, OffenderWatch
from shoptrail.streaming.landing import ClickDeduplication, ClickLanding
from shoptrail.streaming.places import (
    AreaRanking,
    AreaReach,
    PlaceCounters,
    PlaceTotals,
    RankingAfterBans,
)
from shoptrail.streaming.popularity import HotProducts
from shoptrail.streaming.trends import ClickTrend, DailyClose
from tests.feeds import MIDNIGHT_MS, Feed
from tests.odd_shop import odd_tables
from tests.support import (
    make_action,
    make_ad_records,
    assert_matches_sql_definition,
    assert_rows_equal,
    write_stream_file,
    collect_rows,
    select,
    parse_utc,
)

pytestmark = pytest.mark.side_by_side

# Three micro-batches of log lines; the last line is intentionally malformed.
BATCHES = [
    ["1556582401000 N bj 1 1", "1556582402000 N bj 1 1", "1556582412000 N tj 2 1"],
    [
        "1556582413000 N bj 1 1",
        "1556582414000 N bj 1 1",
        "1556582415000 N bj 2 2",
        "1556582421000 E sh 2 3 extra",
    ],
    ["1556582422000 N bj 1 3", "1556582423000 N tj 3 4", "oops N bj"],
]


@pytest.fixture(scope="module", autouse=True)
def pruned_lookups():
    """Force lookups on the small test tables to use the same page pruning as large tables."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layout, "UNPRUNED_BYTES", -1)
        yield


def test_ban_job_outputs_are_consistent_after_restarts(spark, tmp_path, odd_shop):
    job = Feed(spark, tmp_path).run_roughly(
        RankingAfterBans, "ad_blacklist", "ad_user_counters", in_arrival_order=True
    )
    assert_matches_sql_definition(
        job.blacklist.read(), queries.ad_blacklist_feedback, odd_shop
    )
    assert_matches_sql_definition(
        job.user_counters(), queries.ad_feedback_counts, odd_shop
    )
    assert_matches_sql_definition(
        job.result(), queries.ad_area_ranking_after_bans, odd_shop
    )
    geo_counts_sql = "SELECT click_date, area, city, ad_id, count(*) FROM accepted_clicks GROUP BY ALL"
    assert_rows_equal(job.place_counts.read(), select(odd_shop, geo_counts_sql))


def test_rankings_are_replaced_and_published(spark, tmp_path, odd_shop):
    job = Feed(spark, tmp_path).run_roughly(AreaRanking)
    assert_matches_sql_definition(job.result(), queries.ad_area_top3, odd_shop)
    assert_matches_sql_definition(
        job.sink.read().toDF("store_key", "area", "ads_json"),
        ad_area_ranking_json,
        odd_shop,
    )


def test_each_record_is_ingested_or_quarantined_exactly_once(spark, tmp_path, odd_shop):
    job = Feed(spark, tmp_path).run_roughly(ClickLanding, stop_in_quarantine=True)
    assert_matches_sql_definition(job.result(), queries.ad_clicks_parsed, odd_shop)
    rejected_sql = "SELECT record_id, received_at, line, reason FROM ad_records WHERE reason IS NOT NULL"
    assert_rows_equal(job.quarantine.read(), select(odd_shop, rejected_sql))


def test_daily_close_stores_late_clicks_separately(spark, tmp_path, odd_shop):
    job = Feed(spark, tmp_path).run_roughly(DailyClose, in_arrival_order=True)
    assert_matches_sql_definition(job.result(), queries.ad_daily_close, odd_shop)
    late_clicks_sql = "SELECT record_id FROM ad_clicks WHERE received_at >= click_date + INTERVAL 25 HOUR"
    assert_rows_equal(
        job.late_clicks.read().select("record_id"), select(odd_shop, late_clicks_sql)
    )


def test_audience_counts_are_correct_after_restarts(spark, tmp_path, odd_shop):
    job = Feed(spark, tmp_path).run_roughly(
        AudienceCounts, users=read_table(spark, odd_shop, "user_info")
    )
    assert_matches_sql_definition(job.result(), queries.ad_audience_counts, odd_shop)


def test_full_log_replay_is_deduplicated(spark, tmp_path, odd_shop):
    feed = Feed(spark, tmp_path)
    feed.run_roughly(ClickDeduplication)
    feed.add("ad_click_log", odd_tables()["ad_click_log"])
    distinct_clicks = select(
        odd_shop,
        "SELECT DISTINCT event_time, area, city, user_id, ad_id FROM ad_clicks",
    )
    assert_rows_equal(
        feed.run(ClickDeduplication(spark, feed.state)).drop("record_id"),
        distinct_clicks,
    )


def test_ban_sql_definition_matches_sequential_slot_simulation(odd_shop):
    tables = odd_tables()
    initial_counts = {
        row["counter_field"]: row["stored_count"] for row in tables["ad_user_counters"]
    }
    ban_slot_by_user = {row["user_id"]: -1 for row in tables["ad_blacklist"]}
    counters = {}
    clicks_sql = "SELECT epoch_us(received_at) // 5000000 AS slot, click_date, user_id, ad_id FROM ad_clicks"
    for slot, day, user_id, ad_id in sorted(select(odd_shop, clicks_sql)):
        if ban_slot_by_user.get(user_id, slot) == slot:
            counters[day, user_id, ad_id] = (
                counters.get(
                    (day, user_id, ad_id),
                    initial_counts.get(f"{day}_{user_id}_{ad_id}", 0),
                )
                + 1
            )
            if counters[day, user_id, ad_id] >= 100:
                ban_slot_by_user[user_id] = slot
    assert dict(select(odd_shop, "SELECT * FROM new_bans")) == {
        u: slot for u, slot in ban_slot_by_user.items() if slot >= 0
    }
    final_counts_sql = "SELECT (click_date, user_id, ad_id), min(opening) + count(*) FROM accepted_clicks GROUP BY ALL"
    assert dict(select(odd_shop, final_counts_sql)) == counters


def test_ban_drops_clicks_only_in_later_slots(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    feed.add_lines(*BATCHES)
    job = BanFeedback(spark, feed.state, threshold=3)
    assert_rows_equal(feed.run(job), [("1", parse_utc("2019-04-30 00:00:05"))])
    counters_df = job.counters.read().select("user_id", "ad_id", "click_count")
    assert_rows_equal(
        counters_df,
        [("1", "1", 4), ("2", "1", 1), ("2", "2", 1), ("2", "3", 1), ("3", "4", 1)],
    )


def test_slot_spanning_two_batches_is_fully_counted(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    for arrival_offset_ms in (1000, 4999, 5000):
        feed.add(
            "ad_click_log",
            make_ad_records(
                [(f"{MIDNIGHT_MS} N bj 1 1", MIDNIGHT_MS + arrival_offset_ms)]
            ),
        )
    job = BanFeedback(spark, feed.state, threshold=1)
    feed.run(job)
    assert_rows_equal(job.counters.read().select("click_count"), [(2,)])


def test_trend_window_lists_buckets_newest_first(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    feed.add_lines([line for lines in BATCHES for line in lines])
    job = ClickTrend(spark, feed.state)
    feed.run(job)
    for window_end, num_buckets in [("00:00:30", 3), ("00:01:10", 2)]:
        actual = collect_rows(
            job.window_ending(parse_utc(f"2019-04-30 {window_end}")).select(
                "label", "click_count"
            )
        )
        assert actual == [("00:20", 3), ("00:10", 4), ("00:00", 2)][:num_buckets]


def test_multi_file_table_is_replayed_in_size_limited_batches(spark, tmp_path):
    for lines in BATCHES:
        write_stream_file(
            tmp_path / "ad_click_log.parquet",
            "ad_click_log",
            make_ad_records((line, 0) for line in lines),
        )
    job = PlaceCounters(spark, str(tmp_path / "state"))
    counters_df = job.catch_up(
        stream_table(spark, str(tmp_path), "ad_click_log", bytes_per_batch=1)
    )
    assert (
        job.counters.last_batch() == 2
        and sum(count for _, count in collect_rows(counters_df)) == 9
    )


def test_only_per_user_state_uses_rocksdb(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    feed.add_lines(BATCHES[0])
    assert_rows_equal(
        feed.run(OffenderWatch(spark, feed.state, threshold=1)), [("1", False, 2)]
    )
    assert "RocksDB" in (feed.root / "state/checkpoints/main/offsets/0").read_text()
    feed.run(PlaceTotals(spark, str(tmp_path / "small")))
    assert "RocksDB" not in (tmp_path / "small/checkpoints/main/offsets/0").read_text()


def test_trend_with_custom_durations(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    feed.add_lines(*BATCHES)
    trend_df = feed.run(ClickTrend(spark, feed.state, window=30, slide=20, bucket=10))
    first_end = parse_utc("2019-04-30 00:00:20")
    second_end = parse_utc("2019-04-30 00:00:40")
    expected = [
        (first_end, "00:10", 4, 1),
        (first_end, "00:00", 2, 2),
        (second_end, "00:20", 3, 1),
        (second_end, "00:10", 4, 2),
    ]
    assert_rows_equal(trend_df.drop("bucket_start"), expected)
    with pytest.raises(InvalidParameters):
        ClickTrend(spark, feed.state, window=60, slide=15, bucket=10)


def test_clicks_beyond_max_lateness_are_dropped(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    batches = [[f"{MIDNIGHT_MS + day * 86_400_000} N bj 1 1"] for day in (0, 5, 5, 0)]
    feed.add_lines(*batches)
    totals_df = feed.run(PlaceTotals(spark, feed.state, max_lateness="1 day"))
    assert_rows_equal(
        totals_df.selectExpr("string(click_date)", "click_count"),
        [("2019-04-30", 1), ("2019-05-05", 2)],
    )


def test_running_job_processes_new_files(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    feed.add_lines(BATCHES[0])
    job = PlaceCounters(spark, feed.state)
    active_queries = job.start(feed.source_for(job), interval="1 second")
    try:
        feed.add_lines(BATCHES[1])
        for query in active_queries:
            query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    assert dict(collect_rows(job.result()))["2019-04-30_N_bj_1"] == 4


def test_reach_is_exact_at_low_cardinality(spark, odd_shop):
    exact_sql = "SELECT click_date, area, ad_id, count(*), count(DISTINCT user_id) FROM ad_clicks GROUP BY ALL"
    assert_rows_equal(
        queries.ad_reach_approx(spark, odd_shop), select(odd_shop, exact_sql)
    )


def test_hot_product_counts_are_exact_within_sketch_capacity(spark, odd_shop):
    exact_sql = """
        SELECT click_product_id, count(*), sum(count(*)) OVER ()
        FROM actions WHERE click_product_id <> -1 GROUP BY 1"""
    assert_rows_equal(
        queries.hot_products_approx(spark, odd_shop), select(odd_shop, exact_sql)
    )


def test_reach_merges_sketches_across_restarts(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    for first_user_id in (0, 10_000):
        click_lines = [
            f"{MIDNIGHT_MS} N bj u{user_id} 1"
            for user_id in range(first_user_id, first_user_id + 20_000)
        ]
        feed.add_lines([*click_lines, f"{MIDNIGHT_MS} N bj u 2"])
        reach_df = feed.run(AreaReach(spark, feed.state))
    (_, click_count, approx_users), low_reach_row = sorted(
        collect_rows(reach_df.select("ad_id", "click_count", "approx_users"))
    )
    assert (click_count, approx_users) == (40_000, pytest.approx(30_000, rel=0.05))
    assert low_reach_row == ("2", 2, 1)


def test_hot_product_error_bounds_hold_beyond_sketch_capacity(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    batches = [
        [1] * 60 + [2] * 3 + [3] * 25 + list(range(100, 300)) * 2,
        [2] * 2 + list(range(300, 500)) * 2,
        [1] * 15 + [2] * 70 + [4] * 30 + list(range(500, 700)) * 2,
    ]
    for product_ids in batches:
        feed.add(
            "user_visit_action",
            [
                make_action(None, 1, None, product=product_id)
                for product_id in [*product_ids, -1]
            ],
        )
        job = HotProducts(spark, feed.state, min_share=0.05)
        hot_products = collect_rows(feed.run(job))
        assert len(job.summary.read().first().counters) <= job.capacity
    exact_counts = Counter(
        product_id for product_ids in batches for product_id in product_ids
    )
    assert {product_id for product_id, _, _ in hot_products} == {1, 2}
    for product_id, estimate, total in hot_products:
        assert total == exact_counts.total()
        assert abs(estimate - exact_counts[product_id]) <= 0.0125 * total


def test_parses_kafka_messages_into_records(spark):
    received_at = parse_utc("2024-01-01")
    # The second value is intentionally invalid UTF-8.
    messages = [
        (b"1 a b c d", 0, 7, received_at),
        (b"\xff", 1, 7, received_at),
        (None, 1, 8, received_at),
    ]
    schema = "value binary, partition int, offset long, timestamp timestamp"
    records_df = parse_kafka_messages(spark.createDataFrame(messages, schema))
    assert_rows_equal(
        records_df,
        [
            (7, received_at, "1 a b c d"),
            (2**48 + 7, received_at, "�"),
            (2**48 + 8, received_at, None),
        ],
    )
