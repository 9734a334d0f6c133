"""Tests for ban expiry, late-arriving clicks, shared blacklists and streaming updates to the key-value store."""

import json
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.jobs.counter_archive import CounterArchive
from shoptrail.jobs.queries import ad_counter_archive
from shoptrail.plans.store_layout import (
    GEO_COUNTERS_KEY,
    USER_COUNTERS_KEY,
    build_blacklist_entries,
    build_snapshot_entries,
)
from shoptrail.sinks.key_value import ClientSink, TableSink
from shoptrail.sources.streams import replay_by_arrival
from shoptrail.sources.tables import read_table
from shoptrail.streaming import queries
from shoptrail.streaming.ban_expiry import ExpiringBans
from shoptrail.streaming.bans import AccountedBans, BanFeedback, OffenderWatch
from shoptrail.streaming.base import await_all
from shoptrail.streaming.monitor import StreamMonitor
from shoptrail.streaming.places import LiveStore, PlaceCounters, PlaceTotals
from tests.feeds import MIDNIGHT_MS, Feed
from tests.odd_shop import odd_tables
from tests.support import (
    make_ad_records,
    assert_matches_sql_definition,
    assert_rows_equal,
    create_dataframe,
    collect_rows,
    select,
    table,
    parse_utc,
)

pytestmark = pytest.mark.side_by_side

SNAPSHOT_TABLES = ("ad_blacklist", "ad_user_counters", "ad_geo_counters")


def timestamp_at(offset_seconds: int):
    return parse_utc("2019-04-30") + timedelta(seconds=offset_seconds)


def clicks(user: str, *arrival_seconds: int) -> list[dict]:
    return make_ad_records(
        (f"{MIDNIGHT_MS} N bj {user} 1", MIDNIGHT_MS + second * 1000)
        for second in arrival_seconds
    )


def create_initial_state(spark, banned_users: list, counters: list[tuple]):
    return (
        spark.createDataFrame([(user,) for user in banned_users], "user_id string"),
        spark.createDataFrame(counters, "counter_field string, stored_count bigint"),
    )


def count_batch_reads(feed: Feed, job, records: list[dict]) -> float:
    """Return how many times ``job`` scans a micro-batch of ``records``. ``numInputRows`` counts a row once per scan."""
    feed.add("ad_click_log", records)
    (query,) = job.start(feed.source_for(job), interval=None)
    await_all([query])
    return sum(progress.numInputRows for progress in query.recentProgress) / len(
        records
    )


def create_key_value_store(kind: str, spark, store_dir: Path, writer: str = "main"):
    if kind == "table":
        return TableSink(spark, str(store_dir), writer)

    class FakeRedisClient:
        """File-backed fake Redis client. Clients using the same directory share a write journal."""

        def __init__(self):
            self.journal = open(store_dir / "journal", "a", buffering=1)
            self.replies = []
            journal_records = map(
                json.loads, (store_dir / "journal").read_text().splitlines()
            )
            self.entries = {
                (key, field): value for key, field, value in journal_records
            }

        def pipeline(self, transaction):
            self.replies = []
            return self

        def hset(self, key, field, value):
            self.replies.append(
                self.journal.write(json.dumps([key, field, value]) + "\n")
            )

        def sadd(self, key, member):
            self.hset(key, member, "member")

        def hdel(self, key, field):
            self.hset(key, field, None)

        def sismember(self, key, member):
            self.replies.append(self.entries.get((key, member)))

        def hscan_iter(self, hash_key, count):
            return [
                (field, value)
                for (key, field), value in self.entries.items()
                if key == hash_key and value
            ] * 2

        def execute(self):
            return self.replies

        def close(self):
            self.journal.close()

    return ClientSink(FakeRedisClient, connections=1)


def test_replays_stored_log_in_multiple_batches_in_arrival_order(
    spark, tmp_path, odd_shop
):
    job = BanFeedback(spark, str(tmp_path))
    job.open(*(read_table(spark, odd_shop, name) for name in SNAPSHOT_TABLES[:2]))
    for _, stream in replay_by_arrival(
        read_table(spark, odd_shop, "ad_click_log"), [0], bytes_per_batch=15_000
    ):
        job.catch_up(stream)
    assert job.counters.last_batch() >= 2
    assert_matches_sql_definition(job.result(), queries.ad_blacklist_feedback, odd_shop)
    assert_matches_sql_definition(
        job.user_counters(), queries.ad_feedback_counts, odd_shop
    )


def test_late_click_affecting_ban_time_raises_unless_accept_late(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    for records in (
        clicks("bot", 10, 10, 10) + clicks("human", 10),
        clicks("human", 0),
        clicks("bot", 0, 0, 0),
    ):
        feed.add("ad_click_log", records)
    strict_job = BanFeedback(spark, feed.state, threshold=3)
    with pytest.raises(StreamingQueryException, match="order of arrival"):
        feed.run(strict_job)
    assert_rows_equal(
        strict_job.user_counters().select("user_id", "click_count"),
        [("bot", 3), ("human", 2)],
    )
    assert_rows_equal(
        feed.run(BanFeedback(spark, feed.state, threshold=3, accept_late=True)),
        [("bot", timestamp_at(10))],
    )


@pytest.mark.parametrize("kind", ["table", "client"])
def test_external_ban_is_enforced_from_next_batch(spark, tmp_path, kind):
    feed = Feed(spark, tmp_path)
    external_writer = create_key_value_store(kind, spark, tmp_path, "outside")
    job = AccountedBans(
        spark,
        feed.state,
        threshold=3,
        sink=create_key_value_store(kind, spark, tmp_path),
    )
    feed.add("ad_click_log", clicks("bot", 0, 0, 0) + clicks("reported", 0))
    feed.run(job)
    entries_df = build_blacklist_entries(
        table(spark, "user_id", [("bot",), ("reported",)])
    )
    assert_rows_equal(external_writer.members_among(entries_df), [("blacklist", "bot")])
    external_writer.put(entries_df)
    feed.add(
        "ad_click_log",
        clicks("bot", 5) + clicks("reported", 5, 5, 5) + clicks("human", 5),
    )
    assert_rows_equal(
        feed.run(job),
        [("bot", "job", timestamp_at(0), 3, 1), ("reported", "outside", None, 1, 3)],
    )


def test_ban_accounting_adds_no_extra_batch_scans(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    job = AccountedBans(
        spark, feed.state, threshold=2, sink=TableSink(spark, str(tmp_path / "store"))
    )
    assert (
        count_batch_reads(feed, job, clicks("bot", 0, 5, 10) + clicks("human", 5)) == 2
    )
    assert (
        count_batch_reads(feed, job, clicks("bot", 15) + clicks("human", 15, 20)) == 2
    )
    assert_rows_equal(
        job.result(),
        [
            ("bot", "job", timestamp_at(5), 2, 2),
            ("human", "job", timestamp_at(15), 2, 1),
        ],
    )


def test_ban_accounting_aggregates_across_ads_with_null_lines_and_duplicates(
    spark, tmp_path
):
    feed = Feed(spark, tmp_path)
    job = AccountedBans(spark, feed.state, threshold=10)
    job.open(
        *create_initial_state(
            spark, [None, "old", "twice", "twice"], [("2019-04-30_human_1", 1)] * 2
        )
    )
    lines = [
        f"{MIDNIGHT_MS} N bj {user} {ad}"
        for user in ("human", "old", "twice")
        for ad in (1, 1, 2)
    ]
    feed.add_lines([None, *lines], [None])
    feed.run(job)
    # Dropped clicks are counted once per blacklist entry, so a duplicate entry doubles the count.
    assert_rows_equal(
        job.accounts.read(), [("human", 3, 0), ("old", 0, 3), ("twice", 0, 6)]
    )


def test_final_store_state_is_unaffected_by_restarts(spark, tmp_path, odd_shop):
    store = TableSink(spark, str(tmp_path / "store"))
    store.put(
        build_snapshot_entries(
            *(read_table(spark, odd_shop, name) for name in SNAPSHOT_TABLES)
        )
    )
    Feed(spark, tmp_path).run_roughly(
        LiveStore, *SNAPSHOT_TABLES, in_arrival_order=True, sink=store
    )
    assert_matches_sql_definition(store.read(), queries.ad_live_store, odd_shop)


def test_store_updater_scans_batch_once_for_clicks_and_once_for_quarantine(
    spark, tmp_path
):
    feed = Feed(spark, tmp_path)
    job = LiveStore(
        spark, feed.state, TableSink(spark, str(tmp_path / "store")), threshold=2
    )
    assert (
        count_batch_reads(feed, job, clicks("bot", 0, 5, 10) + clicks("human", 5)) == 2
    )
    assert_rows_equal(
        job.places.read().select("counter_field", "stored_count"),
        [("2019-04-30_N_bj_1", 4)],
    )


def test_initial_counters_handle_colliding_duplicate_and_null_fields(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    store = TableSink(spark, str(tmp_path / "store"))
    job = LiveStore(spark, feed.state, store, threshold=10)
    initial_counts = [
        ("a_b_c", 9),
        ("_南__", 4),
        ("twice_1", 2),
        ("twice_1", 2),
        ("blank_1", None),
    ]
    # The malformed fields and lines are synthetic test data.
    fields = [(f"2019-04-30_{ids}", count) for ids, count in initial_counts] + [
        (None, 9),
        ("2019-04-30-blank_1", 9),
    ]
    job.open(*create_initial_state(spark, [None, "old", "old"], fields))
    user_ad_pairs = ("a_b c", "a b_c", "_南 _", "twice 1", "blank 1", "old 1")
    feed.add_lines(
        [None, "", *(f"{MIDNIGHT_MS} N bj {pair}" for pair in user_ad_pairs)], [None]
    )
    assert_rows_equal(
        feed.run(job).filter("banned_batch IS NOT NULL"),
        [("a", timestamp_at(0)), ("a_b", timestamp_at(0))],
    )
    counters_df = job.user_counters().select("user_id", "click_count")
    assert_rows_equal(
        counters_df, [("a", 10), ("a_b", 10), ("_南", 5), ("twice", 4), ("blank", 1)]
    )
    stored_df = store.fields([USER_COUNTERS_KEY]).selectExpr(
        "substr(store_field, 12) AS ids", "store_value"
    )
    assert_rows_equal(
        stored_df, [("a_b_c", "11"), ("_南__", "5"), ("twice_1", "6"), ("blank_1", "1")]
    )
    assert job.quarantine.read().count() == 3


@pytest.mark.parametrize(
    ("job_type", "settings", "entry"),
    [
        (PlaceCounters, {}, (GEO_COUNTERS_KEY, "2019-04-30_a_b_c_1", "2")),
        (PlaceTotals, {}, (GEO_COUNTERS_KEY, "2019-04-30_a_b_c_1", "2")),
        (OffenderWatch, {"threshold": 1}, ("blacklist", "u", None)),
    ],
)
def test_writes_updated_totals_and_offenders_to_store(
    spark, tmp_path, job_type, settings, entry
):
    feed = Feed(spark, tmp_path)
    store = TableSink(spark, str(tmp_path / "store"))
    feed.add_lines([f"{MIDNIGHT_MS} a_b c u 1"], [f"{MIDNIGHT_MS} a b_c u 1"])
    feed.run(job_type(spark, feed.state, sink=store, **settings))
    assert_rows_equal(store.read(), [entry])


def test_expiring_bans_match_sequential_reference_implementation(
    spark, tmp_path, odd_shop
):
    tables = odd_tables()
    epoch = parse_utc("1970-01-01")
    initial_counts = {
        row["counter_field"]: row["stored_count"] for row in tables["ad_user_counters"]
    }
    counters = Counter()
    bans = {
        row["user_id"]: [[None, parse_utc(queries.INITIAL_BAN_EXPIRY), 0]]
        for row in tables["ad_blacklist"]
    }
    clicks_sql = "SELECT epoch_us(received_at) // 5000000 * 5, click_date, user_id, ad_id FROM ad_clicks ORDER BY 1"
    for second, day, user, ad in select(odd_shop, clicks_sql):
        slot = epoch + timedelta(seconds=second)
        last_ban = bans.get(user, [None])[-1]
        if last_ban and last_ban[0] != slot < last_ban[1]:
            last_ban[2] += 1
            continue
        counters[day, user, ad] += 1
        if initial_counts.get(f"{day}_{user}_{ad}", 0) + counters[
            day, user, ad
        ] >= 100 and not (last_ban and last_ban[0] == slot):
            bans.setdefault(user, []).append([slot, slot + timedelta(days=2), 0])
    expected = [(user, *ban) for user, user_bans in bans.items() for ban in user_bans]
    assert_rows_equal(queries.ad_ban_expiry(spark, odd_shop), expected)
    settings = {"in_arrival_order": True, "opening_expiry": queries.INITIAL_BAN_EXPIRY}
    assert_rows_equal(
        Feed(spark, tmp_path)
        .run_roughly(ExpiringBans, *SNAPSHOT_TABLES[:2], **settings)
        .result(),
        expected,
    )


def test_ban_expires_on_time_and_repeat_offender_is_banned_again(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    job = ExpiringBans(spark, feed.state, threshold=2, ban_seconds=20)
    feed.add(
        "ad_click_log",
        clicks("bot", 0, 5, 9, 10, 24, 25, 29, 30) + clicks("once", 20, 20),
    )
    first_ban = ("bot", timestamp_at(5), timestamp_at(25))
    second_ban = ("bot", timestamp_at(25), timestamp_at(45))
    other_user_ban = ("once", timestamp_at(20), timestamp_at(40))
    assert_rows_equal(
        feed.run(job), [(*first_ban, 2), (*second_ban, 1), (*other_user_ban, 0)]
    )
    assert_rows_equal(job.blacklist.read(), [second_ban, other_user_ban])
    feed.add(
        "ad_click_log", make_ad_records([("corrupt on purpose", MIDNIGHT_MS + 44_000)])
    )
    feed.run(job)
    assert_rows_equal(job.blacklist.read(), [second_ban])


def test_expiring_bans_skip_counters_below_threshold_without_extra_batch_scans(
    spark, tmp_path
):
    checked_users = set()

    class ExpiringBansSpy(ExpiringBans):
        def offences(self, slots):
            checked_users.update(collect_rows(slots.select("user_id")))
            return super().offences(slots)

    feed = Feed(spark, tmp_path)
    job = ExpiringBansSpy(spark, feed.state, threshold=2, ban_seconds=20)
    assert (
        count_batch_reads(feed, job, clicks("bot", 0, 5, 10, 25) + clicks("human", 5))
        == 2
    )
    assert checked_users == {("bot",)}
    assert_rows_equal(
        job.result(),
        [
            ("bot", timestamp_at(5), timestamp_at(25), 1),
            ("bot", timestamp_at(25), timestamp_at(45), 0),
        ],
    )


def test_late_click_affecting_expiring_ban_time_raises_unless_accept_late(
    spark, tmp_path
):
    feed = Feed(spark, tmp_path)
    settings = {"threshold": 2, "ban_seconds": 20}
    feed.add("ad_click_log", clicks("late", 10) + clicks("slow", 0))
    feed.add(
        "ad_click_log", clicks("late", 5) + clicks("slow", 5) + clicks("prompt", 10, 10)
    )
    with pytest.raises(StreamingQueryException, match="order of arrival"):
        feed.run(ExpiringBans(spark, feed.state, **settings))
    bans_df = feed.run(ExpiringBans(spark, feed.state, accept_late=True, **settings))
    assert_rows_equal(
        bans_df,
        [
            ("late", timestamp_at(10), timestamp_at(30), 0),
            ("slow", timestamp_at(5), timestamp_at(25), 0),
            ("prompt", timestamp_at(10), timestamp_at(30), 0),
        ],
    )


def test_expiring_bans_handle_nulls_and_duplicates_and_advance_time_on_dropped_clicks(
    spark, tmp_path
):
    feed = Feed(spark, tmp_path)
    job = ExpiringBans(
        spark,
        feed.state,
        threshold=10,
        ban_seconds=60,
        opening_expiry="2019-04-30 00:00:20",
    )
    fields = [
        ("2019-04-30_twice_1", 0),
        ("2019-04-30_twice_1", 8),
        ("2019-04-30_blank_1", None),
        (None, 9),
    ]
    job.open(*create_initial_state(spark, [None, "old", "old"], fields))
    records = (
        clicks("twice", 0, 30)
        + clicks("blank", 0)
        + clicks("old", 0)
        + make_ad_records([(None, MIDNIGHT_MS)])
    )
    feed.add("ad_click_log", records)
    assert_rows_equal(
        feed.run(job),
        [
            (None, None, timestamp_at(20), 0),
            ("old", None, timestamp_at(20), 2),
            ("twice", timestamp_at(0), timestamp_at(60), 1),
        ],
    )
    assert_rows_equal(
        job.blacklist.read(), [("twice", timestamp_at(0), timestamp_at(60))]
    )
    assert_rows_equal(
        job.user_counters().select("user_id", "click_count"),
        [("twice", 10), ("blank", 1)],
    )


def test_monitor_displays_every_batch_and_retains_every_time_slot(
    spark, tmp_path, odd_shop
):
    outputs = []
    job = Feed(spark, tmp_path).run_roughly(StreamMonitor, show=outputs.append)
    assert_matches_sql_definition(job.result(), queries.ad_stream_monitor, odd_shop)
    assert {(text.split("\n")[0], text.count("\n")) for text in outputs} == {
        (f"Batch {n}", 10) for n in range(3)
    }


@pytest.mark.parametrize("kind", ["table", "client"])
def test_archive_resumes_after_interruption_and_accumulates_recreated_fields(
    spark, tmp_path, odd_shop, kind
):
    def raise_interrupted(fields_df):
        raise InterruptedError

    def run_archive(store) -> CounterArchive:
        job = CounterArchive(
            spark,
            store,
            str(tmp_path / "old"),
            read_table(spark, odd_shop, "city_info"),
        )
        job.move_days_before(date(2024, 1, 21))
        return job

    store = create_key_value_store(kind, spark, tmp_path)
    failing_store = create_key_value_store(kind, spark, tmp_path)
    store.put(
        build_snapshot_entries(
            *(
                create_dataframe(spark, name, odd_tables()[name])
                for name in SNAPSHOT_TABLES
            )
        )
    )
    failing_store.remove_fields = raise_interrupted
    with pytest.raises(InterruptedError):
        run_archive(failing_store)
    assert_matches_sql_definition(
        run_archive(store).whereabouts(), ad_counter_archive, odd_shop
    )
    store.put(
        table(
            spark,
            "store_key store_field store_value",
            [(GEO_COUNTERS_KEY, "2024-01-19_南_a_2", "3")],
        )
    )
    rearchived_df = (
        run_archive(store).whereabouts().filter("store_field = '2024-01-19_南_a_2'")
    )
    assert collect_rows(rearchived_df.select("click_count", "kept_in")) == [
        (10, "archive")
    ]
