"""Tests for the stored output and idempotency of batch jobs that overwrite or merge tables."""

import json
import uuid
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from shoptrail.jobs import (
    ad_counters,
    category_daily,
    erasure,
    loading,
    queries,
    visitor_sketches,
)
from shoptrail.plans.ingest import load_ad_clicks
from shoptrail.sinks.key_value import ClientSink, TableSink
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.schemas import SchemaMismatch
from shoptrail.sources.tables import read_database_table, read_table
from tests.support import (
    make_action,
    make_ad_records,
    assert_matches_sql_definition,
    assert_rows_equal,
    create_dataframe,
    collect_rows,
    select,
    create_actions_df,
    create_ad_clicks_df,
    write_tables,
)

pytestmark = pytest.mark.side_by_side

SECONDS_PER_DAY = 86400


def test_load_overwrites_existing_tables_and_preserves_source_rows(spark, odd_shop):
    warehouse = Warehouse.for_run(spark, "test")
    warehouse.replace("user_info", spark.range(3))
    loading.load_warehouse(odd_shop, warehouse)
    for table in loading.SHOP_TABLES:
        assert_rows_equal(
            read_database_table(spark, warehouse.database, table),
            collect_rows(read_table(spark, odd_shop, table)),
        )


def test_schema_mismatch_fails_load_before_any_write(spark, tmp_path):
    warehouse = Warehouse.for_run(spark, "test")
    input_dir = write_tables(tmp_path)
    pq.write_table(
        pa.table({"city_id": ["1"], "area": ["north"]}), tmp_path / "city_info.parquet"
    )
    with pytest.raises(SchemaMismatch, match="city_name"):
        loading.load_warehouse(input_dir, warehouse)
    assert not warehouse.has("user_visit_action")


def test_quarantine_lists_failed_checks_per_row(spark):
    warehouse = Warehouse.for_run(spark, "test")
    actions = (
        [make_action("fine", 1, 0)]
        + [make_action("twice", 1, 0)] * 2
        + [make_action("bad", 1, "soon", order="1,", user=2)] * 3
    )
    dimensions = {
        "user_info": [{"user_id": 1}],
        "product_info": [],
        "city_info": [{"city_id": 1}],
    }
    tables = [
        create_dataframe(spark, name, records)
        for name, records in {"user_visit_action": actions, **dimensions}.items()
    ]
    loading.audit_actions(*tables, warehouse)
    failed_checks = ["bad_time", "bad_list", "unknown_user"]
    assert_rows_equal(
        warehouse.read(loading.ACTION_QUARANTINE).select(
            "session_id", "failed_checks", "copies"
        ),
        [
            ("twice", ["repeated_row"], 1),
            ("bad", failed_checks, 1),
            ("bad", [*failed_checks, "repeated_row"], 2),
        ],
    )


def test_late_row_updates_only_its_day_partition(spark):
    warehouse = Warehouse.for_run(spark, "test")

    def merge_and_list_partition_files(batch_name, *days):
        raw_df = create_dataframe(
            spark,
            "user_visit_action",
            [make_action("s", 1, day * SECONDS_PER_DAY, click=7) for day in days],
        )
        category_daily.merge_batch(raw_df, batch_name, warehouse)
        return {
            path
            for path in category_daily.read_daily_counts(warehouse).inputFiles()
            if "2024-01-11" in path
        }

    initial_files = merge_and_list_partition_files("first", 0, 1)
    assert (
        initial_files
        and merge_and_list_partition_files("second", 0, 2)
        == merge_and_list_partition_files("second", 0, 2)
        == merge_and_list_partition_files("empty")
        == initial_files
    )
    counts_df = category_daily.read_daily_counts(warehouse).select(
        "action_day", "click_count"
    )
    assert_rows_equal(
        counts_df,
        [(date(2024, 1, 10), 2), (date(2024, 1, 11), 1), (date(2024, 1, 12), 1)],
    )


def test_backfill_is_idempotent(spark, odd_shop):
    warehouse = Warehouse.for_run(spark, "test")
    clicks_df = load_ad_clicks(spark, odd_shop)
    stored_df = read_table(spark, odd_shop, "ad_user_counters")
    for _ in range(2):
        merged_df = ad_counters.backfill_user_counts(
            clicks_df, stored_df, "outage", warehouse
        )
    assert_matches_sql_definition(merged_df, queries.ad_user_counts_backfill, odd_shop)
    malformed_fields = {
        "2024-01-22_6_1_",
        "2024-01-22 10:00:00_6_1",
        "2024-02-30_6_1",
        "2024-01-22__1",
        "",
    }
    assert {
        field
        for field, *_ in collect_rows(warehouse.read(ad_counters.COUNTER_QUARANTINE))
    } == malformed_fields


def test_table_sink_is_idempotent_and_matches_client_sink(spark, odd_shop, tmp_path):
    output_dir = str(tmp_path)

    class RecordingClient:
        """Fake Redis client that writes each pipeline's commands to a file."""

        def pipeline(self, transaction):
            self.commands = []
            return self

        def sadd(self, key, member):
            self.commands.append([key, member, None])

        def hset(self, key, field, value):
            self.commands.append([key, field, value])

        def execute(self):
            Path(output_dir, f"{uuid.uuid4()}.json").write_text(
                json.dumps(self.commands)
            )
            return [1] * len(self.commands)

        def close(self):
            self.commands = None

    clicks_df = load_ad_clicks(spark, odd_shop)
    blacklist_df = read_table(spark, odd_shop, "ad_blacklist")
    table_sink = TableSink(spark, f"{output_dir}/table")
    for sink in (
        table_sink,
        table_sink,
        ClientSink(RecordingClient, connections=2, pipeline_size=100),
    ):
        ad_counters.export_store(clicks_df, blacklist_df, sink)
    pipelines = [json.loads(path.read_text()) for path in tmp_path.glob("*.json")]
    assert max(map(len, pipelines)) == 100
    assert_rows_equal(
        table_sink.read(), [command for pipeline in pipelines for command in pipeline]
    )
    assert_matches_sql_definition(table_sink.read(), queries.kv_export, odd_shop)


def test_visitor_estimates_are_exact_at_low_cardinality(spark, odd_shop):
    exact_sql = """
        WITH seen AS (SELECT ts::DATE AS action_day, page_id, user_id FROM actions WHERE ts IS NOT NULL)
        SELECT action_day, page_id, count(*), count(DISTINCT user_id),
            (SELECT count(DISTINCT user_id) FROM seen past
             WHERE past.page_id = seen.page_id AND seen.action_day - past.action_day BETWEEN 0 AND 6)
        FROM seen GROUP BY action_day, page_id"""
    assert_rows_equal(
        queries.rolling_visitors_approx(spark, odd_shop), select(odd_shop, exact_sql)
    )


def test_visitor_estimates_count_returning_users_once(spark):
    warehouse = Warehouse.for_run(spark, "test")
    for day in range(2):
        visits_df = spark.range(day * 25_000, day * 25_000 + 50_000).selectExpr(
            "id AS user_id",
            "1L AS page_id",
            f"timestamp_seconds({day * SECONDS_PER_DAY}) AS action_ts",
        )
        sketches_df = visitor_sketches.merge_sketches(
            visits_df, f"day {day}", warehouse
        )
    _, _, views, daily_visitors, weekly_visitors = max(
        collect_rows(visitor_sketches.estimate_weekly_visitors(sketches_df))
    )
    assert (views, daily_visitors, weekly_visitors) == (
        50_000,
        pytest.approx(50_000, rel=0.05),
        pytest.approx(75_000, rel=0.05),
    )


def test_distinct_backfills_accumulate_without_double_counting(spark):
    warehouse = Warehouse.for_run(spark, "test")
    stored_df = create_dataframe(
        spark,
        "ad_user_counters",
        [{"counter_field": "1970-01-01_u_1", "stored_count": 10}],
    )
    click_days_by_backfill = {"first": [0, 1], "second": [0, 0, 5]}
    for backfill_name in ("first", "second", "first"):
        clicks_df = create_ad_clicks_df(
            spark,
            [
                f"{day * SECONDS_PER_DAY * 1000} a c u 1"
                for day in click_days_by_backfill[backfill_name]
            ],
        )
        merged_df = ad_counters.backfill_user_counts(
            clicks_df, stored_df, backfill_name, warehouse
        )
    counts_df = merged_df.selectExpr(
        "day(click_date)", "stored_count", "log_count", "click_count"
    )
    assert_rows_equal(counts_df, [(1, 10, 3, 13), (2, 0, 1, 1), (6, 0, 1, 1)])


def test_late_visits_merge_into_daily_sketch_idempotently(spark):
    warehouse = Warehouse.for_run(spark, "test")
    for batch_name, user_ids in (
        ("on time", range(100)),
        ("late", [5, 500]),
        ("late", [5, 500]),
    ):
        visits_df = create_actions_df(
            spark, [make_action("s", 1, 0, user=user_id) for user_id in user_ids]
        )
        sketches_df = visitor_sketches.merge_sketches(visits_df, batch_name, warehouse)
    assert_rows_equal(
        visitor_sketches.estimate_weekly_visitors(sketches_df),
        [(date(2024, 1, 10), 1, 102, 101, 101)],
    )


def test_erasure_matches_exact_ids_is_idempotent_and_verifies_stored_data(
    spark, tmp_path
):
    retained_lines = ["1 a b 007 1", "1 a b guest_7 1", "1 a 7", None]
    retained_fields = ["d_guest_7_1", "d_7", "d_7_1_"]
    input_dir = write_tables(
        tmp_path / "given",
        user_visit_action=[
            make_action("s", 1, 0, user=user_id) for user_id in (7, 7, 70)
        ],
        ad_click_log=make_ad_records(
            (line, 0) for line in ["1 a b 7 1", " soon  a b 8", *retained_lines]
        ),
        ad_user_counters=[
            {"counter_field": field} for field in ["_7_", *retained_fields]
        ],
    )
    output_dir = str(tmp_path / "stored")
    expected_empty = [(name, 0, 0, 0, 0) for name in ("user_info", "ad_blacklist")]
    expected = [
        ("user_visit_action", 3, 2, 1, 1),
        ("ad_click_log", 6, 2, 4, 2),
        ("ad_user_counters", 4, 1, 3, 1),
    ]
    for _ in range(2):
        assert_rows_equal(
            erasure.erase_users(
                spark, input_dir, output_dir, spark.range(7, 9).toDF("user_id")
            ),
            expected + expected_empty,
        )
    assert_rows_equal(
        read_table(spark, output_dir, "ad_click_log").select("line"),
        [(line,) for line in retained_lines],
    )
    with pytest.raises(SparkRuntimeException, match="user_visit_action"):
        erasure.erase_users(
            spark, input_dir, output_dir, spark.range(7, 71).toDF("user_id")
        )
