"""End-to-end entry points that run each batch job on a directory of input tables.

Outputs are written to a database in the shared directory, and results are read back from there. To choose the
output location, call the jobs directly or use the CLI.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import (
    ad_counters,
    category_daily,
    erasure,
    loading,
    visitor_sketches,
)
from shoptrail.jobs.counter_archive import CounterArchive
from shoptrail.jobs.reports import ReportRun, run_reports
from shoptrail.jobs.task_reports import run_task_reports
from shoptrail.params import DEFAULT_REPORT, ReportParams
from shoptrail.plans.ingest import load_actions, load_ad_clicks
from shoptrail.plans.store_layout import build_snapshot_entries
from shoptrail.sinks.key_value import TableSink
from shoptrail.sinks.results import WarehouseResults
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.tables import read_table
from shoptrail.workspace import new_run_folder

# Each run of the standard reports is appended to this database under its own task id.
REPORT_DATABASE = "shoptrail_reports"
# Counters older than this date are archived.
RETENTION_START_DATE = date(2024, 1, 21)


def _create_report_store(spark: SparkSession) -> WarehouseResults:
    return WarehouseResults(
        Warehouse(spark, REPORT_DATABASE, new_run_folder(spark, "reports"))
    )


def _run_report(
    name: str, spark: SparkSession, folder: str, params: ReportParams
) -> DataFrame:
    return ReportRun(
        read_table(spark, folder, "user_visit_action"),
        _create_report_store(spark),
        params,
    ).append(name)


def _run_tasks(name: str, spark: SparkSession, folder: str) -> DataFrame:
    store = WarehouseResults(Warehouse.for_run(spark, "tasks"))
    action_log = read_table(spark, folder, "user_visit_action")
    tasks = read_table(spark, folder, "analysis_tasks")
    return run_task_reports(name, action_log, tasks, store)


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the action log and its dimension tables into a warehouse, and profile the loaded tables."""
    return loading.load_warehouse(folder, Warehouse.for_run(spark, "load"))


def actions_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Write the action log as a typed table partitioned by day."""
    raw_actions = read_table(spark, folder, "user_visit_action")
    return loading.store_typed_actions(
        raw_actions, Warehouse.for_run(spark, "normalize")
    )


def action_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine actions that fail format or referential integrity checks, and count failures per check."""
    tables = [read_table(spark, folder, table) for table in loading.SHOP_TABLES]
    return loading.audit_actions(*tables, Warehouse.for_run(spark, "audit"))


def ad_click_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unparseable ad records with their rejection reasons."""
    return loading.store_ad_rejects(
        read_table(spark, folder, "ad_click_log"), Warehouse.for_run(spark, "rejects")
    )


def category_top10(
    spark: SparkSession, folder: str, params: ReportParams = DEFAULT_REPORT
) -> DataFrame:
    """Write the top ten categories for a period, ranked by clicks, then orders, then payments."""
    return _run_report("category_top10", spark, folder, params)


def category_top_sessions(
    spark: SparkSession, folder: str, params: ReportParams = DEFAULT_REPORT
) -> DataFrame:
    """Write the top ten sessions by click count for each of a period's top ten categories."""
    return _run_report("category_top_sessions", spark, folder, params)


def page_conversion(
    spark: SparkSession, folder: str, params: ReportParams = DEFAULT_REPORT
) -> DataFrame:
    """Write the conversion rate from each page of the target path directly to the next page."""
    return _run_report("page_conversion", spark, folder, params).drop("page_flow")


def page_avg_dwell(
    spark: SparkSession, folder: str, params: ReportParams = DEFAULT_REPORT
) -> DataFrame:
    """Write the average dwell time per page for a period."""
    return _run_report("page_avg_dwell", spark, folder, params)


def offline_reports_run(
    spark: SparkSession, folder: str, task_id: str | None = None
) -> DataFrame:
    """Write all four standard reports under one task id, and return their row counts and totals."""
    action_log = read_table(spark, folder, "user_visit_action")
    return run_reports(
        action_log, _create_report_store(spark), DEFAULT_REPORT.to_json(), task_id
    )


def task_category_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Write the top ten categories for each analysis task's period."""
    return _run_tasks("task_category_top10", spark, folder)


def task_page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Write page conversion rates for each analysis task's period and path."""
    return _run_tasks("task_page_conversion", spark, folder)


def category_daily_refresh(
    spark: SparkSession, folder: str, deliveries: int = 3
) -> DataFrame:
    """Build the daily category counts table incrementally by merging the log in batches."""
    warehouse = Warehouse.for_run(spark, "daily")
    for batch_id, batch in category_daily.split_history(
        read_table(spark, folder, "user_visit_action"), deliveries
    ):
        category_daily.merge_batch(batch, batch_id, warehouse)
    return category_daily.read_daily_counts(warehouse)


def rolling_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Write a visitor sketch per day and page, and estimate daily and weekly visitors from the sketches alone."""
    warehouse = Warehouse.for_run(spark, "visitors")
    sketches = visitor_sketches.merge_sketches(
        load_actions(spark, folder), "whole-log", warehouse
    )
    return visitor_sketches.estimate_weekly_visitors(sketches)


def ad_user_counts_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the logged ad clicks into the existing per-user counters."""
    clicks = load_ad_clicks(spark, folder)
    counters = read_table(spark, folder, "ad_user_counters")
    return ad_counters.backfill_user_counts(
        clicks, counters, "whole-log", Warehouse.for_run(spark, "backfill")
    )


def ad_counter_archive(
    spark: SparkSession, folder: str, first_kept: date = RETENTION_START_DATE
) -> DataFrame:
    """Move expired counters from the key-value store to an archive, and return each counter's location."""
    store = TableSink(spark, new_run_folder(spark, "key-value"))
    snapshot = (
        read_table(spark, folder, table)
        for table in ("ad_blacklist", "ad_user_counters", "ad_geo_counters")
    )
    store.put(build_snapshot_entries(*snapshot))
    archive = CounterArchive(
        spark,
        store,
        new_run_folder(spark, "archive"),
        read_table(spark, folder, "city_info"),
    )
    archive.move_days_before(first_kept)
    return archive.whereabouts()


def user_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tables without the accounts of children aged 1 to 13, and count the erased records."""
    child_users = read_table(spark, folder, "user_info").filter("age BETWEEN 1 AND 13")
    return erasure.erase_users(
        spark, folder, new_run_folder(spark, "erasure"), child_users
    )


def kv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the blacklist and click counters in the key-value store, and return its contents."""
    sink = TableSink(spark, new_run_folder(spark, "key-value"))
    ad_counters.export_store(
        load_ad_clicks(spark, folder), read_table(spark, folder, "ad_blacklist"), sink
    )
    return sink.read()
