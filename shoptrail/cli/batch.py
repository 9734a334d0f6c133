"""CLI subcommands for batch jobs."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.catalog import QUERIES
from shoptrail.cli.options import (
    add_command,
    read_input_table,
    create_key_value_sink,
    add_result_options,
    create_result_store,
    source_options,
    store_options,
    target_options,
)
from shoptrail.jobs import (
    ad_counters,
    category_daily,
    erasure,
    loading,
    visitor_sketches,
)
from shoptrail.jobs.counter_archive import CounterArchive
from shoptrail.jobs.reports import REPORT_COLUMNS, REPORTS, ReportRun, run_reports
from shoptrail.jobs.task_reports import TASK_REPORTS, run_task_reports
from shoptrail.params import PURCHASE_PATH, Period, ReportParams, parse_page_path
from shoptrail.plans.ingest import normalize_actions, parse_ad_clicks
from shoptrail.sinks.warehouse import Warehouse


def _read_action_log(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.typed:
        return read_input_table(spark, args, loading.TYPED_ACTIONS)
    return read_input_table(spark, args, "user_visit_action", REPORT_COLUMNS)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a directory of input tables."""
    result_df = QUERIES[args.name](spark, args.input)
    if not args.output:
        return result_df
    result_df.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _run_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the action log and its dimension tables in a warehouse database."""
    return loading.load_warehouse(args.input, Warehouse(spark, args.target))


def _run_normalize(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the action log as a typed table partitioned by day."""
    return loading.store_typed_actions(
        read_input_table(spark, args, "user_visit_action"),
        Warehouse(spark, args.target),
    )


def _run_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the action log and quarantine invalid rows."""
    input_dfs = [read_input_table(spark, args, table) for table in loading.SHOP_TABLES]
    return loading.audit_actions(*input_dfs, Warehouse(spark, args.target))


def _run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append one standard report to its result table, under a new task id."""
    params = ReportParams(
        Period(args.start_date, args.end_date), parse_page_path(args.target_page_flow)
    )
    return ReportRun(
        _read_action_log(spark, args), create_result_store(spark, args), params
    ).append(args.name)


def _run_all_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write all four standard reports under one task id, or resume an interrupted run."""
    return run_reports(
        _read_action_log(spark, args),
        create_result_store(spark, args),
        args.params,
        args.task_id,
    )


def _run_tasks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report for every task in the analysis_tasks table."""
    tasks_df = read_input_table(spark, args, "analysis_tasks")
    return run_task_reports(
        args.name,
        _read_action_log(spark, args),
        tasks_df,
        create_result_store(spark, args),
    )


def _run_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge one delivery of the action log into the daily category counts."""
    warehouse = Warehouse(spark, args.target)
    category_daily.merge_batch(
        read_input_table(spark, args, "user_visit_action"), args.delivery_id, warehouse
    )
    return category_daily.read_daily_counts(warehouse)


def _run_visitors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge one delivery of the log into the visitor sketches, and estimate weekly visitors per page."""
    actions_df = normalize_actions(read_input_table(spark, args, "user_visit_action"))
    sketches_df = visitor_sketches.merge_sketches(
        actions_df, args.delivery_id, Warehouse(spark, args.target)
    )
    return visitor_sketches.estimate_weekly_visitors(sketches_df)


def _run_rejects(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine the ad records that can't be parsed."""
    return loading.store_ad_rejects(
        read_input_table(spark, args, "ad_click_log"), Warehouse(spark, args.target)
    )


def _run_backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge logged ad clicks with the stored per-user counters."""
    clicks_df = parse_ad_clicks(read_input_table(spark, args, "ad_click_log"))
    counters_df = read_input_table(spark, args, "ad_user_counters")
    return ad_counters.backfill_user_counts(
        clicks_df, counters_df, args.backfill_id, Warehouse(spark, args.target)
    )


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the key-value store's blacklist and click counters."""
    sink = create_key_value_sink(spark, args, writer="export")
    clicks_df = parse_ad_clicks(read_input_table(spark, args, "ad_click_log"))
    ad_counters.export_store(
        clicks_df, read_input_table(spark, args, "ad_blacklist"), sink
    )


def _run_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Move historical click counters from the key-value store to an archive."""
    store = create_key_value_sink(spark, args, writer="archive")
    cities_df = read_input_table(spark, args, "city_info")
    archive = CounterArchive(spark, store, args.archive, cities_df)
    archive.move_days_before(args.keep_from)
    return archive.whereabouts().groupBy("store_key", "kept_in").count()


def _run_erase(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the tables that contain user ids, excluding the given users' rows."""
    return erasure.erase_users(
        spark, args.input, args.output, spark.read.parquet(args.users)
    )


def _add_log_options(parser) -> None:
    source_options(parser)
    parser.add_argument(
        "--typed",
        action="store_true",
        help="read the table made by 'normalize', which skips days",
    )
    add_result_options(parser)


def add_commands(subparsers) -> None:
    query = add_command(subparsers, "query", _run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see 'shoptrail list'"
    )
    query.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="the folder of <table>.parquet inputs",
    )
    query.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result as Parquet to this new folder",
    )

    load = add_command(subparsers, "load", _run_load, target_options)
    load.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="the folder of <table>.parquet inputs",
    )
    add_command(subparsers, "normalize", _run_normalize, source_options, target_options)
    add_command(subparsers, "audit", _run_audit, source_options, target_options)
    add_command(subparsers, "rejects", _run_rejects, source_options, target_options)
    backfill = add_command(
        subparsers, "backfill", _run_backfill, source_options, target_options
    )
    backfill.add_argument(
        "--backfill-id",
        required=True,
        help="names the outage, so that its clicks count once",
    )

    report = add_command(subparsers, "report", _run_report, _add_log_options)
    report.add_argument("name", choices=REPORTS)
    report.add_argument(
        "--start-date", help="yyyy-MM-dd or 'yyyy-MM-dd HH:mm:ss'; blank for no bound"
    )
    report.add_argument("--end-date", help="likewise; a bare date leaves that day out")
    report.add_argument(
        "--target-page-flow",
        default=",".join(map(str, PURCHASE_PATH)),
        help="default %(default)s",
    )

    reports = add_command(subparsers, "reports", _run_all_reports, _add_log_options)
    reports.add_argument(
        "--params",
        required=True,
        help="a JSON object with startDate, endDate and targetPageFlow",
    )
    reports.add_argument("--task-id", help="default: a new one")

    add_command(subparsers, "tasks", _run_tasks, _add_log_options).add_argument(
        "name", choices=TASK_REPORTS
    )

    for name, handler in (("refresh", _run_refresh), ("visitors", _run_visitors)):
        subparser = add_command(
            subparsers, name, handler, source_options, target_options
        )
        subparser.add_argument(
            "--delivery-id",
            required=True,
            help="names the delivery, so that it counts once",
        )

    erase = add_command(subparsers, "erase", _run_erase)
    erase.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="the folder of <table>.parquet inputs",
    )
    erase.add_argument(
        "--output", required=True, metavar="FOLDER", help="where the cleaned tables go"
    )
    erase.add_argument(
        "--users",
        required=True,
        metavar="PARQUET",
        help="a table with the user_id of each to erase",
    )

    add_command(subparsers, "export", _run_export, source_options, store_options)
    archive = add_command(
        subparsers, "archive", _run_archive, source_options, store_options
    )
    archive.add_argument(
        "--archive", required=True, metavar="FOLDER", help="where the counters go"
    )
    archive.add_argument(
        "--keep-from",
        required=True,
        type=date.fromisoformat,
        help="the first day that stays",
    )
