"""Tests for the standard reports: manually computed results, result tables and reruns."""

import json
import logging
import uuid

import pytest

from shoptrail.jobs.loading import store_typed_actions
from shoptrail.jobs.reports import (
    PROGRESS_TABLE,
    REPORTS,
    ReportRun,
    run_warehouse_reports,
    run_reports,
)
from shoptrail.jobs.task_reports import REJECTED_TASKS_TABLE, run_task_reports
from shoptrail.params import InvalidParameters, Period, ReportParams
from shoptrail.plans.ingest import select_period
from shoptrail.plans.tasks import get_covering_period, parse_tasks
from shoptrail.sinks.results import (
    JdbcResults,
    WarehouseResults,
    resolve_source_columns,
)
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.schemas import SchemaMismatch
from tests.support import (
    make_action,
    assert_rows_equal,
    create_dataframe,
    get_physical_plan,
    collect_rows,
)

SAMPLE_ACTIONS = [
    make_action("s1", 1, "2018-03-01 10:00:00", click=1),
    make_action("s1", 2, "2018-03-01 10:00:10", click=1),
    make_action("s1", 3, "2018-03-01 10:00:25", order="1,2"),
    make_action("s1", 2, "2018-03-01 10:00:26", pay="1,2"),
    make_action("s2", 1, "2018-03-01 11:00:00", click=2),
    make_action("s2", 2, "2018-03-01 11:00:05", click=2, order="3"),
    make_action("s2", 1, "2018-03-01 11:00:12", order="2,2", pay="3"),
    make_action("s2", 4, "2018-03-01 11:00:13", search_keyword="lamp"),
    make_action("s_3", 1, "2018-03-01 12:00:00", click=1),
    make_action("s4", 5, "2018-03-01 13:00:00", click=2),
    make_action("s5", 5, "2018-03-02 00:00:00", pay="4,"),
]
PARAMS = ReportParams(Period(), (1, 2, 3, 4))
EXPECTED_TOTALS = [
    ("category_top10", 3, 6),
    ("category_top_sessions", 4, 6),
    ("page_conversion", 2, 3),
    ("page_avg_dwell", 3, 17333),
]


@pytest.fixture
def log(spark):
    return create_dataframe(spark, "user_visit_action", SAMPLE_ACTIONS)


def create_embedded_database(spark) -> JdbcResults:
    """Create a result store backed by an in-memory Derby database in Spark's JVM."""
    return JdbcResults(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture(params=["warehouse", "jdbc"])
def store(request, spark):
    return (
        create_embedded_database(spark)
        if request.param == "jdbc"
        else WarehouseResults(Warehouse.for_run(spark, "test"))
    )


def test_reports_match_manually_computed_results(log, store, caplog):
    run = ReportRun(log, store, PARAMS)
    assert_rows_equal(
        run.append("category_top10"),
        [("2", 3, 3, 1, 1), ("1", 3, 1, 1, 2), ("4", 0, 0, 1, 3)],
    )
    with caplog.at_level(logging.INFO, "shoptrail"):
        sessions_df = run.append("category_top_sessions")
    assert_rows_equal(
        sessions_df,
        [("1", "s1", 2, 1), ("1", "s_3", 1, 2), ("2", "s2", 2, 1), ("2", "s4", 1, 2)],
    )
    assert "6 click rows" in caplog.text and run.click_total == 6
    assert_rows_equal(
        run.append("page_conversion"),
        [("1_2", 1, 2, 2, 4, 50.0), ("2_3", 2, 3, 1, 3, 100 / 3)],
    )
    assert_rows_equal(
        run.append("page_avg_dwell"), [(1, 3, 5333), (2, 2, 11000), (3, 1, 1000)]
    )


def test_each_run_has_unique_task_id_and_preserves_previous_results(log, store):
    first_run = ReportRun(log, store, PARAMS)
    second_run = ReportRun(log, store, ReportParams(Period(" ", "2018-03-02")))
    for run in (first_run, second_run):
        run.append("category_top10")
    assert_rows_equal(
        store.read("category_top10").groupBy("task_id").count(),
        [(first_run.task_id, 3), (second_run.task_id, 2)],
    )


def test_interrupted_run_resumes_idempotently_and_skips_completed_reports(
    log, store, monkeypatch
):
    original_append, written_tables = store.append, []

    def fail_after_first_conversion_write(table, report):
        original_append(table, report)
        written_tables.append(table)
        if written_tables.count("page_conversion") == 1 and table == "page_conversion":
            raise InterruptedError

    monkeypatch.setattr(store, "append", fail_after_first_conversion_write)
    with pytest.raises(InterruptedError):
        run_reports(log, store, PARAMS.to_json(), "it's a task")
    for _ in range(2):
        assert_rows_equal(
            run_reports(log, store, PARAMS.to_json(), "it's a task"), EXPECTED_TOTALS
        )
    assert (
        written_tables.count("category_top10") == 1
        and written_tables.count("page_conversion") == 2
    )
    with pytest.raises(InvalidParameters, match="other parameters"):
        run_reports(log, store, ReportParams().to_json(), "it's a task")


def test_rejects_invalid_params_before_any_write(log, store):
    with pytest.raises(InvalidParameters):
        run_reports(log, store, '{"startDate": "2018-02-30", "targetPageFlow": "1,2"}')
    assert not any(
        map(store.has, [PROGRESS_TABLE, *(report.table for report in REPORTS.values())])
    )


def test_append_preserves_existing_jdbc_table_schema(spark, log):
    store = create_embedded_database(spark)
    store.append(
        "page_conversion",
        spark.sql("SELECT 'old' AS task_id, '1_2' AS page_flow, 1D AS rate_pct"),
    )
    assert_rows_equal(
        ReportRun(log, store, PARAMS).append("page_conversion"),
        [("1_2", 50.0), ("2_3", 100 / 3)],
    )


def test_task_rerun_overwrites_only_its_own_rows(spark, log, store):
    def run_tasks(**params_by_task):
        tasks = [
            {"task_id": task_id, "params": json.dumps(bounds)}
            for task_id, bounds in params_by_task.items()
        ]
        run_task_reports(
            "task_category_top10",
            log,
            create_dataframe(spark, "analysis_tasks", tasks),
            store,
        )

    run_tasks(kept={}, narrowed={}, broken={}, mended={"endDate": "soon"})
    run_tasks(
        narrowed={"startDate": "2018-03-02"},
        broken={"endDate": "soon"},
        mended={"endDate": "2018-03-02"},
    )
    task_counts_df = store.read("task_category_top10").groupBy("task_id").count()
    assert_rows_equal(task_counts_df, [("kept", 3), ("narrowed", 1), ("mended", 2)])
    assert_rows_equal(
        store.read(REJECTED_TASKS_TABLE).drop("params"),
        [("broken", "endDate is not a real date or time")],
    )


def test_covering_period_spans_only_valid_tasks(spark):
    def get_period(*bounds) -> Period:
        tasks = [
            {"params": json.dumps({"startDate": start, "endDate": end})}
            for start, end in bounds
        ]
        return get_covering_period(
            parse_tasks(create_dataframe(spark, "analysis_tasks", tasks))
        )

    task_bounds = [
        ("2024-01-05 10:00:00", "2024-01-07"),
        ("2024-01-06", "2024-01-07 00:00:00"),
        (None, "soon"),
    ]
    assert get_period(*task_bounds) == Period(
        "2024-01-05 10:00:00", "2024-01-07 00:00:00"
    )
    assert get_period(*task_bounds, (" ", "2024-01-06")) == Period(
        None, "2024-01-07 00:00:00"
    )


def test_select_period_returns_same_rows_for_raw_and_typed_actions(spark, log):
    typed_df = store_typed_actions(log, Warehouse.for_run(spark, "test"))
    for period, count in [
        (Period("2018-03-01 11:00:00", "2018-03-02"), 6),
        (Period(None, "2018-03-02 00:00:00"), 11),
        (Period("2018-03-02", ""), 1),
    ]:
        expected = collect_rows(select_period(log, period))
        assert len(expected) == count
        assert_rows_equal(select_period(typed_df, period), expected)
        assert (
            "action_day"
            in get_physical_plan(select_period(typed_df, period))
            .split("PartitionFilters")[1]
            .split("\n")[0]
        )


def test_source_columns_resolve_by_name_or_mapping():
    column_mapping = {"taskid": "task_id", "clickCount": "click_count"}
    assert resolve_source_columns(
        ["TASKID", "Category_Id", "clickcount"], column_mapping
    ) == ["task_id", "category_id", "click_count"]


def test_mismatched_jdbc_column_names_require_mapping(spark, log):
    store = create_embedded_database(spark)
    empty_df = spark.sql(
        "SELECT '' AS task_id, '' AS categoryid, 0L AS clickCount"
    ).limit(0)
    store.append("category_top10", empty_df)
    with pytest.raises(SchemaMismatch, match="categoryid"):
        ReportRun(log, store, PARAMS).append("category_top10")
    store.columns = {
        "category_top10": {"categoryid": "category_id", "clickCount": "click_count"}
    }
    assert_rows_equal(
        ReportRun(log, store, PARAMS).append("category_top10"),
        [("2", 3), ("1", 3), ("4", 0)],
    )
    assert store.read("category_top10").count() == 3


def test_spark_and_python_parsers_accept_same_json_objects(spark):
    flow = '"targetPageFlow": "1,2"'
    valid = [
        f'{{{flow}, "a": 1, "a": 2}}',
        f' {{{flow}, "endDate": "soon", "endDate": "2024-01-01"}} ',
    ]
    # These payloads are intentionally malformed.
    invalid = [
        f'{{{flow}}}, "end"',
        f'{{{flow}}}, "end"] junk',
        f'{{{flow}}}, {{"marker": "x"}}]',
        f"[{{{flow}}}]",
    ]
    invalid += [
        "null",
        "1",
        '""',
        f'{{{flow}, "a": NaN}}',
        f"{{{flow},}}",
        f'{{{flow}, "endDate": 5}}',
    ]
    parsed_df = parse_tasks(
        create_dataframe(
            spark, "analysis_tasks", [{"params": text} for text in valid + invalid]
        )
    )
    assert_rows_equal(
        parsed_df.filter("refusal IS NULL").select("params", "flow"),
        [(text, "1,2") for text in valid],
    )
    assert [ReportParams.from_json(text).period.end for text in valid] == [
        None,
        "2024-01-01",
    ]
    for text in invalid:
        with pytest.raises(InvalidParameters):
            ReportParams.from_json(text)


def test_reports_accept_externally_loaded_table_only_with_required_columns(spark, log):
    warehouse = Warehouse.for_run(spark, "test")
    store = WarehouseResults(warehouse)
    external_df = log.withColumnRenamed("action_date", "date").drop("city_id")
    warehouse.replace("user_visit_action", external_df.drop("page_id"))
    with pytest.raises(SchemaMismatch, match="page_id"):
        run_warehouse_reports(spark, warehouse.database, store, PARAMS)
    assert not store.has("category_top10")
    warehouse.replace("user_visit_action", external_df.selectExpr("1 AS extra", "*"))
    rows = collect_rows(run_warehouse_reports(spark, warehouse.database, store, PARAMS))
    assert len(rows) == 12
    assert {
        ("category_top_sessions", "1_s_3", 1, 2),
        ("page_conversion", "1_2", 50, None),
    } < set(rows)
