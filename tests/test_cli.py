import uuid

import pytest

from shoptrail.catalog import QUERIES
from shoptrail.cli import build_parser, main
from shoptrail.cli.stream import JOBS
from shoptrail.params import DEFAULT_REPORT
from shoptrail.sinks.key_value import TableSink
from shoptrail.sinks.results import JdbcResults
from shoptrail.streaming.bans import BanFeedback
from tests.odd_shop import odd_tables
from tests.support import assert_matches_sql_definition, write_stream_file


@pytest.fixture
def database(spark) -> str:
    return f"cli_{uuid.uuid4().hex}"


def run(*args) -> None:
    assert main([str(arg) for arg in args]) == 0


def test_list_prints_every_query_with_description(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(QUERIES) and all(line.endswith(".") for line in lines)


@pytest.mark.parametrize("job", JOBS)
def test_every_streaming_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args(["stream", job, "--help"])
    assert "--state" in capsys.readouterr().out


def test_query_does_not_overwrite_existing_output(spark, odd_shop, tmp_path):
    args = [
        "query",
        "page_views",
        "--input",
        odd_shop,
        "--output",
        str(tmp_path / "views"),
    ]
    run(*args)
    assert main(args) == 2
    assert_matches_sql_definition(
        spark.read.parquet(args[-1]), QUERIES["page_views"], odd_shop
    )


def test_end_to_end_from_files_through_warehouse_to_jdbc(spark, odd_shop, database):
    url = f"jdbc:derby:memory:{database};create=true"
    run("load", "--input", odd_shop, "--target", database)
    run("normalize", "--database", database, "--target", database)
    date_args = ["--start-date", "2024-01-05", "--end-date", "2024-01-25"]
    run(
        "report",
        "category_top10",
        "--database",
        database,
        "--typed",
        *date_args,
        "--jdbc-url",
        url,
    )
    stored_df = JdbcResults(spark, url).read("category_top10").drop("task_id")
    assert_matches_sql_definition(stored_df, QUERIES["category_top10"], odd_shop)


@pytest.mark.parametrize(
    ("words", "table"),
    [
        (["audit"], "action_quarantine"),
        (["rejects"], "ad_click_quarantine"),
        (["backfill", "--backfill-id", "all"], "ad_user_counts"),
        (["refresh", "--delivery-id", "all"], "category_daily"),
        (["visitors", "--delivery-id", "all"], "page_visitor_sketches"),
        (["tasks", "task_category_top10"], "task_category_top10"),
        (
            ["reports", "--params", DEFAULT_REPORT.to_json(), "--task-id", "t1"],
            "page_avg_dwell",
        ),
    ],
)
def test_batch_commands_populate_target_tables(spark, odd_shop, database, words, table):
    run(*words, "--input", odd_shop, "--target", database)
    assert not spark.table(f"{database}.{table}").isEmpty()


def test_export(spark, odd_shop, tmp_path):
    run("export", "--input", odd_shop, "--output", tmp_path)
    assert_matches_sql_definition(
        TableSink(spark, str(tmp_path)).read(), QUERIES["kv_export"], odd_shop
    )


def test_archiving_all_dates_leaves_only_blacklist(spark, odd_shop, tmp_path):
    run("export", "--input", odd_shop, "--store", tmp_path)
    run(
        "archive",
        "--input",
        odd_shop,
        "--store",
        tmp_path,
        "--archive",
        tmp_path / "old",
        "--keep-from",
        "2100-01-01",
    )
    assert {
        row.store_key for row in TableSink(spark, str(tmp_path)).read().collect()
    } == {"blacklist"}


def test_invalid_parameters_exit_with_error_message(odd_shop, database, capsys):
    assert (
        main(
            [
                "report",
                "category_top10",
                "--input",
                odd_shop,
                "--target",
                database,
                "--end-date",
                "soon",
            ]
        )
        == 2
    )
    assert "'soon' is neither" in capsys.readouterr().err


def test_stream_loads_initial_state_only_once(spark, odd_shop, tmp_path):
    write_stream_file(tmp_path / "ads", "ad_click_log", odd_tables()["ad_click_log"])
    path_args = [
        "--ads",
        tmp_path / "ads",
        "--state",
        tmp_path / "state",
        "--input",
        odd_shop,
    ]
    for _ in range(2):
        run("stream", "ban", *path_args, "--catch-up")
    bans_df = BanFeedback(spark, str(tmp_path / "state")).result()
    assert_matches_sql_definition(bans_df, QUERIES["ad_blacklist_feedback"], odd_shop)
