"""Test helpers for building small input tables and comparing results."""

import os
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shoptrail.plans.ingest import normalize_actions, parse_ad_clicks
from shoptrail.sources.schemas import COLUMNS
from shoptrail.sql_definitions import get_sql_definition, with_typed_inputs

INPUT_TABLES = [name for name in COLUMNS if name != "actions"]

_START_TIMESTAMP = datetime.now(UTC).timestamp()
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_action(
    session,
    page,
    time,
    *,
    click=-1,
    product=-1,
    order=None,
    pay=None,
    user=1,
    **overrides,
) -> dict:
    """Build a raw action record. ``time`` is a timestamp string or an offset in seconds from 2024-01-10 00:00:00."""
    if isinstance(time, int):
        time = f"{parse_utc('2024-01-10') + timedelta(seconds=time):%Y-%m-%d %H:%M:%S}"
    return {
        "action_date": time and time[:10],
        "user_id": user,
        "session_id": session,
        "page_id": page,
        "action_time": time,
        "click_category_id": click,
        "click_product_id": product,
        "order_category_ids": order,
        "pay_category_ids": pay,
        "city_id": 1,
        **overrides,
    }


def make_ad_records(lines_and_arrivals) -> list[dict]:
    """Build ad click log records from (raw line, arrival time in epoch milliseconds) pairs."""
    return [
        {
            "record_id": index,
            "received_at": parse_utc("1970-01-01") + timedelta(milliseconds=arrival_ms),
            "line": line,
        }
        for index, (line, arrival_ms) in enumerate(lines_and_arrivals)
    ]


def create_arrow_table(name: str, records: list[dict]) -> pa.Table:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in COLUMNS[name].items()
        ]
    )
    return pa.Table.from_pylist(records, schema)


def create_dataframe(spark, name: str, records: list[dict]):
    return spark.createDataFrame(create_arrow_table(name, records))


def table(spark, column_names: str, records: list[tuple]):
    """Create a DataFrame from tuples and space-separated ``column_names``."""
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), map(list, zip(*records)))))
    )


def create_actions_df(spark, records: list[dict]):
    return normalize_actions(create_dataframe(spark, "user_visit_action", records))


def create_ad_clicks_df(spark, lines: list[str]):
    return parse_ad_clicks(
        create_dataframe(
            spark, "ad_click_log", make_ad_records((line, 0) for line in lines)
        )
    )


def write_tables(input_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``input_dir`` as Parquet. Omitted tables are written empty."""
    input_dir.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def write_stream_file(source_dir: Path, name: str, records: list[dict]) -> None:
    """Add a Parquet file to a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    # Publish atomically, with an mtime one second after the previous file's, since the file source orders by mtime.
    temp_path = source_dir / ".unfinished"
    pq.write_table(create_arrow_table(name, records), temp_path)
    os.utime(temp_path, (_START_TIMESTAMP + file_index, _START_TIMESTAMP + file_index))
    temp_path.rename(source_dir / f"part-{file_index:03}.parquet")


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return tuple(value) if isinstance(value, list) else value


def collect_rows(df) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to UTC and rounding floats to 11 significant digits."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_normalize_value, row)) for row in zip(*columns)]


def assert_rows_equal(df, expected_rows) -> None:
    """Assert that ``df`` contains exactly ``expected_rows``, including duplicates and ignoring order."""
    actual = Counter(collect_rows(df))
    expected = Counter(tuple(map(_normalize_value, row)) for row in expected_rows)
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)[:5]}, missing {list(expected - actual)[:5]}"


def _run_sql(input_dir, statement: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'"
            )
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def select(input_dir, statement: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. The query may reference the typed inputs of the SQL definitions."""
    return _run_sql(input_dir, with_typed_inputs(statement))[1]


def assert_matches_sql_definition(df, query, input_dir) -> list[tuple]:
    """Assert that ``df`` matches the SQL definition of ``query`` run on ``input_dir``, and return the expected rows."""
    columns, expected = _run_sql(input_dir, get_sql_definition(query))
    assert df.columns == columns
    assert_rows_equal(df, expected)
    return expected


def get_physical_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_output_rows(df, operator: str) -> int:
    """Sum ``numOutputRows`` over the ``operator`` nodes in the executed plan. Collect ``df`` before calling."""

    def sum_output_rows(node) -> int:
        name = node.getClass().getSimpleName()
        children = node.children()
        if name == "AdaptiveSparkPlanExec" or name.endswith("QueryStageExec"):
            return sum_output_rows(
                node.executedPlan() if name == "AdaptiveSparkPlanExec" else node.plan()
            )
        node_rows = node.longMetric("numOutputRows").value() if name == operator else 0
        return node_rows + sum(
            sum_output_rows(children.apply(i)) for i in range(children.size())
        )

    return sum_output_rows(df._jdf.queryExecution().executedPlan())


def count_scanned_rows(df) -> int:
    return count_output_rows(df, "FileSourceScanExec")


def get_shuffle_metrics(df) -> list[dict[str, int]]:
    """Collect ``df`` and return the ``rows``, ``bytes`` and ``partitions`` metrics for each shuffle."""
    metrics = {
        "rows": "shuffleRecordsWritten",
        "bytes": "dataSize",
        "partitions": "numPartitions",
    }

    def find_shuffles(node) -> list[dict[str, int]]:
        name = node.getClass().getSimpleName()
        children = node.children()
        if name == "AdaptiveSparkPlanExec" or name.endswith("QueryStageExec"):
            return find_shuffles(
                node.executedPlan() if name == "AdaptiveSparkPlanExec" else node.plan()
            )
        shuffles = [
            shuffle
            for i in range(children.size())
            for shuffle in find_shuffles(children.apply(i))
        ]
        if name == "ShuffleExchangeExec":
            shuffles.append(
                {
                    key: node.longMetric(metric).value()
                    for key, metric in metrics.items()
                }
            )
        return shuffles

    df.collect()
    return find_shuffles(df._jdf.queryExecution().executedPlan())
