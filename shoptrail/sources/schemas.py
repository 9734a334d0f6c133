"""Declared input schemas and schema validation."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS: dict[str, dict[str, str]] = {
    "user_visit_action": {
        "action_date": "string",
        "user_id": "bigint",
        "session_id": "string",
        "page_id": "bigint",
        "action_time": "string",
        "search_keyword": "string",
        "click_category_id": "bigint",
        "click_product_id": "bigint",
        "order_category_ids": "string",
        "order_product_ids": "string",
        "pay_category_ids": "string",
        "pay_product_ids": "string",
        "city_id": "bigint",
    },
    # The typed form of the action log.
    "actions": {
        "action_day": "date",
        "user_id": "bigint",
        "session_id": "string",
        "page_id": "bigint",
        "action_ts": "timestamp",
        "kind": "string",
        "search_keyword": "string",
        "click_category_id": "bigint",
        "click_product_id": "bigint",
        "order_category_ids": "array<string>",
        "order_product_ids": "array<string>",
        "pay_category_ids": "array<string>",
        "pay_product_ids": "array<string>",
        "city_id": "bigint",
    },
    "user_info": {
        "user_id": "bigint",
        "username": "string",
        "full_name": "string",
        "age": "int",
        "professional": "string",
        "gender": "string",
    },
    "product_info": {
        "product_id": "bigint",
        "product_name": "string",
        "extend_info": "string",
    },
    "city_info": {"city_id": "bigint", "city_name": "string", "area": "string"},
    "ad_click_log": {
        "record_id": "bigint",
        "received_at": "timestamp",
        "line": "string",
    },
    "ad_blacklist": {"user_id": "string"},
    "ad_user_counters": {"counter_field": "string", "stored_count": "bigint"},
    "ad_geo_counters": {"counter_field": "string", "stored_count": "bigint"},
    "analysis_tasks": {"task_id": "string", "params": "string"},
}

# Alternative column names used by other loaders.
COLUMN_ALIASES = {"action_date": "date", "full_name": "name"}


class SchemaMismatch(ValueError):
    """Raised when an input does not match its declared schema."""


def get_declared_schema(table: str) -> str:
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMNS[table].items()
    )


def check_schema(df: DataFrame, table: str) -> None:
    """Raise unless ``df`` has exactly the columns and types declared for ``table``, in any order."""
    expected = set(COLUMNS[table].items())
    actual = set(df.dtypes)
    if expected != actual:
        raise SchemaMismatch(
            f"{table}: missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )


def conform_to_schema(
    df: DataFrame, table: str, required_columns: Collection[str] | None = None
) -> DataFrame:
    """Select exactly the columns declared for ``table`` from ``df``, matching them by name or alias.

    Raises if any of ``required_columns`` (all columns by default) is missing or has the wrong type. Optional columns
    that are missing or have the wrong type are filled with nulls.
    """
    actual = {(name.lower(), data_type) for name, data_type in df.dtypes}
    columns = []
    missing = []
    for name, data_type in COLUMNS[table].items():
        source = next(
            (
                alias
                for alias in (name, COLUMN_ALIASES.get(name))
                if (alias, data_type) in actual
            ),
            None,
        )
        columns.append(
            (F.col(source) if source else F.lit(None).cast(data_type)).alias(name)
        )
        if not source and (required_columns is None or name in required_columns):
            missing.append((name, data_type))
    if missing:
        raise SchemaMismatch(f"{table}: missing {missing}")
    return df.select(columns)
