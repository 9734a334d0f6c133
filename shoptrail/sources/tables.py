"""Batch inputs: a directory of ``<table>.parquet`` files or subdirectories, or a warehouse database."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from shoptrail.params import InvalidParameters
from shoptrail.sources.schemas import (
    check_schema,
    conform_to_schema,
    get_declared_schema,
)


def table_path(input_dir: str, table: str) -> str:
    return f"{str(input_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a table from ``input_dir`` using its declared schema."""
    return spark.read.schema(get_declared_schema(table)).parquet(
        table_path(input_dir, table)
    )


def read_validated_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Like :func:`read_table`, but raise on a schema mismatch instead of reading missing columns as null."""
    check_schema(
        spark.read.option("mergeSchema", True).parquet(table_path(input_dir, table)),
        table,
    )
    return read_table(spark, input_dir, table)


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is safe to interpolate into SQL; otherwise raise ``InvalidParameters``."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise InvalidParameters(f"{name!r} is not a valid database or table name")
    return name


def qualified_name(*parts: str) -> str:
    return ".".join(f"`{validate_identifier(part)}`" for part in parts)


def read_database_table(
    spark: SparkSession,
    database: str,
    table: str,
    required_columns: Collection[str] | None = None,
) -> DataFrame:
    """Read a warehouse table and conform it to its declared schema, since another loader may have written it."""
    return conform_to_schema(
        spark.table(qualified_name(database, table)), table, required_columns
    )
