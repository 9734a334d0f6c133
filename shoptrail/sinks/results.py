"""Relational result tables, in which every row is tagged with the ``task_id`` of the run that wrote it."""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from itertools import batched
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.schemas import SchemaMismatch
from shoptrail.sources.tables import validate_identifier

_IDS_PER_STATEMENT = 500
_JDBC_SOURCE = "org.apache.spark.sql.execution.datasources.jdbc"


class ResultStore(Protocol):
    def has(self, table: str) -> bool: ...

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df``, creating the table if needed. Its tasks must not already have stored rows."""

    def clear(self, table: str, task_ids: Iterable[str]) -> None:
        """Delete the rows for ``task_ids`` so that they can be rewritten."""

    def read(self, table: str, task_id: str | None = None) -> DataFrame:
        """Return the rows for ``task_id``, or all rows if it is None."""


class WarehouseResults:
    """Result tables in a warehouse database, with one partition per task.

    The partition key is a hash of the task id, because an id may not be a valid directory name.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @staticmethod
    def _key(task_id: str) -> str:
        return hashlib.sha256(task_id.encode()).hexdigest()

    def has(self, table: str) -> bool:
        return self.warehouse.has(table)

    def append(self, table: str, df: DataFrame) -> None:
        self.warehouse.replace_partitions(
            table, df.withColumn("task_key", F.sha2("task_id", 256)), "task_key"
        )

    def clear(self, table: str, task_ids: Iterable[str]) -> None:
        if not self.has(table):
            return
        for chunk in batched(task_ids, _IDS_PER_STATEMENT):
            partition_specs = ", ".join(
                f"PARTITION (task_key = '{self._key(task_id)}')" for task_id in chunk
            )
            self.warehouse.spark.sql(
                f"ALTER TABLE {self.warehouse.name_of(table)} DROP IF EXISTS {partition_specs}"
            )

    def read(self, table: str, task_id: str | None = None) -> DataFrame:
        df = self.warehouse.read(table)
        return (
            df
            if task_id is None
            else df.filter(F.col("task_key") == self._key(task_id))
        ).drop("task_key")


def resolve_source_columns(
    target_columns: Sequence[str], column_mapping: Mapping[str, str]
) -> list[str]:
    """Return each target column's source column from ``column_mapping``, defaulting to its own lowercased name."""
    source_by_target = {
        target.lower(): source for target, source in column_mapping.items()
    }
    return [
        source_by_target.get(target.lower(), target.lower())
        for target in target_columns
    ]


class JdbcResults:
    """Result tables in a JDBC database such as MySQL. ``properties`` are connection settings like ``user``.

    An existing table keeps its schema, and a write fails if any of its columns has no source column.
    ``columns`` maps target columns to differently named result columns for each table, for example
    ``{"category_top10": {"taskid": "task_id"}}``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        connections: int = 8,
        columns: Mapping[str, Mapping[str, str]] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self.columns = columns or {}

    def _stored(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, validate_identifier(table), properties=self.properties
        )

    def _sources(self, table: str) -> dict[str, str]:
        target_columns = self._stored(table).columns
        source_columns = resolve_source_columns(
            target_columns, self.columns.get(table, {})
        )
        if "task_id" not in source_columns:
            raise SchemaMismatch(f"{table}: none of {target_columns} takes the task_id")
        return dict(zip(target_columns, source_columns))

    @contextmanager
    def _connection(self, table: str) -> Iterator[tuple[Any, Any, Any]]:
        """Open a raw JDBC connection, since Spark's JDBC source can't check that a table exists or delete rows."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": validate_identifier(table)}
        )
        options = getattr(jvm, f"{_JDBC_SOURCE}.JdbcOptionsInWrite")(settings)
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            yield connection, dialect, options

    def has(self, table: str) -> bool:
        with self._connection(table) as (connection, _, options):
            return getattr(self.spark._jvm, f"{_JDBC_SOURCE}.JdbcUtils").tableExists(
                connection, options
            )

    def append(self, table: str, df: DataFrame) -> None:
        options = {"numPartitions": str(self.connections)}
        if self.has(table):
            source_by_target = self._sources(table)
            if unmapped_columns := [
                target
                for target, source in source_by_target.items()
                if source not in df.columns
            ]:
                raise SchemaMismatch(
                    f"{table}: nothing fills {unmapped_columns}; map each to one of {df.columns}"
                )
            df = df.select(*source_by_target.values()).toDF(*source_by_target)
        else:
            # String columns default to a LOB type, which some databases can't compare.
            options["createTableColumnTypes"] = "task_id VARCHAR(255)"
        df.write.options(**options).jdbc(
            self.url, validate_identifier(table), "append", self.properties
        )

    def clear(self, table: str, task_ids: Iterable[str]) -> None:
        if not self.has(table):
            return
        task_id_column = next(
            target
            for target, source in self._sources(table).items()
            if source == "task_id"
        )
        with self._connection(table) as (connection, dialect, _):
            sql = f"DELETE FROM {validate_identifier(table)} WHERE {dialect.quoteIdentifier(task_id_column)} = ?"
            with closing(connection.prepareStatement(sql)) as statement:
                for task_id in task_ids:
                    statement.setString(1, task_id)
                    statement.executeUpdate()

    def read(self, table: str, task_id: str | None = None) -> DataFrame:
        df = self._stored(table).toDF(*self._sources(table).values())
        return df if task_id is None else df.filter(F.col("task_id") == task_id)
