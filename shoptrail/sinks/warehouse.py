"""A database of managed Parquet tables in the session's catalog."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sinks.layout import apply_write_layout
from shoptrail.sources.tables import qualified_name
from shoptrail.workspace import new_run_folder


class Warehouse:
    """Manages the tables in ``database``, creating it if needed at ``location`` or the catalog's default location."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark, self.database = spark, database
        statement = f"CREATE DATABASE IF NOT EXISTS {qualified_name(database)}"
        if location:
            spark.sql(f"{statement} LOCATION :location", args={"location": location})
        else:
            spark.sql(statement)

    @classmethod
    def for_run(cls, spark: SparkSession, job_name: str) -> "Warehouse":
        """Create a uniquely named database in the shared directory, for a run that does not specify one."""
        return cls(
            spark,
            f"shoptrail_{job_name}_{uuid.uuid4().hex[:12]}",
            new_run_folder(spark, job_name),
        )

    def name_of(self, table: str) -> str:
        return qualified_name(self.database, table)

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name_of(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name_of(table))

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table's data and schema with ``df``, and return the saved table."""
        output_df = apply_write_layout(df, partition_by) if partition_by else df
        output_df.write.saveAsTable(
            self.name_of(table), "parquet", "overwrite", partition_by
        )
        return self.read(table).select(df.columns)

    def replace_partitions(self, table: str, df: DataFrame, partition_by: str) -> None:
        """Write ``df`` using dynamic partition overwrite, creating the table if needed.

        Partitions absent from ``df`` are unchanged, and jobs that write different partitions can run concurrently.
        """
        schema_ddl = ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name_of(table)} ({schema_ddl}) USING parquet
                PARTITIONED BY ({partition_by}) OPTIONS (partitionOverwriteMode 'dynamic')"""
        )
        aligned_df = df.select(self.read(table).columns)
        apply_write_layout(aligned_df, partition_by).write.insertInto(
            self.name_of(table), overwrite=True
        )
