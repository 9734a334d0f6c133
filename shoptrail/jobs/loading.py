"""Jobs that load the logs into the warehouse and quarantine invalid rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.plans.audit import find_failing_rows, summarize_failures
from shoptrail.plans.ingest import normalize_actions, get_rejected_ad_records
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.tables import read_validated_table

SHOP_TABLES = ("user_visit_action", "user_info", "product_info", "city_info")
TYPED_ACTIONS = "actions"
ACTION_QUARANTINE = "action_quarantine"
AD_QUARANTINE = "ad_click_quarantine"


def _profile_columns(table: str, df: DataFrame) -> DataFrame:
    col_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(F.array(*col_stats).alias("columns")).select(
        F.lit(table).alias("table_name"), F.inline("columns")
    )


def load_warehouse(input_dir: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the action log and its dimension tables from ``input_dir``, and profile every stored column.

    All four inputs are validated before writing, so an invalid input leaves the warehouse unchanged.
    """
    input_dfs = {
        table: read_validated_table(warehouse.spark, input_dir, table)
        for table in SHOP_TABLES
    }
    profile_dfs = [
        _profile_columns(table, warehouse.replace(table, df))
        for table, df in input_dfs.items()
    ]
    return reduce(DataFrame.unionByName, profile_dfs)


def store_typed_actions(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the typed log, partitioned by day. Rows without a valid timestamp go to a separate partition."""
    return warehouse.replace(
        TYPED_ACTIONS, normalize_actions(raw_df), partition_by="action_day"
    )


def audit_actions(
    raw_df: DataFrame,
    users_df: DataFrame,
    products_df: DataFrame,
    cities_df: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Overwrite the quarantine table with invalid actions and return the failure count for each check."""
    quarantine_df = warehouse.replace(
        ACTION_QUARANTINE, find_failing_rows(raw_df, users_df, products_df, cities_df)
    )
    return summarize_failures(quarantine_df, raw_df.count())


def store_ad_rejects(records_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the quarantine table with the ad records that can't be parsed."""
    return warehouse.replace(AD_QUARANTINE, get_rejected_ad_records(records_df))
