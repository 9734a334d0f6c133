"""Erase user data from the tables that contain user ids."""

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.skew import lookup_join
from shoptrail.sources.tables import read_validated_table, read_table, table_path
from shoptrail.workspace import ScratchSpace, resolve_hadoop_path, materialize

# Per-table SQL expression that extracts the user id as a string, even from an otherwise malformed line.
_USER_ID_EXPRS = {
    "user_info": "string(user_id)",
    "user_visit_action": "string(user_id)",
    "ad_click_log": "regexp_extract(line, '^ *+(?:[^ ]++ ++){3}([^ ]++)')",
    "ad_user_counters": "regexp_extract(counter_field, '(?s)^[^_]*+_(.*)_')",
    "ad_blacklist": "user_id",
}


def _mark_erased_rows(df: DataFrame, table: str, users_df: DataFrame) -> DataFrame:
    """Add an ``erased`` column containing the row's user id if it is in ``users_df``, otherwise null."""
    return lookup_join(
        df.withColumn("named", F.expr(_USER_ID_EXPRS[table])),
        users_df,
        ["named"],
        "left",
    )


def _write_atomically(df: DataFrame, path: str) -> None:
    """Write to a temporary path, then rename it to ``path``. Skip the write if an earlier run already created it."""
    fs, final_path = resolve_hadoop_path(df.sparkSession, path)
    if not fs.exists(final_path):
        temp_suffix = f".attempt-{uuid.uuid4().hex}"
        df.write.parquet(path + temp_suffix)
        if not fs.rename(final_path.suffix(temp_suffix), final_path):
            raise OSError(f"could not move {path}{temp_suffix} into place")


def _validated_row_count(table: str) -> Column:
    is_valid = F.expr("rows_left = 0 AND rows_before = rows_erased + rows_after")
    validation_error = F.raise_error(
        f"the stored {table} is not the input without these users"
    )
    return F.when(is_valid, F.col("rows_after")).otherwise(validation_error)


def erase_users(
    spark: SparkSession, input_dir: str, output_dir: str, users_df: DataFrame
) -> DataFrame:
    """Copy tables from ``input_dir`` to ``output_dir``, excluding each given ``user_id``, and return audit counts.

    Erased rows are never written to ``output_dir``, and each table is read back to verify this. Rerunning after a
    failure writes only the missing tables. ``input_dir`` is not modified: its owner is responsible for migrating
    readers and deleting the old tables.
    """
    with ScratchSpace() as scratch:
        users_df = scratch.keep(
            users_df.selectExpr(
                "string(user_id) AS named", "string(user_id) AS erased"
            ).distinct()
        )
        audit_dfs = []
        for table in _USER_ID_EXPRS:
            input_df = read_validated_table(spark, input_dir, table)
            before_df = _mark_erased_rows(input_df, table, users_df)
            _write_atomically(
                before_df.filter("erased IS NULL").select(input_df.columns),
                table_path(output_dir, table),
            )
            after_df = _mark_erased_rows(
                read_table(spark, output_dir, table), table, users_df
            )
            combined_df = before_df.selectExpr("erased", "true AS given").union(
                after_df.selectExpr("erased", "false")
            )
            counts_df = combined_df.selectExpr(
                f"'{table}' AS table_name",
                "count_if(given) AS rows_before",
                "count(erased) FILTER (WHERE given) AS rows_erased",
                "count_if(NOT given) AS rows_after",
                "count(DISTINCT erased) AS users_found",
                "count(erased) FILTER (WHERE NOT given) AS rows_left",
            )
            audit_dfs.append(
                counts_df.withColumn("rows_after", _validated_row_count(table)).drop(
                    "rows_left"
                )
            )
        return materialize(reduce(DataFrame.union, audit_dfs))
