"""Data quality checks for the raw action log: formats, referential integrity and duplicates."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import KIND_PREDICATES, NO_ID
from shoptrail.functions.columns import pushdown_barrier, sum_where
from shoptrail.functions.times import parse_epoch_seconds
from shoptrail.operators.skew import lookup_join, repartition_by_size
from shoptrail.plans.ingest import ID_LIST_COLUMNS

REPEATED_ROW = "repeated_row"


def _is_malformed_id_list(name: str) -> Column:
    ids = F.col(name)
    return ids.rlike("[^0-9,]") | F.concat(F.lit(","), ids, F.lit(",")).contains(",,")


def _build_row_checks() -> dict[str, Column]:
    """Return the failure condition of each row-level check, keyed by check name."""
    has_time = F.col("has_time")
    return {
        "null_session": F.col("session_id").isNull(),
        "bad_time": ~has_time,
        "date_mismatch": has_time
        & ~F.col("action_date").eqNullSafe(F.substring("action_time", 1, 10)),
        "mixed_kinds": reduce(
            add,
            (F.expr(predicate).cast("int") for predicate in KIND_PREDICATES.values()),
        )
        > 1,
        "bad_list": reduce(or_, map(_is_malformed_id_list, ID_LIST_COLUMNS)),
        "unknown_user": F.col("known_user").isNull(),
        "unknown_city": F.col("known_city").isNull(),
        "unknown_product": (F.col("click_product_id") != NO_ID)
        & F.col("known_product").isNull(),
    }


def find_failing_rows(
    raw: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return the rows that fail any check, with the check names in ``failed_checks``.

    Each output row represents ``copies`` identical input rows. The first occurrence is reported separately;
    its duplicates, which also fail ``repeated_row``, are collapsed into one row.
    """
    # Nearly all rows are unique, so map-side aggregation would only buffer a whole input split in memory.
    distinct_rows = (
        repartition_by_size(raw, raw.columns)
        .groupBy(*raw.columns)
        .agg(F.count("*").alias("occurrences"))
    )
    for foreign_key, dimension, primary_key, match_flag in (
        ("city_id", cities, "city_id", "known_city"),
        ("click_product_id", products, "product_id", "known_product"),
        ("user_id", users, "user_id", "known_user"),
    ):
        dimension_keys = dimension.select(
            F.col(primary_key).alias(foreign_key), F.lit(True).alias(match_flag)
        )
        distinct_rows = lookup_join(
            distinct_rows, dimension_keys, [foreign_key], "left"
        )
    failed_csv = F.concat_ws(
        ",",
        *(F.when(condition, name) for name, condition in _build_row_checks().items())
    )
    failing_rows = (
        distinct_rows.withColumn(
            "has_time", pushdown_barrier(parse_epoch_seconds("action_time").isNotNull())
        )
        .withColumn("failed", pushdown_barrier(failed_csv))
        .filter((F.col("failed") != "") | (F.col("occurrences") > 1))
    )
    failed_checks = F.array_remove(F.split("failed", ","), "")
    original = F.struct(
        failed_checks.alias("failed_checks"),
        (F.col("failed") != "").cast("long").alias("copies"),
    )
    duplicates = F.struct(
        F.array_append(failed_checks, REPEATED_ROW).alias("failed_checks"),
        (F.col("occurrences") - 1).alias("copies"),
    )
    return failing_rows.select(
        *raw.columns, F.inline(F.array(original, duplicates))
    ).filter(F.col("copies") > 0)


def summarize_failures(failing_rows: DataFrame, total_rows: int) -> DataFrame:
    """Count failed rows per check, including checks with no failures."""
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            sum_where(F.array_contains("failed_checks", name), "copies").alias(
                "failed_rows"
            ),
        )
        for name in (*_build_row_checks(), REPEATED_ROW)
    ]
    summary = failing_rows.agg(F.array(*checks).alias("checks"))
    return summary.select(
        F.inline("checks"), F.lit(total_rows).cast("long").alias("total_rows")
    )
