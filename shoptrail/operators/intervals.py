"""Operators on time intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_run_number(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
) -> DataFrame:
    """Add a 1-based ``run`` number per key, shared by intervals that overlap or are at most ``max_gap`` apart.

    This is a gaps-and-islands grouping. Events in the same time bucket of length ``max_gap`` always share a run,
    so callers pre-aggregate them to one interval per bucket. The number of buckets then bounds the rows per key,
    regardless of the event count.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(
        F.col(start_col) - previous_max_end > max_gap, F.lit(True)
    )
    return (
        intervals.withColumn("_opens", is_run_start)
        .withColumn(
            "run",
            F.count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .drop("_opens")
    )
