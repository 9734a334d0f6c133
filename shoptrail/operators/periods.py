"""Aggregation over multiple time periods in a single pass.

Time is split at midnights and period boundaries into *subintervals*, each entirely inside or outside any given
period. The log is aggregated once per subinterval, and only those aggregates are joined to the periods.

``periods`` has ``first_second`` (inclusive) and ``end_second`` (exclusive) in epoch seconds; null means unbounded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY, time_bucket_index, time_bucket_start


def with_subinterval(
    df: DataFrame, periods: DataFrame, time_col: str, subinterval_col: str
) -> DataFrame:
    """Add ``subinterval_col``: the start of the subinterval containing ``time_col``, or null if the time is null."""
    boundaries = (
        periods.select(F.explode(F.array("first_second", "end_second")).alias("cut"))
        .filter(F.col("cut") % DAY != 0)
        .groupBy(time_bucket_start("cut", DAY).alias("_midnight"))
        .agg(F.collect_set("cut").alias("_cuts"))
    )
    latest_boundary = F.array_max(
        F.filter("_cuts", lambda boundary: boundary <= F.col(time_col))
    )
    return (
        df.withColumn("_midnight", time_bucket_start(time_col, DAY))
        .join(boundaries, "_midnight", "left")
        .withColumn(subinterval_col, F.coalesce(latest_boundary, "_midnight"))
        .drop("_midnight", "_cuts")
    )


def covers_subinterval(subinterval_col: str) -> Column:
    """Return whether a period covers the subinterval. Only a fully unbounded period covers a null subinterval."""
    start = F.col("first_second")
    end = F.col("end_second")
    return (start.isNull() | (start <= F.col(subinterval_col))) & (
        end.isNull() | (F.col(subinterval_col) < end)
    )


def join_periods(
    subintervals: DataFrame, periods: DataFrame, subinterval_col: str
) -> DataFrame:
    """Join each row of ``subintervals`` to every period that covers it, using an equi-join on the day."""
    day = time_bucket_index(subinterval_col, DAY)
    min_day, max_day = (
        F.lit(value or 0) for value in subintervals.agg(F.min(day), F.max(day)).first()
    )
    first_day = F.greatest(time_bucket_index("first_second", DAY), min_day)
    last_day = F.least(time_bucket_index("end_second", DAY), max_day)
    days = F.when(first_day <= last_day, F.sequence(first_day, last_day)).otherwise(
        F.array().cast("array<bigint>")
    )
    period_days = periods.withColumn(
        "_day", F.explode(F.array_append(days, F.lit(None).cast("long")))
    )
    return subintervals.join(
        period_days, day.eqNullSafe(F.col("_day")) & covers_subinterval(subinterval_col)
    ).drop("_day")
