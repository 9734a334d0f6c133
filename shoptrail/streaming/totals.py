"""Running aggregates in Spark's state store.

By default the state never expires, so arbitrarily late rows are counted. Setting ``max_lateness``, such as
``"3 days"``, adds a watermark: older rows are then dropped and their state is evicted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY, epoch_seconds_to_date


def aggregate_by_slot(
    df: DataFrame,
    time_col: str,
    window_seconds: int,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    max_lateness: str | None,
) -> DataFrame:
    """Aggregate by tumbling window and ``keys``. The ``start`` column is the window start in epoch seconds."""
    if max_lateness:
        df = df.withWatermark(time_col, max_lateness)
    aggregated = df.groupBy(F.window(time_col, f"{window_seconds} seconds"), *keys).agg(
        *agg_exprs
    )
    return aggregated.withColumn("start", F.unix_seconds("window.start")).drop("window")


def aggregate_daily_clicks(
    clicks: DataFrame,
    keys: Sequence[str],
    max_lateness: str | None,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``click_count`` and any ``extra_aggs``, grouped by ``click_date`` and ``keys``."""
    totals = aggregate_by_slot(
        clicks,
        "event_time",
        DAY,
        keys,
        [F.count("*").alias("click_count"), *extra_aggs],
        max_lateness,
    )
    return totals.withColumn("click_date", epoch_seconds_to_date("start")).drop("start")
