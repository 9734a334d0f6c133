"""Day-ahead forecasting of hourly ad clicks per area."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import (
    DAY,
    HOUR,
    epoch_seconds_to_date,
    date_to_epoch_seconds,
)
from shoptrail.workspace import materialize

# Weight, in clicks, of the global hourly distribution used as a prior for each area.
_PRIOR_CLICKS = 10_000


def forecast_hourly_clicks(
    clicks: DataFrame, day: date, history_days: int = 6
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` clicks for each area and hour of ``day``.

    An area's mean daily volume is allocated by its hourly distribution, which is smoothed towards the global
    distribution to stabilize low-volume areas. The forecast only uses clicks received before ``day``.
    """
    click_date = F.col("click_date")
    is_history = (click_date < day) & (
        epoch_seconds_to_date("unix_seconds(received_at)") < day
    )
    counts = materialize(
        clicks.filter(click_date.between(day - timedelta(history_days), day))
        .groupBy("area", F.expr(f"int(second % {DAY} div {HOUR}) AS hour"))
        .agg(
            F.count_if(is_history).alias("past"),
            F.count_if(click_date == day).alias("actual"),
        )
    )
    area_totals = (
        counts.groupBy("area").agg(F.sum("past").alias("volume")).filter("volume > 0")
    )
    grid = area_totals.withColumn("hour", F.expr("explode(sequence(0, 23))"))
    hourly_counts = grid.join(counts, ["area", "hour"], "left").fillna(0)
    hour_window = Window.partitionBy("hour")
    global_share = F.sum("past").over(hour_window) / F.sum("volume").over(hour_window)
    smoothed_share = (F.col("past") + _PRIOR_CLICKS * global_share) / (
        F.col("volume") + _PRIOR_CLICKS
    )
    return hourly_counts.select(
        "area",
        F.timestamp_seconds(
            date_to_epoch_seconds(f"DATE '{day}'") + F.col("hour") * HOUR
        ).alias("hour_start"),
        (smoothed_share * F.col("volume") / history_days).alias("forecast"),
        "actual",
    )
