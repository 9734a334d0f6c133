"""Estimate distinct visitors per page over any date range from stored daily HyperLogLog sketches.

Daily distinct counts are not additive, but their sketches can be merged, so weekly counts do not require
rescanning the log.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import consecutive_dates
from shoptrail.plans.ingest import filter_timestamped_actions
from shoptrail.sinks.warehouse import Warehouse

SKETCH_TABLE = "page_visitor_sketches"
DELIVERY_TABLE = "page_visitor_delivery_sketches"

# 2^13 registers: at most 4 KB per sketch, with a standard error of about 1.1%.
_SKETCH_PRECISION = 13


def merge_sketches(
    actions: DataFrame, batch_id: str, warehouse: Warehouse
) -> DataFrame:
    """Merge a batch of ``actions`` into the sketches for each day and page, and return the full sketch table.

    Per-batch sketches are retained, and each affected day is recomputed as their union. Late-arriving rows
    therefore count toward their event date, and replaying a batch is idempotent.
    """
    sketches = (
        filter_timestamped_actions(actions)
        .groupBy("action_day", "page_id")
        .agg(
            F.count("*").alias("views"),
            F.hll_sketch_agg("user_id", _SKETCH_PRECISION).alias("visitors"),
        )
    )
    warehouse.replace_partitions(
        DELIVERY_TABLE,
        sketches.withColumn("delivery_id", F.lit(batch_id)),
        "delivery_id",
    )
    batch_sketches = warehouse.read(DELIVERY_TABLE)
    affected_days = (
        batch_sketches.filter(F.col("delivery_id") == batch_id)
        .select("action_day")
        .distinct()
    )
    daily_sketches = (
        batch_sketches.join(affected_days, "action_day", "left_semi")
        .groupBy("action_day", "page_id")
        .agg(
            F.sum("views").alias("views"), F.hll_union_agg("visitors").alias("visitors")
        )
    )
    warehouse.replace_partitions(SKETCH_TABLE, daily_sketches, "action_day")
    return warehouse.read(SKETCH_TABLE)


def estimate_weekly_visitors(sketches: DataFrame) -> DataFrame:
    """Return view counts and estimated daily and trailing 7-day visitors for each day and page with views."""
    is_window_end = F.col("action_day") == F.col("last_day")
    return (
        sketches.withColumn("last_day", F.explode(consecutive_dates("action_day", 7)))
        .groupBy("last_day", "page_id")
        .agg(
            F.max(F.when(is_window_end, F.col("views"))).alias("views"),
            F.max(F.when(is_window_end, F.hll_sketch_estimate("visitors"))).alias(
                "approx_users_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("approx_users_7d"),
        )
        .filter("views IS NOT NULL")
        .withColumnRenamed("last_day", "action_day")
    )
