"""Ad-click counts, rankings and trends. The basic counts also support streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import ORDER, is_kind
from shoptrail.functions.columns import parse_strict_bigint
from shoptrail.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    minute_second_label,
    time_bucket_index,
    time_bucket_start,
)
from shoptrail.operators.ordered import SlicedWindowSpec, fill_forward
from shoptrail.operators.ranking import top_k
from shoptrail.plans.ingest import filter_timestamped_actions

USER_AD_KEYS = ["click_date", "user_id", "ad_id"]
CITY_AD_KEYS = ["click_date", "area", "city", "ad_id"]
AREA_AD_KEYS = ["click_date", "area", "ad_id"]
DAY_AREA_KEYS = ["click_date", "area"]


def count_clicks(clicks: DataFrame, group_cols: Sequence[Column | str]) -> DataFrame:
    return clicks.groupBy(*group_cols).agg(F.count("*").alias("click_count"))


def roll_up_counts(counts: DataFrame, group_cols: Sequence[Column | str]) -> DataFrame:
    """Roll click counts up to the coarser grain given by ``group_cols``."""
    return counts.groupBy(*group_cols).agg(F.sum("click_count").alias("click_count"))


def ad_ranking_order() -> list[Column]:
    return [F.desc("click_count"), F.asc("ad_id")]


def get_top_ads(area_counts: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most clicked ads per day and area."""
    return top_k(area_counts, DAY_AREA_KEYS, ad_ranking_order(), k)


def count_clicks_by_bucket(clicks: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Count clicks per time bucket across all ads; ``label`` is the bucket start formatted as ``mm:ss``."""
    return count_clicks(
        clicks, [time_bucket_start("second", bucket_seconds).alias("start")]
    ).select(
        F.timestamp_seconds("start").alias("bucket_start"),
        minute_second_label("start").alias("label"),
        "click_count",
    )


def build_geo_rollup(clicks: DataFrame) -> DataFrame:
    """Count daily clicks and distinct users per ad by city, area and overall, with each row's share of its parent."""
    day_ad_keys = ["click_date", "ad_id"]
    # Area and city are never null in the input, so a null identifies a subtotal row.
    level = (
        F.when(F.col("area").isNull(), "all")
        .when(F.col("city").isNull(), "area")
        .otherwise("city")
    )
    totals = (
        clicks.groupingSets([CITY_AD_KEYS, AREA_AD_KEYS, day_ad_keys], *CITY_AD_KEYS)
        .agg(
            F.count("*").alias("click_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
        .withColumn("level", level)
    )
    is_city = F.col("level") == "city"
    parent_window = Window.partitionBy(
        *day_ad_keys, "level", F.when(is_city, F.col("area"))
    )
    share = F.when(
        F.col("level") != "all",
        F.col("click_count") / F.sum("click_count").over(parent_window) * 100,
    )
    return totals.select(
        *day_ad_keys,
        "level",
        "area",
        "city",
        "click_count",
        "user_count",
        share.alias("share_pct"),
    )


def detect_click_spikes(
    clicks: DataFrame, min_clicks: int = 10, factor: int = 5
) -> DataFrame:
    """Find minutes in which an ad reaches both ``min_clicks`` and ``factor`` times its previous 60-minute mean."""
    count = F.col("click_count")
    minute_counts = clicks.groupBy(
        "ad_id", time_bucket_start("second", MINUTE).alias("start")
    ).agg(
        F.count("*").alias("click_count"),
        F.count_distinct("user_id").alias("user_count"),
    )
    # The window is partitioned by day, so replicate each day's last hour into the next day for the lookback.
    event_day = time_bucket_index("start", DAY)
    partition_days = F.sequence(event_day, time_bucket_index(f"start + {HOUR}", DAY))
    lookback_window = (
        Window.partitionBy("ad_id", "day").orderBy("start").rangeBetween(-HOUR, -MINUTE)
    )
    return (
        minute_counts.withColumn("day", F.explode(partition_days))
        .withColumn(
            "previous_hour_clicks",
            F.coalesce(F.sum(count).over(lookback_window), F.lit(0)),
        )
        .filter((F.col("day") == event_day) & (count >= min_clicks))
        .filter(count * (HOUR // MINUTE) >= F.col("previous_hour_clicks") * factor)
        .select(
            "ad_id",
            F.timestamp_seconds("start").alias("minute_start"),
            count,
            "previous_hour_clicks",
            "user_count",
        )
    )


def attribute_orders(
    clicks: DataFrame, actions: DataFrame, lookback_seconds: int = DAY
) -> DataFrame:
    """Count clicks and orders per ad, using last-click attribution within the lookback window.

    This is an as-of join. Orders have second precision, so only a user's last click up to each second is eligible.
    """
    last_clicks = (
        clicks.groupBy(
            parse_strict_bigint("user_id").alias("user_id"),
            F.expr("ceil(event_ms / 1000) AS second"),
        )
        .agg(
            F.lit(0).alias("orders"),
            F.max(F.struct("event_ms", "record_id", "ad_id")).alias("click"),
        )
        .filter(F.col("user_id").isNotNull())
    )
    orders = (
        filter_timestamped_actions(actions.filter(is_kind(ORDER)))
        .groupBy("user_id", "second")
        .agg(F.count("*").alias("orders"))
    )
    events = last_clicks.unionByName(orders, allowMissingColumns=True).withColumn(
        "day", time_bucket_index("second", DAY)
    )
    attributed_orders = (
        fill_forward(
            events, SlicedWindowSpec(["user_id"], "day", ["second", "orders"]), "click"
        )
        .filter(
            (F.col("orders") > 0)
            & ((F.col("second") - lookback_seconds) * 1000 <= F.col("click.event_ms"))
        )
        .groupBy("click.ad_id")
        .agg(
            F.sum("orders").alias("order_count"),
            F.count_distinct("user_id").alias("ordering_users"),
        )
    )
    return (
        count_clicks(clicks, ["ad_id"])
        .join(attributed_orders, "ad_id", "left")
        .fillna(0)
    )
