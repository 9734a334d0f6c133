"""User traffic, retention and profiles."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import CLICK, ORDER, PAY, kind_counts, sales_kind
from shoptrail.functions.columns import (
    parse_strict_bigint,
    most_frequent,
    coalesce_zero,
    percent,
    sum_columns,
)
from shoptrail.operators.skew import repartition_by_size
from shoptrail.plans.dimensions import with_area
from shoptrail.plans.ingest import filter_timestamped_actions
from shoptrail.workspace import materialize


def build_traffic_cube(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Build a cube of action, distinct user and distinct session counts by day, area and kind; null means all.

    The cube expands its input eightfold, so the input is pre-aggregated, once by user and once by session.
    Repartitioning by user or session then lets one task aggregate all its grouping sets without another shuffle.
    """
    dimensions = ["action_day", "area", "kind"]
    base_counts = (
        filter_timestamped_actions(actions)
        .groupBy("action_day", "city_id", "kind", "user_id", "session_id")
        .count()
    )
    base_counts = materialize(with_area(base_counts, cities).drop("city_id"))
    dimension_options = (
        (F.col(name), F.lit(None).cast(base_counts.schema[name].dataType).alias(name))
        for name in dimensions
    )
    grouping_sets = F.array(
        *(F.struct(*grouping_set) for grouping_set in product(*dimension_options))
    )

    def build_entity_cube(entity_col: str, count_col: str) -> DataFrame:
        entity_counts = repartition_by_size(
            base_counts.groupBy(*dimensions, entity_col).agg(*sum_columns("count")),
            [entity_col],
        )
        cube_cells = (
            entity_counts.select(entity_col, "count", F.inline(grouping_sets))
            .groupBy(*dimensions, entity_col)
            .agg(*sum_columns("count"))
        )
        return cube_cells.groupBy(*dimensions).agg(
            F.sum("count").alias("action_count"), F.count(entity_col).alias(count_col)
        )

    return (
        build_entity_cube("user_id", "user_count")
        .unionByName(
            build_entity_cube("session_id", "session_count"), allowMissingColumns=True
        )
        .groupBy(*dimensions)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("action_count", "user_count", "session_count")
            )
        )
    )


def compute_retention(actions: DataFrame) -> DataFrame:
    """Compute day-N retention, grouping users into cohorts by their first active day."""
    user_active_days = (
        filter_timestamped_actions(actions)
        .groupBy("user_id")
        .agg(F.collect_set("action_day").alias("days"))
    )
    cohort_activity = (
        user_active_days.withColumn("cohort_date", F.array_min("days"))
        .select("cohort_date", F.explode("days").alias("day"))
        .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("day_offset"))
        .agg(F.count("*").alias("active_users"))
    )
    # Every user in a cohort is active on day 0, so the maximum daily count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return cohort_activity.withColumn("cohort_users", cohort_size).withColumn(
        "retention_pct", percent("active_users", "cohort_users")
    )


def build_user_profiles(
    users: DataFrame, actions: DataFrame, clicks: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Build one row per registered user with shop activity, most clicked category, ad clicks and blacklist status."""
    actions = actions.withColumn("kind", sales_kind())
    shop_activity = actions.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("session_count"),
        *kind_counts(CLICK, ORDER, PAY),
        F.max("action_ts").alias("last_seen"),
    )
    top_categories = (
        actions.filter("click_category_id IS NOT NULL")
        .groupBy("user_id", "click_category_id")
        .count()
        .groupBy("user_id")
        .agg(most_frequent("click_category_id", "count").alias("top_category_id"))
    )
    ad_activity = (
        clicks.select("user_id", F.lit(False).alias("is_listing"))
        .unionByName(blacklist.select("user_id", F.lit(True).alias("is_listing")))
        .groupBy(parse_strict_bigint("user_id").alias("user_id"))
        .agg(
            F.count_if(~F.col("is_listing")).alias("ad_click_count"),
            F.bool_or("is_listing").alias("listed"),
        )
    )
    profiles = users.select("user_id")
    for user_metrics in (shop_activity, top_categories, ad_activity):
        profiles = profiles.join(user_metrics, "user_id", "left")
    return profiles.select(
        "user_id",
        *(
            coalesce_zero(name).alias(name)
            for name in ("session_count", "click_count", "order_count", "pay_count")
        ),
        "top_category_id",
        "last_seen",
        coalesce_zero("ad_click_count").alias("ad_click_count"),
        F.coalesce("listed", F.lit(False)).alias("blacklisted"),
    )
