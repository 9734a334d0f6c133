"""Category popularity rankings, demographic breakdowns and conversion rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import (
    CLICK,
    ORDER,
    PAY,
    is_kind,
    kind_counts,
    sales_kind,
    attributed_ids,
)
from shoptrail.functions.columns import coalesce_zero, percent, sum_where, sum_columns
from shoptrail.functions.times import consecutive_dates
from shoptrail.operators.ranking import top_k
from shoptrail.plans.dimensions import with_demographics
from shoptrail.plans.ingest import filter_timestamped_actions

COUNT_COLUMNS = ("click_count", "order_count", "pay_count")


def popularity_order() -> list[Column]:
    """Return the sort order: clicks, orders and payments descending, then id as a deterministic tiebreaker."""
    return [*(F.desc(name) for name in COUNT_COLUMNS), F.asc("category_id")]


def explode_category_actions(actions: DataFrame) -> DataFrame:
    """Explode clicks, orders and payments into one row per referenced ``category_id``."""
    return actions.withColumn("kind", sales_kind()).withColumn(
        "category_id", F.explode(attributed_ids("category"))
    )


def count_category_actions(
    actions: DataFrame, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Count clicks, orders and payments by ``group_cols`` and category."""
    return (
        explode_category_actions(actions)
        .groupBy(*group_cols, "category_id")
        .agg(*kind_counts(CLICK, ORDER, PAY))
    )


def get_top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most popular categories with their rank."""
    return top_k(count_category_actions(actions), [], popularity_order(), n)


def _filter_category_clicks(actions: DataFrame) -> DataFrame:
    category = F.col("click_category_id")
    return actions.filter(category.isNotNull()).withColumn(
        "category_id", category.cast("string")
    )


def count_session_clicks(actions: DataFrame, top_categories: DataFrame) -> DataFrame:
    """Count clicks per session in each of ``top_categories`` (at most ``n`` rows from :func:`get_top_categories`)."""
    return (
        _filter_category_clicks(actions)
        .filter(F.col("session_id").isNotNull())
        .join(F.broadcast(top_categories), "category_id", "left_semi")
        .groupBy("category_id", "session_id")
        .agg(F.count("*").alias("click_count"))
    )


def get_top_sessions(
    actions: DataFrame, top_categories: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` sessions with the most clicks in each of ``top_categories``."""
    return top_k(
        count_session_clicks(actions, top_categories),
        ["category_id"],
        [F.desc("click_count"), "session_id"],
        k,
    )


def click_total(top_categories: DataFrame) -> DataFrame:
    """Sum the clicks across ``top_categories``, including clicks without a session."""
    return top_categories.agg(coalesce_zero("sum(click_count)").alias("click_total"))


def compute_conversion_rates(actions: DataFrame) -> DataFrame:
    """Compute action counts, distinct paying users, and click-to-order and order-to-payment rates per category."""
    paying_users = F.count_distinct(F.when(is_kind(PAY), F.col("user_id")))
    return (
        explode_category_actions(actions)
        .groupBy("category_id")
        .agg(*kind_counts(CLICK, ORDER, PAY), paying_users.alias("paying_users"))
        .withColumn("order_rate_pct", percent("order_count", "click_count"))
        .withColumn("pay_rate_pct", percent("pay_count", "order_count"))
    )


def compute_rank_movement(actions: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` categories by trailing 7-day clicks, with their previous day's rank.

    Days with no clicks are not ranked.
    """
    day = F.col("action_day")
    daily = (
        filter_timestamped_actions(_filter_category_clicks(actions))
        .groupBy(day.alias("click_day"), "category_id")
        .count()
    )
    weekly = (
        daily.withColumn("action_day", F.explode(consecutive_dates("click_day", 7)))
        .groupBy("action_day", "category_id")
        .agg(
            F.sum("count").alias("clicks_7d"),
            sum_where(F.col("click_day") == day, "count").alias("day_clicks"),
        )
    )
    day_window = Window.partitionBy("action_day")
    ranked = weekly.withColumns(
        {
            "rank": F.row_number().over(
                day_window.orderBy(F.desc("clicks_7d"), "category_id")
            ),
            "busiest": F.max("day_clicks").over(day_window),
        }
    ).filter(F.col("busiest") > 0)
    category_window = Window.partitionBy("category_id").orderBy("action_day")
    previous_rank = F.when(
        F.lag(day).over(category_window) == F.date_sub(day, 1),
        F.lag("rank").over(category_window),
    )
    return ranked.select(
        "action_day",
        "category_id",
        "rank",
        "clicks_7d",
        "day_clicks",
        previous_rank.alias("previous_rank"),
    ).filter(F.col("rank") <= n)


def get_top_categories_by_segment(
    actions: DataFrame, users: DataFrame, n: int = 10
) -> DataFrame:
    """Return the ``n`` most popular categories per gender and age band."""
    segment_keys = ["gender", "age_band"]
    counts = (
        with_demographics(count_category_actions(actions, ["user_id"]), users)
        .groupBy(*segment_keys, "category_id")
        .agg(*sum_columns(*COUNT_COLUMNS))
    )
    return top_k(counts, segment_keys, popularity_order(), n)
