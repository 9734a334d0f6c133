"""Daily category counts, updated incrementally as log deliveries arrive.

Counts are stored per delivery, and each affected date is recomputed as the sum over all deliveries. Late-arriving
rows therefore update their date without a rescan of the log, and merging a delivery is idempotent.
"""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import sum_columns
from shoptrail.functions.times import parse_date
from shoptrail.plans.categories import COUNT_COLUMNS, count_category_actions
from shoptrail.plans.ingest import normalize_actions, filter_timestamped_actions
from shoptrail.sinks.warehouse import Warehouse

DAILY_TABLE = "category_daily"
DELIVERY_TABLE = "category_delivery_counts"


def merge_batch(raw_df: DataFrame, delivery_id: str, warehouse: Warehouse) -> None:
    """Merge one delivery of raw actions, overwriting only the affected date partitions."""
    counts_df = count_category_actions(
        filter_timestamped_actions(normalize_actions(raw_df)), ["action_day"]
    )
    warehouse.replace_partitions(
        DELIVERY_TABLE,
        counts_df.withColumn("delivery_id", F.lit(delivery_id)),
        "delivery_id",
    )
    delivery_counts_df = warehouse.read(DELIVERY_TABLE)
    affected_dates_df = (
        delivery_counts_df.filter(F.col("delivery_id") == delivery_id)
        .select("action_day")
        .distinct()
    )
    daily_df = (
        delivery_counts_df.join(affected_dates_df, "action_day", "left_semi")
        .groupBy("action_day", "category_id")
        .agg(*sum_columns(*COUNT_COLUMNS))
    )
    warehouse.replace_partitions(DAILY_TABLE, daily_df, "action_day")


def read_daily_counts(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(DAILY_TABLE).select(
        "action_day", "category_id", *COUNT_COLUMNS
    )


def split_history(
    raw_df: DataFrame, max_batches: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split a backlog by ``action_date`` range into at most ``max_batches`` named batches of similar size.

    Dates are compared as strings, with nulls first, so every row is in exactly one batch even if its date is invalid.
    """
    epoch_day = F.unix_date(parse_date("action_date"))
    quantiles = F.percentile_approx(
        epoch_day, [i / max_batches for i in range(max_batches)], 100
    )
    start_dates = raw_df.agg(
        F.transform(quantiles, lambda day: F.date_from_unix_date(day).cast("string"))
    ).first()[0]
    action_date = F.col("action_date")
    for lower_bound, upper_bound in pairwise(
        [None, *sorted(set(start_dates or []))[1:], None]
    ):
        batch_df = (
            raw_df if lower_bound is None else raw_df.filter(action_date >= lower_bound)
        )
        if upper_bound is not None:
            batch_df = batch_df.filter(
                action_date.isNull() | (action_date < upper_bound)
            )
        yield f"from-{lower_bound or 'start'}", batch_df
