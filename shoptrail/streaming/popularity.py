"""Real-time category and product popularity, computed from the raw action stream."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import CLICK, ORDER, PAY, kind_counts
from shoptrail.functions.columns import coalesce_zero, sum_columns
from shoptrail.functions.times import HOUR, epoch_seconds_to_date
from shoptrail.plans.categories import explode_category_actions, popularity_order
from shoptrail.plans.ingest import normalize_actions, filter_timestamped_actions
from shoptrail.plans.products import filter_product_clicks
from shoptrail.streaming.base import StreamingJob
from shoptrail.streaming.rankings import update_rankings
from shoptrail.streaming.totals import aggregate_by_slot


class CategoryLeaderboard(StreamingJob):
    """Maintains the ``n`` most popular categories per one-hour tumbling window."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        n: int = 10,
        max_lateness: str | None = None,
    ):
        super().__init__(spark, location)
        self.n, self.max_lateness = n, max_lateness
        schema = (
            "action_day date, hour_start timestamp, category_id string, "
            "click_count bigint, order_count bigint, pay_count bigint, rank int"
        )
        self.board = self.keyed_table(
            "board", schema, ["action_day", "hour_start"], order=["action_day"]
        )

    def transform(self, source: DataFrame) -> DataFrame:
        category_actions = explode_category_actions(
            filter_timestamped_actions(normalize_actions(source))
        )
        agg_exprs = kind_counts(CLICK, ORDER, PAY)
        totals = aggregate_by_slot(
            category_actions,
            "action_ts",
            HOUR,
            ["category_id"],
            agg_exprs,
            self.max_lateness,
        )
        time_cols = {
            "action_day": epoch_seconds_to_date("start"),
            "hour_start": F.timestamp_seconds("start"),
        }
        return totals.withColumns(time_cols).drop("start")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        update_rankings(
            self.board, batch, "category_id", popularity_order(), self.n, batch_id
        )

    def result(self) -> DataFrame:
        return self.board.read().drop("action_day")


class HotProducts(StreamingJob):
    """Tracks heavy hitters (products with at least ``min_share`` of all clicks) using a fixed number of counters.

    Uses a mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012). Each batch is counted
    exactly and merged into the counters, which are then decremented by the largest evicted count. ``shortfall``,
    the sum of those decrements, bounds every counter's error and stays below ``min_share / 4`` of all clicks.
    """

    def __init__(self, spark: SparkSession, location: str, min_share: float = 0.001):
        super().__init__(spark, location)
        self.min_share = min_share
        self.capacity = math.ceil(4 / min_share)
        schema = "total_clicks bigint, shortfall bigint, counters array<struct<clicks: bigint, product_id: bigint>>"
        self.summary = self.snapshot_table("summary", schema)

    def transform(self, source: DataFrame) -> DataFrame:
        return filter_product_clicks(normalize_actions(source)).select(
            F.lit(1).alias("clicks"), "product_id"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous_summary = self.summary.read(before=batch_id)
        total_clicks, error_bound = previous_summary.select(
            "total_clicks", "shortfall"
        ).first() or (0, 0)
        merged_counts = (
            previous_summary.select(F.inline("counters"))
            .unionByName(batch)
            .groupBy("product_id")
            .agg(*sum_columns("clicks"))
        )
        top_products = merged_counts.orderBy(F.desc("clicks"), "product_id").limit(
            self.capacity + 1
        )
        ranked = top_products.selectExpr(
            "sort_array(collect_list(struct(clicks, product_id)), false) AS ranked"
        )
        decrement_expr = (
            "transform(ranked, c -> struct(c.clicks - cut AS clicks, c.product_id))"
        )
        summary = ranked.withColumn(
            "cut", coalesce_zero(f"get(ranked, {self.capacity}).clicks")
        ).selectExpr(
            f"{total_clicks + batch.count()} AS total_clicks",
            f"{error_bound} + cut AS shortfall",
            f"filter({decrement_expr}, c -> c.clicks > 0) AS counters",
        )
        self.summary.write(summary, batch_id)

    def result(self) -> DataFrame:
        return (
            self.summary.read()
            .select("total_clicks", "shortfall", F.inline("counters"))
            .filter(
                (F.col("clicks") + F.col("shortfall")) / F.col("total_clicks")
                >= self.min_share
            )
            .selectExpr(
                "product_id", "clicks + shortfall AS approx_clicks", "total_clicks"
            )
        )
