"""Live monitoring of the ad stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.ad_lines import FIELD_COUNT, is_valid_click
from shoptrail.functions.columns import sum_columns
from shoptrail.functions.times import time_bucket_start
from shoptrail.operators.ranking import top_k
from shoptrail.streaming.base import AdJob
from shoptrail.workspace import cached

_ARRIVAL_ORDER = ["received_at", "record_id"]


class StreamMonitor(AdJob):
    """Tracks click count, reject count, maximum delay and first clicks per time slot, and previews each batch."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        slot_seconds: int = 5,
        preview_clicks: int = 10,
        show: Callable[[str], None] = print,
    ):
        super().__init__(spark, location)
        self.slot_seconds = slot_seconds
        self.preview_clicks = preview_clicks
        self.show = show
        schema = (
            "slot bigint, click_count bigint, reject_count bigint, max_delay_ms bigint, "
            "firsts array<struct<received_at timestamp, record_id bigint, click string>>"
        )
        self.slots = self.keyed_table("slots", schema, ["slot"], order=["slot"])

    def transform(self, source: DataFrame) -> DataFrame:
        """Return each record with its arrival ``slot`` and its five fields as ``click`` (null if malformed)."""
        click = F.when(
            is_valid_click("line"), F.substring_index("line", " ", FIELD_COUNT)
        )
        slot = time_bucket_start("unix_seconds(received_at)", self.slot_seconds)
        return source.select(*_ARRIVAL_ORDER, click.alias("click"), slot.alias("slot"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            valid_clicks = batch_df.filter("click IS NOT NULL")
            preview_rows = (
                valid_clicks.orderBy(_ARRIVAL_ORDER)
                .limit(self.preview_clicks)
                .collect()
            )
            self.show(
                "\n".join([f"Batch {batch_id}", *(row.click for row in preview_rows)])
            )

            metrics = batch_df.groupBy("slot").agg(
                F.count("click").alias("click_count"),
                F.expr("count_if(click IS NULL) AS reject_count"),
                F.expr(
                    "max(unix_millis(received_at) - bigint(substring_index(click, ' ', 1))) AS max_delay_ms"
                ),
            )
            first_clicks = top_k(
                valid_clicks, ["slot"], _ARRIVAL_ORDER, self.preview_clicks
            ).groupBy("slot")
            first_clicks = first_clicks.agg(
                F.collect_list(F.struct(*_ARRIVAL_ORDER, "click")).alias("firsts")
            )
            self.slots.merge(
                metrics.join(first_clicks, "slot", "left"), self._combined, batch_id
            )

    def _combined(self, partial_metrics: DataFrame) -> DataFrame:
        """Merge partial aggregates from different batches into one row per slot."""
        first_clicks = F.slice(
            F.sort_array(F.flatten(F.collect_list("firsts"))), 1, self.preview_clicks
        )
        return partial_metrics.groupBy("slot").agg(
            *sum_columns("click_count", "reject_count"),
            F.max("max_delay_ms").alias("max_delay_ms"),
            first_clicks.alias("firsts"),
        )

    def result(self) -> DataFrame:
        metric_exprs = [
            "click_count",
            "reject_count",
            "max_delay_ms",
            "firsts.click AS preview",
        ]
        return self.slots.read().selectExpr(
            "timestamp_seconds(slot) AS batch_start", *metric_exprs
        )
