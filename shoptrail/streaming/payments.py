"""Detection of unpaid orders in the raw action stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import ORDER, PAY, action_kind, is_kind
from shoptrail.functions.columns import pushdown_barrier
from shoptrail.functions.times import (
    MINUTE,
    epoch_seconds_to_date,
    parse_epoch_seconds,
    time_bucket_start,
)
from shoptrail.streaming.base import StreamingJob
from shoptrail.workspace import cached

# Join keys for matching an order to its candidate payments.
_JOIN_KEYS = ["slot_day", "slot", "session_id", "products"]
_JOIN_KEY_SCHEMA = "slot_day date, slot bigint, session_id string, products string"


class UnpaidOrders(StreamingJob):
    """Tracks orders with no payment for the same session and product list within ``wait_seconds``.

    An alert is added as soon as an order arrives and removed once a payment made within the timeout is seen,
    regardless of arrival order or lateness. Event time is bucketed into slots of ``wait_seconds``. An order is paid
    if the last payment in its slot is at or after the order time, or the first payment in the next slot is within
    the timeout, so two timestamps per slot summarize any number of payments.
    """

    def __init__(
        self, spark: SparkSession, location: str, wait_seconds: int = 30 * MINUTE
    ):
        super().__init__(spark, location)
        self.wait_seconds = wait_seconds
        layout = {"order": ["slot_day", "slot", "session_id"], "partitioned": True}
        self.payments = self.append_table(
            "payments",
            f"{_JOIN_KEY_SCHEMA}, last_in_slot bigint, first_in_next bigint",
            **layout,
        )
        self.alerts = self.keyed_table(
            "alerts",
            f"{_JOIN_KEY_SCHEMA}, second bigint, user_id bigint",
            [*_JOIN_KEYS, "second"],
            **layout,
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Assign each order to its event-time slot, and each payment to both its own slot and the previous one."""
        products = F.when(is_kind(ORDER), F.col("order_product_ids")).when(
            is_kind(PAY), F.col("pay_product_ids")
        )
        event_slot = F.col("own_slot")
        slots = F.when(
            is_kind(PAY), F.array(event_slot - self.wait_seconds, event_slot)
        ).otherwise(F.array(event_slot))
        return (
            source.withColumn("kind", action_kind())
            .withColumn("products", products)
            .filter("session_id IS NOT NULL AND products IS NOT NULL")
            .withColumn("second", pushdown_barrier(parse_epoch_seconds("action_time")))
            .select("kind", "session_id", "products", "user_id", "second")
            .filter("second IS NOT NULL")
            .withColumn("own_slot", time_bucket_start("second", self.wait_seconds))
            .withColumn("slot", F.explode(slots))
            .withColumn("slot_day", epoch_seconds_to_date("slot"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            payments = (
                batch_df.filter(is_kind(PAY))
                .groupBy(*_JOIN_KEYS)
                .agg(
                    F.expr(
                        "max(second) FILTER (WHERE own_slot = slot) AS last_in_slot"
                    ),
                    F.expr(
                        "min(second) FILTER (WHERE own_slot > slot) AS first_in_next"
                    ),
                )
            )
            self.payments.write(payments, batch_id)
            with cached(self._affected_orders(batch_df, batch_id)) as orders:
                self.alerts.write(
                    orders.filter("NOT paid"),
                    batch_id,
                    removed=orders.filter("paid AND listed"),
                )

    def _affected_orders(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return new orders and existing alerts (``listed``) that the batch may affect, each with a ``paid`` flag."""
        existing_alerts = self.alerts.matching(
            batch_df, _JOIN_KEYS, before=batch_id
        ).withColumn("listed", F.lit(True))
        orders = (
            existing_alerts.unionByName(
                batch_df.filter(is_kind(ORDER)).selectExpr(
                    *self.alerts.columns, "false AS listed"
                )
            )
            .groupBy(*self.alerts.keys)
            .agg(F.min("user_id").alias("user_id"), F.bool_or("listed").alias("listed"))
        )
        payments = (
            self.payments.matching(batch_df, _JOIN_KEYS, before=batch_id)
            .unionByName(self.payments.written_by(batch_id))
            .groupBy(*_JOIN_KEYS)
            .agg(
                F.max("last_in_slot").alias("last_in_slot"),
                F.min("first_in_next").alias("first_in_next"),
            )
        )
        is_paid = F.expr(
            f"(last_in_slot >= second OR first_in_next <= second + {self.wait_seconds}) IS TRUE"
        )
        return orders.join(payments, _JOIN_KEYS, "left").withColumn("paid", is_paid)

    def result(self) -> DataFrame:
        return self.alerts.read().selectExpr(
            "session_id",
            "timestamp_seconds(second) AS order_time",
            "products AS order_product_ids",
            "user_id",
        )
