"""Streaming jobs that join ad clicks with user demographics and orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import ORDER, is_kind
from shoptrail.functions.columns import parse_strict_bigint
from shoptrail.functions.times import MINUTE, epoch_seconds_to_date, time_bucket_start
from shoptrail.plans.ads import USER_AD_KEYS, count_clicks, roll_up_counts
from shoptrail.plans.dimensions import with_demographics
from shoptrail.plans.ingest import (
    normalize_actions,
    parse_ad_clicks,
    filter_timestamped_actions,
)
from shoptrail.streaming.base import AdJob, StreamingJob
from shoptrail.workspace import cached

# Join keys for matching a click with its candidate orders.
_USER_SLOT_KEYS = ["slot_day", "slot", "user_id"]


class AudienceCounts(AdJob):
    """Counts daily clicks per ad, gender and age band, pre-aggregating each batch by user before joining ``users``."""

    def __init__(self, spark: SparkSession, location: str, users: DataFrame):
        super().__init__(spark, location)
        self.users = users
        schema = "click_date date, ad_id string, gender string, age_band int, click_count bigint"
        keys = ["click_date", "ad_id", "gender", "age_band"]
        self.totals = self.keyed_table("totals", schema, keys, order=["click_date"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = with_demographics(
            count_clicks(batch_df, USER_AD_KEYS), self.users
        )
        self.totals.add(roll_up_counts(enriched_df, self.totals.keys), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


def union_clicks_and_orders(ad_records: DataFrame, raw_actions: DataFrame) -> DataFrame:
    """Union registered users' ad clicks and orders into the input stream for :class:`OrderMatches`."""
    clicks = parse_ad_clicks(ad_records).withColumn(
        "user_id", parse_strict_bigint("user_id")
    )
    clicks = clicks.select("user_id", "second", "record_id", "ad_id", "event_ms")
    orders = filter_timestamped_actions(
        normalize_actions(raw_actions).filter(is_kind(ORDER))
    ).select("user_id", "second")
    return clicks.filter("user_id IS NOT NULL").unionByName(
        orders, allowMissingColumns=True
    )


class OrderMatches(StreamingJob):
    """Joins each ad click with the orders the same user places within the next ``horizon_seconds``.

    Either side can arrive arbitrarily late, so a stream-stream join would need unbounded state. Instead, each side
    is stored in a table sorted by time, and each micro-batch is joined only with the time slots it can match.
    The join key is the user plus a slot of ``horizon_seconds``, which spreads a hot user across slots to reduce skew.
    """

    def __init__(
        self, spark: SparkSession, location: str, horizon_seconds: int = 30 * MINUTE
    ):
        super().__init__(spark, location)
        self.horizon_seconds = horizon_seconds
        key_schema = "slot_day date, slot bigint, user_id bigint"
        self.clicks = self.append_table(
            "clicks",
            f"{key_schema}, record_id bigint, ad_id string, event_ms bigint",
            order=_USER_SLOT_KEYS,
            partitioned=True,
        )
        self.orders = self.append_table(
            "orders",
            f"{key_schema}, second bigint",
            order=_USER_SLOT_KEYS,
            partitioned=True,
        )
        self.matches = self.append_table(
            "matches",
            "record_id bigint, ad_id string, event_time timestamp, "
            "user_id bigint, order_time timestamp, delay_ms bigint",
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Assign each event to its time slot. Orders also go in the previous slot, which may hold matching clicks."""
        slot = time_bucket_start("second", self.horizon_seconds)
        slots = F.when(
            F.col("record_id").isNull(), F.array(slot - self.horizon_seconds, slot)
        ).otherwise(F.array(slot))
        return source_df.withColumn("slot", F.explode(slots)).withColumn(
            "slot_day", epoch_seconds_to_date("slot")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.clicks.write(batch_df.filter("record_id IS NOT NULL"), batch_id)
            orders = (
                batch_df.filter("record_id IS NULL")
                .select(self.orders.columns)
                .distinct()
            )
            self.orders.write_new(orders, self.orders.columns, batch_id)
        new_clicks = self.clicks.written_by(batch_id)
        new_orders = self.orders.written_by(batch_id)
        all_orders = self.orders.matching(
            new_clicks, _USER_SLOT_KEYS, before=batch_id
        ).unionByName(new_orders)
        old_clicks = self.clicks.matching(new_orders, _USER_SLOT_KEYS, before=batch_id)
        pairs = new_clicks.join(all_orders, _USER_SLOT_KEYS).unionByName(
            old_clicks.join(new_orders, _USER_SLOT_KEYS)
        )
        matches = pairs.selectExpr(
            "*",
            "timestamp_millis(event_ms) AS event_time",
            "timestamp_seconds(second) AS order_time",
            "second * 1000 - event_ms AS delay_ms",
        )
        self.matches.write(
            matches.filter(F.col("delay_ms").between(0, self.horizon_seconds * 1000)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.matches.read()
