"""Streaming jobs that ingest ad clicks into landing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.ad_lines import TEXT_FIELDS
from shoptrail.functions.times import MINUTE, time_bucket_index
from shoptrail.streaming.base import AdJob

CLICK_SCHEMA = (
    "record_id bigint, received_at timestamp, event_time timestamp, click_date date, "
    "area string, city string, user_id string, ad_id string"
)


class ClickLanding(AdJob):
    """Writes each record exactly once, to either a typed table partitioned by day or the quarantine."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.clicks = self.append_table(
            "clicks", CLICK_SCHEMA, order=["click_date"], partitioned=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.clicks.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.clicks.read()


class ClickDeduplication(AdJob):
    """Deduplicates clicks, regardless of how late a duplicate arrives.

    The output table also serves as the deduplication state. Duplicates share the original's event time, so each
    batch looks up only the minutes it contains, and Spark's state store does not need the full click history.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = (
            "click_date date, minute bigint, event_time timestamp, area string, city string, user_id string, "
            "ad_id string, record_id bigint"
        )
        self.clicks = self.append_table(
            "clicks", schema, order=["click_date", "minute"], partitioned=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        dedup_keys = ["click_date", "minute", "event_time", *TEXT_FIELDS]
        clicks = batch_df.withColumn("minute", time_bucket_index("second", MINUTE))
        self.clicks.write_new(
            clicks.groupBy(*dedup_keys).agg(F.min("record_id").alias("record_id")),
            dedup_keys,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.clicks.read().drop("click_date", "minute")
