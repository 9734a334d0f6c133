"""Streaming detection of per-user ad click bursts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY, MINUTE, time_bucket_index
from shoptrail.operators.intervals import with_run_number
from shoptrail.streaming.base import AdJob

_USER_DAY_KEYS = ["click_date", "user_id"]


class ClickBursts(AdJob):
    """Finds runs of at least ``min_clicks`` clicks with no gap longer than ``gap_seconds``.

    All runs, including those below ``min_clicks``, are stored split at midnight. A batch therefore rewrites only
    the affected (day, user) keys, and an arbitrarily late click can extend a run or merge two. Runs that span
    midnight are merged on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        gap_seconds: int = MINUTE,
        min_clicks: int = 5,
    ):
        super().__init__(spark, location)
        self.gap_ms = gap_seconds * 1000
        self.min_clicks = min_clicks
        schema = "click_date date, user_id string, first_ms bigint, last_ms bigint, clicks bigint, ads array<string>"
        self.runs = self.keyed_table(
            "runs", schema, _USER_DAY_KEYS, order=_USER_DAY_KEYS, partitioned=True
        )

    def _merged(self, intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            with_run_number(intervals, keys, "first_ms", "last_ms", self.gap_ms)
            .select("*", F.posexplode("ads").alias("position", "ad_id"))
            .groupBy(*keys, "run")
            .agg(
                F.min("first_ms").alias("first_ms"),
                F.max("last_ms").alias("last_ms"),
                F.expr("sum(clicks) FILTER (WHERE position = 0) AS clicks"),
                F.collect_set("ad_id").alias("ads"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_intervals = batch_df.groupBy(
            *_USER_DAY_KEYS, time_bucket_index("event_ms", self.gap_ms)
        ).agg(
            F.min("event_ms").alias("first_ms"),
            F.max("event_ms").alias("last_ms"),
            F.count("*").alias("clicks"),
            F.collect_set("ad_id").alias("ads"),
        )
        self.runs.merge(
            new_intervals,
            lambda intervals: self._merged(intervals, _USER_DAY_KEYS),
            batch_id,
        )

    def result(self) -> DataFrame:
        day_ms = DAY * 1000
        near_midnight = f"first_ms % {day_ms} <= {self.gap_ms} OR last_ms % {day_ms} >= {day_ms - self.gap_ms}"
        candidates = self.runs.read().filter(
            f"clicks >= {self.min_clicks} OR {near_midnight}"
        )
        return (
            self._merged(candidates, ["user_id"])
            .filter(F.col("clicks") >= self.min_clicks)
            .selectExpr(
                "user_id",
                "timestamp_millis(first_ms) AS first_click",
                "timestamp_millis(last_ms) AS last_click",
                "clicks AS click_count",
                "CAST(size(ads) AS bigint) AS ad_count",
            )
        )
