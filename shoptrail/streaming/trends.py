"""Streaming time-series aggregations of ad clicks."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.columns import sum_columns
from shoptrail.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_seconds_to_date,
    date_to_epoch_seconds,
    minute_second_label,
    time_bucket_start,
)
from shoptrail.params import InvalidParameters
from shoptrail.plans.ads import count_clicks
from shoptrail.plans.ingest import parse_ad_clicks
from shoptrail.streaming.base import AdJob, StreamClock
from shoptrail.streaming.landing import CLICK_SCHEMA
from shoptrail.streaming.rankings import update_rankings
from shoptrail.streaming.totals import aggregate_by_slot
from shoptrail.workspace import cached


class ClickTrend(AdJob):
    """Counts clicks per ``bucket`` seconds, newest first, over a ``window`` that slides every ``slide`` seconds.

    The state has one count per bucket. Only updated buckets are copied to the windows that contain them, so a
    click is counted once, not once per window.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        window: int = 60,
        slide: int = 10,
        bucket: int = 10,
        max_lateness: str | None = None,
    ):
        if not 0 < bucket <= slide <= window or slide % bucket or window % bucket:
            raise InvalidParameters(
                "window and slide must be multiples of the bucket, with slide <= window"
            )
        super().__init__(spark, location)
        self.window = window
        self.slide = slide
        self.bucket = bucket
        self.max_lateness = max_lateness
        schema = "window_day date, window_end timestamp, bucket_start timestamp, label string, click_count bigint, rank int"
        self.windows = self.keyed_table(
            "windows", schema, ["window_day", "window_end"], order=["window_day"]
        )

    def transform(self, source: DataFrame) -> DataFrame:
        click_count = F.count("*").alias("click_count")
        return aggregate_by_slot(
            super().transform(source),
            "event_time",
            self.bucket,
            [],
            [click_count],
            self.max_lateness,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        window_ends = F.sequence(
            time_bucket_start("start", self.slide) + self.slide,
            F.col("start") + self.window,
            F.lit(self.slide),
        )
        updates = batch.withColumn("until", F.explode(window_ends)).select(
            epoch_seconds_to_date("until").alias("window_day"),
            F.timestamp_seconds("until").alias("window_end"),
            F.timestamp_seconds("start").alias("bucket_start"),
            minute_second_label("start").alias("label"),
            "click_count",
        )
        order_by = [F.desc("bucket_start")]
        update_rankings(
            self.windows,
            updates,
            "bucket_start",
            order_by,
            self.window // self.bucket,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("window_day")

    def window_ending(self, end: datetime) -> DataFrame:
        """Return the buckets of the window ending at ``end``, newest first. ``end`` must be timezone-aware."""
        day_windows = self.windows.read().filter(
            F.col("window_day") == end.astimezone(UTC).date()
        )
        return (
            day_windows.filter(F.col("window_end") == end)
            .drop("window_day")
            .orderBy("rank")
        )


class LastHourTrend(AdJob):
    """Counts clicks per ad and minute over the hour ending at the latest arrival time.

    Clicks with future timestamps are also stored, and appear once the stream clock reaches their minute.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.clock = StreamClock(self)
        self.minutes = self.keyed_table(
            "minutes",
            "ad_id string, start bigint, click_count bigint",
            ["ad_id", "start"],
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Defer parsing to :meth:`process`, because malformed records also advance the clock."""
        return source

    def process(self, batch: DataFrame, batch_id: int) -> None:
        now = self.clock.advance(batch, "unix_seconds(received_at)", batch_id)
        if now is None:
            return
        clicks = (
            parse_ad_clicks(batch)
            .withColumn("start", time_bucket_start("second", MINUTE))
            .filter(self._is_live(now))
        )
        was_live = self._is_live(self.clock.now(before=batch_id) or now)
        expired = self.minutes.read(before=batch_id).filter(
            was_live & ~self._is_live(now)
        )
        self.minutes.add(
            count_clicks(clicks, self.minutes.keys), batch_id, removed=expired
        )

    @staticmethod
    def _is_live(now: int) -> Column:
        return F.col("start") > now - now % MINUTE - HOUR

    def result(self) -> DataFrame:
        now = self.clock.now() or 0
        last_hour = self.minutes.read().filter(
            self._is_live(now) & (F.col("start") <= now)
        )
        return last_hour.selectExpr(
            "ad_id", "timestamp_seconds(start) AS minute_start", "click_count"
        )


class DailyClose(AdJob):
    """Maintains daily totals per ad for billing. A day is closed ``grace_seconds`` after it ends.

    Clicks that arrive after the cutoff are counted separately and stored in ``late_clicks``, so that the on-time
    count of a closed day does not change.
    """

    def __init__(self, spark: SparkSession, location: str, grace_seconds: int = HOUR):
        super().__init__(spark, location)
        self.grace_seconds = grace_seconds
        self.clock = StreamClock(self)
        self.late_clicks = self.append_table(
            "late_clicks", CLICK_SCHEMA, order=["click_date"]
        )
        schema = "click_date date, ad_id string, on_time_clicks bigint, late_clicks bigint, closed boolean"
        self.totals = self.keyed_table(
            "totals", schema, ["click_date", "ad_id"], order=["click_date"]
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Defer parsing to :meth:`process`, because malformed records also advance the clock."""
        return source

    def process(self, batch: DataFrame, batch_id: int) -> None:
        now = self.clock.advance(batch, "unix_seconds(received_at)", batch_id)
        cutoff = date_to_epoch_seconds("click_date") + (DAY + self.grace_seconds)
        is_late = F.unix_seconds("received_at") >= cutoff
        is_closed = cutoff <= F.lit(now)
        with cached(parse_ad_clicks(batch).select(self.late_clicks.columns)) as clicks:
            self.late_clicks.write(clicks.filter(is_late), batch_id)
            batch_totals = clicks.groupBy(*self.totals.keys).agg(
                F.count_if(~is_late).alias("on_time_clicks"),
                F.count_if(is_late).alias("late_clicks"),
            )
            previous_totals = self.totals.read(before=batch_id).withColumn(
                "changed", is_closed & ~F.col("closed")
            )
            totals = (
                previous_totals.drop("closed")
                .unionByName(batch_totals.withColumn("changed", F.lit(True)))
                .groupBy(*self.totals.keys)
                .agg(
                    *sum_columns("on_time_clicks", "late_clicks"),
                    F.bool_or("changed").alias("changed")
                )
            )
            self.totals.write(
                totals.filter("changed").withColumn("closed", is_closed), batch_id
            )

    def result(self) -> DataFrame:
        return self.totals.read()
