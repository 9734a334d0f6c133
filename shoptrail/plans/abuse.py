"""Detect and measure excessive ad clicking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import sum_where
from shoptrail.functions.times import DAY, MINUTE, time_bucket_index
from shoptrail.operators.ordered import SlicedWindowSpec, with_running_sum
from shoptrail.operators.skew import lookup_join
from shoptrail.plans.ads import USER_AD_KEYS, count_clicks
from shoptrail.workspace import materialize

# Measured in clicks per user, ad and day.
BAN_THRESHOLD = 100


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Drop rows from blacklisted users. The blacklist grows over time, so it is broadcast only while small."""
    return lookup_join(clicks, blacklist.select("user_id"), ["user_id"], "left_anti")


def summarize_invalid_traffic(
    clicks: DataFrame, blacklist: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Split each ad's daily clicks by user type: blacklisted, offender (ever reaches the threshold) or clean."""
    is_blacklisted = F.col("listed").isNotNull()
    is_offender = F.col("peak") >= threshold
    return (
        count_clicks(clicks, USER_AD_KEYS)
        .withColumn("peak", F.max("click_count").over(Window.partitionBy("user_id")))
        .join(
            blacklist.select("user_id", F.lit(True).alias("listed")), "user_id", "left"
        )
        .groupBy("click_date", "ad_id")
        .agg(
            F.sum("click_count").alias("click_count"),
            sum_where(is_blacklisted, "click_count").alias("listed_clicks"),
            sum_where(~is_blacklisted & is_offender, "click_count").alias(
                "offender_clicks"
            ),
            sum_where(~is_blacklisted & ~is_offender, "click_count").alias(
                "clean_clicks"
            ),
        )
    )


def sweep_ban_thresholds(clicks: DataFrame) -> DataFrame:
    """Compute the number of users and the share of traffic affected by each candidate ban threshold.

    N clicks yield fewer than sqrt(2N) distinct peak counts, which bounds the final unpartitioned window.
    """
    peak_histogram = (
        count_clicks(clicks, USER_AD_KEYS)
        .groupBy("user_id")
        .agg(
            F.max("click_count").alias("threshold"),
            F.sum("click_count").alias("clicks"),
        )
        .groupBy("threshold")
        .agg(F.count("*").alias("users"), F.sum("clicks").alias("clicks"))
    )
    cumulative_window = Window.orderBy(F.desc("threshold"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    affected_users = F.sum("users").over(cumulative_window)
    affected_clicks = F.sum("clicks").over(cumulative_window)
    return peak_histogram.select(
        "threshold",
        affected_users.alias("users_at_least"),
        (affected_users - F.col("users")).alias("users_above"),
        affected_clicks.alias("their_clicks"),
        (affected_clicks / F.sum("clicks").over(total_window) * 100).alias(
            "click_share_pct"
        ),
    )


def find_rolling_offenders(
    clicks: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Find users who reach the threshold on an ad in any rolling 24-hour window, even across calendar days.

    A 24-hour window spans at most two adjacent days, so daily counts prune most users. For the remaining
    candidates, the rolling count is a running sum of deltas: +1 at each click and -1 when it expires 24 hours later.
    """
    keys = ["user_id", "ad_id"]
    two_day_window = (
        Window.partitionBy(*keys).orderBy(F.unix_date("click_date")).rangeBetween(-1, 0)
    )
    candidates = materialize(
        count_clicks(clicks, USER_AD_KEYS)
        .withColumn("in_two_days", F.sum("click_count").over(two_day_window))
        .groupBy(*keys)
        .agg(
            F.max("click_count").alias("peak_day"),
            F.max("in_two_days").alias("ceiling"),
        )
        .filter(F.col("ceiling") >= threshold)
    )

    def build_delta(offset_ms: int, delta: int) -> Column:
        return F.struct(
            (F.col("event_ms") + offset_ms).alias("at_ms"), F.lit(delta).alias("change")
        )

    deltas = (
        lookup_join(clicks.select(*keys, "event_ms"), candidates, keys)
        .select(
            *keys,
            "peak_day",
            F.inline(F.array(build_delta(0, 1), build_delta(DAY * 1000, -1)))
        )
        .groupBy(*keys, "peak_day", "at_ms")
        .agg(F.sum("change").alias("change"))
        .withColumn("minute", time_bucket_index("at_ms", MINUTE * 1000))
    )
    # The rolling count only increases on a click, so its peak and first threshold crossing occur at click times.
    return (
        with_running_sum(
            deltas, SlicedWindowSpec(keys, "minute", ["at_ms"]), "load", F.col("change")
        )
        .filter(F.col("load") >= threshold)
        .groupBy(*keys)
        .agg(
            F.max("load").alias("peak_24h"),
            F.timestamp_millis(F.min("at_ms")).alias("first_reached"),
            F.max("peak_day").alias("peak_day"),
        )
    )
