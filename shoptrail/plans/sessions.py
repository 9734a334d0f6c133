"""Session summaries, sessionization and concurrency metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import CLICK, ORDER, PAY, SEARCH, kind_counts
from shoptrail.functions.times import HOUR, MINUTE, time_bucket_index
from shoptrail.operators.intervals import with_run_number
from shoptrail.plans.ingest import filter_session_actions, filter_timestamped_actions
from shoptrail.plans.trails import hour_number
from shoptrail.workspace import materialize


def summarize_sessions(actions: DataFrame) -> DataFrame:
    """Return one row per session with its user, time range, entry and exit pages, and action counts by kind.

    Pre-aggregating reduces each session to one row per page and avoids sorting its rows.
    """
    kinds = (SEARCH, CLICK, ORDER, PAY)
    page_stats = (
        filter_session_actions(actions)
        .groupBy("session_id", "page_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            F.count("*").alias("rows"),
            *kind_counts(*kinds),
        )
    )
    start, end = F.min("first"), F.max("last")
    return page_stats.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.timestamp_seconds(start).alias("start_time"),
        F.timestamp_seconds(end).alias("end_time"),
        (end - start).alias("duration_s"),
        F.sum("rows").alias("action_count"),
        F.count("*").alias("page_count"),
        F.min(F.struct("first", "page_id"))["page_id"].alias("entry_page"),
        F.max(F.struct("last", "page_id"))["page_id"].alias("exit_page"),
        *(F.sum(f"{kind}_count").alias(f"{kind}_count") for kind in kinds),
    )


def sessionize_by_inactivity(
    actions: DataFrame, idle_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Split each user's actions into visits at gaps longer than ``idle_seconds``, regardless of session id."""
    bucket_keys = ["user_id", "slot"]
    time_range_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
    session_buckets = materialize(
        filter_timestamped_actions(actions)
        .groupBy(
            "user_id",
            time_bucket_index("second", idle_seconds).alias("slot"),
            "session_id",
        )
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            F.count("*").alias("rows"),
        )
    )
    visit_buckets = with_run_number(
        session_buckets.groupBy(*bucket_keys).agg(*time_range_aggs),
        ["user_id"],
        "first",
        "last",
        idle_seconds,
    )
    return (
        session_buckets.join(
            visit_buckets.select(*bucket_keys, F.col("run").alias("visit_no")),
            bucket_keys,
        )
        .groupBy("user_id", "visit_no")
        .agg(
            F.timestamp_seconds(F.min("first")).alias("start_time"),
            F.timestamp_seconds(F.max("last")).alias("end_time"),
            F.sum("rows").alias("action_count"),
            F.count_distinct("session_id").alias("session_count"),
        )
    )


def compute_hourly_concurrency(actions: DataFrame) -> DataFrame:
    """Count open, started and peak concurrent sessions per clock hour.

    Uses a sweep line over session start and end times, partitioned by hour. The global window that carries the
    running total across hours therefore processes only one row per hour.
    """
    intervals = (
        filter_session_actions(actions)
        .groupBy("session_id")
        .agg(F.array(F.min("second"), F.max("second")).alias("span"))
    )
    boundary_counts = (
        intervals.select(F.posexplode("span").alias("is_end", "second"))
        .groupBy("second")
        .agg(F.sum(1 - F.col("is_end")).alias("starts"), F.sum("is_end").alias("ends"))
        .withColumn("hour", hour_number())
    )
    net_change = F.col("starts") - F.col("ends")
    # End times are inclusive: a session is still open during its last second.
    running_change = F.sum(net_change).over(
        Window.partitionBy("hour").orderBy("second")
    ) + F.col("ends")
    hourly_changes = (
        boundary_counts.withColumn("rise", running_change)
        .groupBy("hour")
        .agg(
            F.sum("starts").alias("starts"),
            F.sum("ends").alias("ends"),
            F.max("rise").alias("rise"),
        )
    )
    hour = F.col("hour")
    still_open = F.col("still_open")
    global_window = Window.orderBy("hour")
    running_totals = hourly_changes.withColumns(
        {
            "still_open": F.sum(net_change).over(global_window),
            "next_hour": F.lead(hour).over(global_window),
        }
    )
    # Forward-fill open sessions through hours in which no session starts or ends.
    covered_hours = F.sequence(
        hour, F.when(still_open > 0, F.col("next_hour") - 1).otherwise(hour)
    )
    is_gap_hour = F.col("covered") > hour
    open_at_start = still_open - net_change
    return running_totals.withColumn("covered", F.explode(covered_hours)).select(
        F.timestamp_seconds(F.col("covered") * HOUR).alias("hour_start"),
        F.when(is_gap_hour, still_open)
        .otherwise(open_at_start + F.col("starts"))
        .alias("open_sessions"),
        F.when(is_gap_hour, 0).otherwise(F.col("starts")).alias("started_sessions"),
        F.when(is_gap_hour, still_open)
        .otherwise(open_at_start + F.col("rise"))
        .alias("peak_sessions"),
    )
