"""Batch jobs that rebuild the ad counters from the click log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import sum_columns
from shoptrail.plans.ads import USER_AD_KEYS
from shoptrail.plans.ingest import parse_user_counters
from shoptrail.plans.store_layout import build_blacklist_entries, build_counter_entries
from shoptrail.sinks.key_value import KeyValueSink
from shoptrail.sinks.warehouse import Warehouse

USER_COUNTS_TABLE = "ad_user_counts"
BACKFILL_TABLE = "ad_backfill_counts"
COUNTER_QUARANTINE = "ad_counter_quarantine"


def backfill_user_counts(
    clicks_df: DataFrame,
    stored_counters_df: DataFrame,
    backfill_id: str,
    warehouse: Warehouse,
) -> DataFrame:
    """Merge the clicks logged during an outage with the pre-outage counters into one keyed table.

    Counts are partitioned by backfill id, and the affected dates are recomputed from all backfills, so earlier
    backfills are preserved and reruns are idempotent. Logged clicks are summed. If a stored counter has several
    snapshots, the highest value is treated as the latest. Malformed counter fields go to a quarantine table.
    """
    parsed_df = parse_user_counters(stored_counters_df)
    is_malformed = F.col("click_date").isNull()
    id_col = F.lit(backfill_id).alias("backfill_id")
    rejected_df = parsed_df.filter(is_malformed).select(
        *stored_counters_df.columns, id_col
    )
    warehouse.replace_partitions(COUNTER_QUARANTINE, rejected_df, "backfill_id")

    def merge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*USER_AD_KEYS).agg(
            F.max("stored_count").alias("stored_count"), *sum_columns("log_count")
        )

    stored_df = parsed_df.filter(~is_malformed).select(
        *USER_AD_KEYS, "stored_count", F.lit(0).alias("log_count")
    )
    log_df = clicks_df.select(
        *USER_AD_KEYS, F.lit(None).alias("stored_count"), F.lit(1).alias("log_count")
    )
    warehouse.replace_partitions(
        BACKFILL_TABLE,
        merge_counts(stored_df.union(log_df)).select("*", id_col),
        "backfill_id",
    )

    backfills_df = warehouse.read(BACKFILL_TABLE)
    affected_dates_df = (
        backfills_df.filter(F.col("backfill_id") == backfill_id)
        .select("click_date")
        .distinct()
    )
    daily_df = merge_counts(
        backfills_df.join(affected_dates_df, "click_date", "left_semi")
    ).fillna({"stored_count": 0})
    daily_df = daily_df.withColumn(
        "click_count", F.col("stored_count") + F.col("log_count")
    )
    warehouse.replace_partitions(USER_COUNTS_TABLE, daily_df, "click_date")
    return warehouse.read(USER_COUNTS_TABLE).select(daily_df.columns)


def export_store(
    clicks_df: DataFrame, blacklist_df: DataFrame, sink: KeyValueSink
) -> None:
    """Write the blacklist and the user and geo click counters to a key-value store."""
    sink.put(
        build_blacklist_entries(blacklist_df).unionByName(
            build_counter_entries(clicks_df)
        )
    )
