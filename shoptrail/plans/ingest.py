"""Parse raw records into typed rows. Invalid values are set to null or rejected instead of failing the job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import action_kind, clicked_id, split_ids
from shoptrail.functions.ad_lines import (
    TEXT_FIELDS,
    is_valid_click,
    split_line_fields,
    reject_reason,
)
from shoptrail.functions.columns import pushdown_barrier
from shoptrail.functions.times import (
    epoch_seconds_to_date,
    parse_date,
    parse_epoch_seconds,
    time_bucket_index,
)
from shoptrail.params import Period
from shoptrail.sources.schemas import COLUMNS
from shoptrail.sources.tables import read_table

CLICK_ID_COLUMNS = ("click_category_id", "click_product_id")
ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


def normalize_actions(raw: DataFrame) -> DataFrame:
    """Normalize every raw action: parse timestamps, derive ``kind``, replace -1 with null and split id lists."""
    typed = raw.withColumns(
        {
            "second": parse_epoch_seconds("action_time"),
            "kind": action_kind(),
            **{name: clicked_id(name) for name in CLICK_ID_COLUMNS},
            **{name: split_ids(name) for name in ID_LIST_COLUMNS},
        }
    )
    return _with_time_columns(typed).selectExpr(*COLUMNS["actions"])


def _with_time_columns(actions: DataFrame) -> DataFrame:
    return actions.withColumns(
        {
            "action_ts": F.timestamp_seconds("second"),
            "action_day": epoch_seconds_to_date("second"),
        }
    )


def filter_timestamped_actions(actions: DataFrame) -> DataFrame:
    """Keep actions with a valid timestamp and add it in epoch seconds as ``second``."""
    if "second" in actions.columns:
        return actions
    with_seconds = actions.withColumn(
        "second", pushdown_barrier(F.unix_seconds("action_ts"))
    )
    return _with_time_columns(with_seconds.filter("second IS NOT NULL"))


def filter_session_actions(actions: DataFrame) -> DataFrame:
    """Keep actions with a session id and a valid timestamp."""
    return filter_timestamped_actions(actions.filter("session_id IS NOT NULL"))


def select_period(df: DataFrame, period: Period) -> DataFrame:
    """Return the typed actions within ``period``, from either the raw log or the stored typed table.

    Filtering on stored columns enables row group skipping on the raw log and partition pruning on the typed table.
    An unbounded period keeps every row, including those with invalid timestamps.
    """
    if "action_time" in df.columns:
        if period.start:
            df = df.filter(F.col("action_time") >= period.start)
        if period.end:
            df = df.filter(F.col("action_time") <= period.end)
        df = normalize_actions(df)
    else:
        day = F.col("action_day")
        timestamp = F.col("action_ts")
        if period.start:
            start = period.first_second
            df = df.filter(
                (day >= epoch_seconds_to_date(str(start)))
                & (timestamp >= F.timestamp_seconds(F.lit(start)))
            )
        if period.end:
            end = period.last_second
            df = df.filter(
                (day <= epoch_seconds_to_date(str(end)))
                & (timestamp <= F.timestamp_seconds(F.lit(end)))
            )
    return filter_timestamped_actions(df) if period.is_bounded else df


def parse_ad_clicks(records: DataFrame) -> DataFrame:
    """Parse well-formed ad records into typed clicks. Supports batch and streaming DataFrames.

    The event time is exposed as ``event_time``, ``event_ms``, ``second`` (epoch seconds) and ``click_date``.
    """
    tokenized = records.filter(is_valid_click("line")).withColumn(
        "fields", pushdown_barrier(split_line_fields("line"))
    )
    field_exprs = (
        f"fields[{position}] AS {name}"
        for position, name in enumerate(TEXT_FIELDS, start=1)
    )
    return tokenized.selectExpr(
        "record_id",
        "received_at",
        "CAST(fields[0] AS bigint) AS event_ms",
        *field_exprs,
    ).withColumns(
        {
            "event_time": F.timestamp_millis("event_ms"),
            "second": time_bucket_index("event_ms", 1000),
            "click_date": epoch_seconds_to_date("event_ms div 1000"),
        }
    )


def get_rejected_ad_records(records: DataFrame) -> DataFrame:
    """Return the ad records rejected by :func:`parse_ad_clicks`, each with its ``reason``."""
    return records.filter(~is_valid_click("line")).withColumn(
        "reason", reject_reason("line")
    )


def parse_user_counters(counters: DataFrame) -> DataFrame:
    """Split ``<date>_<user>_<ad>`` counter fields into columns; ``click_date`` is null if parsing fails.

    User ids may contain underscores, so the ad id is the part after the last underscore.
    """
    day, user, ad = (
        F.regexp_extract("counter_field", r"(?s)\A(.{10})_(.+)_([^_]+)\z", n)
        for n in (1, 2, 3)
    )
    parsed = counters.withColumns({"click_date": day, "user_id": user, "ad_id": ad})
    return parsed.withColumn("click_date", parse_date("click_date"))


def load_actions(
    spark: SparkSession, input_dir: str, period: Period = Period()
) -> DataFrame:
    """Load typed actions from ``input_dir``."""
    return select_period(read_table(spark, input_dir, "user_visit_action"), period)


def load_ad_clicks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load typed ad clicks from ``input_dir``."""
    return parse_ad_clicks(read_table(spark, input_dir, "ad_click_log"))
