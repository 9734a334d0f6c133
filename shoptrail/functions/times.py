"""Date and time expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_date(text: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string to a date, returning null if invalid."""
    return F.expr(
        rf"CASE WHEN {text} RLIKE r'\A{_DATE_PATTERN}\z' THEN try_cast({text} AS date) END"
    )


def parse_epoch_seconds(text: str) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string to epoch seconds, returning null if invalid."""
    return F.expr(
        rf"""CASE WHEN {text} RLIKE r'\A{_DATE_PATTERN} {_TIME_PATTERN}\z' THEN
                 unix_date(try_cast({text} AS date)) * {DAY}L
                 + try_cast(substr({text}, 12, 2) AS int) * {HOUR}
                 + try_cast(substr({text}, 15, 2) AS int) * {MINUTE}
                 + try_cast(substr({text}, 18, 2) AS int)
             END"""
    )


def time_bucket_index(timestamp: str, bucket_size: int) -> Column:
    """Return the index of the epoch-aligned bucket containing ``timestamp``. Both arguments use the same unit."""
    return F.expr(f"floor(({timestamp}) / {bucket_size})")


def time_bucket_start(timestamp: str, bucket_size: int) -> Column:
    """Return the start of the epoch-aligned bucket containing ``timestamp``. Both arguments use the same unit."""
    return F.expr(f"floor(({timestamp}) / {bucket_size}) * {bucket_size}")


def epoch_seconds_to_date(epoch_seconds: str) -> Column:
    """Convert epoch seconds to a date."""
    return F.expr(f"date_from_unix_date(CAST(floor(({epoch_seconds}) / {DAY}) AS int))")


def date_to_epoch_seconds(day: str) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return F.expr(f"unix_date({day}) * {DAY}L")


def consecutive_dates(start_date: str, num_days: int) -> Column:
    """Return an array of ``num_days`` consecutive dates starting at ``start_date``."""
    return F.expr(
        f"transform(sequence(0, {num_days - 1}), days_ahead -> date_add({start_date}, days_ahead))"
    )


def minute_second_label(epoch_seconds: str) -> Column:
    """Format epoch seconds as ``mm:ss``."""
    minutes = f"pmod({epoch_seconds}, {HOUR}) div {MINUTE}"
    seconds = f"pmod({epoch_seconds}, {MINUTE})"
    return F.expr(f"concat(lpad({minutes}, 2, '0'), ':', lpad({seconds}, 2, '0'))")
