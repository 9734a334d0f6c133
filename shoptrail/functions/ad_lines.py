"""Column expressions for ad-click lines in the format ``epoch_milliseconds area city user_id ad_id``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_FIELDS = ("area", "city", "user_id", "ad_id")
FIELD_COUNT = 1 + len(TEXT_FIELDS)


def is_valid_click(line: str) -> Column:
    """Check whether a line starts with a timestamp and four non-empty fields, separated by single spaces."""
    return F.expr(
        f"{line} IS NOT NULL AND {line} RLIKE '^[0-9]{{1,13}} [^ ]++ [^ ]++ [^ ]++ [^ ]'"
    )


def split_line_fields(line: str) -> Column:
    """Split a line into its five fields, with any trailing text in a sixth element."""
    return F.expr(f"split({line}, ' ', {FIELD_COUNT + 1})")


def reject_reason(line: str) -> Column:
    """Return the first validation error for an invalid line."""
    fields = split_line_fields(line)
    return (
        F.when(F.expr(f"{line} IS NULL OR {line} = ''"), "no_line")
        .when(F.size(fields) < FIELD_COUNT, "too_few_fields")
        .when(F.array_contains(F.slice(fields, 1, FIELD_COUNT), ""), "empty_field")
        .otherwise("bad_time")
    )


def counter_field(*keys: str) -> Column:
    """Build a counter's field name in the key-value store by joining its keys with underscores."""
    return F.concat_ws("_", *keys)
