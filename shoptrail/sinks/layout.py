"""File layout for Parquet writes and data skipping for reads."""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.skew import stored_bytes

# Salt buckets per output partition. AQE then coalesces small shuffle partitions and splits large ones further.
_WAYS = 8

# Keep pages small, since a lookup in a sorted Parquet file reads at least one full page.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
# Up to this table size, a full scan is faster than building a pruning filter.
UNPRUNED_BYTES = 2**20
# Maximum number of keys to inline in a pruning filter.
_MAX_FILTER_KEYS = 1000
# A longer IN list would make Parquet read every page between the list's min and max values.
_VALUES_PER_LIST = 10


def apply_write_layout(
    rows: DataFrame, partition_by: str | None, order: Sequence[str] = ()
) -> DataFrame:
    """Rebalance and optionally sort ``rows`` so file count scales with data size and hot partitions span tasks."""
    if partition_by:
        salted_df = rows.withColumn("_way", F.expr(f"pmod(xxhash64(*), {_WAYS})"))
        rows = salted_df.hint("rebalance", partition_by, "_way").drop("_way")
    else:
        rows = rows.hint("rebalance")
    return rows.sortWithinPartitions(*order) if order else rows


def _to_sql_literal(value: str | date | int) -> str:
    if isinstance(value, str):
        return f"string(x'{value.encode().hex()}')"
    return f"DATE '{value}'" if isinstance(value, date) else f"{value:d}"


def _build_pruning_filter(probe_df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate for Parquet page skipping that keeps every row matching ``probe_df`` on ``columns``.

    The columns must be strings, dates or integers, ordered from coarse to fine. Trailing columns are dropped until
    there are few enough keys to inline, so a large batch still reads only the days or hours it covers.
    """
    for prefix_length in range(len(columns), 0, -1):
        keys = (
            probe_df.select(*columns[:prefix_length])
            .dropna()
            .distinct()
            .limit(_MAX_FILTER_KEYS + 1)
            .collect()
        )
        # Strings with invalid UTF-8 do not round-trip through collect().
        if len(keys) <= _MAX_FILTER_KEYS and "\N{REPLACEMENT CHARACTER}" not in str(
            keys
        ):
            conditions = []
            for name, values in zip(columns, zip(*keys)):
                literal_chunks = batched(
                    map(_to_sql_literal, sorted(set(values))), _VALUES_PER_LIST
                )
                conditions.append(
                    " OR ".join(
                        f"{name} IN ({', '.join(chunk)})" for chunk in literal_chunks
                    )
                )
            return F.expr(
                " AND ".join(f"({condition})" for condition in conditions) or "false"
            )
    return F.lit(True)


def prune_pages(
    df: DataFrame, probe_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Filter a table sorted by ``columns`` to skip pages that cannot match ``probe_df`` on those columns."""
    return (
        df.filter(_build_pruning_filter(probe_df, columns))
        if stored_bytes(df) > UNPRUNED_BYTES
        else df
    )
