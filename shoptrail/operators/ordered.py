"""Window functions over skewed groups that are too large for one task.

``Window.partitionBy(key)`` sorts all rows of a key in a single task, and one crawler's session can be a third
of the log. These operators split each group into *slices* along its sort order, such as hourly buckets. They
evaluate the window within every slice in parallel, then correct for slice boundaries using a few rows per slice.
The results match those of a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SlicedWindowSpec:
    """A window specification partitioned by ``keys`` and ordered by ``slice``, then ``order``.

    These columns must be non-null and together uniquely identify a row. Pre-aggregating duplicate rows ensures
    uniqueness and also bounds the size of a slice.
    """

    keys: Sequence[str]
    slice: str
    order: Sequence[str]

    @property
    def slice_keys(self) -> list[str]:
        return [*self.keys, self.slice]

    def within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    def earlier_slices(self) -> WindowSpec:
        """Return a window over the group's preceding slices, for a table with one row per slice."""
        return (
            Window.partitionBy(*self.keys)
            .orderBy(self.slice)
            .rowsBetween(Window.unboundedPreceding, -1)
        )


def with_lead_lag(
    df: DataFrame, spec: SlicedWindowSpec, offsets: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add lead and lag columns. ``offsets`` maps each new column to a source column and offset, negative for lag."""
    max_offset = max(abs(offset) for _, offset in offsets.values())
    slice_window = spec.within_slice()
    flagged = df.withColumns(
        {
            **{
                name: F.lead(column, offset).over(slice_window)
                for name, (column, offset) in offsets.items()
            },
            "_at_start": F.lag(spec.slice, max_offset).over(slice_window).isNull(),
            "_at_end": F.lead(spec.slice, max_offset).over(slice_window).isNull(),
        }
    )
    is_boundary = F.col("_at_start") | F.col("_at_end")
    group_window = Window.partitionBy(*spec.keys).orderBy(spec.slice, *spec.order)

    def fix_boundary(name: str, column: str, offset: int) -> Column:
        crosses_boundary = F.col("_at_end" if offset > 0 else "_at_start")
        return F.when(
            crosses_boundary, F.lead(column, offset).over(group_window)
        ).otherwise(F.col(name))

    boundary_rows = flagged.filter(is_boundary).withColumns(
        {name: fix_boundary(name, *args) for name, args in offsets.items()}
    )
    return (
        flagged.filter(~is_boundary)
        .unionByName(boundary_rows)
        .drop("_at_start", "_at_end")
    )


def _with_slice_aggregates(
    df: DataFrame,
    spec: SlicedWindowSpec,
    partial_agg: Column,
    columns: dict[str, Column],
) -> DataFrame:
    """Aggregate each slice to one ``_partial``, derive ``columns`` from those, and join them back to its rows."""
    # Filter explicitly: the join would push this filter into only one branch, making Spark compute ``df`` twice.
    df = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in spec.slice_keys))
    slices = df.groupBy(*spec.slice_keys).agg(partial_agg.alias("_partial"))
    return df.join(slices.withColumns(columns).drop("_partial"), spec.slice_keys)


def with_running_sum(
    df: DataFrame,
    spec: SlicedWindowSpec,
    name: str,
    value: Column,
    total: str | None = None,
) -> DataFrame:
    """Add the running sum of ``value``, including the current row, and the group total if ``total`` names a column."""
    columns = {"_before": F.sum("_partial").over(spec.earlier_slices())}
    if total:
        columns[total] = F.sum("_partial").over(Window.partitionBy(*spec.keys))
    df = _with_slice_aggregates(df, spec, F.sum(value), columns)
    sum_in_slice = F.sum(value).over(
        spec.within_slice().rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn(name, sum_in_slice + F.coalesce("_before", F.lit(0))).drop(
        "_before"
    )


def with_group_aggregate(
    df: DataFrame,
    spec: SlicedWindowSpec,
    name: str,
    aggregate: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add ``aggregate(value)`` over the whole group to each row; ``aggregate`` must be sum, min or max."""
    group_aggregate = aggregate(F.col("_partial")).over(Window.partitionBy(*spec.keys))
    return _with_slice_aggregates(df, spec, aggregate(value), {name: group_aggregate})


def fill_forward(df: DataFrame, spec: SlicedWindowSpec, column: str) -> DataFrame:
    """Forward-fill nulls in ``column`` with the group's last non-null value. This is the basis of an as-of join."""
    # Select the whole row so both branches read the same columns and Spark computes ``df`` only once.
    last_value = F.max_by(
        F.struct(*df.columns), F.when(F.col(column).isNotNull(), F.struct(*spec.order))
    )[column]
    last_before_slice = F.last("_partial", ignorenulls=True).over(spec.earlier_slices())
    df = _with_slice_aggregates(df, spec, last_value, {"_before": last_before_slice})
    filled_in_slice = F.last(column, ignorenulls=True).over(
        spec.within_slice().rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn(column, F.coalesce(filled_in_slice, "_before")).drop("_before")
