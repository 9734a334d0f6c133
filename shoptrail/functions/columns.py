"""General-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown.

    Spark inlines an expression into every filter pushed past it, which doubles the cost of parsing a
    log. Filters on a generator's output can't be pushed below it.
    """
    return F.explode(F.array(value))


def percent(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator * 100``, or null if ``denominator`` is 0."""
    return F.expr(f"try_divide({numerator}, {denominator}) * 100")


def coalesce_zero(value: str) -> Column:
    return F.expr(f"coalesce({value}, 0)")


def sum_columns(*col_names: str) -> list[Column]:
    """Return one sum aggregate per column, aliased to the original column name."""
    return [F.expr(f"sum({name}) AS {name}") for name in col_names]


def sum_where(condition: Column, value: str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.expr(value))), F.lit(0))


def parse_strict_bigint(text: str) -> Column:
    """Parse ``text`` as a bigint, returning null for invalid or non-canonical input such as ``007`` or ``+7``."""
    return F.expr(
        f"CASE WHEN CAST(try_cast({text} AS bigint) AS string) = {text} THEN try_cast({text} AS bigint) END"
    )


def most_frequent(value: str, count: str) -> Column:
    """Return an aggregate that selects the ``value`` with the highest ``count``, breaking ties by lowest value."""
    return F.expr(f"min_by({value}, struct(-{count}, {value}))")
