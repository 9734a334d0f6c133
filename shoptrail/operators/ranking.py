"""Top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` that has no ties.

    Spark limits each input partition to its first ``k`` rows per group before the shuffle, so even a large
    group shuffles little data.
    """
    if not group_keys:
        df = df.orderBy(*order_by).limit(k)
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)
