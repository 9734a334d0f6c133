"""Incremental top-k ranking updates from running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.ranking import top_k
from shoptrail.sinks.batch_tables import UpsertTable


def update_rankings(
    table: UpsertTable,
    updates: DataFrame,
    item_col: str,
    order_by: Sequence[Column],
    k: int,
    batch_id: int,
) -> None:
    """Recompute and upsert the top ``k`` of each group in ``updates``, grouping by the table's keys.

    Totals never decrease, so an unranked item whose totals have not changed cannot enter the top ``k``. The new
    ranking can therefore be computed from the previous ranking and the updates, without reading all totals.
    """
    if table.last_batch(before=batch_id) is not None:
        keys = [*table.keys, item_col]
        previous_ranking = table.matching(updates, table.keys, before=batch_id).select(
            updates.columns
        )
        max_exprs = [
            F.max(name).alias(name) for name in updates.columns if name not in keys
        ]
        updates = previous_ranking.unionByName(updates).groupBy(*keys).agg(*max_exprs)
    table.write(top_k(updates, table.keys, order_by, k), batch_id)
