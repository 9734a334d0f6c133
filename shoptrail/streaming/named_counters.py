"""Counters keyed by their field names in the key-value store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from shoptrail.functions.ad_lines import counter_field
from shoptrail.functions.times import parse_date
from shoptrail.plans.store_layout import build_hash_entries
from shoptrail.sinks.batch_tables import OPENING_BATCH, UpsertTable
from shoptrail.sinks.key_value import KeyValueSink

_COUNTER_KEYS = ["click_date", "counter_field"]


class NamedCounters(UpsertTable):
    """Counter table for the hash ``store_key``, whose field names are the ``field_cols`` values joined by underscores.

    Totals are computed in this table and written to ``sink`` as absolute values, so sink writes are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        store_key: str,
        field_cols: Sequence[str],
        sink: KeyValueSink | None = None,
    ):
        schema = "click_date date, counter_field string, stored_count bigint"
        super().__init__(spark, location, schema, _COUNTER_KEYS, order=_COUNTER_KEYS)
        self.store_key = store_key
        self.parts = field_cols
        self.sink = sink

    def open(self, counters: DataFrame) -> None:
        """Initialize the table from existing counters. No-op if any batch has already been written."""
        self.write(
            counters.withColumn("click_date", parse_date("left(counter_field, 10)")),
            OPENING_BATCH,
        )

    def count(self, clicks: DataFrame, agg_expr: Column, batch_id: int) -> None:
        """Increment each counter by ``agg_expr`` over its ``clicks``, and publish updated counters to the sink, if any."""
        clicks_by_field = clicks.groupBy(
            "click_date", counter_field(*self.parts).alias("counter_field")
        )
        self.add(clicks_by_field.agg(agg_expr.alias("stored_count")), batch_id)
        if self.sink:
            self.sink.put(
                build_hash_entries(
                    self.store_key, self.written_by(batch_id), "stored_count"
                )
            )
