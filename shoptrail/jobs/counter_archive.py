"""Archive historical click counters to prevent unbounded growth of the key-value store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.skew import lookup_join
from shoptrail.plans.ingest import parse_user_counters
from shoptrail.plans.store_layout import GEO_COUNTERS_KEY, USER_COUNTERS_KEY
from shoptrail.sinks.batch_tables import AppendTable
from shoptrail.sinks.key_value import ENTRY_KEYS, KeyValueSink
from shoptrail.workspace import ScratchSpace, materialize

_COUNTER_SCHEMA = (
    "store_key string, store_field string, click_count bigint, click_date date, "
    "user_id string, area string, city string, ad_id string"
)


def parse_counters(entries_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Parse the store's counter fields into columns. All parsed columns are null for a malformed field.

    Area and city may both contain underscores, so they are resolved only if exactly one pair in ``cities_df`` matches.
    """
    geo_df = cities_df.select("area", "city_name").dropna().distinct()
    geo_df = geo_df.groupBy(F.concat_ws("_", "area", "city_name").alias("place")).agg(
        F.min("area").alias("area"),
        F.min("city_name").alias("city"),
        F.count("*").alias("readings"),
    )
    parsed_df = parse_user_counters(
        entries_df.withColumn("counter_field", F.col("store_field"))
    )
    is_valid = F.col("click_date").isNotNull()
    store_key = F.col("store_key")
    parsed_df = parsed_df.withColumns(
        {
            "place": F.when(
                is_valid & (store_key == GEO_COUNTERS_KEY), F.col("user_id")
            ),
            "user_id": F.when(
                is_valid & (store_key == USER_COUNTERS_KEY), F.col("user_id")
            ),
            "ad_id": F.when(is_valid, F.col("ad_id")),
        }
    )
    enriched_df = lookup_join(
        parsed_df, materialize(geo_df.filter("readings = 1")), ["place"], "left"
    )
    click_count = F.col("store_value").cast("long").alias("click_count")
    return enriched_df.select(
        *ENTRY_KEYS, click_count, "click_date", "user_id", "area", "city", "ad_id"
    )


class CounterArchive:
    """Move counters from ``store`` to ``archive``, organized by date, or to ``quarantine`` if they are malformed.

    Runs have sequential ids. Each run writes its fields, deletes them from the store, then commits. An interrupted
    run is completed by the next one, so nothing is lost or double-counted, provided the archived dates receive
    no clicks in the meantime. A field recreated by late-arriving clicks is archived again and its counts are summed.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: KeyValueSink,
        location: str,
        cities_df: DataFrame,
    ):
        self.store, self.cities = store, cities_df
        self.archive = AppendTable(
            spark,
            f"{location}/archive",
            _COUNTER_SCHEMA,
            order=["click_date"],
            partitioned=True,
        )
        self.quarantine = AppendTable(spark, f"{location}/quarantine", _COUNTER_SCHEMA)
        self.finished_runs = AppendTable(
            spark, f"{location}/finished_runs", "moved_fields bigint"
        )

    def _in_store(self) -> DataFrame:
        return parse_counters(
            self.store.fields([USER_COUNTERS_KEY, GEO_COUNTERS_KEY]), self.cities
        )

    def move_days_before(self, cutoff_date: date) -> None:
        """Archive counters dated before ``cutoff_date`` and quarantine all malformed counters."""
        last_committed_id = self.finished_runs.last_batch()
        run_id = 0 if last_committed_id is None else last_committed_id + 1
        if self.archive.last_batch() == run_id:
            self._move(cutoff_date, run_id)
            run_id += 1
        self._move(cutoff_date, run_id)

    def _move(self, cutoff_date: date, run_id: int) -> None:
        with ScratchSpace() as scratch:
            counters_df = scratch.keep(self._in_store())
            self.archive.write(
                counters_df.filter(F.col("click_date") < cutoff_date), run_id
            )
            self.quarantine.write(counters_df.filter("click_date IS NULL"), run_id)
        moved_df = self.archive.written_by(run_id).union(
            self.quarantine.written_by(run_id)
        )
        self.store.remove_fields(moved_df.select(ENTRY_KEYS))
        self.finished_runs.write(
            moved_df.selectExpr("count(*) AS moved_fields"), run_id
        )

    def whereabouts(self) -> DataFrame:
        """Return every counter with its location (store, archive or quarantine) in the ``kept_in`` column."""
        moved_df = self.archive.read().withColumn("kept_in", F.lit("archive"))
        moved_df = moved_df.union(
            self.quarantine.read().withColumn("kept_in", F.lit("quarantine"))
        )
        totals_df = moved_df.groupBy(moved_df.drop("click_count").columns).agg(
            F.sum("click_count").alias("click_count")
        )
        return (
            self._in_store()
            .withColumn("kept_in", F.lit("store"))
            .unionByName(totals_df)
        )
