"""Streaming daily ad click counts and rankings by geography."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.ad_lines import counter_field
from shoptrail.plans.abuse import BAN_THRESHOLD
from shoptrail.plans.ads import (
    AREA_AD_KEYS,
    CITY_AD_KEYS,
    DAY_AREA_KEYS,
    ad_ranking_order,
    count_clicks,
    roll_up_counts,
    get_top_ads,
)
from shoptrail.plans.store_layout import (
    GEO_COUNTERS_KEY,
    build_hash_entries,
    build_ranking_entries,
)
from shoptrail.sinks.key_value import KeyValueSink, TableSink
from shoptrail.streaming.bans import BanFeedback
from shoptrail.streaming.base import AdJob
from shoptrail.streaming.named_counters import NamedCounters
from shoptrail.streaming.rankings import update_rankings
from shoptrail.streaming.totals import aggregate_daily_clicks

_CITY_COUNTS_SCHEMA = (
    "click_date date, area string, city string, ad_id string, click_count bigint"
)
_RANKING_SCHEMA = (
    "click_date date, area string, ad_id string, click_count bigint, rank int"
)

# 2^13 registers: 4 KB per sketch at most, and a standard error near 1.1%.
_HLL_PRECISION = 13


class PlaceCounters(AdJob):
    """Adds each batch to stored counters named ``<date>_<area>_<city>_<ad>``, without using Spark's state store.

    Updated counters are written to ``sink``, if provided.
    """

    def __init__(
        self, spark: SparkSession, location: str, sink: KeyValueSink | None = None
    ):
        super().__init__(spark, location)
        self.counters = NamedCounters(
            spark, f"{self.location}/counters", GEO_COUNTERS_KEY, CITY_AD_KEYS, sink
        )

    def open(self, counters: DataFrame) -> None:
        """Initialize the state from existing counters. No-op if the job already has state."""
        self.counters.open(counters)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.counters.count(batch, F.count("*"), batch_id)

    def result(self) -> DataFrame:
        return self.counters.read().selectExpr(
            "counter_field", "stored_count AS click_count"
        )


class PlaceTotals(AdJob):
    """Maintains daily totals per area, city and ad in Spark's state store, and upserts those that change.

    Updated totals are also written to ``sink``, if provided.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_lateness: str | None = None,
        sink: KeyValueSink | None = None,
    ):
        super().__init__(spark, location)
        self.max_lateness, self.sink = max_lateness, sink
        self.totals = self.keyed_table(
            "totals", _CITY_COUNTS_SCHEMA, CITY_AD_KEYS, order=["click_date"]
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return aggregate_daily_clicks(
            super().transform(source), ["area", "city", "ad_id"], self.max_lateness
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.write(batch, batch_id)
        if self.sink:
            # Area or city names containing underscores can collide on one field, which then stores their summed totals.
            field_col = counter_field(*CITY_AD_KEYS).alias("counter_field")
            updated_fields = self.totals.written_by(batch_id).select(
                "click_date", field_col
            )
            field_totals = roll_up_counts(
                self.totals.matching(updated_fields, ["click_date"]), [field_col]
            )
            field_totals = field_totals.join(
                updated_fields, "counter_field", "left_semi"
            )
            self.sink.put(
                build_hash_entries(GEO_COUNTERS_KEY, field_totals, "click_count")
            )

    def result(self) -> DataFrame:
        return self.totals.read()


class LiveStore(BanFeedback):
    """Updates the blacklist, user counters and geo counters in a key-value store after each batch.

    Geo counters include all clicks, even those from banned users.
    """

    keeps_clicks = True

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        sink: KeyValueSink,
        threshold: int = BAN_THRESHOLD,
        accept_late: bool = False,
    ):
        super().__init__(spark, location, threshold, sink=sink, accept_late=accept_late)
        self.places = NamedCounters(
            spark,
            f"{self.location}/place_counters",
            GEO_COUNTERS_KEY,
            CITY_AD_KEYS,
            sink,
        )

    def open(
        self,
        blacklist: DataFrame,
        counters: DataFrame,
        geo_counters: DataFrame | None = None,
    ) -> None:
        """Initialize the state from the store's existing contents on the job's first run."""
        super().open(blacklist, counters)
        if geo_counters is not None:
            self.places.open(geo_counters)

    def after_bans(self, clicks: DataFrame, bans: DataFrame, batch_id: int) -> None:
        self.places.count(clicks, F.count("*"), batch_id)


class AreaRanking(AdJob):
    """Maintains the daily top ``k`` ads per area by clicks, and publishes updated rankings as JSON to ``sink``."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        k: int = 3,
        sink: KeyValueSink | None = None,
        max_lateness: str | None = None,
    ):
        super().__init__(spark, location)
        self.k, self.max_lateness = k, max_lateness
        self.sink = sink or TableSink(spark, f"{self.location}/published")
        self.ranking = self.keyed_table(
            "ranking", _RANKING_SCHEMA, DAY_AREA_KEYS, order=["click_date"]
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return aggregate_daily_clicks(
            super().transform(source), ["area", "ad_id"], self.max_lateness
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        update_rankings(
            self.ranking, batch, "ad_id", ad_ranking_order(), self.k, batch_id
        )
        self.sink.put(build_ranking_entries(self.ranking.written_by(batch_id)))

    def result(self) -> DataFrame:
        return self.ranking.read()


class RankingAfterBans(BanFeedback):
    """Combines banning, geo counts and area rankings in one job, so that banned users stop affecting the rankings."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        threshold: int = BAN_THRESHOLD,
        k: int = 3,
        accept_late: bool = False,
    ):
        super().__init__(spark, location, threshold, accept_late=accept_late)
        self.k = k
        self.place_counts = self.keyed_table(
            "place_counts", _CITY_COUNTS_SCHEMA, CITY_AD_KEYS, order=["click_date"]
        )
        self.ranking = self.keyed_table(
            "ranking", _RANKING_SCHEMA, DAY_AREA_KEYS, order=["click_date"]
        )

    def after_bans(self, clicks: DataFrame, bans: DataFrame, batch_id: int) -> None:
        accepted_counts = self.accepted(
            count_clicks(clicks, [*CITY_AD_KEYS, "user_id", "slot"]), bans
        )
        self.place_counts.add(roll_up_counts(accepted_counts, CITY_AD_KEYS), batch_id)
        updated_area_counts = self.place_counts.matching(
            self.place_counts.written_by(batch_id), DAY_AREA_KEYS
        )
        self.ranking.write(
            get_top_ads(roll_up_counts(updated_area_counts, AREA_AD_KEYS), self.k),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.ranking.read()


class AreaReach(AdJob):
    """Estimates the distinct users per day, area and ad. The state is one HyperLogLog sketch per group."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, location: str, max_lateness: str | None = None
    ):
        super().__init__(spark, location)
        self.max_lateness = max_lateness
        schema = "click_date date, area string, ad_id string, click_count bigint, approx_users bigint"
        self.reach = self.keyed_table(
            "reach", schema, AREA_AD_KEYS, order=["click_date"]
        )

    def transform(self, source: DataFrame) -> DataFrame:
        approx_users = F.hll_sketch_estimate(
            F.hll_sketch_agg("user_id", _HLL_PRECISION)
        ).alias("approx_users")
        return aggregate_daily_clicks(
            super().transform(source),
            ["area", "ad_id"],
            self.max_lateness,
            approx_users,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.reach.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.reach.read()
