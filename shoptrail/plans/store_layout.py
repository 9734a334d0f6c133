"""Format results as key-value store entries: ``store_key``, ``store_field`` and ``store_value``.

Values are absolute rather than increments, so writes are idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.ad_lines import counter_field
from shoptrail.plans.ads import CITY_AD_KEYS, DAY_AREA_KEYS, USER_AD_KEYS

# Downstream consumers of the store depend on these keys.
BLACKLIST_KEY = "blacklist"
USER_COUNTERS_KEY = "date:user:ad:clickcount"
GEO_COUNTERS_KEY = "date:area:city:ads"
RANKING_KEY_PREFIX = "top3_ads_per_day:"


def build_blacklist_entries(blacklist: DataFrame) -> DataFrame:
    """Convert blacklisted users to set member entries, which have a null ``store_value``."""
    return blacklist.select(
        F.lit(BLACKLIST_KEY).alias("store_key"),
        F.col("user_id").alias("store_field"),
        F.lit(None).cast("string").alias("store_value"),
    )


def build_hash_entries(
    store_key: str, counters: DataFrame, count_col: str
) -> DataFrame:
    """Build entries that map each ``counter_field`` to its ``count_col`` value in the hash at ``store_key``."""
    return counters.select(
        F.lit(store_key).alias("store_key"),
        F.col("counter_field").alias("store_field"),
        F.col(count_col).cast("string").alias("store_value"),
    )


def build_snapshot_entries(
    blacklist: DataFrame, user_counters: DataFrame, geo_counters: DataFrame
) -> DataFrame:
    """Rebuild the store's entries from its three snapshot tables."""
    counter_entries = build_hash_entries(
        USER_COUNTERS_KEY, user_counters, "stored_count"
    )
    counter_entries = counter_entries.union(
        build_hash_entries(GEO_COUNTERS_KEY, geo_counters, "stored_count")
    )
    return build_blacklist_entries(blacklist).union(counter_entries)


def build_counter_entries(clicks: DataFrame) -> DataFrame:
    """Build the user and geo counter entries in a single pass over the clicks."""

    def build_counter_struct(store_key: str, field_cols: list[str]) -> Column:
        return F.struct(
            F.lit(store_key).alias("store_key"),
            counter_field(*field_cols).alias("store_field"),
        )

    return (
        clicks.select(
            F.inline(
                F.array(
                    build_counter_struct(USER_COUNTERS_KEY, USER_AD_KEYS),
                    build_counter_struct(GEO_COUNTERS_KEY, CITY_AD_KEYS),
                )
            )
        )
        .groupBy("store_key", "store_field")
        .agg(F.count("*").cast("string").alias("store_value"))
    )


def build_ranking_entries(ranking: DataFrame) -> DataFrame:
    """Serialize each area's daily ranking as a JSON object mapping ad ids to click counts, in rank order."""
    ranked_ads = F.sort_array(F.collect_list(F.struct("rank", "ad_id", "click_count")))
    return (
        ranking.groupBy(*DAY_AREA_KEYS)
        .agg(ranked_ads.alias("places"))
        .select(
            F.concat(
                F.lit(RANKING_KEY_PREFIX), F.col("click_date").cast("string")
            ).alias("store_key"),
            F.col("area").alias("store_field"),
            F.to_json(F.map_from_arrays("places.ad_id", "places.click_count")).alias(
                "store_value"
            ),
        )
    )
