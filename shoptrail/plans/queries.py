"""Batch queries over a folder of input tables. Each returns a DataFrame without saving the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.params import DEFAULT_REPORT, PURCHASE_PATH, ReportParams
from shoptrail.plans import (
    abuse,
    ads,
    categories,
    funnels,
    pages,
    products,
    searches,
    sessions,
    users,
)
from shoptrail.plans.ingest import load_actions, load_ad_clicks
from shoptrail.plans.store_layout import build_ranking_entries
from shoptrail.plans.trails import build_page_transitions, build_session_steps
from shoptrail.sources.tables import read_table


def actions_in_range(
    spark: SparkSession, folder: str, params: ReportParams = DEFAULT_REPORT
) -> DataFrame:
    """Return the typed actions in the reporting period, which are the input to the reports."""
    return load_actions(spark, folder, params.period).drop("second")


def category_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Build a fact table with one row per category of each click, order or payment."""
    facts = categories.explode_category_actions(load_actions(spark, folder))
    return facts.select("action_ts", "user_id", "session_id", "kind", "category_id")


def category_counts(
    spark: SparkSession, folder: str, params: ReportParams = DEFAULT_REPORT
) -> DataFrame:
    """Count clicks, orders and payments for every category in the period, not just the top ten."""
    return categories.count_category_actions(load_actions(spark, folder, params.period))


def category_session_clicks(
    spark: SparkSession, folder: str, params: ReportParams = DEFAULT_REPORT
) -> DataFrame:
    """Count clicks per session for each of the period's top ten categories."""
    actions = load_actions(spark, folder, params.period)
    return categories.count_session_clicks(
        actions, categories.get_top_categories(actions)
    )


def top_category_click_total(
    spark: SparkSession, folder: str, params: ReportParams = DEFAULT_REPORT
) -> DataFrame:
    """Return the total clicks across the period's top ten categories."""
    return categories.click_total(
        categories.get_top_categories(load_actions(spark, folder, params.period))
    )


def category_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute click-to-order and order-to-payment conversion rates per category."""
    return categories.compute_conversion_rates(load_actions(spark, folder))


def category_rank_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten categories by trailing-week clicks, with their previous day's rank."""
    return categories.compute_rank_movement(load_actions(spark, folder))


def segment_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten categories per gender and age band."""
    return categories.get_top_categories_by_segment(
        load_actions(spark, folder), read_table(spark, folder, "user_info")
    )


def area_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most clicked products per area, each with its top contributing city."""
    cities = read_table(spark, folder, "city_info")
    catalog = read_table(spark, folder, "product_info")
    return products.get_top_products_by_area(
        load_actions(spark, folder), cities, catalog
    )


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks, orders and payments per product, including those with no activity or no catalogue entry."""
    return products.compute_product_performance(
        load_actions(spark, folder), read_table(spark, folder, "product_info")
    )


def page_views(
    spark: SparkSession, folder: str, params: ReportParams = DEFAULT_REPORT
) -> DataFrame:
    """Count views of each page on the target path during the period."""
    return pages.page_views(load_actions(spark, folder, params.period), params.path)


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate page transition counts and source-page dwell time per session."""
    return pages.aggregate_transitions(
        build_page_transitions(build_session_steps(load_actions(spark, folder))),
        ["session_id"],
    )


def page_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Sum dwell time per session and page, excluding each session's final page view."""
    transitions = build_page_transitions(
        build_session_steps(load_actions(spark, folder))
    )
    return transitions.groupBy("session_id", F.col("from_page").alias("page_id")).agg(
        F.sum("hops").alias("dwell_count"), F.sum("dwell_ms").alias("dwell_ms")
    )


def page_conversion_reverse(
    spark: SparkSession, folder: str, params: ReportParams = DEFAULT_REPORT
) -> DataFrame:
    """Compute conversion with sessions in reverse time order, measuring backward navigation on the target path."""
    actions = load_actions(spark, folder, params.period)
    transition_totals = pages.aggregate_transitions(
        build_page_transitions(build_session_steps(actions))
    )
    return pages.conversion(
        actions, pages.reverse_transitions(transition_totals), params.path
    )


def page_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, share and mean dwell time of each page-to-page transition."""
    return pages.build_transition_matrix(
        build_page_transitions(build_session_steps(load_actions(spark, folder)))
    )


def page_dwell_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median, 90th and 99th percentile dwell time per page."""
    return pages.compute_dwell_quantiles(
        build_page_transitions(build_session_steps(load_actions(spark, folder)))
    )


def page_entry_exit(spark: SparkSession, folder: str) -> DataFrame:
    """Count session entries, exits and bounces per page."""
    return pages.count_entries_and_exits(load_actions(spark, folder))


def top_page_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most frequent four-page sequences as candidate target paths."""
    return pages.get_top_paths(load_actions(spark, folder))


def page_path_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sessions reaching each step of the purchase path, directly or via other pages."""
    return funnels.build_path_funnel(load_actions(spark, folder), PURCHASE_PATH)


def session_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily sessions at each stage of the click, order, payment funnel."""
    return funnels.build_purchase_funnel(load_actions(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row per session."""
    return sessions.summarize_sessions(load_actions(spark, folder))


def visits_by_inactivity(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize on inactivity gaps over 30 minutes, for when session ids are missing or never expire."""
    return sessions.sessionize_by_inactivity(load_actions(spark, folder))


def concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak concurrent sessions per hour for capacity planning."""
    return sessions.compute_hourly_concurrency(load_actions(spark, folder))


def search_keyword_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most searched keywords per day."""
    return searches.get_top_keywords(load_actions(spark, folder))


def search_click_through(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attributed click count and most clicked category per keyword."""
    return searches.compute_click_through(load_actions(spark, folder))


def traffic_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count actions, users and sessions for every combination of day, area and action kind."""
    return users.build_traffic_cube(
        load_actions(spark, folder), read_table(spark, folder, "city_info")
    )


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new users."""
    return users.compute_retention(load_actions(spark, folder))


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build one profile per registered user from shop actions, ad clicks and the blacklist."""
    return users.build_user_profiles(
        read_table(spark, folder, "user_info"),
        load_actions(spark, folder),
        load_ad_clicks(spark, folder),
        read_table(spark, folder, "ad_blacklist"),
    )


def ad_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily clicks per user and ad."""
    return ads.count_clicks(load_ad_clicks(spark, folder), ads.USER_AD_KEYS)


def ad_geo_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily clicks per area, city and ad."""
    return ads.count_clicks(load_ad_clicks(spark, folder), ads.CITY_AD_KEYS)


def ad_area_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily clicks per area and ad."""
    return ads.count_clicks(load_ad_clicks(spark, folder), ads.AREA_AD_KEYS)


def ad_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks per ten-second bucket across all ads."""
    return ads.count_clicks_by_bucket(load_ad_clicks(spark, folder))


def ad_area_ranking_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily top three ads per area in the key-value store's JSON format."""
    return build_ranking_entries(ads.get_top_ads(ad_area_counts(spark, folder))).toDF(
        "store_key", "area", "ads_json"
    )


def ad_geo_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up daily clicks and users per ad at the city, area and overall levels."""
    return ads.build_geo_rollup(load_ad_clicks(spark, folder))


def ad_click_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect minutes in which an ad's clicks spike relative to the preceding hour."""
    return ads.detect_click_spikes(load_ad_clicks(spark, folder))


def ad_order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per ad, attributing each to the user's last ad click within a 24-hour lookback window."""
    return ads.attribute_orders(
        load_ad_clicks(spark, folder), load_actions(spark, folder)
    )


def ad_clicks_allowed(spark: SparkSession, folder: str) -> DataFrame:
    """Return ad clicks from users who are not blacklisted."""
    allowed_clicks = abuse.drop_blacklisted(
        load_ad_clicks(spark, folder), read_table(spark, folder, "ad_blacklist")
    )
    return allowed_clicks.select(
        "record_id", "event_time", "area", "city", "user_id", "ad_id"
    )


def ad_invalid_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Retrospectively split each ad's daily clicks into blacklisted, offending and clean traffic."""
    return abuse.summarize_invalid_traffic(
        load_ad_clicks(spark, folder), read_table(spark, folder, "ad_blacklist")
    )


def ad_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users and clicks affected by each candidate ban threshold."""
    return abuse.sweep_ban_thresholds(load_ad_clicks(spark, folder))


def ad_rolling_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Find users who reach 100 clicks on an ad in a rolling 24-hour window, which may span midnight."""
    return abuse.find_rolling_offenders(load_ad_clicks(spark, folder))
