"""Queries that replay a folder's input tables as streams and run each streaming job to completion.

Each run writes to a new location in the shared folder and reads its result back from there. To consume a
live source or resume a run, use the job classes or the command line.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans.store_layout import build_snapshot_entries
from shoptrail.sinks.key_value import TableSink
from shoptrail.sources.streams import replay_by_arrival, stream_table
from shoptrail.sources.tables import read_table
from shoptrail.streaming.audience import (
    AudienceCounts,
    OrderMatches,
    union_clicks_and_orders,
)
from shoptrail.streaming.ban_expiry import ExpiringBans
from shoptrail.streaming.bans import BanFeedback, BanningJob, OffenderWatch
from shoptrail.streaming.base import await_all
from shoptrail.streaming.bursts import ClickBursts
from shoptrail.streaming.conversion import LiveConversion
from shoptrail.streaming.landing import ClickDeduplication, ClickLanding
from shoptrail.streaming.monitor import StreamMonitor
from shoptrail.streaming.payments import UnpaidOrders
from shoptrail.streaming.places import (
    AreaRanking,
    AreaReach,
    LiveStore,
    PlaceCounters,
    PlaceTotals,
    RankingAfterBans,
)
from shoptrail.streaming.popularity import CategoryLeaderboard, HotProducts
from shoptrail.streaming.trends import ClickTrend, DailyClose, LastHourTrend
from shoptrail.workspace import new_run_folder

# Default expiry time of the initial bans in the expiring-ban query.
INITIAL_BAN_EXPIRY = "2024-01-23 12:00:00"


def _stream_ad_records(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "ad_click_log")


def _stream_actions(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "user_visit_action")


def _replay_in_order(job: BanningJob, folder: str) -> DataFrame:
    """A table's files need not be in order of arrival, which the banning jobs depend on."""
    for _, stream in replay_by_arrival(read_table(job.spark, folder, "ad_click_log")):
        await_all(job.start(stream, interval=None))
    return job.result()


def _read_initial_state(
    spark: SparkSession, folder: str, *more: str
) -> list[DataFrame]:
    return [
        read_table(spark, folder, table)
        for table in ("ad_blacklist", "ad_user_counters", *more)
    ]


def _run_with_bans(job: BanFeedback | ExpiringBans, folder: str) -> DataFrame:
    job.open(*_read_initial_state(job.spark, folder))
    return _replay_in_order(job, folder)


def ad_blacklist_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Ban users as they reach 100 clicks on one ad in a day, and return the blacklist."""
    return _run_with_bans(
        BanFeedback(spark, new_run_folder(spark, "ban-feedback")), folder
    )


def ad_feedback_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the banning job's daily counters per user and ad, which stop incrementing once the user is banned."""
    job = BanFeedback(spark, new_run_folder(spark, "ban-feedback"))
    _run_with_bans(job, folder)
    return job.user_counters()


def ad_area_ranking_after_bans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top three ads per area, excluding clicks dropped by bans."""
    return _run_with_bans(
        RankingAfterBans(spark, new_run_folder(spark, "ranking-after-bans")), folder
    )


def ad_ban_expiry(
    spark: SparkSession, folder: str, opening_expiry: str = INITIAL_BAN_EXPIRY
) -> DataFrame:
    """Ban users with excessive clicks for two days at a time, and return each ban with its dropped clicks."""
    return _run_with_bans(
        ExpiringBans(
            spark, new_run_folder(spark, "ban-expiry"), opening_expiry=opening_expiry
        ),
        folder,
    )


def ad_live_store(spark: SparkSession, folder: str) -> DataFrame:
    """Update a key-value store's blacklist and counters after each batch, and return its final contents."""
    store = TableSink(spark, new_run_folder(spark, "key-value"))
    initial_state = _read_initial_state(spark, folder, "ad_geo_counters")
    store.put(build_snapshot_entries(*initial_state))
    job = LiveStore(spark, new_run_folder(spark, "live-store"), store)
    job.open(*initial_state)
    _replay_in_order(job, folder)
    return store.read()


def ad_stream_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ad stream's volume, malformed lines, maximum delay and first clicks per five-second interval."""
    return StreamMonitor(spark, new_run_folder(spark, "stream-monitor")).catch_up(
        _stream_ad_records(spark, folder)
    )


def ad_blacklist_stateful(spark: SparkSession, folder: str) -> DataFrame:
    """Add users with more than 100 clicks on one ad in a day to the blacklist, and return it with their peak counts."""
    job = OffenderWatch(spark, new_run_folder(spark, "offender-watch"))
    job.open(read_table(spark, folder, "ad_blacklist"))
    return job.catch_up(_stream_ad_records(spark, folder))


def ad_geo_counts_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Add the stream's clicks to the stored daily counters per area, city and ad."""
    job = PlaceCounters(spark, new_run_folder(spark, "place-counters"))
    job.open(read_table(spark, folder, "ad_geo_counters"))
    return job.catch_up(_stream_ad_records(spark, folder))


def ad_geo_counts_stateful(spark: SparkSession, folder: str) -> DataFrame:
    """Return running daily click totals per area, city and ad."""
    return PlaceTotals(spark, new_run_folder(spark, "place-totals")).catch_up(
        _stream_ad_records(spark, folder)
    )


def ad_area_top3(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain and publish each day's three most clicked ads per area."""
    return AreaRanking(spark, new_run_folder(spark, "area-ranking")).catch_up(
        _stream_ad_records(spark, folder)
    )


def ad_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact click counts and approximate distinct user counts per day, area and ad."""
    return AreaReach(spark, new_run_folder(spark, "area-reach")).catch_up(
        _stream_ad_records(spark, folder)
    )


def ad_click_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks in ten-second buckets over a one-minute window that slides every ten seconds."""
    return ClickTrend(spark, new_run_folder(spark, "click-trend")).catch_up(
        _stream_ad_records(spark, folder)
    )


def ad_last_hour_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks per ad and minute over the stream's last hour."""
    return LastHourTrend(spark, new_run_folder(spark, "last-hour-trend")).catch_up(
        _stream_ad_records(spark, folder)
    )


def ad_daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily totals per ad, finalized an hour after midnight, with late arrivals counted separately."""
    return DailyClose(spark, new_run_folder(spark, "daily-close")).catch_up(
        _stream_ad_records(spark, folder)
    )


def ad_clicks_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the ad stream into a typed table, partitioned by day."""
    return ClickLanding(spark, new_run_folder(spark, "click-landing")).catch_up(
        _stream_ad_records(spark, folder)
    )


def ad_clicks_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the ad stream, deduplicating clicks that were sent more than once."""
    return ClickDeduplication(
        spark, new_run_folder(spark, "click-deduplication")
    ).catch_up(_stream_ad_records(spark, folder))


def ad_click_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of five or more clicks by one user, with at most a minute between consecutive clicks."""
    return ClickBursts(spark, new_run_folder(spark, "click-bursts")).catch_up(
        _stream_ad_records(spark, folder)
    )


def ad_audience_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily clicks per ad, gender and age band."""
    job = AudienceCounts(
        spark,
        new_run_folder(spark, "audience-counts"),
        read_table(spark, folder, "user_info"),
    )
    return job.catch_up(_stream_ad_records(spark, folder))


def ad_order_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Join each ad click to the same user's orders within the next 30 minutes."""
    clicks_and_orders = union_clicks_and_orders(
        _stream_ad_records(spark, folder), _stream_actions(spark, folder)
    )
    return OrderMatches(spark, new_run_folder(spark, "order-matches")).catch_up(
        clicks_and_orders
    )


def live_category_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most popular categories per hour."""
    return CategoryLeaderboard(
        spark, new_run_folder(spark, "category-leaderboard")
    ).catch_up(_stream_actions(spark, folder))


def hot_products_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which products have at least 0.1% of all clicks, using fixed-size state."""
    return HotProducts(spark, new_run_folder(spark, "hot-products")).catch_up(
        _stream_actions(spark, folder)
    )


def live_page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily purchase funnel conversion, merging late rows into their sessions in event-time order."""
    return LiveConversion(spark, new_run_folder(spark, "live-conversion")).catch_up(
        _stream_actions(spark, folder)
    )


def unpaid_order_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that were not paid within 30 minutes."""
    return UnpaidOrders(spark, new_run_folder(spark, "unpaid-orders")).catch_up(
        _stream_actions(spark, folder)
    )
