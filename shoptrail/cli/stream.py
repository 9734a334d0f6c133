"""CLI subcommands for streaming jobs."""

import inspect
from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from shoptrail.cli.options import (
    add_command,
    read_input_table,
    create_key_value_sink,
    source_options,
    store_options,
)
from shoptrail.sources.streams import stream_folder, stream_topic
from shoptrail.streaming.audience import (
    AudienceCounts,
    OrderMatches,
    union_clicks_and_orders,
)
from shoptrail.streaming.ban_expiry import ExpiringBans
from shoptrail.streaming.bans import AccountedBans, BanFeedback, OffenderWatch
from shoptrail.streaming.base import DEFAULT_INTERVAL, AdJob, StreamingJob, await_all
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

JOBS: dict[str, type[StreamingJob]] = {
    "ban": BanFeedback,
    "ban-with-accounts": AccountedBans,
    "ban-for-a-while": ExpiringBans,
    "live-store": LiveStore,
    "monitor": StreamMonitor,
    "watch-offenders": OffenderWatch,
    "place-counters": PlaceCounters,
    "place-totals": PlaceTotals,
    "area-ranking": AreaRanking,
    "ranking-after-bans": RankingAfterBans,
    "reach": AreaReach,
    "trend": ClickTrend,
    "last-hour": LastHourTrend,
    "daily-close": DailyClose,
    "land": ClickLanding,
    "deduplicate": ClickDeduplication,
    "bursts": ClickBursts,
    "audience": AudienceCounts,
    "order-matches": OrderMatches,
    "categories": CategoryLeaderboard,
    "hot-products": HotProducts,
    "conversion": LiveConversion,
    "unpaid-orders": UnpaidOrders,
}

# Input tables that can seed each job's initial state.
_INITIAL_STATE_TABLES = {
    BanFeedback: ("ad_blacklist", "ad_user_counters"),
    AccountedBans: ("ad_blacklist", "ad_user_counters"),
    ExpiringBans: ("ad_blacklist", "ad_user_counters"),
    LiveStore: ("ad_blacklist", "ad_user_counters", "ad_geo_counters"),
    RankingAfterBans: ("ad_blacklist", "ad_user_counters"),
    OffenderWatch: ("ad_blacklist",),
    PlaceCounters: ("ad_geo_counters",),
}


def _get_job_defaults(job_cls: type[StreamingJob]) -> dict[str, object]:
    """Return the defaults of the job's numeric, boolean and optional string parameters. Each becomes a CLI option."""
    return {
        name: parameter.default
        for name, parameter in inspect.signature(job_cls).parameters.items()
        if isinstance(parameter.default, int | float)
        or parameter.annotation == str | None
    }


def _read_source_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    streams = []
    if getattr(args, "kafka", None):
        streams.append(
            stream_topic(spark, *args.kafka, startingOffsets=args.starting_offsets)
        )
    if getattr(args, "ads", None):
        streams.append(
            stream_folder(spark, args.ads, "ad_click_log", args.files_per_batch)
        )
    if getattr(args, "actions", None):
        streams.append(
            stream_folder(
                spark, args.actions, "user_visit_action", args.files_per_batch
            )
        )
    return union_clicks_and_orders(*streams) if args.job is OrderMatches else streams[0]


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    job_kwargs = {name: getattr(args, name) for name in _get_job_defaults(args.job)}
    if args.job is AudienceCounts:
        job_kwargs["users"] = read_input_table(spark, args, "user_info")
    if "sink" in inspect.signature(args.job).parameters:
        job_kwargs["sink"] = create_key_value_sink(
            spark, args, writer=args.job.__name__
        )
    job = args.job(spark, args.state, **job_kwargs)
    if args.job in _INITIAL_STATE_TABLES and (args.input or args.database):
        job.open(
            *(
                read_input_table(spark, args, table)
                for table in _INITIAL_STATE_TABLES[args.job]
            )
        )
    await_all(
        job.start(
            _read_source_stream(spark, args), None if args.catch_up else args.interval
        )
    )
    return job.result()


def _add_job_options(parser: ArgumentParser, job_cls: type[StreamingJob]) -> None:
    parser.set_defaults(job=job_cls)
    parser.add_argument(
        "--state",
        required=True,
        metavar="FOLDER",
        help="checkpoints and outputs; reuse to resume",
    )
    if issubclass(job_cls, AdJob) or job_cls is OrderMatches:
        group = parser.add_mutually_exclusive_group(required=True)
        group.add_argument(
            "--kafka",
            nargs=2,
            metavar=("BROKERS", "TOPIC"),
            help="read ad lines from a topic",
        )
        group.add_argument(
            "--ads",
            metavar="FOLDER",
            help="read ad records from Parquet files dropped here",
        )
        parser.add_argument(
            "--starting-offsets",
            default="latest",
            help="where a new job starts in the topic",
        )
    if not issubclass(job_cls, AdJob):
        parser.add_argument(
            "--actions",
            required=True,
            metavar="FOLDER",
            help="read actions from files dropped here",
        )
    parser.add_argument(
        "--files-per-batch", type=int, metavar="N", help="default: all that are new"
    )
    parser.add_argument(
        "--interval",
        default=DEFAULT_INTERVAL,
        help="time between batches (default %(default)s)",
    )
    parser.add_argument(
        "--catch-up",
        action="store_true",
        help="stop once the input available now is processed",
    )
    for name, default in _get_job_defaults(job_cls).items():
        kwargs = (
            {"action": "store_true"}
            if default is False
            else {"type": str if default is None else type(default)}
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help="default %(default)s",
            **kwargs,
        )
    if job_cls in _INITIAL_STATE_TABLES or job_cls is AudienceCounts:
        source_options(parser, required=job_cls is AudienceCounts)
    if sink_param := inspect.signature(job_cls).parameters.get("sink"):
        store_options(parser, required=sink_param.default is not None)


def add_commands(subparsers) -> None:
    job_parsers = subparsers.add_parser(
        "stream", help="Run a streaming job."
    ).add_subparsers(required=True, metavar="JOB")
    for name, job_cls in JOBS.items():
        _add_job_options(
            add_command(job_parsers, name, _run, doc=job_cls.__doc__), job_cls
        )
