"""Page transition, conversion and dwell time metrics.

``transitions`` parameters take the output of :func:`shoptrail.plans.trails.build_page_transitions`.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import percent
from shoptrail.functions.times import HOUR, time_bucket_index
from shoptrail.operators.ordered import (
    SlicedWindowSpec,
    with_lead_lag,
    with_running_sum,
)
from shoptrail.operators.ranking import top_k
from shoptrail.plans.ingest import filter_session_actions
from shoptrail.plans.trails import PAGE_WINDOW, build_session_steps

TRANSITION_KEYS = ["from_page", "to_page"]


def next_pages_in_path(page: Column, path: Sequence[int]) -> Column:
    """Return an array of the distinct pages that directly follow ``page`` anywhere in ``path``."""
    next_pages = [
        F.when(page == source, F.lit(target))
        for source, target in dict.fromkeys(pairwise(path))
    ]
    return F.array_compact(F.array(*next_pages).cast("array<bigint>"))


def page_views(
    actions: DataFrame, pages: Sequence[int], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count actions of any kind on each of ``pages``, including actions without a session."""
    return (
        actions.filter(F.col("page_id").isin(list(pages)))
        .groupBy(*group_cols, "page_id")
        .agg(F.count("*").alias("views"))
    )


def count_path_views(
    actions: DataFrame, path: Sequence[int], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count source page views (``from_views``) for each distinct transition in ``path``."""
    return page_views(actions, path[:-1], group_cols).select(
        *group_cols,
        F.col("page_id").alias("from_page"),
        F.explode(next_pages_in_path(F.col("page_id"), path)).alias("to_page"),
        F.col("views").alias("from_views"),
    )


def aggregate_transitions(
    transitions: DataFrame, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute ``hop_count`` and total ``dwell_ms`` per page pair for the conversion and dwell reports."""
    return transitions.groupBy(*group_cols, *TRANSITION_KEYS).agg(
        F.sum("hops").alias("hop_count"), F.sum("dwell_ms").alias("dwell_ms")
    )


def reverse_transitions(totals: DataFrame) -> DataFrame:
    """Swap source and target pages, giving the totals for sessions read in reverse chronological order."""
    return totals.withColumns(
        {"from_page": F.col("to_page"), "to_page": F.col("from_page")}
    )


def conversion_columns() -> list[Column | str]:
    return [
        *TRANSITION_KEYS,
        "hop_count",
        "from_views",
        percent("hop_count", "from_views").alias("rate_pct"),
    ]


def conversion(actions: DataFrame, totals: DataFrame, path: Sequence[int]) -> DataFrame:
    """Compute the conversion rate of each observed transition in ``path``, as a percentage of source page views."""
    on_path = totals.filter(
        F.col("from_page").isin(list(path[:-1])) & F.col("to_page").isin(list(path[1:]))
    )
    return on_path.join(count_path_views(actions, path), TRANSITION_KEYS).select(
        *conversion_columns()
    )


def compute_average_dwell(totals: DataFrame) -> DataFrame:
    """Compute each page's mean dwell time (time until the session's next action) in whole milliseconds."""
    return totals.groupBy(F.col("from_page").alias("page_id")).agg(
        F.sum("hop_count").alias("dwell_count"),
        F.expr("sum(dwell_ms) div sum(hop_count) AS avg_dwell_ms"),
    )


def compute_dwell_quantiles(
    transitions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute nearest-rank percentiles of each page's dwell times.

    Dwell times have second precision, so an exact histogram is as compact as an approximate quantile sketch.
    """
    window_spec = SlicedWindowSpec(["page_id"], "band", ["dwell_ms"])
    histogram = (
        transitions.groupBy(F.col("from_page").alias("page_id"), "dwell_ms")
        .agg(F.sum("hops").alias("dwells"))
        .withColumn("band", time_bucket_index("dwell_ms", HOUR * 1000))
    )
    cumulative = with_running_sum(
        histogram, window_spec, "position", F.col("dwells"), total="dwell_count"
    )

    def quantile(percentile: int) -> Column:
        reaches_percentile = (
            F.col("position") * 100 >= F.col("dwell_count") * percentile
        )
        return F.min(F.when(reaches_percentile, F.col("dwell_ms"))).alias(
            f"p{percentile}_ms"
        )

    return cumulative.groupBy("page_id", "dwell_count").agg(*map(quantile, percentiles))


def build_transition_matrix(transitions: DataFrame) -> DataFrame:
    """Compute each observed transition's count, session count, share of outgoing transitions and mean dwell time."""
    totals = (
        aggregate_transitions(transitions, ["session_id"])
        .groupBy(*TRANSITION_KEYS)
        .agg(
            F.sum("hop_count").alias("hop_count"),
            F.count("*").alias("session_count"),
            F.sum("dwell_ms").alias("dwell_ms"),
        )
    )
    count = F.col("hop_count")
    return totals.select(
        *TRANSITION_KEYS,
        count,
        "session_count",
        (count / F.sum(count).over(Window.partitionBy("from_page"))).alias("share"),
        F.expr("dwell_ms div hop_count AS avg_dwell_ms"),
    )


def count_entries_and_exits(actions: DataFrame) -> DataFrame:
    """Count session entries, exits and bounces per page."""
    session_pages = (
        filter_session_actions(actions)
        .groupBy("session_id", "page_id")
        .agg(
            F.count("*").alias("rows"),
            F.min("second").alias("first"),
            F.max("second").alias("last"),
        )
    )
    # After pre-aggregation, each window partition has one row per page rather than one per action.
    session_window = Window.partitionBy("session_id")
    first_view = F.struct("first", "page_id")
    last_view = F.struct("last", "page_id")
    flagged = session_pages.withColumns(
        {
            "is_entry": first_view == F.min(first_view).over(session_window),
            "is_exit": last_view == F.max(last_view).over(session_window),
            "is_bounce": F.sum("rows").over(session_window) == 1,
        }
    )
    return (
        flagged.groupBy("page_id")
        .agg(
            F.sum("rows").alias("views"),
            F.count_if("is_entry").alias("entries"),
            F.count_if("is_exit").alias("exits"),
            F.count_if("is_bounce").alias("bounces"),
        )
        .withColumn("exit_rate_pct", percent("exits", "views"))
        .withColumn("bounce_rate_pct", percent("bounces", "entries"))
    )


def get_top_paths(actions: DataFrame, length: int = 4, n: int = 100) -> DataFrame:
    """Return the ``n`` most frequent paths of ``length`` pages; consecutive views of a page count as one visit."""
    steps = with_lead_lag(
        build_session_steps(actions), PAGE_WINDOW, {"next_page": ("page_id", 1)}
    )
    visits = steps.filter(~F.col("page_id").eqNullSafe(F.col("next_page")))
    lead_cols = {f"page_{offset}": ("page_id", offset) for offset in range(1, length)}
    paths = (
        with_lead_lag(visits, PAGE_WINDOW, lead_cols)
        .filter(F.col(f"page_{length - 1}").isNotNull())
        .groupBy(F.concat_ws(",", "page_id", *lead_cols).alias("path"))
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("session_id").alias("session_count"),
        )
    )
    return top_k(paths, [], [F.desc("occurrences"), "path"], n)
