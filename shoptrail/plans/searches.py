"""Search keyword rankings and click-through attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import CLICK, SEARCH, is_kind, normalize_search_term
from shoptrail.functions.columns import pushdown_barrier, most_frequent, coalesce_zero
from shoptrail.operators.ordered import fill_forward
from shoptrail.operators.ranking import top_k
from shoptrail.plans.ingest import filter_session_actions, filter_timestamped_actions
from shoptrail.plans.trails import hour_number, build_session_window


def _with_keyword(actions: DataFrame) -> DataFrame:
    """Add the normalised ``keyword`` of each search."""
    return actions.withColumn(
        "keyword",
        pushdown_barrier(
            F.when(is_kind(SEARCH), normalize_search_term("search_keyword"))
        ),
    )


def _filter_searches(actions: DataFrame) -> DataFrame:
    return _with_keyword(actions.filter(is_kind(SEARCH))).filter("keyword != ''")


def get_top_keywords(actions: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most searched keywords per day, after normalising case and whitespace."""
    keyword_counts = (
        filter_timestamped_actions(_filter_searches(actions))
        .groupBy("action_day", "keyword")
        .agg(
            F.count("*").alias("search_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
    return top_k(keyword_counts, ["action_day"], [F.desc("search_count"), "keyword"], n)


def compute_click_through(actions: DataFrame) -> DataFrame:
    """Compute the search count, attributed click count and most clicked category per keyword.

    Each click is attributed to the latest search in its session from a strictly earlier second. Ties are broken
    by the lexicographically smallest keyword.
    """
    searches = filter_session_actions(_filter_searches(actions))
    is_click = is_kind(CLICK)
    # Shift searches to the next second, where they sort before clicks, so same-second clicks aren't attributed.
    events = (
        filter_session_actions(
            _with_keyword(actions).filter(is_click | (F.col("keyword") != ""))
        )
        .groupBy(
            "session_id",
            (F.col("second") + (~is_click).cast("int")).alias("second"),
            is_click.alias("is_click"),
            coalesce_zero("click_category_id").alias("category"),
        )
        .agg(F.min("keyword").alias("keyword"), F.count("*").alias("clicks"))
        .withColumn("hour", hour_number())
    )
    attributed_clicks = (
        fill_forward(events, build_session_window("is_click", "category"), "keyword")
        .filter(F.col("is_click") & F.col("keyword").isNotNull())
        .groupBy("keyword", "category")
        .agg(F.sum("clicks").alias("clicks"))
        .groupBy("keyword")
        .agg(
            F.sum("clicks").alias("click_count"),
            most_frequent("category", "clicks").alias("top_category_id"),
        )
    )
    search_counts = searches.groupBy("keyword").agg(F.count("*").alias("search_count"))
    return search_counts.join(attributed_clicks, "keyword", "left").fillna(
        {"click_count": 0}
    )
