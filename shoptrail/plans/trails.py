"""Ordered page and product sequences within sessions.

Rows are grouped by session id and ordered by time, then by page (or product). Rows that match on all three are
aggregated into one *step* with a ``repeats`` count, and steps are partitioned into slices by clock hour.
This limits each slice to 3,600 steps per page, regardless of the session's row count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import HOUR, time_bucket_index
from shoptrail.operators.ordered import SlicedWindowSpec, with_lead_lag
from shoptrail.plans.ingest import filter_session_actions
from shoptrail.plans.products import filter_product_clicks


def build_session_window(*tiebreakers: str) -> SlicedWindowSpec:
    return SlicedWindowSpec(["session_id"], "hour", ["second", *tiebreakers])


PAGE_WINDOW = build_session_window("page_id")


def hour_number() -> Column:
    return time_bucket_index("second", HOUR)


def build_session_steps(
    actions: DataFrame, window: SlicedWindowSpec = PAGE_WINDOW
) -> DataFrame:
    """Aggregate actions into session steps with the columns of ``window`` and a ``repeats`` count."""
    steps = (
        filter_session_actions(actions)
        .groupBy(*window.keys, *window.order)
        .agg(F.count("*").alias("repeats"))
    )
    return steps.withColumn(window.slice, hour_number())


def build_page_transitions(steps: DataFrame) -> DataFrame:
    """Build the page transitions between consecutive actions in each session.

    Each row represents ``hops`` transitions from ``from_page`` at ``second`` to ``to_page`` at ``next_second``.
    ``hops`` can exceed 1 only for self-transitions within a step, which have zero dwell time.
    """
    steps_with_next = with_lead_lag(
        steps, PAGE_WINDOW, {"next_page": ("page_id", 1), "next_second": ("second", 1)}
    )

    def build_transition(page_col: str, second_col: str, count: Column) -> Column:
        return F.struct(
            F.col(page_col).alias("to_page"),
            F.col(second_col).alias("next_second"),
            count.alias("hops"),
        )

    self_transition = build_transition("page_id", "second", F.col("repeats") - 1)
    next_transition = build_transition(
        "next_page", "next_second", F.col("next_page").isNotNull().cast("long")
    )
    return (
        steps_with_next.select(
            "session_id",
            "second",
            F.col("page_id").alias("from_page"),
            F.inline(F.array(self_transition, next_transition)),
        )
        .filter(F.col("hops") > 0)
        .withColumn("dwell_ms", (F.col("next_second") - F.col("second")) * 1000)
    )


def count_product_transitions(actions: DataFrame) -> DataFrame:
    """Count transitions between consecutively clicked products within sessions.

    Columns: ``product_id``; ``next_product``, null if the session ends or stays on the same product; ``moves``,
    the transition count; and ``clicks``, the number of clicks on ``product_id`` in the source steps.
    """
    window = build_session_window("product_id")
    return (
        with_lead_lag(
            build_session_steps(filter_product_clicks(actions), window),
            window,
            {"next_product": ("product_id", 1)},
        )
        .groupBy(
            "product_id", F.nullif("next_product", "product_id").alias("next_product")
        )
        .agg(F.count("*").alias("moves"), F.sum("repeats").alias("clicks"))
    )
