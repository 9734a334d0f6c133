"""Page value: the probability that a visitor on a page goes on to place an order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import ORDER, is_kind
from shoptrail.functions.columns import sum_where
from shoptrail.operators.markov import compute_success_probability
from shoptrail.operators.ordered import with_lead_lag, with_running_sum
from shoptrail.plans.trails import build_session_window, build_session_steps
from shoptrail.workspace import materialize


def count_transitions_until_order(actions: DataFrame) -> DataFrame:
    """Count page transitions (``moves``) up to the first order of each session.

    A transition goes from ``page_id`` to ``to_page``. A null ``to_page`` marks the end of the session: an order if
    ``is_order`` is true, otherwise an exit.
    """
    window = build_session_window("page_id", "is_order")
    steps = build_session_steps(actions.withColumn("is_order", is_kind(ORDER)), window)
    steps_until_order = with_running_sum(
        steps, window, "orders", F.expr("int(is_order)")
    ).filter("orders = int(is_order)")
    transitions = with_lead_lag(
        materialize(steps_until_order.drop("orders")),
        window,
        {"next_page": ("page_id", 1)},
    )
    self_loop_expr = "struct(page_id AS to_page, if(is_order, 0, repeats - 1) AS moves)"
    outgoing_expr = "struct(next_page AS to_page, 1L AS moves)"
    return (
        transitions.selectExpr(
            "page_id", "is_order", f"inline(array({self_loop_expr}, {outgoing_expr}))"
        )
        .filter("moves > 0")
        .groupBy("page_id", "to_page", "is_order")
        .agg(F.sum("moves").alias("moves"))
    )


def order_probability(actions: DataFrame) -> DataFrame:
    """Compute, for each page, the probability that a random walk over the observed transitions ends in an order."""
    transition_prob = F.col("moves") / F.sum("moves").over(
        Window.partitionBy("page_id")
    )
    transitions = materialize(
        count_transitions_until_order(actions).withColumn("chance", transition_prob)
    )
    pages = transitions.groupBy(F.expr("page_id AS node")).agg(
        F.sum("moves").alias("move_count"),
        sum_where(F.col("is_order"), "moves").alias("direct_orders"),
    )
    edges = transitions.filter("to_page IS NOT NULL").selectExpr(
        "page_id AS source", "to_page AS target", "chance"
    )
    probabilities = compute_success_probability(
        pages.selectExpr("node", "direct_orders / move_count AS success"), edges
    )
    return pages.join(probabilities, "node").selectExpr(
        "node AS page_id",
        "move_count",
        "direct_orders",
        "probability AS order_probability",
    )
