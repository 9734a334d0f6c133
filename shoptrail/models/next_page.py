"""Second-order Markov model that predicts a visitor's next page from the current and previous pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import most_frequent, sum_where, sum_columns
from shoptrail.operators.ordered import with_group_aggregate, with_lead_lag
from shoptrail.plans.trails import PAGE_WINDOW, build_session_steps

CONTEXT_COLUMNS = ["previous_page", "page_id"]
MODEL_SCHEMA = (
    "known_pages int, previous_page bigint, page_id bigint, predicted_page bigint"
)

# Weight, in transitions, of the first-order distribution used as a prior for each two-page context.
_PRIOR_TRANSITIONS = 10


def count_page_transitions(actions: DataFrame, cutoff_second: int) -> DataFrame:
    """Count transitions per context and ``next_page``; ``is_earlier`` marks sessions starting before the cutoff."""
    steps = with_group_aggregate(
        build_session_steps(actions), PAGE_WINDOW, "start", F.min, F.col("second")
    )
    linked_steps = with_lead_lag(
        steps, PAGE_WINDOW, {"came_from": ("page_id", -1), "goes_to": ("page_id", 1)}
    )

    def build_transition_expr(
        previous_page: str, next_page: str, count_expr: str
    ) -> str:
        return f"struct({previous_page} AS previous_page, {next_page} AS next_page, bigint({count_expr}) AS cases)"

    # Expand each step into transitions: one for a single action, or the first, middle and last of its repeats.
    transition_exprs = (
        build_transition_expr("came_from", "goes_to", "repeats = 1"),
        build_transition_expr("came_from", "page_id", "repeats > 1"),
        build_transition_expr("page_id", "page_id", "repeats - 2"),
        build_transition_expr("page_id", "goes_to", "repeats > 1"),
    )
    return (
        linked_steps.selectExpr(
            "page_id",
            f"start < {cutoff_second} AS is_earlier",
            f"inline(array({', '.join(transition_exprs)}))",
        )
        .filter("cases > 0 AND next_page IS NOT NULL")
        .groupBy("is_earlier", *CONTEXT_COLUMNS, "next_page")
        .agg(*sum_columns("cases"))
    )


def train(transitions: DataFrame, path: str) -> None:
    """Save the most likely next page given two, one and zero ``known_pages`` to the new folder ``path``.

    Counts are smoothed towards the current page's first-order distribution to stabilize rare contexts.
    """
    first_order = transitions.groupBy("page_id", "next_page").agg(*sum_columns("cases"))
    prior = (
        _PRIOR_TRANSITIONS
        * F.col("cases")
        / F.sum("cases").over(Window.partitionBy("page_id"))
    )
    priors = first_order.select("page_id", "next_page", prior.alias("prior"))
    smoothed = transitions.join(priors, ["page_id", "next_page"]).withColumn(
        "cases", F.expr("cases + prior")
    )

    def predict_page(counts: DataFrame, context_columns: list[str]) -> DataFrame:
        prediction = most_frequent("next_page", "cases").alias("predicted_page")
        return counts.groupBy(*context_columns).agg(
            F.lit(len(context_columns)).alias("known_pages"), prediction
        )

    model = predict_page(smoothed, CONTEXT_COLUMNS)
    for fallback in (
        predict_page(first_order, ["page_id"]),
        predict_page(transitions.groupBy("next_page").agg(*sum_columns("cases")), []),
    ):
        model = model.unionByName(fallback, allowMissingColumns=True)
    model.write.parquet(path)


def evaluate(transitions: DataFrame, path: str) -> DataFrame:
    """Return the transition count, the saved model's prediction and the number of correct predictions per context."""
    model = transitions.sparkSession.read.schema(MODEL_SCHEMA).parquet(path)
    second_order = (
        model.filter("known_pages = 2")
        .select(*CONTEXT_COLUMNS, "predicted_page")
        .toDF("before", "at", "by_two")
    )
    first_order = model.filter("known_pages = 1").selectExpr(
        "page_id", "predicted_page AS by_one"
    )
    default_prediction = (
        model.filter("known_pages = 0").select("predicted_page").scalar()
    )
    return (
        transitions.join(
            second_order, F.expr("previous_page <=> before AND page_id = at"), "left"
        )
        .join(first_order, "page_id", "left")
        .withColumn(
            "predicted_page", F.coalesce("by_two", "by_one", default_prediction)
        )
        .groupBy(*CONTEXT_COLUMNS)
        .agg(
            F.sum("cases").alias("case_count"),
            F.max("predicted_page").alias("predicted_page"),
            sum_where(F.expr("next_page = predicted_page"), "cases").alias("hit_count"),
        )
    )
