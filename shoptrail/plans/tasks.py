"""Reports for a table of analysis tasks, each with its own period and page path, in a single pass over the log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import (
    pushdown_barrier,
    parse_strict_bigint,
    sum_columns,
)
from shoptrail.functions.times import (
    date_to_epoch_seconds,
    parse_date,
    parse_epoch_seconds,
)
from shoptrail.operators.periods import (
    covers_subinterval,
    join_periods,
    with_subinterval,
)
from shoptrail.operators.ranking import top_k
from shoptrail.params import Period
from shoptrail.plans.categories import (
    COUNT_COLUMNS,
    count_category_actions,
    popularity_order,
)
from shoptrail.plans.pages import (
    TRANSITION_KEYS,
    conversion_columns,
    aggregate_transitions,
)
from shoptrail.plans.trails import build_page_transitions, build_session_steps
from shoptrail.workspace import materialize

_TASK_PARAMS_SCHEMA = "array<struct<startDate: variant, endDate: variant, targetPageFlow: variant, marker: variant>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_tasks(tasks: DataFrame) -> DataFrame:
    """Parse each task's JSON ``params`` into ``first_second``, ``end_second`` and ``flow``.

    ``refusal`` holds the validation error, or null for a valid task. For duplicate JSON keys, the last value is used.
    """
    # The parser ignores trailing content, so append a sentinel to detect it. Using the input's hash prevents forgery.
    sentinel = F.sha2("params", 256)
    wrapped_json = F.concat(
        F.lit("["), "params", F.lit(', {"marker": "'), sentinel, F.lit('"}]')
    )
    parsed = tasks.withColumn(
        "json", F.from_json(wrapped_json, _TASK_PARAMS_SCHEMA, _STRICT_JSON_OPTIONS)
    )

    def get_field(name: str, index: int = 0) -> Column:
        return F.get("json", index)[name]

    def get_string(name: str, index: int = 0) -> Column:
        return F.try_variant_get(get_field(name, index), "$", "string")

    task_fields = parsed.select(
        "task_id",
        "params",
        (F.get("json", 0).isNotNull() & (get_string("marker", 1) == sentinel)).alias(
            "is_object"
        ),
        get_string("startDate").alias("start_text"),
        get_string("endDate").alias("end_text"),
        F.when(
            F.schema_of_variant(get_field("targetPageFlow")) == "STRING",
            get_string("targetPageFlow"),
        ).alias("flow"),
    )
    tasks_with_dates = task_fields.withColumns(
        {"start_day": parse_date("start_text"), "end_day": parse_date("end_text")}
    )
    tasks_with_bounds = tasks_with_dates.withColumns(
        {
            "first_second": F.coalesce(
                parse_epoch_seconds("start_text"), date_to_epoch_seconds("start_day")
            ),
            "end_second": F.coalesce(
                parse_epoch_seconds("end_text") + 1, date_to_epoch_seconds("end_day")
            ),
        }
    )
    validation_error = (
        F.when(~F.col("is_object").eqNullSafe(True), "params is not a JSON object")
        .when(
            (F.trim("start_text") != "") & F.col("first_second").isNull(),
            "startDate is not a real date or time",
        )
        .when(
            (F.trim("end_text") != "") & F.col("end_second").isNull(),
            "endDate is not a real date or time",
        )
    )
    return tasks_with_bounds.withColumn("refusal", validation_error).drop(
        "is_object", "start_day", "end_day"
    )


def _filter_runnable_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.filter(F.col("refusal").isNull())


def get_covering_period(tasks: DataFrame) -> Period:
    """Return the shortest period that covers all runnable parsed tasks."""
    bounds = _filter_runnable_tasks(tasks).selectExpr(
        "if(count(first_second) = count(*), min(start_text), NULL)",
        "if(count(end_second) = count(*), max(end_text), NULL)",
    )
    return Period(*bounds.first())


def _assign_subintervals(actions: DataFrame, tasks: DataFrame) -> DataFrame:
    actions_with_seconds = actions.withColumn(
        "second", pushdown_barrier(F.unix_seconds("action_ts"))
    )
    return with_subinterval(actions_with_seconds, tasks, "second", "piece")


def top_categories(actions: DataFrame, tasks: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most popular categories in each parsed task's period."""
    tasks = _filter_runnable_tasks(tasks)
    subinterval_counts = materialize(
        count_category_actions(_assign_subintervals(actions, tasks), ["piece"])
    )
    task_counts = (
        join_periods(subinterval_counts, tasks, "piece")
        .groupBy("task_id", "category_id")
        .agg(*sum_columns(*COUNT_COLUMNS))
    )
    return top_k(task_counts, ["task_id"], popularity_order(), n)


def _extract_target_transitions(tasks: DataFrame) -> DataFrame:
    """Extract each task flow's distinct transitions, requiring both page ids to be in canonical decimal form."""
    return (
        tasks.withColumn("entries", F.split("flow", ","))
        .select("*", F.posexplode("entries").alias("position", "entry"))
        .withColumns(
            {
                "from_page": parse_strict_bigint("entry"),
                "to_page": parse_strict_bigint("get(entries, position + 1)"),
            }
        )
        .select("task_id", "first_second", "end_second", *TRANSITION_KEYS)
        .dropna(subset=TRANSITION_KEYS)
        .distinct()
    )


def page_conversion(actions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Compute page-to-page conversion for each parsed task's path and period.

    A period selects a contiguous range of each session, so its transitions are those from the full log that start
    and end within it. Sessions therefore only need to be sorted once for all tasks.
    """
    tasks = _filter_runnable_tasks(tasks)
    target_transitions = _extract_target_transitions(tasks)
    transitions = build_page_transitions(build_session_steps(actions)).join(
        target_transitions.select(*TRANSITION_KEYS).distinct(),
        TRANSITION_KEYS,
        "left_semi",
    )
    transitions = with_subinterval(
        with_subinterval(transitions, tasks, "second", "piece"),
        tasks,
        "next_second",
        "next_piece",
    )
    transition_counts = (
        aggregate_transitions(transitions, ["piece", "next_piece"])
        .join(target_transitions, TRANSITION_KEYS)
        .filter(covers_subinterval("piece") & covers_subinterval("next_piece"))
        .groupBy("task_id", *TRANSITION_KEYS)
        .agg(F.sum("hop_count").alias("hop_count"))
    )
    view_counts = (
        _assign_subintervals(actions, tasks)
        .groupBy("piece", F.col("page_id").alias("from_page"))
        .count()
        .join(target_transitions, "from_page")
        .filter(covers_subinterval("piece"))
        .groupBy("task_id", *TRANSITION_KEYS)
        .agg(F.sum("count").alias("from_views"))
    )
    return transition_counts.join(view_counts, ["task_id", *TRANSITION_KEYS]).select(
        "task_id", *conversion_columns()
    )
