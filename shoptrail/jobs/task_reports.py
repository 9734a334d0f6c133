"""Run reports for a table of analysis tasks and store the results by task id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.plans import tasks as task_plans
from shoptrail.plans.ingest import select_period
from shoptrail.sinks.results import ResultStore
from shoptrail.workspace import materialize

REJECTED_TASKS_TABLE = "refused_tasks"

# Each report's name is also its output table name.
TASK_REPORTS = {
    "task_category_top10": task_plans.top_categories,
    "task_page_conversion": task_plans.page_conversion,
}


def _replace_task_results(
    store: ResultStore, table: str, results: DataFrame, tasks: DataFrame
) -> None:
    """Replace the stored rows for ``tasks`` with ``results``. Tasks with no new rows are cleared too."""
    if store.has(table):
        # Materialize the new results before deleting the old ones.
        results = materialize(results)
        existing_tasks = (
            store.read(table)
            .select("task_id")
            .distinct()
            .join(tasks, "task_id", "left_semi")
        )
        store.clear(
            table,
            (task.task_id for task in materialize(existing_tasks).toLocalIterator()),
        )
    store.append(table, results)


def run_task_reports(
    report_name: str, action_log: DataFrame, tasks: DataFrame, store: ResultStore
) -> DataFrame:
    """Write one of ``TASK_REPORTS`` for every valid task, record invalid tasks as rejected, and return the results."""
    parsed_tasks = materialize(task_plans.parse_tasks(tasks))
    rejected_tasks = parsed_tasks.filter(F.col("refusal").isNotNull()).select(
        "task_id", "params", "refusal"
    )
    _replace_task_results(store, REJECTED_TASKS_TABLE, rejected_tasks, parsed_tasks)
    actions = select_period(action_log, task_plans.get_covering_period(parsed_tasks))
    _replace_task_results(
        store,
        report_name,
        TASK_REPORTS[report_name](actions, parsed_tasks),
        parsed_tasks,
    )
    return store.read(report_name).join(parsed_tasks, "task_id", "left_semi")
