"""Compute the four standard reports for a period and write them to relational tables under one task id."""

import logging
import uuid
from collections.abc import Callable
from contextlib import ExitStack
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.columns import coalesce_zero
from shoptrail.params import InvalidParameters, ReportParams
from shoptrail.plans import categories, pages
from shoptrail.plans.ingest import select_period
from shoptrail.plans.trails import build_page_transitions, build_session_steps
from shoptrail.sinks.results import ResultStore
from shoptrail.sources.tables import read_database_table
from shoptrail.workspace import cached

logger = logging.getLogger(__name__)

# Checkpoint table for resumable runs, with one row per fully written report.
PROGRESS_TABLE = "report_progress"
# The only raw log columns that the reports read.
REPORT_COLUMNS = (
    "session_id",
    "page_id",
    "action_time",
    "click_category_id",
    "order_category_ids",
    "pay_category_ids",
)


class ReportRun:
    """A single run of the reports over a raw or typed action log. Expensive intermediate results are shared."""

    def __init__(
        self,
        action_log: DataFrame,
        store: ResultStore,
        params: ReportParams,
        task_id: str | None = None,
    ):
        self.actions = select_period(action_log, params.period)
        self.store, self.params = store, params
        self.task_id = str(uuid.uuid4()) if task_id is None else task_id
        self._caches = ExitStack()

    def _shared(self, df: DataFrame) -> DataFrame:
        return self._caches.enter_context(cached(df))

    @cached_property
    def _top_categories(self) -> DataFrame:
        return self._shared(categories.get_top_categories(self.actions))

    @cached_property
    def _hop_totals(self) -> DataFrame:
        """Page transition totals. Not persisted when only one report needs them, to allow predicate pushdown."""
        return pages.aggregate_transitions(
            build_page_transitions(build_session_steps(self.actions))
        )

    @cached_property
    def click_total(self) -> int:
        """The number of click rows in the period's top categories."""
        return (
            categories.click_total(categories.get_top_categories(self.actions))
            .first()
            .click_total
        )

    def category_top10(self) -> DataFrame:
        return self._top_categories

    def category_top_sessions(self) -> DataFrame:
        sessions = categories.get_top_sessions(self.actions, self._top_categories)
        logger.info(
            "task %s: %d click rows lie in the top categories",
            self.task_id,
            self.click_total,
        )
        return sessions

    def page_conversion(self) -> DataFrame:
        rates = pages.conversion(self.actions, self._hop_totals, self.params.path)
        return rates.select(
            F.concat_ws("_", *pages.TRANSITION_KEYS).alias("page_flow"), "*"
        )

    def page_avg_dwell(self) -> DataFrame:
        return pages.compute_average_dwell(self._hop_totals)

    def _store(self, name: str) -> None:
        report = REPORTS[name]
        self.store.append(
            report.table,
            report.compute(self).select(F.lit(self.task_id).alias("task_id"), "*"),
        )

    def append(self, name: str) -> DataFrame:
        """Compute one report, append it to its table, and return the rows stored for this task."""
        logger.info("task %s: storing %s", self.task_id, name)
        with self._caches:
            self._store(name)
        return self.stored(name)

    def stored(self, name: str) -> DataFrame:
        return self.store.read(REPORTS[name].table, self.task_id).drop("task_id")

    def _finished_reports(self) -> set[str]:
        if not self.store.has(PROGRESS_TABLE):
            return set()
        progress_rows = (
            self.store.read(PROGRESS_TABLE, self.task_id)
            .select("report", "params")
            .collect()
        )
        if any(params != self.params.to_json() for _, params in progress_rows):
            raise InvalidParameters(
                f"task {self.task_id} was started with other parameters"
            )
        return {name for name, _ in progress_rows}

    def complete(self) -> DataFrame:
        """Write this task's pending reports, and return the row count and total for each of the four.

        Partially written reports are cleared and rewritten, so retries do not create duplicates.
        """
        completed = self._finished_reports()
        pending = [name for name in REPORTS if name not in completed]
        logger.info(
            "task %s: storing %s", self.task_id, ", ".join(pending) or "nothing more"
        )
        with self._caches:
            self._shared(self._hop_totals)
            for name in pending:
                self.store.clear(REPORTS[name].table, [self.task_id])
                self._store(name)
                completed.add(name)
                self._record_progress(completed)
        return reduce(DataFrame.unionByName, map(self._totals, REPORTS))

    def _record_progress(self, completed: set[str]) -> None:
        progress = self.actions.sparkSession.range(1, numPartitions=1).select(
            F.lit(self.task_id).alias("task_id"),
            F.explode(F.lit(sorted(completed))).alias("report"),
            F.lit(self.params.to_json()).alias("params"),
        )
        self.store.clear(PROGRESS_TABLE, [self.task_id])
        self.store.append(PROGRESS_TABLE, progress)

    def _totals(self, name: str) -> DataFrame:
        total = coalesce_zero(f"sum({REPORTS[name].measure})").alias("total")
        return self.stored(name).agg(
            F.lit(name).alias("report"), F.count("*").alias("row_count"), total
        )


class Report(NamedTuple):
    compute: Callable[[ReportRun], DataFrame]
    table: str
    measure: str


REPORTS = {
    "category_top10": Report(ReportRun.category_top10, "category_top10", "click_count"),
    "category_top_sessions": Report(
        ReportRun.category_top_sessions, "category_top10_session_count", "click_count"
    ),
    "page_conversion": Report(
        ReportRun.page_conversion, "page_conversion", "hop_count"
    ),
    "page_avg_dwell": Report(
        ReportRun.page_avg_dwell, "page_avg_dwell", "avg_dwell_ms"
    ),
}


def run_reports(
    action_log: DataFrame,
    store: ResultStore,
    params_json: str,
    task_id: str | None = None,
) -> DataFrame:
    """Run all four reports with JSON parameters. Pass the task id of an interrupted run to resume it."""
    return ReportRun(
        action_log, store, ReportParams.from_json(params_json), task_id
    ).complete()


def run_warehouse_reports(
    spark: SparkSession, database: str, store: ResultStore, params: ReportParams
) -> DataFrame:
    """Write all four reports for a warehouse's action log under a new task id, and return the union of their rows."""
    run = ReportRun(
        read_database_table(spark, database, "user_visit_action", REPORT_COLUMNS),
        store,
        params,
    )
    run.complete()
    projections = {
        "category_top10": ("category_id", "click_count", "rank"),
        "category_top_sessions": (
            "concat_ws('_', category_id, session_id)",
            "click_count",
            "rank",
        ),
        "page_conversion": ("page_flow", "rate_pct", "NULL"),
        "page_avg_dwell": ("page_id", "avg_dwell_ms", "NULL"),
    }
    report_dfs = (
        run.stored(name).selectExpr(
            f"'{name}'", f"string({item})", f"double({measure})", f"int({rank})"
        )
        for name, (item, measure, rank) in projections.items()
    )
    return reduce(DataFrame.union, report_dfs).toDF("report", "item", "measure", "rank")
