"""Streaming page conversion rates, with support for out-of-order actions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.columns import sum_columns
from shoptrail.functions.times import epoch_seconds_to_date
from shoptrail.params import PURCHASE_PATH
from shoptrail.plans.ingest import normalize_actions, filter_timestamped_actions
from shoptrail.plans.pages import (
    TRANSITION_KEYS,
    conversion_columns,
    next_pages_in_path,
    count_path_views,
)
from shoptrail.plans.trails import build_page_transitions, build_session_steps
from shoptrail.streaming.base import StreamingJob
from shoptrail.workspace import cached

_SESSION_HOUR_KEYS = ["action_day", "hour", "session_id"]
_POSITION_KEYS = ["session_id", "hour", "second", "page_id"]
_POSITION_SCHEMA = "session_id string, hour bigint, second bigint, page_id bigint"


def _get_hourly_boundary_steps(steps: DataFrame) -> DataFrame:
    """Return the first and last step for each session and hour."""
    position = F.struct("second", "page_id")
    boundaries = steps.groupBy("session_id", "hour").agg(
        F.array(F.min(position), F.max(position)).alias("rim")
    )
    return boundaries.select("session_id", "hour", F.inline(F.array_distinct("rim")))


class LiveConversion(StreamingJob):
    """Maintains daily page-to-page conversion rates along ``path``.

    A new step splits the transition between its adjacent steps in the session. Those are either in the same hour
    or the first or last step of another hour, so only these candidates are read, not the full session history.
    Counts are updated by the difference in transitions among the candidates with and without the new steps.
    """

    def __init__(
        self, spark: SparkSession, location: str, path: Sequence[int] = PURCHASE_PATH
    ):
        super().__init__(spark, location)
        self.path = path
        self.steps = self.append_table(
            "steps",
            f"action_day date, {_POSITION_SCHEMA}",
            order=_SESSION_HOUR_KEYS,
            partitioned=True,
        )
        self.rims = self.keyed_table(
            "rims", _POSITION_SCHEMA, ["session_id", "hour"], order=["session_id"]
        )
        schema = "action_day date, from_page bigint, to_page bigint, hop_count bigint, from_views bigint"
        self.counts = self.keyed_table(
            "counts", schema, ["action_day", *TRANSITION_KEYS], order=["action_day"]
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return filter_timestamped_actions(normalize_actions(source)).select(
            "action_day", "session_id", "second", "page_id"
        )

    def _path_hops(self, steps: DataFrame, sign: int) -> DataFrame:
        transitions = build_page_transitions(steps).filter(
            F.array_contains(
                next_pages_in_path(F.col("from_page"), self.path), F.col("to_page")
            )
        )
        return transitions.select(
            epoch_seconds_to_date("second").alias("action_day"),
            *TRANSITION_KEYS,
            (F.col("hops") * sign).alias("hop_count"),
        )

    def _hop_changes(self, new_steps: DataFrame, batch_id: int) -> DataFrame:
        if self.rims.last_batch(before=batch_id) is None:
            return self._path_hops(new_steps, +1)
        same_hour_steps = self.steps.matching(
            new_steps, _SESSION_HOUR_KEYS, before=batch_id
        )
        boundary_steps = self.rims.matching(new_steps, ["session_id"], before=batch_id)
        existing_steps = (
            same_hour_steps.select(_POSITION_KEYS)
            .unionByName(boundary_steps)
            .distinct()
            .withColumn("repeats", F.lit(1))
        )
        merged_steps = (
            existing_steps.unionByName(new_steps.select(existing_steps.columns))
            .groupBy(*_POSITION_KEYS)
            .agg(*sum_columns("repeats"))
        )
        return self._path_hops(merged_steps, +1).unionByName(
            self._path_hops(existing_steps, -1)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            build_session_steps(batch_df).withColumn(
                "action_day", epoch_seconds_to_date("second")
            )
        ) as new_steps:
            self.steps.write(new_steps, batch_id)
            self.rims.merge(new_steps, _get_hourly_boundary_steps, batch_id)
            view_counts = count_path_views(batch_df, self.path, ["action_day"])
            deltas = (
                self._hop_changes(new_steps, batch_id)
                .unionByName(view_counts, allowMissingColumns=True)
                .fillna(0)
            )
            self.counts.add(
                deltas.groupBy(*self.counts.keys).agg(
                    *sum_columns("hop_count", "from_views")
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return (
            self.counts.read()
            .filter("hop_count > 0")
            .select("action_day", *conversion_columns())
        )
