"""Parquet tables with idempotent micro-batch writes for ``foreachBatch``.

Plain Parquet has no MERGE, so each batch writes its changes to a new directory, a *segment*, which is committed once
Spark writes its ``_SUCCESS`` marker. Two rules then give exactly-once results across any number of tables:

* batch N computes its output from ``read(before=N)``, so a replay reads the same state as the first attempt;
* a table that has already committed batch N ignores a second write of it.

Older segments are periodically compacted to keep the number of directories small.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import sum_columns
from shoptrail.sinks.layout import SMALL_PAGE_OPTIONS, apply_write_layout, prune_pages
from shoptrail.workspace import cached, resolve_hadoop_path

# Batch id reserved for a job's initial state.
OPENING_BATCH = -1

# Number of segments at one level that triggers compaction into a single segment at the next level.
FOLD_WIDTH = 16
# Top-level segments are never compacted, so no batch has to rewrite more than a few hours of output.
TOP_LEVEL = 3

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_COMMITTED_SEGMENT_PATTERN = re.compile(
    r"/(segment=(-?\d+)_(-?\d+)_(\d+)_\w+)/_SUCCESS"
)


class _Segment(NamedTuple):
    first: int
    last: int
    level: int
    path: str


class AppendTable:
    """An append-only table containing the rows of all batches.

    Files are sorted by the ``order`` columns, so lookups can use Parquet statistics to skip irrelevant pages.
    If ``partitioned`` is set, the first sort column (a date) is also the partition column, which helps large tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        order: Sequence[str] = (),
        partitioned: bool = False,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.order = order
        self._partition_by = order[0] if partitioned else None
        self._written: list[_Segment] = []

    @cached_property
    def _empty(self) -> DataFrame:
        return self.spark.sql(
            f"SELECT inline(CAST(array() AS array<struct<{self.schema}>>)) LIMIT 0"
        )

    @property
    def columns(self) -> list[str]:
        return self._empty.columns

    def _segments(self, before: int | None = None) -> list[_Segment]:
        """List committed segments that have not been superseded by compaction, oldest first."""
        fs, marker_glob = resolve_hadoop_path(
            self.spark, f"{self.location}/segment=*/_SUCCESS"
        )
        marker_paths = " ".join(
            marker.getPath().toString() for marker in fs.globStatus(marker_glob) or []
        )
        committed_segments = [
            _Segment(int(first), int(last), int(level), f"{self.location}/{name}")
            for name, first, last, level in _COMMITTED_SEGMENT_PATTERN.findall(
                marker_paths
            )
            if before is None or int(last) < before
        ]
        live_segments: list[_Segment] = []
        for segment in sorted(
            committed_segments, key=lambda s: (s.first, -s.last, s.path)
        ):
            if not live_segments or segment.first > live_segments[-1].last:
                live_segments.append(segment)
        return live_segments

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _batch bigint, _removed boolean"
        )
        return (
            reader.option("basePath", self.location)
            .parquet(*(s.path for s in segments))
            .drop("segment")
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        """Return the rows from multiple segments that have not been superseded by a later batch."""
        return rows

    def _current(self, rows: DataFrame, segments: Sequence[_Segment]) -> DataFrame:
        return (
            (self._latest(rows) if len(segments) > 1 else rows)
            .filter("NOT _removed")
            .select(self.columns)
        )

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the latest committed batch id, or None if there is none."""
        return max((segment.last for segment in self._segments(before)), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state as of the start of batch ``before``."""
        segments = self._segments(before)
        return (
            self._current(self._scan(segments), segments) if segments else self._empty
        )

    def matching(
        self, probe: DataFrame, join_keys: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return the stored rows that match a row of ``probe`` on ``join_keys``."""
        segments = self._segments(before)
        if not segments:
            return self._empty
        rows = prune_pages(
            self._scan(segments),
            probe,
            [name for name in self.order if name in join_keys],
        )
        return self._current(
            rows.join(
                probe.select(*join_keys).distinct(), list(join_keys), "left_semi"
            ),
            segments,
        )

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by ``batch_id``, which must be the latest batch."""
        segments = [
            segment for segment in self._segments() if segment.first == batch_id
        ]
        return (
            self._current(self._scan(segments), segments) if segments else self._empty
        )

    def write(
        self, rows: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Write one batch. A keyed table also deletes the keys in ``removed`` that are absent from ``rows``."""
        existing_segments = self._segments()
        if existing_segments and existing_segments[-1].last >= batch_id:
            if batch_id in (existing_segments[-1].last, OPENING_BATCH):
                return
            raise RuntimeError(
                f"{self.location} is past batch {batch_id}: has the stream lost its checkpoint?"
            )
        # Starting the union from the table's empty DataFrame aligns the column types. It also runs the write in
        # the main session, which has adaptive query execution enabled, unlike a stateful stream's session.
        rows = self._empty.unionByName(rows.select(self.columns)).withColumn(
            "_removed", F.lit(False)
        )
        if removed is not None:
            rows = rows.unionByName(
                removed.select(*self.columns, F.lit(True).alias("_removed"))
            )
        self._save(
            rows.withColumn("_batch", F.lit(batch_id).cast("long")),
            batch_id,
            batch_id,
            0,
        )
        self._fold(existing_segments)

    def write_new(
        self, rows: DataFrame, dedup_keys: Sequence[str], batch_id: int
    ) -> None:
        """Write ``rows`` after deduplicating against earlier batches on ``dedup_keys``."""
        if self.last_batch(before=batch_id) is None:
            self.write(rows, batch_id)
            return
        with cached(rows):
            self.write(
                rows.join(
                    self.matching(rows, dedup_keys, before=batch_id),
                    list(dedup_keys),
                    "left_anti",
                ),
                batch_id,
            )

    def _save(self, rows: DataFrame, first: int, last: int, level: int) -> None:
        path = f"{self.location}/segment={first}_{last}_{level}_{uuid.uuid4().hex[:8]}"
        writer = (
            apply_write_layout(rows, self._partition_by, self.order)
            .write.option(_SUCCESS_MARKER_OPTION, True)
            .options(**SMALL_PAGE_OPTIONS)
        )
        writer.parquet(path, partitionBy=self._partition_by)
        self._written.append(_Segment(first, last, level, path))

    def _fold(self, existing_segments: list[_Segment]) -> None:
        """Compact one full level of ``existing_segments``, which the stream has committed and will never replay."""
        for level in range(TOP_LEVEL):
            level_segments = [
                segment for segment in existing_segments if segment.level == level
            ]
            if len(level_segments) >= FOLD_WIDTH:
                self._remove_folded(existing_segments)
                # A tombstone is only needed while an older segment may still contain its key.
                rows = self._latest(self._scan(level_segments)).filter(
                    "NOT _removed"
                    if level_segments[0] == existing_segments[0]
                    else "true"
                )
                self._save(
                    rows, level_segments[0].first, level_segments[-1].last, level + 1
                )
                return

    def _remove_folded(self, live_segments: list[_Segment]) -> None:
        """Delete segments superseded by previous compactions, but only those written by this instance.

        Deletion is deferred until now so that in-flight reads can finish.
        """
        for segment in [
            s
            for s in self._written
            if s.last <= live_segments[-1].last and s not in live_segments
        ]:
            fs, path = resolve_hadoop_path(self.spark, segment.path)
            fs.delete(path, True)
            self._written.remove(segment)


class UpsertTable(AppendTable):
    """A table in which a batch's rows replace all earlier rows with the same ``keys``.

    With a unique key, this is an upsert. With a group key, such as that of a ranking, it replaces the whole group.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        **layout,
    ):
        super().__init__(spark, location, schema, **layout)
        self.keys = list(keys)

    def _latest(self, rows: DataFrame) -> DataFrame:
        latest_batch = F.max("_batch").over(Window.partitionBy(*self.keys))
        return (
            rows.withColumn("_newest", latest_batch)
            .filter("_batch = _newest")
            .drop("_newest")
        )

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int,
        removed: DataFrame | None = None,
    ) -> None:
        """Apply ``combine`` to the union of ``rows`` and the stored rows with matching keys, then upsert the result."""
        rows = rows.select(self.columns)
        if self.last_batch(before=batch_id) is None:
            self.write(combine(rows), batch_id)
            return
        with cached(rows):
            self.write(
                combine(
                    self.matching(rows, self.keys, before=batch_id).unionByName(rows)
                ),
                batch_id,
                removed,
            )

    def add(
        self, increments: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Add ``increments`` to the stored counters, treating every non-key column as a counter."""
        sum_aggs = sum_columns(
            *(name for name in self.columns if name not in self.keys)
        )
        self.merge(
            increments,
            lambda df: df.groupBy(*self.keys).agg(*sum_aggs),
            batch_id,
            removed,
        )


class SnapshotTable(UpsertTable):
    """A table for small, bounded state that each batch replaces in full."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        super().__init__(spark, location, schema, keys=[])

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        return super()._scan(segments[-1:])

    def _latest(self, rows: DataFrame) -> DataFrame:
        return rows
