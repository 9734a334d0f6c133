"""Base classes for streaming jobs: triggers, checkpoints, table locations and quarantine handling."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.plans.ingest import parse_ad_clicks, get_rejected_ad_records
from shoptrail.sinks.batch_tables import AppendTable, UpsertTable, SnapshotTable
from shoptrail.sources.schemas import get_declared_schema
from shoptrail.workspace import cached

DEFAULT_INTERVAL = "5 seconds"

# Store aggregation state in RocksDB so it is not limited by executor heap size.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Prevents session settings from leaking between jobs that start concurrently.
_QUERY_START_LOCK = threading.Lock()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. On the first failure, stop the remaining queries and propagate the error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


class StreamingJob(ABC):
    """Base class for jobs that define a plan in :meth:`transform` and handle its micro-batches in :meth:`process`."""

    # Jobs with a streaming aggregation use "update" and receive only the totals that changed.
    output_mode = "append"
    # Default Spark settings for this job's queries. Values already set on the session take precedence.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Build the streaming plan from ``source``."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent, as Spark may replay a batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current main output."""

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""
        batch_handler = (
            self._process_totals if self.output_mode == "update" else self.process
        )
        return {
            "main": self.transform(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(batch_handler)
        }

    def _process_totals(self, batch_df: DataFrame, batch_id: int) -> None:
        """Fully evaluate the batch, then process it.

        Spark updates the state store only as the batch is consumed, so this is needed even if a replay writes nothing.
        """
        with cached(batch_df):
            batch_df.write.format("noop").mode("overwrite").save()
            self.process(batch_df, batch_id)

    def start(
        self, source: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        """Start the queries, triggering every ``interval``. If it is None, process the available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        conf, queries = source.sparkSession.conf, []
        # Each query copies the session config on startup, so the settings can be reverted immediately afterwards.
        with (
            _QUERY_START_LOCK
        ), ExitStack() as conf_cleanup, ExitStack() as failure_cleanup:
            for key in [key for key in self.settings if conf.get(key, None) is None]:
                conf.set(key, self.settings[key])
                conf_cleanup.callback(conf.unset, key)
            for name, writer in self.writers(source).items():
                writer = writer.trigger(**trigger).queryName(
                    f"{type(self).__name__} {name} at {self.location}"
                )
                queries.append(
                    writer.start(
                        checkpointLocation=f"{self.location}/checkpoints/{name}"
                    )
                )
                failure_cleanup.callback(queries[-1].stop)
            failure_cleanup.pop_all()
        return queries

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all currently available input and return the result."""
        await_all(self.start(source, interval=None))
        return self.result()

    def append_table(self, name: str, schema: str, **layout) -> AppendTable:
        return AppendTable(self.spark, f"{self.location}/{name}", schema, **layout)

    def keyed_table(
        self, name: str, schema: str, keys: Sequence[str], **layout
    ) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.location}/{name}", schema, keys, **layout
        )

    def snapshot_table(self, name: str, schema: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.location}/{name}", schema)


class AdJob(StreamingJob):
    """Base class for ad stream jobs. Malformed records are written to ``quarantine`` instead of failing the job."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.quarantine = self.append_table(
            "quarantine", f"{get_declared_schema('ad_click_log')}, reason string"
        )
        self._beside = ThreadPoolExecutor(max_workers=1)

    def transform(self, source: DataFrame) -> DataFrame:
        return parse_ad_clicks(source)

    def process_records(self, records: DataFrame, batch_id: int) -> None:
        """Route each record to the quarantine or :meth:`process` within the same batch, so none is lost."""
        write_quarantine = inheritable_thread_target(self.spark)(self.quarantine.write)
        quarantine_future = self._beside.submit(
            write_quarantine, get_rejected_ad_records(records), batch_id
        )
        try:
            self.process(self.transform(records), batch_id)
        finally:
            quarantine_future.result()

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        if self.output_mode == "append":
            return {"main": source.writeStream.foreachBatch(self.process_records)}
        # A streaming aggregation emits only totals, so the quarantine needs a separate query.
        quarantine_writer = get_rejected_ad_records(source).writeStream.foreachBatch(
            self.quarantine.write
        )
        return {**super().writers(source), "quarantine": quarantine_writer}


class StreamClock:
    """Tracks the latest epoch second seen in a stream. Unlike wall-clock time, it is deterministic on replay."""

    def __init__(self, job: StreamingJob):
        self.table = job.snapshot_table("clock", "now bigint")

    def advance(
        self, batch_df: DataFrame, epoch_seconds_expr: str, batch_id: int
    ) -> int | None:
        """Advance to the maximum ``epoch_seconds_expr`` seen so far and return it, or None before the first record."""
        timestamps = batch_df.selectExpr(f"{epoch_seconds_expr} AS now").unionByName(
            self.table.read(before=batch_id)
        )
        self.table.write(timestamps.selectExpr("max(now) AS now"), batch_id)
        return self.now()

    def now(self, before: int | None = None) -> int | None:
        latest_row = self.table.read(before).first()
        return latest_row and latest_row.now
