"""Key-value store sinks that exchange DataFrames of ``store_key``, ``store_field``, ``store_value`` entries.

An entry with a value is a field of the hash ``store_key``; one with a null value is a member of the set ``store_key``.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from itertools import batched, chain
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sinks.layout import apply_write_layout
from shoptrail.sources.tables import validate_identifier
from shoptrail.workspace import resolve_hadoop_path

ENTRY_KEYS = ["store_key", "store_field"]
_ENTRY_SCHEMA = "store_key string, store_field string, store_value string"


class KeyValueSink(Protocol):
    def put(self, entries: DataFrame) -> None:
        """Upsert all entries. Must be idempotent."""

    def remove_fields(self, entry_keys_df: DataFrame) -> None:
        """Delete each ``store_field`` from its hash. Must be idempotent."""

    def fields(self, keys: Sequence[str]) -> DataFrame:
        """Return all entries of the hashes stored at ``keys``."""

    def members_among(self, entry_keys_df: DataFrame) -> DataFrame:
        """Return the (``store_key``, ``store_field``) pairs whose field is a member of the set at that key."""


class ClientSink:
    """Sink that runs on the executors, using ``redis.Redis``-compatible clients that return decoded strings.

    ``connect`` is serialized to the executors and opens one client per task. At most ``connections`` tasks run
    concurrently, each sending pipelines of ``pipeline_size`` commands. The task closures reference no objects from
    this package, so it does not need to be installed on the executors.
    """

    def __init__(
        self,
        connect: Callable[[], Any],
        connections: int = 32,
        pipeline_size: int = 1000,
    ):
        self.connect = connect
        self.connections = connections
        self.pipeline_size = pipeline_size

    def _confirmed(self, df: DataFrame, command: Callable[..., Any]) -> DataFrame:
        """Call ``command`` with a pipeline and each row's values, and return the rows with a truthy reply."""
        connect = self.connect
        pipeline_size = self.pipeline_size

        def execute_pipelines(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch.slice(i, pipeline_size)
                for batch in batches
                for i in range(0, len(batch), pipeline_size)
            )
            if (first_chunk := next(chunks, None)) is None:
                return
            with closing(connect()) as client:
                for chunk in chain([first_chunk], chunks):
                    pipeline = client.pipeline(transaction=False)
                    for values in zip(*chunk.to_pydict().values()):
                        command(pipeline, *values)
                    yield chunk.filter([bool(reply) for reply in pipeline.execute()])

        return df.repartition(self.connections, *ENTRY_KEYS).mapInArrow(
            execute_pipelines, df.schema
        )

    def put(self, entries: DataFrame) -> None:
        def set_entry(pipeline: Any, key: str, field: str, value: str | None) -> None:
            if value is None:
                pipeline.sadd(key, field)
            else:
                pipeline.hset(key, field, value)

        self._confirmed(entries.select(*ENTRY_KEYS, "store_value"), set_entry).count()

    def remove_fields(self, entry_keys_df: DataFrame) -> None:
        self._confirmed(
            entry_keys_df.select(ENTRY_KEYS),
            lambda pipeline, *args: pipeline.hdel(*args),
        ).count()

    def members_among(self, entry_keys_df: DataFrame) -> DataFrame:
        return self._confirmed(
            entry_keys_df.select(ENTRY_KEYS),
            lambda pipeline, *args: pipeline.sismember(*args),
        )

    def fields(self, keys: Sequence[str]) -> DataFrame:
        """Return all entries of the hashes stored at ``keys``.

        A hash can only be scanned with a single cursor, so each is streamed by one task. HSCAN may return a field
        more than once, so the result is deduplicated.
        """
        connect = self.connect
        pipeline_size = self.pipeline_size

        def scan_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as client:
                for key in (
                    keys[index]
                    for batch in batches
                    for index in batch["id"].to_pylist()
                ):
                    for chunk in batched(
                        client.hscan_iter(key, count=pipeline_size), pipeline_size
                    ):
                        names, values = map(list, zip(*chunk))
                        yield pa.record_batch(
                            [[key] * len(chunk), names, values],
                            [*ENTRY_KEYS, "store_value"],
                        )

        key_indices_df = SparkSession.active().range(len(keys), numPartitions=len(keys))
        return key_indices_df.mapInArrow(scan_hashes, _ENTRY_SCHEMA).dropDuplicates(
            ENTRY_KEYS
        )


def create_redis_sink(url: str, connections: int = 32) -> ClientSink:
    """Create a sink for the Redis server at ``url``. Requires the ``redis`` package on the executors."""

    def connect() -> Any:
        import redis

        return redis.Redis.from_url(url, decode_responses=True)

    return ClientSink(connect, connections)


class TableSink:
    """Sink backed by one Parquet table, for deployments without a key-value server.

    Reads resolve each entry to its highest ``version``. Every write appends its own partition, named after its
    ``writer``, because jobs appending to the same directory concurrently would delete each other's uncommitted files.
    """

    def __init__(self, spark: SparkSession, location: str, writer: str = "main"):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.writer = validate_identifier(writer)
        if self._folders("writer-*"):
            raise RuntimeError(
                f"{self.location} holds a table per writer; put its entries into a new store"
            )

    def _folders(self, pattern: str) -> list[str]:
        fs, path = resolve_hadoop_path(self.spark, f"{self.location}/{pattern}")
        return [status.getPath().getName() for status in fs.globStatus(path) or []]

    def _append(self, entries: DataFrame, present: bool) -> None:
        version = 1 + max(
            (int(name.removeprefix("version=")) for name in self._folders("version=*")),
            default=0,
        )
        df = entries.select(
            *(F.col(name).cast("string") for name in (*ENTRY_KEYS, "store_value"))
        )
        partition_path = (
            f"{self.location}/version={version}/write={self.writer}-{uuid.uuid4().hex}"
        )
        apply_write_layout(
            df.withColumn("present", F.lit(present)), None, ENTRY_KEYS
        ).write.parquet(partition_path)

    def _stored(self) -> DataFrame:
        schema = f"{_ENTRY_SCHEMA}, present boolean, version bigint, write string"
        if not self._folders("version=*"):
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.location)
            .parquet(f"{self.location}/version=*")
        )

    @staticmethod
    def _current(df: DataFrame) -> DataFrame:
        latest = F.expr(
            "max_by(struct(present, store_value), struct(version, write)) AS latest"
        )
        return (
            df.groupBy(ENTRY_KEYS)
            .agg(latest)
            .filter("latest.present")
            .select(*ENTRY_KEYS, "latest.store_value")
        )

    def put(self, entries: DataFrame) -> None:
        self._append(entries, present=True)

    def remove_fields(self, entry_keys_df: DataFrame) -> None:
        self._append(
            entry_keys_df.withColumn("store_value", F.lit(None)), present=False
        )

    def fields(self, keys: Sequence[str]) -> DataFrame:
        return self.read().filter(F.col("store_key").isin(*keys))

    def members_among(self, entry_keys_df: DataFrame) -> DataFrame:
        return self._current(
            self._stored().join(
                entry_keys_df.select(ENTRY_KEYS), ENTRY_KEYS, "left_semi"
            )
        ).select(ENTRY_KEYS)

    def read(self) -> DataFrame:
        return self._current(self._stored())
