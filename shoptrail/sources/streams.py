"""Streaming inputs. All ad sources share the same schema: ``record_id``, ``received_at`` and ``line``."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.skew import stored_bytes
from shoptrail.sinks.layout import apply_write_layout
from shoptrail.sources.schemas import get_declared_schema
from shoptrail.workspace import resolve_hadoop_path, new_run_folder

# Maximum size of a replay micro-batch, which also bounds the data reprocessed after a failure.
BATCH_BYTES = 2**39
# A Kafka record id stores the offset in this many low bits and the partition in the high bits.
_OFFSET_BITS = 48


def stream_folder(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files with the schema of ``table`` as they arrive in a directory, oldest first."""
    reader = spark.readStream.schema(get_declared_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, input_dir: str, table: str, bytes_per_batch: int = BATCH_BYTES
) -> DataFrame:
    """Replay a table in ``input_dir`` as a stream. File order is not guaranteed."""
    reader = spark.readStream.schema(get_declared_schema(table)).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file source rejects a single file's path but accepts a glob, which matches either a file or a directory.
    return reader.parquet(f"{str(input_dir).rstrip('/')}/{{{table}.parquet}}")


def replay_by_arrival(
    records: DataFrame,
    split_points: Sequence[int] = (),
    bytes_per_batch: int = BATCH_BYTES,
) -> Iterator[tuple[int | None, DataFrame]]:
    """Replay stored ad ``records`` in order of arrival, as periods of about ``bytes_per_batch`` at most.

    Each step releases one more period into a stream, and yields that period's first epoch second (None for the
    first) and the stream. A job that catches up at every step gets one batch for each period. A period also starts
    at each second of ``pauses``.
    """
    spark = records.sparkSession
    arrival_time = F.unix_seconds("received_at")
    num_bins = 2 + stored_bytes(records) // bytes_per_batch
    quantiles = records.agg(
        F.percentile_approx(
            arrival_time, [i / num_bins for i in range(1, num_bins)], 100 * num_bins
        )
    )
    boundaries = sorted({*(quantiles.first()[0] or ()), *split_points})

    replay_dir = new_run_folder(spark, "replay")
    period = F.size(
        F.filter(
            F.lit(boundaries).cast("array<bigint>"), lambda start: start <= arrival_time
        )
    )
    apply_write_layout(records.withColumn("period", period), "period").write.parquet(
        f"{replay_dir}/staged", partitionBy="period"
    )
    fs, root = resolve_hadoop_path(spark, replay_dir)
    fs.deleteOnExit(root)
    for period_index, start in enumerate([None, *boundaries]):
        staged_path = root.suffix(f"/staged/period={period_index}")
        # An empty period has no partition directory, so create it before renaming.
        if not (
            fs.mkdirs(staged_path)
            and fs.rename(staged_path, root.suffix(f"/released-{period_index}"))
        ):
            raise OSError(f"could not release period {period_index} in {replay_dir}")
        yield start, stream_folder(spark, f"{replay_dir}/released-*", "ad_click_log")


def parse_kafka_messages(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ad records."""
    return messages.select(
        (
            F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")
        ).alias("record_id"),
        F.col("timestamp").alias("received_at"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("line"),
    )


def stream_topic(
    spark: SparkSession, brokers: str, topic: str, **options: str
) -> DataFrame:
    """Stream ad records from a Kafka topic. Requires Spark's ``spark-sql-kafka`` package.

    A new job starts at the latest offsets; a restarted one resumes from its own checkpoint. ``options`` are passed to
    the Kafka source, for example ``startingOffsets`` or ``maxOffsetsPerTrigger``.
    """
    kafka_options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "latest",
        **options,
    }
    return parse_kafka_messages(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )
