"""Build shards that preserve the source mix, using proportional stratified interleaving. No Python runs in tasks."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.rows import wrap_in_struct, column_named, deterministic_uniform
from shoptrail.operators.skew import Salt, explode_range
from shoptrail.workspace import ScratchSpace, materialize


def _row_fingerprint(df: DataFrame) -> Column:
    """Return a 128-bit row hash. Spark's hash skips nulls and rejects maps, so both are encoded explicitly."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        column = column_named(name)
        hash_inputs += [
            column.isNull(),
            column.cast("string") if "map<" in dtype or "variant" in dtype else column,
        ]
    fingerprint = F.struct(
        F.xxhash64(F.lit(1), *hash_inputs), F.xxhash64(F.lit(2), *hash_inputs)
    )
    # Match the materialized type. Otherwise the join adds a cast, which triggers another shuffle.
    return fingerprint.cast("struct<high: long, low: long>")


def _with_group_rank(df: DataFrame, group_cols: list[str], num_rows: int) -> DataFrame:
    """Add the group size ``peers`` and a zero-based ``rank`` within ``group_cols``, ordered by ``at`` in [0, 1).

    ``at`` is uniformly distributed, so splitting its range into sqrt(num_rows) buckets limits each window partition
    to about that many rows. One window numbers the rows in a bucket, and another sums the bucket sizes in a group.
    """
    bucket_keys = [*group_cols, "cell"]
    df = df.withColumn("cell", F.floor(F.col("at") * math.isqrt(num_rows)))
    window = Window.partitionBy(*group_cols)
    offset = F.sum("count").over(window.orderBy("cell")) - F.col("count")
    buckets = (
        df.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            offset.alias("before"),
            F.sum("count").over(window).alias("peers"),
        )
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("at", "key", "copy")
    )
    return df.join(buckets, bucket_keys).withColumn(
        "rank", F.col("before") + rank_in_bucket - 1
    )


def _places(row_keys: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Materialize a ``shard`` and ``slot`` assignment for each (``key``, ``stratum``) row of ``row_keys``."""
    with ScratchSpace() as scratch:
        copies = explode_range(
            row_keys.groupBy("key", "stratum").count(), F.col("count"), "copy"
        ).drop("count")
        shuffled = scratch.keep(
            copies.withColumn("at", deterministic_uniform(F.lit(seed), "key", "copy"))
        )
        num_rows = max(shuffled.count(), 1)

        # A random offset per source keeps many small sources from clustering at the same fractions.
        fraction = (
            F.col("rank") + deterministic_uniform(F.lit(seed), "stratum")
        ) / F.col("peers")
        interleaved = scratch.keep(
            _with_group_rank(shuffled, ["stratum"], num_rows).select(
                "key", "copy", fraction.alias("at")
            )
        )

        sharded = _with_group_rank(interleaved, [], num_rows).withColumn(
            "shard", F.expr(f"rank * {num_shards} div {num_rows}")
        )
        slot_expr = (
            f"rank - (shard * {num_rows} + {num_shards - 1}) div {num_shards} AS slot"
        )
        return materialize(sharded.selectExpr("key", "int(shard) AS shard", slot_expr))


def interleave_shards(
    df: DataFrame, num_shards: int, source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` in [0, ``num_shards``) and a consecutive, zero-based ``slot`` within it.

    The rows of each source are randomly ordered by ``seed`` and ranked. All rows are then sorted by rank as a
    fraction of their source's size and split evenly. Shard sizes differ by at most one row, and sources are
    represented proportionally in every shard and every range of its slots. Only fingerprints are ranked, so the full
    rows are shuffled once.

    Every row is returned exactly once, regardless of nulls or length. A null source is treated as its own source.
    Duplicate rows and identical texts are placed independently, so they spread across shards. The result depends on
    row values, not on input order or partitioning. Existing ``shard`` and ``slot`` columns are replaced. Empty input
    returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot")
    key = _row_fingerprint(df)
    assignments = _places(
        df.select(
            key.alias("key"), F.struct(column_named(source_col)).alias("stratum")
        ),
        num_shards,
        seed,
    )
    salt = Salt(assignments, ["key"])
    payloads = salt.replicate(wrap_in_struct(df, key).dropDuplicates(["key"]))
    return payloads.join(salt.scatter(assignments), salt.keys).select(
        "row.*", "shard", "slot"
    )


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet to a new ``output_dir``, partitioned as ``shard=S/part=P``.

    Splitting into parts lets many tasks write a large shard. Reading a shard in ``part`` order yields its rows in
    slot order. An existing ``part`` column is replaced.
    """
    parts = sharded.withColumn("part", F.expr(f"slot div {rows_per_file}")).repartition(
        "shard", "part"
    )
    parts.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(output_dir)
