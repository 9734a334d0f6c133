"""Joins and row expansions that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.workspace import materialize

# Maximum on-disk size of a table to broadcast.
BROADCAST_BYTES = 16 * 2**20
# A key is hot if it holds more than 1 / PARTS of the rows, so there are fewer than PARTS hot keys.
PARTS = 10_000
# Minimum target number of rows per shard when splitting a key.
MIN_SHARD_ROWS = 10_000
# On-disk bytes per task, for tasks that must hold all their rows in memory, where they are roughly 30 times larger.
TASK_BYTES = 4 * 2**20


class Salt:
    """Detects hot values of ``keys`` in ``rows`` and salts each into shards in proportion to its row count.

    Apply :meth:`scatter` to the skewed side and :meth:`replicate` to the other side, then join on :attr:`keys`.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        counts = rows.groupBy(*keys).count()
        rows_per_shard = F.greatest(
            counts.agg(F.sum("count")).scalar() / PARTS, F.lit(MIN_SHARD_ROWS)
        )
        num_shards = F.ceil(F.col("count") / rows_per_shard).alias("_shards")
        self._hot = materialize(counts.select(*keys, num_shards).filter("_shards > 1"))
        self._plain_keys = list(keys)
        self.keys = self._plain_keys if self._hot.isEmpty() else [*keys, "_shard"]

    def _with_shard(self, rows: DataFrame, shard: str) -> DataFrame:
        if self.keys == self._plain_keys:
            return rows
        with_shard_counts = rows.join(
            F.broadcast(self._hot), self._plain_keys, "left"
        ).fillna({"_shards": 1})
        return with_shard_counts.withColumn("_shard", F.expr(shard)).drop("_shards")

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row to a shard of its key by hashing its contents, so task retries are deterministic."""
        return self._with_shard(rows, "pmod(xxhash64(*), _shards)")

    def replicate(self, table: DataFrame) -> DataFrame:
        """Copy each row to every shard of its key."""
        return self._with_shard(table, "explode(sequence(0L, _shards - 1))")


def stored_bytes(table: DataFrame) -> int:
    """Estimate a materialized table's on-disk size, scaled to the selected columns."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_by_size(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` by ``keys``, scaling the partition count with the size of the source tables.

    Grouping by these keys, alone or with others, then needs no further shuffle, and no more memory as tables grow.
    """
    conf = rows.sparkSession.conf
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    # Sources of unknown size report Long.MaxValue.
    known_bytes = sum(size for size in sizes if size < 2**63 - 1)
    return rows.repartition(
        max(int(conf.get("spark.sql.shuffle.partitions")), known_bytes // TASK_BYTES),
        *keys,
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized ``table`` if it is small on disk. Intended for joins without hot keys."""
    return F.broadcast(table) if stored_bytes(table) <= BROADCAST_BYTES else table


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a materialized lookup ``table`` with few rows per key (inner, left, semi or anti join).

    Broadcasts the table if it is small on disk; otherwise salts the hot keys of ``rows``.
    """
    if stored_bytes(table) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), list(keys), how)
    salt = Salt(rows, keys)
    return salt.scatter(rows).join(salt.replicate(table), salt.keys, how).drop("_shard")


def explode_range(rows: DataFrame, stop: Column, name: str) -> DataFrame:
    """Repeat each row with column ``name`` from 1 through ``stop``. Long ranges are split into chunks across tasks."""
    chunks = rows.filter(stop > 0).withColumn(
        "_from", F.explode(F.sequence(F.lit(1), stop, F.lit(MIN_SHARD_ROWS)))
    )
    numbers = F.sequence("_from", F.least(stop, F.col("_from") + (MIN_SHARD_ROWS - 1)))
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .withColumn(name, F.explode(numbers))
        .drop("_from")
    )
