"""Exact item co-occurrence counts that avoid generating every pair in large groups.

``members`` has one distinct row per ``group`` and ``item``. It is read several times, so callers should
materialize it. It may also have two optional columns:

* ``weight``: the number of identical groups that this group represents;
* ``passive``: flags members of a group that need not be paired with one another.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.ranking import top_k
from shoptrail.operators.skew import lookup_join
from shoptrail.workspace import materialize

# Groups with more members than this are treated as large.
LARGE_GROUP_SIZE = 32
# Average number of members per row when a large group is split into tiles.
TILE_SIZE = 256

PAIR_COLUMNS = ["item_a", "item_b"]
_MEMBERSHIP_COLUMNS = ["group", "item"]


def _with_defaults(members: DataFrame) -> DataFrame:
    defaults = {"weight": F.lit(1), "passive": F.lit(False)}
    return members.withColumns(
        {name: value for name, value in defaults.items() if name not in members.columns}
    )


def _sequence_or_null(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last))


def filter_large_groups(
    members: DataFrame, crowd_size: int = LARGE_GROUP_SIZE
) -> DataFrame:
    """Return the ``members`` of groups larger than ``crowd_size``, with the group size as ``crowd``."""
    large_groups = (
        members.groupBy("group")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > crowd_size)
    )
    return lookup_join(members, materialize(large_groups), ["group"])


def _build_tiles(members: DataFrame, split_groups: DataFrame) -> DataFrame:
    """Collect ``items`` into one row per group and ``tile``. Passive tiles are numbered after active tiles."""
    tile = F.expr(
        """CASE WHEN passive AND passive_tiles > 0 THEN active_tiles + pmod(xxhash64(item), passive_tiles)
                ELSE pmod(xxhash64(item), active_tiles)
           END AS tile"""
    )
    return (
        lookup_join(members, split_groups, ["group"], "left")
        .fillna({"active_tiles": 1, "passive_tiles": 0})
        .groupBy("group", "weight", "active_tiles", "passive_tiles", tile)
        .agg(F.collect_list("item").alias("items"))
    )


def _generate_cross_tile_pairs(tiles: DataFrame) -> DataFrame:
    tile = F.col("tile")
    active_tiles = F.col("active_tiles")
    higher_tile = F.explode(
        _sequence_or_null(tile + 1, active_tiles + F.col("passive_tiles") - 1)
    )
    lower_tile = F.explode(_sequence_or_null(F.lit(0), F.least(tile, active_tiles) - 1))
    left = tiles.filter(tile < active_tiles).select(
        "group", tile.alias("low"), higher_tile.alias("high"), "weight", "items"
    )
    right = tiles.select(
        "group",
        lower_tile.alias("low"),
        tile.alias("high"),
        F.col("items").alias("others"),
    )
    # These rows are small but expensive to expand, so Spark must not coalesce their partitions by size.
    join_keys = ["group", "low", "high"]
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .select("weight", "others", F.explode("items").alias("one"))
        .select("weight", "one", F.explode("others").alias("other"))
        .select(
            "weight",
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
    )


def generate_candidate_pairs(
    members: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each pair ``item_a < item_b`` with its ``weight``, once per group that contains both items.

    This is the last step of a join whose filters have already pruned the groups. Any group that is still large is
    hashed into tiles, and each pair of tiles is joined on its own shuffle key, so no single row or task has to
    hold the entire group.
    """
    members = _with_defaults(members)
    split_groups = materialize(
        members.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.expr(f"ceil(count_if(NOT passive) / {tile_size}) AS active_tiles"),
            F.expr(f"ceil(count_if(passive) / {tile_size}) AS passive_tiles"),
        )
        .filter(F.col("size") > tile_size)
    )
    tiles = _build_tiles(members, split_groups)
    same_tile_pairs = (
        tiles.filter("tile < active_tiles")
        .select("weight", "items", F.explode("items").alias("item_a"))
        .select("weight", "item_a", F.explode("items").alias("item_b"))
        .filter("item_a < item_b")
    )
    return (
        same_tile_pairs
        if split_groups.isEmpty()
        else same_tile_pairs.unionByName(_generate_cross_tile_pairs(tiles))
    )


def count_cooccurrences(
    members: DataFrame,
    min_shared: int,
    crowd_size: int = LARGE_GROUP_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return item pairs that co-occur in at least ``min_shared`` groups, with the count as ``shared``.

    Uses prefix filtering: each item is excluded from its largest groups above ``crowd_size`` while their cumulative
    weight stays below ``min_shared``. A qualifying pair is still generated by its smallest common group, and the
    excluded memberships are then checked for those candidate pairs only.
    """
    members = _with_defaults(members)

    def count_pairs(df: DataFrame) -> DataFrame:
        return (
            generate_candidate_pairs(df, tile_size)
            .groupBy(*PAIR_COLUMNS)
            .agg(F.sum("weight").alias("shared"))
        )

    if min_shared <= 1:
        return count_pairs(members)
    large_group_members = filter_large_groups(
        members.filter(F.col("weight") < min_shared), crowd_size
    )
    largest_groups = top_k(
        large_group_members, ["item"], [F.desc("crowd"), "group"], min_shared - 1
    )
    running_weights = largest_groups.withColumn(
        "so_far", F.sum("weight").over(Window.partitionBy("item").orderBy("rank"))
    )
    excluded = materialize(
        running_weights.filter(F.col("so_far") < min_shared).select(
            *_MEMBERSHIP_COLUMNS, "weight"
        )
    )
    if excluded.isEmpty():
        return count_pairs(members).filter(F.col("shared") >= min_shared)

    partial_counts = materialize(
        count_pairs(members.join(excluded, _MEMBERSHIP_COLUMNS, "left_anti"))
    )
    sides = F.array(
        *(
            F.struct(F.col(a).alias("item"), F.col(b).alias("partner"))
            for a, b in (PAIR_COLUMNS, PAIR_COLUMNS[::-1])
        )
    )
    excluded_counts = (
        lookup_join(
            partial_counts.select(*PAIR_COLUMNS, F.inline(sides)), excluded, ["item"]
        )
        .select(*PAIR_COLUMNS, "group", "weight", F.col("partner").alias("item"))
        .join(members, _MEMBERSHIP_COLUMNS, "left_semi")
        .drop("item")
        .distinct()
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("weight").alias("missed"))
    )
    return (
        partial_counts.join(excluded_counts, PAIR_COLUMNS, "left")
        .select(
            *PAIR_COLUMNS,
            (F.col("shared") + F.coalesce("missed", F.lit(0))).alias("shared"),
        )
        .filter(F.col("shared") >= min_shared)
    )


def with_item_totals(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``total_a`` and ``total_b`` from ``totals``, which has one ``total`` per ``item``."""
    totals = materialize(totals.select("item", "total"))
    for side in "ab":
        pairs = lookup_join(
            pairs, totals.toDF(f"item_{side}", f"total_{side}"), [f"item_{side}"]
        )
    return pairs
