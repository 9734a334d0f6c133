"""Ad audience overlap and coordinated click fraud detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import most_frequent
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.pairs import (
    TILE_SIZE,
    count_cooccurrences,
    filter_large_groups,
    with_item_totals,
)
from shoptrail.operators.skew import lookup_join
from shoptrail.workspace import materialize


def audience_overlap(clicks: DataFrame) -> DataFrame:
    """Compute the exact audience overlap for every pair of ads with a user in common.

    Clicks are first deduplicated by user and ad. Every pair of a user's ads appears in the result, so no work is
    wasted on pairs that are dropped later. Pair counts are partially aggregated before the shuffle.
    """
    user_ads = materialize(
        clicks.selectExpr("user_id AS group", "ad_id AS item").distinct()
    )
    audience_sizes = user_ads.groupBy("item").agg(F.count("*").alias("total"))
    return with_item_totals(
        count_cooccurrences(user_ads, min_shared=1), audience_sizes
    ).selectExpr(
        "item_a AS ad_a",
        "item_b AS ad_b",
        "shared AS shared_users",
        "total_a AS users_a",
        "total_b AS users_b",
        "shared / (total_a + total_b - shared) AS jaccard",
    )


def _mark_connected_members(
    members: DataFrame, min_shared: int, crowd_size: int
) -> tuple[DataFrame, DataFrame]:
    """Flag as ``passive`` the members of each large group that are already known to share a connected component.

    A click farm produces many groups with the same accounts. Comparing each account with the most active member of
    its groups finds that component in linear time, so its members need no pairwise comparison. Returns the flagged
    members and the edges found this way.
    """
    large_groups = materialize(
        filter_large_groups(members, crowd_size).select("group", "item")
    )
    if large_groups.isEmpty():
        return members, large_groups.selectExpr("item AS source", "item AS target")
    activity = lookup_join(
        large_groups, materialize(large_groups.groupBy("item").count()), ["item"]
    )
    most_active = materialize(
        activity.groupBy("group").agg(most_frequent("item", "count").alias("source"))
    )
    edges = materialize(
        lookup_join(large_groups, most_active, ["group"])
        .groupBy("source", F.expr("item AS target"))
        .count()
        .filter(f"source != target AND count >= {min_shared}")
        .drop("count")
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "item")
    )
    labeled = materialize(lookup_join(large_groups, components, ["item"]))
    top_labels = materialize(
        labeled.groupBy("group", "label")
        .count()
        .groupBy("group")
        .agg(most_frequent("label", "count").alias("label"))
    )
    connected = lookup_join(labeled, top_labels, ["group", "label"]).selectExpr(
        "group", "item", "true AS passive"
    )
    return (
        materialize(
            members.join(connected, ["group", "item"], "left").fillna(
                {"passive": False}
            )
        ),
        edges,
    )


def fraud_rings(
    clicks: DataFrame,
    blacklist: DataFrame,
    min_cooccurrences: int = 3,
    crowd_size: int = TILE_SIZE,
) -> DataFrame:
    """Detect fraud rings as connected components of accounts.

    Two accounts are linked if they clicked the same ad from the same location in the same second at least
    ``min_cooccurrences`` times.
    """
    # Click fields never contain spaces, so the space-separated composite key is unambiguous.
    keyed_clicks = clicks.selectExpr(
        "concat_ws(' ', ad_id, area, city, second) AS group", "user_id AS item"
    )
    members = materialize(
        filter_large_groups(materialize(keyed_clicks.distinct()), crowd_size=1).drop(
            "crowd"
        )
    )
    members, known_edges = _mark_connected_members(
        members, min_cooccurrences, crowd_size
    )
    pairs = count_cooccurrences(members, min_cooccurrences, tile_size=crowd_size)
    edges = materialize(
        pairs.selectExpr("item_a AS source", "item_b AS target").unionByName(
            known_edges
        )
    )
    users = materialize(
        connected_components(edges).withColumnRenamed("node", "user_id")
    )
    rings = materialize(
        users.join(blacklist.selectExpr("user_id", "true AS listed"), "user_id", "left")
        .groupBy("label")
        .agg(
            F.min("user_id").alias("ring_id"),
            F.count("*").alias("ring_size"),
            F.count("listed").alias("listed_members"),
        )
    )
    return lookup_join(users, rings, ["label"]).drop("label")
