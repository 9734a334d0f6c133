"""User segmentation by each category's share of a user's clicks.

Uses Lloyd's k-means with deterministic initialization. MLlib's random initialization depends on partitioning and
wastes clusters on outliers; these clusters are tighter and reproducible. To support any number of categories,
centroids are stored as one row per category, whose ``centre`` array holds that coordinate for every segment.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.ranking import top_k
from shoptrail.operators.skew import lookup_join
from shoptrail.workspace import ScratchSpace, materialize

# Iteration stops once every centroid moves less than this distance.
_CONVERGENCE_TOLERANCE = 0.003


def compute_category_shares(actions: DataFrame) -> DataFrame:
    """Compute each clicked category's ``share`` of each user's ``click_count``."""
    clicks = actions.filter("click_category_id IS NOT NULL")
    counts = clicks.groupBy(
        "user_id", F.expr("click_category_id AS category_id")
    ).count()
    counts_with_totals = counts.withColumn(
        "click_count", F.sum("count").over(Window.partitionBy("user_id"))
    )
    return counts_with_totals.selectExpr(
        "user_id", "click_count", "category_id", "count / click_count AS share"
    )


def _init_centroids(shares: DataFrame, num_segments: int) -> DataFrame:
    """Initialize one centroid at the origin, for users with no dominant category, and one per top-weighted category."""
    weights = shares.groupBy("category_id").agg(
        F.expr("sum(decimal(share * share * 1e6)) AS weight")
    )
    top_categories = top_k(
        weights, [], [F.desc("weight"), "category_id"], num_segments - 1
    ).drop("weight")
    centroid_expr = f"transform(sequence(0, {num_segments - 1}), segment -> if(segment <=> rank, 0.5D, 0D))"
    return weights.join(top_categories, "category_id", "left").selectExpr(
        "category_id",
        f"{centroid_expr} AS centre",
        f"array_repeat(double('inf'), {num_segments}) AS previous",
    )


def _compute_squared_norms_and_shift(
    centroids: DataFrame, num_segments: int
) -> tuple[list[float], float]:
    """Return each centroid's squared norm and the largest centroid shift since the previous iteration."""
    squared_norm_exprs = (
        f"coalesce(sum(pow(centre[{n}], 2)), 0D)" for n in range(num_segments)
    )
    shift_exprs = (
        f"coalesce(sqrt(sum(pow(centre[{n}] - previous[{n}], 2))), 0D)"
        for n in range(num_segments)
    )
    stats = centroids.selectExpr(*squared_norm_exprs, *shift_exprs).first()
    return list(stats[:num_segments]), max(stats[num_segments:])


def _assign_nearest_centroid(
    shares: DataFrame, centroids: DataFrame, squared_norms: list[float]
) -> DataFrame:
    """Return each user's sparse vector ``point``, nearest ``segment`` and ``squared`` distance to its centroid."""
    points = lookup_join(shares, centroids.drop("previous"), ["category_id"]).groupBy(
        "user_id", "click_count"
    )
    points = points.agg(
        F.expr("sort_array(collect_list(struct(category_id, share, centre))) AS point")
    )
    merge_expr = "(so_far, p) -> zip_with(so_far, p.centre, (total, c) -> total + p.share * (p.share - 2 * c))"
    distances_expr = f"transform(aggregate(point, lengths, {merge_expr}), (d, i) -> struct(d AS squared, i AS segment))"
    points_with_norms = points.withColumn("lengths", F.lit(squared_norms))
    return points_with_norms.selectExpr(
        *points.columns, f"inline(array(array_min({distances_expr})))"
    )


def _update_centroids(assignments: DataFrame, num_segments: int) -> DataFrame:
    """Set each centroid to the mean of its users. Reseed one empty segment with the user farthest from a centroid."""
    sizes = dict(assignments.groupBy("segment").count().collect())
    if empty_segments := set(range(num_segments)) - sizes.keys():
        candidates = assignments.filter(
            F.col("squared") > _CONVERGENCE_TOLERANCE**2
        ).orderBy(F.desc("squared"), "user_id")
        multi_user_segments = [segment for segment, size in sizes.items() if size > 1]
        if (
            farthest := candidates.filter(F.col("segment").isin(multi_user_segments))
            .select("user_id", "segment")
            .first()
        ):
            new_segment = F.when(
                F.col("user_id") == farthest.user_id, min(empty_segments)
            ).otherwise(F.col("segment"))
            assignments = assignments.withColumn("segment", new_segment)
            sizes |= {
                farthest.segment: sizes[farthest.segment] - 1,
                min(empty_segments): 1,
            }
    means = (
        F.expr(f"sum(if(segment = {n}, share, 0)) / {sizes.get(n, 1)}")
        for n in range(num_segments)
    )
    coordinates = assignments.selectExpr("segment", "inline(point)").groupBy(
        "category_id", F.expr("centre AS previous")
    )
    return coordinates.agg(F.array(*means).alias("centre"))


def assign_segments(shares: DataFrame, num_segments: int = 8) -> DataFrame:
    """Add each user's ``segment`` to the output of :func:`compute_category_shares`."""
    with ScratchSpace() as scratch:
        shares = scratch.keep(shares)
        centroids = scratch.keep(_init_centroids(shares, num_segments))
        while True:
            squared_norms, max_shift = _compute_squared_norms_and_shift(
                centroids, num_segments
            )
            assignments = _assign_nearest_centroid(shares, centroids, squared_norms)
            if max_shift < _CONVERGENCE_TOLERANCE:
                return materialize(
                    assignments.selectExpr("*", "inline(point)").select(
                        *shares.columns, "segment"
                    )
                )
            assignments, previous_centroids = scratch.keep(assignments), centroids
            centroids = scratch.keep(_update_centroids(assignments, num_segments))
            scratch.release(assignments, previous_centroids)


def compute_segment_means(assignments: DataFrame) -> DataFrame:
    """Compute each segment's ``size`` and mean vector, as one ``mean_share`` row per segment and category."""
    sizes = assignments.groupBy("segment").agg(
        F.count_distinct("user_id").alias("size")
    )
    totals = assignments.groupBy("segment", "category_id").agg(
        F.sum("share").alias("total")
    )
    return totals.join(sizes, "segment").selectExpr(
        "segment", "size", "category_id", "total / size AS mean_share"
    )


def with_distances(assignments: DataFrame, means: DataFrame) -> DataFrame:
    """Return one row per user with the Euclidean ``distance`` to their segment's vector in the stored ``means``."""
    segment_window = Window.partitionBy("segment")
    means_with_norms = means.withColumns(
        {
            "squared_length": F.sum(F.col("mean_share") ** 2).over(segment_window),
            "dimensions": F.count("*").over(segment_window),
        }
    )
    # In the categories that a user never clicked, the difference is the mean itself.
    unclicked_term = "if(count(*) = max(dimensions), 0, greatest(max(squared_length) - sum(pow(mean_share, 2)), 0))"
    return (
        lookup_join(assignments, means_with_norms, ["segment", "category_id"])
        .groupBy("user_id", "click_count", "segment")
        .agg(
            F.expr(
                f"sqrt(sum(pow(share - mean_share, 2)) + {unclicked_term}) AS distance"
            )
        )
    )
