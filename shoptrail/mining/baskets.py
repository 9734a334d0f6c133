"""Market basket analysis of products and categories that are ordered together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import ORDER, is_kind
from shoptrail.operators.pairs import count_cooccurrences, with_item_totals
from shoptrail.operators.skew import lookup_join
from shoptrail.workspace import materialize


def _build_baskets(actions: DataFrame, ids_col: str) -> DataFrame:
    orders = actions.filter(is_kind(ORDER))
    return orders.select(F.sort_array(F.array_distinct(ids_col)).alias("items")).filter(
        "size(items) > 0"
    )


def products_ordered_together(actions: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders.

    A ``lift`` above 1 means the pair occurs more often than expected by chance.
    """
    basket_items = materialize(
        _build_baskets(actions, "order_product_ids")
        .groupBy("items")
        .agg(F.count("*").alias("weight"))
        .withColumn("group", F.unhex(F.sha2(F.array_join("items", ","), 224)))
        .select("group", "weight", F.posexplode("items").alias("place", "item"))
    )
    num_baskets = basket_items.filter("place = 0").agg(F.sum("weight")).scalar()
    item_totals = basket_items.groupBy("item").agg(F.sum("weight").alias("total"))
    item_totals = materialize(item_totals.filter(F.col("total") >= min_baskets))
    frequent_items = materialize(
        lookup_join(basket_items.drop("place"), item_totals, ["item"], "left_semi")
    )
    pairs = with_item_totals(
        count_cooccurrences(frequent_items, min_baskets), item_totals
    )
    lift = F.expr("double(shared)") * num_baskets / F.expr("double(total_a) * total_b")
    output_cols = (
        "product_a",
        "product_b",
        "together",
        "baskets_a",
        "baskets_b",
        "lift",
    )
    return pairs.select("item_a", "item_b", "shared", "total_a", "total_b", lift).toDF(
        *output_cols
    )


def compute_min_support(
    total: int, min_count: int, min_share: Fraction
) -> tuple[int, float]:
    """Return the count threshold for a frequent pattern and the equivalent MLlib ``minSupport``.

    MLlib takes the ceiling of ``minSupport * total``, so subtracting half a row guards against floating-point error.
    """
    count_threshold = max(min_count, math.ceil(min_share * total))
    return count_threshold, (count_threshold - 0.5) / max(total, count_threshold)


def frequent_category_sets(
    actions: DataFrame, min_count: int = 5, min_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Mine orders for frequent itemsets of two or more categories, using parallel FP-growth."""
    baskets = materialize(_build_baskets(actions, "order_category_ids"))
    num_baskets = baskets.count()
    count_threshold, min_support = compute_min_support(
        num_baskets, min_count, min_share
    )
    if num_baskets < count_threshold:
        # No itemset can reach the threshold, but MLlib would still list every subset that these few baskets share.
        baskets = baskets.limit(0)
    return (
        FPGrowth(
            minSupport=min_support,
            numPartitions=baskets.sparkSession.sparkContext.defaultParallelism,
        )
        .fit(baskets)
        .freqItemsets.filter("size(items) > 1")
        .selectExpr(
            "array_join(sort_array(items), ',') AS category_ids",
            "size(items) AS set_size",
            "freq AS basket_count",
            f"freq / {num_baskets} AS support",
        )
    )
