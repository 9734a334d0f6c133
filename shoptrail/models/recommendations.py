"""Recommendations of products that a user has not clicked yet.

A product's score is the user's affinity for its category times its popularity within that category. The model
is two distributed tables that scale with users and products; no step cross joins users with products.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import NO_ID
from shoptrail.functions.columns import most_frequent
from shoptrail.operators.ordered import SlicedWindowSpec, with_running_sum
from shoptrail.operators.ranking import top_k
from shoptrail.operators.skew import explode_range, lookup_join
from shoptrail.plans.products import filter_product_clicks
from shoptrail.workspace import materialize

# Weight, in clicked products, of the global category distribution used as a prior for each user.
_PRIOR_PRODUCTS = 30
# Equally popular products are hashed into this many buckets, so ranks can be assigned in parallel.
_BANDS = 64
# Key of the ranking across all products; each category also has its own ranking.
_OVERALL_RANKING = "all"

_RANKING_SCHEMA = (
    "chart string, place bigint, product_id bigint, category string, "
    "fans bigint, category_fans bigint, all_fans bigint"
)
_INTERACTION_SCHEMA = "user_id bigint, product_id bigint, category string"


def train(actions: DataFrame, path: str) -> None:
    """Save the popularity rankings and user-product interactions under the new folder ``path``."""
    category = F.expr(f"string(coalesce(click_category_id, {NO_ID})) AS category")
    clicks = materialize(
        filter_product_clicks(actions)
        .select("user_id", "product_id", category)
        .distinct()
    )
    products = materialize(
        clicks.groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(
            most_frequent("category", "count").alias("category"),
            F.sum("count").alias("fans"),
        )
    )
    interactions = lookup_join(
        clicks.select("user_id", "product_id").distinct(),
        products.drop("fans"),
        ["product_id"],
    )
    interactions.write.parquet(f"{path}/seen")

    category_totals = materialize(
        products.groupBy("category").agg(F.sum("fans").alias("category_fans"))
    )
    ranking_entries = (
        lookup_join(products, category_totals, ["category"])
        .withColumn("chart", F.explode(F.array("category", F.lit(_OVERALL_RANKING))))
        .withColumn(
            "band", F.expr(f"pmod(xxhash64(product_id), {_BANDS}) - fans * {_BANDS}")
        )
    )
    rankings = with_running_sum(
        ranking_entries,
        SlicedWindowSpec(["chart"], "band", ["product_id"]),
        "place",
        F.lit(1),
    )
    rankings.drop("band").withColumn(
        "all_fans", products.agg(F.sum("fans")).scalar()
    ).write.parquet(f"{path}/charts")


def recommend(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """Return the exact top ``k`` unseen products for each user in the saved model.

    Within a category, and across all categories that the user never clicked, scores increase with popularity. So only
    the top ``k + n`` entries of each ranking are needed, where ``n`` is the number of its products the user has seen.
    """
    interactions = spark.read.schema(_INTERACTION_SCHEMA).parquet(f"{path}/seen")
    rankings = spark.read.schema(_RANKING_SCHEMA).parquet(f"{path}/charts")
    interaction_counts = (
        interactions.select(
            "user_id",
            F.explode(F.array("category", F.lit(_OVERALL_RANKING))).alias("chart"),
        )
        .groupBy("user_id", "chart")
        .agg(F.count("*").alias("seen"))
        .withColumn("seen_in_all", F.max("seen").over(Window.partitionBy("user_id")))
    )
    affinity_expr = f"if(chart = '{_OVERALL_RANKING}', 0, seen) / category_fans"
    score_expr = f"fans * ({affinity_expr} + {_PRIOR_PRODUCTS} / all_fans) / (seen_in_all + {_PRIOR_PRODUCTS})"
    candidate_ranks = explode_range(interaction_counts, F.col("seen") + k, "place")
    candidates = (
        lookup_join(candidate_ranks, rankings, ["chart", "place"])
        .groupBy("user_id", "product_id")
        .agg(F.expr(f"max({score_expr}) AS score"))
        .join(interactions, ["user_id", "product_id"], "left_anti")
    )
    top_products = top_k(candidates, ["user_id"], [F.desc("score"), "product_id"], k)
    return top_products.select("user_id", "rank", "product_id", "score")
