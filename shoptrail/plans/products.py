"""Product rankings and click, order and payment metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import (
    CLICK,
    ORDER,
    PAY,
    is_kind,
    kind_counts,
    sales_kind,
    attributed_ids,
)
from shoptrail.functions.columns import coalesce_zero, percent
from shoptrail.operators.ranking import top_k
from shoptrail.plans.dimensions import with_area


def filter_product_clicks(actions: DataFrame) -> DataFrame:
    """Keep actions with a clicked product, renaming ``click_product_id`` to ``product_id``."""
    return actions.withColumnRenamed("click_product_id", "product_id").filter(
        F.col("product_id").isNotNull()
    )


def get_top_products_by_area(
    actions: DataFrame, cities: DataFrame, catalog: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` most clicked products per area, with their catalog details and top city by clicks."""
    city_counts = (
        filter_product_clicks(actions).groupBy("city_id", "product_id").count()
    )
    top_city = F.min(F.struct((-F.col("count")).alias("negated"), "city_id"))
    area_counts = (
        with_area(city_counts, cities)
        .groupBy("area", "product_id")
        .agg(F.sum("count").alias("click_count"), top_city.alias("leader"))
    )
    top_products = top_k(
        area_counts, ["area"], [F.desc("click_count"), "product_id"], k
    )
    return top_products.join(catalog, "product_id", "left").select(
        "area",
        "product_id",
        "click_count",
        "rank",
        "product_name",
        "extend_info",
        F.col("leader.city_id").alias("top_city_id"),
        percent("-leader.negated", "click_count").alias("top_city_pct"),
    )


def compute_product_performance(actions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count actions per product, using a full outer join to expose products missing from the catalog or the log."""
    click_users = F.count_distinct(F.when(is_kind(CLICK), F.col("user_id")))
    counts = (
        actions.withColumn("kind", sales_kind())
        .withColumn("product_id", F.explode(attributed_ids("product")))
        .groupBy("product_id")
        .agg(*kind_counts(CLICK, ORDER, PAY), click_users.alias("click_users"))
    )
    catalog_products = catalog.select(
        F.col("product_id").cast("string"), F.lit(True).alias("listed"), "extend_info"
    )
    return counts.join(catalog_products, "product_id", "full").select(
        "product_id",
        F.col("listed").isNotNull().alias("in_catalog"),
        "extend_info",
        *(
            coalesce_zero(name).alias(name)
            for name in ("click_count", "click_users", "order_count", "pay_count")
        ),
    )
