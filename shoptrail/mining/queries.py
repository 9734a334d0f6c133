"""Entry points for the mining jobs. Each runs on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.mining import ad_networks, baskets, page_value, product_graph, sequences
from shoptrail.mining import similar_sessions as similarity
from shoptrail.plans.ingest import load_actions, load_ad_clicks
from shoptrail.sources.tables import read_table


def products_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return baskets.products_ordered_together(load_actions(spark, folder))


def frequent_category_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return sets of two or more categories that appear in at least 0.5% of orders."""
    return baskets.frequent_category_sets(load_actions(spark, folder))


def frequent_page_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return sequences of up to four pages that occur in at least 5% of sessions, allowing gaps."""
    return sequences.frequent_page_sequences(load_actions(spark, folder))


def product_click_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the PageRank of every product in the click transition graph."""
    return product_graph.compute_click_pagerank(load_actions(spark, folder))


def product_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of products that are browsed together."""
    return product_graph.detect_communities(load_actions(spark, folder))


def page_order_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probability that a visitor on each page goes on to place an order."""
    return page_value.order_probability(load_actions(spark, folder))


def similar_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return session pairs whose clicked products have a Jaccard similarity of at least 0.7."""
    return similarity.similar_sessions(load_actions(spark, folder))


def ad_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pairwise audience overlap between ads."""
    return ad_networks.audience_overlap(load_ad_clicks(spark, folder))


def click_fraud_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect rings of accounts with coordinated clicks, even if each account stays under the ban threshold."""
    return ad_networks.fraud_rings(
        load_ad_clicks(spark, folder), read_table(spark, folder, "ad_blacklist")
    )
