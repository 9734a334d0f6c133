"""Graph analysis of transitions between consecutively clicked products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.communities import find_communities
from shoptrail.operators.graphs import symmetrize_edges, page_rank
from shoptrail.operators.skew import lookup_join
from shoptrail.plans.trails import count_product_transitions
from shoptrail.workspace import materialize


def build_product_graph(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return nodes (``node``, ``clicks``) for products clicked in sessions, and weighted, directed transition edges."""
    transition_counts = materialize(count_product_transitions(actions))
    nodes = transition_counts.groupBy(F.expr("product_id AS node")).agg(
        F.sum("clicks").alias("clicks")
    )
    edges = transition_counts.filter("next_product IS NOT NULL")
    return nodes, edges.selectExpr(
        "product_id AS source", "next_product AS target", "moves AS weight"
    )


def compute_click_pagerank(actions: DataFrame) -> DataFrame:
    """Compute PageRank: the share of time a random walk over the click transitions spends on each product."""
    nodes, edges = build_product_graph(actions)
    in_degrees = edges.groupBy(F.expr("target AS node")).agg(
        F.sum("weight").alias("in_moves")
    )
    ranked = page_rank(nodes, edges).join(in_degrees, "node", "left")
    return ranked.selectExpr(
        "node AS product_id", "score", "coalesce(in_moves, 0) AS in_moves"
    )


def detect_communities(actions: DataFrame) -> DataFrame:
    """Detect communities in the product transition graph, each identified by its smallest product id."""
    _, edges = build_product_graph(actions)
    labels = materialize(find_communities(edges))
    communities = labels.groupBy("label").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    degrees = (
        symmetrize_edges(edges)
        .groupBy(F.expr("source AS node"))
        .agg(F.sum("weight").alias("degree"))
    )
    enriched = lookup_join(
        degrees.join(labels, "node"), materialize(communities), ["label"]
    )
    return enriched.selectExpr(
        "node AS product_id", "degree", "community_id", "community_size"
    )
