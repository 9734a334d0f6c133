"""Product embeddings learned from click sequences, and approximate nearest neighbour search over them."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.mining.product_graph import build_product_graph
from shoptrail.operators.graphs import symmetrize_edges, sender
from shoptrail.operators.ranking import top_k
from shoptrail.operators.skew import lookup_join
from shoptrail.workspace import ScratchSpace, materialize, setting

DIMENSIONS = 32
_DIMENSION_COLUMNS = [f"x{dim}" for dim in range(DIMENSIONS)]

# Each graph partition shuffles one partial sum per target product, so use a few large partitions.
_MIN_PARTITIONS = 8
_PRODUCTS_PER_PARTITION = 750_000
# Use sort-based aggregation for rows already sorted by their grouping key, which avoids a hash table.
_ORDERED_SUMS_SETTING = "spark.sql.execution.replaceHashWithSortAgg"

# Sample size used to fit the centroids of the search index's cells.
_SAMPLE_PER_CELL = 64
_MAX_SAMPLE = 100_000
_KMEANS_ITERATIONS = 10
# Approximate limits on the number of query products and cell members that one task compares.
_TILE_SEARCHERS = 65_536
_TILE_MEMBERS = 16_384
_SCORES_PER_BATCH = 2**18


def _initial_vector_exprs(node: str) -> list[str]:
    return [
        f"xxhash64({node}, '{dim}') / pow(2, 63) AS {dim}" for dim in _DIMENSION_COLUMNS
    ]


def learn_vectors(
    actions: DataFrame, min_clicks: int = 20, num_iterations: int = 4
) -> DataFrame:
    """Learn a unit ``vector`` for each product with at least ``min_clicks`` clicks.

    Uses fast random projection (Chen et al., 2019): vectors are initialized randomly, and each iteration averages
    them over products clicked immediately before or after. Products browsed in similar contexts get similar vectors.
    Unlike Word2Vec, this never needs the whole vocabulary on one machine.
    """
    nodes, edges = build_product_graph(actions)
    nodes = materialize(nodes)
    eligible_nodes = materialize(
        nodes.where(F.col("clicks") >= min_clicks).selectExpr(
            "node", "true AS is_wanted"
        )
    )
    self_loops = nodes.selectExpr("node AS source", "node AS target", "1L AS weight")
    adjacency = lookup_join(
        symmetrize_edges(edges).unionByName(self_loops),
        eligible_nodes.toDF("target", "is_wanted"),
        ["target"],
        "left",
    )
    num_partitions = max(
        _MIN_PARTITIONS, math.ceil(nodes.count() / _PRODUCTS_PER_PARTITION)
    )
    vectors = nodes.selectExpr("node", *_initial_vector_exprs("node"))
    weighted_means = [
        F.expr(f"sum({dim} * weight) / sum(weight) AS {dim}")
        for dim in _DIMENSION_COLUMNS
    ]
    with sender(adjacency, num_partitions, by_target=True) as send, setting(
        actions.sparkSession, _ORDERED_SUMS_SETTING, "true"
    ):
        for iteration in range(1, num_iterations + 1):
            if iteration == 1:
                # Edges are symmetric, so neighbours' initial vectors can be computed from a node's outgoing edges.
                messages = send(nodes.select("node")).selectExpr(
                    "source AS node", "weight", *_initial_vector_exprs("target")
                )
            else:
                messages = send(vectors).withColumnRenamed("target", "node")
                messages = (
                    messages.where("is_wanted")
                    if iteration == num_iterations
                    else messages
                )
            vectors = messages.groupBy("node").agg(*weighted_means)
        return materialize(
            vectors.join(eligible_nodes, "node", "left_semi")
            .select("node", F.array(*_DIMENSION_COLUMNS).alias("raw"))
            .withColumn(
                "norm", F.expr("sqrt(aggregate(raw, 0D, (total, x) -> total + x * x))")
            )
            .selectExpr("node AS product_id", "transform(raw, x -> x / norm) AS vector")
        )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        points, math.ceil(len(points) * len(centroids) / _SCORES_PER_BATCH)
    )
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def _fit_centroids(vectors: DataFrame, num_products: int, num_cells: int) -> np.ndarray:
    """Fit up to ``num_cells`` unit centroids with spherical k-means on a bounded sample, dropping empty clusters."""
    sample_size = min(num_cells * _SAMPLE_PER_CELL, _MAX_SAMPLE)
    sample = vectors.withColumn(
        "lot", F.pmod(F.xxhash64("product_id"), F.lit(num_products))
    ).where(F.col("lot") < 2 * sample_size)
    points = np.array(
        [row.vector for row in sample.orderBy("lot", "product_id").take(sample_size)]
    )
    centroids = points[:num_cells]
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = np.zeros_like(centroids)
        np.add.at(cluster_sums, _find_nearest_centroids(points, centroids), points)
        norms = np.linalg.norm(cluster_sums, axis=1, keepdims=True)
        centroids = np.divide(
            cluster_sums, norms, out=centroids.copy(), where=norms > 0
        )
    return centroids[np.unique(_find_nearest_centroids(points, centroids))]


def _with_nearest_cells(
    vectors: DataFrame, centroids: np.ndarray, num_probes: int
) -> DataFrame:
    """Add ``cells``, the indices of each product's ``num_probes`` nearest centroids, nearest first."""

    @F.pandas_udf("array<int>")
    def find_nearest_cells(batch: pd.Series) -> pd.Series:
        ranked_cells = np.argsort(-np.stack(batch) @ centroids.T, axis=1, kind="stable")
        return pd.Series(list(ranked_cells[:, :num_probes].astype(np.int32)))

    return vectors.select(
        "product_id", "vector", find_nearest_cells("vector").alias("cells")
    )


def _assign_tiles(rows: DataFrame, hash_column: str, replica_column: str) -> DataFrame:
    """Assign a cell's products to tiles by hashing into ``hash_column`` and replicating across ``replica_column``."""
    tile_exprs = (
        f"pmod(xxhash64(product_id), {hash_column}s) AS {hash_column}",
        f"explode(sequence(0L, {replica_column}s - 1)) AS {replica_column}",
    )
    tiled = rows.selectExpr("product_id", "vector", "cell", *tile_exprs)
    # Both sides of the cogroup derive from one table, so re-alias the columns to avoid ambiguous references.
    return tiled.toDF(*tiled.columns)


def _top_k_per_tile(queries: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Return each query product's ``k`` most similar members per tile, excluding itself. Ties go to the smaller id."""

    def search_tile(query_pdf: pd.DataFrame, member_pdf: pd.DataFrame) -> pd.DataFrame:
        if query_pdf.empty or member_pdf.empty:
            return pd.DataFrame()
        member_pdf = member_pdf.sort_values("product_id")
        query_ids = query_pdf["product_id"].to_numpy()
        member_ids = member_pdf["product_id"].to_numpy()
        query_matrix = np.stack(query_pdf["vector"])
        member_matrix = np.stack(member_pdf["vector"]).T
        matches = []
        for batch in np.array_split(
            np.arange(len(query_ids)),
            math.ceil(len(query_ids) * len(member_ids) / _SCORES_PER_BATCH),
        ):
            scores = query_matrix[batch] @ member_matrix
            row_indices = np.arange(len(batch))
            self_indices = np.searchsorted(member_ids, query_ids[batch]) % len(
                member_ids
            )
            is_member = member_ids[self_indices] == query_ids[batch]
            scores[row_indices[is_member], self_indices[is_member]] = -np.inf
            for _ in range(k):
                best_indices = scores.argmax(axis=1)
                matches.append(
                    (
                        query_ids[batch],
                        member_ids[best_indices],
                        scores[row_indices, best_indices],
                    )
                )
                scores[row_indices, best_indices] = -np.inf
        source, target, score = map(np.concatenate, zip(*matches))
        return pd.DataFrame(
            {"source": source, "target": target, "similarity": score.clip(-1, 1)}
        )[score > -np.inf]

    tile_keys = ("cell", "searcher_part", "member_part")
    id_type = dict(members.dtypes)["product_id"]
    tiles = queries.groupBy(*tile_keys).cogroup(members.groupBy(*tile_keys))
    return tiles.applyInPandas(
        search_tile, f"source {id_type}, target {id_type}, similarity double"
    )


def find_nearest_products(
    vectors: DataFrame, k: int = 5, cell_products: int = 4096, num_probes: int = 16
) -> DataFrame:
    """Rank each product's ``k`` approximate nearest neighbours by cosine ``similarity`` of the stored unit ``vectors``.

    Uses an inverted file (IVF) index: products are assigned to the cell with the nearest centroid, averaging at most
    ``cell_products`` per cell. Each is compared with all members of its ``num_probes`` nearest cells, so vectors are
    shuffled per probed cell rather than per pair. The result is exact when there are at most ``num_probes`` cells.
    """
    num_products = vectors.count()
    num_probes = max(num_probes, k + 1)
    if not num_products or k < 1:
        empty_df = vectors.limit(0)
        return empty_df.selectExpr(
            "product_id",
            "0 AS rank",
            "product_id AS similar_product_id",
            "0D AS similarity",
        )
    centroids = _fit_centroids(
        vectors, num_products, max(num_probes, math.ceil(num_products / cell_products))
    )
    with ScratchSpace() as scratch:
        indexed = scratch.keep(_with_nearest_cells(vectors, centroids, num_probes))
        probes = indexed.selectExpr(
            "product_id", "vector", "posexplode(cells) AS (choice, cell)"
        )
        tile_layout = scratch.keep(
            probes.groupBy("cell").agg(
                F.expr(f"ceil(count(*) / {_TILE_SEARCHERS}) AS searcher_parts"),
                F.expr(
                    f"greatest(1, ceil(count_if(choice = 0) / {_TILE_MEMBERS})) AS member_parts"
                ),
            )
        )
        cell_assignments = indexed.selectExpr(
            "product_id", "vector", "cells[0] AS cell"
        )
        queries = _assign_tiles(
            lookup_join(probes, tile_layout, ["cell"]), "searcher_part", "member_part"
        )
        members = _assign_tiles(
            lookup_join(cell_assignments, tile_layout, ["cell"]),
            "member_part",
            "searcher_part",
        )
        nearest = top_k(
            _top_k_per_tile(queries, members, k),
            ["source"],
            [F.desc("similarity"), "target"],
            k,
        )
        nearest = nearest.select("source", "rank", "target", "similarity")
        return materialize(
            nearest.toDF("product_id", "rank", "similar_product_id", "similarity")
        )
