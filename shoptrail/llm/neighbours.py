"""Approximate nearest neighbours by inner product: beam search on an NN-descent graph (Dong, Charikar and Li, 2011).

Vectors are hash-partitioned into shards that fit in a task, and each shard has its own graph, so graph traversal is
local to the task. Each block of queries searches every shard, and the top results from all shards are merged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.batches import concat_ranges
from shoptrail.operators.ranking import top_k
from shoptrail.operators.skew import broadcast_if_small, lookup_join
from shoptrail.workspace import ScratchSpace, materialize

# Number of tasks per shard in a descent step. Each task receives all of the shard's vectors.
_PARTS = 6
_QUERIES_PER_BLOCK = 512
# Number of top beam nodes expanded per search iteration.
_STRIDE = 32
# Number of random cycles through a shard's nodes. They keep the graph connected and let a search escape a cluster.
_RINGS = 3
_EDGE_SCHEMA = (
    "shard long, node int, neighbours array<int>, scores array<double>, changes int"
)


@dataclass(frozen=True)
class GraphSettings:
    """Parameters for building and searching the graph.

    Each node has ``degree`` neighbours. NN-descent stops once the fraction of edges replaced in a step is at most
    ``tolerance``. A shard holds about ``shard_rows`` vectors, or fewer if their total component count would exceed
    ``shard_values``. A search keeps the ``beam`` best nodes visited in a shard; a wider beam gives higher recall.
    """

    degree: int = 24
    tolerance: float = 0.2
    shard_rows: int = 2**14
    shard_values: int = 2**22
    beam: int = 224
    seed: int = 0


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_vectors = df.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding AS vector",
        "size(embedding) AS dimension",
    )


def _to_matrix(column: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    return (
        column.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(dtype)
        .reshape(len(column), -1)
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _build_nodes(
    vectors: DataFrame, k: int, settings: GraphSettings, scratch: ScratchSpace
) -> DataFrame:
    """Assign each distinct ``vector`` a ``shard`` and ``node``, keeping the ``ids`` that can appear in a top ``k``."""
    top_ids = top_k(
        _select_valid_vectors(vectors).distinct(), ["vector"], ["vec_id"], k + 1
    )
    ids = F.expr("sort_array(collect_list(vec_id)) AS ids")
    distinct_vectors = scratch.keep(top_ids.groupBy("vector", "dimension").agg(ids))
    capacity = F.least(
        F.lit(settings.shard_rows), settings.shard_values / F.col("dimension")
    )
    shard_counts = scratch.keep(
        distinct_vectors.groupBy("dimension").agg(
            F.ceil(F.count("*") / capacity).alias("shards")
        )
    )
    shard = F.expr(
        "shiftleft(bigint(dimension), 32) + pmod(xxhash64(ids, vector), shards)"
    )
    sharded = (
        lookup_join(distinct_vectors, shard_counts, ["dimension"])
        .withColumn("shard", shard)
        .drop("shards")
    )
    return sharded.withColumn(
        "node",
        F.row_number().over(Window.partitionBy("shard").orderBy("ids", "vector")) - 1,
    )


def _build_edge_table(
    shard: int,
    nodes: np.ndarray,
    neighbours: np.ndarray,
    scores: np.ndarray,
    changes: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "shard": np.full(len(nodes), shard),
            "node": nodes.astype(np.int32),
            "neighbours": _to_list_array(neighbours.astype(np.int32)),
            "scores": _to_list_array(scores),
            "changes": changes.astype(np.int32),
        }
    )


def _build_random_graph(nodes: DataFrame, settings: GraphSettings) -> DataFrame:
    def sample_neighbours(shard: pa.Table) -> pa.Table:
        vectors = _to_matrix(shard.sort_by("node")["vector"])
        n_nodes = len(vectors)
        rng = np.random.default_rng(settings.seed)
        node_ids = np.arange(n_nodes)
        degree = min(settings.degree, n_nodes - 1)
        offsets = (
            np.array([rng.choice(n_nodes - 1, degree, replace=False) for _ in node_ids])
            + 1
        )
        neighbours = (node_ids[:, None] + offsets) % n_nodes
        scores = np.array(
            [
                vectors[neighbour_ids] @ vector
                for neighbour_ids, vector in zip(neighbours, vectors)
            ]
        )
        return _build_edge_table(
            shard["shard"][0].as_py(),
            node_ids,
            neighbours,
            scores,
            np.full(n_nodes, degree),
        )

    return (
        nodes.select("shard", "node", "vector")
        .groupBy("shard")
        .applyInArrow(sample_neighbours, _EDGE_SCHEMA)
    )


def _choose_neighbours(offers: pa.Table, shard: pa.Table) -> pa.Table:
    """Select the top-scoring of each node's ``neighbours`` and ``candidates``, breaking ties by smaller node id."""
    if not len(offers):
        return _build_edge_table(
            0, np.empty(0), np.empty((0, 0)), np.empty((0, 0)), np.empty(0)
        )
    vectors = _to_matrix(shard.sort_by("node")["vector"])
    nodes = offers["node"].to_numpy()
    old_neighbours = _to_matrix(offers["neighbours"], np.int32)
    new_neighbours = np.empty_like(old_neighbours)
    scores = np.empty(old_neighbours.shape)
    for row, (node, candidate_list) in enumerate(zip(nodes, offers["candidates"])):
        candidates = _deduplicate_sorted(
            np.append(candidate_list.values.to_numpy(), old_neighbours[row])
        )
        candidates = candidates[candidates != node]
        inner_products = vectors.take(candidates, axis=0) @ vectors[node]
        top_indices = np.argsort(-inner_products, kind="stable")[
            : old_neighbours.shape[1]
        ]
        new_neighbours[row], scores[row] = (
            candidates[top_indices],
            inner_products[top_indices],
        )
    changes = (
        (new_neighbours[:, :, None] != old_neighbours[:, None, :])
        .all(axis=2)
        .sum(axis=1)
    )
    return _build_edge_table(
        offers["shard"][0].as_py(), nodes, new_neighbours, scores, changes
    )


def _run_descent_step(
    graph: DataFrame, nodes: DataFrame, settings: GraphSettings
) -> DataFrame:
    """Join each node to the neighbours and reverse neighbours of its neighbours, and keep the top-scoring ones.

    A hub node can have a very high in-degree, so only its top ``degree`` reverse neighbours are propagated.
    """
    edges = graph.selectExpr("shard", "node", "inline(arrays_zip(neighbours, scores))")
    reverse_edges = top_k(
        edges, ["shard", "neighbours"], [F.desc("scores"), "node"], settings.degree
    )
    reverse_edges = reverse_edges.groupBy("shard", "neighbours").agg(
        F.collect_list("node").alias("reverse")
    )
    adjacency = graph.join(
        reverse_edges.withColumnRenamed("neighbours", "node"), ["shard", "node"], "left"
    ).selectExpr(
        "shard", "node", "array_union(neighbours, coalesce(reverse, array())) AS circle"
    )
    one_hop = graph.selectExpr(
        "shard", "node", "explode(array_append(neighbours, node)) AS via"
    )
    two_hops = one_hop.join(
        adjacency.withColumnRenamed("node", "via"), ["shard", "via"]
    )
    candidates = (
        two_hops.withColumn("part", F.col("node") % _PARTS)
        .repartition("shard", "part")
        .groupBy("shard", "part", "node")
        .agg(
            F.expr("collect_list(nullif(via, node)) AS neighbours"),
            F.expr("flatten(collect_list(circle)) AS candidates"),
        )
    )
    vectors = nodes.selectExpr(
        "shard", "node", "vector", f"explode(sequence(0, {_PARTS - 1})) AS part"
    )
    cogrouped = candidates.groupBy("shard", "part").cogroup(
        vectors.groupBy("shard", "part")
    )
    return cogrouped.applyInArrow(_choose_neighbours, _EDGE_SCHEMA)


def build_index(
    vectors: DataFrame, k: int, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Build and materialize a graph index of each valid ``embedding``, supporting searches for up to ``k`` results."""
    with ScratchSpace() as scratch:
        nodes = scratch.keep(_build_nodes(vectors, k, settings, scratch))
        graph = scratch.keep(_build_random_graph(nodes, settings))
        while graph.select(
            F.sum("changes") > F.sum(F.size("neighbours")) * settings.tolerance
        ).first()[0]:
            graph, previous = (
                scratch.keep(_run_descent_step(graph, nodes, settings)),
                graph,
            )
            scratch.release(previous)
        return materialize(
            nodes.join(graph.select("shard", "node", "neighbours"), ["shard", "node"])
        )


class _ShardGraph:
    """In-memory undirected graph for one shard."""

    def __init__(self, shard: pa.Table, seed: int):
        self.vectors = _to_matrix(shard["vector"])
        n_nodes = len(shard)
        rng = np.random.default_rng(seed)
        neighbours = _to_matrix(shard["neighbours"], np.int64)
        self._rings = np.array([rng.permutation(n_nodes) for _ in range(_RINGS)])
        sources = np.append(
            np.repeat(np.arange(n_nodes), neighbours.shape[1]), self._rings
        )
        targets = np.append(neighbours, np.roll(self._rings, 1, axis=1))
        edges = _deduplicate_sorted(
            np.append(sources * n_nodes + targets, targets * n_nodes + sources)
        )
        sources, self._targets = np.divmod(edges, n_nodes)
        self._degrees = np.bincount(sources, minlength=n_nodes)
        self._starts = np.cumsum(self._degrees) - self._degrees

    def walk(self, query: np.ndarray, beam_width: int) -> np.ndarray:
        """Run a greedy beam search, returning the ``beam_width`` best visited nodes once all have been expanded."""
        visited, expanded = np.zeros((2, len(self.vectors)), bool)
        beam = np.empty(0, np.int64)
        scores = np.empty(0)
        candidates = self._rings[0, :beam_width]
        while True:
            visited[candidates] = True
            beam = np.append(beam, candidates)
            scores = np.append(scores, self.vectors.take(candidates, axis=0) @ query)
            top_indices = np.lexsort((beam, -scores))[:beam_width]
            beam = beam[top_indices]
            scores = scores[top_indices]
            frontier = beam[~expanded[beam]][:_STRIDE]
            if not len(frontier):
                return beam
            expanded[frontier] = True
            neighbours = self._targets[
                concat_ranges(self._starts[frontier], self._degrees[frontier])
            ]
            candidates = _deduplicate_sorted(neighbours[~visited[neighbours]])


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Search ``index`` for the top ``k`` neighbours of each query. Output matches :func:`find_nearest_neighbours`."""
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block):
            return schema.empty_table()
        shard = shard.sort_by("node")
        graph = _ShardGraph(shard, settings.seed)
        ids = shard["ids"].to_pylist()
        results = []
        for query_id, query in zip(
            block["vec_id"].to_pylist(), _to_matrix(block["vector"])
        ):
            beam = graph.walk(query, max(settings.beam, k + 1))
            # Sum in component order so that a score does not depend on the vector's position in the matrix.
            scores = np.cumsum(graph.vectors[beam] * query, axis=1)[:, -1].tolist()
            candidates = (
                (-score, other_id)
                for node, score in zip(beam, scores)
                for other_id in ids[node]
                if other_id != query_id
            )
            results += [
                {"query_id": query_id, "vec_id": vec_id, "score": -neg_score}
                for neg_score, vec_id in sorted(candidates)[:k]
            ]
        return pa.Table.from_pylist(results, schema)

    valid_queries = materialize(_select_valid_vectors(queries).distinct())
    n_blocks = max(1, math.ceil(valid_queries.count() / _QUERIES_PER_BLOCK))
    shards = materialize(index.select("dimension", "shard").distinct())
    query_blocks = valid_queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_blocks))
    )
    query_blocks = query_blocks.repartition(n_blocks, "block").join(
        broadcast_if_small(shards), "dimension"
    )
    replicated_index = index.withColumn(
        "block", F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)"))
    )
    cogrouped = query_blocks.groupBy("shard", "block").cogroup(
        replicated_index.groupBy("shard", "block")
    )
    results = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    return top_k(results, ["query_id"], [F.desc("score"), "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k`` vectors.

    Both inputs need ``vec_id`` and ``embedding``; no other column is read. The score is the exact inner product in
    double precision, and ties are broken by smaller id. A query's own id is excluded from its results. If there are
    fewer than ``k`` other vectors, all of them are returned.

    A row is ignored if its id is null, or its vector is null, empty, zero or has a null or non-finite component.
    Only vectors of the same dimension are compared. Identical vectors always share one node, and duplicate rows count
    once; an id with several vectors may be returned once per vector. Empty input produces an empty result.
    """
    return search(build_index(vectors, k, settings), queries, k, settings)
