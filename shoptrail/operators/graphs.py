"""Iterative graph algorithms on an edge DataFrame with ``source`` and ``target`` columns.

Each algorithm checkpoints its state to shared storage every few iterations, so recovery from executor loss is cheap.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.skew import Salt, lookup_join, stored_bytes
from shoptrail.workspace import cached, materialize

_CHECKPOINT_INTERVAL = 5
_BYTES_PER_PARTITION = 2**20
# Summation order can change a large score by up to this relative error, which the convergence check ignores.
_FLOAT_EPSILON = 1e-11


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    endpoints = "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    return edges.selectExpr(
        endpoints, *(name for name in edges.columns if name not in ("source", "target"))
    )


@contextmanager
def sender(
    edges: DataFrame, partitions: int | None = None, by_target: bool = False
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins a table with one row per ``node`` to those nodes' outgoing edges.

    The materialized ``edges`` are partitioned and cached once, with hubs salted across tasks, so each iteration
    shuffles only the node values. If ``by_target`` is set, each of the ``partitions`` is sorted by target.
    """
    salt = Salt(edges, ["source"])
    spark = edges.sparkSession
    if partitions is None:
        # Adaptive execution can't coalesce cached partitions, so start a small graph with few partitions.
        desired_partitions = max(
            spark.sparkContext.defaultParallelism,
            stored_bytes(edges) // _BYTES_PER_PARTITION,
        )
        partitions = min(
            desired_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def send(nodes: DataFrame) -> DataFrame:
        values = salt.replicate(nodes.withColumnRenamed("node", "source")).repartition(
            partitions, *salt.keys
        )
        return cached_edges.join(values.hint("shuffle_hash"), salt.keys)

    salted_edges = salt.scatter(edges).repartition(partitions, *salt.keys)
    with cached(
        salted_edges.sortWithinPartitions("target") if by_target else salted_edges
    ) as cached_edges:
        yield send


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``label`` from the materialized ``labels`` table."""
    for endpoint in ("source", "target"):
        endpoint_labels = labels.selectExpr(f"node AS {endpoint}", "label")
        edges = (
            lookup_join(edges, endpoint_labels, [endpoint])
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return edges


def compose_labels(levels: list[DataFrame]) -> DataFrame:
    """Map each ``node`` to its final ``label`` across contractions; a node missing from a level keeps its label."""
    labels = levels[-1]
    for finer in reversed(levels[:-1]):
        coarser = labels.selectExpr("node AS label", "label AS coarser")
        labels = finer.join(coarser, "label", "left").selectExpr(
            "node", "coalesce(coarser, label) AS label"
        )
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected component ``label`` to every ``node`` of the undirected ``edges``.

    Uses randomised contraction (Bögeholz et al., "In-database connected component analysis", 2020): every node
    merges into the node with the lowest hash within two hops. A star takes one iteration, and a chain O(log n).
    """
    remaining = symmetrize_edges(edges.select("source", "target"))
    levels = []
    for step in count():
        hashes = (
            F.expr(f"struct(xxhash64({step}, {end}) AS draw, {end} AS node)")
            for end in ("source", "target")
        )
        one_hop = materialize(
            remaining.groupBy("source").agg(F.min(F.least(*hashes)).alias("lowest"))
        )
        two_hops = lookup_join(remaining, one_hop, ["source"]).groupBy(
            F.expr("target AS node")
        )
        levels.append(materialize(two_hops.agg(F.expr("min(lowest).node AS label"))))
        remaining = materialize(
            relabel_edges(remaining, levels[-1]).filter("source != target").distinct()
        )
        if remaining.isEmpty():
            return compose_labels(levels)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` within the relative ``tolerance``; ``edges`` must have a ``weight``.

    Dangling nodes (no outgoing edges) distribute their score uniformly, as restarts do. That only scales the
    solution, so it is enough to update the shared ``restart`` term every few iterations and normalise at the end.
    If an iteration changes no score by more than ``e * restart``, every score is within a relative error ``e`` of
    its limit, and within ``2 * e`` after normalising.
    """
    out_weights = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    )
    transitions = lookup_join(edges, out_weights, ["source"]).selectExpr(
        "source", "target", "weight / outflow AS share"
    )
    # Zero-weight self-loops keep every node in the result and carry over its previous score.
    self_loops = nodes.selectExpr("node AS source", "node AS target").join(
        out_weights, "source", "left"
    )
    self_loops = self_loops.selectExpr(
        "source", "target", "0D AS share", "outflow IS NULL AS dead_end"
    )
    links = materialize(transitions.unionByName(self_loops, allowMissingColumns=True))

    scores = nodes.selectExpr("node", "1D AS score")
    node_count = nodes.count()
    restart = 1 - damping
    residual = math.inf
    if not node_count:
        return scores
    with sender(links) as send:
        while residual > tolerance / 2:
            for _ in range(_CHECKPOINT_INTERVAL):
                scores = (
                    send(scores.select("node", "score"))
                    .groupBy(F.expr("target AS node"))
                    .agg(
                        F.expr(
                            f"{restart}D + {damping}D * sum(score * share) AS score"
                        ),
                        F.expr(
                            "max(score) FILTER (WHERE dead_end IS NOT NULL) AS previous"
                        ),
                        F.expr("bool_or(dead_end) AS dead_end"),
                    )
                )
            scores = materialize(scores)
            max_delta, total_score, dangling_score = scores.selectExpr(
                f"max(abs(score - previous) - score * {_FLOAT_EPSILON}D)",
                "sum(score)",
                "sum(if(dead_end, score, 0))",
            ).first()
            residual = max_delta / restart
            restart = (
                (1 - damping) * total_score + damping * dangling_score
            ) / node_count
    return scores.select("node", (F.col("score") / total_score).alias("score"))
