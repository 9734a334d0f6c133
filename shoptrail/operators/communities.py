"""Community detection by the Louvain method (Blondel et al., 2008), with all nodes moving in parallel."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import sum_columns
from shoptrail.operators.graphs import (
    symmetrize_edges,
    compose_labels,
    connected_components,
    relabel_edges,
    sender,
)
from shoptrail.operators.skew import lookup_join
from shoptrail.workspace import ScratchSpace, materialize

# Move only a subset of nodes per sweep; otherwise neighbours would keep swapping communities.
_MOVABLE_NODE_PERCENT = 75
# A level has converged once the total modularity gain of all best moves is below this threshold.
_CONVERGENCE_TOLERANCE = 0.002
# Penalise large communities more on the first level, so hubs don't absorb nodes before their own communities form.
_FIRST_LEVEL_RESOLUTION = 2
# Approximate maximum candidates per task. A hub's candidates are sharded by community, at a tenth of that per shard.
_CANDIDATES_PER_TASK = 500_000
_SHARD_OFFERS = 50_000


def _select_candidate_communities(
    candidates: DataFrame, num_tasks: int, total_weight: int, resolution: int
) -> DataFrame:
    """Return each ``node``'s current community and its best candidate per shard, with their score as ``worth``.

    ``candidates`` has one row per edge and is shuffled once. All other candidates are dropped by the scoring task.
    """
    passthrough_columns = ["node", "degree", "label", "size"]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batch_list := list(batches)):
            return
        table = pa.Table.from_batches(batch_list)
        node, label = (
            np.unique(table[name].to_numpy(), return_inverse=True)[1]
            for name in ("node", "label")
        )
        group_key = node * len(table) + label
        order = np.argsort(group_key)
        group_starts = np.flatnonzero(np.diff(group_key[order], prepend=-1))
        weight = np.add.reduceat(table["weight"].to_numpy()[order], group_starts)
        is_own = np.logical_or.reduceat(table["is_own"].to_numpy()[order], group_starts)
        first = order[group_starts]
        node = node[first]
        degree = table["degree"].to_numpy()[first]
        volume = table["volume"].to_numpy()[first]
        scores = weight - resolution * degree / total_weight * (
            volume - is_own * degree
        )
        max_scores = np.maximum.reduceat(
            scores, np.flatnonzero(np.diff(node, prepend=-1))
        )
        best = np.flatnonzero(scores == max_scores[node])
        # Break ties by keeping the community with the largest label, which sorts last.
        selected = np.union1d(
            np.flatnonzero(is_own), best[np.diff(node[best], append=-1) != 0]
        )
        result = (
            table.select(passthrough_columns)
            .take(first[selected])
            .append_column("is_own", pa.array(is_own[selected]))
        )
        yield from result.append_column(
            "worth", pa.array(scores[selected].astype(float))
        ).to_batches()

    candidates = candidates.selectExpr(
        "target AS node",
        *passthrough_columns[1:],
        "volume",
        "weight",
        "source = target AS is_own",
    )
    shard = F.expr(
        f"pmod(xxhash64(label), greatest(1, ceil(degree / {_SHARD_OFFERS})))"
    )
    schema = candidates.selectExpr(*passthrough_columns, "is_own", "0D AS worth").schema
    return candidates.repartition(num_tasks, "node", shard).mapInArrow(
        score_partition, schema
    )


def _run_sweep(
    candidates: DataFrame, num_tasks: int, total_weight: int, level: int, sweep: int
) -> DataFrame:
    """Move a subset of nodes to their best community; return each node's ``label`` and its best move's ``gain``."""
    choices = (
        _select_candidate_communities(
            candidates, num_tasks, total_weight, 1 if level else _FIRST_LEVEL_RESOLUTION
        )
        .withColumn("choice", F.struct("worth", "is_own", "label", "size"))
        .groupBy("node", "degree")
        .agg(
            F.expr("max(choice) AS best"),
            F.expr("max(choice) FILTER (WHERE is_own) AS own"),
        )
    )
    # When two singleton communities select each other, only one may move, or they would just swap labels.
    should_move = f"""if(own.size = 1 AND best.size = 1, best.label < own.label,
                   pmod(xxhash64(node, {level}, {sweep}), 100) < {_MOVABLE_NODE_PERCENT})"""
    return choices.selectExpr(
        "node",
        "degree",
        f"if({should_move}, best.label, own.label) AS label",
        "best.worth - own.worth AS gain",
    )


def _move_nodes(graph: DataFrame, total_weight: int, level: int) -> DataFrame:
    """Move nodes to the neighbouring community with the highest modularity gain; return ``node`` and ``label``.

    Stops when the remaining gain is below the tolerance, or when two consecutive sweeps fail to reduce it below
    an earlier minimum, which indicates that the remaining moves are oscillating.
    """
    with ScratchSpace() as scratch:
        degrees = scratch.keep(
            graph.groupBy(F.expr("source AS node")).agg(F.sum("weight").alias("degree"))
        )
        # Zero-weight self-loops make each node's current community one of its candidates.
        self_loops = degrees.selectExpr(
            "node AS source", "node AS target", "0L AS weight", "degree"
        )
        edges = lookup_join(
            graph.filter("source != target"),
            degrees.withColumnRenamed("node", "target"),
            ["target"],
        )
        members = degrees.selectExpr(
            "node", "node AS label", "degree AS volume", "1L AS size"
        )
        to_release, gains = [], [math.inf, math.inf]
        edges = scratch.keep(edges.unionByName(self_loops))
        num_edges = edges.count()
        num_cores = graph.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            math.ceil(num_edges / _CANDIDATES_PER_TASK),
            min(num_cores, math.ceil(num_edges / _SHARD_OFFERS)),
        )
        with sender(edges) as send:
            for sweep in count():
                labels = scratch.keep(
                    _run_sweep(send(members), num_tasks, total_weight, level, sweep)
                )
                scratch.release(*to_release)
                gains.append(2 * labels.agg(F.sum("gain")).first()[0] / total_weight)
                if (
                    gains[-1] < _CONVERGENCE_TOLERANCE
                    or sweep > 2
                    and min(gains[-2:]) >= min(gains[3:-2])
                ):
                    return materialize(labels.select("node", "label"))
                volumes = labels.groupBy("label").agg(
                    F.sum("degree").alias("volume"), F.count("*").alias("size")
                )
                # A separate shuffle gives Spark the true size of ``volumes`` and lets it split a skewed community.
                members, to_release = labels.select("node", "label").join(
                    volumes.hint("rebalance"), "label"
                ), [labels]


def _compute_modularity(graph: DataFrame, total_weight: int) -> float:
    """Compute modularity, treating each node of the contracted ``graph`` as one community."""
    weight_fractions = graph.groupBy("source").agg(
        F.expr(f"sum(if(source = target, weight, 0)) / {total_weight} AS inside"),
        F.expr(f"sum(weight) / {total_weight} AS volume"),
    )
    return weight_fractions.selectExpr("sum(inside - volume * volume)").first()[0]


def find_communities(edges: DataFrame, min_gain: float = 0.05) -> DataFrame:
    """Assign a community ``label`` to every ``node`` of the undirected ``edges``, which must have a ``weight``.

    Each level moves nodes and then contracts their communities, until the relative modularity gain is at most
    ``min_gain``. Parallel moves can leave a community disconnected, so a final step splits each one into its
    connected components.
    """
    graph = original_graph = materialize(
        symmetrize_edges(edges).groupBy("source", "target").agg(*sum_columns("weight"))
    )
    total_weight = graph.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return graph.selectExpr("source AS node", "source AS label")

    levels, modularity, gain = [], -1.0, 1.0
    while gain > min_gain * abs(modularity):
        labels = _move_nodes(graph, total_weight, len(levels))
        graph = materialize(
            relabel_edges(graph, labels)
            .groupBy("source", "target")
            .agg(*sum_columns("weight"))
        )
        gain = _compute_modularity(graph, total_weight) - modularity
        if gain > 0:
            levels.append(labels)
            modularity += gain

    labels = materialize(compose_labels(levels))
    unique_edges = original_graph.filter("source < target").selectExpr(
        "source", "target", "source AS one", "target AS other"
    )
    internal_edges = (
        relabel_edges(unique_edges, labels)
        .filter("source = target")
        .selectExpr("one AS source", "other AS target")
    )
    self_loops = labels.selectExpr("node AS source", "node AS target")
    return connected_components(materialize(internal_edges.unionByName(self_loops)))
