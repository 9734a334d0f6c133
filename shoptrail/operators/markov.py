"""Absorption probabilities of a Markov chain, by block iteration with a proven error bound.

States are partitioned into blocks, and each block's exit probabilities are solved exactly in one task. This
eliminates the self-loops and short cycles that stall plain iteration. Spark then propagates walks between blocks.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.graphs import connected_components, sender
from shoptrail.operators.skew import lookup_join
from shoptrail.workspace import ScratchSpace, materialize

BLOCK_STATES = 128
# States connected by a transition with at least this probability are assigned to the same block, if they fit.
_STRONG_TRANSITION_PROBABILITY = 0.9
_CHECKPOINT_INTERVAL = 3
# Per starting state: the probabilities that a walk succeeds in, terminates in, and continues past the latest step.
_MEASURES = ("gain", "ending", "undecided")


def _assign_blocks(
    states: DataFrame, transitions: DataFrame, block_states: int, scratch: ScratchSpace
) -> DataFrame:
    strong_edges = scratch.keep(
        transitions.filter(
            f"chance >= {_STRONG_TRANSITION_PROBABILITY} AND source != target"
        )
    )
    labels = connected_components(strong_edges)
    small_components = scratch.keep(
        labels.groupBy("label").count().filter(F.col("count") <= block_states)
    )
    labelled = states.join(
        lookup_join(labels, small_components, ["label"], "left_semi"), "node", "left"
    )
    num_blocks = max(1, math.ceil(states.count() / block_states))
    return scratch.keep(
        labelled.selectExpr(
            "node", f"pmod(xxhash64(coalesce(label, node)), {num_blocks}) AS block"
        )
    )


def _compute_expected_visits(internal_edges: DataFrame) -> DataFrame:
    """Compute the expected visits (``weight``) to ``source`` before a walk from ``target`` leaves their ``block``."""

    def solve_block(block: pa.Table) -> pa.Table:
        nodes = np.unique(block["source"])
        probs = np.zeros((len(nodes), len(nodes)))
        np.add.at(
            probs,
            (nodes.searchsorted(block["source"]), nodes.searchsorted(block["target"])),
            block["chance"],
        )
        # Sum I + P + P^2 + ... by repeated squaring. Avoiding subtraction preserves tiny probabilities and exact zeros.
        visits = np.eye(len(nodes))
        while not np.array_equal(visits, next_visits := visits + visits @ probs):
            if not np.isfinite(next_visits).all():
                raise ValueError("some walks never end")
            visits, probs = next_visits, probs @ probs
        starts, visited = np.nonzero(visits)
        return pa.table(
            {
                "source": nodes[visited],
                "target": nodes[starts],
                "weight": visits[starts, visited],
            }
        )

    return internal_edges.groupBy("block").applyInArrow(
        solve_block,
        internal_edges.selectExpr("source", "target", "0D AS weight").schema,
    )


def _propagate_measures(
    send: Callable[[DataFrame], DataFrame], measures: DataFrame
) -> DataFrame:
    """Compute each state's measures as the weighted sum over the states that its walks reach."""
    return (
        send(measures)
        .groupBy(F.expr("target AS node"))
        .agg(
            F.expr("sum(if(source = target, probability, 0)) AS probability"),
            *(F.expr(f"sum(weight * {measure}) AS {measure}") for measure in _MEASURES),
        )
    )


def compute_success_probability(
    states: DataFrame,
    transitions: DataFrame,
    tolerance: float = 1e-5,
    block_states: int = BLOCK_STATES,
) -> DataFrame:
    """Compute the ``probability`` that a walk from each ``node`` ends in success, within the relative ``tolerance``.

    ``states`` holds each node's one-step ``success`` probability, and ``transitions`` the probability (``chance``)
    of moving from ``source`` to ``target``. The remaining probability mass is failure. Every walk must terminate.

    The success rate of walks that terminate in a later step is a weighted mean of the current step's rates, so the
    current minimum and maximum bound the contribution of unabsorbed walks. These bounds converge as soon as the
    chain has mixed, long before most walks have terminated.
    """
    with ScratchSpace() as scratch:
        blocks = _assign_blocks(states, transitions, block_states, scratch)
        edges = lookup_join(transitions, blocks.toDF("source", "block"), ["source"])
        edges = scratch.keep(
            lookup_join(edges, blocks.toDF("target", "next_block"), ["target"])
        )
        self_loops = blocks.selectExpr(
            "node AS source", "node AS target", "0D AS chance", "block"
        )
        visits = scratch.keep(
            _compute_expected_visits(
                edges.filter("block = next_block")
                .select(self_loops.columns)
                .union(self_loops)
            )
        )
        exit_edges = (
            edges.filter("block != next_block")
            .select(self_loops.columns)
            .union(self_loops)
        )
        exit_edges = scratch.keep(
            exit_edges.selectExpr(
                "target AS source", "source AS target", "chance AS weight"
            )
        )

        outflow = edges.groupBy(F.expr("source AS node")).agg(
            F.expr("sum(chance) AS onward"),
            F.expr("sum(if(block = next_block, 0, chance)) AS undecided"),
        )
        initial_measures = states.join(outflow, "node", "left").fillna(
            0.0, ["onward", "undecided"]
        )
        initial_measures = initial_measures.selectExpr(
            "node",
            "0D AS probability",
            "success AS gain",
            "greatest(1 - onward, success) AS ending",
            "undecided",
        )
        with sender(visits) as send_within_block, sender(
            exit_edges
        ) as send_across_blocks:

            def propagate_within_block(df: DataFrame) -> DataFrame:
                return _propagate_measures(send_within_block, df).withColumn(
                    "probability", F.expr("probability + gain")
                )

            measures, previous_nonzero_count = (
                scratch.keep(propagate_within_block(initial_measures)),
                None,
            )
            while True:
                success_rate = "try_divide(gain, ending)"
                min_rate, max_rate, nonzero_count, active_count = measures.selectExpr(
                    f"coalesce(min({success_rate}), 0D)",
                    f"coalesce(max({success_rate}), 1D)",
                    "count_if(probability > 0)",
                    "count_if(undecided > 0)",
                ).first()
                error = F.col("undecided") * ((max_rate - min_rate) / 2)
                unconverged = measures.filter(
                    (F.col("probability") > 0)
                    & (error > F.col("probability") * tolerance)
                )
                if (
                    not active_count
                    or nonzero_count == previous_nonzero_count
                    and unconverged.isEmpty()
                ):
                    estimate = f"if(probability > 0, least(probability + undecided * {(min_rate + max_rate) / 2}D, 1D), 0D)"
                    return materialize(
                        measures.selectExpr("node", f"{estimate} AS probability")
                    )
                next_measures, previous_nonzero_count = measures, nonzero_count
                for _ in range(_CHECKPOINT_INTERVAL):
                    next_measures = propagate_within_block(
                        _propagate_measures(send_across_blocks, next_measures)
                    )
                previous_measures, measures = measures, scratch.keep(next_measures)
                scratch.release(previous_measures)
