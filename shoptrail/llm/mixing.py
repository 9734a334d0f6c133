"""Mix sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.rows import wrap_in_struct, deterministic_uniform
from shoptrail.operators.skew import lookup_join
from shoptrail.workspace import ScratchSpace, materialize


def word_count(text_col: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name, defaulting to 0 for unlisted sources."""
    cases = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )


@dataclass(frozen=True)
class Mixture:
    """Settings for splitting ``budget`` times the corpus size across sources in proportion to ``weight``.

    Each source is capped at ``max_repeats`` times its own size. ``weight`` is an expression over a table with one row
    per ``source`` and a ``source_size`` column. Sampling variance can leave a small source far from its target, so
    each source tries ``attempts`` seeds and uses the one that comes closest.
    """

    weight: Column
    budget: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0
    attempts: int = 16


def compute_source_targets(source_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``target`` size to each (``source``, ``source_size``) row.

    Budget above a source's cap is redistributed to the others by weight. Each iteration raises the size allocated per
    unit of weight, until no further source reaches its cap. If all are capped, the remaining budget is left unused.
    """
    max_size = F.col("source_size") * float(mixture.max_repeats)
    sources = materialize(
        source_sizes.withColumn("weight", F.greatest(mixture.weight, F.lit(0.0)))
    )
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= max_size
        remaining_budget = F.sum("source_size") * mixture.budget - F.sum(
            F.when(is_capped, max_size).otherwise(0)
        )
        next_scale = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "source",
                "source_size",
                F.least(F.col("weight") * scale, max_size).alias("target"),
            )
        scale = next_scale


def _copy_count(sampling_hash: Column) -> Column:
    """Stochastically round the source's sampling rate: its floor, plus one with probability equal to its fraction."""
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return F.floor(rate) + (
        deterministic_uniform(sampling_hash, "attempt") < rate - F.floor(rate)
    ).cast("long")


def _build_sampling_plan(doc_metadata: DataFrame, mixture: Mixture) -> DataFrame:
    """Materialize the target and best ``attempt`` per source ``key``, from each document's ``size`` and ``lot`` hash."""
    with ScratchSpace() as scratch:
        doc_metadata = scratch.keep(doc_metadata)
        targets = compute_source_targets(
            doc_metadata.groupBy("key.source").agg(F.sum("size").alias("source_size")),
            mixture,
        )
        targets = scratch.keep(
            targets.select(F.struct("source").alias("key"), "source_size", "target")
        )
        attempt = F.explode(F.lit(list(range(max(mixture.attempts, 1)))))
        doc_attempts = lookup_join(doc_metadata, targets, ["key"]).withColumn(
            "attempt", attempt
        )
        sampled_sizes = doc_attempts.groupBy(*targets.columns, "attempt")
        sampled_sizes = sampled_sizes.agg(
            F.sum(F.col("size") * _copy_count(F.col("lot"))).alias("taken")
        )
        best_attempt = F.expr(
            "min_by(attempt, struct(abs(taken - target), attempt)) AS attempt"
        )
        return materialize(sampled_sizes.groupBy(targets.columns).agg(best_attempt))


def assign_copy_counts(
    docs: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its ``copies`` in the mix.

    ``size`` is a document's token count and defaults to its word count. A source's sampling rate is its target divided
    by its size. Each document gets ``floor(rate)`` copies, plus one with probability equal to the fractional part,
    based on a hash of the seed, its id and its text. Results are deterministic, and the documents are never shuffled.

    A null source is its own group, and a null text has size 0. A source of size 0 gets no copies. Ids may be null.
    Duplicate rows are each counted and get the same number of copies; identical texts with different ids are sampled
    independently. Texts are never truncated. Existing columns with the four new names are replaced, and empty input
    gives empty output.
    """
    sized_docs = docs.withColumn(
        "size",
        word_count() if size is None else F.coalesce(size.cast("long"), F.lit(0)),
    )
    keyed_docs = wrap_in_struct(
        sized_docs, F.struct("source"), "source_size", "target", "copies"
    )
    sampling_hash = F.xxhash64(F.lit(mixture.seed), "row.doc_id", "row.text")
    plan = _build_sampling_plan(
        keyed_docs.select("key", "row.size", sampling_hash.alias("lot")), mixture
    )
    joined = lookup_join(keyed_docs, plan, ["key"])
    return joined.select(
        "row.*", "source_size", "target", _copy_count(sampling_hash).alias("copies")
    )


def mix_corpus(
    docs: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Resample ``docs``, emitting each row with all its columns once per copy from :func:`assign_copy_counts`."""
    size_col = (word_count() if size is None else size).alias("size")
    wrapped_docs = docs.select(
        "doc_id", "text", "source", size_col, F.struct("*").alias("document")
    )
    sampled_docs = assign_copy_counts(wrapped_docs, mixture, F.col("size")).filter(
        "copies > 0"
    )
    return sampled_docs.select(
        "document", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("document.*")
