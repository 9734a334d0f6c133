"""Near-duplicate detection: min-max hashing generates candidates, and exact Jaccard similarity verifies every edge.

Candidate pairs are never materialized. Documents that share a bucket are batched into *tiles* of bounded size, and
the task that compares a tile returns only a spanning forest of its matches.

1. Documents with identical shingle sets are linked and reduced to one representative.
2. The smallest id in a bucket is its *leader*, and documents with the same leader form a *candidate group*. A group
   that fits in one tile is compared exhaustively. A larger one is split into tiles that each include the leader, which
   takes linear time and connects a near-duplicate cluster of any size.
3. A split group that still spans several components may have a missed edge. Its documents are re-bucketed by their
   rarest shingles (prefix filtering), which loses no edges and separates documents that share only boilerplate. The
   remaining groups are partitioned and every pair of partitions is compared, except within the largest component.
   Only this step can be quadratic, for a large group whose members all fall just below the threshold.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.batches import Converter, map_texts, to_utf8
from shoptrail.llm.min_max_hash import MinMaxHasher, SimilaritySettings
from shoptrail.llm.rows import wrap_in_struct
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.skew import broadcast_if_small, lookup_join
from shoptrail.workspace import ScratchSpace, materialize

# Target documents per partition of a candidate group; fewer if they exceed the typical shingle count.
TILE_DOCUMENTS = 500
_TYPICAL_SHINGLE_COUNT = 1000
_COLUMNS_PER_BATCH = 4096
_SKETCH_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("set_hash", pa.binary()),
        ("buckets", pa.list_(pa.int64())),
    ]
)


def _compute_sketches(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def make_converter() -> Converter:
        hasher = MinMaxHasher(similarity)
        return lambda texts: [
            (len(shingles), xxhash.xxh3_128_digest(shingles), hasher.buckets(shingles))
            for shingles in map(similarity.shingles, texts)
        ]

    return docs.select(
        "doc_id", map_texts("text", make_converter, _SKETCH_TYPE).alias("sketch")
    ).select("doc_id", "sketch.*")


def _compute_match_matrix(shingle_sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets whose Jaccard similarity is at least ``percent``.

    Intersection sizes come from multiplying the incidence matrix of sets and shared shingles by its transpose.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_frequencies = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    shared = np.flatnonzero(doc_frequencies[shingle_ids] > 1)
    shared = shared[np.argsort(shingle_ids[shared])]
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[shared]
    columns = (np.cumsum(doc_frequencies > 1) - 1)[shingle_ids[shared]]

    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for offset in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [offset, offset + _COLUMNS_PER_BATCH]))
        incidence = np.zeros(
            (len(shingle_sets), columns[batch][-1] - offset + 1), np.float32
        )
        incidence[rows[batch], columns[batch] - offset] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return 100 * intersections >= percent * (sizes[:, None] + sizes - intersections)


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the ``source``, ``target`` edges of a spanning forest over the matching documents in each ``tile``."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = [similarity.shingles(text.as_py()) for text in tile["text"]]
        ids = tile["doc_id"].to_numpy()[
            [len(shingles) > 0 for shingles in shingle_sets]
        ]
        matches = _compute_match_matrix(
            [shingles for shingles in shingle_sets if len(shingles)], similarity.percent
        )
        roots = np.arange(len(ids))
        while not np.array_equal(
            roots, min_roots := np.where(matches, roots, len(ids)).min(axis=1)
        ):
            roots = min_roots[min_roots]
        non_root = ids != ids[roots]
        return pa.table({"source": ids[non_root], "target": ids[roots][non_root]})

    tiled_texts = assignments.join(texts, "doc_id").select(
        "tile", "doc_id", to_utf8("text").alias("text")
    )
    return tiled_texts.groupBy("tile").applyInArrow(
        find_tile_edges, "source long, target long"
    )


def _with_bucket_leader(
    members: DataFrame, bucket: str, distinct_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Add each ``bucket``'s smallest id as ``leader``, keeping only buckets with multiple ``distinct_col`` values."""
    has_multiple_values = (F.min(distinct_col) != F.max(distinct_col)).alias("mixed")
    buckets = (
        members.groupBy(bucket)
        .agg(F.min("doc_id").alias("leader"), has_multiple_values)
        .filter("mixed")
        .drop("mixed")
    )
    return lookup_join(members, scratch.keep(buckets), [bucket])


def _build_candidate_groups(
    members: DataFrame, bucket: str, distinct_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Return the member and leader pairs from :func:`_with_bucket_leader`, deduplicated across buckets."""
    return scratch.keep(
        _with_bucket_leader(members, bucket, distinct_col, scratch)
        .drop(bucket)
        .distinct()
    )


def _partition_count() -> Column:
    weighted_count = F.sum(
        F.greatest(F.col("n_shingles") / _TYPICAL_SHINGLE_COUNT, F.lit(1))
    )
    return F.least(F.ceil(weighted_count / TILE_DOCUMENTS), F.count("*"))


def _partition_index(count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "leader"), F.col(count_col))


def _assign_leader_tiles(groups: DataFrame) -> DataFrame:
    """Hash each member into one of its group's ``parts`` tiles, and replicate the leader to all of them."""
    partitions = F.when(
        F.expr("doc_id = leader"), F.expr("sequence(0L, parts - 1)")
    ).otherwise(F.array(_partition_index("parts")))
    assignments = groups.withColumn("part", F.explode(partitions))
    return assignments.select(F.xxhash64("leader", "part").alias("tile"), "doc_id")


def _assign_cross_component_tiles(
    groups: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Assign a tile to every pair of partitions in a group, unless both belong to the group's largest component."""
    component_sizes = groups.groupBy("leader", "component_id").count()
    largest_id = F.expr("max(struct(count, component_id)).component_id AS main")
    largest_components = scratch.keep(component_sizes.groupBy("leader").agg(largest_id))
    flagged = lookup_join(groups, largest_components, ["leader"]).withColumn(
        "stray", F.expr("component_id != main")
    )
    partition_counts = flagged.groupBy("leader", "stray").agg(
        _partition_count().alias("parts")
    )
    layout = partition_counts.groupBy("leader").agg(
        F.expr("sum(if(stray, parts, 0)) AS strays"),
        F.expr("sum(if(stray, 0, parts)) AS mains"),
    )

    own_partition = F.when(F.col("stray"), _partition_index("strays")).otherwise(
        F.col("strays") + _partition_index("mains")
    )
    other_partitions = F.expr("explode(sequence(0L, strays + if(stray, mains, 0) - 1))")
    assignments = (
        lookup_join(flagged, scratch.keep(layout), ["leader"])
        .withColumn("own", own_partition)
        .withColumn("other", other_partitions)
    )
    return assignments.select(
        F.expr("xxhash64(leader, least(own, other), greatest(own, other)) AS tile"),
        "doc_id",
    )


def _select_rarest_shingles(
    texts: DataFrame, similarity: SimilaritySettings, scratch: ScratchSpace
) -> DataFrame:
    """Return a row per document and rare ``shingle``, keeping enough that any two matching documents share one."""

    def make_converter() -> Converter:
        return lambda batch: [
            similarity.shingles(text).view(np.int64) for text in batch
        ]

    shingle_sets = texts.withColumns(
        {
            "shingles": map_texts("text", make_converter, pa.list_(pa.int64())),
            "text": F.xxhash64("text"),
        }
    )
    shingle_sets = shingle_sets.withColumn(
        "n_shingles", F.size("shingles").cast("long")
    )
    exploded = scratch.keep(
        shingle_sets.withColumn("shingle", F.explode("shingles")).drop("shingles")
    )
    shared = lookup_join(
        exploded,
        scratch.keep(exploded.groupBy("shingle").count().filter("count > 1")),
        ["shingle"],
    )
    # Matching sets share at least n_shingles * percent / 100 shingles, so the rarest shared one has at least that rank.
    frequency_rank = F.row_number().over(
        Window.partitionBy("doc_id", "text").orderBy(F.desc("count"), "shingle")
    )
    is_rare = (
        frequency_rank.cast("long") * 100 >= F.col("n_shingles") * similarity.percent
    )
    return (
        shared.withColumn("rare", is_rare)
        .filter("rare")
        .select("doc_id", "component_id", "n_shingles", "shingle")
    )


def _find_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``doc_id`` in ``edges`` to its ``component_id``, the smallest id in its connected component."""
    labels = connected_components(edges)
    component_ids = scratch.keep(
        labels.groupBy("label").agg(F.min("node").alias("component_id"))
    )
    return scratch.keep(
        lookup_join(labels, component_ids, ["label"]).select(
            F.col("node").alias("doc_id"), "component_id"
        )
    )


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(broadcast_if_small(components), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _merge_cross_tile_components(
    split_groups: DataFrame,
    texts: DataFrame,
    components: DataFrame,
    similarity: SimilaritySettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Merge ``components`` that are connected by edges between different tiles of ``split_groups``."""
    multi_component_groups = _with_bucket_leader(
        _with_component_id(split_groups, components), "crew", "component_id", scratch
    )
    unresolved = scratch.keep(
        multi_component_groups.select("doc_id", "component_id").distinct()
    )
    if unresolved.isEmpty():
        return components
    members = scratch.keep(
        _select_rarest_shingles(
            texts.join(broadcast_if_small(unresolved), "doc_id"), similarity, scratch
        )
    )
    candidate_groups = _build_candidate_groups(
        members, "shingle", "component_id", scratch
    )
    edges = _verify_candidates(
        _assign_cross_component_tiles(candidate_groups, scratch), texts, similarity
    )
    return _find_components(
        scratch.keep(edges.union(components).filter("source != target").distinct()),
        scratch,
    )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row of ``docs``.

    A component is a set of documents connected transitively by near-duplicate matches. Its id is its smallest
    ``doc_id``, and that document is the one kept. Texts are compared in full, regardless of length.

    A text that is null or contains no words has no shingles and matches nothing. A row with a null id also matches
    nothing: it is kept, with a null ``component_id``. Rows that share an id are treated as one document, which matches
    anything that any of them matches. Only ``doc_id`` and ``text`` are read. Empty input produces an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with ScratchSpace() as scratch:
        sketches = scratch.keep(_compute_sketches(docs, similarity))
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        duplicates = _with_bucket_leader(
            valid_sketches.select("doc_id", "set_hash"), "set_hash", "doc_id", scratch
        )
        duplicates = scratch.keep(duplicates.filter("doc_id != leader"))
        representatives = valid_sketches.join(
            broadcast_if_small(duplicates), ["doc_id", "set_hash"], "left_anti"
        )

        members = representatives.select(
            "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
        )
        candidate_groups = _build_candidate_groups(members, "bucket", "doc_id", scratch)
        partition_counts = scratch.keep(
            candidate_groups.groupBy("leader").agg(_partition_count().alias("parts"))
        )
        candidate_ids = scratch.keep(candidate_groups.select("doc_id").distinct())
        texts = scratch.keep(
            docs.join(
                broadcast_if_small(candidate_ids), "doc_id", "left_semi"
            ).distinct()
        )

        candidate_groups = lookup_join(candidate_groups, partition_counts, ["leader"])
        edges = _verify_candidates(
            _assign_leader_tiles(candidate_groups), texts, similarity
        ).union(duplicates.select("doc_id", "leader"))
        components = _find_components(scratch.keep(edges), scratch)
        if not partition_counts.filter("parts > 1").isEmpty():
            split_groups = candidate_groups.filter("parts > 1").selectExpr(
                "leader AS crew", "doc_id"
            )
            components = _merge_cross_tile_components(
                split_groups, texts, components, similarity, scratch
            )

        groups = _with_component_id(sketches.select("doc_id", "n_shingles"), components)
        return materialize(groups.withColumn("kept", F.expr("doc_id <=> component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the original rows that :func:`find_near_duplicate_groups` keeps, deduplicated on id and text."""
    groups = (
        find_near_duplicate_groups(docs, similarity)
        .groupBy(F.col("doc_id").alias("key"), "kept")
        .count()
    )
    affected = materialize(groups.filter("key IS NOT NULL AND (NOT kept OR count > 1)"))
    rows = wrap_in_struct(docs, F.col("doc_id"))
    unaffected = rows.join(broadcast_if_small(affected), "key", "left_anti").select(
        "row.*"
    )
    if affected.filter("kept").isEmpty():
        return unaffected
    duplicate_id_rows = rows.join(
        broadcast_if_small(affected.filter("kept")), "key", "left_semi"
    ).select("row.*")
    return unaffected.union(duplicate_id_rows.dropDuplicates(["doc_id", "text"]))
