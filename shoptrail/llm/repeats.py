"""Remove substrings that also occur in an earlier document, using suffix sorting with prefix doubling.

A suffix array over the whole corpus would sort every byte several times, so three lossless reductions run first:
exact duplicate documents are handled separately, segments that :mod:`anchors` proves unique are filtered out, and
identical segments are deduplicated, recording the first document that contains each. Identical windows share an
anchor, so the remaining suffixes are partitioned by anchor and no doubling step needs another shuffle.
"""

import math
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm import anchors
from shoptrail.llm.batches import to_utf8
from shoptrail.llm.rows import wrap_in_struct, document_key
from shoptrail.operators.intervals import with_run_number
from shoptrail.operators.skew import Salt, broadcast_if_small, lookup_join, stored_bytes
from shoptrail.workspace import ScratchSpace, materialize

# Prefixes of up to this many bytes are used directly as their initial rank.
_SEED_BYTES = 16
# Target size of the materialized segments per suffix-sorting task, in bytes.
_SORT_BYTES = 2**21
# An anchor with more distinct segments than this is a hot key and is split across tasks.
# This happens, for example, at the boundary of a passage that many documents quote.
HOT_ANCHOR_SEGMENTS = 1000


def _prefix_lengths(window_bytes: int) -> list[int]:
    """Return prefix lengths from the seed size to the window size, at most doubling each step, e.g. 13, 25, 50."""
    lengths = [window_bytes]
    while len(lengths) < 2 or lengths[-1] > _SEED_BYTES:
        lengths.append(math.ceil(lengths[-1] / 2))
    return lengths[::-1]


def _contributes_to_window(steps: list[int]) -> Column:
    """Return whether the remaining ``steps`` need the rank at ``position`` to rank any window."""
    offsets = {0}
    for step in steps:
        offsets |= {offset + step for offset in offsets}
    return F.expr(
        " OR ".join(
            f"position - {offset} BETWEEN 0 AND last_window"
            for offset in sorted(offsets)
        )
    )


def _rerank(suffixes: DataFrame) -> DataFrame:
    """Re-rank suffixes by (``rank``, ``ahead``) and drop those whose rank no other document shares."""
    rank_window = Window.partitionBy("anchor").orderBy("rank", "ahead")
    tie_window = rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    ranked = suffixes.withColumns(
        {
            "rank": F.dense_rank().over(rank_window),
            "earliest": F.min("first_doc").over(tie_window),
            "latest": F.max("first_doc").over(tie_window),
        }
    )
    return ranked.filter("earliest < latest").drop("ahead", "latest")


def _with_rank_ahead(suffixes: DataFrame, step: int) -> DataFrame:
    """Add ``ahead``, the rank of the suffix ``step`` bytes later in the segment. Drop rows where it was pruned."""
    stride_window = Window.partitionBy("anchor").orderBy(
        "piece_hash", "lane", "position"
    )
    lead_cols = {
        f"next_{name}": F.lead(name).over(stride_window)
        for name in ("rank", "piece_hash", "position")
    }
    paired = suffixes.withColumn("lane", F.col("position") % step).withColumns(
        lead_cols
    )
    paired = paired.filter(
        f"next_piece_hash = piece_hash AND next_position = position + {step}"
    )
    return paired.select(*suffixes.columns, F.col("next_rank").alias("ahead"))


def _find_repeats_by_sorting(segments: DataFrame, window_bytes: int) -> DataFrame:
    """Find duplicate windows by prefix doubling, returning the ``position`` and ``earliest`` document of each.

    Given ranks for prefixes of one length, the ranks at a position and at a later offset together order the prefixes
    extended by that offset. A unique suffix stays unique, as does any earlier suffix that is paired with it.
    """
    lengths = _prefix_lengths(window_bytes)
    seed_bytes = lengths[0]
    steps = [longer - shorter for shorter, longer in pairwise(lengths)]
    num_partitions = max(
        segments.sparkSession.sparkContext.defaultParallelism,
        stored_bytes(segments) // _SORT_BYTES,
    )
    suffixes = (
        segments.repartition(num_partitions, "anchor")
        # Skip anchors with a single segment, since their suffixes are already unique.
        .withColumn("rivals", F.count("*").over(Window.partitionBy("anchor")))
        .filter("rivals > 1")
        .withColumn("last_window", F.length("piece") - window_bytes)
        .withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.length("piece") - lengths[1]))
        )
        # Cast to string: strings also compare bytewise but, unlike binary values, are not copied first.
        .withColumn(
            "rank",
            F.substring("piece", F.col("position") + 1, seed_bytes).cast("string"),
        )
        .withColumn(
            "ahead",
            F.substring("piece", F.col("position") + (1 + steps[0]), seed_bytes).cast(
                "string"
            ),
        )
        .drop("piece", "rivals")
    )
    for i, step in enumerate(steps):
        if i:
            suffixes = _with_rank_ahead(suffixes.drop("earliest"), step)
        suffixes = _rerank(suffixes.filter(_contributes_to_window(steps[i + 1 :])))
    return suffixes


def _find_repeats_by_grouping(
    segments: DataFrame, window_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Find duplicate windows by grouping on their content, for hot anchors too large to sort in one task."""
    windows = segments.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.length("piece") - window_bytes))
    )
    windows = windows.withColumn(
        "piece", F.substring("piece", F.col("position") + 1, window_bytes)
    )
    grouped = windows.groupBy("piece").agg(
        F.min("first_doc").alias("earliest"), F.max("first_doc").alias("latest")
    )
    return lookup_join(
        windows,
        scratch.keep(grouped.filter("earliest < latest").drop("latest")),
        ["piece"],
    )


def _find_segment_repeats(
    segments: DataFrame, window_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the byte ranges [``seen_from``, ``seen_to``) of each distinct segment that occur in an earlier document.

    That document, ``earliest``, precedes the segment's first document. Positions are bucketed by ``stretch``, which
    is narrow enough that all windows in a bucket overlap and merge into one range.
    """
    hot_keys = scratch.keep(
        segments.groupBy("anchor").count().filter(F.col("count") > HOT_ANCHOR_SEGMENTS)
    )
    windows = _find_repeats_by_sorting(
        lookup_join(segments, hot_keys, ["anchor"], "left_anti"), window_bytes
    )
    if not hot_keys.isEmpty():
        hot_windows = _find_repeats_by_grouping(
            lookup_join(segments, hot_keys, ["anchor"], "left_semi"),
            window_bytes,
            scratch,
        )
        windows = windows.unionByName(hot_windows, allowMissingColumns=True)
    bucket = F.expr(f"position div {window_bytes} AS stretch")
    repeats = windows.filter("earliest < first_doc").groupBy(
        "anchor", "piece_hash", bucket
    )
    return repeats.agg(
        F.min("earliest").alias("earliest"),
        F.min("position").alias("seen_from"),
        (F.max("position") + window_bytes).alias("seen_to"),
    ).drop("stretch")


def _find_repeated_ranges(
    texts: DataFrame, total_bytes: int, window_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return possibly overlapping ranges [``start``, ``end``) of repeated text per ``doc_id`` and ``text_hash``."""
    locations = scratch.keep(
        anchors.find_shared_segments(texts, total_bytes, window_bytes)
    )
    segments = scratch.keep(
        anchors.extract_segments(texts, locations, window_bytes).withColumn(
            "piece_hash", F.xxhash64("piece")
        )
    )
    scratch.release(locations)
    doc_bounds = F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    deduped = segments.groupBy("anchor", "piece").agg(*doc_bounds)
    deduped = scratch.keep(deduped.withColumn("piece_hash", F.xxhash64("piece")))

    join_keys = ["anchor", "piece_hash"]
    full_matches = deduped.filter("first_doc < last_doc").select(
        *join_keys, "first_doc", F.lit(0), F.length("piece")
    )
    matches = scratch.keep(
        _find_segment_repeats(deduped.drop("last_doc"), window_bytes, scratch).union(
            full_matches
        )
    )
    scratch.release(deduped)
    # Both sides of the join scale with the corpus, so neither is ever broadcast.
    salt = Salt(segments, join_keys)
    repeated = (
        salt.scatter(segments.drop("piece"))
        .join(salt.replicate(matches), salt.keys)
        .filter("doc_id > earliest")
    )
    return repeated.selectExpr(
        "doc_id", "text_hash", "start + seen_from AS start", "start + seen_to AS end"
    )


def _find_removal_spans(docs: DataFrame, window_bytes: int) -> DataFrame:
    """Materialize the sorted, maximal ``spans`` to remove for each document ``key`` that has repeated text."""
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), to_utf8("text").alias("text")
    )
    texts = texts.filter(F.length("text") >= window_bytes).withColumn(
        "text_hash", F.xxhash64("text")
    )
    content_keys = ["text_hash", "second_hash", "end"]
    with ScratchSpace() as scratch:
        digests = texts.selectExpr(
            "doc_id",
            "text_hash",
            "xxhash64(1, text) AS second_hash",
            "length(text) AS end",
        )
        stored_digests = scratch.keep(digests)
        originals = stored_digests.groupBy(*content_keys).agg(
            F.min("doc_id").alias("original"), F.count("*").alias("holders")
        )
        duplicates = lookup_join(
            stored_digests, scratch.keep(originals.filter("holders > 1")), content_keys
        ).filter("doc_id > original")
        duplicates = scratch.keep(
            duplicates.selectExpr("doc_id", "text_hash", "0 AS start", "end")
        )

        deduped = texts.join(
            broadcast_if_small(duplicates), ["doc_id", "text_hash"], "left_anti"
        )
        total_bytes = stored_digests.agg(F.sum("end")).first()[0] or 0
        ranges = duplicates.union(
            _find_repeated_ranges(deduped, total_bytes, window_bytes, scratch)
        )

        runs = with_run_number(
            ranges, ["doc_id", "text_hash"], "start", "end", max_gap=0
        )
        span = F.expr("struct(min(start) AS start, max(end) AS end) AS span")
        merged = runs.groupBy("doc_id", "text_hash", "run").agg(span)
        doc_spans = merged.groupBy("doc_id", "text_hash").agg(
            F.sort_array(F.collect_list("span")).alias("spans")
        )
        return materialize(
            doc_spans.select(F.struct("doc_id", "text_hash").alias("key"), "spans")
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_spans(text: bytes, doc_spans: list[dict[str, int]]) -> bytes:
        starts = [0, *(span["end"] for span in doc_spans)]
        ends = [*(span["start"] for span in doc_spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    return pa.array(
        (
            strip_spans(text.as_py(), doc_spans.as_py())
            for text, doc_spans in zip(texts, spans)
        ),
        pa.binary(),
    )


def remove_repeats(docs: DataFrame, window_bytes: int = 50) -> DataFrame:
    """Add ``spans``, the byte ranges [``start``, ``end``) that repeat earlier text, and ``kept``, the remaining bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``window_bytes`` that also occurs in a document
    with a smaller ``doc_id``. Matches are evaluated on the original input and never cross documents, and spans are
    maximal. A span boundary may split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty. Texts are searched in full regardless of length, and those shorter than a window
    are unchanged. Repeats within a document or between rows with the same id are retained, so duplicate rows get the
    same result. Rows with a null id are excluded from matching. Existing ``spans`` and ``kept`` columns are replaced.
    Empty input returns an empty result.
    """
    if window_bytes < anchors.MIN_WINDOW_BYTES:
        raise ValueError(
            f"a window must have at least {anchors.MIN_WINDOW_BYTES} bytes"
        )
    spans = broadcast_if_small(_find_removal_spans(docs, window_bytes))
    joined = wrap_in_struct(docs, document_key(), "spans", "kept").join(
        spans, "key", "left"
    )
    annotated = joined.select("row.*", F.coalesce("spans", F.array()).alias("spans"))
    return annotated.withColumn(
        "kept", F.arrow_udf(_remove_spans, "binary")(to_utf8("text"), "spans")
    )
