"""Find candidate duplicate text segments, so that only those need suffix sorting.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the minimum hash of the n-grams it
contains (Schleimer et al., "Winnowing", 2003). Identical windows have the same anchor, and adjacent windows usually
share one: such a run of windows is a *segment*. A segment whose anchor occurs nowhere else contains no duplicates.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    BATCH_BYTES,
    batch_by_size,
    ngram_hashes,
    mix64,
    iter_rows,
)

_WORD_BYTES = 8
MIN_WINDOW_BYTES = _WORD_BYTES
# Periodic text has the same anchor throughout, so runs are split after this many windows.
_MAX_WINDOWS = 64
# Target amount of text per bucket. Each bucket's anchors are compared in a single task.
_TEXT_BYTES_PER_BUCKET = 2**23
# There is about one segment per ten corpus bytes, so segments are shuffled as packed arrays of these fields.
_FIELDS = {
    "home": "<i4",
    "tag": "<u4",
    "doc_id": "<i8",
    "start": "<i4",
    "windows": "i1",
    "shared": "bool",
}


def _compute_window_anchors(text: bytes, window_bytes: int) -> np.ndarray:
    """Return the anchor of each window, using n-grams of about two thirds of the window length."""
    num_words = max(1, window_bytes * 2 // 3 // _WORD_BYTES)
    word_hashes = np.ndarray(
        len(text) - _WORD_BYTES + 1, "<u8", text, strides=(1,)
    ) * np.uint64(0xBF58476D1CE4E5B9)
    word_hashes ^= word_hashes >> 32
    min_hashes = ngram_hashes(word_hashes, num_words, _WORD_BYTES)
    span = 1
    ngrams_per_window = window_bytes - num_words * _WORD_BYTES + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    return min_hashes


def _iter_overlapping_chunks(
    rows: Iterable[tuple[int, bytes]], window_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield overlapping (doc_id, offset, bytes) chunks of bounded size, with each window in exactly one chunk."""
    for doc_id, text in rows:
        for offset in range(0, len(text) - window_bytes + 1, BATCH_BYTES):
            yield doc_id, offset, text[offset : offset + BATCH_BYTES + window_bytes - 1]


def _build_segments(
    chunks: list[tuple[int, int, bytes]], window_bytes: int, num_buckets: int
) -> dict[str, np.ndarray]:
    """Split chunks into segments, hashing each anchor to a bucket (``home``) and a fingerprint within it (``tag``)."""
    doc_ids, offsets, texts = zip(*chunks)
    chunk_ends = np.cumsum([len(text) for text in texts])
    chunk_starts = np.append(0, chunk_ends[:-1])
    window_stops = chunk_ends - window_bytes + 1
    anchors = _compute_window_anchors(b"".join(texts), window_bytes)

    is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    is_boundary[chunk_starts] = is_boundary[window_stops] = True
    boundaries = np.flatnonzero(is_boundary)
    for run in np.flatnonzero(np.diff(boundaries) > _MAX_WINDOWS):
        is_boundary[boundaries[run] : boundaries[run + 1] : _MAX_WINDOWS] = True
    boundaries = np.flatnonzero(is_boundary)

    chunk_indices = np.searchsorted(chunk_ends, boundaries[:-1], side="right")
    in_bounds = boundaries[:-1] < window_stops[chunk_indices]
    starts = boundaries[:-1][in_bounds]
    chunk_indices = chunk_indices[in_bounds]
    hashes = mix64(anchors[starts])
    return {
        "home": (hashes >> 32) % num_buckets,
        "tag": hashes & 0xFFFFFFFF,
        "doc_id": np.array(doc_ids)[chunk_indices],
        "start": starts + (np.array(offsets) - chunk_starts)[chunk_indices],
        "windows": np.diff(boundaries)[in_bounds],
    }


def _anchor_ids(segments: dict[str, np.ndarray]) -> np.ndarray:
    return segments["home"].astype(np.int64) << 32 | segments["tag"].astype(np.int64)


def _pack_by_bucket(
    segments: dict[str, np.ndarray], num_buckets: int
) -> pa.RecordBatch:
    """Pack a batch of segments into one row per destination bucket.

    Segments that share an anchor within the batch need no further comparison. One goes to the anchor's ``home``
    bucket so other batches can match it, and the rest are spread across buckets to avoid skew from common passages.
    """
    anchors = _anchor_ids(segments)
    order = np.argsort(anchors)
    match_positions = np.flatnonzero(np.diff(anchors[order]) == 0)
    dup_indices = order[match_positions + 1]
    is_shared = np.zeros(len(anchors), bool)
    is_shared[order[match_positions]] = is_shared[dup_indices] = True
    bucket = segments["home"].astype(np.min_scalar_type(num_buckets))
    bucket[dup_indices] = (
        mix64((segments["doc_id"][dup_indices] + dup_indices).astype(np.uint64))
        % num_buckets
    )

    order = np.argsort(bucket, kind="stable")
    bucket_ids, bucket_sizes = np.unique(bucket[order], return_counts=True)
    columns = {"bucket": pa.array(bucket_ids, pa.int32())}
    for name, values in (segments | {"shared": is_shared}).items():
        packed = values.astype(_FIELDS[name])[order]
        offsets = (np.append(0, np.cumsum(bucket_sizes)) * packed.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(bucket_ids), buffers)
    return pa.record_batch(columns)


def _filter_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Return the segments in a bucket whose anchor occurs more than once."""
    segments = {
        name: np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
        for name, dtype in _FIELDS.items()
    }
    segments["anchor"] = _anchor_ids(segments)
    _, inverse, anchor_counts = np.unique(
        segments["anchor"], return_inverse=True, return_counts=True
    )
    is_shared = segments["shared"] | (anchor_counts[inverse] > 1)
    return pa.table(
        {
            name: segments[name][is_shared]
            for name in ("doc_id", "start", "windows", "anchor")
        }
    )


def find_shared_segments(
    texts: DataFrame, total_bytes: int, window_bytes: int
) -> DataFrame:
    """Return the locations (``places``) of segments with a shared anchor, grouped by ``doc_id``."""
    num_buckets = max(1, math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET))

    def pack_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in batch_by_size(
            _iter_overlapping_chunks(iter_rows(batches), window_bytes),
            size=lambda chunk: len(chunk[2]),
        ):
            yield _pack_by_bucket(
                _build_segments(chunks, window_bytes, num_buckets), num_buckets
            )

    schema = ", ".join(["bucket int", *(f"{name} binary" for name in _FIELDS)])
    packed = texts.select("doc_id", "text").mapInArrow(pack_anchors, schema)
    shared = packed.groupBy("bucket").applyInArrow(
        _filter_shared_anchors, "doc_id long, start int, windows byte, anchor long"
    )
    return shared.groupBy("doc_id").agg(
        F.expr("collect_list(struct(start, windows, anchor)) AS places")
    )


def extract_segments(
    texts: DataFrame, locations: DataFrame, window_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``start``, ``anchor`` and the segment bytes (``piece``) for each location."""

    def slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.RecordBatch.from_struct_array(batch["places"].flatten())
            spans = spans.append_column("row", batch["places"].value_parent_indices())
            # Sorting puts overlapping segments next to each other, so the output compresses well.
            spans, docs = (
                spans.sort_by([("row", "ascending"), ("start", "ascending")]),
                batch["text"].to_pylist(),
            )
            for offset in range(0, len(spans), BATCH_BYTES // _WORD_BYTES):
                chunk = spans.slice(offset, BATCH_BYTES // _WORD_BYTES)
                bounds = zip(
                    *(
                        chunk[name].to_numpy().tolist()
                        for name in ("row", "start", "windows")
                    )
                )
                segments = [
                    docs[row][start : start + windows + window_bytes - 1]
                    for row, start, windows in bounds
                ]
                keys = {
                    name: batch[name].take(chunk["row"])
                    for name in ("doc_id", "text_hash")
                }
                yield pa.record_batch(
                    keys
                    | {
                        "start": chunk["start"],
                        "anchor": chunk["anchor"],
                        "piece": segments,
                    }
                )

    schema = "doc_id long, text_hash long, start int, anchor long, piece binary"
    # Texts with the same doc_id are also sliced at each other's offsets. This only adds valid or truncated segments.
    return (
        texts.join(locations, "doc_id")
        .mapInArrow(slice_segments, schema)
        .filter(F.length("piece") >= window_bytes)
    )
