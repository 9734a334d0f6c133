"""Shared helpers for the operators' Python tasks: size-bounded batching, text normalization and array utilities."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

BATCH_BYTES = 2**19
# Fixed per-row overhead, so that a batch of empty texts is bounded too.
_ROW_BYTES = 64
# Matches any run of non-word characters other than a single space.
_SEPARATOR_PATTERN = re.compile(r"\W(?:\W+|(?<! ))")

Converter = Callable[[list[bytes]], Sequence]


def to_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def decode(text: bytes) -> str:
    """Decode UTF-8, substituting replacement characters for invalid bytes."""
    return text.decode("utf-8", "replace")


def batch_by_size[T](
    items: Iterable[T], size: Callable[[T], int] = len, limit: int = BATCH_BYTES
) -> Iterator[list[T]]:
    """Yield ``items`` in order, in batches of up to ``limit`` bytes. An oversized item gets its own batch."""
    batch, batch_bytes = [], 0
    for item in items:
        item_bytes = size(item) + _ROW_BYTES
        if batch and batch_bytes + item_bytes > limit:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(item)
        batch_bytes += item_bytes
    if batch:
        yield batch


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Lazily yield the rows of Arrow batches as tuples of Python values."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def map_texts(
    text: Column | str, converter_factory: Callable[[], Converter], dtype: pa.DataType
) -> Column:
    """Apply an Arrow UDF to a text column. Each task creates one converter and calls it on size-bounded batches."""

    def convert_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = None
        for column in columns:
            convert = convert or converter_factory()
            batches = batch_by_size(value.as_py() for value in column)
            yield pa.chunked_array(
                [pa.array(convert(texts), dtype) for texts in batches], dtype
            ).combine_chunks()

    # Mark the UDF nondeterministic so Catalyst doesn't inline it into a filter on its result and evaluate it twice.
    return F.arrow_udf(convert_texts, from_arrow_type(dtype)).asNondeterministic()(
        to_utf8(text)
    )


def normalize_text(text: str) -> str:
    """Return the case-folded words of ``text``, separated by single spaces."""
    chunks = (
        _SEPARATOR_PATTERN.sub(" ", text[i : i + BATCH_BYTES].casefold())
        for i in range(0, len(text), BATCH_BYTES)
    )
    normalized = "".join(chunks).strip()
    return (
        normalized
        if len(text) <= BATCH_BYTES
        else _SEPARATOR_PATTERN.sub(" ", normalized)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + length - 1`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(values: np.ndarray, length: int, stride: int = 1) -> np.ndarray:
    """Return a polynomial hash of each n-gram of ``length`` values ``stride`` apart, in the input's unsigned dtype."""
    count = max(0, len(values) - (length - 1) * stride)
    base = np.uint64(0x9E3779B97F4A7C15).astype(values.dtype)
    hashes = values[:count] * base
    for offset in range(stride, length * stride, stride):
        hashes += values[offset : offset + count]
        hashes *= base
    return hashes
