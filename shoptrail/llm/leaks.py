"""Benchmark decontamination using the q-gram lemma (Rasmussen, Stoye and Myers, "Efficient q-gram filters", 2006).

A passage of m characters that matches a text with at most k edits shares at least m + 1 - q (k + 1) of its q-grams
with it, on k + 1 adjacent diagonals. The q-grams shared with a whole item are therefore counted in overlapping bands
of diagonals, and only bands that reach this threshold are aligned. The alignment is local: a passage may start and end
anywhere in the item. The filter has no false negatives, and the alignment has no false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    BATCH_BYTES,
    batch_by_size,
    decode,
    normalize_text,
    ngram_hashes,
    map_texts,
    concat_ranges,
    to_utf8,
)
from shoptrail.llm.rows import wrap_in_struct, document_key
from shoptrail.operators.skew import broadcast_if_small, lookup_join
from shoptrail.workspace import ScratchSpace, materialize

# A text with more q-gram hits than this is split in half and searched recursively, to bound task memory.
_HITS_AT_ONCE = 2**20
_SEEDS_PER_BATCH = 4096
_PREFILTER_BITS = 22
# These characters never occur in normalized text.
_TEXT_SENTINEL = "\0"
_ITEM_SENTINEL = "\1"


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds, measured on normalized text: case, punctuation and spacing are ignored.

    A passage is any substring of an item with at least ``passage_chars`` characters or ``passage_words`` whole
    words, or else the whole item. A document leaks the item if it contains a passage with edits to at most
    ``edit_percent`` of its characters. Passages shorter than ``min_chars`` are ignored because they match by chance.

    A leak reports the edit distance of its best passage: among those of up to ``deciding_chars``, the one with the
    most unused edit budget, with ties going to fewer edits. An edit is thus counted if enough text matches beyond it.
    """

    passage_chars: int = 70
    passage_words: int = 13
    edit_percent: int = 8
    min_chars: int = 30
    gram_chars: int = 9

    def __post_init__(self) -> None:
        if not 0 < self.min_chars <= self.passage_chars or self.passage_words < 1:
            raise ValueError(
                "lengths must be positive, and min_chars at most passage_chars"
            )
        if (
            self.shared_grams(np.arange(self.min_chars, self.deciding_chars + 1)).min()
            < 1
        ):
            raise ValueError(
                "so many edits can destroy every q-gram of a passage; lower gram_chars"
            )

    @property
    def deciding_chars(self) -> int:
        """Maximum passage length to align: if a longer passage matches, one of its halves is a matching passage too."""
        return 2 * self.passage_chars - 1

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray | int:
        return length * self.edit_percent // 100

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return, per passage length, the minimum number of q-grams left intact by edits within the budget."""
        return lengths + 1 - self.gram_chars * (self.edit_budget(lengths) + 1)

    def shortest_passages(self, item: str) -> np.ndarray:
        """Return the minimum passage length for each end offset from 0 to the length of a normalized item.

        The length exceeds the offset where no passage fits.
        """
        ends = np.arange(len(item) + 1)
        space_offsets = np.flatnonzero(_to_code_points(f" {item} ") == ord(" "))
        first_word = (
            np.searchsorted(space_offsets[1:] - 1, ends, side="right")
            - self.passage_words
        )
        lengths = np.where(
            first_word >= 0,
            ends - space_offsets.take(first_word, mode="clip"),
            len(item),
        )
        return lengths.clip(self.min_chars, self.passage_chars)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class PassageIndex:
    """A q-gram index for approximate passage search, built on a block of normalized items of at least ``min_chars``."""

    def __init__(self, items: list[str], rule: LeakRule):
        self._rule = rule
        lengths = np.array([len(item) for item in items])
        self._chars = _to_code_points(_ITEM_SENTINEL.join(["", *items, ""]))
        self._item_ends = np.cumsum(lengths + 1)
        self._item_starts = self._item_ends - lengths
        # The diagonals of a match fall within two adjacent cells of this width, which together form a band.
        self._cell = rule.edit_budget(rule.deciding_chars) + 1
        self._reach = rule.deciding_chars + self._cell

        self._shortest = np.concatenate(
            [[rule.passage_chars], *map(rule.shortest_passages, items)]
        )
        # The lemma's threshold is not monotonic in length, so each item uses the minimum over all its passages.
        thresholds = np.minimum.accumulate(
            rule.shared_grams(np.arange(rule.deciding_chars, -1, -1))
        )[::-1]
        self._demanded = thresholds[
            np.minimum.reduceat(self._shortest, self._item_starts)
        ]

        item_offsets = concat_ranges(self._item_starts, lengths - rule.gram_chars + 1)
        hashes = ngram_hashes(self._chars, rule.gram_chars)[item_offsets]
        self._places = item_offsets[np.argsort(hashes)]
        self._items = np.searchsorted(self._item_ends, self._places)
        self._grams, self._counts = np.unique(hashes, return_counts=True)
        self._starts = np.cumsum(self._counts) - self._counts
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[self._grams >> (32 - _PREFILTER_BITS)] = True

    def search(self, texts: list[str]) -> dict[tuple[int, int], int]:
        """Search normalized texts and map each leak's (text index, item index) to its best passage's edit distance."""
        # No alignment within the edit budget can span this separator between two texts.
        separator = _TEXT_SENTINEL * self._cell
        text_ends = np.cumsum([len(text) + len(separator) for text in texts])
        min_costs: dict[tuple[int, int], int] = {}
        for items, text_offsets, costs in self._matches(separator.join(texts), 0):
            rows = np.searchsorted(text_ends, text_offsets, side="right")
            for row, item, cost in np.unique(
                np.column_stack([rows, items, costs]), axis=0
            ).tolist():
                min_costs[row, item] = min(cost, min_costs.get((row, item), cost))
        return {pair: cost % self._cell for pair, cost in min_costs.items()}

    def _matches(
        self, text: str, offset: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the item indices, text offsets and costs of the matches in ``text``, which starts at ``offset``."""
        max_span = self._reach
        if len(text) <= max(2 * BATCH_BYTES, 4 * max_span):
            chars = _to_code_points(
                _TEXT_SENTINEL * max_span + text + _TEXT_SENTINEL * max_span
            )
            text_offsets, gram_ids = self._known_grams(chars[max_span:-max_span])
            if (
                self._counts[gram_ids].sum() <= _HITS_AT_ONCE
                or len(text) <= 4 * max_span
            ):
                seeds = self._seeds(chars, text_offsets + max_span, gram_ids)
                for start in range(0, len(seeds), _SEEDS_PER_BATCH):
                    items, match_offsets, costs = self._align(
                        chars, *seeds[start : start + _SEEDS_PER_BATCH].T
                    )
                    yield items, match_offsets - max_span + offset, costs
                return
        middle = len(text) // 2
        yield from self._matches(text[: middle + max_span], offset)
        yield from self._matches(text[middle:], offset + middle)

    def _known_grams(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text offsets and ids of q-grams found in the index. A hash collision only adds a candidate hit."""
        hashes = ngram_hashes(chars, self._rule.gram_chars)
        text_offsets = np.flatnonzero(
            self._sieve.take(hashes >> (32 - _PREFILTER_BITS))
        )
        gram_ids = np.searchsorted(self._grams, hashes[text_offsets]) % len(self._grams)
        is_indexed = self._grams[gram_ids] == hashes[text_offsets]
        return text_offsets[is_indexed], gram_ids[is_indexed]

    def _seeds(
        self, chars: np.ndarray, text_offsets: np.ndarray, gram_ids: np.ndarray
    ) -> np.ndarray:
        """Return alignment seeds as rows of (item index, item offset, text offset).

        A seed is the start of a run of shared q-grams in a band that meets the lemma's threshold. Extending any one
        run recovers the whole match, so only runs in the lower cell of a band are needed.
        """
        hits = concat_ranges(self._starts[gram_ids], self._counts[gram_ids])
        items = self._items[hits]
        item_offsets = self._places[hits]
        text_offsets = np.repeat(text_offsets, self._counts[gram_ids])
        cells = (
            items << 32 | (text_offsets - item_offsets + len(self._chars)) // self._cell
        )
        bands, hit_counts = np.unique(cells, return_counts=True)
        hit_counts[:-1] += hit_counts[1:] * (np.diff(bands) == 1)
        run_starts = np.flatnonzero(
            chars[text_offsets - 1] != self._chars[item_offsets - 1]
        )
        run_starts = run_starts[
            np.isin(cells[run_starts], bands[hit_counts >= self._demanded[bands >> 32]])
        ]
        return np.column_stack(
            [items[run_starts], item_offsets[run_starts], text_offsets[run_starts]]
        )

    def _align(
        self,
        chars: np.ndarray,
        items: np.ndarray,
        item_offsets: np.ndarray,
        text_offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, text offset and minimum cost of each seed inside a matching passage.

        Tries every split of the edits between the two sides of a seed, using the longest extension for each.
        The cost ranks passages from best to worst, and the cost modulo the cell width is the edit distance.
        """
        left = self._extend(
            chars,
            item_offsets - 1,
            text_offsets - 1,
            item_offsets - self._item_starts[items],
            -1,
        )
        right = self._extend(
            chars, item_offsets, text_offsets, self._item_ends[items] - item_offsets, 1
        )
        lengths = np.minimum(left[:, None] + right, self._rule.deciding_chars)
        edits = np.add.outer(np.arange(self._cell), np.arange(self._cell))[:, :, None]
        slack = lengths * self._rule.edit_percent - 100 * edits
        is_match = (lengths >= self._shortest[item_offsets + right]) & (slack >= 0)
        costs = np.where(is_match, edits - slack * self._cell, self._cell).min(
            axis=(0, 1)
        )
        has_match = costs < self._cell
        return items[has_match], text_offsets[has_match], costs[has_match]

    def _extend(
        self,
        chars: np.ndarray,
        item_offsets: np.ndarray,
        text_offsets: np.ndarray,
        limits: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Return, per edit count and seed, how many of the item's next ``limits`` characters align with the text.

        Uses Ukkonen's banded alignment: each edit widens the band by one diagonal on either side, and each diagonal
        keeps only its furthest-reaching point.
        """
        limits = np.minimum(limits, self._rule.deciding_chars)
        frontier = np.zeros((1, len(item_offsets)), np.int64)
        max_lengths = []
        for edits in range(self._cell):
            shifted = text_offsets + direction * np.arange(-edits, edits + 1)[:, None]
            is_match = (
                self._chars[item_offsets + direction * frontier]
                == chars[shifted + direction * frontier]
            )
            diags, seeds = np.nonzero(is_match & (frontier < limits))
            while len(seeds):
                frontier[diags, seeds] = lengths = frontier[diags, seeds] + 1
                is_match = (
                    self._chars[item_offsets[seeds] + direction * lengths]
                    == chars[shifted[diags, seeds] + direction * lengths]
                )
                is_active = is_match & (lengths < limits[seeds])
                diags, seeds = diags[is_active], seeds[is_active]
            max_lengths.append(frontier.max(axis=0))
            next_frontier = np.zeros((len(frontier) + 2, len(item_offsets)), np.int64)
            next_frontier[:-2] = frontier + 1
            np.maximum(next_frontier[1:-1], frontier + 1, out=next_frontier[1:-1])
            np.maximum(next_frontier[2:], frontier, out=next_frontier[2:])
            frontier = np.minimum(next_frontier, limits)
        return np.array(max_lengths)


def _scan(texts: DataFrame, items: list[str], rule: LeakRule) -> DataFrame:
    """Search the ``text`` column for the normalized ``items``; return each leak's ``key``, ``item`` and ``edits``."""

    def find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            index, row_offset = index or PassageIndex(items, rule), 0
            for chunk in batch_by_size(text.as_py() for text in batch["text"]):
                if matches := index.search(
                    [normalize_text(decode(text)) for text in chunk]
                ):
                    keys = batch["key"].take([row_offset + row for row, _ in matches])
                    matched_items = [items[item] for _, item in matches]
                    edits = pa.array(matches.values(), pa.int32())
                    yield pa.record_batch(
                        {"key": keys, "item": matched_items, "edits": edits}
                    )
                row_offset += len(chunk)

    schema = texts.selectExpr(
        "key", "string(NULL) AS item", "int(NULL) AS edits"
    ).schema
    return texts.mapInArrow(find_passages, schema)


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule, block_passages: int
) -> DataFrame:
    """Materialize the ``leaks`` array for each document ``key`` with at least one leak."""

    def normalize_items(items: list[bytes]) -> list[str]:
        return [normalize_text(decode(item)) for item in items]

    texts = docs.select(document_key(), to_utf8("text").alias("text"))
    with ScratchSpace() as scratch:
        normalized = benchmark.select(
            "item_id",
            map_texts("text", lambda: normalize_items, pa.string()).alias("item"),
        )
        item_lookup = scratch.keep(
            normalized.filter(F.length("item") >= rule.min_chars).distinct()
        )
        items = item_lookup.select("item").distinct()
        (total_chars,) = items.selectExpr("coalesce(sum(length(item)), 0)").first()
        num_blocks = math.ceil(total_chars / (block_passages * rule.passage_chars))
        block_results = [
            texts.selectExpr("key", "'' AS item", "0 AS edits").filter("false")
        ]
        for block in range(num_blocks):
            if rows := items.filter(
                F.pmod(F.xxhash64("item"), F.lit(num_blocks)) == block
            ).collect():
                block_results.append(
                    scratch.keep(_scan(texts, [row.item for row in rows], rule))
                )
        matches = lookup_join(
            reduce(DataFrame.union, block_results), item_lookup, ["item"]
        )
        best_matches = matches.groupBy("key", "item_id").agg(
            F.min("edits").alias("edits")
        )
        leaks_expr = F.expr("sort_array(collect_list(struct(item_id, edits))) AS leaks")
        return materialize(best_matches.groupBy("key").agg(leaks_expr))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_passages: int = 20_000,
) -> DataFrame:
    """Add a ``leaks`` column listing each leaked ``item_id`` of ``benchmark`` and the ``edits`` of its best passage.

    The documents are scanned without a shuffle, once per block of distinct items. A block contains about
    ``block_passages * passage_chars`` characters, and only one block is sent to the tasks at a time.

    Texts are never truncated. Null or empty texts and items never match, nor does an empty benchmark; documents
    without a match get an empty array. Ids may be null or duplicated, and duplicate rows get the same result.
    Identical items are all listed, by id. An existing ``leaks`` column is replaced, and empty input gives empty output.
    """
    leaks = broadcast_if_small(_compute_leaks(docs, benchmark, rule, block_passages))
    joined = wrap_in_struct(docs, document_key(), "leaks").join(leaks, "key", "left")
    return joined.select("row.*", F.coalesce("leaks", F.array()).alias("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_passages: int = 20_000,
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_leaks` finds a leak, leaving the rest unchanged."""
    contaminated_keys = broadcast_if_small(
        _compute_leaks(docs, benchmark, rule, block_passages).select("key")
    )
    return (
        wrap_in_struct(docs, document_key())
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )
