"""Language identification by cross-parsing (Ziv and Merhav, "A measure of relative entropy", 1993).

A text is greedily split into the longest phrases that occur in a language's sample. The phrase count times the
logarithm of the sample length estimates the encoding cost in bits. The language with the lowest cost is predicted.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import Converter, decode, normalize_text, map_texts
from shoptrail.llm.rows import sample_excerpt, count_labels, sample_per_label

UNDETERMINED = "und"
# Texts are split into lanes of this many bytes, and parsing is vectorized across a batch's lanes. Phrases cannot
# span lanes, which adds at most one phrase per lane for each language.
LANE_BYTES = 256
_LANES_PER_BATCH = 8192
_PADDING = b"\0"
_EXCERPT_BYTES = 4096
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def _normalize_letters(text: bytes) -> bytes:
    """Normalize ``text`` and remove digits and underscores. Return empty bytes if it has no letters."""
    decoded = decode(text)
    if not any(map(str.isalpha, decoded)):
        return b""
    return f" {normalize_text(decoded)} ".encode().translate(None, b"0123456789_")


def build_suffix_automaton(sample: bytes) -> np.ndarray:
    """Build the suffix automaton of ``sample`` as (source, byte, target) transitions, with initial state 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_len, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_len.append(max_len[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][byte]
        if max_len[target] > max_len[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_len.append(max_len[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


class CrossParser:
    """A suffix automaton stored as a dense transition table, where a failed transition starts the next phrase.

    Each entry is twice the offset of the next state's row, plus 1 if the byte starts a phrase. Column 0 is for
    padding and column 1 for bytes absent from the sample. The last row is a state from which no match can extend.
    """

    def __init__(self, automaton: np.ndarray):
        sources, symbols, targets = automaton.T
        alphabet = np.unique(symbols)
        self._columns = np.ones(256, np.uint8)
        self._columns[_PADDING[0]] = 0
        self._columns[alphabet] = np.arange(len(alphabet)) + 2
        num_states = targets.max(initial=0) + 2
        width = len(alphabet) + 2
        self._stuck = (num_states - 1) * width

        fallback_row = np.full(width, 2 * self._stuck + 1, np.int32)
        fallback_row[self._columns[symbols[sources == 0]]] = (
            2 * width * targets[sources == 0] + 1
        )
        fallback_row[0] = 2 * self._stuck
        self._table = np.tile(fallback_row, num_states)
        self._table[sources * width + self._columns[symbols]] = 2 * width * targets

    def phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each row of bytes."""
        counts = np.zeros(len(lanes), np.int32)
        for start in range(0, len(lanes), _LANES_PER_BATCH):
            batch_slice = slice(start, start + _LANES_PER_BATCH)
            batch_counts = counts[batch_slice]
            row_offsets = np.full(len(batch_counts), self._stuck, np.int32)
            for columns in self._columns.take(lanes[batch_slice].T):
                entries = self._table.take(row_offsets + columns)
                batch_counts += entries & 1
                row_offsets = entries >> 1
        return counts


@dataclass(frozen=True)
class LanguageModel:
    """A language's name, the length of its sample, and the sample's suffix automaton."""

    name: str
    sample_bytes: int
    automaton: np.ndarray


def train_language_models(
    docs: DataFrame, sample_bytes: int = 2**16, total_bytes: int = 2**19
) -> list[LanguageModel]:
    """Train a model for each non-null ``lang`` in ``docs`` that has at least one ``text`` containing a letter.

    Samples are capped at ``sample_bytes`` per language and ``total_bytes`` overall; a task needs about 300 bytes of
    memory per sample byte. Documents are sampled by hash and interleaved, so no long document dominates a sample.
    """
    labelled = docs.filter(F.col("text").rlike(r"\p{L}"))
    labelled = labelled.select(
        F.col("lang").alias("label"),
        sample_excerpt("text", _EXCERPT_BYTES).alias("text"),
    )
    counts = count_labels(labelled)
    quota = min(sample_bytes, total_bytes // max(counts.count(), 1))
    if not quota:
        raise ValueError(
            f"there are more languages than the {total_bytes} bytes allowed for their samples"
        )

    excerpts = defaultdict(list)
    sampled_docs = sample_per_label(
        labelled, counts, math.ceil(quota / LANE_BYTES)
    ).select("label", "place", "text")
    for name, _, text in sorted(sampled_docs.collect()):
        excerpts[name].append(_normalize_letters(bytes(text)))

    models = []
    for name, texts in excerpts.items():
        offsets = range(0, max(map(len, texts)), LANE_BYTES)
        if sample := b"".join(
            text[offset : offset + LANE_BYTES] for offset in offsets for text in texts
        )[:quota]:
            models.append(
                LanguageModel(name, len(sample), build_suffix_automaton(sample))
            )
    return models


def _make_predictor(models: list[LanguageModel]) -> Converter:
    parsers = [CrossParser(model.automaton) for model in models]
    # A phrase encodes a sample offset or one of 256 literal bytes, so tiny samples don't get an unfairly low cost.
    phrase_bits = np.log2([model.sample_bytes + 256 for model in models])

    def predict(texts: list[bytes]) -> list[tuple[str, float]]:
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        normalized = {
            row: letters
            for row, text in enumerate(texts)
            if (letters := _normalize_letters(text))
        }
        if not normalized or not models:
            return predictions
        n_lanes = np.array(
            [math.ceil(len(letters) / LANE_BYTES) for letters in normalized.values()]
        )
        padded = b"".join(
            letters.ljust(n * LANE_BYTES, _PADDING)
            for letters, n in zip(normalized.values(), n_lanes)
        )
        lanes = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES)
        phrase_counts = np.column_stack([parser.phrases(lanes) for parser in parsers])
        bits = (
            np.add.reduceat(phrase_counts, np.cumsum(n_lanes) - n_lanes) * phrase_bits
        )
        excess_phrases = (bits - bits.min(axis=1, keepdims=True)) / phrase_bits.mean()
        for row, best_index, exp_sum in zip(
            normalized, bits.argmin(axis=1), np.exp(-excess_phrases).sum(axis=1)
        ):
            predictions[row] = (models[best_index].name, 1 / exp_sum)
        return predictions

    return predict


def identify_languages(docs: DataFrame, models: list[LanguageModel]) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a confidence ``score``, based on each document's full text.

    The score is the predicted language's softmax probability over the normalized phrase counts. It approaches 1 when
    that language needs several fewer phrases than any other. Ties are broken by name in code point order.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if ``models`` is empty.
    Predictions depend only on ``text``, so duplicate rows get the same result and other columns are ignored. Existing
    ``lang_pred`` and ``score`` columns are overwritten, and empty input produces empty output.
    """
    predictions = docs.withColumn(
        "lang_pred",
        map_texts("text", lambda: _make_predictor(models), _PREDICTION_TYPE),
    )
    return predictions.withColumns(
        {name: F.col("lang_pred")[name] for name in _PREDICTION_TYPE.names}
    )
