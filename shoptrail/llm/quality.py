"""A quality classifier that compares compressed sizes under zstandard dictionaries trained on good and bad text.

Two features are calibrated into a probability: the difference between the two compressed sizes and the compressed size
itself, both per byte of text. The second is needed because highly repetitive text compresses to almost nothing under
either dictionary.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import Converter, map_texts
from shoptrail.llm.rows import sample_excerpt, count_labels, sample_per_label

# With larger dictionaries, incidental differences in vocabulary would outweigh the structure of the text.
_DICTIONARY_BYTES = 2**14
_COMPRESSION_LEVEL = 3
# Text is compressed in frames of this size. In one long frame, its own history would soon dominate the dictionary.
_FRAME_BYTES = 1024
_HEADER_BYTES = 9
# Smooth ratios with a prior of this many bytes of typical text, so very short texts are not unduly penalized.
_PRIOR_BYTES = 128
_FOLDS = 4
_RIDGE_PENALTY = 0.03


def _split_frames(text: bytes) -> list[memoryview]:
    view = memoryview(text)
    return [
        view[offset : offset + _FRAME_BYTES]
        for offset in range(0, len(text), _FRAME_BYTES)
    ]


def _train_dictionary(texts: list[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to a raw-content dictionary if there is too little text."""
    frames = [bytes(frame) for text in texts for frame in _split_frames(text)]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, frames, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n" * 8 + b"".join(frames)[:_DICTIONARY_BYTES]


class _CompressorPair:
    """Compresses texts with both dictionaries."""

    def __init__(self, good_dict: bytes, bad_dict: bytes):
        self._good, self._bad = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            ).compress
            for content in (good_dict, bad_dict)
        )

    def sizes(self, texts: list[bytes]) -> np.ndarray:
        """Return, per text, the bytes the good dictionary saves over the bad one and the size under the good one."""
        good_sizes, bad_sizes = (
            np.array(
                [
                    sum(
                        len(compress(frame)) - _HEADER_BYTES
                        for frame in _split_frames(text)
                    )
                    for text in texts
                ]
            )
            for compress in (self._good, self._bad)
        )
        return np.column_stack([bad_sizes - good_sizes, good_sizes])


def _smoothed_compression_ratios(
    sizes: np.ndarray, texts: list[bytes], prior_ratios: np.ndarray
) -> np.ndarray:
    return (sizes + prior_ratios * _PRIOR_BYTES) / np.array(
        [[len(text) + _PRIOR_BYTES] for text in texts]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression by Newton's method with step halving, and return its slopes and intercept.

    A small ridge penalty keeps the weights finite when the classes are linearly separable.
    """
    mean = features.mean(axis=0)
    std = features.std(axis=0).clip(min=1e-6)
    inputs = np.column_stack([(features - mean) / std, np.ones(len(features))])

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (np.logaddexp(0, logits) - labels * logits).sum() + _RIDGE_PENALTY * (
            weights @ weights
        ) / 2

    weights, step = np.zeros(inputs.shape[1]), np.ones(inputs.shape[1])
    while np.abs(step).max() > 1e-7:
        probabilities = _sigmoid(inputs @ weights)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, inputs.T @ (labels - probabilities) - _RIDGE_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    slopes = weights[:-1] / std
    return slopes, float(weights[-1] - slopes @ mean)


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries, the median compression ratios of good text, and the logistic regression coefficients."""

    good: bytes
    bad: bytes
    typical: np.ndarray
    slopes: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null or empty text has no training value and scores 0."""

        def make_converter() -> Converter:
            compressors = _CompressorPair(self.good, self.bad)

            def score_batch(texts: list[bytes]) -> np.ndarray:
                logits = (
                    _smoothed_compression_ratios(
                        compressors.sizes(texts), texts, self.typical
                    )
                    @ self.slopes
                    + self.intercept
                )
                return np.where([bool(text) for text in texts], _sigmoid(logits), 0.0)

            return score_batch

        return map_texts(text, make_converter, pa.float64())


def _fit_model(
    texts: list[bytes], is_good: np.ndarray, prior_log_odds: float
) -> QualityModel:
    """Fit the model on out-of-fold sizes, from dictionaries trained on neither the example nor its duplicates."""

    def train_dictionaries(mask: np.ndarray) -> tuple[bytes, ...]:
        return tuple(
            _train_dictionary([texts[row] for row in np.flatnonzero(mask & label_mask)])
            for label_mask in (is_good, ~is_good)
        )

    final_dicts = train_dictionaries(np.ones(len(texts), bool))
    if is_good.all() or not is_good.any():
        return QualityModel(
            *final_dicts,
            typical=np.zeros(2),
            slopes=np.zeros(2),
            intercept=prior_log_odds
        )

    folds = np.array([xxhash.xxh3_64_intdigest(text) % _FOLDS for text in texts])
    sizes = np.zeros((len(texts), 2))
    for fold in np.unique(folds):
        train_mask = folds != fold
        compressors = _CompressorPair(
            *(
                train_dictionaries(train_mask)
                if len(set(is_good[train_mask])) == 2
                else final_dicts
            )
        )
        sizes[~train_mask] = compressors.sizes(
            [texts[row] for row in np.flatnonzero(~train_mask)]
        )

    prior_ratios = np.median((sizes / [[len(text)] for text in texts])[is_good], axis=0)
    slopes, intercept = _fit_logistic_regression(
        _smoothed_compression_ratios(sizes, texts, prior_ratios), is_good
    )
    sample_log_odds = math.log((is_good.sum() + 1) / ((~is_good).sum() + 1))
    return QualityModel(
        *final_dicts, prior_ratios, slopes, intercept + prior_log_odds - sample_log_odds
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 1000,
    sample_bytes: int = 4096,
) -> QualityModel:
    """Train a model on the ``docs`` whose ``doc_id`` has a ``quality`` of 1 (good) or 0 (bad) in ``labels``.

    The model is fitted on at most ``sample_rows`` documents per label and ``sample_bytes`` bytes per document.
    Its scores are calibrated to the proportion of good documents among all labelled documents.

    Null ids, other label values and empty texts are not used as examples. Duplicate labels count once, and a document
    with both labels counts for both. If either label has no examples, every text scores the smoothed class prior.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .select("doc_id", F.expr("quality = 1 AS label"))
        .distinct()
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    counts = count_labels(valid_labels)
    sampled_labels = F.broadcast(sample_per_label(valid_labels, counts, sample_rows))
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .filter("text != ''")
    )
    examples = examples.groupBy("place", "label").agg(
        F.min(sample_excerpt("text", sample_bytes)).alias("text")
    )
    sample = sorted(examples.collect())
    label_counts = dict(counts.drop("variety").collect())
    prior_log_odds = math.log(
        (label_counts.get(True, 0) + 1) / (label_counts.get(False, 0) + 1)
    )
    return _fit_model(
        [bytes(row.text) for row in sample],
        np.array([row.label for row in sample], bool),
        prior_log_odds,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` to ``docs``, computed on the full text regardless of length. Null or empty text scores 0.

    The score depends only on the text, so identical texts score the same and other columns are unconstrained. An
    existing ``score`` column is replaced. Empty input produces an empty result.
    """
    return docs.withColumn("score", model.score("text"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the original rows of ``docs`` whose :func:`score_quality` score is at least ``threshold``."""
    return docs.filter(model.score("text") >= threshold)
