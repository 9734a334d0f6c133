"""Word shingling and min-max hash signatures (Ji et al., "Min-max hash for Jaccard similarity", 2013)."""

from dataclasses import dataclass

import numpy as np
import xxhash

from shoptrail.llm.batches import BATCH_BYTES, ngram_hashes, mix64

_SHINGLES_PER_BATCH = 1024
_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def _hash_words(text: bytes) -> np.ndarray:
    """Lowercase A-Z, split on ASCII whitespace and hash each word. Long texts are processed in chunks."""
    text = text.lower().translate(_SPACES)
    chunks = [np.empty(0, np.uint64)]
    start = 0
    while start < len(text):
        end = text.find(b" ", start + BATCH_BYTES) + 1 or len(text)
        chunks.append(
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, text[start:end].split()), np.uint64
            )
        )
        start = end
    return np.concatenate(chunks)


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingling and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. Each of the ``permutations`` contributes two signature values. These are grouped into the longest
    bands that keep the false negative rate at the threshold within ``miss_rate``; more similar pairs are missed far
    less often.
    """

    percent: int = 80
    shingle_words: int = 5
    permutations: int = 128
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError("percent must lie in 1..100, and a shingle needs a word")
        if self._misses(1) > self.miss_rate:
            raise ValueError("this miss rate needs more permutations")

    def _misses(self, band_length: int) -> float:
        return (1 - (self.percent / 100) ** band_length) ** (
            2 * self.permutations // band_length
        )

    @property
    def band_length(self) -> int:
        return max(
            length
            for length in range(1, self.permutations + 1)
            if self._misses(length) <= self.miss_rate
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        A text with fewer than ``shingle_words`` words gives a single shingle, or none if it has no words.
        """
        word_hashes = _hash_words(text)
        if not len(word_hashes):
            return word_hashes
        hashes = np.sort(
            mix64(ngram_hashes(word_hashes, min(self.shingle_words, len(word_hashes))))
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]


class MinMaxHasher:
    """Builds signatures from both the minimum and the maximum hash of a set under each permutation.

    Each value matches between two sets with probability equal to their Jaccard similarity, so the signature needs half
    the hashing of standard MinHash. The two are slightly anticorrelated, which also lowers the variance.
    """

    def __init__(self, similarity: SimilaritySettings):
        rng = np.random.default_rng(similarity.seed)
        self._factors = (
            rng.integers(2**32, size=similarity.permutations, dtype=np.uint32) | 1
        )
        self._shifts = rng.integers(
            2**32, size=similarity.permutations, dtype=np.uint32
        )
        num_bands = 2 * similarity.permutations // similarity.band_length
        self._band_weights = rng.integers(
            2**64, size=(num_bands, similarity.band_length), dtype=np.uint64
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return all minima followed by all maxima, so that no band contains both values of one permutation."""
        minima = np.full_like(self._shifts, 2**32 - 1)
        maxima = np.zeros_like(self._shifts)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = (
                shingles[start : start + _SHINGLES_PER_BATCH, None].astype(np.uint32)
                * self._factors
            )
            permuted += self._shifts
            np.minimum(minima, permuted.min(axis=0), out=minima)
            np.maximum(maxima, permuted.max(axis=0), out=maxima)
        return np.concatenate([minima, maxima])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return the LSH bucket keys: one 64-bit hash per band of the signature."""
        bands = self.signature(shingles)[: self._band_weights.size].reshape(
            self._band_weights.shape
        )
        return (bands * self._band_weights).sum(axis=1).view(np.int64)
