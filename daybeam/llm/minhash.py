"""Word n-gram hashing and MinHash LSH banding for blocks of texts (Broder, 1997)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from daybeam.llm.blocks import hash_strings, sizes_to_offsets, split_words

# The odd multiplier nearest to 2^64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that diffuses each input bit across the output."""
    values = (values ^ (values >> np.uint64(32))) * _GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(29))


def ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word n-gram hashes, and each text's offset into it.

    A text with fewer than `n` words, including an empty one, is padded to a single n-gram.
    """
    words = split_words(texts)
    padded_offsets = sizes_to_offsets(np.maximum(words.sizes, n))
    shift = (padded_offsets - sizes_to_offsets(words.sizes))[words.owners]
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[np.arange(len(shift)) + shift] = hash_strings(words.distinct)[
        words.codes
    ]
    hashes = np.zeros(len(word_hashes) - n + 1, np.uint64)
    for i in range(n):
        hashes = _mix64(hashes + word_hashes[i : i + len(hashes)])
    cross_text_indices = (padded_offsets[1:-1, None] - np.arange(1, n)).ravel()
    return np.delete(hashes, cross_text_indices), padded_offsets - (n - 1) * np.arange(
        len(padded_offsets)
    )


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets are a candidate pair if all `rows` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that reaches `recall` at the given `similarity`."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {similarity}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity matches in any band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def hashes(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a signed hash per text and band. Different bands collide only by chance."""
        seeds = np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        multipliers = (_mix64(_mix64(seeds)) | np.uint64(1)).reshape(
            self.bands, self.rows
        )
        band_hashes = multipliers[:, :1].repeat(len(offsets) - 1, 1)
        permuted = np.empty_like(ngrams)
        for band, row in np.ndindex(multipliers.shape):
            np.multiply(ngrams, multipliers[band, row], out=permuted)
            band_hashes[band] = _mix64(
                band_hashes[band] + np.minimum.reduceat(permuted, offsets[:-1])
            )
        return band_hashes.T.astype(np.int64)
