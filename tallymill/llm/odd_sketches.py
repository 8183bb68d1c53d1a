"""MinHash signatures: LSH band keys to generate candidate pairs, and odd sketches to filter them.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap for each MinHash sample. Shared samples
cancel in the XOR of two sketches, so the whole bitmap measures only the samples that differ. For similar sets, a
64-byte sketch is therefore nearly as accurate as the kilobyte of samples it was built from.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymill.llm.words import (
    EncodedWords,
    matrix_to_list_array,
    to_struct_array,
    mix_hashes,
)

SAMPLES = 256
SKETCH_BITS = 512
SIGNATURE_SCHEMA = (
    "n_shingles long, set_hash binary, bands array<long>, sketch array<long>"
)

# For a pair exactly at the threshold: the maximum probability of sharing no band, and the number of standard errors
# by which its similarity may be underestimated. False negatives are even less likely above the threshold.
MAX_BAND_MISS = 1e-5
ESTIMATE_SLACK = 5.5

_SAMPLE_KEYS = mix_hashes(mix_hashes(np.arange(1, SAMPLES + 1, dtype=np.uint64)))
_PERMUTATIONS = _SAMPLE_KEYS.astype(np.uint32) | np.uint32(1)
_SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80

    def band_width(self) -> int:
        """Return the largest band width with a miss rate within ``MAX_BAND_MISS``, to minimize false positives."""
        threshold = self.min_percent / 100
        valid_widths = (
            width
            for width in range(1, 33)
            if (1 - threshold**width) ** (SAMPLES // width) <= MAX_BAND_MISS
        )
        return max(valid_widths, default=1)

    def min_estimate(self) -> float:
        """Return the minimum estimated similarity at which a pair qualifies for exact comparison."""
        threshold = self.min_percent / 100
        return threshold - ESTIMATE_SLACK * math.sqrt(
            threshold * (1 - threshold) / SAMPLES
        )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after lowercasing ASCII letters.

    A text with fewer than ``width`` words forms a single shingle.
    """
    words = EncodedWords.of(pc.ascii_lower(texts))
    shingle_hashes, _ = words.windows(width)
    bounds = pairwise(words.offsets.tolist())
    return [
        _distinct(shingle_hashes[start : min(end, max(end - width, start) + 1)])
        for start, end in bounds
    ]


def signatures(texts: pa.Array, likeness: SimilarityConfig) -> pa.Array:
    """Compute each text's shingle count, 128-bit shingle set hash, LSH band keys and odd sketch."""
    sets = shingle_sets(texts, likeness.shingle_words)
    samples = mix_hashes(
        mix_hashes(
            np.stack([_min_hashes(shingles) for shingles in sets]) + _SAMPLE_KEYS
        )
    )
    band_width = likeness.band_width()
    bands = (
        samples[:, : SAMPLES // band_width * band_width]
        .reshape(len(sets), -1, band_width)
        .sum(axis=2)
    )
    bit_indices = np.arange(len(sets))[:, None] * SKETCH_BITS + (
        samples % SKETCH_BITS
    ).astype(np.int64)
    parity = np.bincount(bit_indices.ravel(), minlength=len(sets) * SKETCH_BITS) % 2
    return to_struct_array(
        {
            "n_shingles": np.array([len(shingles) for shingles in sets]),
            "set_hash": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            "bands": matrix_to_list_array(bands.view(np.int64)),
            "sketch": matrix_to_list_array(
                np.packbits(parity).view(np.int64).reshape(len(sets), -1)
            ),
        }
    )


def estimate_similarity(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between ``sketch`` and each of ``other_sketches``."""
    hamming_distances = np.bitwise_count((other_sketches ^ sketch).view(np.uint64)).sum(
        axis=1
    )
    bit_correlation = np.maximum(
        1 - 2 * hamming_distances / SKETCH_BITS, 1 / SKETCH_BITS
    )
    return np.maximum(1 + SKETCH_BITS / (4 * SAMPLES) * np.log(bit_correlation), 0)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    """Return the minimum hash under each permutation. Multiplying by an odd number permutes the 32-bit hashes."""
    hashes = shingles.astype(np.uint32)
    min_values = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        np.minimum(
            min_values,
            (hashes[start : start + _SHINGLES_PER_STEP, None] * _PERMUTATIONS).min(
                axis=0
            ),
            out=min_values,
        )
    return min_values
