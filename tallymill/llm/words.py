"""Dictionary-encoded text batches: a task processes each distinct word once and vectorizes the rest with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 4 << 20

# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about ``max_bytes`` each, to bound memory use. Nulls become empty."""
    slice_ids = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // max_bytes
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
    ):
        yield texts[start:end].fill_null("")


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives an array of non-null texts and must return one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(text_slice) for text_slice in iter_slices(texts)])

    # The UDF is deterministic. Marking it nondeterministic only stops Spark from re-evaluating it for a filter.
    return arrow_udf(process_batch, return_type).asNondeterministic()(text)


def to_struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from the segments of ``values`` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, operation: np.ufunc = np.add
) -> np.ndarray:
    """Reduce the values or matrix rows in each segment between consecutive offsets. Empty segments give 0."""
    is_non_empty = np.diff(offsets) > 0
    reduced = operation.reduceat(values, offsets[:-1][is_non_empty])
    result = np.zeros((len(is_non_empty), *values.shape[1:]), reduced.dtype)
    result[is_non_empty] = reduced
    return result


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so that each output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(29))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def normalize_letters(words: pa.Array) -> pa.Array:
    """Lowercase each word and strip everything except letters and combining marks."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")


def regex_mask(strings: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the strings that contain a match for ``pattern``."""
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``codes[offsets[i]:offsets[i + 1]]`` holds the ``vocabulary`` indices for text i."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize texts on ASCII whitespace and dictionary-encode the words."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text's words, given one value or matrix row per vocabulary entry."""
        return reduce_segments(values.take(self.codes, axis=0), self.offsets)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of the n-gram starting at each word, and whether the full n-gram fits in its text."""
        word_hashes = hash_strings(self.vocabulary)[self.codes]
        remaining = np.repeat(self.offsets[1:], self.counts()) - np.arange(
            len(word_hashes)
        )
        ngram_hashes = word_hashes.copy()
        for shift in range(1, ngram_size):
            np.copyto(
                ngram_hashes[:-shift],
                ngram_hashes[:-shift] * HASH_MULTIPLIER + word_hashes[shift:],
                where=remaining[:-shift] > shift,
            )
        return mix_hashes(ngram_hashes), remaining >= ngram_size
