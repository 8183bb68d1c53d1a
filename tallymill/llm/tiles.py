"""Compare the documents in a tile (a group of bounded size) within a single task.

Each row has an ``id``, ``bands``, a ``sketch`` and the ``root`` of its current connected component.
Pairs are compared but never emitted, so the output has at most one row per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from tallymill.llm.odd_sketches import (
    SimilarityConfig,
    estimate_similarity,
    shingle_sets,
)
from tallymill.llm.words import lengths_to_offsets, reduce_segments, iter_slices


def filter_candidate_rows(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Return the rows whose bands and sketches indicate a possible near-duplicate in another component."""
    is_candidate = np.zeros(len(tile), bool)
    for row, candidates in _generate_candidates(
        tile, tile["root"].to_numpy(), likeness
    ):
        is_candidate[row] = is_candidate[candidates] = True
    return tile.filter(is_candidate)


def verify_links(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Return edges from an old root (``id``) to a smaller ``root``, verified by exact Jaccard similarity of ``text``."""
    old_roots = tile["root"].to_numpy()
    roots, overlaps = old_roots.copy(), None
    for row, candidates in _generate_candidates(tile, roots, likeness):
        overlaps = overlaps or _ShingleOverlaps(
            tile["text"].combine_chunks(), likeness.shingle_words
        )
        intersection_sizes, union_sizes = overlaps.between(row, candidates)
        merged_roots = roots[
            np.append(
                candidates[
                    100 * intersection_sizes >= likeness.min_percent * union_sizes
                ],
                row,
            )
        ]
        roots[np.isin(roots, merged_roots)] = merged_roots.min()
    changed_roots, first_indices = np.unique(
        old_roots[roots != old_roots], return_index=True
    )
    return pa.table(
        {"id": changed_roots, "root": roots[roots != old_roots][first_indices]}
    )


def _generate_candidates(
    tile: pa.Table, roots: np.ndarray, likeness: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row with the later rows in other components that share a band and meet the sketch threshold.

    The caller may merge ``roots`` in place while iterating, which skips the remaining pairs within a merged component.
    """
    bands, sketches = (_column_to_matrix(tile, name) for name in ("bands", "sketch"))
    for row in range(len(tile) - 1):
        candidates = row + 1 + np.flatnonzero(roots[row + 1 :] != roots[row])
        if len(candidates):
            candidates = candidates[
                estimate_similarity(sketches[row], sketches[candidates])
                >= likeness.min_estimate()
            ]
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if len(candidates):
            yield row, candidates


def _column_to_matrix(tile: pa.Table, name: str) -> np.ndarray:
    return tile[name].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)


class _ShingleOverlaps:
    """Computes exact intersection and union sizes between the shingle sets of the given texts."""

    def __init__(self, texts: pa.Array, width: int):
        sets = [
            shingles
            for batch in iter_slices(texts)
            for shingles in shingle_sets(batch, width)
        ]
        codes, unique_shingles = pd.factorize(np.concatenate(sets))
        self.sizes = np.array([len(shingles) for shingles in sets])
        self.sets = np.split(codes, lengths_to_offsets(self.sizes)[1:-1])
        self.marked = np.zeros(len(unique_shingles), bool)

    def between(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        self.marked[self.sets[row]] = True
        hits = self.marked[
            np.concatenate([self.sets[candidate] for candidate in candidates])
        ]
        self.marked[self.sets[row]] = False
        intersection_sizes = reduce_segments(
            hits, lengths_to_offsets(self.sizes[candidates])
        )
        return (
            intersection_sizes,
            self.sizes[row] + self.sizes[candidates] - intersection_sizes,
        )
