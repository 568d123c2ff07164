"""Enhanced suffix arrays over passages."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from wildledger.llm.arrays import (
    parent_indices,
    batch_slices,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
)
from wildledger.llm.passages import Passages, ngram_hashes

_SORT_BATCH_SIZE = 2**14


class SuffixArray(NamedTuple):
    """Lexicographically sorted suffixes, each with its ``passage``, ``offset`` and ``lcp`` with the previous suffix.

    A duplicated passage gets a second full-length entry, flagged ``later``, representing all copies after the first.
    """

    passage: np.ndarray
    offset: np.ndarray
    later: np.ndarray
    lcp: np.ndarray


def build_suffix_arrays(passages: Passages, window: int) -> Iterator[SuffixArray]:
    """Sort the suffixes that share their first ``window`` symbols with another. LCPs below ``window`` are set to zero.

    The array is yielded in bounded-size batches. Suffixes with the same first window are in the same batch.
    """
    sizes = np.diff(passages.offsets)
    _, anchor_counts = run_starts_and_lengths(
        run_start_mask(passages.records["anchor"])
    )
    # Windows are unique within a passage, so a passage with a unique anchor can only repeat in full.
    n_suffixes = np.where(
        np.repeat(anchor_counts > 1, anchor_counts), sizes - window + 1, 1
    )
    duplicated = np.flatnonzero(passages.records["copies"] > 1)
    passage = np.concatenate([parent_indices(n_suffixes), duplicated])
    offset = np.concatenate([concat_ranges(0, n_suffixes), np.zeros_like(duplicated)])
    start = passages.offsets[passage] + offset
    length = sizes[passage] - offset

    prefix_hashes = ngram_hashes(passages.codes, window)[start]
    hash_order = np.argsort(prefix_hashes)
    bucket_starts, counts = run_starts_and_lengths(
        run_start_mask(prefix_hashes[hash_order])
    )
    bucket_starts = bucket_starts[counts > 1]
    counts = counts[counts > 1]
    width = int(sizes.max()) + 1
    suffix_view = sliding_window_view(np.pad(passages.codes, (0, width)), width)
    for batch in batch_slices(counts, _SORT_BATCH_SIZE):
        indices = hash_order[concat_ranges(bucket_starts[batch], counts[batch])]
        indices = indices[np.lexsort((indices, length[indices]))]
        order, lcp = _sort_rows(suffix_view[start[indices]], length[indices])
        indices = indices[order]
        yield SuffixArray(
            passage[indices],
            offset[indices],
            indices >= n_suffixes.sum(),
            np.where(lcp < window, 0, lcp),
        )


def _sort_rows(rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and LCP array of the rows, comparing only their first ``lengths`` symbols.

    Rows must be ordered by ascending length, and every length must be less than the row width.
    """
    prefix_masks = np.tri(rows.shape[1], k=-1, dtype=bool)
    rows *= prefix_masks[lengths]
    keys = pa.Array.from_buffers(
        pa.binary(rows[0].nbytes), len(rows), [None, pa.py_buffer(rows)]
    )
    order = pc.sort_indices(keys).to_numpy()
    rows, lengths = rows[order], lengths[order]
    mismatches = rows[1:] != rows[:-1]
    mismatches[np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])] = True
    return order, np.append(0, mismatches.argmax(axis=1))
