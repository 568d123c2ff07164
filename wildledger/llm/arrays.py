"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key differs from its previous value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_starts_and_lengths(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values for each."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[starts]], np.add.reduceat(values[order], starts)


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized element gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def merge_spans(
    group_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group.

    For each merged span, return the index of its first input span and its end position, ordered by group and start.
    """
    base = group_ids.astype(np.int64) << 32
    order = np.argsort(base + start, kind="stable")
    running_max_end = np.maximum.accumulate((base + end)[order])
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = (base + start)[order][1:] > running_max_end[:-1]
    run_starts, counts = run_starts_and_lengths(is_run_start)
    return (
        order[run_starts],
        running_max_end[run_starts + counts - 1] - base[order[run_starts]],
    )


def build_struct_lists(
    group_ids: np.ndarray, n_groups: int, **fields: np.ndarray
) -> pa.ListArray:
    """Build one list of structs per group. The field arrays must already be ordered by group."""
    structs = pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], names=list(fields)
    )
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(group_ids, minlength=n_groups)), structs
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers, using the golden ratio constant and an xorshift."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0x9E3779B97F4A7C15)
    return values
