"""Helpers for ragged arrays, stored as a flat NumPy array of values plus list offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each list, or zero if it is empty."""
    non_empty = offsets[1:] > offsets[:-1]
    totals = np.zeros(len(non_empty), dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_singletons_and_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values that occur exactly once, and the distinct duplicated values."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_run_start = run_start_mask(sorted_values)
    is_singleton_run = is_run_start & np.append(is_run_start[1:], True)
    singleton_mask = np.ones(len(values), bool)
    singleton_mask[order[~is_singleton_run]] = False
    return singleton_mask, sorted_values[is_run_start & ~is_singleton_run]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def expand_codes(
    codes: np.ndarray, offsets: np.ndarray, lists: pa.ListArray
) -> tuple[np.ndarray, ...]:
    """Replace each code with the elements of ``lists[code]``; return the new values and offsets."""
    values, starts = from_list_array(lists.take(codes))
    return values.to_numpy(), starts[offsets]
