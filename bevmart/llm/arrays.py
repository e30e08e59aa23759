"""NumPy helpers for ragged arrays: group i of `values` is `values[offsets[i]:offsets[i + 1]]`."""

from collections.abc import Callable

import numpy as np

# 2^64 divided by the golden ratio: an odd multiplier that spreads its input over the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_group_ids(offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def sum_per_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each group, returning 0 for empty groups."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and integer values."""
    offsets = sizes_to_offsets(stops - starts)
    range_ids = offsets_to_group_ids(offsets)
    return range_ids, np.arange(offsets[-1]) + (starts - offsets[:-1])[range_ids]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and their counts."""
    keys = np.sort(keys)
    run_starts = np.flatnonzero(is_run_start(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def range_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def runs(mask: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of the maximal runs of True in `mask`, split at `breaks`."""
    continues = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues[1:-1])
    continues[breaks] = False
    return (
        np.flatnonzero(mask > continues[:-1]),
        np.flatnonzero(mask > continues[1:]) + 1,
    )


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window in log(width) passes by combining halves that may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` integers to 64 bits. Callers must handle collisions."""
    return _mix_hashes(sliding_reduce(values.astype(np.uint64), width, _combine_hashes))


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = _mix_hashes(left)
    hashes += right
    return hashes


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    hashes = values >> np.uint64(29)
    hashes ^= values
    hashes *= _HASH_MULTIPLIER
    return hashes
