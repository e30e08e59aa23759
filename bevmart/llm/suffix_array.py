"""Suffix array construction for a block of bytes within a single task, using two-stage sorting.

Only S-type suffixes (those smaller than their successor) are sorted directly. The remaining L-type
suffixes are placed by induced sorting: each is larger than its successor, so a left-to-right scan
of the buckets always reaches the successor first. See Itoh and Tanaka, "An Efficient Method for In
Memory Construction of Suffix Arrays" (1999), and Ko and Aluru, "Space Efficient Linear Time
Construction of Suffix Arrays" (2003).
"""

import numpy as np

from bevmart.llm.arrays import sizes_to_offsets, expand_ranges, is_run_start

# Each sort key packs a rank followed by four 9-bit symbols.
_SYMBOLS, _SYMBOL_BITS = 4, 9
_KEY_BITS = _SYMBOLS * _SYMBOL_BITS
MAX_BYTES = 2 ** (63 - _KEY_BITS)


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of `data`, in lexicographic order."""
    if len(data) > MAX_BYTES:
        raise ValueError(f"A block may have at most {MAX_BYTES} bytes")
    if not len(data):
        return np.zeros(0, np.int64)
    run_starts = np.flatnonzero(is_run_start(data))
    run_is_s_type = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    is_s_type = np.repeat(run_is_s_type, np.diff(run_starts, append=len(data)))
    return _induce_l_type_suffixes(
        data, is_s_type, _sort_s_type_suffixes(data, is_s_type)
    )


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and the one before it.

    If two adjacent suffixes are still adjacent after dropping a shared first byte, the second LCP
    follows from the first. Only the remaining (irreducible) pairs are compared directly.
    """
    size = len(data)
    padded = np.append(data, np.zeros(8, np.uint8))
    prev_suffix = np.full(size, size)
    prev_suffix[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(prev_suffix) == 1) & (
        data[:-1] == padded[prev_suffix[:-1]]
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = irreducible + _common_prefix_lengths(
        padded, irreducible, prev_suffix[irreducible]
    )
    return (
        np.repeat(match_ends, np.diff(irreducible, append=size))[suffix_array]
        - suffix_array
    )


def _sort_s_type_suffixes(data: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Return the start positions of the S-type suffixes, in lexicographic order.

    Suffixes are first sorted by their bytes up to the next S-type position. Remaining ties are
    broken by prefix doubling on the ranks of subsequent S-type suffixes.
    """
    positions = np.flatnonzero(is_s_type)
    gaps = np.diff(positions, append=len(data))
    symbols = np.append(2 * data.astype(np.int64) + is_s_type + 1, [0] * _SYMBOLS)
    ranks = np.zeros(len(positions), np.int64)

    tied, depth = np.arange(len(positions)), 0
    while len(tied):
        keys, offsets = 0, positions[tied] + depth
        for step in range(_SYMBOLS):
            keys = keys << _SYMBOL_BITS | symbols[step:][offsets]
        tied = _refine_ranks(ranks, tied, keys)
        depth = depth + _SYMBOLS
        tied = tied[gaps[tied] >= depth]

    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    lookahead = 1
    while len(tied):
        tied = _refine_ranks(ranks, tied, ranks[tied + lookahead])
        lookahead = 2 * lookahead
    sorted_positions = np.empty_like(positions)
    sorted_positions[ranks] = positions
    return sorted_positions


def _refine_ranks(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Break ties by `keys`, updating `ranks` in place, and return the indices that are still tied.

    `tied` must contain complete groups of equal rank. A rank is the number of suffixes known to be
    smaller, so the ranks of other groups remain valid.
    """
    keys = ranks[tied] << _KEY_BITS | keys
    order = np.argsort(keys)
    tied, keys = tied[order], keys[order]
    group_starts = np.flatnonzero(is_run_start(keys))
    group_sizes = np.diff(group_starts, append=len(keys))
    old_ranks = keys[group_starts] >> _KEY_BITS
    old_group_starts = np.maximum.accumulate(group_starts * is_run_start(old_ranks))
    ranks[tied] = np.repeat(old_ranks + group_starts - old_group_starts, group_sizes)
    return tied[np.repeat(group_sizes > 1, group_sizes)]


def _induce_l_type_suffixes(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Complete the suffix array by induced sorting.

    Sorted S-type suffixes go at the tail of each byte's bucket. A left-to-right scan then fills in
    the L-type suffixes from the head.
    """
    bucket_offsets = sizes_to_offsets(np.bincount(data, minlength=256))
    heads = bucket_offsets[:-1].copy()
    tails = bucket_offsets[1:]
    suffix_array = np.empty(len(data), np.int64)
    suffix_array[
        expand_ranges(tails - np.bincount(data[sorted_s_type], minlength=256), tails)[1]
    ] = sorted_s_type
    prev_is_l_type = np.append(False, ~is_s_type)

    def induce_predecessors(suffixes: np.ndarray) -> None:
        l_type = suffixes[prev_is_l_type[suffixes]] - 1
        sizes = np.bincount(data[l_type], minlength=256)
        suffix_array[expand_ranges(heads, heads + sizes)[1]] = l_type[
            np.argsort(data[l_type], kind="stable")
        ]
        heads[:] += sizes

    induce_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        start = bucket_offsets[byte]
        while start < (stop := heads[byte]):
            induce_predecessors(suffix_array[start:stop])
            start = stop
        induce_predecessors(suffix_array[start : tails[byte]])
    return suffix_array


def _common_prefix_lengths(
    padded: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes, comparing eight bytes at a time."""
    size = len(padded) - 8
    uint64_windows = np.ndarray(size + 1, "<u8", padded, strides=(1,)).copy()
    max_lengths = size - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active_pairs, depth = np.arange(len(left)), 0
    while len(active_pairs):
        diff = (
            uint64_windows[left[active_pairs] + depth]
            ^ uint64_windows[right[active_pairs] + depth]
        )
        lengths[active_pairs] += np.bitwise_count(~diff & diff - np.uint64(1)) >> 3
        depth += 8
        active_pairs = active_pairs[(diff == 0) & (max_lengths[active_pairs] > depth)]
    return np.minimum(lengths, max_lengths)
