"""Suffix array and permuted longest common prefix (PLCP) array construction for a single shard.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, 2009), and the PLCP array is built from irreducible LCP values
(Kärkkäinen, Manzini and Puglisi, 2009). A suffix is *S-type* if it sorts before the next suffix in the
text, and *L-type* otherwise. An S-type suffix directly after an L-type suffix is *leftmost S-type* (LMS).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wakeline.llm.batches import expand_ranges, lengths_to_offsets


def _classify_suffix_types(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. A run of equal symbols takes the type of its last position."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    run_is_s_type = symbols[run_ends] < symbols[run_ends + 1]
    return np.append(np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)), True)


def _induce_pass(
    sa: np.ndarray,
    is_empty: np.ndarray,
    symbols: np.ndarray,
    type_mask: np.ndarray,
    heads: np.ndarray,
) -> None:
    """Scan `sa` and insert each suffix's predecessor at the head of its bucket if `type_mask` selects it.

    All entries before the first empty slot are final, so that range is processed in one vectorized step.
    """
    empty_flags = bytearray(is_empty.tobytes())
    is_empty = np.frombuffer(empty_flags, bool)
    group_ends = np.empty_like(heads)
    start = 0
    while (stop := empty_flags.find(1, start)) >= 0:
        induced = sa[start:stop] - 1
        induced = induced.compress(type_mask.take(induced))
        buckets = symbols.take(induced)
        bucket_order = buckets.argsort(kind="stable")
        buckets = buckets.take(bucket_order).astype(np.intp)
        indices = np.arange(len(induced))
        np.add.at(heads, buckets, 1)
        group_ends[buckets] = indices + 1
        slots = heads.take(buckets) - group_ends.take(buckets) + indices
        sa[slots], is_empty[slots], start = induced.take(bucket_order), False, stop


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_starts: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the given LMS order: L-type first, then S-type."""
    sizes = np.bincount(symbols)
    ends = np.cumsum(sizes)
    type_counts = np.bincount(
        2 * symbols.astype(np.intp) + is_s_type, minlength=2 * len(sizes)
    )
    is_l_slot = np.repeat(np.tile([True, False], len(sizes)), type_counts)

    sa = np.zeros(len(symbols), np.intp)
    buckets = symbols[lms_starts]
    sa[
        (ends - np.cumsum(np.bincount(buckets, minlength=len(sizes))))[buckets]
        + np.arange(len(buckets))
    ] = lms_starts
    _induce_pass(sa, is_l_slot, symbols, ~is_s_type, ends - sizes)
    # Scan right to left, skipping the sentinel, which is already in position.
    _induce_pass(
        sa[:0:-1],
        ~is_l_slot[:0:-1],
        symbols,
        np.append(is_s_type[:-1], False),
        len(symbols) - ends,
    )
    return sa


def _rank_lms_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return zero-based dense ranks for sorted LMS substrings. Equal substrings share a rank."""
    pairs = np.flatnonzero(lengths[1:] == lengths[:-1])
    indices = expand_ranges(starts[pairs], lengths[pairs])
    matches = (
        symbols[indices]
        == symbols[
            indices + np.repeat(starts[pairs + 1] - starts[pairs], lengths[pairs])
        ]
    )
    is_new = np.ones(len(starts), bool)
    is_new[pairs + 1] = ~np.logical_and.reduceat(
        matches, lengths_to_offsets(lengths[pairs])[:-1]
    )
    return np.cumsum(is_new) - 1


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array with SA-IS. `symbols` must end with a unique 0 sentinel."""
    is_s_type = _classify_suffix_types(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)

    approx_sa = _induced_sort(
        symbols, is_s_type, lms_starts[symbols[lms_starts].argsort(kind="stable")]
    )
    lms_order = (np.cumsum(is_lms) - 1)[approx_sa.compress(is_lms[approx_sa])]
    ranks = _rank_lms_substrings(
        symbols,
        lms_starts[lms_order],
        np.diff(lms_starts, append=lms_starts[-1])[lms_order] + 1,
    )
    if ranks[-1] + 1 < len(ranks):
        reduced = np.empty(len(ranks), np.min_scalar_type(ranks[-1]))
        reduced[lms_order] = ranks
        lms_order = _sort_suffixes(reduced)
    return _induced_sort(symbols, is_s_type, lms_starts[lms_order])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix start offsets in lexicographic order, for an array of bytes or small non-negative integers."""
    if not len(text):
        return np.zeros(0, np.intp)
    dtype = np.uint16 if int(text.max()) < 0xFFFF else np.uint32
    return _sort_suffixes(np.append(text.astype(dtype) + 1, dtype(0)))[1:]


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, doubling the comparison window on every iteration."""
    padded = np.pad(text, (0, len(text) + 16))
    max_lengths = len(text) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.intp)
    active = np.arange(len(left))
    window_size = 16
    while len(active):
        windows = sliding_window_view(padded, window_size)
        offsets = lengths[active]
        mismatches = windows[left[active] + offsets] != windows[right[active] + offsets]
        first_mismatch = mismatches.argmax(axis=1)
        is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active] += np.where(is_full_match, window_size, first_mismatch)
        active = active[is_full_match & (lengths[active] < max_lengths[active])]
        window_size = 2 * window_size
    return np.minimum(lengths, max_lengths)


def permuted_lcp_array(text: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return, in text order, the LCP length of each suffix and its predecessor in the suffix array `sa`."""
    positions = np.arange(len(text))
    predecessors = np.empty_like(sa)
    predecessors[sa] = np.append(len(text), sa)[:-1]
    # If two suffixes remain adjacent after dropping an equal first byte, their match ends at the same text position.
    reducible = np.zeros(len(text), bool)
    reducible[1:] = (np.diff(predecessors) == 1) & (
        text[:-1] == text.take(predecessors[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(~reducible)
    match_ends = irreducible + _common_prefix_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return np.repeat(match_ends, np.diff(irreducible, append=len(text))) - positions
