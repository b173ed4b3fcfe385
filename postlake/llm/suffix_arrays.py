"""Suffix arrays and longest common prefix (LCP) arrays, for all texts in a batch at once."""

import numpy as np

from postlake.llm.arrays import run_offsets


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays of integer ``symbols``, which must end in a unique sentinel.

    Returns the start positions of the sorted suffixes, and each one's LCP length with its
    predecessor. Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts only the
    suffixes that are still tied, so typical text costs little more than the initial sort.
    """
    order = np.argsort(symbols).astype(np.int32)
    # Suffixes that are still tied share a rank: the first position of their group.
    ranks = np.empty(len(symbols), np.int32)
    positions = np.arange(len(symbols), dtype=np.int32)
    tied = _rank_suffixes(ranks, order, positions, symbols[order])
    lcp_indices = tied[ranks[order[tied]] != tied]

    levels = []
    while len(tied):
        starts = order[tied]
        keys = (
            ranks[starts].astype(np.int64) * len(symbols)
            + ranks[starts + 2 ** len(levels)]
        )
        levels.append(ranks.copy())
        key_order = np.argsort(keys)
        order[tied] = starts = starts[key_order]
        tied = _rank_suffixes(ranks, starts, tied, keys[key_order])

    # Suffixes of equal rank at level k share 2**k symbols, so each LCP is found by binary lifting.
    left = order[lcp_indices - 1]
    right = order[lcp_indices]
    lcp = np.zeros(len(symbols), np.int32)
    lcp[lcp_indices] = 1
    if len(levels) > 1:
        is_longer = levels[1][left] == levels[1][right]
        lcp_indices = lcp_indices[is_longer]
        left = left[is_longer]
        right = right[is_longer]
        lengths = np.zeros(len(lcp_indices), np.int32)
        for level in reversed(range(len(levels))):
            same_rank = levels[level][left + lengths] == levels[level][right + lengths]
            lengths[same_rank] += 2**level
        lcp[lcp_indices] = lengths
    return order, lcp


def maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the repeated spans not contained in a longer repeated span.

    The suffixes that begin with a repeat form an LCP interval of the suffix array. The innermost
    interval around a suffix gives the longest repeat starting there. It is maximal unless the
    repeat starting one position earlier has the same end. Starts and ends are both ascending.
    """
    order, lcp = suffix_array(symbols)
    lengths = np.empty(len(symbols), np.int32)
    lengths[order] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(lengths >= min_length)
    starts = starts[lengths[starts - 1] <= lengths[starts]]
    return starts, starts + lengths[starts]


def _rank_suffixes(
    ranks: np.ndarray, starts: np.ndarray, positions: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Rank the suffixes at ``positions`` by their sorted keys; return the positions still tied."""
    offsets = run_offsets(keys)
    run_lengths = np.diff(offsets)
    ranks[starts] = positions[offsets[:-1]].repeat(run_lengths)
    return positions[(run_lengths > 1).repeat(run_lengths)]
