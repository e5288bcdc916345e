"""Task-local suffix operations: compute anchors (minimizers) and find earlier matches.

Only the first `depth` bytes of each suffix, referred to as its prefix, are examined.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cohortloom.llm.batches import concat_ranges, mix_hash64

# Maximum number of suffixes per piece, even if more consecutive suffixes share the anchor.
PIECE_SUFFIXES = 128

# Anchors are computed for this many suffixes at a time so that the data stays in the CPU cache.
CHUNK_SUFFIXES = 1 << 15


class SuffixPieces(NamedTuple):
    """Runs of `count` consecutive suffixes sharing an `anchor`, from byte `start` of text `row`.

    Two prefixes within a piece can be equal only if the piece is flagged as `periodic`.
    """

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, depth: int, width: int
) -> SuffixPieces:
    """Group suffixes of at least `depth` bytes into pieces, for the texts delimited by `offsets`.

    A suffix's anchor is the minimum hash over all `width`-byte windows in its prefix (winnowing;
    Schleimer, Wilkerson and Aiken, 2003). Equal prefixes always have equal anchors, and adjacent
    suffixes usually do.
    """
    changes, anchors, recurrences = _find_anchor_changes(data, depth, width)
    limits = np.maximum(offsets[1:] - depth + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([changes, offsets[:-1], limits]), kind="stable")
    rows = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
    sizes = np.where(boundaries[:-1] < limits[rows], np.diff(boundaries), 0)

    piece_counts = -(-sizes // PIECE_SUFFIXES)
    starts = concat_ranges(boundaries[:-1], piece_counts, PIECE_SUFFIXES)
    ends = np.minimum(starts + PIECE_SUFFIXES, np.repeat(boundaries[1:], piece_counts))
    rows = np.repeat(rows, piece_counts)
    anchor = anchors[np.searchsorted(changes, starts, "right") - 1].view(np.int64)
    periodic = np.searchsorted(recurrences, starts) < np.searchsorted(recurrences, ends)
    return SuffixPieces(rows, starts - offsets[rows], ends - starts, anchor, periodic)


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest previous factor (LPF) of the suffix at each of `starts`, capped at `depth`.

    The LPF is the length of the longest common prefix (LCP) with any earlier suffix. The best match
    is the nearest earlier suffix on either side in the suffix array (Crochemore and Ilie, 2008).
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel())
    prefixes = prefixes[suffix_array]
    mismatches = prefixes[1:] != prefixes[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    adjacent_lcp = np.where(
        mismatches[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        depth,
    )

    previous_lcp = _lcp_with_previous_smaller(suffix_array, adjacent_lcp)
    next_lcp = _lcp_with_previous_smaller(suffix_array[::-1], adjacent_lcp[::-1])[::-1]
    factors = np.empty(len(starts), np.int64)
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors


def _lcp_with_previous_smaller(
    positions: np.ndarray, adjacent_lcp: np.ndarray
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding entry that has a smaller position.

    `adjacent_lcp` holds the LCPs of neighbouring entries. Uses pointer jumping: a suffix pointing to
    a larger position adopts that entry's pointer, until it finds a smaller one or its LCP reaches 0.
    """
    nearest = np.arange(len(positions)) - 1
    lcp = np.append(0, adjacent_lcp)
    active = np.flatnonzero(lcp)
    while len(active := active[positions[nearest[active]] > positions[active]]):
        skipped = nearest[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        nearest[active] = nearest[skipped]
        active = active[lcp[active] > 0]
    return lcp


def _find_anchor_changes(
    data: np.ndarray, depth: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return anchor change positions, the new anchors, and positions where an equal hash replaces one."""
    empty_positions = np.empty(0, np.int64)
    results = [(empty_positions, np.empty(0, np.uint64), empty_positions)]
    for chunk_start in range(0, len(data) - depth + 1, CHUNK_SUFFIXES):
        offset = max(chunk_start - 1, 0)
        hashes = _rolling_hashes(
            data[offset : chunk_start + CHUNK_SUFFIXES + depth - 1], width
        )
        anchors = _sliding_window_reduce(hashes, 1, depth - width + 1, np.minimum)
        unchanged = anchors[1:] == anchors[:-1]
        changes = np.flatnonzero(np.append(chunk_start == 0, ~unchanged))
        recurrences = (
            np.flatnonzero(unchanged & (anchors[:-1] == hashes[: len(unchanged)])) + 1
        )
        results.append((changes + offset, anchors[changes], recurrences + offset))
    return tuple(map(np.concatenate, zip(*results)))


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the `width`-byte window starting at each position."""
    word_bytes = min(width, 8)
    raw_words = np.ndarray(
        len(data) - word_bytes + 1, "<u8", np.append(data, [data[0]] * 7), strides=(1,)
    )
    words = raw_words << np.uint64(64 - 8 * word_bytes)
    return mix_hash64(
        _sliding_window_reduce(
            words, word_bytes, width, lambda left, right: mix_hash64(left) + right
        )
    )


def _sliding_window_reduce(
    values: np.ndarray, window_size: int, target_size: int, combine
) -> np.ndarray:
    """Combine `values` for windows of `window_size` into windows of `target_size` by doubling."""
    while window_size < target_size:
        shift = min(window_size, target_size - window_size)
        values = combine(values[:-shift], values[shift:])
        window_size = window_size + shift
    return values
