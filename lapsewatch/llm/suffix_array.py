"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted LCP array.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009),
and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lapsewatch.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets

_EMPTY = -1
# Below this many suffixes, a plain loop is cheaper than vectorized operations.
_SMALL_INPUT_SIZE = 64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Run SA-IS on ``text``, which must end with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    sorter = _InducedSorter(text, is_s_type)

    # Inducing from unsorted LMS (leftmost S-type) positions sorts the LMS substrings.
    lms_idx = np.full(len(text), _EMPTY, np.int32)
    lms_idx[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_idx[sorter.induce(lms_positions)]
    lms_order = lms_order[lms_order != _EMPTY]
    reduced_text = _rank_lms_substrings(text, lms_positions, lms_order)
    if reduced_text.max() + 1 < len(reduced_text):
        lms_order = _sort_suffixes(reduced_text)
    return sorter.induce(lms_positions[lms_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). The last suffix is S-type."""
    offsets = run_offsets(text)
    symbols = text[offsets[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(offsets))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the reduced text: the dense rank of each LMS substring."""
    starts = lms_positions[lms_order]
    sizes = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    differs = sizes[1:] != sizes[:-1]
    same_size_idx = np.flatnonzero(~differs)
    if len(same_size_idx):
        left = concat_ranges(starts[same_size_idx], sizes[same_size_idx])
        right = left + np.repeat(
            starts[same_size_idx + 1] - starts[same_size_idx], sizes[same_size_idx]
        )
        differs[same_size_idx] = np.logical_or.reduceat(
            text[left] != text[right], sizes_to_offsets(sizes[same_size_idx])[:-1]
        )
    ranks = np.empty(len(lms_order), np.int32)
    ranks[lms_order] = sizes_to_offsets(differs)
    return ranks


class _InducedSorter:
    """Sorts suffixes into one bucket per symbol, with L-type suffixes before S-type ones."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        sizes = np.bincount(2 * text + is_s_type, minlength=2 * int(text.max()) + 2)
        self._text = text
        self._bounds = sizes_to_offsets(sizes)
        self._smaller_slot = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        # Map suffix i to the bucket of suffix i - 1, with one array per predecessor type (L, S).
        self._larger_before, self._smaller_before = (
            np.append(np.int32(_EMPTY), np.where(type_mask, text, _EMPTY)[:-1])
            for type_mask in (~is_s_type, is_s_type)
        )

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce L-type suffixes from the LMS ones left to right, then S-type right to left."""
        size = len(self._text)
        # Suffix 0 induces nothing, so it is a safe placeholder for slots without an LMS suffix.
        suffix_array = np.where(self._smaller_slot, 0, _EMPTY)
        _append_to_buckets(
            suffix_array,
            self._bounds[1::2].copy(),
            lms_positions,
            self._text[lms_positions],
        )
        _induce_pass(suffix_array, self._larger_before, self._bounds[:-1:2].copy())

        reversed_array = np.where(self._smaller_slot, _EMPTY, suffix_array)[::-1].copy()
        reversed_array[-1] = size - 1
        _induce_pass(reversed_array, self._smaller_before, size - self._bounds[2::2])
        return reversed_array[::-1]


def _append_to_buckets(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    suffixes: np.ndarray,
    buckets: np.ndarray,
):
    """Write suffixes at their bucket heads in input order, and advance the heads."""
    input_idx = np.arange(len(buckets))
    sort_keys = buckets.astype(np.int64) << 32 | input_idx
    sort_keys.sort()
    buckets = sort_keys >> 32
    offsets = run_offsets(buckets)
    unique_buckets = buckets[offsets[:-1]]
    counts = offsets[1:] - offsets[:-1]
    suffix_array[(heads[unique_buckets] - offsets[:-1]).repeat(counts) + input_idx] = (
        suffixes[sort_keys & 0xFFFFFFFF]
    )
    heads[unique_buckets] += counts


def _induce_pass(
    suffix_array: np.ndarray, prev_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Run one induction pass. Slots before the next empty one are final, so they are batched."""
    suffix_view = memoryview(suffix_array)
    prev_buckets_view = memoryview(prev_buckets)
    heads_view = memoryview(heads)
    pos, batch_size = 0, _SMALL_INPUT_SIZE
    while pos < len(suffix_array):
        lookahead = suffix_array[pos : pos + 4 * batch_size + 16 * _SMALL_INPUT_SIZE]
        min_idx = int(lookahead.argmin())
        batch_size = min_idx if lookahead[min_idx] == _EMPTY else len(lookahead)
        if batch_size >= _SMALL_INPUT_SIZE:
            buckets = prev_buckets[lookahead[:batch_size]]
            valid_idx = (buckets != _EMPTY).nonzero()[0]
            _append_to_buckets(
                suffix_array, heads, lookahead[valid_idx] - 1, buckets[valid_idx]
            )
        else:
            batch_size = _SMALL_INPUT_SIZE
            for suffix in suffix_view[pos : pos + batch_size]:
                bucket = prev_buckets_view[suffix]
                if bucket != _EMPTY:
                    suffix_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
        pos += batch_size


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its sorted predecessor, in text order.

    If both suffixes are preceded by the same byte, then ``PLCP[i] = PLCP[i - 1] - 1``. Only the
    remaining, irreducible positions are compared directly.
    """
    size = len(data)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array[:-1])[:size]
    prev_bytes = np.concatenate(([-1], data[:-1], [-2]), dtype=np.int16)
    irreducible = np.flatnonzero(prev_bytes[:size] != prev_bytes[predecessors])
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length at each pair of offsets, using windows of doubling size."""
    max_lengths = len(data) - np.maximum(left, right)
    padded = np.append(data, np.zeros(len(data) + 16, np.uint8))
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    offset = 0
    width = 16
    while len(active):
        windows = sliding_window_view(padded, width)
        differs = windows[left[active] + offset] != windows[right[active] + offset]
        first_mismatch = differs.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | differs[:, 0]
        lengths[active] = offset + np.where(has_mismatch, first_mismatch, width)
        offset, width = offset + width, 2 * width
        active = active[~has_mismatch & (max_lengths[active] > offset)]
    return np.minimum(lengths, max_lengths)
