"""A hierarchical softmax tree per slot, which selects a word through a few binary decisions.

Word IDs are ordered by slot, then by descending count. Each node is a range of IDs, split at half
its total smoothed count, so frequent words have short paths. The tree is fully determined by the
histogram of word counts per slot, which has at most about ``sqrt(2 * slots * tokens)`` entries.
See Morin and Bengio, "Hierarchical Probabilistic Neural Network Language Model" (2005).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lapsewatch.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets

SMOOTHING = 0.5


class Paths(NamedTuple):
    """Concatenated paths of ``depths`` steps per word: node, prior log odds and direction."""

    depths: np.ndarray
    nodes: np.ndarray
    priors: np.ndarray
    rightward: np.ndarray


@dataclass(frozen=True)
class WordTree:
    """An implicit binary tree over word IDs.

    Words between consecutive ``bounds`` share one entry in ``counts``. ``below`` is the cumulative
    smoothed count at each bound.
    """

    slot_bounds: np.ndarray
    bounds: np.ndarray
    counts: np.ndarray
    below: np.ndarray

    @classmethod
    def of(cls, slots: np.ndarray, counts: np.ndarray, n_words: np.ndarray) -> WordTree:
        """Build a tree from the number of words per (slot, count) pair. No slot may be empty."""
        order = np.lexsort((-counts, slots))
        slots = slots[order]
        counts = counts[order]
        n_words = n_words[order]
        bounds = sizes_to_offsets(n_words)
        cumulative_mass = np.append(0, np.cumsum(n_words * (counts + SMOOTHING)))
        return cls(bounds[run_offsets(slots)], bounds, counts, cumulative_mass)

    @property
    def slot_masses(self) -> np.ndarray:
        return np.diff(self._mass_below(self.slot_bounds))

    def slots_of(self, word_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.slot_bounds, word_ids, "right") - 1

    def counts_of(self, word_ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.bounds, word_ids, "right") - 1]

    def rarest_in(self, slots: np.ndarray) -> np.ndarray:
        return self.slot_bounds[1:][slots] - 1

    def _mass_below(self, word_ids: np.ndarray) -> np.ndarray:
        return np.interp(word_ids, self.bounds, self.below)

    def paths(self, word_ids: np.ndarray) -> Paths:
        """Return each word's path from its slot's root. The path is empty in a single-word slot.

        ``word_ids`` must be in ascending order, so that the words under a node are contiguous and
        each node is split only once.
        """
        low, high, levels = self.slot_bounds[:-1], self.slot_bounds[1:], []
        start_idx, end_idx = np.searchsorted(word_ids, low), np.searchsorted(
            word_ids, high
        )
        depth_deltas = np.zeros(len(word_ids) + 1, np.int64)
        while len(active := np.flatnonzero((high - low > 1) & (end_idx > start_idx))):
            low, high, start_idx, end_idx = (
                arr.take(active) for arr in (low, high, start_idx, end_idx)
            )
            low_mass = self._mass_below(low)
            high_mass = self._mass_below(high)
            median = np.interp((low_mass + high_mass) / 2, self.below, self.bounds)
            split = np.clip(median.round().astype(np.int64), low + 1, high - 1)
            split_mass = self._mass_below(split)
            split_idx = np.searchsorted(word_ids, split)
            levels.append(
                (
                    start_idx,
                    end_idx - start_idx,
                    split,
                    np.log((high_mass - split_mass) / (split_mass - low_mass)),
                )
            )
            depth_deltas[start_idx] += 1
            depth_deltas[end_idx] -= 1
            child_bounds = (
                (low, split),
                (split, high),
                (start_idx, split_idx),
                (split_idx, end_idx),
            )
            low, high, start_idx, end_idx = (
                np.column_stack(pair).ravel() for pair in child_bounds
            )

        depths = np.cumsum(depth_deltas[:-1])
        offsets = sizes_to_offsets(depths)
        nodes, priors = (
            np.empty(offsets[-1], dtype) for dtype in (np.int64, np.float32)
        )
        for level, (start_idx, sizes, split, prior) in enumerate(levels):
            positions = offsets.take(concat_ranges(start_idx, sizes)) + level
            nodes[positions], priors[positions] = split.repeat(sizes), prior.repeat(
                sizes
            )
        return Paths(depths, nodes, priors, word_ids.repeat(depths) >= nodes)
