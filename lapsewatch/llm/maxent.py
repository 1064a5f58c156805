"""Numerical routines for a hashed maximum-entropy model with a class-factored softmax.

The model predicts one of ``width * width`` *slots* in two steps, first the class and then the index
within the class, which needs ``2 * width`` scores instead of one per slot. Each context feature is
hashed to a row of ``width`` weights per step. See Goodman, "Classes for Fast Maximum Entropy
Training" (2001), and Mikolov et al., "Strategies for Training Large Scale Neural Network Language
Models" (2011).

A hierarchical softmax over a ``WordTree`` then predicts the word within the slot, hashing the same
features to one weight per branch decision. Every step uses the actual words as context.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice
from typing import NamedTuple

import numpy as np

from lapsewatch.llm.arrays import (
    GOLDEN,
    Groups,
    sizes_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
)
from lapsewatch.llm.word_tree import WordTree

_TOKENS_AT_ONCE = 2**14
# Sum scores in chunks that fit the CPU cache. Per-weight sums stay cached across softmax steps.
_SCORES_AT_ONCE = 2**12
_CHOICES_AT_ONCE = 8
# Expand tree paths in small token batches, then reuse each feature's weights across many batches.
_PATHS_PER_BATCH = 2**12
_BATCHES_PER_GROUP = 64


@dataclass(frozen=True)
class Architecture:
    """Model dimensions and context features.

    ``features`` lists the lags of each word-level feature: by default a bigram, a trigram and two
    skip-grams. ``slot_features`` help predict the slot from the preceding slots, which are
    informative even after an out-of-vocabulary word. Weights are hashed into ``hash_rows`` rows and
    ``turn_cells`` cells per feature (both prime), so the model size is fixed.
    """

    width: int = 24
    hash_rows: int = 16_381
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    slot_features: tuple[tuple[int, ...], ...] = ((1,), (2,), (3,))
    turn_cells: int = 1_048_573

    def __post_init__(self):
        if not 2 <= self.width <= 256:
            raise ValueError(
                "The width must be from 2 to 256, so that a slot fits 16 bits."
            )

    @property
    def slots(self) -> int:
        return self.width**2

    @property
    def shape(self) -> tuple[int, int, int]:
        return len(self.features) + len(self.slot_features), self.hash_rows, self.width

    @property
    def turn_shape(self) -> tuple[int, int]:
        return len(self.features), self.turn_cells


def _mod_inplace(values: np.ndarray, modulus: int) -> np.ndarray:
    """Compute ``values % modulus`` in place. NumPy division is many times faster than modulo."""
    values -= values // modulus * modulus
    return values


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` using NumPy's fastest path. The indices must be in range."""
    return values.take(indices, axis=0, mode="wrap")


def _hash_contexts(
    features: Sequence[tuple[int, ...]],
    tokens: np.ndarray,
    sizes: np.ndarray,
    n_buckets: int,
) -> list[np.ndarray]:
    """Hash each token's context into ``[0, n_buckets)``, returning one array per feature.

    Hashes use the smallest integer dtype that can hold the sum of two, which is much faster.
    """
    text_starts = sizes_to_offsets(sizes)[:-1]
    hash_dtype = np.min_scalar_type(2 * n_buckets)
    tokens = tokens.astype(np.min_scalar_type(int(tokens.max(initial=0)) + 1))
    tokens += 1

    def shift(values: np.ndarray, lag: int, fill_value: int = 0) -> np.ndarray:
        shifted = np.roll(values, lag)
        shifted[concat_ranges(text_starts, np.minimum(sizes, lag))] = fill_value
        return shifted

    def hash_columns(n_rows: int, columns: Sequence[np.ndarray]) -> np.ndarray:
        hashes = np.empty(n_rows, hash_dtype)
        for start in range(0, n_rows, _TOKENS_AT_ONCE):
            batch = slice(start, start + _TOKENS_AT_ONCE)
            state = np.uint64(0)
            for column in columns:
                state = mix64(state + GOLDEN + column[batch])
            hashes[batch] = _mod_inplace(state, n_buckets) if columns else 0
        return hashes

    # A single token has the same hash at every lag.
    token_hashes, (padding_hash,) = hash_columns(len(tokens), [tokens]), hash_columns(
        1, [np.zeros(1, np.uint64)]
    )
    return [
        (
            shift(token_hashes, lags[0], padding_hash)
            if len(lags) == 1
            else hash_columns(len(tokens), [shift(tokens, lag) for lag in lags])
        )
        for lags in features
    ]


class _SoftmaxStep(NamedTuple):
    """One softmax step for a batch of tokens: the active weight rows, predictions and targets.

    ``chances`` yields each chunk of the batch with its unnormalized probabilities and normalizers.
    """

    batch: slice
    rows: list[np.ndarray]
    chances: Iterator[tuple[slice, np.ndarray, np.ndarray]]
    taken: np.ndarray


@dataclass(frozen=True)
class Weights:
    """Slot weights. ``priors`` holds unigram scores: a row for the classes, then one per class."""

    architecture: Architecture
    priors: np.ndarray
    table: np.ndarray

    @classmethod
    def of_unigrams(cls, architecture: Architecture, masses: np.ndarray) -> Weights:
        """Initialize a model in which each slot's probability is proportional to its mass."""
        by_class = masses.reshape(architecture.width, -1)
        rows = np.vstack([by_class.sum(axis=1), by_class])
        priors = np.log(rows / rows.sum(axis=1, keepdims=True)).astype(np.float32)
        return cls(architecture, priors, np.zeros(architecture.shape, np.float32))

    def _choices(
        self, slots: np.ndarray, sizes: np.ndarray, word_ids: np.ndarray | None
    ) -> Iterator[_SoftmaxStep]:
        architecture = self.architecture
        slots = slots.astype(np.uint32)
        width = architecture.width
        hash_rows = architecture.hash_rows
        # A context's base row predicts the class. The rows after it predict within each class.
        base_rows = _hash_contexts(
            architecture.features,
            slots if word_ids is None else word_ids,
            sizes,
            hash_rows,
        )
        base_rows += _hash_contexts(architecture.slot_features, slots, sizes, hash_rows)
        wrapped_rows = np.arange(hash_rows + width) % hash_rows
        for start in range(0, len(slots), _TOKENS_AT_ONCE):
            batch = slice(start, start + _TOKENS_AT_ONCE)
            class_ids = (slots[batch] // width).astype(np.intp)
            member_ids, row_offsets = slots[batch] - class_ids * width, class_ids + 1
            rows = [base[batch].astype(np.intp) for base in base_rows]
            yield _SoftmaxStep(
                batch, rows, self._chances(np.zeros_like(row_offsets), rows), class_ids
            )
            rows = [_take_unchecked(wrapped_rows, base + row_offsets) for base in rows]
            yield _SoftmaxStep(
                batch, rows, self._chances(row_offsets, rows), member_ids
            )

    def _chances(
        self, prior_rows: np.ndarray, rows: list[np.ndarray]
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        for start in range(0, len(prior_rows), _SCORES_AT_ONCE):
            chunk = slice(start, start + _SCORES_AT_ONCE)
            scores = _take_unchecked(self.priors, prior_rows[chunk])
            for weights, active_rows in zip(self.table, rows):
                scores += _take_unchecked(weights, active_rows[chunk])
            np.exp(scores, out=scores)
            yield chunk, scores, np.einsum("ij->i", scores)

    def log10_probabilities(
        self, slots: np.ndarray, sizes: np.ndarray, word_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the log10 probability of each slot given the preceding ``word_ids``.

        Texts are concatenated, with lengths ``sizes``. Without ``word_ids``, each slot is one word.
        """
        log_probs = np.zeros(len(slots))
        for batch, _, predictions, targets in self._choices(slots, sizes, word_ids):
            for chunk, exp_scores, normalizers in predictions:
                target_scores = _take_unchecked(
                    exp_scores.ravel(),
                    np.arange(0, exp_scores.size, exp_scores.shape[1]) + targets[chunk],
                )
                log_probs[batch][chunk] += np.log10(target_scores / normalizers)
        return log_probs

    def count_features(
        self, slots: np.ndarray, sizes: np.ndarray, word_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the observed and expected feature counts for each weight.

        Their difference is the gradient of the log-likelihood.
        """
        counts = np.zeros((2, self.table.size), np.float32)
        self.add_counts(slots, sizes, word_ids, counts)
        return counts.reshape(2, *self.architecture.shape)

    def add_counts(
        self,
        slots: np.ndarray,
        sizes: np.ndarray,
        word_ids: np.ndarray | None,
        counts: np.ndarray,
    ) -> None:
        """Add the result of ``count_features`` to the start of the two rows of ``counts``."""
        n_features, hash_rows, width = self.architecture.shape
        observed = np.zeros((n_features, hash_rows, width), np.float32)
        # Accumulate two outputs at once, as the real and imaginary parts of a complex number.
        expected = np.zeros((n_features, (width + 1) // 2, hash_rows), np.complex64)
        # ``add.at`` is many times slower on arrays whose dtype object was unpickled.
        pair_buffer = np.zeros((_SCORES_AT_ONCE, expected.shape[1]), np.complex64)
        probs_by_pair = np.empty(
            (expected.shape[1], _CHOICES_AT_ONCE * _TOKENS_AT_ONCE), np.complex64
        )
        steps = self._choices(slots, sizes, word_ids)
        while step_group := list(islice(steps, _CHOICES_AT_ONCE)):
            _, rows, predictions, step_targets = zip(*step_group)
            targets = np.concatenate(step_targets)
            n_filled = 0
            for _, exp_scores, normalizers in chain(*predictions):
                chunk_pairs = pair_buffer[: len(normalizers)]
                np.divide(
                    exp_scores,
                    normalizers[:, None],
                    out=chunk_pairs.view(np.float32)[:, :width],
                )
                probs_by_pair[:, n_filled : n_filled + len(chunk_pairs)] = chunk_pairs.T
                n_filled += len(chunk_pairs)
            for feature, active_rows in enumerate(map(np.concatenate, zip(*rows))):
                np.add.at(
                    observed[feature].reshape(-1),
                    active_rows * width + targets,
                    np.float32(1),
                )
                for sums, probabilities in zip(
                    expected[feature], probs_by_pair[:, :n_filled]
                ):
                    np.add.at(sums, active_rows, probabilities)
        for feature in range(n_features):
            feature_counts = counts[:, feature * hash_rows * width :][
                :, : hash_rows * width
            ]
            feature_counts[0] += observed[feature].ravel()
            feature_counts[1] += (
                expected[feature].T.copy().view(np.float32)[:, :width].ravel()
            )


class _BranchDecisions(NamedTuple):
    """The token, active cells, direction and right-branch log odds of each decision in a batch."""

    batch: np.ndarray
    token: np.ndarray
    cells: list[np.ndarray]
    rightward: np.ndarray
    scores: np.ndarray

    @property
    def odds(self) -> np.ndarray:
        """The odds against the branch that was taken."""
        return np.exp(
            self.scores * (1 - 2 * self.rightward.view(np.int8)), dtype=np.float64
        )


@dataclass(frozen=True)
class WordWeights:
    """The full model: ``of_slots`` predicts the slot, and ``turns`` the tree path to the word."""

    tree: WordTree
    of_slots: Weights
    turns: np.ndarray

    @classmethod
    def of_unigrams(cls, architecture: Architecture, tree: WordTree) -> WordWeights:
        """Initialize a model with word probabilities proportional to their smoothed counts."""
        slot_weights = Weights.of_unigrams(architecture, tree.slot_masses)
        return cls(tree, slot_weights, np.zeros(architecture.turn_shape, np.float32))

    @property
    def size(self) -> int:
        return self.of_slots.table.size + self.turns.size

    def move(self, delta: np.ndarray, start: int = 0) -> None:
        """Add ``delta`` to the weights from offset ``start``, in ``count_features`` order."""
        for table in (self.of_slots.table, self.turns):
            segment = table.reshape(-1)[start : start + len(delta)]
            segment += delta[: len(segment)]
            delta = delta[len(segment) :]
            start = max(start - table.size, 0)

    def _turns(
        self,
        word_ids: np.ndarray,
        sizes: np.ndarray,
        word_groups: Groups,
        order: np.ndarray,
    ) -> Iterator[list[_BranchDecisions]]:
        n_cells = self.of_slots.architecture.turn_cells
        context_hashes = _hash_contexts(
            self.of_slots.architecture.features, word_ids, sizes, n_cells
        )
        paths = self.tree.paths(word_groups.keys)
        node_offsets = _mod_inplace(paths.nodes, n_cells).astype(
            np.min_scalar_type(2 * n_cells)
        )
        path_starts = sizes_to_offsets(paths.depths)
        token_path_ids = word_groups.spread(np.arange(len(paths.depths)))

        def expand_paths(start: int) -> _BranchDecisions:
            batch = order[start : start + _PATHS_PER_BATCH]
            path_ids = _take_unchecked(token_path_ids, batch)
            depths = _take_unchecked(paths.depths, path_ids)
            token_indices = segment_ids(depths)
            decision_indices = _take_unchecked(
                _take_unchecked(path_starts, path_ids) - sizes_to_offsets(depths)[:-1],
                token_indices,
            ) + np.arange(len(token_indices))
            nodes, scores, is_right = (
                _take_unchecked(column, decision_indices)
                for column in (node_offsets, *paths[2:])
            )
            raw_cells = (
                _take_unchecked(_take_unchecked(hashes, batch), token_indices) + nodes
                for hashes in context_hashes
            )
            # Modulo via minimum: unsigned subtraction wraps unless the index is past the last cell.
            cells = [np.minimum(indices, indices - n_cells) for indices in raw_cells]
            return _BranchDecisions(batch, token_indices, cells, is_right, scores)

        batches = map(expand_paths, range(0, len(word_ids), _PATHS_PER_BATCH))
        while batch_group := list(islice(batches, _BATCHES_PER_GROUP)):
            for feature, weights in enumerate(self.turns):
                for _, _, cells, _, scores in batch_group:
                    scores += _take_unchecked(weights, cells[feature].astype(np.intp))
            yield batch_group
            batch_group.clear()

    def log10_probabilities(
        self, word_ids: np.ndarray, sizes: np.ndarray, word_groups: Groups | None = None
    ) -> np.ndarray:
        """Return the log10 probability of each word given the preceding words.

        Texts are concatenated, with lengths ``sizes``. Pass ``word_groups`` to reuse an existing
        grouping of ``word_ids``.
        """
        word_groups = word_groups or Groups(word_ids)
        slots = word_groups.spread(
            self.tree.slots_of(word_groups.keys).astype(np.uint16)
        )
        log_probs = self.of_slots.log10_probabilities(slots, sizes, word_ids)
        # Processing tokens in word ID order improves CPU cache locality for the weights.
        for decisions in chain.from_iterable(
            self._turns(word_ids, sizes, word_groups, word_groups.order)
        ):
            losses = np.log10(1 + decisions.odds)
            log_probs[decisions.batch] -= np.bincount(
                decisions.token, losses, len(decisions.batch)
            )
        return log_probs

    def count_features(
        self, word_ids: np.ndarray, sizes: np.ndarray, totals: np.ndarray
    ) -> None:
        """Add each weight's positive and negative gradient terms to the two rows of ``totals``.

        Their difference is the log-likelihood gradient, and their mean estimates the curvature.
        """
        word_groups = Groups(word_ids)
        branch_offset = self.of_slots.table.size
        slots = word_groups.spread(
            self.tree.slots_of(word_groups.keys).astype(np.uint16)
        )
        self.of_slots.add_counts(slots, sizes, word_ids, totals)
        for batch_group in self._turns(
            word_ids, sizes, word_groups, np.arange(len(word_ids))
        ):
            error_probs = [
                (odds / (1 + odds)).astype(np.float32)
                for odds in (d.odds for d in batch_group)
            ]
            for feature in range(len(self.turns)):
                feature_totals = totals.reshape(-1)[
                    branch_offset + feature * self.turns.shape[1] :
                ]
                for decisions, errors in zip(batch_group, error_probs):
                    indices = (~decisions.rightward).astype(np.intp) * self.size
                    indices += decisions.cells[feature]
                    np.add.at(feature_totals, indices, errors)
