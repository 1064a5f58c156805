"""Ordered threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the rows that no earlier rule covers, and pruned on the other
third; see Cohen, "Fast Effective Rule Induction" (1995).
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Sample = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, value: np.ndarray | Column) -> np.ndarray | Column:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects rows matching all its conditions.

    ``covered`` counts the labelled rows it matched in training, and ``bad`` those labelled bad.
    """

    conditions: tuple[Condition, ...]
    covered: int
    bad: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...] = ()

    def first_match(self, statistics: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression returning the text of the first matching rule, or null."""
        cases = when(lit(False), lit(""))
        for rule in self.rules:
            predicates = (
                cond.holds(statistics[cond.statistic]) for cond in rule.conditions
            )
            cases = cases.when(reduce(operator.and_, predicates), str(rule))
        return cases


def _covered_rows(
    conditions: Sequence[Condition], sample: Sample, rows: np.ndarray
) -> np.ndarray:
    for condition in conditions:
        rows = rows[condition.holds(sample[condition.statistic][rows])]
    return rows


def _find_best_condition(
    sample: Sample, is_bad: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """Find the split with the highest information gain, breaking ties by the widest margin."""
    total, total_bad = len(rows), is_bad[rows].sum()
    best, best_score = None, (1e-9, 0.0)
    for name, column in sample.items():
        order = rows[np.argsort(column[rows], kind="stable")]
        values = column[order]
        n_below = np.flatnonzero(np.diff(values) > 0) + 1
        if not len(n_below):
            continue
        n_bad_below = np.cumsum(is_bad[order])[n_below - 1]
        sides = (
            (False, n_below, n_bad_below),
            (True, total - n_below, total_bad - n_bad_below),
        )
        for above, n_covered, n_bad in sides:
            gains = n_bad * np.log2(
                np.maximum(n_bad, 1) / n_covered * total / total_bad
            )
            low, high = values[n_below[gains.argmax()] + np.array([-1, 0])]
            score = (gains.max(), (high - low) / values.std())
            if score > best_score:
                best = Condition(name, above, float(low + high) / 2)
                best_score = score
    return best


def _grow_rule(sample: Sample, is_bad: np.ndarray, rows: np.ndarray) -> list[Condition]:
    conditions = []
    while 0 < is_bad[rows].sum() < len(rows) and (
        best := _find_best_condition(sample, is_bad, rows)
    ):
        conditions.append(best)
        rows = _covered_rows([best], sample, rows)
    return conditions


def _laplace_precision(is_bad: np.ndarray) -> float:
    """Return Laplace-smoothed precision, which penalizes rules that cover few rows."""
    return (is_bad.sum() + 1) / (len(is_bad) + 2)


def _prune_rule(
    conditions: list[Condition], sample: Sample, is_bad: np.ndarray, rows: np.ndarray
) -> list[Condition]:
    """Return the shortest prefix of a rule with the best smoothed precision on held-out rows."""
    prefixes = (conditions[:count] for count in range(1, len(conditions) + 1))
    return max(
        prefixes,
        key=lambda prefix: _laplace_precision(
            is_bad[_covered_rows(prefix, sample, rows)]
        ),
    )


def learn_decision_list(
    sample: Sample, is_bad: np.ndarray, min_precision: float
) -> DecisionList:
    """Learn rules that predict ``is_bad``, stopping when one falls below ``min_precision``.

    The sample must already be shuffled. A sample that lacks either class produces no rules.
    """
    rules, rows = [], np.arange(len(is_bad))
    while unpruned := _grow_rule(sample, is_bad, rows[rows % 3 > 0]):
        conditions = _prune_rule(unpruned, sample, is_bad, rows[rows % 3 == 0])
        covered = _covered_rows(conditions, sample, rows)
        if _laplace_precision(is_bad[covered]) < min_precision:
            break
        rules.append(Rule(tuple(conditions), len(covered), int(is_bad[covered].sum())))
        rows = np.setdiff1d(rows, covered, assume_unique=True)
    return DecisionList(tuple(rules))
