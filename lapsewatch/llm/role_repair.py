"""Find the minimum-cost edits that make a sequence of chat roles valid."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import product
from typing import NamedTuple

START, END = "start", "end"

# Valid role order: an optional system message, then alternating user and assistant turns.
ALLOWED_TRANSITIONS = {
    START: ("user", "system"),
    "user": ("assistant",),
    "assistant": ("user", END),
    "system": ("user",),
}
# Alternative role names used by common chat formats.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "ai": "assistant",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "developer": "system",
}


class RepairStep(NamedTuple):
    """Assigns ``role`` to a turn, merged into the previous one or preceded by ``inserted`` ones."""

    role: str
    cost: float
    merged: bool = False
    inserted: tuple[str, ...] = ()


@dataclass(frozen=True)
class TurnAutomaton:
    """State machine of valid turn orders and repair costs. The state is the most recent role."""

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=ALLOWED_TRANSITIONS.copy
    )
    merge_cost: int = 2
    relabel_cost: int = 3
    insert_cost: int = 4
    label_unknown_cost: int = 1

    @cached_property
    def roles(self) -> tuple[str, ...]:
        return tuple(state for state in self.follows if state != START)

    def known_role(self, raw_role: str | None) -> str | None:
        name = (raw_role or "").strip().lower()
        name = name if name in self.roles else ROLE_ALIASES.get(name)
        return name if name in self.roles else None

    @cached_property
    def _moves(self) -> dict[tuple[str, str], RepairStep]:
        """The minimum-cost transition from each state to each role or to ``END``."""
        transitions = {}
        for state in self.follows:
            queue = [(role, ()) for role in self.follows[state]]
            for role, inserted in queue:
                if (state, role) not in transitions:
                    transitions[state, role] = RepairStep(
                        role, self.insert_cost * len(inserted), False, inserted
                    )
                    queue += [
                        (next_role, (*inserted, role))
                        for next_role in self.follows.get(role, ())
                    ]
        for state, role in product(self.follows, (*self.roles, END)):
            best = transitions.setdefault((state, role), RepairStep(role, math.inf))
            if state == role and self.merge_cost <= best.cost:
                transitions[state, role] = RepairStep(
                    role, self.merge_cost, merged=True
                )
        return transitions

    def _step(self, state: str, input_role: str | None, role: str) -> RepairStep:
        transition = self._moves[state, role]
        if input_role == role:
            return transition
        label_cost = self.relabel_cost if input_role else self.label_unknown_cost
        return RepairStep(
            role, transition.cost + label_cost, transition.merged, transition.inserted
        )

    def closing(self, state: str) -> RepairStep:
        return self._moves[state, END]

    def repairs(
        self, input_roles: Sequence[str | None], start_state: str = START
    ) -> dict[str, list[RepairStep]]:
        """Return the minimum-cost steps from ``start_state`` to each reachable final state.

        Uses the Viterbi algorithm. Ties are broken by the order of the roles in ``follows``.
        """
        costs, backpointers = {start_state: 0.0}, []
        for input_role in input_roles:
            best_edges = {}
            for role in self.roles:
                edges = [
                    (state, self._step(state, input_role, role)) for state in costs
                ]
                best_edges[role] = min(
                    edges, key=lambda edge: costs[edge[0]] + edge[1].cost
                )
            costs = {
                role: costs[state] + step.cost
                for role, (state, step) in best_edges.items()
            }
            backpointers.append(best_edges)

        def backtrack(state: str) -> list[RepairStep]:
            steps = []
            for best_edges in reversed(backpointers):
                state, step = best_edges[state]
                steps.append(step)
            return steps[::-1]

        return {
            state: backtrack(state) for state, cost in costs.items() if cost < math.inf
        }

    def repair(
        self,
        input_roles: Sequence[str | None],
        start_state: str = START,
        end_state: str = END,
    ) -> list[RepairStep]:
        """Return one step per turn from ``start_state`` to ``end_state``, plus one for ``END``."""
        paths = self.repairs(input_roles, start_state)
        if end_state != END:
            return paths[end_state]
        return min(
            ([*steps, self.closing(state)] for state, steps in paths.items()),
            key=total_cost,
        )


def total_cost(steps: Sequence[RepairStep]) -> float:
    return sum(step.cost for step in steps)
