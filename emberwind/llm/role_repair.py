"""Find the minimum-cost repair of a chat role sequence using dynamic programming.

The state machine tracks the role of the last turn. Each incoming turn is kept, relabelled or merged
into the previous turn, and empty turns may be inserted before it. No text is ever dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

START, END = "start", "end"
# The roles that may follow each state. A conversation must end with an assistant turn.
VALID_TRANSITIONS = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "tool": ("assistant", "tool"),
}
ROLES = ("system", "user", "assistant", "tool")


class Transition(NamedTuple):
    """A state transition: its cost, the empty turns to insert, and the action to apply next."""

    cost: int
    inserted: tuple[str, ...] = ()
    action: str = "keep"


TransitionTable = Mapping[tuple[str, str], Transition]


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair operation. `guess` is the cost of labelling a turn of unknown role."""

    guess: int = 1
    merge: int = 3
    insert: int = 4
    relabel: int = 5
    merge_other_role: int = 7

    def moves(self, label: str | None) -> TransitionTable:
        """Return the cheapest transition per state pair for a turn with this label, or `END`."""
        transitions: dict[tuple[str, str], Transition] = {}

        def keep_cheapest(state: str, role: str, transition: Transition) -> None:
            transitions[state, role] = min(
                transition, transitions.get((state, role), transition)
            )

        for state in VALID_TRANSITIONS:
            for role, inserted in _shortest_insertions(state).items():
                cost = self.insert * len(inserted)
                if role == label:
                    keep_cheapest(state, role, Transition(cost, inserted))
                elif END not in (role, label):
                    cost += self.relabel if label else self.guess
                    keep_cheapest(state, role, Transition(cost, inserted, "relabel"))
            if state != START and label != END:
                cost = self.merge if label in (state, None) else self.merge_other_role
                keep_cheapest(state, state, Transition(cost, (), "merge"))
        return transitions


class Lattice:
    """Minimum-cost (Viterbi) paths from a start state through a sequence of transition tables."""

    def __init__(self, start_state: str, steps: Iterable[TransitionTable]):
        self.costs = {start_state: 0}
        self._trail: list[dict[str, tuple[str, Transition]]] = []
        for transitions in steps:
            costs, backpointers = {}, {}
            for (state, next_state), transition in transitions.items():
                if state in self.costs:
                    cost = self.costs[state] + transition.cost
                    if next_state not in costs or cost < costs[next_state]:
                        costs[next_state], backpointers[next_state] = cost, (
                            state,
                            transition,
                        )
            self.costs = costs
            self._trail.append(backpointers)

    def path_to(self, state: str) -> list[tuple[Transition, str]]:
        """Return each step's transition and next state. Ties follow `VALID_TRANSITIONS` order."""
        path = []
        for backpointers in reversed(self._trail):
            previous_state, transition = backpointers[state]
            path.append((transition, state))
            state = previous_state
        return path[::-1]


def _shortest_insertions(state: str) -> dict[str, tuple[str, ...]]:
    """Map each role reachable from `state` to the shortest sequence of turns to insert first."""
    insertions: dict[str, tuple[str, ...]] = {}
    queue = [(state, ())]
    for current_state, path in queue:
        for role in VALID_TRANSITIONS.get(current_state, ()):
            if role not in insertions:
                insertions[role] = path
                queue.append((role, (*path, role)))
    return insertions
