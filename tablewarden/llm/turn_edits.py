"""Find the minimum-cost edits that make a conversation an optional system turn followed by user/assistant pairs.

Valid conversations are the paths through a four-state automaton. Edits are found with Hirschberg's divide-and-conquer
algorithm: forward and backward costs determine the state at the midpoint, and each half is then solved recursively.
Only two vectors of four costs are needed at a time.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from math import inf
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
# Additional cost of a truncated turn, unless it is deleted.
TRUNCATION_COST = 1


class Transition(NamedTuple):
    """The minimum-cost transition between two states for one turn or a sequence of turns.

    ``audit`` holds the one-letter edit codes. For a sequence, it holds only their rank among transitions from ``source``.
    """

    source: int
    target: int
    cost: int
    audit: str | int


Step = Sequence[Transition]

# Insert any missing turns after the last one, and reset the automaton for the next conversation.
FINAL_STEP: Step = [
    Transition(state, START, missing * COSTS[INSERT], missing * INSERT)
    for state, missing in {
        START: 0,
        AFTER_SYSTEM: 2,
        AFTER_USER: 1,
        AFTER_ASSISTANT: 0,
    }.items()
]


def get_expected_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the state after its turn."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


@cache
def turn_step(initial: str, fault: str | None) -> Step:
    """Return the transitions for a turn whose role starts with ``initial``. Two insertions before it are never optimal."""
    transitions = []
    penalty = TRUNCATION_COST * (fault == TRUNCATED)
    for source in STATES:
        for state, cost, audit in (
            (source, 0, ""),
            (get_expected_turn(source)[1], COSTS[INSERT], INSERT),
        ):
            transitions.append(
                Transition(source, state, cost + COSTS[DELETE], audit + DELETE)
            )
            if fault not in (BLANK, DUPLICATE):
                role, target = get_expected_turn(state)
                edit = KEEP if initial == role[0] else REROLE
                transitions.append(
                    Transition(
                        source, target, cost + COSTS[edit] + penalty, audit + edit
                    )
                )
                if (state, initial) == (START, "s"):
                    transitions.append(
                        Transition(source, AFTER_SYSTEM, COSTS[KEEP] + penalty, KEEP)
                    )
    return list(
        {
            transition[:2]: transition
            for transition in sorted(transitions, reverse=True)
        }.values()
    )


def compose_steps(steps: Sequence[Step]) -> Step:
    """Compose a sequence of steps into one equivalent step, so that sequences can be solved independently."""
    return [
        Transition(source, target, *best)
        for source in STATES
        for target, best in _forward_pass(steps, source).items()
    ]


def find_min_cost_path(
    steps: Sequence[Step], source: int, target: int
) -> Iterator[Transition]:
    """Yield one transition per step on the minimum-cost path between two states. Break ties by the smallest audit."""

    def solve_range(
        start: int, end: int, start_state: int, end_state: int
    ) -> Iterator[Transition]:
        if end - start == 1:
            yield next(
                transition
                for transition in steps[start]
                if transition[:2] == (start_state, end_state)
            )
            return
        mid = (start + end) // 2
        forward_costs = _forward_pass(
            (steps[index] for index in range(start, mid)), start_state
        )
        backward_costs = _backward_pass(
            (steps[index] for index in reversed(range(mid, end))), end_state
        )
        *_, mid_state = min(
            (cost + backward_costs[state], rank, state)
            for state, (cost, rank) in forward_costs.items()
        )
        yield from solve_range(start, mid, start_state, mid_state)
        yield from solve_range(mid, end, mid_state, end_state)

    return solve_range(0, len(steps), source, target)


def _forward_pass(
    steps: Iterable[Step], start_state: int
) -> dict[int, tuple[int, int]]:
    """Return each reachable state's minimum cost and the lexicographic rank of its best audit among all states.

    All audits end with the edit for the same turn, so none is a prefix of another and later edits cannot reorder them.
    """
    best = {start_state: (0, 0)}
    for step in steps:
        reached = {}
        for source, target, cost, audit in step:
            if source in best:
                path_cost, rank = best[source]
                candidate = (path_cost + cost, rank, audit)
                if target not in reached or candidate < reached[target]:
                    reached[target] = candidate
        sorted_by_audit = sorted(
            (rank, audit, state) for state, (_, rank, audit) in reached.items()
        )
        best = {
            state: (reached[state][0], rank)
            for rank, (_, _, state) in enumerate(sorted_by_audit)
        }
    return best


def _backward_pass(reversed_steps: Iterable[Step], end_state: int) -> list[float]:
    """Return the minimum cost from each state to ``end_state``."""
    costs = [0 if state == end_state else inf for state in STATES]
    for step in reversed_steps:
        next_costs, costs = costs, [inf] * len(STATES)
        for source, target, cost, _ in step:
            if cost + next_costs[target] < costs[source]:
                costs[source] = cost + next_costs[target]
    return costs
