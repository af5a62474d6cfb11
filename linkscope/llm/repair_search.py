"""Find the minimum-cost edits that make a role sequence valid, using depth-first branch and bound.

A valid sequence is either empty, or an optional system turn followed by user/assistant pairs.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

# The state is the role of the last turn in the repaired prefix.
STATES = NOTHING, SYSTEM, USER, ASSISTANT = range(4)

# For each state, maps the initial of each allowed next role to the resulting state.
_TRANSITIONS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})

# The role assigned by an insertion or role change in each state.
_EXPECTED_ROLES = ("user", "user", "assistant", "user")

# Initial gap between the lower bound and the search's cost limit.
_INITIAL_SLACK = 4


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, plus a penalty for retaining a ``truncated`` turn. Keeping a turn is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class Move(NamedTuple):
    """A one-step transition to ``state``, with its ``cost``, one-letter ``edits`` and the ``roles`` they assign."""

    state: int
    cost: int
    edits: str = ""
    roles: tuple[str, ...] = ()


# The outgoing moves of each state, sorted by edit string. No move's edit string is a prefix of another's.
Step = Sequence[Sequence[Move]]


def turn_step(role_initial: str, fault: str | None, costs: EditCosts) -> Step:
    """Build the candidate moves for a turn. Inserting twice before it, or before deleting it, never lowers the cost."""
    penalty = costs.truncated if fault == "truncated" else 0

    def keep_or_reassign(state: int) -> list[Move]:
        keep_moves = (
            [Move(_TRANSITIONS[state][role_initial], penalty, "K")]
            if role_initial in _TRANSITIONS[state]
            else []
        )
        return [
            *keep_moves,
            Move(
                _state_after_expected(state),
                costs.rerole + penalty,
                "R",
                (_EXPECTED_ROLES[state],),
            ),
        ]

    def build_moves(state: int) -> list[Move]:
        delete_move = Move(state, costs.delete, "D")
        if fault in ("blank", "duplicate"):
            return [delete_move]
        return [
            delete_move,
            *(
                _insertion_move(state, move, costs)
                for move in keep_or_reassign(_state_after_expected(state))
            ),
            *keep_or_reassign(state),
        ]

    return [build_moves(state) for state in STATES]


def closing_step(costs: EditCosts) -> Step:
    """Build the step that inserts any turns needed to complete a conversation. All moves end in ``ASSISTANT``."""

    def build_move(state: int) -> Move:
        is_complete = state in (NOTHING, ASSISTANT)
        return (
            Move(ASSISTANT, 0)
            if is_complete
            else _insertion_move(state, build_move(_state_after_expected(state)), costs)
        )

    return [[build_move(state)] for state in STATES]


def find_min_cost_path(
    steps: Sequence[Step], start: int = NOTHING, end: int = ASSISTANT
) -> list[Move] | None:
    """Return the minimum-cost path from ``start`` to ``end``, or ``None`` if no path exists.

    Ties are broken lexicographically by edit string. The first path in that order deletes every turn,
    which is a poor incumbent. The search therefore starts with a cost limit just above the lower bound,
    and raises it until a path is found or the limit no longer prunes anything.
    """
    bounds = suffix_bounds(steps)
    slack = _INITIAL_SLACK
    while True:
        moves, was_pruned = _branch_and_bound(
            steps, bounds, start, end, bounds[0] + slack
        )
        if moves is not None or not was_pruned:
            return moves
        slack *= 2


def suffix_bounds(steps: Sequence[Step]) -> list[int]:
    """Compute a lower bound on the remaining cost at each position.

    Steps are costed singly or in pairs, each time assuming the cheapest start state.
    """
    bounds, next_costs = [0] * (len(steps) + 2), [0] * len(STATES)
    for index in reversed(range(len(steps))):
        step_costs = [min(move.cost for move in moves) for moves in steps[index]]
        pair_cost = min(
            move.cost + next_costs[move.state]
            for moves in steps[index]
            for move in moves
        )
        bounds[index], next_costs = (
            max(min(step_costs) + bounds[index + 1], pair_cost + bounds[index + 2]),
            step_costs,
        )
    return bounds[:-1]


def compose_steps(steps: Sequence[Step]) -> Step:
    """Collapse ``steps`` into one equivalent step with the best path cost for each pair of states, in edit order."""

    def get_move_indices(start: int, path: list[Move]) -> list[int]:
        states = [start, *(move.state for move in path)]
        return [
            step[state].index(move) for step, state, move in zip(steps, states, path)
        ]

    def build_moves(start: int) -> list[Move]:
        paths = [
            path for end in STATES if (path := find_min_cost_path(steps, start, end))
        ]
        paths.sort(key=lambda path: get_move_indices(start, path))
        return [Move(path[-1].state, sum(move.cost for move in path)) for path in paths]

    return [build_moves(start) for start in STATES]


def _branch_and_bound(
    steps: Sequence[Step], bounds: Sequence[int], start: int, end: int, cost_limit: int
) -> tuple[list[Move] | None, bool]:
    """Return the best path costing less than ``cost_limit``, if any, and whether a bound pruned any prefix.

    Prefixes are explored in edit order. A prefix that ties with the incumbent, or with an earlier
    prefix at the same step and state, therefore loses the tie-break and can be pruned.
    """
    best_cost = cost_limit
    best_path = None
    was_pruned = False
    # States before the first user turn cannot be re-entered, so if ``end`` is one of them, exclude all later states.
    min_cost = [
        [math.inf if end >= USER or state <= end else 0 for state in STATES]
        for _ in bounds
    ]
    stack = [(0, start, 0, ())]
    while stack:
        index, state, cost, path = stack.pop()
        if cost >= min_cost[index][state]:
            continue
        min_cost[index][state] = cost
        if cost + bounds[index] >= best_cost:
            was_pruned = True
        elif index < len(steps):
            stack += [
                (index + 1, move.state, cost + move.cost, (path, move))
                for move in steps[index][state][::-1]
            ]
        elif state == end:
            best_cost, best_path = cost, path
    moves = None if best_path is None else []
    while best_path:
        best_path, move = best_path
        moves.insert(0, move)
    return moves, was_pruned


def _state_after_expected(state: int) -> int:
    return _TRANSITIONS[state][_EXPECTED_ROLES[state][0]]


def _insertion_move(state: int, next_move: Move, costs: EditCosts) -> Move:
    return Move(
        next_move.state,
        costs.insert + next_move.cost,
        "I" + next_move.edits,
        (_EXPECTED_ROLES[state], *next_move.roles),
    )
