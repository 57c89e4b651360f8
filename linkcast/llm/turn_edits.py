"""Minimum-cost edits that make a conversation's roles match ``(system? (user assistant)+)?``.

The dynamic program processes turns from last to first, computing the remaining cost from each
state. Its backpointers, one byte per turn, are then followed from the first turn. Ties are broken
at each step in favour of the edit whose code sorts first.
"""

from collections.abc import Callable, Iterator
from math import inf

# The state is the role of the previous turn, or START if there is none.
STATES = START, SYSTEM, USER, ASSISTANT = range(4)
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
EDITS = DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATION_COST = 5

# The insertions needed to complete a conversation that ends in each state.
CLOSING_EDITS = ("", 2 * INSERT, INSERT, "")
CLOSING_COSTS = tuple(COSTS[INSERT] * len(inserts) for inserts in CLOSING_EDITS)

Costs = tuple[float, ...]


def step_back(after: Costs, initial: str, fault: int) -> tuple[Costs, int, int]:
    """Compute the per-state costs before a turn from the costs ``after`` it.

    ``initial`` is the first letter of the turn's role. Returns the costs relative to their
    minimum, that minimum, and a backpointer that packs each state's best edit into two bits.
    """

    def choose_best_edit(state: int) -> tuple[float, str]:
        edits = [DELETE]
        if fault not in (BLANK, DUPLICATE):
            is_valid_role = initial == expected_role(state)[0] or (state, initial) == (
                START,
                "s",
            )
            edits += [KEEP, REROLE] if is_valid_role else [REROLE]
        return min(
            (_edit_cost(edit, fault) + after[_next_state(state, edit, initial)], edit)
            for edit in edits
        )

    choices = [choose_best_edit(state) for state in STATES]
    for state in reversed(STATES):
        insert_cost = COSTS[INSERT] + choices[_next_state(state, INSERT)][0]
        choices[state] = min(choices[state], (insert_cost, INSERT))
    min_cost = min(cost for cost, _ in choices)
    pointer = sum(
        EDITS.index(edit) << 2 * state for state, (_, edit) in enumerate(choices)
    )
    return tuple(cost - min_cost for cost, _ in choices), min_cost, pointer


class ForwardPass:
    """Dynamic programming state for a sequence of turns with the given terminal ``costs``.

    Relative costs take few distinct values, so ``step`` should be a memoized :func:`step_back`.
    """

    def __init__(
        self, costs: Costs, step: Callable[[Costs, str, int], tuple[Costs, int, int]]
    ):
        self.pointers = bytearray()
        self._relative = costs
        self._base = 0
        self._step = step

    def prepend(self, initial: str, fault: int) -> None:
        """Add the turn that precedes those processed so far."""
        self._relative, min_cost, pointer = self._step(self._relative, initial, fault)
        self._base += min_cost
        self.pointers.append(pointer)

    def cost_from(self, state: int) -> float:
        """Return the minimum cost when starting in ``state``, or infinity if infeasible."""
        return self._base + self._relative[state]


def costs_ending_in(state: int) -> Costs:
    """Return terminal costs that force a sequence of turns to end in ``state``."""
    return tuple(0 if end_state == state else inf for end_state in STATES)


def expected_role(state: int) -> str:
    """Return the role expected for the next turn."""
    return "assistant" if state == USER else "user"


def backtrack_edits(
    pointers: bytes, roles: list[str], state: int, close: bool = False
) -> str:
    """Reconstruct the edit script from the backpointers, starting in ``state``.

    If ``close`` is set, append the insertions needed to complete the conversation.
    """
    script = []
    for pointer, role in zip(reversed(pointers), roles):
        edit = INSERT
        while edit == INSERT:
            edit = EDITS[pointer >> 2 * state & 3]
            state = _next_state(state, edit, role[:1])
            script.append(edit)
    return "".join(script) + (CLOSING_EDITS[state] if close else "")


def apply(
    script: str, roles: list[str], texts: list[str], state: int
) -> Iterator[tuple[str, str]]:
    """Apply the edit script and yield the role and text of each resulting turn."""
    turns = zip(roles, texts)
    for edit in script:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit != DELETE:
            yield role if edit == KEEP else expected_role(state), text
        state = _next_state(state, edit, role[:1])


def _next_state(state: int, edit: str, initial: str = "") -> int:
    if edit == DELETE:
        return state
    if edit == KEEP and initial == "s":
        return SYSTEM
    return ASSISTANT if state == USER else USER


def _edit_cost(edit: str, fault: int) -> int:
    return COSTS[edit] + TRUNCATION_COST * (fault == TRUNCATED and edit != DELETE)
