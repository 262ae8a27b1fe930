"""Find the minimum-cost edits per chunk that make a conversation's roles match `(system? (user assistant)+)?`.

A chunk is encoded as a string with one symbol per row: its role's initial, or `x` for any other role, in upper case
if the text is truncated. `UNUSABLE` marks a row that must be deleted, and `END` follows a conversation's last row.

A cost vector holds the remaining cost of the conversation from each state. Vectors are normalised by
subtracting their minimum, so those that differ only by a constant compare equal.
"""

from dataclasses import dataclass, field
from math import inf
from typing import NamedTuple

# A state is the role of the last row in the output so far.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLE_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
_EXPECTED_NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

DELETE, INSERT, KEEP, REROLE = "DIKR"
UNUSABLE, END = "-", "$"

CostVector = tuple[float, ...]

# Initial estimate of a chunk's exit costs, before later chunks are known. It is exact after `END`.
ZERO_COSTS: CostVector = (0.0,) * len(STATES)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free; `truncated` is added for a truncated row unless it is deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost something, and a truncated row cannot earn"
            )


class Move(NamedTuple):
    edit: str
    target: int
    cost: int


@dataclass(frozen=True)
class Lattice:
    """A dynamic programming lattice over role states. Steps are cached because few distinct cost vectors can occur."""

    prices: EditCosts
    _steps: dict[tuple[str, CostVector], tuple[CostVector, float, list[Move]]] = field(
        default_factory=dict
    )

    def sweep(self, symbols: str, costs: CostVector) -> tuple[CostVector, float]:
        """Run a backward pass from a chunk's exit `costs`, returning its entry costs and the normalisation offset."""
        total_offset = 0.0
        for symbol in reversed(symbols):
            costs, offset, _ = self._step(symbol, costs)
            total_offset += offset
        return costs, total_offset

    def fix_up(
        self,
        symbols: str,
        costs: CostVector,
        assumed_costs: CostVector,
        entry_costs: CostVector,
    ) -> CostVector:
        """Recompute `entry_costs` for new exit `costs`, stopping on convergence with the pass from `assumed_costs`."""
        for symbol in reversed(symbols):
            if costs == assumed_costs:
                return entry_costs
            costs = self._step(symbol, costs)[0]
            assumed_costs = self._step(symbol, assumed_costs)[0]
        return costs

    def transfers(self, symbols: str) -> list[float]:
        """Return a chunk's flattened transfer matrix: the minimum cost for each (exit state, entry state) pair."""
        sweeps = (
            self.sweep(
                symbols, tuple(0.0 if state == exit_state else inf for state in STATES)
            )
            for exit_state in STATES
        )
        return [cost + offset for entry_costs, offset in sweeps for cost in entry_costs]

    def trace(
        self, symbols: str, costs: CostVector, state: int
    ) -> tuple[list[tuple[int, Move]], int]:
        """Return the optimal moves from `state`, and the final state.

        Each move is paired with the position of the row that it consumes or precedes. Ties go to the alphabetically
        first edit, which yields the lexicographically smallest audit string.
        """
        best_moves = []
        for symbol in reversed(symbols):
            costs, _, moves = self._step(symbol, costs)
            best_moves.append(moves)
        path = []
        for position, moves in enumerate(reversed(best_moves)):
            while moves[state].edit == INSERT:
                path.append((position, moves[state]))
                state = moves[state].target
            if moves[state].edit:
                path.append((position, moves[state]))
            state = moves[state].target
        return path, state

    def _step(
        self, symbol: str, next_costs: CostVector
    ) -> tuple[CostVector, float, list[Move]]:
        """Return the cost vector before `symbol`, its normalisation offset, and the best move from each state."""
        if (symbol, next_costs) not in self._steps:
            best = [
                min(
                    (
                        (move.cost + next_costs[move.target], move)
                        for move in self._moves(symbol, state)
                    ),
                    default=(inf, ()),
                )
                for state in STATES
            ]
            # Two relaxation passes suffice: any state reachable by insertions is at most two insertions away.
            for state, next_role in [*_EXPECTED_NEXT_ROLE.items()] * 2:
                best[state] = min(
                    best[state],
                    (
                        self.prices.insert + best[next_role][0],
                        Move(INSERT, next_role, self.prices.insert),
                    ),
                )
            costs, moves = zip(*best)
            offset = min(costs) if min(costs) < inf else 0.0
            self._steps[symbol, next_costs] = (
                tuple(cost - offset for cost in costs),
                offset,
                list(moves),
            )
        return self._steps[symbol, next_costs]

    def _moves(self, symbol: str, state: int) -> list[Move]:
        """Return the valid moves that consume `symbol` from `state`."""
        if symbol == END:
            return [Move("", state, 0)] if state in (START, ASSISTANT) else []
        moves = [Move(DELETE, state, self.prices.delete)]
        if symbol != UNUSABLE:
            next_role = _EXPECTED_NEXT_ROLE[state]
            truncation_cost = self.prices.truncated * symbol.isupper()
            allowed = (next_role, SYSTEM) if state == START else (next_role,)
            moves += [
                Move(KEEP, role, truncation_cost)
                for role in allowed
                if ROLE_NAMES[role][0] == symbol.lower()
            ]
            moves.append(Move(REROLE, next_role, self.prices.rerole + truncation_cost))
        return moves
