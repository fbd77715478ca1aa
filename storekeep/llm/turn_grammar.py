"""The valid role sequence of a conversation, and the edits that repair an invalid one.

A valid conversation is empty, or has an optional system message followed by user/assistant pairs. Roles are encoded
by their first letter, as are edits: Delete, Insert, Keep or Rerole (reassign the role).
"""

from dataclasses import dataclass
from itertools import product

from storekeep.llm.survivors import Transition

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_ROLE_INITIALS = ("s", "u", "a")
# A third consecutive insert would only cycle back to an earlier state.
_MAX_INSERTS = 2


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for a truncated message that is not deleted. Keep costs nothing."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost at least 1, and a truncated message at least 0"
            )

    @property
    def margin(self) -> int:
        """The maximum extra cost for one state to follow another's path: two inserts and deleting a system message."""
        return _MAX_INSERTS * self.insert + self.delete


def next_role_and_state(state: int) -> tuple[str, int]:
    """Return the role assigned to an inserted or reroled message in this state, and the resulting state."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


class Grammar:
    """The transitions from each state, in ASCII order of edit label. Each is zero or more inserts plus one edit."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self._moves = {
            (initial, fault): {
                state: self._moves_from(state, initial, fault) for state in range(END)
            }
            for initial, fault in product((*_ROLE_INITIALS, None), (*FAULTS, None))
        }
        missing = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
        self.closing = {
            state: [Transition(END, count * costs.insert, "I" * count)]
            for state, count in missing.items()
        }

    def moves(self, initial: str, fault: str | None) -> dict[int, list[Transition]]:
        """Return the transitions, by state, that consume a message with this role initial and fault."""
        return self._moves[initial if initial in _ROLE_INITIALS else None, fault]

    def _moves_from(
        self, state: int, initial: str | None, fault: str | None
    ) -> list[Transition]:
        transitions = []
        penalty = self.costs.truncated if fault == TRUNCATED else 0
        for num_inserts in range(_MAX_INSERTS + 1):
            role, next_state = next_role_and_state(state)
            edits = {"D": (state, self.costs.delete)}
            if fault not in (BLANK, DUPLICATE):
                edits["R"] = (next_state, self.costs.rerole + penalty)
                if initial == role[0] or (state, initial) == (START, "s"):
                    edits["K"] = (
                        AFTER_SYSTEM if initial == "s" else next_state,
                        penalty,
                    )
            for edit, (target, cost) in edits.items():
                transitions.append(
                    Transition(
                        target,
                        num_inserts * self.costs.insert + cost,
                        "I" * num_inserts + edit,
                    )
                )
            state = next_state
        cheapest_by_target = {
            transition.target: transition
            for transition in sorted(transitions, reverse=True)
        }
        return sorted(
            cheapest_by_target.values(), key=lambda transition: transition.label
        )
