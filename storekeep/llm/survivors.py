"""Online Viterbi decoding that emits each label as soon as later input can no longer change it.

The lowest-cost path into each state is its survivor path. Survivors are the leaves of a reference-counted backpointer
tree, and a branch is freed when its count reaches zero. While the root has a single child, all survivors pass through
that child, so its label is final. Memory is therefore bounded by the span over which the survivors diverge.
"""

from collections.abc import Iterable, Mapping
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """An outgoing edge from a state."""

    target: int
    cost: int
    label: Any


class _Node:
    """A backpointer tree node. ``references`` is its number of children, plus one while it is a survivor."""

    __slots__ = ("children", "label", "parent", "references")

    def __init__(self, parent: "_Node | None", label: Any):
        self.parent = parent
        self.label = label
        self.children = []
        self.references = 1
        if parent:
            parent.children.append(self)
            parent.references += 1


class SurvivorPaths:
    """Tracks the lowest-cost paths from ``state``. Ties go to the earlier transition where the paths first diverge.

    Survivors are ordered by their full unresolved suffixes. Extending them in sequence preserves that order, so ties
    are broken on the full suffixes without traversing them. ``margin`` is the maximum cost advantage of one state over
    another. A survivor that trails by more is pruned, since it can never be optimal and would only delay output.
    """

    def __init__(self, state: int, margin: int):
        self._root = _Node(None, None)
        self._margin = margin
        self._paths = {state: (0, self._root)}

    def costs(self) -> dict[int, int]:
        """Return the cost of each state's survivor path, in tie-breaking order."""
        return {state: cost for state, (cost, _) in self._paths.items()}

    def advance(self, transitions: Mapping[int, Iterable[Transition]]) -> list:
        """Advance one step, given each state's transitions in priority order. Return the newly finalized labels."""
        best = {}
        for state, (cost, node) in self._paths.items():
            for target, transition_cost, label in transitions.get(state, ()):
                if target not in best or cost + transition_cost < best[target][0]:
                    best.pop(target, None)
                    best[target] = (cost + transition_cost, node, label)
        max_cost = min(cost for cost, _, _ in best.values()) + self._margin
        paths = {
            state: (cost, _Node(node, label))
            for state, (cost, node, label) in best.items()
            if cost <= max_cost
        }
        return self._keep(paths, self._paths.values())

    def finish(self, state: int) -> list:
        """Return the remaining labels of the path that ends in ``state``."""
        return self._keep({state: self._paths.pop(state)}, self._paths.values())

    def _keep(
        self, paths: dict[int, tuple[int, _Node]], released: Iterable[tuple[int, _Node]]
    ) -> list:
        for _, node in released:
            node.references -= 1
            while not node.references:
                node.parent.children.remove(node)
                node = node.parent
                node.references -= 1
        self._paths, final_labels = paths, []
        while self._root.references == 1 and self._root.children:
            self._root = self._root.children.pop()
            self._root.parent = None
            final_labels.append(self._root.label)
        return final_labels
