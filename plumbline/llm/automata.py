"""Probabilistic automata, inferred from example strings by ALERGIA (Carrasco and Oncina, 1994)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

END = ""
# Significance level: the probability of wrongly rejecting two equivalent states as incompatible.
SIGNIFICANCE = 0.05
# Additive smoothing count for symbols never observed in a state.
UNSEEN_PSEUDOCOUNT = 0.01


@dataclass(eq=False)
class _State:
    """An automaton state with its outgoing symbol counts, including end of string, and its transitions."""

    counts: Counter[str] = field(default_factory=Counter)
    successors: dict[str, _State] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton starting at state 0. ``moves[state][symbol]`` is (log probability, next state)."""

    moves: list[dict[str, tuple[float, int]]]
    unseen: list[float]

    @classmethod
    def infer(
        cls,
        examples: Iterable[str],
        alphabet_size: int,
        significance: float = SIGNIFICANCE,
    ) -> Automaton:
        """Build a prefix tree from the examples and merge each state into the first compatible retained state.

        States are processed from the root outwards, most frequent first. Two states are compatible if their
        symbol frequencies are within the Hoeffding bound, as are those of all states reached by the same suffix.
        """
        retained = {_build_prefix_tree(examples): 0}
        while frontier := [
            (src, s)
            for src in retained
            for s, dst in src.successors.items()
            if dst not in retained
        ]:
            parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
            state = parent.successors[symbol]
            match = next(
                (
                    other
                    for other in retained
                    if _are_compatible(other, state, significance)
                ),
                None,
            )
            if match is None:
                retained[state] = len(retained)
            else:
                parent.successors[symbol] = match
                _merge_subtree(state, match)
        moves, unseen = [], []
        for state, state_id in retained.items():
            total = state.counts.total() + UNSEEN_PSEUDOCOUNT * (alphabet_size + 1)
            targets = {
                symbol: retained[dst] for symbol, dst in state.successors.items()
            } | {END: state_id}
            moves.append(
                {
                    s: (math.log((n + UNSEEN_PSEUDOCOUNT) / total), targets[s])
                    for s, n in state.counts.items()
                }
            )
            unseen.append(math.log(UNSEEN_PSEUDOCOUNT / total))
        return cls(moves, unseen)

    def log_likelihood(self, symbols: str) -> float:
        """Return the string's log probability. Symbols unseen in a state are penalised and do not change the state."""
        total, state = 0.0, 0
        for symbol in (*symbols, END):
            log_prob, state = self.moves[state].get(symbol) or (
                self.unseen[state],
                state,
            )
            total += log_prob
        return total


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example, count in sorted(Counter(examples).items()):
        state = root
        for symbol in example:
            state.counts[symbol] += count
            state = state.successors.get(symbol) or state.successors.setdefault(
                symbol, _State()
            )
        state.counts[END] += count
    return root


def _are_compatible(
    retained_state: _State, subtree: _State, significance: float
) -> bool:
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(retained_state, subtree)]
    while pairs:
        left, right = pairs.pop()
        n_left, n_right = left.counts.total(), right.counts.total()
        bound = bound_factor * (n_left**-0.5 + n_right**-0.5)
        symbols = left.counts.keys() | right.counts.keys()
        if any(
            abs(left.counts[s] / n_left - right.counts[s] / n_right) > bound
            for s in symbols
        ):
            return False
        # Prune subtrees with at most bound_factor**2 observations: the bound exceeds 1 for all of their states.
        testable_symbols = (
            s
            for s in right.successors
            if s in left.successors and right.counts[s] > bound_factor**2
        )
        pairs.extend(
            (left.successors[s], right.successors[s]) for s in testable_symbols
        )
    return True


def _merge_subtree(subtree: _State, retained_state: _State) -> None:
    """Add a subtree's counts to the states reached from ``retained_state`` by the same suffixes."""
    pairs = [(subtree, retained_state)]
    while pairs:
        source, target = pairs.pop()
        target.counts.update(source.counts)
        for symbol, successor in source.successors.items():
            if symbol in target.successors:
                pairs.append((successor, target.successors[symbol]))
            else:
                target.successors[symbol] = successor
