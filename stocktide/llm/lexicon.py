"""Fuzzy matching of possibly misspelled words against a lexicon.

A Levenshtein automaton is intersected with a trie of the terms: each state holds the trie nodes
reachable from the input so far, with their minimum edit distances. States are built lazily and
cached, so matching takes one lookup per character regardless of lexicon size.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

STEM_MARKER = "-"


class Match(NamedTuple):
    """A matched term and its Levenshtein distance from the input word."""

    edits: int
    term: str


def max_edit_distance(term: str) -> int:
    """Return a term's edit limit, which is lower for short terms and stems to avoid false matches."""
    if term.endswith(STEM_MARKER):
        return 1 if len(term) > 7 else 0
    return 2 if len(term) >= 8 else 1 if len(term) >= 4 else 0


@dataclass(eq=False)
class _Node:
    """A trie node. `budget` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    terms: list[str] = field(default_factory=list)
    budget: int = 0


@dataclass(eq=False, slots=True)
class _State:
    """An automaton state. `stem` is the best prefix match so far and `best` the best overall."""

    reached: dict[_Node, int]
    stem: Match | None
    best: Match | None
    following: dict[str, "_State"] = field(default_factory=dict)


class FuzzyLexicon:
    """A fuzzy matcher. Terms match whole words, or prefixes if they end in `STEM_MARKER`."""

    def __init__(self, terms: Iterable[str], max_states: int = 100_000) -> None:
        self._root, self._max_states = _Node(), max_states
        for term in terms:
            path = [self._root]
            for char in term.removesuffix(STEM_MARKER):
                path.append(path[-1].children.setdefault(char, _Node()))
            path[-1].terms.append(term)
            for node in path:
                node.budget = max(node.budget, max_edit_distance(term))
        self._forget_states()

    def match(self, word: str) -> Match | None:
        """Return the closest term within its edit limit, if any, breaking ties lexicographically."""
        if len(self._states) > self._max_states:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.following.get(char) or self._advance(state, char)
            if not state.reached:
                break
        return state.best

    def _forget_states(self) -> None:
        self._states: dict[tuple, _State] = {}
        self._start = self._state([(self._root, 0)], None)

    def _advance(self, state: _State, char: str) -> _State:
        insertions = [(node, edits + 1) for node, edits in state.reached.items()]
        child_transitions = [
            (child, edits + (expected != char))
            for node, edits in state.reached.items()
            for expected, child in node.children.items()
        ]
        state.following[char] = self._state(insertions + child_transitions, state.stem)
        return state.following[char]

    def _state(
        self, transitions: list[tuple[_Node, int]], stem: Match | None
    ) -> _State:
        """Return the state reached by `transitions` and any deletions (their epsilon closure)."""
        min_edits: dict[_Node, int] = {}
        while transitions:
            node, edits = transitions.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                transitions += [(child, edits + 1) for child in node.children.values()]
        matches = [stem] if stem else []
        for node, edits in min_edits.items():
            matches += [
                Match(edits, term)
                for term in node.terms
                if edits <= max_edit_distance(term)
            ]
        stem = min(
            (match for match in matches if match.term.endswith(STEM_MARKER)),
            default=None,
        )
        state = _State(min_edits, stem, min(matches, default=None))
        return self._states.setdefault((frozenset(min_edits.items()), stem), state)
