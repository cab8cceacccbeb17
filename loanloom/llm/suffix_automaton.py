"""A generalised suffix automaton: the minimal automaton that accepts every substring of several sequences.

A state represents the substrings with the same set of end positions. These are the suffixes of its longest
substring, down to one token longer than the longest substring of its suffix link's target.
"""

from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple

_ROOT_STATE = 0
_NO_STATE = -1


class Item(NamedTuple):
    """A sequence to search for. It matches wherever ``width`` consecutive ``tokens`` occur."""

    name: Hashable
    tokens: Sequence[int]
    width: int


class Matches(NamedTuple):
    """Spans of matched windows, their item names, and the length of the longest match containing a window."""

    spans: list[tuple[int, int]]
    names: set
    longest: int


class SuffixAutomaton(NamedTuple):
    """Stores each state's transitions (``moves``), suffix link and longest substring length.

    ``windows`` maps state and width to the names of the items containing that window. ``marked`` maps each
    state to the nearest state with windows on its suffix link path (including itself), or else to the root.
    """

    moves: list[dict[int, int]]
    link: list[int]
    length: list[int]
    windows: dict[int, dict[int, set]]
    marked: list[int]

    @classmethod
    def build(cls, items: Sequence[Item]) -> "SuffixAutomaton":
        automaton = cls([{}], [_NO_STATE], [0], {}, [_ROOT_STATE])
        for item in items:
            state = _ROOT_STATE
            for token in item.tokens:
                state = automaton._extend(state, token)
        for item in items:
            automaton._mark_windows(item)
        _, link, length, windows, marked = automaton
        for state in sorted(range(1, len(link)), key=length.__getitem__):
            marked[state] = state if state in windows else marked[link[state]]
        return automaton

    def scan(self, tokens: Iterable[int], start: int = 0) -> Matches:
        """Scan tokens, indexed from ``start``, tracking the longest item substring ending at each one."""
        transitions, link, length, windows, marked = self
        spans, seen, longest_match = [], set(), 0
        state = match_length = 0
        for end, token in enumerate(tokens, start + 1):
            while state != _ROOT_STATE and token not in transitions[state]:
                state = link[state]
                match_length = length[state]
            if token in transitions[state]:
                state = transitions[state][token]
                match_length = match_length + 1
            suffix = marked[state]
            while suffix != _ROOT_STATE:
                for width in windows[suffix]:
                    if width <= match_length:
                        seen.add((suffix, width))
                        spans.append((end - width, end))
                        longest_match = max(longest_match, match_length)
                suffix = marked[link[suffix]]
        return Matches(
            spans,
            set().union(*(windows[suffix][width] for suffix, width in seen)),
            longest_match,
        )

    def _extend(self, last: int, token: int) -> int:
        """Get or create the state for the longest substring of ``last`` followed by ``token``."""
        if token in self.moves[last]:
            return self._split(last, token)
        state = self._new_state({}, _ROOT_STATE, self.length[last] + 1)
        while last != _NO_STATE and token not in self.moves[last]:
            self.moves[last][token] = state
            last = self.link[last]
        if last != _NO_STATE:
            self.link[state] = self._split(last, token)
        return state

    def _split(self, source: int, token: int) -> int:
        """Return the transition's target state, cloning it if it also represents longer substrings."""
        target = self.moves[source][token]
        if self.length[target] == self.length[source] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.link[target], self.length[source] + 1
        )
        self.link[target] = clone
        while source != _NO_STATE and self.moves[source].get(token) == target:
            self.moves[source][token] = clone
            source = self.link[source]
        return clone

    def _new_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        self.marked.append(_ROOT_STATE)
        return len(self.moves) - 1

    def _mark_windows(self, item: Item) -> None:
        state = _ROOT_STATE
        for prefix_length, token in enumerate(item.tokens, 1):
            state = self.moves[state][token]
            if prefix_length >= item.width:
                while self.length[self.link[state]] >= item.width:
                    state = self.link[state]
                self.windows.setdefault(state, {}).setdefault(item.width, set()).add(
                    item.name
                )
