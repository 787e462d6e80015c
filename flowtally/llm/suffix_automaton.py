"""A generalized suffix automaton (Blumer et al., "Complete Inverted Files", 1987)."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Recognizes every substring of the input sequences, using at most two states per symbol.

    A state represents the substrings that share the same end positions. They are suffixes of one
    another: the longest has `lengths[state]` symbols, and the suffix link `links[state]` points to
    the state of the next shorter suffix outside this set.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.lengths, self.links = [0], [-1]
        self._moves: list[dict[int, int]] = [{}]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each symbol."""
        transitions = self._moves
        links = self.links
        lengths = self.lengths
        state, length = ROOT, 0
        for symbol in symbols:
            while (
                next_state := transitions[state].get(symbol)
            ) is None and state != ROOT:
                state = links[state]
                length = lengths[state]
            if next_state is not None:
                state, length = next_state, length + 1
            yield state, length

    def _extend(self, state: int, symbol: int) -> int:
        """Extend the prefix at `state` by `symbol` and return the resulting state."""
        if symbol in self._moves[state]:
            return self._exact_successor(state, symbol)
        new_state = self._add(self.lengths[state] + 1, ROOT, {})
        while state >= 0 and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the transition's target state, cloning it if it also holds longer substrings."""
        target = self._moves[state][symbol]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            self.lengths[state] + 1, self.links[target], dict(self._moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def _add(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self._moves.append(transitions)
        return len(self._moves) - 1
