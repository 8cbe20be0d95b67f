"""A generalised suffix automaton over the words of benchmark items."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognizes every contiguous word sequence in any item, using at most two states per word.

    An item's windows are its n-grams of ``window_size`` words, or the whole item if it is
    shorter. Each state stores the windows that end at that state.
    """

    def __init__(self, items: Sequence[Sequence[int]], window_size: int):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._windows = self._find_windows(items, window_size)

    def longest_matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            yield state, length

    def windows_in(
        self, words: Iterable[int]
    ) -> Iterator[tuple[int, int, int, set[int]]]:
        """Yield (end offset, window size, longest match length, item ids) per window occurrence."""
        for end, (state, length) in enumerate(self.longest_matches(words), 1):
            for size, item_ids in self._windows[state]:
                if size <= length:
                    yield end, size, length, item_ids

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _extend(self, last: int, word: int) -> int:
        if word in self._moves[last]:
            return self._exact_target(last, word)
        state = self._add_state(self._lengths[last] + 1, 0, {})
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = state
            last = self._links[last]
        if last >= 0:
            self._links[state] = self._exact_target(last, word)
        return state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the target state for ``word``, cloning it if it also covers longer sequences."""
        target = self._moves[state][word]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(length, self._links[target], dict(self._moves[target]))
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _find_windows(
        self, items: Sequence[Sequence[int]], window_size: int
    ) -> list[tuple]:
        """Return each state's windows as (size, item ids), including those via suffix links."""
        states_by_length = sorted(
            range(1, len(self._moves)), key=self._lengths.__getitem__
        )
        window_states = list(range(len(self._moves)))
        for state in states_by_length:
            if self._lengths[self._links[state]] >= window_size:
                window_states[state] = window_states[self._links[state]]
        items_by_state = defaultdict(set)
        for item_id, words in enumerate(items):
            for state, length in self.longest_matches(words):
                if length >= min(window_size, len(words)):
                    items_by_state[window_states[state]].add(item_id)
        windows = [()] * len(self._moves)
        for state in states_by_length:
            windows[state] = windows[self._links[state]]
            if state in items_by_state:
                windows[state] += (
                    (min(window_size, self._lengths[state]), items_by_state[state]),
                )
        return windows
