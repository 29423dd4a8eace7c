"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1987)."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Recognises every contiguous word sequence in any item. Words are ids below ``vocab_size``.

    A state represents the sequences that share the same end positions in the items; its suffix link
    points to the state of the longest suffix outside that set. The windows of an item are its
    n-grams of ``window`` words, or the whole item if it is shorter.
    """

    def __init__(
        self, items: Sequence[Sequence[int]], vocab_size: int, window: int
    ) -> None:
        self._alphabet, self._window = vocab_size, window
        self._longest, self._link = [0], [-1]
        transitions: list[dict[int, int]] = [{}]
        for item in items:
            state = ROOT
            for word in item:
                state = self._extend(transitions, state, word)
        # A single flat transition table uses a fraction of the memory of one dict per state.
        self._moves = {
            state * vocab_size + word: target
            for state, outgoing in enumerate(transitions)
            for word, target in outgoing.items()
        }
        self.items_of = self._window_owners(items)
        self._nearest_window = self._nearest(self.items_of)

    def _add_state(
        self, transitions: list[dict[int, int]], max_length: int, clone_from: int | None
    ) -> int:
        self._longest.append(max_length)
        self._link.append(ROOT if clone_from is None else self._link[clone_from])
        transitions.append({} if clone_from is None else dict(transitions[clone_from]))
        return len(transitions) - 1

    def _exact_target(
        self, transitions: list[dict[int, int]], state: int, word: int
    ) -> int:
        """Return the state whose longest sequence is that of ``state`` followed by ``word``.

        Clones the transition target if no such state exists yet.
        """
        target = transitions[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._link[target] = self._add_state(
            transitions, self._longest[state] + 1, target
        )
        while state >= ROOT and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = self._link[state]
        return clone

    def _extend(self, transitions: list[dict[int, int]], state: int, word: int) -> int:
        if word in transitions[state]:
            return self._exact_target(transitions, state, word)
        new_state = self._add_state(transitions, self._longest[state] + 1, None)
        while state >= ROOT and word not in transitions[state]:
            transitions[state][word] = new_state
            state = self._link[state]
        if state >= ROOT:
            self._link[new_state] = self._exact_target(transitions, state, word)
        return new_state

    def _nearest(self, marked: Iterable[int]) -> list[int]:
        """Map each state to its nearest marked suffix-link ancestor (itself included), or ROOT."""
        nearest = [ROOT] * len(self._link)
        for state in marked:
            nearest[state] = state
        for state in sorted(range(1, len(nearest)), key=self._longest.__getitem__):
            nearest[state] = nearest[state] or nearest[self._link[state]]
        return nearest

    def _window_owners(
        self, items: Sequence[Sequence[int]]
    ) -> dict[int, tuple[int, ...]]:
        """Map each state that represents a window to the indices of the items with that window."""
        suffix_window_state = self._nearest(
            state
            for state in range(1, len(self._link))
            if self._longest[self._link[state]] < self._window <= self._longest[state]
        )
        items_by_state = defaultdict(set)
        for item_idx, item in enumerate(items):
            for state, length in self.matches(item):
                if length >= self._window:
                    items_by_state[suffix_window_state[state]].add(item_idx)
                elif length == len(item):
                    items_by_state[state].add(item_idx)
        return {
            state: tuple(item_indices) for state, item_indices in items_by_state.items()
        }

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each word, yield the state and length of the longest suffix found in any item."""
        transitions = self._moves
        vocab_size = self._alphabet
        suffix_links = self._link
        max_lengths = self._longest
        state = length = 0
        for word in words:
            while (
                target := transitions.get(state * vocab_size + word)
            ) is None and state != ROOT:
                state = suffix_links[state]
                length = max_lengths[state]
            state, length = (ROOT, 0) if target is None else (target, length + 1)
            yield state, length

    def windows(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield each matched window's start, end and state, and the longest match length there."""
        for end, (state, length) in enumerate(self.matches(words), start=1):
            state = self._nearest_window[state]
            while state != ROOT:
                size = min(self._longest[state], self._window)
                if size <= length:
                    yield end - size, end, state, length
                state = self._nearest_window[self._link[state]]
