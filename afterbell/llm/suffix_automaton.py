"""A generalised suffix automaton that matches windows from many word sequences in one pass."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class WindowAutomaton:
    """Suffix automaton over all word-level substrings of the items (Blumer et al., 1985).

    Each item is a (label, words, window length) tuple. A state represents substrings that are
    suffixes of one another, and is marked with the lengths of those that are windows of an item.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[bytes], int]]):
        self._moves: list[dict[bytes, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        for _, words, _ in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

        self._marks: dict[int, dict[int, set]] = {}
        for label, words, window in items:
            self._mark_windows(label, words, window)

        # The nearest marked state on each state's suffix link chain, or the root if there is none.
        self._nearest_mark = [_ROOT] * len(self._lengths)
        for state in sorted(
            range(1, len(self._lengths)), key=self._lengths.__getitem__
        ):
            inherited = self._nearest_mark[self._links[state]]
            self._nearest_mark[state] = state if state in self._marks else inherited

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._lengths) - 1

    def _solid_target(self, state: int, word: bytes) -> int:
        """Return a transition's target, cloned if needed so its length is the source's plus one."""
        target = self._moves[state][word]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._moves[state]:
            return self._solid_target(state, word)
        new_state = self._add_state({}, _ROOT, self._lengths[state] + 1)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._solid_target(state, word)
        return new_state

    def _mark_windows(
        self, label: Hashable, words: Sequence[bytes], window: int
    ) -> None:
        state = _ROOT
        for end, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._lengths[self._links[state]] >= window:
                state = self._links[state]
            if end >= window:
                self._marks.setdefault(state, {}).setdefault(window, set()).add(label)

    def longest_matches(self, words: Iterable[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest item substring that ends at each word."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        state, length = _ROOT, 0
        for word in words:
            while state != _ROOT and word not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                length = length + 1
            yield state, length

    def windows(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield the state and length of each window that is a suffix of the given match."""
        marked_state = self._nearest_mark[state]
        while marked_state != _ROOT:
            yield from (
                (marked_state, window)
                for window in self._marks[marked_state]
                if window <= length
            )
            marked_state = self._nearest_mark[self._links[marked_state]]

    def labels(self, state: int, length: int) -> set:
        """Return the labels of the items that contain this window."""
        return self._marks[state][length]
