"""A generalised suffix automaton over sequences of word ids (Blumer et al., 1985 and 1987)."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

ROOT, NOWHERE = 0, -1


class SuffixAutomaton:
    """Matches every substring of the input sequences, using at most two states per word, and indexes their windows.

    A window is an n-gram of `window` consecutive words, or the entire sequence if it is shorter.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], window: int):
        self._moves: list[dict[int, int]] = [{}]
        self._suffix, self._longest = [NOWHERE], [0]
        for sequence in sequences:
            state = ROOT
            for word in sequence:
                state = self._extend(state, word)
        self._windows = self._mark_windows(sequences, window)
        self._marked_suffix = [NOWHERE] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            suffix_link = self._suffix[state]
            self._marked_suffix[state] = (
                suffix_link
                if suffix_link in self._windows
                else self._marked_suffix[suffix_link]
            )

    def longest_matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each word."""
        state, length = ROOT, 0
        for word in words:
            while state != ROOT and word not in self._moves[state]:
                state = self._suffix[state]
                length = self._longest[state]
            if word in self._moves[state]:
                state = self._moves[state][word]
                length = length + 1
            yield state, length

    def occurrences(self, words: Iterable[int]) -> Iterator[tuple[int, int, set[int]]]:
        """Yield the first and last position of each window in `words`, and the indices of the sequences containing it."""
        for position, (state, match_length) in enumerate(self.longest_matches(words)):
            while state != NOWHERE:
                for length, sequence_indices in self._windows.get(state, {}).items():
                    if length <= match_length:
                        yield position - length + 1, position, sequence_indices
                state = self._marked_suffix[state]

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._suffix.append(suffix_link)
        self._moves.append(transitions)
        return len(self._moves) - 1

    def _extend(self, state: int, word: int) -> int:
        if word in self._moves[state]:
            return self._exact_target(state, word)
        new_state = self._add_state(self._longest[state] + 1, ROOT, {})
        while state != NOWHERE and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._suffix[state]
        if state != NOWHERE:
            self._suffix[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning a state if needed."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, self._suffix[target], dict(self._moves[target])
        )
        self._suffix[target] = clone
        while state != NOWHERE and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._suffix[state]
        return clone

    def _mark_windows(
        self, sequences: Sequence[Sequence[int]], window: int
    ) -> dict[int, dict[int, set[int]]]:
        """Map each state that represents a window to the indices of the sequences containing it, by window length."""
        windows_by_state = defaultdict(dict)
        for sequence_index, sequence in enumerate(sequences):
            state, length = ROOT, min(window, len(sequence))
            for prefix_length, word in enumerate(sequence, start=1):
                state = self._moves[state][word]
                while self._longest[self._suffix[state]] >= length:
                    state = self._suffix[state]
                if prefix_length >= length:
                    windows_by_state[state].setdefault(length, set()).add(
                        sequence_index
                    )
        return dict(windows_by_state)
