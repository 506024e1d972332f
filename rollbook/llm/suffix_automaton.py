"""A generalised suffix automaton (Blumer et al., 1985) over sequences of words."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT = 0


class Match(NamedTuple):
    """A match of `length` words at `start` in the text and at `offset` in template `template`."""

    start: int
    length: int
    template: int
    offset: int


class SuffixAutomaton:
    """Recognises every contiguous word sequence that occurs in any of the templates.

    Text is scanned in one pass, in amortised constant time per word regardless of template count.
    """

    def __init__(
        self, templates: Sequence[Sequence[Hashable]], min_length: int
    ) -> None:
        self._moves: list[dict] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._needed = [min(min_length, len(words)) for words in templates]
        for words in templates:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

        # (template, end position) pairs for each state that meets the minimum match length.
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for template, words in enumerate(templates):
            for end, state, _ in self.matching_statistics(words):
                while self._lengths[state] >= self._needed[template]:
                    self._ends[state].append((template, end))
                    state = self._links[state]

    def matching_statistics(
        self, words: Iterable[Hashable]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (words consumed, state, longest match length) wherever a match ends."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        vocabulary = transitions[_ROOT]
        state = length = 0
        for end, word in enumerate(words, start=1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state][word]
            length += 1
            yield end, state, length

    def maximal_matches(self, words: Iterable[Hashable]) -> list[Match]:
        """Return all maximal matches that span at least `min_length` words or a whole template."""
        min_length = min(self._needed, default=1)
        longest_by_start = {}
        for end, state, length in self.matching_statistics(words):
            if length < min_length:
                continue
            match_lengths = {}
            while length >= min_length:
                for position in self._ends[state]:
                    match_lengths.setdefault(position, length)
                state = self._links[state]
                length = self._lengths[state]
            for (template, template_end), n in match_lengths.items():
                if n >= self._needed[template]:
                    longest_by_start[end - n, template, template_end - n] = n
        return sorted(
            Match(start, n, *position)
            for (start, *position), n in longest_by_start.items()
        )

    def _extend(self, last: int, word: Hashable) -> int:
        if word in self._moves[last]:
            return self._split(last, word)
        new_state = self._add_state(self._lengths[last] + 1, {}, _ROOT)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._split(last, word)
        return new_state

    def _split(self, state: int, word: Hashable) -> int:
        """Return the state for the longest sequence of `state` plus `word`, cloning if needed."""
        target = self._moves[state][word]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        transitions = dict(self._moves[target])
        clone = self._add_state(
            self._lengths[state] + 1, transitions, self._links[target]
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(self, length: int, transitions: dict, suffix_link: int) -> int:
        self._lengths.append(length)
        self._moves.append(transitions)
        self._links.append(suffix_link)
        return len(self._moves) - 1
