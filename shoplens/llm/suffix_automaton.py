"""Suffix automaton of many word sequences: it follows the longest part of any of them that
a text's words end with, one step for each word."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """All runs of words of the added items.

    A run counts as found if it is ``window`` words long, or a whole item of fewer words.
    """

    def __init__(self, window: int):
        self.window = window
        self.steps: list[dict[bytes, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        self.items: list[tuple[Hashable, Sequence[bytes]]] = []

    def add(self, item: Hashable, words: Sequence[bytes]) -> None:
        """Add an item's words. Call ``finish`` after the last item."""
        if words:
            self.items.append((item, words))
            state = 0
            for word in words:
                state = self._extend(state, word)

    def finish(self) -> SuffixAutomaton:
        """Note at each state which found runs end there, and the items that hold them."""
        holders: dict[int, set] = defaultdict(set)
        whole: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        for item, words in self.items:
            state = 0
            for at, word in enumerate(words, 1):
                state = self.steps[state][word]
                if at >= self.window:
                    holders[self._ending(state, self.window)].add(item)
            if len(words) < self.window:
                whole[self._ending(state, len(words))][len(words)].add(item)
        # Links lead to shorter runs, so states in order of length find their links' entries ready.
        self.found: list[tuple[tuple[int, frozenset], ...]] = [()] * len(self.links)
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__):
            here = sorted(whole[state].items()) if state in whole else []
            if state in holders:
                here.append((self.window, holders[state]))
            self.found[state] = (*self.found[self.links[state]], *((size, frozenset(held)) for size, held in here))
        self.items = []
        return self

    def search(self, words: Iterable[bytes]) -> tuple[list[list[int]], set]:
        """The stretches ``[start, end]`` of words that found runs cover, and the runs' items."""
        steps, links, lengths, found = self.steps, self.links, self.lengths, self.found
        spans: list[list[int]] = []
        runs: set[frozenset] = set()
        state = length = 0
        for end, word in enumerate(words, 1):
            to = steps[state].get(word)
            while to is None and state:
                state = links[state]
                length = lengths[state]
                to = steps[state].get(word)
            if to is None:
                continue
            state = to
            length += 1
            start = end
            for size, items in found[state]:
                if size <= length:
                    runs.add(items)
                    start = end - size
            if start < end:
                while spans and spans[-1][0] >= start:
                    spans.pop()
                if spans and spans[-1][1] >= start:
                    spans[-1][1] = end
                else:
                    spans.append([start, end])
        return spans, set().union(*runs)

    def _ending(self, state: int, length: int) -> int:
        """The state that holds the last ``length`` words of a run that ends at ``state``."""
        while self.lengths[self.links[state]] >= length:
            state = self.links[state]
        return state

    def _extend(self, last: int, word: bytes) -> int:
        known = self.steps[last].get(word)
        if known is not None:
            return known if self.lengths[known] == self.lengths[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.lengths[last] + 1, 0)
        at = last
        while at >= 0 and word not in self.steps[at]:
            self.steps[at][word] = new
            at = self.links[at]
        if at >= 0:
            known = self.steps[at][word]
            self.links[new] = known if self.lengths[known] == self.lengths[at] + 1 else self._split(at, word, known)
        return new

    def _split(self, at: int, word: bytes, known: int) -> int:
        """A state of its own for the runs of ``known`` that continue ``at``."""
        new = self._state(dict(self.steps[known]), self.lengths[at] + 1, self.links[known])
        self.links[known] = new
        while at >= 0 and self.steps[at].get(word) == known:
            self.steps[at][word] = new
            at = self.links[at]
        return new

    def _state(self, steps: dict[bytes, int], length: int, link: int) -> int:
        self.steps.append(steps)
        self.lengths.append(length)
        self.links.append(link)
        return len(self.links) - 1
