"""A generalised suffix automaton over the words of benchmark items, stored in flat arrays.

It accepts every word n-gram of any item. Streaming a text through it gives the longest match ending
at each word. A *window* is an n-gram long enough to count as contamination.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from commentlab.llm.arrays import lookup_sorted, counts_to_offsets
from commentlab.llm.words import TokenizedBatch

_ROOT = 0
_NONE = -1


@dataclass(frozen=True)
class SuffixAutomaton:
    """An automaton with edges and items in CSR layout. Word ids are indices into ``vocabulary``.

    The windows ending in a state form a linked list, longest first, starting at ``longest_window``
    and following ``shorter_window``. ``pairs`` (the item bigrams) and ``shortest_window_to`` are
    used to skip input segments that cannot match.
    """

    vocabulary: np.ndarray
    pairs: np.ndarray
    shortest_window_to: np.ndarray
    lengths: np.ndarray
    links: np.ndarray
    edge_offsets: np.ndarray
    edge_words: np.ndarray
    edge_targets: np.ndarray
    longest_window: np.ndarray
    shorter_window: np.ndarray
    window_lengths: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray

    def matches(self, words: TokenizedBatch) -> Iterator[tuple[int, int, int]]:
        """Yield (position, longest match length, longest window) for each word ending a window."""
        word_ids = lookup_sorted(self.vocabulary, words.hashes())
        for start, end in self._stretches(word_ids, words.first):
            yield from self._walk(word_ids[start:end].tolist(), start)

    def items_of(self, window: int) -> Iterator[int]:
        """Yield the items that have this window or a shorter window that is a suffix of it."""
        while window != _NONE:
            yield from self.items[
                slice(*self.item_offsets[window : window + 2])
            ].tolist()
            window = self.shorter_window[window]

    def _stretches(
        self, word_ids: np.ndarray, text_starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the (start, end) bounds of the input segments that could contain a window.

        A match cannot span a bigram that occurs in no item, so the input can be split there. In
        uncontaminated text, nearly all resulting segments are too short to contain a window.
        """
        in_vocabulary = word_ids != _NONE
        bigram_ends = np.flatnonzero(in_vocabulary[1:] & in_vocabulary[:-1]) + 1
        bigrams = (
            word_ids[bigram_ends - 1] * len(self.vocabulary) + word_ids[bigram_ends]
        )
        continues_segment = np.zeros(len(word_ids) + 1, bool)
        continues_segment[bigram_ends] = lookup_sorted(self.pairs, bigrams) != _NONE
        continues_segment[text_starts] = False
        bounds = np.flatnonzero(~continues_segment)
        positions = np.flatnonzero(in_vocabulary)
        segment_ids = (np.cumsum(~continues_segment) - 1)[positions]
        long_enough = (
            positions - bounds[segment_ids] + 1
            >= self.shortest_window_to[word_ids[positions]]
        )
        candidates = np.unique(segment_ids[long_enough])
        return zip(bounds[candidates].tolist(), bounds[candidates + 1].tolist())

    def _walk(self, word_ids: list[int], start: int) -> Iterator[tuple[int, int, int]]:
        offsets = self.edge_offsets.data
        edge_words = self.edge_words.data
        targets = self.edge_targets.data
        links = self.links.data
        lengths = self.lengths.data
        longest = self.longest_window.data
        shorter = self.shorter_window.data
        window_lengths = self.window_lengths.data
        state, match_length = _ROOT, 0
        for position, word in enumerate(word_ids, start):
            # The root has an edge for every vocabulary word, so this loop always terminates.
            while True:
                edge = bisect_left(edge_words, word, offsets[state], offsets[state + 1])
                if edge < offsets[state + 1] and edge_words[edge] == word:
                    break
                state = links[state]
                match_length = lengths[state]
            state = targets[edge]
            match_length = match_length + 1
            window = longest[state]
            while window != _NONE and window_lengths[window] > match_length:
                window = shorter[window]
            if window != _NONE:
                yield position, match_length, window


def build_automaton(
    words: TokenizedBatch, window_lengths: np.ndarray
) -> SuffixAutomaton:
    """Build a suffix automaton from tokenised items and the window length of each item."""
    vocabulary, word_ids = np.unique(words.hashes(), return_inverse=True)
    item_indices = words.owners()
    items = [
        word_ids[start:end].tolist() for start, end in zip(words.first, words.first[1:])
    ]
    builder = _AutomatonBuilder()
    for item in items:
        builder.add(item)

    items_by_window = defaultdict(list)
    for item_index, (item, length) in enumerate(zip(items, window_lengths.tolist())):
        for state in set(builder.window_states(item, length)):
            items_by_window[length, state].append(item_index)
    windows = sorted(items_by_window)
    longest_window, shorter_window = builder.chain(windows)

    shortest_window_to = np.full(len(vocabulary), window_lengths.max(initial=0))
    np.minimum.at(shortest_window_to, word_ids, window_lengths[item_indices])
    edges = _to_int32_array(
        [edge for state in builder.edges for edge in sorted(state.items())]
    )
    return SuffixAutomaton(
        vocabulary=vocabulary,
        pairs=np.unique(
            (word_ids[:-1] * len(vocabulary) + word_ids[1:])[
                item_indices[:-1] == item_indices[1:]
            ]
        ),
        shortest_window_to=shortest_window_to,
        lengths=_to_int32_array(builder.lengths),
        links=_to_int32_array(builder.links),
        edge_offsets=counts_to_offsets([len(state) for state in builder.edges]),
        edge_words=edges.flat[0::2],
        edge_targets=edges.flat[1::2],
        longest_window=_to_int32_array(longest_window),
        shorter_window=_to_int32_array(shorter_window),
        window_lengths=_to_int32_array([length for length, _ in windows]),
        item_offsets=counts_to_offsets(
            [len(items_by_window[window]) for window in windows]
        ),
        items=_to_int32_array(
            [item for window in windows for item in items_by_window[window]]
        ),
    )


class _AutomatonBuilder:
    """Incremental builder that tracks each state's edges, suffix link and longest n-gram length."""

    def __init__(self):
        self.edges: list[dict[int, int]] = [{}]
        self.links = [_NONE]
        self.lengths = [0]

    def add(self, item: list[int]) -> None:
        last = _ROOT
        for word in item:
            last = (
                self._follow(last, word)
                if word in self.edges[last]
                else self._grow(last, word)
            )

    def window_states(self, item: list[int], length: int) -> Iterator[int]:
        """Yield the state of each ``length``-word window of a previously added item."""
        state = _ROOT
        for count, word in enumerate(item, 1):
            state = self.edges[state][word]
            if self.lengths[self.links[state]] >= length:
                state = self.links[state]
            if count >= length:
                yield state

    def chain(self, windows: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
        """Link windows, given as ascending (length, state) pairs, along the suffix links."""
        windows_by_state = defaultdict(list)
        for window, (_, state) in enumerate(windows):
            windows_by_state[state].append(window)
        longest = [_NONE] * len(self.links)
        shorter = [_NONE] * len(windows)
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__):
            longest[state] = longest[self.links[state]]
            for window in windows_by_state.get(state, ()):
                shorter[window], longest[state] = longest[state], window
        return longest, shorter

    def _grow(self, last: int, word: int) -> int:
        new_state = self._new_state(self.lengths[last] + 1, _ROOT, {})
        state = last
        while state != _NONE and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.links[state]
        if state != _NONE:
            self.links[new_state] = self._follow(state, word)
        return new_state

    def _follow(self, state: int, word: int) -> int:
        """Follow an edge, first cloning the target state if it also represents longer n-grams."""
        target = self.edges[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._new_state(length, self.links[target], dict(self.edges[target]))
        self.links[target] = clone
        while state != _NONE and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.links[state]
        return clone

    def _new_state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.edges) - 1


def _to_int32_array(values: list) -> np.ndarray:
    return np.array(values, np.int32)
