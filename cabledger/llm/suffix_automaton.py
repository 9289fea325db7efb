"""A word-level generalised suffix automaton for finding passages that a text shares with test items."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT, _NONE = 0, -1


class SuffixAutomaton:
    """Recognises every contiguous word sequence in any item, using at most two states per item word."""

    def __init__(
        self, items: Iterable[tuple[str, Sequence[Hashable]]], window: int
    ) -> None:
        """Build the automaton. A match must span at least ``window`` words, or the whole of a shorter item."""
        self._window = window
        self._moves: list[dict] = [{}]
        self._link, self._length = [_NONE], [0]
        self._window_items: dict[int, set[str]] = {}
        self._whole_items: dict[int, set[str]] = {}
        items = [(item_id, words) for item_id, words in items if words]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        self._shortest = min([window, *(len(words) for _, words in items)])
        long_states = {
            state for state, length in enumerate(self._length) if length >= window
        }
        window_states = {
            state for state in long_states if self._link[state] not in long_states
        }
        self._window_state = self._nearest_suffix(window_states)
        for item_id, words in items:
            for _, _, state in self.longest_matches(words, min(window, len(words))):
                if len(words) < window:
                    self._whole_items.setdefault(state, set()).add(item_id)
                else:
                    self._window_items.setdefault(self._window_state[state], set()).add(
                        item_id
                    )
        self._whole_state = self._nearest_suffix(set(self._whole_items))

    def longest_matches(
        self, words: Iterable[Hashable], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, length, state) for the longest match ending at each word, if it has at least ``min_length`` words."""
        transitions = self._moves
        suffix_links = self._link
        lengths = self._length
        vocabulary = transitions[_ROOT]
        state = _ROOT
        length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state][word]
            length += 1
            if length >= min_length:
                yield end, length, state

    def shared_passages(
        self, words: Iterable[Hashable]
    ) -> tuple[list[tuple[int, int]], set[str]]:
        """Return the matching (start, end) word ranges, which may overlap, and the ids of the matched items."""
        passages = []
        window_states = set()
        full_match_states = set()
        for end, length, state in self.longest_matches(words, self._shortest):
            if length >= self._window:
                passages.append((end - length, end))
                window_states.add(self._window_state[state])
            item_state = self._whole_state[state]
            while item_state != _ROOT:
                if self._length[item_state] <= length:
                    passages.append((end - self._length[item_state], end))
                    full_match_states.add(item_state)
                item_state = self._whole_state[self._link[item_state]]
        return passages, set().union(
            *map(self._window_items.get, window_states),
            *map(self._whole_items.get, full_match_states),
        )

    def _extend(self, last_state: int, word: Hashable) -> int:
        """Extend the current item by ``word`` and return the resulting state."""
        if word in self._moves[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add_state({}, _ROOT, self._length[last_state] + 1)
        state = last_state
        while state != _NONE and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state != _NONE:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Return the successor of ``state`` on ``word``, cloning it if it also represents longer sequences."""
        target = self._moves[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._length[state] + 1
        )
        self._link[target] = clone
        while state != _NONE and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, transitions: dict, suffix_link: int, length: int) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._length.append(length)
        return len(self._moves) - 1

    def _nearest_suffix(self, marked_states: set[int]) -> list[int]:
        """Map each state to the first marked state on its suffix-link path (itself included), or to the root if none."""
        nearest = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(nearest)), key=self._length.__getitem__):
            nearest[state] = (
                state if state in marked_states else nearest[self._link[state]]
            )
        return nearest
