"""A generalised suffix automaton over token sequences, walked by many sequences at once."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class SuffixAutomaton:
    """Recognises every run of tokens that occurs in one of the given sequences.

    Tokens are small integers. After `freeze`, `longest_matches` reads any number of runs side by
    side: step i advances every run that is longer than i, so the work per token is a few array
    operations.
    """

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, token: int, target: int) -> int:
        """A copy of `target` for its shorter strings, entered from `state` and its suffixes."""
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, token: int) -> int:
        target = self.next[last].get(token)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, token, target)
        new = self._state(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and token not in self.next[state]:
            self.next[state][token] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][token]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, token, target)
        return new

    def add(self, tokens: Iterable[int]) -> None:
        last = 0
        for token in tokens:
            last = self._extend(last, token)

    def freeze(self, n_tokens: int) -> "SuffixAutomaton":
        """Turns the transitions into sorted arrays; no sequence can be added afterwards."""
        self.n_tokens = n_tokens
        moves = sorted((s * n_tokens + t, to) for s, out in enumerate(self.next) for t, to in out.items())
        self.keys = np.array([k for k, _ in moves], np.int64)
        self.targets = np.array([to for _, to in moves], np.int64)
        self.link = np.array(self.link, np.int64)
        self.length = np.array(self.length, np.int64)
        del self.next
        return self

    def holding(self, size: int) -> np.ndarray:
        """For each state, the state that holds the last `size` tokens of its strings; -1 if shorter."""
        home = np.full(len(self.length), -1, np.int64)
        for state in np.argsort(self.length, kind="stable"):
            if self.length[state] >= size:
                up = self.link[state]
                home[state] = home[up] if self.length[up] >= size else state
        return home

    def longest_matches(self, tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every token of the runs, the state and length of the longest match ending there.

        Every token must occur in the automaton. Positions outside the runs have length 0.
        """
        states, lengths = np.zeros(len(tokens), np.int64), np.zeros(len(tokens), np.int64)
        order = np.argsort(-sizes, kind="stable")
        starts, falling = starts[order], -sizes[order]
        state, length = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        for step in range(int(-falling[0]) if len(falling) else 0):
            active = int(np.searchsorted(falling, -step, "left"))
            at = starts[:active] + step
            token = tokens[at]
            todo = np.arange(active)
            while len(todo):
                key = state[todo] * self.n_tokens + token[todo]
                place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                found = self.keys[place] == key
                hit = todo[found]
                state[hit] = self.targets[place[found]]
                length[hit] += 1
                todo = todo[~found]
                state[todo] = self.link[state[todo]]
                length[todo] = self.length[state[todo]]
            states[at], lengths[at] = state[:active], length[:active]
        return states, lengths
