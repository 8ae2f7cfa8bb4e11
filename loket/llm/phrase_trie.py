"""A double-array trie over phrases, followed from all positions of a text at once."""

from __future__ import annotations

import numpy as np

# A word's number is followed byte by byte, so no state has more than 256 children.
WORD_BYTES = 3
MAX_WORDS = 1 << (8 * WORD_BYTES)
# States with more children than this get 256 places of their own.
CROWDED = 16


class PhraseTrie:
    """Phrases of equal length, given as a matrix of word hashes with one row per phrase.

    State ``s`` leads by byte ``b`` to state ``base[s] + b`` if ``check`` there
    is ``s``. At the end of a phrase, ``base`` holds the phrase's row.
    """

    def __init__(self, phrases: np.ndarray):
        self.length = phrases.shape[1]
        self.words = np.unique(phrases)
        if len(self.words) > MAX_WORDS:
            raise ValueError(f"a trie holds at most {MAX_WORDS} different words")
        self.base = np.zeros(512, np.int32)
        self.check = np.full(512, -1, np.int32)
        # State 0 is the root, to which nothing leads.
        self.check[0] = np.iinfo(np.int32).max
        pick = np.random.default_rng(0)
        state = np.zeros(len(phrases), np.int64)
        for column in np.searchsorted(self.words, phrases).T:
            for byte in self._bytes(column):
                state = self._grow(state, byte, pick)
        self.base[state] = np.arange(len(phrases))
        # Wrong bytes may point up to 256 places beyond the end.
        self.base = np.append(self.base, np.zeros(256, np.int32))
        self.check = np.append(self.check, np.full(256, -1, np.int32))

    @staticmethod
    def _bytes(numbers: np.ndarray) -> list[np.ndarray]:
        return [numbers >> (8 * i) & 255 for i in reversed(range(WORD_BYTES))]

    def _extend(self, n: int) -> None:
        self.base = np.append(self.base, np.zeros(n, np.int32))
        self.check = np.append(self.check, np.full(n, -1, np.int32))

    def _grow(self, state: np.ndarray, byte: np.ndarray, pick: np.random.Generator) -> np.ndarray:
        """Add an edge by ``byte`` below each ``state``; returns the states that the edges lead to."""
        edges, edge = np.unique(state * 256 + byte, return_inverse=True)
        parent, byte = edges >> 8, edges & 255
        parents, owner, count = np.unique(parent, return_inverse=True, return_counts=True)
        crowded = np.flatnonzero(count > CROWDED)
        self.base[parents[crowded]] = len(self.base) + 256 * np.arange(len(crowded))
        self._extend(256 * len(crowded))
        few = count[owner] <= CROWDED
        self.check[(self.base[parent] + byte)[~few]] = parent[~few]
        # The others look for places where all their children fit, those with most children first.
        for most, least in ((CROWDED, 9), (8, 5), (4, 3), (2, 2), (1, 1)):
            open_ = np.flatnonzero((count[owner] <= most) & (count[owner] >= least))
            self._extend(2 * len(open_))
            while len(open_):
                at = pick.integers(0, len(self.check) - 255, len(parents), np.int32)[owner[open_]] + byte[open_]
                taken = (self.check[at] >= 0) | (np.bincount(at, minlength=len(self.check))[at] > 1)
                fits = np.bincount(owner[open_], taken, len(parents))[owner[open_]] == 0
                placed = open_[fits]
                self.base[parent[placed]] = at[fits] - byte[placed]
                self.check[at[fits]] = parent[placed]
                if fits.mean() < 0.1:
                    self._extend(256 + 4 * len(open_))
                open_ = open_[~fits]
        return (self.base[parent] + byte)[edge]

    def find(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``starts``, positions in a run of word hashes, at which a phrase stands, and its row."""
        number = np.searchsorted(self.words, words)
        number[number == len(self.words)] = 0
        number[self.words[number] != words] = -1 if len(self.words) else 0
        state = np.zeros(len(starts), np.int64)
        for step in range(self.length):
            known = number[starts + step] >= 0
            starts, state = starts[known], state[known]
            for i in reversed(range(WORD_BYTES)):
                to = self.base[state] + (number[starts + step] >> (8 * i) & 255)
                right = self.check[to] == state
                starts, state = starts[right], to[right]
        return starts, self.base[state]
