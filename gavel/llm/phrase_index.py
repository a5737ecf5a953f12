"""An FM-index over a sequence of numbers: where does a phrase occur?

The index keeps the last column of the sorted suffixes (each suffix's preceding number)
in a wavelet matrix: one row of bits for every binary digit, with running counts. A phrase
is looked up from its last number to its first; each step narrows the range of suffixes
that start with what was read so far. Places are stored for every ``SAMPLE``-th suffix and
found for others by walking back to a stored one.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Start places of all suffixes in order, by doubling the length that is compared.

    Every 0 counts as a different number below all others, the earlier the smaller.
    """
    stops = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(stops)
    rank[stops] = np.arange(len(stops))
    length = 1
    while True:
        behind = np.zeros(len(text), np.int64)
        behind[:-length] = rank[length:] + 1
        key = rank * (int(behind.max()) + 1) + behind
        order = np.argsort(key, kind="stable")
        new = np.append(0, np.diff(key[order]) != 0)
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(new)
        if rank[order[-1]] == len(text) - 1:
            return order
        length *= 2


class PhraseIndex:
    """Finds phrases in ``text``, numbers from 1 with 0 as a stop that no phrase crosses. ``text`` ends with 0."""

    def __init__(self, text: np.ndarray):
        order = _sorted_suffixes(text)
        self.size, top = len(text), int(text.max())
        column = text[order - 1]
        self.bits = max(1, top.bit_length())
        self.before = np.append(0, np.cumsum(np.bincount(text, minlength=top + 1)))
        # Per binary digit, how many ones stand before each place.
        self.ones = np.zeros((self.bits, len(text) + 1), np.int32)
        self.column, row = column, column
        for level in range(self.bits):
            digit = row >> (self.bits - 1 - level) & 1
            np.cumsum(digit, out=self.ones[level, 1:])
            row = np.concatenate([row[digit == 0], row[digit == 1]])
        self.begin = self._descend(np.arange(top + 1), np.zeros(top + 1, np.int64))
        # A walk never passes a stop: the place right behind one is always stored.
        stored = (order % SAMPLE == 0) | (column == 0)
        self.stored, self.place = stored, np.where(stored, order, 0)

    def _descend(self, number: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level in range(self.bits):
            ones = self.ones[level]
            digit = number >> (self.bits - 1 - level) & 1
            at = np.where(digit == 1, self.size - ones[-1] + ones[at], at - ones[at])
        return at

    def _step(self, number: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The suffixes before each ``at`` that ``number`` precedes, as a place among those that start with it."""
        return self.before[number] + self._descend(number, at) - self.begin[number]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the phrase and place of every occurrence.

        ``phrases`` has a phrase in each row, filled up with 0 on the left.
        """
        live = np.flatnonzero((phrases <= len(self.before) - 2).all(axis=1))
        low, high = np.zeros(len(live), np.int64), np.full(len(live), self.size)
        for k in range(phrases.shape[1] - 1, -1, -1):
            number = phrases[live, k]
            more = number > 0
            low[more], high[more] = self._step(number[more], low[more]), self._step(number[more], high[more])
            some = low < high
            live, low, high = live[some], low[some], high[some]
        count = high - low
        phrase = np.repeat(live, count)
        row = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return phrase, self._places(row)

    def _places(self, row: np.ndarray) -> np.ndarray:
        place, steps = np.zeros(len(row), np.int64), 0
        open_ = np.arange(len(row))
        while len(open_):
            here = row[open_]
            done = self.stored[here]
            place[open_[done]] = self.place[here[done]] + steps
            open_, here = open_[~done], here[~done]
            row[open_] = self._step(self.column[here], here)
            steps += 1
        return place
