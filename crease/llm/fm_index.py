"""A full-text index over word numbers, held in numpy arrays and searched for many phrases at once.

The index is the Burrows-Wheeler transform of the text in a wavelet matrix.  Symbol 0 ends each
stretch of text; phrases never contain it, so no occurrence runs over an end.
"""

from __future__ import annotations

import numpy as np

#: One text position in so many is stored; others are found by stepping back to a stored one.
SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; each 0 sorts as a symbol of its own."""
    ends = np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    step, n = 1, len(symbols)
    order = np.argsort(rank, kind="stable")
    while True:
        sorted_rank = rank[order]
        new = np.zeros(n, np.int64)
        new[order] = np.cumsum(np.concatenate([[0], sorted_rank[1:] != sorted_rank[:-1]]))
        if new[order[-1]] == n - 1:
            return order
        rank = new * (n + 1)
        rank[:-step] += new[step:] + 1
        order = np.argsort(rank, kind="stable")
        step *= 2


class FMIndex:
    def __init__(self, symbols: np.ndarray, largest: int):
        """``symbols`` ends with 0 and holds numbers up to ``largest``."""
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        self.levels = []
        column = self.last
        for bit in reversed(range(int(largest).bit_length())):
            one = (column >> bit) & 1
            ones = np.concatenate([[0], np.cumsum(one)])
            self.levels.append((bit, ones, len(column) - ones[-1]))
            column = np.concatenate([column[one == 0], column[one == 1]])
        starts_stretch = np.concatenate([[True], symbols[:-1] == 0])
        stored = (order % SAMPLE_EVERY == 0) | starts_stretch[order]
        self.stored, self.samples, self.sample_no = stored, order[stored], np.cumsum(stored) - 1

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before its row."""
        begin = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = ((symbol >> bit) & 1).astype(bool)
            row = np.where(up, zeros + ones[row], row - ones[row])
            begin = np.where(up, zeros + ones[begin], begin - ones[begin])
        return row - begin

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and position of every occurrence; phrases are rows padded with 0 on the left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        alive = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, column]
            going = symbol > 0
            which, symbol = alive[going], symbol[going]
            low[which] = self.before[symbol] + self.rank(symbol, low[which])
            high[which] = self.before[symbol] + self.rank(symbol, high[which])
            alive = alive[low[alive] < high[alive]]
        count = high[alive] - low[alive]
        row = np.repeat(low[alive] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return np.repeat(alive, count), self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        position, steps, open_ = np.zeros(len(row), np.int64), 0, np.arange(len(row))
        while len(open_):
            found = self.stored[row]
            position[open_[found]] = self.samples[self.sample_no[row[found]]] + steps
            open_, row = open_[~found], row[~found]
            symbol = self.last[row]
            row = self.before[symbol] + self.rank(symbol, row)
            steps += 1
        return position
