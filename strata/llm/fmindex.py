"""A full-text index in minute space (FM-index) over sequences of small integers.

The Burrows-Wheeler transform is kept as a wavelet matrix: one bit plane per
bit of the alphabet, each with running counts, so the rank of a symbol takes one
lookup per plane.  All patterns are searched at once, symbol by symbol from
their ends; occurrences are located by walking to the nearest sampled suffix.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_array(seq: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of seq in order, by prefix doubling; a
    suffix that is a prefix of another comes first."""
    n = len(seq)
    rank = np.unique(seq, return_inverse=True)[1].astype(np.int64) + 1
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] if step < n else 0
        pair = rank * (n + 2) + after
        order = np.argsort(pair, kind="stable")
        new = np.cumsum(np.concatenate(([1], np.diff(pair[order]) > 0)))
        rank[order] = new
        if new[-1] == n:
            return order
        step *= 2


class FmIndex:
    """Index over seq, whose values are 0 to symbols - 1.  Inside, they are one higher, and 0 ends the text."""

    def __init__(self, seq: np.ndarray, symbols: int):
        seq, symbols = np.append(seq + 1, 0), symbols + 1
        order = suffix_array(seq)
        bwt = seq[order - 1]
        self.less = np.concatenate(([0], np.cumsum(np.bincount(seq, minlength=symbols))))
        self.planes: list[tuple[np.ndarray, int]] = []
        self.shifts = range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1)
        self.bwt, level = bwt, bwt
        for shift in self.shifts:
            bit = (level >> shift) & 1
            ones = np.concatenate(([0], np.cumsum(bit)))
            self.planes.append((ones, len(bit) - int(ones[-1])))
            level = np.concatenate((level[bit == 0], level[bit == 1]))
        sampled = order % SAMPLE_EVERY == 0
        self.sampled, self.sample_rank, self.samples = sampled, np.cumsum(sampled) - 1, order[sampled]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol among the first ``end`` symbols of the transform."""
        start = np.zeros_like(end)
        for shift, (ones, zeros) in zip(self.shifts, self.planes):
            one = ((symbol >> shift) & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern number, position) of every occurrence of the rows of a matrix."""
        which = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.bwt))
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[which, column] + 1
            low, high = self.less[symbol] + self.rank(symbol, low), self.less[symbol] + self.rank(symbol, high)
            some = low < high
            which, low, high = which[some], low[some], high[some]
        n = high - low
        rows = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(which, n), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row of the sorted suffixes."""
        out, steps = np.zeros(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            done = self.sampled[rows]
            out[open_[done]] = self.samples[self.sample_rank[rows[done]]] + steps
            open_, rows = open_[~done], rows[~done]
            symbol = self.bwt[rows]
            rows = self.less[symbol] + self.rank(symbol, rows)
            steps += 1
        return out
