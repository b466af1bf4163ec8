"""A run-compressed Burrows-Wheeler transform of many short strings, in numpy.

Sorted suffixes of repetitive strings are preceded by long runs of one byte.
Inside a run, the match of a suffix with its neighbour in sorted order is the
match of the suffix one byte earlier, less that byte. So only matches at the
ends of runs are measured and kept; one pass over the strings gives all others.
"""

from __future__ import annotations

import numpy as np

from pollwise.llm import rolling

#: Bytes packed into the first sort key, nine bits each: zero ends a string.
_PACKED = 7


def _sorted_suffixes(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order. Each string's end sorts below all bytes, earlier ends first."""
    n = len(symbols)
    left = ends - np.arange(n)
    key, padded = np.zeros(n, dtype=np.int64), np.concatenate([symbols, np.zeros(_PACKED, dtype=symbols.dtype)])
    for k in range(_PACKED):
        key = (key << 9) | np.where(left >= k, padded[k : n + k], 0)
    order = np.argsort(key)
    closed = left[order] < _PACKED
    short = order[closed]
    order[closed] = short[np.lexsort([short, key[short]])]
    new = np.concatenate([[True], (key[order[1:]] != key[order[:-1]]) | closed[1:]])
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    tied = order[~(new & np.concatenate([new[1:], [True]]))]
    width = _PACKED
    while len(tied):
        key = (rank[tied] << 32) | rank[tied + width]
        by_key = np.argsort(key)
        tied, key = tied[by_key], key[by_key]
        at, group = np.arange(len(tied)), key >> 32
        first = np.maximum.accumulate(np.where(np.concatenate([[True], group[1:] != group[:-1]]), at, 0))
        slot = group + at - first
        new = np.concatenate([[True], key[1:] != key[:-1]])
        order[slot] = tied
        rank[tied] = np.maximum.accumulate(np.where(new, slot, 0))
        tied = tied[~(new & np.concatenate([new[1:], [True]]))]
        width *= 2
    return order


def _common(data: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray, shortest: int) -> np.ndarray:
    """Length of the match between the suffixes at ``a`` and at ``b``, within their strings; 0 if below ``shortest``."""
    most = np.minimum(ends[a] - a, ends[b] - b)
    length = np.zeros(len(a), dtype=np.int64)
    long = np.flatnonzero(most >= shortest)
    hashes = rolling.byte_windows(data, shortest)
    long = long[hashes[a[long]] == hashes[b[long]]]
    length[long] = shortest
    most = np.where(length > 0, most, 0)
    step = 1 << int(most.max(initial=0)).bit_length()
    while step:
        fits = np.flatnonzero(length + step <= most)
        if len(fits):
            hashes, x = rolling.byte_windows(data, step), length[fits]
            length[fits] += step * (hashes[a[fits] + x] == hashes[b[fits] + x])
        step >>= 1
    return length


class RunLengthIndex:
    """Run ends of the transform of strings, given as one array of bytes with a spare byte after each.

    Matches of fewer than ``shortest`` bytes are not told apart from none.
    """

    def __init__(self, data: np.ndarray, sizes: np.ndarray, shortest: int = 1) -> None:
        self.n = len(data)
        stops = np.cumsum(sizes + 1) - 1
        ends = np.repeat(stops, sizes + 1)
        symbols = data.astype(np.int64) + 1
        symbols[stops] = 0
        order = _sorted_suffixes(symbols, ends)
        before = symbols[order - 1]
        turn = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1
        self.runs = len(turn) + 1
        #: Per direction: sampled suffixes in text order, and where their match with the neighbour ends.
        self.samples = []
        length = _common(data, ends, order[turn], order[turn - 1], shortest)
        for own, alone in ((order[turn], order[0]), (order[turn - 1], order[-1])):
            own, reach = np.append(own, alone), np.append(own + length, alone)
            by_place = np.argsort(own)
            self.samples.append((own[by_place], reach[by_place]))

    def matches(self) -> np.ndarray:
        """Matching statistics: for every byte, the longest match from there that also starts at another place."""
        best = np.zeros(self.n, dtype=np.int64)
        for own, reach in self.samples:
            upto = np.repeat(reach, np.diff(np.append(own, self.n)))
            best[own[0] :] = np.maximum(best[own[0] :], upto - np.arange(own[0], self.n))
        return best
