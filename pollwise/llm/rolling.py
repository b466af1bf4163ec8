"""Words of many texts at once, and rolling hashes over bytes and words, in numpy.

All hashes are polynomials modulo 2**64 over random values, so the hash of
any stretch is one subtraction and one multiplication of prefix sums.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, size=256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes hashed at a time, which bounds the memory of the prefix sums.
_STRETCH = 1 << 20


@lru_cache(maxsize=4)
def _powers_up_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, _INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers_up_to(1 << max(16, int(n).bit_length()))
    return up[:n], down[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def joined(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, a newline after each, and where each begins (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    begins = np.concatenate([[0], np.cumsum(size + 1)])
    return np.frombuffer(b"\n".join([*texts.to_pylist(), b""]), dtype=np.uint8), begins


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word, a run of bytes other than ASCII white space."""
    space = np.concatenate([[True], _SPACE[data], [True]])
    turns = np.flatnonzero(space[1:] != space[:-1])
    return turns[::2], turns[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False, stretch: int = _STRETCH) -> np.ndarray:
    """One 64-bit hash per word, of its bytes with A-Z in lower case if asked, from ``stretch`` bytes at a time."""
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    out, i = np.empty(len(starts), dtype=np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + stretch)))
        first, last = starts[i], ends[j - 1]
        up, down = _powers(last - first + 1)
        sums = np.zeros(last - first + 1, dtype=np.uint64)
        np.cumsum(values[data[first:last]] * up[:-1], out=sums[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = mixed((sums[b] - sums[a]) * down[a])
        i = j
    return out


def window_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """Hash of every stretch of ``width`` consecutive 64-bit items."""
    n = len(items) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    up, down = _powers(len(items))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(items * up)])
    return mixed((sums[width:] - sums[:n]) * down[:n])


def byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every stretch of ``width`` consecutive bytes."""
    out = np.empty(max(0, len(data) - width + 1), dtype=np.uint64)
    for i in range(0, len(out), _STRETCH):
        out[i : i + _STRETCH] = window_hashes(_BYTE_VALUES[data[i : i + _STRETCH + width - 1]], width)
    return out


def sliding(a: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every ``width`` neighbours."""
    if len(a) < width:
        return a[:0]
    span = 1
    while span * 2 <= width:
        a, span = pick(a[:-span], a[span:]), span * 2
    return pick(a[: len(a) - (width - span)], a[width - span :]) if span < width else a


def covered(begins: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie within ``width`` places of any of ``begins``."""
    steps = np.zeros(n + 1, dtype=np.int32)
    np.add.at(steps, begins, 1)
    np.add.at(steps, np.minimum(begins + width, n), -1)
    return np.cumsum(steps[:-1]) > 0
