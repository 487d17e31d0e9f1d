"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_STEPS = np.uint64(0x94D049BB133111EB)

# Byte classes: ASCII white space ends a word; or every ASCII byte that is no letter or digit.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, up to ``n``."""
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            factors = np.full(max(n, 1 << 20) + 1, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * _STEPS
    return x ^ (x >> np.uint64(31))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i values."""
    power = _powers_to(len(data))[0]
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=out[1:])
    return out


def range_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for many ranges, equal for equal contents."""
    return mix((running[end] - running[start]) * _powers_to(len(running))[1][start])


def word_ranges(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = WHITE_SPACE, split_unspaced: bool = False,
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of texts laid end to end begin and end, and each text's first word.

    ``offsets`` has where each text begins and, last, where the last one ends; so does the third
    result for words. With ``split_unspaced``, every Chinese or Japanese character is a word, as these
    scripts set no spaces.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~breaks[data]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begin[firsts] = inside[firsts]
    if split_unspaced:
        alone = (data >= 0xE3) & (data <= 0xE9)  # the first of three bytes
        begin |= alone
        begin[3:] |= alone[:-3] & inside[3:]
    stop = inside.copy()
    stop[:-1] &= ~inside[1:] | begin[1:]
    stop[firsts[1:] - 1] = inside[firsts[1:] - 1]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(stop) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = WHITE_SPACE, split_unspaced: bool = False,
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of :func:`word_ranges`, A-Z as a-z, and each text's first word."""
    starts, ends, firsts = word_ranges(data, offsets, breaks, split_unspaced)
    return range_hash(prefix_hash(LOWER[data]), starts, ends), firsts


def shingle_hashes(words: np.ndarray, n: int = 5) -> np.ndarray:
    """Hashes of every ``n`` consecutive words (position i covers words i to i + n - 1)."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * _BASE + words[i:i + count]
    return mix(out)
