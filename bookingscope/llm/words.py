"""Words of a text as byte spans, and 64-bit digests of word sequences.

Words are runs of bytes other than ASCII white space.  All steps run on whole
NumPy arrays, one pass over the bytes and one over the words.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(0x5EED)
# One random odd-or-even 64-bit value per byte, and odd bases with their inverses modulo 2**64.
BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, np.uint64)
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False


class Powers:
    """Powers of a base and of its inverse modulo 2**64, extended as longer texts arrive."""

    def __init__(self, base: int) -> None:
        self.bases = np.array([base, pow(base, -1, 2**64)], np.uint64)
        self.table = np.ones((2, 1), np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if self.table.shape[1] < n:
            steps = np.repeat(self.bases[:, None], max(n, 4096), axis=1)
            steps[:, 0] = 1
            self.table = np.cumprod(steps, axis=1, dtype=np.uint64)
        return self.table[0, :n], self.table[1, :n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte, and byte after the last, of each word."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = IS_WORD[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[0::2], edges[1::2]


def word_digests(text: bytes, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """A 64-bit digest of each word's bytes."""
    up, down = powers.upto(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[np.frombuffer(text, np.uint8)] * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def sequence_digests(words: np.ndarray, length: int, powers: Powers) -> np.ndarray:
    """A 64-bit digest of every ``length`` consecutive words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    up, down = powers.upto(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * down[: len(words) - length + 1])


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values, in about log2(width) passes."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values
