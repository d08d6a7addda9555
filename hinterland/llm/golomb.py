"""Golomb-Rice coding of sorted integers, vectorised with NumPy.

The gaps between sorted values are split into a quotient (written in unary)
and ``bits`` low bits. The two parts are kept in separate streams, so that
both directions are whole-array operations.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """(low bits per gap, unary stream, low-bit stream) of ascending non-negative int64 values."""
    gaps = np.diff(values, prepend=0)
    bits = max(0, int(np.log2(max(float(gaps.mean()), 1.0)))) if len(gaps) else 0
    ends = np.cumsum((gaps >> bits) + 1)
    unary = np.zeros(int(ends[-1]) if len(gaps) else 0, np.uint8)
    unary[ends - 1] = 1
    low = ((gaps[:, None] >> np.arange(bits)) & 1).astype(np.uint8)
    return bits, np.packbits(unary).tobytes(), np.packbits(low.ravel()).tobytes()


def decode(count: int, bits: int, unary: bytes, low: bytes) -> np.ndarray:
    """The values that :func:`encode` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    gaps = quotients << bits
    for bit, column in enumerate(np.unpackbits(np.frombuffer(low, np.uint8))[: count * bits].reshape(count, bits).T):
        gaps += column.astype(np.int64) << bit
    return np.cumsum(gaps)
