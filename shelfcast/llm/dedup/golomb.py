"""Golomb-Rice coding (Golomb coding with a power-of-two divisor) for sorted sets of integers.

The gaps between sorted uniform hashes are geometrically distributed, so this code is within a fraction
of a bit of their entropy. All remainders are written before all unary quotients, which adds no size
overhead and allows both encoding and decoding to be vectorized.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<IB")


def encode(values: np.ndarray) -> bytes:
    """Compress ascending, non-negative 64-bit integers."""
    gaps = np.diff(values, prepend=0)
    mean_gap = int(gaps.sum()) // max(len(gaps), 1)
    bit_width = max(mean_gap.bit_length() - 1, 0)
    remainders = (gaps[:, None] >> np.arange(bit_width) & 1).astype(bool)
    quotient_ends = np.cumsum((gaps >> bit_width) + 1)
    quotients = np.zeros(quotient_ends.max(initial=0), bool)
    quotients[quotient_ends - 1] = True
    return (
        _HEADER.pack(len(gaps), bit_width)
        + np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    count, bit_width = _HEADER.unpack_from(encoded)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=_HEADER.size))
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)
