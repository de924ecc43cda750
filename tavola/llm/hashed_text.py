"""Hashing whole texts into word and character n-gram numbers with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

# Odd, so that its powers can be divided out again modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)

# Texts are hashed together up to about this many bytes, which bounds the arrays.
_BATCH_BYTES = 1 << 20


@cache
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class HashedBytes:
    """Polynomial hashes of any spans of a byte array."""

    def __init__(self, data: np.ndarray):
        room = 1 << max(20, int(len(data)).bit_length())
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, room)[:len(data)], out=sums[1:])
        self._sums, self._shift = sums, _powers(_INVERSE, room)

    def buckets(self, starts: np.ndarray | slice, ends: np.ndarray | slice, n_buckets: int, salt: int = 0) -> np.ndarray:
        """A bucket number for each span; ``n_buckets`` is a power of two."""
        hashes = (self._sums[ends] - self._sums[starts]) * self._shift[:len(self._sums)][starts] + np.uint64(salt)
        hashes ^= hashes >> np.uint64(32)
        hashes *= _MIX
        return (hashes >> np.uint64(65 - n_buckets.bit_length())).astype(np.int64)


def batches(texts: Iterable[str | None], gap: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join texts into byte arrays, each text followed by ``gap``; yields (bytes, start of each text)."""
    parts: list[bytes] = []
    size = 0
    for text in texts:
        parts.append((text or "").encode("utf-8", "surrogatepass") + gap)
        size += len(parts[-1])
        if size >= _BATCH_BYTES:
            yield _joined(parts)
            parts, size = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    return np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum(lengths) - lengths


def word_spans(is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(is_word.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]
