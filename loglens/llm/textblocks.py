"""Whole texts as numpy byte blocks, for vectorised work inside Arrow tasks.

Spark hands a Python task Arrow batches. The helpers here cut a batch into
blocks of a few megabytes, so that the arrays derived from the bytes stay
small however many rows a batch holds; only a single longer text makes a
larger block. Each text is followed by one separator byte, so no word or
n-gram found with the separator excluded spans two texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def blocks(texts: pa.Array, separator: int = 0x20, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, starts)`` for runs of rows of a string array.

    ``starts`` has one entry more than the rows: text ``i`` lies at
    ``starts[i] : starts[i + 1] - 1`` and the byte after it is the separator.
    A null text has no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ends = np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64) + 1)
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + limit, "right")))
        gap = bytes([separator])
        data = np.frombuffer(gap.join([*texts.slice(row, stop - row).to_pylist(), b""]), np.uint8)
        yield row, data, np.concatenate(([0], ends[row:stop] - before))
        row = stop


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1024)
        for i, base in enumerate((_BASE, _UNBASE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers[0][:n], _powers[1][:n]


class RangeHash:
    """64-bit hashes of any byte ranges of a block, each from two running sums."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[:-1], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._down[start])

    def windows(self, n: int) -> np.ndarray:
        """Hash of the ``n`` bytes from every position that has as many."""
        return mixed((self._sums[n:] - self._sums[:-n]) * self._down[: len(self._sums) - n])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, by doubling the reach."""
    out, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        out = np.minimum(out[:-step], out[step:])
        reach += step
    return out
