"""Words and word-window hashes of whole texts, as numpy arrays inside tasks.

Words are maximal runs of bytes other than space and U+0009 to U+000D, which is
how ``bytes.split`` cuts UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Odd numbers, 5 modulo 8, so that their powers repeat late.
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class BoundedCache(dict):
    """A dict that computes missing values and is emptied at ``limit`` entries."""

    def __init__(self, compute, limit: int = 400_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value

    def trim(self) -> None:
        """Call between documents: keeps a worker's memory bounded."""
        if len(self) > self.limit:
            self.clear()


#: A random-looking number for each byte.
_BYTES = np.array([xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2^64, as many as were asked for."""

    def __init__(self):
        self.up = self.down = np.zeros(0, np.uint64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            size = max(size, 1 << 16)
            self.up, self.down = _powers(_BASES[0], size), _powers(pow(_BASES[0], -1, 1 << 64), size)
        return self.up, self.down


_POWERS = _Powers()
#: Bytes whose sums are held at a time.
_PART = 1 << 20


def word_hashes(text: bytes) -> np.ndarray:
    """One unsigned 64-bit hash for each word of a text.

    A word's hash is the sum of a number for each byte times a power of an odd
    number. Running sums give all words of a text at once; dividing by the power
    at a word's start makes its hash the same wherever it stands.
    """
    chars = np.frombuffer(text, np.uint8)
    space = np.ones(len(chars) + 2, bool)
    space[1:-1] = _SPACES[chars]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    out, done = np.zeros(len(starts), np.uint64), 0
    while done < len(starts):
        begin = starts[done]
        stop = max(int(np.searchsorted(ends, begin + _PART, side="right")), done + 1)
        size = int(ends[stop - 1] - begin)
        up, down = _POWERS.upto(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTES[chars[begin : begin + size]] * up[:size], out=sums[1:])
        first = starts[done:stop] - begin
        out[done:stop] = (sums[ends[done:stop] - begin] - sums[first]) * down[first]
        done = stop
    return mixed(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order looks random."""
    h = h ^ (h >> np.uint64(30))
    h *= _MIX[0]
    h ^= h >> np.uint64(27)
    h *= _MIX[1]
    h ^= h >> np.uint64(31)
    return h


def window_hashes(h: np.ndarray, n: int, salt: int = 0) -> np.ndarray:
    """Hash of every run of ``n`` consecutive word hashes, composed by halves.

    A run's sum of hashes times powers of an odd number is made of the sums of
    its two halves, so each doubling of the length costs one pass over the text.
    """
    return mixed(_window_sums(h, n, _BASES[salt]))


def _window_sums(h: np.ndarray, n: int, base: int) -> np.ndarray:
    if len(h) < n:
        return h[:0]
    if n == 1:
        return h
    half, size = _window_sums(h, n // 2, base), len(h) - n + 1
    out = half[n // 2 : n // 2 + size] * np.uint64(pow(base, n // 2, 1 << 64))
    out += half[:size]
    if n % 2:
        out += h[n - 1 :] * np.uint64(pow(base, n - 1, 1 << 64))
    return out


def texts(column: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of a string column, one value at a time."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    for value in column.cast(kind):
        yield value.as_py()


def array_column(flat: np.ndarray, lengths: list[int], kind: pa.DataType) -> pa.Array:
    """A list column from its values laid end to end."""
    ends = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, type=kind))
