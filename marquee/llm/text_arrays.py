"""Vectorised words and window hashes over batches of texts.

Tasks read texts as Arrow batches. The functions here turn a few megabytes of
text at a time into numpy arrays, so that hashing millions of overlapping
windows needs no Python step per word.

Hashes are 64-bit polynomials over the whole sequence with an odd base, mixed
at the end. Equal sequences always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_rng = np.random.default_rng(20240229)
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def _power(kind: str, step: int, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        size = max(size, 1 << 20)
        factors = np.full(size, step, np.uint64)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors)
    return _powers[kind]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def segment_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of bounds."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("base", _BASE, len(values))[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * _power("inverse", _INVERSE, len(total))[starts])


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` values; empty if there are fewer."""
    starts = np.arange(max(0, len(values) - size + 1))
    return segment_hashes(values, starts, starts + size)


def sliding_argmin(values: np.ndarray, size: int) -> np.ndarray:
    """Index of the smallest value of every window of ``size``, the last on ties.

    Doubling: the minimum of a window is the smaller of two overlapping
    windows whose length is a power of two.
    """
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    best, width = np.arange(len(values)), 1
    while width * 2 <= size:
        left, right = best[:-width], best[width:]
        best = np.where(values[right] <= values[left], right, left)
        width *= 2
    left, right = best[:n], best[size - width:size - width + n]
    return np.where(values[right] <= values[left], right, left)


class Words:
    """Words of several texts: runs of bytes between ASCII white space.

    ``bounds[i]:bounds[i + 1]`` are the words of text i; ``starts`` and
    ``ends`` are byte positions in ``data``.
    """

    def __init__(self, texts: list[bytes]):
        self.joined = b" ".join([b"", *texts, b""])
        self.data = np.frombuffer(self.joined, np.uint8)
        space = IS_SPACE[self.data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.text_starts = 1 + np.concatenate([[0], np.cumsum(lengths + 1)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """Hash of each word, computed over about a megabyte of text at a time."""
        out, at = np.empty(len(self.starts), np.uint64), 0
        while at < len(out):
            first = self.starts[at]
            end = max(at + 1, np.searchsorted(self.ends, first + (1 << 20), "right"))
            values = BYTE_VALUES[self.data[first:self.ends[end - 1]]]
            out[at:end] = segment_hashes(values, self.starts[at:end] - first, self.ends[at:end] - first)
            at = end
        return out


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null is empty."""
    return [b"" if x is None else x for x in column.cast(pa.large_binary()).to_pylist()]


def in_chunks(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slices of the batches of about ``max_bytes`` of text each, one row at least."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        start, total = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if i > start and total + size > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)
