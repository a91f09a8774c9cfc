"""Word boundaries and word hashes of whole Arrow string columns, computed with NumPy on the UTF-8 bytes.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``.  Hashes depend on the bytes of the words only,
so equal words and equal word sequences get equal hashes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: bytes, word bounds in them, word hashes, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray
    rows: range

    def owners(self) -> np.ndarray:
        """For each word, its text's place within ``rows``."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))


def word_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of a string column, in slices of whole texts of about ``limit`` bytes; null texts have no words."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield _words(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], range(at, to))
        at = to


def _words(data: np.ndarray, bounds: np.ndarray, rows: range) -> Words:
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[bounds[:-1]] = inside[bounds[:-1]]
    stops = np.zeros(len(data) + 1, dtype=bool)
    stops[1:] = inside[:-1] & ~inside[1:]
    inner = bounds[1:-1]
    inner = inner[inner > 0]
    stops[inner] = inside[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds), rows)


def sequence_hashes(words: np.ndarray, length: int, base: int = 0xD1342543DE82EF95) -> np.ndarray:
    """The hash of ``length`` consecutive word hashes from each place; shorter inputs give an empty array."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = words[:n].copy()
    for i in range(1, length):
        out *= np.uint64(base)
        out += words[i:i + n]
    return mix(out)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` consecutive values, the place of its smallest one (compared without their low 6 bits)."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    assert width <= 32
    tagged = (values & ~np.uint64(63)) | (np.arange(len(values), dtype=np.uint64) & np.uint64(63))
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        tagged = np.minimum(tagged[:len(tagged) - step], tagged[step:])
        reach += step
    places = np.arange(n, dtype=np.int64)
    return places + (((tagged & np.uint64(63)).astype(np.int64) - places) & 63)
