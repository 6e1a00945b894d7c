"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

An Arrow text column already is one byte buffer with offsets. Splitting it
into words, hashing the words and combining neighbours are whole-array steps,
so no Python string is built per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once inside a task: bounds the work arrays, which take
# about 50 bytes for each byte of text. A longer text is a slice of its own.
SLICE_BYTES = 1 << 21

# glibc keeps freed blocks of up to 32 MB for later use. Work arrays come and go with
# each slice, so from this size on they are handed back to the system at once.
RETURNED_BYTES = 1 << 20
M_MMAP_THRESHOLD = -3

_libc = ctypes.CDLL(None)
if hasattr(_libc, "mallopt"):
    _libc.mallopt(M_MMAP_THRESHOLD, RETURNED_BYTES)

_random = np.random.default_rng(20240229)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

# A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Words between ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Words of digits, letters and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = True
ALPHANUMERIC[ord("A") : ord("Z") + 1] = True
ALPHANUMERIC[ord("a") : ord("z") + 1] = True
ALPHANUMERIC[0x80:] = True


class Texts(NamedTuple):
    """Consecutive texts: ``data[offsets[i]:offsets[i + 1]]`` is text ``i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice of texts: ``hashes[bounds[i]:bounds[i + 1]]`` are those of text ``i``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def to(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            steps = np.full(size, _BASE, dtype=np.uint64)
            steps[0] = 1
            cls.up = np.multiply.accumulate(steps)
            steps[1:] = _BASE_INVERSE
            cls.down = np.multiply.accumulate(steps)
        return cls.up, cls.down


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.binary()).cast(pa.large_binary()), b"")
    rows = len(column)
    if not rows:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        part = offsets[first : last + 1]
        yield Texts(first, data[part[0] : part[-1]], part - part[0])
        first = last


def prefix_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial hash of ``data`` and the factors that move a range to its start.

    The hash of ``data[s:e]`` is ``(total[e] - total[s]) * down[s]``.
    """
    up, down = _Powers.to(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=total[1:])
    return total, down


def split_words(texts: Texts, letters: np.ndarray, lower: bool = True) -> Words:
    """Maximal runs of ``letters`` bytes in every text, with a 64-bit hash for each."""
    data, offsets = texts.data, texts.offsets
    inside = letters[data]
    padded = np.zeros(len(data) + 2, dtype=bool)
    padded[1:-1] = inside
    opens = inside & ~padded[:-2]
    closes = inside & ~padded[2:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    opens[filled] = inside[filled]
    lasts = offsets[1:][np.diff(offsets) > 0] - 1
    closes[lasts] = inside[lasts]
    starts = np.flatnonzero(opens)
    ends = np.flatnonzero(closes) + 1
    total, down = prefix_hash(LOWER[data] if lower else data)
    hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbouring words (text borders are not checked)."""
    count = max(len(hashes) - length + 1, 0)
    grams = np.full(count, length, dtype=np.uint64)
    for step in range(length):
        grams *= np.uint64(_BASE)
        grams += hashes[step : step + count]
    return mix(grams)


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of consecutive runs: ``sizes[i]`` of them from ``starts[i]`` on."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def whole_runs(bounds: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of ``count`` starts have ``length`` items left in their own text."""
    fits = np.zeros(count + length, dtype=bool)
    sizes = np.diff(bounds)
    owner_end = np.repeat(bounds[1:], sizes)
    fits[: len(owner_end)] = np.arange(len(owner_end)) + length <= owner_end
    return fits[:count]
