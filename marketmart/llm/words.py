"""Words of whole text columns as flat numpy arrays.

A column of texts is one byte buffer with offsets, so words, their hashes and
the hashes of word runs come from a few array operations per batch instead of a
Python loop per word. Words are the runs between ASCII white space (blank and
U+0009 to U+000D); a word never crosses a document.
"""
from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = (1 << 20) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_LIBC = ctypes.CDLL(None)
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> np.ndarray:
    steps = np.full(length, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (one-to-one)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and where each text begins; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def release_memory() -> None:
    """Give freed memory back to the system; Spark keeps Python workers for later stages."""
    pa.default_memory_pool().release_unused()
    if hasattr(_LIBC, "malloc_trim"):
        _LIBC.malloc_trim(0)


def row_slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """First row and row after the last of consecutive parts of about `size` bytes.

    Row i has the bytes from `offsets[i]` to `offsets[i + 1]`; a longer row is a part of its own.
    """
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def byte_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a column of about `size` bytes, with their first row.

    Working memory follows the slice, not the batch; a longer text is a slice of its own.
    """
    for first, last in row_slices(utf8_buffer(texts)[1], size):
        yield first, texts.slice(first, last - first)
    release_memory()


def per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of per-byte (or per-word) flags between consecutive offsets."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])


@dataclass
class Words:
    """Flat words of a slice: `first[i]:first[i + 1]` are those of document i.

    `start` and `end` are byte positions in `data`, `prefix` the running
    polynomial hash from which any span's hash follows.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    prefix: np.ndarray

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hash of the bytes of each span; equal texts have equal hashes."""
        length = 1 << max(12, int(len(self.data)).bit_length())
        return mix((self.prefix[end] - self.prefix[start]) * _powers(_INVERSE, length)[start])

    @property
    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.start, self.end)

    @property
    def documents(self) -> np.ndarray:
        """Document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of `length` words inside one document."""
        total = len(self.start) - length + 1
        if total <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        document, hashes = self.documents, self.hashes
        value = np.zeros(total, np.uint64)
        for k in range(length):
            value = mix(value + hashes[k:k + total])
        position = np.flatnonzero(document[:total] == document[length - 1:])
        return position, value[position]


def split_words(texts: pa.Array, lower: bool = False, separators: np.ndarray = _IS_SPACE) -> Words:
    """Words of a slice; `lower` folds A-Z before hashing.

    `separators` says of each of the 256 byte values whether it stands between words.
    """
    data, offsets = utf8_buffer(texts)
    if lower:
        data = _LOWER[data]
    letter = np.append(~separators[data], False)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], letter[:-1]])
    start = np.flatnonzero(letter & (~before | edge))
    end = np.flatnonzero(before & (~letter | edge))
    prefix = np.zeros(len(data) + 1, np.uint64)
    length = 1 << max(12, int(len(data)).bit_length())
    np.cumsum((data + np.uint64(1)) * _powers(_BASE, length)[:len(data)], out=prefix[1:])
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), prefix)
