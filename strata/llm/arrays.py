"""Vectorised text primitives for functions that run inside ``mapInArrow``.

Arrow hands a task the UTF-8 bytes of many texts as one buffer.  The helpers
here cut such a batch into blocks of bounded size and find and hash all words
of a block with a handful of numpy passes, so no text becomes a Python string
and memory follows the block size (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

#: Bytes that are no ASCII white space: space and tab to carriage return split words.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: ASCII letters and every byte of a non-ASCII character.
LETTERS = np.zeros(256, bool)
LETTERS[0x61:0x7B] = LETTERS[0x41:0x5B] = LETTERS[0x80:] = True
#: As LETTERS, with the digits.
LETTERS_DIGITS = LETTERS.copy()
LETTERS_DIGITS[0x30:0x3A] = True


@dataclass
class Block:
    """Consecutive rows of a batch: row i has the bytes data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def string_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; nulls count as empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8), at.astype(np.int64)


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a column in blocks of about ``size`` bytes; a longer text is a block of its own."""
    data, at = string_buffer(column)
    row, n = 0, len(at) - 1
    while row < n:
        end = min(n, max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1))
        yield Block(row, data[at[row] : at[end]], at[row : end + 1] - at[row])
        row = end


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(1 << 21, 1 << int(n).bit_length())
    return _powers(size)


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed 64-bit hash of each byte."""
    return _byte_values(False)[data]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the content of values[start:end] for each range, wherever it stands."""
    power, inverse = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], dtype=np.uint64, out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a block in order: byte range, row and hash of each; first[i] is row i's first word."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def _edges(block: Block, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of bytes of ``alphabet`` inside one row."""
    inside = alphabet[block.data]
    n = len(inside)
    cut = np.zeros(n + 1, bool)
    cut[block.offsets] = True
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    after = np.zeros(n + 1, bool)
    after[:-1] = inside
    return np.flatnonzero(after & (~before | cut)), np.flatnonzero(before & (~after | cut))


def word_counts(block: Block, alphabet: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(_edges(block, alphabet)[0], block.offsets))


def words(block: Block, alphabet: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of bytes of ``alphabet``; with ``lower``, A-Z and a-z hash alike."""
    starts, ends = _edges(block, alphabet)
    first = np.searchsorted(starts, block.offsets)
    row = np.repeat(np.arange(block.rows), np.diff(first))
    return Words(starts, ends, row, range_hashes(_byte_values(lower)[block.data], starts, ends), first)


def gram_hashes(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` consecutive words of one row, and the run's first word."""
    n = len(w.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(w.row[:n] == w.row[size - 1 :])
    return range_hashes(w.hash, at, at + size), at


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Mask over n positions of those inside any range start:end."""
    step = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(step[:n]) > 0


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of true values."""
    edge = np.diff(np.concatenate(([0], mask.astype(np.int8), [0])))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
