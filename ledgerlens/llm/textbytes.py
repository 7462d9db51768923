"""Vectorised work on the UTF-8 bytes of a column of texts.

Python workers receive texts as Arrow arrays.  The functions here look at the
bytes of many texts at once with NumPy instead of at one Python string after
another.  A column is cut into blocks of whole texts, so the temporary arrays
stay small whatever the batch size; only a single longer text exceeds a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17
BLOCK_ROWS = 1 << 16
# Odd 64-bit base of the polynomial hash, and its inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Block(NamedTuple):
    """Whole texts laid end to end: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts in order, as blocks of about ``block_bytes``; NULL reads as empty."""
    if len(texts) == 0:
        return
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + BLOCK_ROWS, len(texts))
        yield Block(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def byte_table(**classes: bytes) -> np.ndarray:
    """A 256-entry truth table of the bytes in any of the given classes."""
    table = np.zeros(256, dtype=bool)
    for members in classes.values():
        table[list(members)] = True
    return table


def lower_ascii_table() -> np.ndarray:
    """Maps A-Z to a-z and every other byte to itself."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(which: str, base: int, length: int) -> np.ndarray:
    table = _powers[which]
    if len(table) < length:
        table = np.full(max(length, 2 * len(table)), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[which] = table
    return table[:length]


class SpanHashes:
    """Hashes of arbitrary byte ranges of one block, each in constant time.

    Equal bytes give equal hashes wherever they stand.  The sums are a
    polynomial hash over randomised byte values, modulo 2^64, then scrambled.
    """

    def __init__(self, data: np.ndarray, seed: int = 0):
        values = mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(seed * 1000))
        terms = values[data] * _power_table("up", _BASE, len(data))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self._down = _power_table("down", _INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def spans(member: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of maximal runs of true bytes that do not cross a text's bounds."""
    if len(member) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(member) + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate([[False], member[:-1]])
    after = np.concatenate([member[1:], [False]])
    starts = np.flatnonzero(member & (~before | edge[:-1]))
    ends = np.flatnonzero(member & (~after | edge[1:])) + 1
    return starts, ends


def rows_of(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The text that each byte position belongs to; positions ascend."""
    counts = np.diff(np.searchsorted(positions, bounds))
    return np.repeat(np.arange(len(counts)), counts)


def character_grams(block: Block, sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, (text, hash) of every run of so many characters inside one text."""
    at = np.flatnonzero((block.data & 0xC0) != 0x80)
    row = rows_of(at, block.bounds)
    at = np.append(at, len(block.data))
    hashes = SpanHashes(block.data)
    for size in sizes:
        n = len(row) - size + 1
        if n > 0:
            inside = np.flatnonzero(row[:n] == row[size - 1:])
            yield row[inside], hashes.of(at[inside], at[inside + size])
