"""Words, lines and word windows of many texts at once, as NumPy arrays.

A column of texts reaches a task as one run of UTF-8 bytes. The word classes
used here differ only in ASCII characters, so words can be cut and hashed on
the bytes themselves, for a whole block of texts in a few array operations.
Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer text is a block of its own. The
# arrays of a block take about 60 times its size.
BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_codes = np.arange(256)
# [^\x20\x09-\x0D]: everything but ASCII white space.
NOT_BLANK = (_codes != 32) & ((_codes < 9) | (_codes > 13))
# After lower-casing A-Z: digits, a-z and every character outside ASCII.
ALPHANUMERIC = ((_codes >= 48) & (_codes <= 57)) | ((_codes >= 65) & (_codes <= 90)) | ((_codes >= 97) & (_codes <= 122)) | (_codes >= 128)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1]


@dataclass
class Block:
    """Consecutive texts of a batch: their rows, their bytes and where each begins."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """For each text, the sum of a flag or number over its bytes."""
        total = np.zeros(len(per_byte) + 1, np.int64)
        np.cumsum(per_byte, out=total[1:])
        return np.diff(total[self.offsets])


@dataclass
class Words:
    """Words in text order. ``first[i]:first[i + 1]`` are the words of text i."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray
    key: np.ndarray


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks of whole texts; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Block(slice(at, to), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


class Hasher:
    """Hashes of any spans of a block's bytes, from one running sum."""

    def __init__(self, block: Block, lower: bool):
        powers, self.inverse = _power_tables(len(block.data) + 1)
        self.sum = np.zeros(len(block.data) + 1, np.uint64)
        np.cumsum((_BYTES[_LOWER] if lower else _BYTES)[block.data] * powers[:-1], out=self.sum[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sum[end] - self.sum[start]) * self.inverse[start])


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of flagged bytes; runs stop at the end of a text."""
    n = len(inside)
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    before[edges] = False
    after[edges - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def words(block: Block, kind: np.ndarray = NOT_BLANK, lower: bool = True, hasher: Hasher | None = None) -> Words:
    """The words of a block, where ``kind`` tells for each byte value whether it belongs to words."""
    start, end = runs(kind[block.data], block.offsets)
    first = np.searchsorted(start, block.offsets)
    text = np.repeat(np.arange(len(block)), np.diff(first))
    return Words(start, end, text, first, (hasher or Hasher(block, lower)).spans(start, end))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``size`` consecutive words of one text."""
    n = len(found.key) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    key = found.key[:n].copy()
    for j in range(1, size):
        key *= _STEP
        key += found.key[j : n + j]
    at = np.flatnonzero(found.text[:n] == found.text[size - 1 :])
    return at, mix(key[at] + np.uint64(size))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every shingle; a text with fewer words than ``size`` is one shingle."""
    at, key = windows(found, size)
    texts, keys = [found.text[at]], [key]
    count = np.diff(found.first)
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        if len(short):
            begins, key = windows(found, n)
            pick = np.searchsorted(begins, found.first[short])
            texts.append(short)
            keys.append(key[pick])
    return np.concatenate(texts), np.concatenate(keys)


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as a signed number, as a long column holds them."""
    return x.view(np.int64)
