"""Vectorised word handling over Arrow string columns.

A block of texts is one byte array plus row offsets. Words are byte runs
between separators, and each word gets a 64-bit hash computed with running
sums, so no Python object is made per word. ASCII letters are folded to lower
case by the hash table, all other characters count as they are. Equal words
have equal hashes; different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes that belong to words separated by white space, and to words of letters and digits only.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Texts are handled in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[0x41:0x5B] = _CODES[0x61:0x7B]


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for positions below 2**bits."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        table = np.ones(1, np.uint64)
        for k in range(bits):
            table = np.concatenate([table, table * np.uint64(pow(base, 2**k, 2**64))])
        out.append(table)
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def join_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of an ordered pair of hashes."""
    return mix(left * np.uint64(0xC2B2AE3D27D4EB4F) + right)


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Hash of each byte range ``data[start:end]``."""
    power, inverse = _powers(max(21, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _CODES)[data] * power[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


@dataclass
class Texts:
    """A block of texts: rows ``first`` onwards of the column it came from."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a string column into blocks of about ``limit`` bytes. Nulls become empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Texts(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], row)
        row = end


def find_words(texts: Texts, is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its first word (plus a last total)."""
    inside = is_word[texts.data]
    cut = np.zeros(len(inside) + 1, bool)  # a word never runs on into the next text
    cut[texts.offsets] = True
    joined = inside[1:] & inside[:-1] & ~cut[1:-1] if len(inside) else inside
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~joined
    ends[:-1] &= ~joined
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, texts.offsets)


def word_hashes(texts: Texts, is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the index of its first word (plus a last total)."""
    starts, ends, bounds = find_words(texts, is_word)
    return segment_hashes(texts.data, starts, ends), bounds


def rows_of(bounds: np.ndarray) -> np.ndarray:
    """Text number of every word."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
