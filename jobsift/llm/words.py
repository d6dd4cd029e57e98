"""Words of whole Arrow text columns as arrays of hashes.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return; A-Z count as lower case. All words of a block of texts are
found and hashed at once with NumPy, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are handled in blocks of about this many bytes; one longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_U64 = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.arange(256, dtype=np.uint8)
_IS_SPACE = ((_BYTES >= 9) & (_BYTES <= 13)) | (_BYTES == 32)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_BYTE_VALUES = mix((_LOWER.astype(np.uint64) + np.uint64(1)) * np.uint64(_MULTIPLIER))
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``n`` of each."""
    if not _powers or len(_powers["base"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, step in (("base", _MULTIPLIER), ("inverse", pow(_MULTIPLIER, -1, 1 << 64))):
            table = np.full(size, step, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["base"], _powers["inverse"]


class Words(NamedTuple):
    """Words of a block of texts, in order."""

    hashes: np.ndarray  # one 64-bit hash a word
    offsets: np.ndarray  # word index at which each text starts, and the number of words
    begins: np.ndarray  # first byte of each word in ``data``
    ends: np.ndarray  # byte after each word in ``data``
    data: np.ndarray  # UTF-8 bytes of the block

    @property
    def rows(self) -> np.ndarray:
        """Index of the text that each word is in."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each text in them; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


# Everything in ASCII but letters and digits, for words without punctuation.
NOT_ALPHANUMERIC = (_BYTES < 128) & ~np.array([chr(b).isalnum() for b in range(256)])


def split_words(texts: pa.Array, separators: np.ndarray = _IS_SPACE) -> Words:
    """All words of a text column with their hashes; ``separators`` tells for each byte if it ends a word."""
    data, starts = text_bytes(texts)
    n = len(data)
    filled = ~separators[data]
    first, last = filled.copy(), filled.copy()
    first[1:] &= ~filled[:-1]
    last[:-1] &= ~filled[1:]
    cuts = starts[(starts > 0) & (starts < n)]  # a word also ends where its text ends
    first[cuts] = filled[cuts]
    last[cuts - 1] = filled[cuts - 1]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    base, inverse = _power_tables(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * base[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * inverse[begins])
    return Words(hashes, np.searchsorted(begins, starts), begins, ends, data)


def join_hashes(*parts: np.ndarray) -> np.ndarray:
    """One hash for each tuple of hashes; the order of the parts matters."""
    total = np.zeros(len(parts[0]), dtype=np.uint64)
    for part in parts:
        total = total * np.uint64(_MULTIPLIER) + part
    return mix(total)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and the index of each run's first word."""
    h = words.hashes
    if len(h) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ends = np.repeat(words.offsets[1:], np.diff(words.offsets))
    at = np.flatnonzero(np.arange(len(h)) + n <= ends)
    return join_hashes(*(h[at + i] for i in range(n))), at


def blocks(batch: pa.RecordBatch, column: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces whose texts have at most about ``most`` bytes together."""
    _, starts = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + most, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def first_distinct(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, value) pairs in order, and how often each occurs."""
    order = np.lexsort((values, rows))
    r, v = rows[order], values[order]
    new = np.ones(len(r), dtype=bool)
    new[1:] = (r[1:] != r[:-1]) | (v[1:] != v[:-1])
    at = np.flatnonzero(new)
    return r[at], v[at], np.diff(np.append(at, len(r)))
