"""64-bit hashes of all words of many texts at once, from their UTF-8 bytes.

A word is a run of bytes to which a table of 256 codes gives a value other than
zero; the table also folds A-Z to a-z. Only ASCII letters change case, and every
byte of a non-ASCII character is at least 0x80, so byte classes and character
classes agree. Texts are joined in blocks of about a megabyte, and numpy hashes a
block in a few passes: a word's hash is a difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
SPACES = b" \t\n\x0b\x0c\r"


def _codes(is_word) -> np.ndarray:
    folded = bytes(range(256)).lower()
    return np.array([folded[b] + 1 if is_word(folded[b]) else 0 for b in range(256)], np.uint64)


#: Words are runs of anything but white space.
SPACED = _codes(lambda b: b not in SPACES)
#: Words are runs of digits, letters and non-ASCII characters.
ALPHANUMERIC = _codes(lambda b: b >= 0x80 or chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each value over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Remembered(dict):
    """Tables that a process has worked out; functions sent to workers take none along."""

    def __reduce__(self):
        return Remembered, ()


_powers = Remembered()


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if n > BLOCK_BYTES or base not in _powers:
        values = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        values[0] = 1
        values = np.cumprod(values, dtype=np.uint64)
        if n > BLOCK_BYTES:
            return values
        _powers[base] = values
    return _powers[base][:n]


def hash_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the words of text i are ``hashes[bounds[i]:bounds[i + 1]]``.

    ``data`` holds the bytes of all texts, of which text i is ``offsets[i]:offsets[i + 1]``.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    code = codes[data]
    inside = code != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < n)]  # a word ends where its text does
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    sums = np.cumsum(code * _power(BASE, n), dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mix((sums[ends] - before) * _power(pow(BASE, -1, 1 << 64), n)[starts])
    return hashes, np.searchsorted(starts, offsets)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks (first row, bytes, offsets) of a binary column without nulls."""
    if not len(column):
        return
    _, offsets, data = column.buffers()
    wide = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(offsets, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def words_of_texts(column: pa.Array, codes: np.ndarray) -> Iterator[np.ndarray]:
    """The word hashes of each text of a binary column, text by text."""
    for _, data, offsets in text_blocks(column):
        hashes, bounds = hash_words(data, offsets, codes)
        for i in range(len(offsets) - 1):
            yield hashes[bounds[i] : bounds[i + 1]]
