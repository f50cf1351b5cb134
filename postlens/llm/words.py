"""Words of whole texts, found and hashed a column at a time in numpy.

The word rules used here only look at ASCII characters, so they can be applied to
the UTF-8 bytes: every byte of a non-ASCII character belongs to a word.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def lower_table(separators: bytes) -> np.ndarray:
    """A table from byte to byte that lower-cases A-Z and turns separators into 0."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of anything but white space; a NUL byte gets a value no UTF-8 text holds.
SPACED = lower_table(SPACES)
SPACED[0] = 0xFF
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = lower_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


_known_powers: dict[bool, np.ndarray] = {}


def _powers(size: int, inverse: bool) -> np.ndarray:
    """The first ``size`` powers of the base or of its inverse; the longest row asked for is remembered."""
    known = _known_powers.get(inverse, np.empty(0, np.uint64))
    if len(known) < size:
        known = np.full(1 << max(16, size.bit_length()), _BASE_INVERSE if inverse else _BASE, np.uint64)
        known[0] = 1
        known = _known_powers[inverse] = np.multiply.accumulate(known)
    return known[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass
class Words:
    """The words of a column of texts, in text order.

    ``hashes``, ``starts`` and ``ends`` (byte positions in ``data``) have an entry per
    word; the words of text ``i`` are entries ``bounds[i]`` to ``bounds[i + 1]``.
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The (UTF-8) bytes of a string or binary column back to back, and the offsets of its rows; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Words of each text by a byte table such as ``SPACED``, with 64-bit hashes of their lower-cased bytes."""
    data, offsets = text_bytes(texts)
    folded = table[data]
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = hash_spans(folded, starts, stops)
    return Words(data, hashes, starts, stops, np.searchsorted(starts, offsets))


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and stops to 64-bit hashes of ``data[start:stop]``.

    It takes a polynomial of the bytes from running sums, whatever the spans' lengths.
    """
    size = len(data) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(size, False)[:-1], out=sums[1:])
    return lambda starts, stops: mix((sums[stops] - sums[starts]) * _powers(size, True)[starts])


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:stop]`` for each pair of a start and a stop."""
    return span_hasher(data)(starts, stops)


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values, by the position of the first."""
    count = max(0, len(hashes) - size + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(size):
        runs = runs * _BASE + hashes[k : k + count]
    return mix(runs)
