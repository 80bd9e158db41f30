"""Words of many documents at once, as arrays.

The text operators look at words only to compare them.  Here a whole Arrow
column of UTF-8 text becomes one array of 64-bit word hashes with the place of
every word, in a handful of numpy passes and without a Python object per word.

Text is handled in pieces of whole documents, about ``PIECE_BYTES`` each, so the
memory in use stays small however many rows a batch has; a longer document forms
a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
#: Powers kept between pieces; those for longer texts are made when needed.
KEPT_POWERS = (1 << 20) + 1


def _bytes_outside(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.ones(256, bool)
    for first, last in ranges:
        table[first:last + 1] = False
    return table


#: Everything but white space: blank, tab, line feed, vertical tab, form feed, return.
NOT_SPACE = _bytes_outside((0x20, 0x20), (0x09, 0x0D))
#: Digits, lower- and upper-case letters and every character beyond ASCII.
ALPHANUMERIC = _bytes_outside((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_random = np.random.default_rng(20240229)
#: A random number for each byte.
EXACT = _random.integers(1, 2**63, 256, dtype=np.uint64)
#: The same, with A-Z read as a-z.
FOLDED = EXACT.copy()
FOLDED[ord("A"):ord("Z") + 1] = EXACT[ord("a"):ord("z") + 1]

_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_tables: dict[int, np.ndarray] = {}


def powers(count: int, base: int = _BASE) -> np.ndarray:
    """The first ``count`` powers of an odd number, modulo 2^64."""
    table = _tables.get(base)
    if table is None or count > len(table):
        steps = np.full(max(count, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps, out=steps)
        if count <= KEPT_POWERS:
            _tables[base] = table
    return table[:count]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes *= _MIX
    hashes ^= hashes >> np.uint64(29)
    hashes *= _MIX
    return hashes ^ (hashes >> np.uint64(32))


@dataclass
class Piece:
    """Some whole documents of a column: ``documents[first:first + len(bounds) - 1]``."""

    first: int
    text: np.ndarray        #: their bytes
    bounds: np.ndarray      #: where each document starts in ``text``, and the end
    hashes: np.ndarray      #: one per word
    starts: np.ndarray      #: first byte of each word
    lengths: np.ndarray     #: bytes of each word
    word_bounds: np.ndarray  #: first word of each document, and the number of words

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        """Row number and word hashes of each document."""
        for i in range(len(self.bounds) - 1):
            yield self.first + i, self.hashes[self.word_bounds[i]:self.word_bounds[i + 1]]


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and the offsets of its rows; a null row is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def pieces(column: pa.Array, word_bytes: np.ndarray = NOT_SPACE,
           letters: np.ndarray = FOLDED, piece_bytes: int = PIECE_BYTES) -> Iterator[Piece]:
    """Split a binary column of UTF-8 text into pieces with their words.

    A word is a longest run of bytes marked in ``word_bytes``; ``letters`` gives
    the number of each byte, so equal numbers make letters equal.
    """
    if not len(column):
        return
    data, offsets = column_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + piece_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        text = data[offsets[first]:offsets[last]]
        yield _piece(first, text, offsets[first:last + 1] - offsets[first], word_bytes, letters)
        first = last


def _piece(first: int, text: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray,
           letters: np.ndarray) -> Piece:
    starts, ends = _word_edges(word_bytes[text], bounds)
    # A word's hash is the sum of its letters' numbers times the powers of their
    # places.  One running sum over the piece has it as a difference, shifted by
    # the word's own place.
    sums = np.zeros(len(text) + 1, np.uint64)
    np.multiply(letters[text], powers(len(text)), out=sums[1:])
    np.cumsum(sums, out=sums)
    hashes = mixed((sums[ends] - sums[starts]) * powers(len(text) + 1, _INVERSE)[starts])
    return Piece(first, text, bounds, hashes, starts, ends - starts,
                 np.searchsorted(starts, bounds))


def _word_edges(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after it; no word goes on in the next document."""
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.append(0, edges)
    if inside[-1]:
        edges = np.append(edges, len(inside))
    cuts = np.unique(bounds[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    cuts = np.repeat(cuts[inside[cuts - 1] & inside[cuts]], 2)
    edges = np.insert(edges, np.searchsorted(edges, cuts), cuts)
    return edges[::2], edges[1::2]


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words; fewer words form one run."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    count = len(hashes) - size + 1
    runs = np.zeros(count, np.uint64)
    for i, power in enumerate(powers(size)):
        runs += hashes[i:i + count] * power
    return mixed(runs)
