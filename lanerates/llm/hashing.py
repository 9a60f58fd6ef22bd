"""Hashing the words of many texts at once, without a Python object per word.

Texts arrive as Arrow string columns.  Their UTF-8 bytes lie in one buffer, so
the words of thousands of documents are found and hashed with a few NumPy
passes over slices of that buffer.  A word is a maximal run of bytes of an
:class:`Alphabet`; since every byte of a non-ASCII character is above 0x7F,
byte classes describe the character classes used here exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text hashed in one go; arrays of 8 bytes per byte of text are made from it.
SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (every bit depends on every other)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` consecutive hashes that begins at ``starts``."""
    run = np.full(len(starts), n, dtype=np.uint64)
    for k in range(n):
        run = mix(run * np.uint64(_BASE) + hashes[starts + k])
    return run


class Alphabet:
    """The bytes that words consist of; A to Z count as a to z when ``fold_case``."""

    def __init__(self, word_bytes: np.ndarray, fold_case: bool = True):
        self.codes = np.where(word_bytes, _BYTE_CODES, np.uint64(0))
        if fold_case:
            self.codes[65:91] = self.codes[97:123]
        self.in_word = self.codes != 0


def _except(*spans: tuple[int, int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for first, last in spans:
        table[first:last + 1] = False
    return table


#: Runs of anything but white space (space, tab, line feed, vertical tab, form feed, return).
SPACED_WORDS = Alphabet(_except((0x09, 0x0D), (0x20, 0x20)))
#: Runs of letters, digits and non-ASCII characters.
LETTER_WORDS = Alphabet(_except((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)))


@dataclass
class Words:
    """Hashed words of consecutive rows: row ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words and, as ``bounds``, whose they are.

        Runs never cross rows.  A row of fewer words, but not none, has its
        whole sequence as its only shingle.
        """
        counts = np.diff(self.bounds)
        kept = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
        out = np.zeros(len(kept) + 1, dtype=np.int64)
        np.cumsum(kept, out=out[1:])
        starts = np.arange(out[-1]) + np.repeat(self.bounds[:-1] - out[:-1], kept)
        short = np.repeat(counts < n, kept)
        rolled = np.empty(len(starts), dtype=np.uint64)
        rolled[~short] = run_hashes(self.hashes, starts[~short], n)
        for size in np.unique(counts[(counts > 0) & (counts < n)]):
            of_size = np.repeat(counts == size, kept)
            rolled[of_size] = run_hashes(self.hashes, starts[of_size], int(size))
        return rolled, out


def delimited(text: str | Column) -> Column:
    """The text with a line feed after it (null: only that), as :func:`hashed_words` wants it."""
    return F.concat(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), F.lit("\n"))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of :func:`delimited` texts into (first row, bytes, row starts) slices.

    A slice holds whole rows and about ``slice_bytes`` bytes, more only for a
    row that is longer by itself.  The row starts include the end.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    starts = starts.astype(np.int64)
    content = np.frombuffer(data, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + slice_bytes, "right")) - 1)
        yield row, content[starts[row]:starts[end]], starts[row:end + 1] - starts[row]
        row = end


_power_cache = {}


def _position_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n <= SLICE_BYTES + 1:
        if "both" not in _power_cache:
            _power_cache["both"] = (_powers(_BASE, SLICE_BYTES + 1), _powers(_BASE_INVERSE, SLICE_BYTES + 1))
        up, down = _power_cache["both"]
        return up[:n], down[:n]
    return _powers(_BASE, n), _powers(_BASE_INVERSE, n)


def hashed_words(column: pa.Array, alphabet: Alphabet) -> Iterator[Words]:
    """Hash every word of a column of :func:`delimited` texts, slice by slice.

    Equal words have equal 64-bit hashes wherever they stand; different words
    differ but for the chance of a 64-bit collision.
    """
    for first_row, content, row_starts in text_slices(column):
        edges = np.flatnonzero(np.diff(alphabet.in_word[content], prepend=False, append=False))
        begin, end = edges[::2], edges[1::2]
        up, down = _position_powers(len(content) + 1)
        sums = np.zeros(len(content) + 1, dtype=np.uint64)
        np.cumsum(alphabet.codes[content] * up[:-1], out=sums[1:])
        yield Words(first_row, mix((sums[end] - sums[begin]) * down[begin]), np.searchsorted(begin, row_starts))
