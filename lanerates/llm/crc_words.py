"""CRC-32 checksums of runs of words, put together from those of the words.

The checksum of two strings in a row follows from the checksums of both and the
length of the second, so no run of words is ever built as text.  The words come
from an Aho-Corasick automaton: its dictionary holds the distinct words of a
stretch of text with a space at either end, each with its checksum and length,
and one scan yields these for all words in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa

from lanerates.llm.hashing import LETTER_WORDS, text_slices

#: Bytes of text that share one dictionary.
SLICE_BYTES = 4 << 20

_SPACED = np.where(LETTER_WORDS.in_word, np.arange(256), 32).astype(np.uint8)
_SPACED[65:91] += 32

_LOW_BITS = 6


def _advance(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """What a linear map, tabulated by the four bytes of its argument, makes of ``crc``."""
    return tables[0, crc & 255] ^ tables[1, crc >> 8 & 255] ^ tables[2, crc >> 16 & 255] ^ tables[3, crc >> 24]


def _shift_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Tables that shift a checksum by 0 to 63 zero bytes, and by 64, 128, 256... up to 2^31."""
    unit = (np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None])
    one = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], dtype=np.uint32)
    by_byte = np.stack([one, *(unit[k] >> np.uint32(8) for k in (1, 2, 3))])
    few = [unit]
    while len(few) < 1 << _LOW_BITS:
        few.append(_advance(by_byte, few[-1]))
    many = [_advance(by_byte, few[-1])]
    while len(many) < 32 - _LOW_BITS:
        many.append(_advance(many[-1], many[-1]))
    return np.stack(few), many


_FEW, _MANY = _shift_tables()


def shifted(crc: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The part that ``crc`` has in the checksum of a string with ``size`` more bytes."""
    low = size & ((1 << _LOW_BITS) - 1)
    out = _FEW[low, 0, crc & 255] ^ _FEW[low, 1, crc >> 8 & 255] ^ _FEW[low, 2, crc >> 16 & 255] ^ _FEW[low, 3, crc >> 24]
    for k, tables in enumerate(_MANY):
        longer = np.flatnonzero(size >> (k + _LOW_BITS) & 1)
        if len(longer):
            out[longer] = _advance(tables, out[longer])
    return out


def _scanned(content: np.ndarray) -> np.ndarray:
    """Checksum and length (in the upper half) of every word of ``content``, whose words end with a space."""
    text = " " + content.tobytes().decode()
    words = set(text.split(" "))
    words.discard("")
    if not words:
        return np.zeros(0, dtype=np.uint64)
    dictionary = ahocorasick.Automaton()
    for word in words:
        data = word.encode()
        dictionary.add_word(f" {word} ", crc32(data) | len(data) << 32)
    dictionary.make_automaton()
    return np.fromiter(map(itemgetter(1), dictionary.iter(text)), np.uint64)


def word_runs(texts: pa.Array, longest: int) -> Iterator[tuple[int, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """For slices of :func:`~lanerates.llm.hashing.delimited` texts: first row, words of each row and their runs.

    The runs come by length, 1 to ``longest`` words joined by one space, as
    (row within the slice, checksum).
    """
    for first_row, content, row_starts in text_slices(texts, SLICE_BYTES):
        spaced = _SPACED[content]
        begin = np.flatnonzero(np.diff(spaced != 32, prepend=False))[::2]
        counts = np.diff(np.searchsorted(begin, row_starts))
        found = _scanned(spaced)
        if len(found) != len(begin):
            raise ValueError("the dictionary missed a word")
        row = np.repeat(np.arange(len(counts)), counts)
        crc, size = (found & np.uint64(0xFFFFFFFF)).astype(np.uint32), (found >> np.uint64(32)).astype(np.int64)
        # What a word adds to a run before it: itself, with a space in front.
        added = shifted(np.full(len(crc), crc32(b" "), dtype=np.uint32), size) ^ crc
        runs = [(row, crc)]
        for n in range(1, longest):
            last = runs[-1][1]
            joined = shifted(last[:-1], size[n:] + 1) ^ added[n:] if len(last) > 1 else last[:0]
            runs.append((row[:len(joined)], joined))
        whole = [(r[row[n:] == r], c[row[n:] == r]) if n else (r, c) for n, (r, c) in enumerate(runs)]
        yield first_row, counts, whole
