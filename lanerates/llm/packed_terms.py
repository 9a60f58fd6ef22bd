"""Counting the distinct terms of many texts by sorting packed words.

A term is a run of letters and non-ASCII characters, A to Z in lower case.  Most
terms are short: up to 8 bytes fit into one 64-bit word, up to 16 into two, and
columns of such words are radix-sorted, digit by digit.  Longer terms are put
into buckets by length, whose members are sorted as byte strings of equal width.
In sorted order equal terms are runs, and the lengths of the runs are the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lanerates.llm.hashing import text_slices

#: Bytes of text whose terms are sorted together.
SLICE_BYTES = 4 << 20

_LETTERS = np.zeros(256, dtype=np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = _LETTERS[97:123]
_LETTERS[128:] = np.arange(128, 256)
#: By number of bytes: which bits of a little-endian word belong to them.
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


@dataclass
class TermCounts:
    """Distinct terms by group: in each of ``terms`` a row's group, how often and in how many rows it occurs."""

    terms: pa.Array
    first_row: np.ndarray
    count: np.ndarray
    rows: np.ndarray


def radix_order(columns: list[np.ndarray]) -> np.ndarray:
    """The stable order by unsigned ``columns``, the last one deciding first, by digits of 16 bits."""
    order = np.arange(len(columns[0]))
    for column in columns:
        for digit in column.view(np.uint16).reshape(len(column), -1).T:
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(terms: np.ndarray | list[np.ndarray], group: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of terms in sorted order: where runs of one term and group begin, their lengths and their numbers of rows."""
    changed = np.ones(len(row), dtype=bool)
    changed[1:] = group[1:] != group[:-1]
    for column in terms if isinstance(terms, list) else [terms]:
        changed[1:] |= column[1:] != column[:-1]
    begin = np.flatnonzero(changed)
    new_row = changed.copy()
    new_row[1:] |= row[1:] != row[:-1]
    return begin, np.diff(np.append(begin, len(row))), np.add.reduceat(new_row.astype(np.int64), begin)


def _strings(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))).cast(pa.string())


def count_terms(texts: pa.Array, groups: np.ndarray, slice_bytes: int = SLICE_BYTES) -> Iterator[TermCounts]:
    """Terms of :func:`~lanerates.llm.hashing.delimited` texts, counted by ``groups`` (a number for each text)."""
    for first_row, content, row_starts in text_slices(texts, slice_bytes):
        letters = np.concatenate([_LETTERS[content], np.zeros(16, dtype=np.uint8)])
        edges = np.flatnonzero(np.diff(letters != 0, prepend=False))
        begin, length = edges[::2], edges[1::2] - edges[::2]
        row = np.searchsorted(row_starts, begin, "right") - 1 + first_row
        group = groups[row].astype(np.uint32)
        at_every_byte = np.ndarray(len(letters) - 7, "<u8", letters, strides=(1,))

        for words in (1, 2):
            some = np.flatnonzero((length > 8 * words - 8) & (length <= 8 * words))
            if not len(some):
                continue
            columns = [at_every_byte[begin[some] + 8 * k] & _MASKS[np.clip(length[some] - 8 * k, 0, 8)] for k in range(words)]
            order = radix_order([*columns, group[some]])
            columns, some = [c[order] for c in columns], some[order]
            start, count, rows = _runs(columns, group[some], row[some])
            size = length[some[start]]
            packed = np.stack([c[start] for c in columns], axis=1).view(np.uint8)
            yield TermCounts(_strings(packed[np.arange(8 * words) < size[:, None]], size), row[some[start]], count, rows)

        width = np.ceil(np.log2(np.maximum(length, 1))).astype(np.int64)
        for power in np.unique(width[length > 16]):
            some = np.flatnonzero((width == power) & (length > 16))
            terms = np.array([letters[b:b + n].tobytes() for b, n in zip(begin[some], length[some])], dtype=f"S{1 << power}")
            order = np.argsort(terms, kind="stable")
            order = order[radix_order([group[some[order]]])]
            terms, some = terms[order], some[order]
            start, count, rows = _runs(terms, group[some], row[some])
            yield TermCounts(pa.array([t.decode() for t in terms[start].tolist()], pa.string()), row[some[start]], count, rows)
