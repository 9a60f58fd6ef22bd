"""Quick, column-wise reading of sheets in the plain layout.

Most workbooks hold nothing but rows of numbers and texts.  Their cells are cut
out of the sheet's XML by one pattern and arranged with Arrow, several times
faster than element by element.  The pattern has to account for every
character between the first row and the last.  A sheet with anything else,
such as formulas, formatted text, comments or damage, is left to the full reader in
:mod:`lanerates.sources.xlsx`, which gives the same cells.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.parsers import expat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanerates.sources import xlsx

#: Characters of XML taken at a time.
PIECE = 4_000_000

_OPEN, _CLOSE = b"<sheetData>", b"</sheetData>"
_ATTRIBUTE = r'\s+[\w:]+="[^"<&]*"'
# Column letters, attributes, the tags around a typed text, and the value.
_CELL = re.compile(r'<c r="([A-Z]{1,3})\d+"([^<>/]*)(?:/>|>(<is><t(?: xml:space="preserve")?>)?(?(3)|<v>)'
                   r'([^<\x00-\x08\x0b-\x1f\ufffe\uffff]*)(?(3)</t></is>|</v>)</c>)')
_ROW = re.compile(rf'<row r="(\d+)"(?:{_ATTRIBUTE})*\s*></row>')
_UNUSUAL = re.compile(r"&(?!(?:lt|gt|quot|apos|amp);)|]]>")
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}


class NotPlain(Exception):
    """The sheet holds more than plain rows of numbers and texts."""


def _pieces(sheet: io.BufferedIOBase) -> Iterator[str]:
    """The sheet's rows as text, cut between rows; what surrounds them must be well-formed."""
    text = sheet.read(PIECE)
    head, found, text = text.partition(_OPEN)
    if not found or b"<!" in head or not re.match(rb'(<\?xml [^>]*encoding="(?i:utf-8)"[^>]*\?>\s*)?<worksheet[ >]', head):
        raise NotPlain
    while _CLOSE not in text:
        cut = text.rfind(b"</row>") + len(b"</row>")
        if cut >= len(b"</row>"):
            yield text[:cut].decode()
            text = text[cut:]
        more = sheet.read(PIECE)
        if not more:
            raise NotPlain
        text += more
    rows, _, tail = text.partition(_CLOSE)
    expat.ParserCreate().Parse(head + _OPEN + _CLOSE + tail + sheet.read(), True)
    yield rows.decode()


def _kind(attributes: str) -> str:
    """The type that a cell's attributes name."""
    if not re.fullmatch(rf"(?:{_ATTRIBUTE})*\s*", attributes):
        raise NotPlain
    named = re.findall(r'([\w:]+)="([^"]*)"', attributes)
    if len(dict(named)) < len(named) or "r" in dict(named):
        raise NotPlain
    return dict(named).get("t", "n")


def _values(texts: pa.Array, types: pa.Array, strings: pa.Array) -> pa.Array:
    """Cell texts with entities replaced and shared strings looked up; null for empty cells."""
    texts = pc.if_else(pc.equal(texts, ""), None, texts)
    if pc.any(pc.match_substring(texts, "&")).as_py():
        for entity, character in _ENTITIES.items():
            texts = pc.replace_substring(texts, entity, character)
    shared = pc.equal(types, "s")
    if pc.any(shared).as_py():
        places = pc.if_else(shared, texts, None).cast(pa.int32())
        texts = pc.if_else(shared, strings.take(places), texts)
    return texts


def _cells(rows: str, strings: pa.Array) -> tuple[pa.Array, dict[str, pa.StructArray]]:
    """Row numbers, and by column letters each row's cell as a struct of kind and text."""
    if "&" in rows and _UNUSUAL.search(rows) or "]]>" in rows:
        raise NotPlain
    parts = _CELL.split(rows)
    between = parts[::5]
    # Without its cells, a sheet is a list of empty rows.
    numbers = _ROW.split("".join(between))
    if any(numbers[::2]):
        raise NotPlain
    numbers = pa.array(numbers[1::2], pa.string()).cast(pa.int32())
    row_of = np.cumsum([text.count("<row") if text else 0 for text in between[:-1]], dtype=np.int64) - 1
    attributes = pa.array(parts[2::5], pa.string()).dictionary_encode()
    types = pa.array([_kind(a) for a in attributes.dictionary.to_pylist()], pa.string()).take(attributes.indices)
    texts = _values(pa.array(parts[4::5], pa.string()), types, strings)
    kinds = pc.fill_null(pa.array([xlsx.KINDS.get(_kind(a)) for a in attributes.dictionary.to_pylist()],
                                  pa.string()), xlsx.TEXT).take(attributes.indices)
    letters = pa.array(parts[1::5], pa.string()).dictionary_encode()
    codes, columns = letters.indices.to_numpy(), {}
    for code, name in enumerate(letters.dictionary.to_pylist()):
        cells = np.flatnonzero(codes == code)
        places = np.full(len(numbers), -1)
        places[row_of[cells]] = cells
        places = pa.array(places, mask=places < 0)
        text = texts.take(places)
        columns[name] = pa.StructArray.from_arrays([kinds.take(places), text], ["kind", "text"], mask=text.is_null())
    return numbers, columns


def read_plain_sheet(content: bytes, name: str) -> list[tuple[bool, pa.Array, dict[str, pa.StructArray]]] | None:
    """The first sheet's cells, piece by piece, or None if the full reader has to read the workbook.

    A piece tells whether dates count from 1904, the rows' numbers, and by bid
    column their cells.  Raises :class:`xlsx.WorkbookError` for a missing header.
    """
    pieces, headers = [], None
    try:
        workbook = zipfile.ZipFile(io.BytesIO(content))
        part, date1904 = xlsx.first_sheet_part(workbook)
        strings = pa.array(xlsx.shared_strings(workbook), pa.string())
        with workbook.open(part) as sheet:
            for rows in _pieces(sheet):
                numbers, columns = _cells(rows, strings)
                if headers is None and len(numbers):
                    first = {letters: cells[0].as_py() for letters, cells in columns.items()}
                    headers = xlsx.bid_headers({letters: cell and cell["text"] for letters, cell in first.items()})
                    xlsx.check_headers(headers, name)
                    numbers, columns = numbers[1:], {letters: cells[1:] for letters, cells in columns.items()}
                pieces.append((date1904, numbers, {xlsx.HEADER_COLUMNS[header]: columns[letters]
                                                   for letters, header in (headers or {}).items() if letters in columns}))
    except xlsx.WorkbookError:
        raise
    except (NotPlain, expat.ExpatError, pa.ArrowException, *xlsx.DAMAGE):
        return None
    return pieces if headers is not None else None
