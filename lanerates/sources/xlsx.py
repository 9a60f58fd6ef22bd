"""Reading the cells of the first sheet of an ``.xlsx`` workbook.

An ``.xlsx`` file is a zip archive of XML parts.  This reader follows the
workbook's first ``<sheet>`` entry through its relationship to the sheet
part, resolves shared and inline strings, and streams the sheet's rows with
``iterparse`` so memory stays bounded by one chunk of rows, whatever the
sheet size.

It gives each cell as the file holds it, a kind and a text; what dates and
amounts those are is column work, done by :mod:`lanerates.sources.cells`.  A
workbook that can't be loaded raises an error that carries its faults.

It is a per-file helper: Spark decides which files each task reads (see
:mod:`lanerates.sources.workbooks`); nothing here touches more than one
workbook at a time.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

#: Sheet headers and the bid columns they fill.
HEADER_COLUMNS = {
    "Timestamp": "ts",
    "Last_L1_Rate": "rate",
    "Km": "km",
    "L1_Last_Bid": "l1_bid",
    "L2_Last_Bid": "l2_bid",
    "L3_Last_Bid": "l3_bid",
    "Origin state": "origin_state",
    "Delivery location": "delivery_location",
    "Delivery Pincode": "delivery_pincode",
    "Trucks_Capacity": "truck_capacity",
}
#: Headers a workbook must carry; the L2 and L3 bids may be absent.
REQUIRED_HEADERS = ["Timestamp", "Last_L1_Rate", "Km", "L1_Last_Bid", "Origin state",
                    "Delivery location", "Delivery Pincode", "Trucks_Capacity"]
#: Kinds of cells; dates are numbers or text.
NUMBER, TEXT, BOOLEAN, ERROR = "number", "text", "boolean", "error"
#: Kinds by the cell types of the file format; all other types are text.
KINDS = {"n": NUMBER, "b": BOOLEAN, "e": ERROR}

MISSING_COLUMN = "missing column"
UNREADABLE_WORKBOOK = "unreadable workbook"

_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

#: What the zip, XML and cell readers raise on damaged or foreign files.
DAMAGE = (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, KeyError, IndexError, ValueError,
           NotImplementedError, RuntimeError)


class WorkbookError(ValueError):
    """A workbook that cannot be loaded: the message names the file, ``faults`` lists why."""

    def __init__(self, message: str, faults: list[dict]):
        super().__init__(message)
        self.faults = faults


def fault(reason: str, column_name: str | None = None) -> dict:
    """Why a workbook can't be loaded."""
    return {"reason": reason, "sheet_row": None, "column_name": column_name, "cell_text": None}


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _attr(el: ET.Element, name: str) -> str | None:
    for key, value in el.attrib.items():
        if _local(key) == name:
            return value
    return None


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def first_sheet_part(zf: zipfile.ZipFile) -> tuple[str, bool]:
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    date1904 = False
    first_rid = None
    for el in workbook.iter():
        tag = _local(el.tag)
        if tag == "workbookPr":
            date1904 = (_attr(el, "date1904") or "").lower() in ("1", "true")
        elif tag == "sheet" and first_rid is None:
            first_rid = _attr(el, "id")
    if first_rid is None:
        raise KeyError("workbook lists no sheet")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for el in rels.iter():
        if _local(el.tag) == "Relationship" and el.get("Id") == first_rid:
            target = el.get("Target", "")
            part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
            return part, date1904
    raise KeyError(f"no relationship {first_rid} for the first sheet")


def shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.open("xl/sharedStrings.xml")
    except KeyError:
        return []
    out: list[str] = []
    parts: list[str] = []
    skip = 0
    for event, el in ET.iterparse(data, events=("start", "end")):
        tag = _local(el.tag)
        if event == "start":
            if tag == "si":
                parts = []
            elif tag in ("rPh", "phoneticPr"):
                skip += 1
            continue
        if tag in ("rPh", "phoneticPr"):
            skip -= 1
        elif tag == "t" and not skip:
            parts.append(el.text or "")
        elif tag == "si":
            out.append("".join(parts))
            el.clear()
    return out


def _cell(cell: ET.Element, strings: list[str]) -> tuple[str, str] | None:
    """A cell's kind and text, None if it is empty."""
    kind = cell.get("t", "n")
    text = None
    for child in cell:
        tag = _local(child.tag)
        if tag == "v":
            text = child.text
        elif tag == "is":
            text = "".join((t.text or "") for t in child.iter() if _local(t.tag) == "t")
    if not text:
        return None
    if kind == "s":
        text = strings[int(text)]
    return KINDS.get(kind, TEXT), text


def bid_headers(texts: dict) -> dict:
    """The bid headers among the first row's texts, by their places; of repeated ones the first."""
    found: dict = {}
    for place, header in texts.items():
        if header in HEADER_COLUMNS and header not in found.values():
            found[place] = header
    return found


def check_headers(headers: dict, name: str) -> None:
    """Raise :class:`WorkbookError` if the workbook ``name`` lacks a required header."""
    missing = [h for h in REQUIRED_HEADERS if h not in headers.values()]
    if missing:
        raise WorkbookError(f"workbook {name!r} lacks required header(s): {', '.join(missing)}",
                            [fault(MISSING_COLUMN, h) for h in missing])


def _sheet_rows(content: bytes, name: str, chunk_rows: int) -> Iterator[list[dict]]:
    zf = zipfile.ZipFile(io.BytesIO(content))
    part, date1904 = first_sheet_part(zf)
    strings = shared_strings(zf)
    columns: dict[int, str] | None = None
    chunk: list[dict] = []
    next_row = 1

    for _, el in ET.iterparse(zf.open(part), events=("end",)):
        if _local(el.tag) != "row":
            continue
        row_no = int(el.get("r") or next_row)
        next_row = row_no + 1
        cells: dict[int, tuple[str, str] | None] = {}
        pos = 0
        for cell in el:
            if _local(cell.tag) != "c":
                continue
            ref = cell.get("r")
            if ref:
                match = _CELL_REF.match(ref)
                pos = _column_index(match.group(1)) if match else pos
            cells[pos] = _cell(cell, strings)
            pos += 1
        el.clear()
        if columns is None:
            columns = bid_headers({i: cell and cell[1] for i, cell in cells.items()})
            check_headers(columns, name)
            continue
        chunk.append({"sheet_row": row_no, "date1904": date1904,
                      **{HEADER_COLUMNS[header]: cells.get(i) for i, header in columns.items()}})
        if len(chunk) >= chunk_rows:
            yield chunk
            chunk = []
    if columns is None:
        check_headers({}, name)
    if chunk:
        yield chunk


def iter_sheet_rows(content: bytes, name: str, chunk_rows: int = 50_000) -> Iterator[list[dict]]:
    """Yield chunks of rows from the first sheet of one workbook.

    Each row is a dict with ``sheet_row`` (1-based, header = 1), ``date1904``
    (dates count from 1904, not 1900) and the bid columns that the sheet has,
    each a (kind, text) pair or None.  Raises :class:`WorkbookError` naming
    ``name`` when the file is not a readable workbook or lacks a required
    header; damage may show only after some chunks.
    """
    try:
        yield from _sheet_rows(content, name, chunk_rows)
    except WorkbookError:
        raise
    except DAMAGE as exc:
        raise WorkbookError(f"workbook {name!r} is not a readable .xlsx file: {exc}",
                            [fault(UNREADABLE_WORKBOOK)]) from exc
