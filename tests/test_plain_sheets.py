"""Sheets in the plain layout are read column by column, with the same cells as element by element."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pyarrow as pa
import pytest

from lanerates.sources import plain_sheets, xlsx
from test_workbooks import HEADER, ROW, make_workbook


def _workbook(change=lambda xml: xml, shared=False) -> bytes:
    # Made up for the test: a row with entities and gaps, and an empty row.
    rows = [HEADER, ROW, [None, "TBD", None, -1.5, None, None, "A &amp; B &lt;x&gt;", " ü ", "", None], [None] * 10, ROW]
    path = os.path.join(tempfile.mkdtemp(prefix="wb-"), "a.xlsx")
    make_workbook(path, rows, shared=shared)
    with zipfile.ZipFile(path) as zf:
        parts = {name: zf.read(name).decode() for name in zf.namelist()}
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, change(text) if name.endswith("s1.xml") else text)
    with open(path, "rb") as fh:
        return fh.read()


@pytest.mark.parametrize("shared", [True, False])
@pytest.mark.parametrize("piece", [300, plain_sheets.PIECE])
def test_same_cells_as_the_full_reader(monkeypatch, shared, piece):
    monkeypatch.setattr(plain_sheets, "PIECE", piece)
    content = _workbook(shared=shared)
    got = []
    for date1904, numbers, columns in plain_sheets.read_plain_sheet(content, "a"):
        table = pa.table({"sheet_row": numbers, **columns}).to_pylist()
        got += [{"date1904": date1904} | row for row in table]
    want = [row for chunk in xlsx.iter_sheet_rows(content, "a") for row in chunk]
    names = ["sheet_row", "date1904"]
    cells = list(xlsx.HEADER_COLUMNS.values())
    assert [[row[n] for n in names] + [(c["kind"], c["text"]) if (c := row.get(n)) else None for n in cells] for row in got] == [
        [row[n] for n in names] + [row.get(n) for n in cells] for row in want]


@pytest.mark.parametrize("old, new", [
    ('<c r="B2"><v>', '<c r="B2"><f>1+1</f><v>'), ("</sheetData>", "<!-- </row> --></sheetData>"), ("TBD", "T&#66;D"),
    ("TBD", "<![CDATA[TBD]]>"), ("TBD", "T\rD"), ("</worksheet>", ""), ("TBD</t>", "TBD</u>"), ("</row>", "</row><row>"),
])
def test_anything_else_is_left_to_the_full_reader(old, new):
    changed = _workbook(lambda xml: xml.replace(old, new, 1))
    assert plain_sheets.read_plain_sheet(changed, "a") is None
