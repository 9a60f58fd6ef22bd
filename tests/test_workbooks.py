"""Workbook reading and the resumable folder ingest, on workbooks built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

import pytest

from lanerates.sources import xlsx
from lanerates.sources.workbooks import ingest_workbooks, read_faults, workbook_rows

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RNS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEADER = ["Timestamp", "Last_L1_Rate", "Km", "L1_Last_Bid", "L2_Last_Bid", "L3_Last_Bid",
          "Origin state", "Delivery location", "Delivery Pincode", "Trucks_Capacity"]


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def make_workbook(path, rows, sheet_name="Bids", shared=True, date1904=False, extra_first=False):
    """A minimal workbook; ``rows`` holds cell values (None = empty cell)."""
    strings: list[str] = []

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, dt.datetime):
            epoch = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
            return f'<c r="{ref}" s="1"><v>{(v - epoch).total_seconds() / 86400!r}</v></c>'
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v!r}</v></c>'
        if shared:
            strings.append(v)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'

    body = "".join(f'<row r="{r}">' + "".join(cell(f"{_col(c)}{r}", v)
                                            for c, v in enumerate(row)) + "</row>"
                   for r, row in enumerate(rows, start=1))
    sheet = f'<worksheet xmlns="{NS}"><sheetData>{body}</sheetData></worksheet>'
    other = f'<worksheet xmlns="{NS}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>x' \
            f'</t></is></c></row></sheetData></worksheet>'
    sheets = [("Notes", other), (sheet_name, sheet)] if extra_first else \
        [(sheet_name, sheet), ("Notes", other)]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        entries = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{9 - i}"/>'
                          for i, (n, _) in enumerate(sheets, start=1))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{RNS}">{pr}<sheets>'
                    f'{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{9 - i}" Type="{RNS}/worksheet" '
                       f'Target="worksheets/s{i}.xml"/>' for i in range(1, len(sheets) + 1))
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                    f'relationships">{rels}</Relationships>')
        for i, (_, xml) in enumerate(sheets, start=1):
            zf.writestr(f"xl/worksheets/s{i}.xml", xml)
        if strings:
            items = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in strings)
            zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">{items}</sst>')


# A made-up bid row for the test: invented origin, city, postcode and amounts.
T0 = dt.datetime(2023, 5, 1, 8, 30, 15)
ROW = [T0, 25000.0, 640.0, 25100.0, 25500.0, None, "KORVANA", "Kesarganj, DH", "713001", "9 MT"]


def _cells(path, name):
    with open(path, "rb") as fh:
        return [row for chunk in xlsx.iter_sheet_rows(fh.read(), name) for row in chunk]


def _read(spark, path, day_first=True):
    files = spark.read.format("binaryFile").load(path)
    rows = workbook_rows(files, os.path.dirname(path), day_first=day_first).orderBy("sheet_row").collect()
    return [row.asDict(recursive=True) for row in rows]


@pytest.mark.parametrize("shared", [True, False])
@pytest.mark.parametrize("date1904", [False, True])
def test_reads_first_sheet_values(spark, shared, date1904):
    folder = tempfile.mkdtemp(prefix="wb-")
    path = os.path.join(folder, "a.xlsx")
    odd = [None, "NA", None, "N/A", None, None, " Korvana ", "NULL", 713001.0, "#N/A"]
    make_workbook(path, [HEADER, ROW, odd, [None] * 10], shared=shared, date1904=date1904)
    rows = _read(spark, path)
    assert [r["sheet_row"] for r in rows] == [2, 3, 4]
    first = rows[0]
    assert first["ts"] == T0 and first["rate"] == 25000.0 and first["l3_bid"] is None
    assert first["delivery_location"] == "Kesarganj, DH" and first["truck_capacity"] == "9 MT"
    second = rows[1]
    assert second["rate"] is None and second["l1_bid"] is None
    assert second["origin_state"] == " Korvana " and second["delivery_location"] is None
    assert second["delivery_pincode"] == "713001" and second["truck_capacity"] is None
    assert all(v is None for k, v in rows[2].items() if k not in ("source_path", "sheet_row", "faults"))
    assert all(r["faults"] == [] for r in rows)


def test_first_sheet_follows_workbook_order():
    folder = tempfile.mkdtemp(prefix="wb-")
    path = os.path.join(folder, "b.xlsx")
    make_workbook(path, [HEADER, ROW], extra_first=True)
    with pytest.raises(xlsx.WorkbookError, match="b.xlsx"):
        _cells(path, "b.xlsx")


def test_optional_bid_columns_may_be_absent(spark):
    folder = tempfile.mkdtemp(prefix="wb-")
    path = os.path.join(folder, "c.xlsx")
    header = [h for h in HEADER if h not in ("L2_Last_Bid", "L3_Last_Bid")] + ["Remarks"]
    row = [v for i, v in enumerate(ROW) if i not in (4, 5)] + ["late"]
    make_workbook(path, [header, row])
    (only,) = _read(spark, path)
    assert only["l2_bid"] is None and only["l3_bid"] is None and only["km"] == 640.0


def test_missing_header_names_the_file():
    folder = tempfile.mkdtemp(prefix="wb-")
    path = os.path.join(folder, "d.xlsx")
    make_workbook(path, [[h for h in HEADER if h != "Km"], ROW[:2] + ROW[3:]])
    with pytest.raises(xlsx.WorkbookError, match="d.xlsx.*Km"):
        _cells(path, "d.xlsx")


def test_ingest_resumes_without_loss_or_doubles(spark):
    root = tempfile.mkdtemp(prefix="uploads-")
    table = os.path.join(tempfile.mkdtemp(prefix="table-"), "bids")
    make_workbook(os.path.join(root, "1", "north q1.xlsx"), [HEADER, ROW, ROW])
    make_workbook(os.path.join(root, "2", "नया.xlsx"), [HEADER, ROW])
    first = ingest_workbooks(spark, root, table)
    assert first.count() == 3
    assert {r.source_path for r in first.select("source_path").distinct().collect()} == {
        "1/north q1.xlsx", "2/नया.xlsx"}
    again = ingest_workbooks(spark, root, table)
    assert again.count() == 3
    make_workbook(os.path.join(root, "3", "LATER.XLSX"), [HEADER, ROW, ROW, ROW])
    third = ingest_workbooks(spark, root, table)
    assert third.count() == 6
    keys = third.groupBy("source_path", "sheet_row").count().where("count > 1").count()
    assert keys == 0


def test_ingest_fails_on_an_empty_folder(spark):
    empty = tempfile.mkdtemp(prefix="none-")
    with pytest.raises(FileNotFoundError, match="no .xlsx workbook"):
        ingest_workbooks(spark, empty, os.path.join(empty, "t"))


def test_bad_workbooks_are_set_aside_and_named(spark):
    root, table = tempfile.mkdtemp(prefix="bad-"), os.path.join(tempfile.mkdtemp(prefix="t-"), "t")
    make_workbook(os.path.join(root, "1", "a%20b.xlsx"), [HEADER, ROW])
    make_workbook(os.path.join(root, "1", "a b.xlsx"), [HEADER, ROW[:1] + ["TBD"] + ROW[2:]])
    make_workbook(os.path.join(root, "8", "no km.xlsx"), [[h for h in HEADER if h != "Km"], ["?"] * 9])
    with open(os.path.join(root, "9.xlsx"), "w") as fh:
        fh.write("lost")
    # A sheet that breaks off in its second chunk of rows, in an intact archive.
    cut = os.path.join(root, "cut.xlsx")
    make_workbook(cut, [HEADER, *[ROW] * 60_000])
    with zipfile.ZipFile(cut) as zf:
        parts = {n: zf.read(n) for n in zf.namelist()}
    with zipfile.ZipFile(cut, "w") as zf:
        for n, data in parts.items():
            zf.writestr(n, data[:-500] if n.endswith("s1.xml") else data)
    bids = ingest_workbooks(spark, root, table)
    assert {(r.source_path, r.rate) for r in bids.collect()} == {("1/a%20b.xlsx", 25000.0), ("1/a b.xlsx", None)}
    faults = {tuple(r) for r in read_faults(spark, table).collect()}
    assert faults == {("1/a b.xlsx", "unreadable cell", 2, "Last_L1_Rate", "TBD"),
                      ("8/no km.xlsx", "missing column", None, "Km", None),
                      ("9.xlsx", "unreadable workbook", None, None, None),
                      ("cut.xlsx", "unreadable workbook", None, None, None)}
    make_workbook(os.path.join(root, "later.xlsx"), [HEADER, ROW])
    assert ingest_workbooks(spark, root, table).count() == 3
    assert read_faults(spark, table).count() == 4


TYPED_DATES = [
    ("15/05/2023 08:30", True, dt.datetime(2023, 5, 15, 8, 30)),
    ("05/15/2023 08:30:09", False, dt.datetime(2023, 5, 15, 8, 30, 9)),
    ("05/06/2023", True, dt.datetime(2023, 6, 5)),
    ("5-Jun-23 12:05 AM", True, dt.datetime(2023, 6, 5, 0, 5)),
    (" 2023-06-05 23:59:59.5 ", True, dt.datetime(2023, 6, 5, 23, 59, 59, 500_000)),
    ("5 Jun 2023", False, dt.datetime(2023, 6, 5)), ("2023-06-05T10:00:00+05:30", True, dt.datetime(2023, 6, 5, 10)),
    ("5-Foo-23", True, None), ("13:00 PM", True, None), ("5/6/2023 13:00 PM", True, None), ("2023-02-30", True, None),
    ("05/15/2023", True, None), ("31/02/2023", True, None), ("soon", True, None), ("5/6/2023 25:00", True, None),
]


@pytest.mark.parametrize("day_first", [True, False])
def test_typed_dates(spark, day_first):
    cases = [(text, want) for text, order, want in TYPED_DATES if order == day_first]
    path = os.path.join(tempfile.mkdtemp(prefix="wb-"), "t.xlsx")
    make_workbook(path, [HEADER, *([text, *ROW[1:]] for text, _ in cases)])
    rows = _read(spark, path, day_first)
    assert [row["ts"] for row in rows] == [want for _, want in cases]
    assert [[f["cell_text"] for f in row["faults"]] for row in rows] == [[text] if want is None else [] for text, want in cases]


TYPED_NUMBERS = [
    ("25,000", 25000.0), ("-1,234.5", -1234.5), ("1,25,000", 125000.0), (" 640 ", 640.0), ("1.5e3", 1500.0),
    ("25,5", None), ("1_000", None), ("inf", None), ("Rs", None), ("1e999", None),
]


def test_typed_numbers(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="wb-"), "t.xlsx")
    make_workbook(path, [HEADER, *([T0, text, *ROW[2:]] for text, _ in TYPED_NUMBERS)])
    rows = _read(spark, path)
    assert [row["rate"] for row in rows] == [want for _, want in TYPED_NUMBERS]
    assert [[(f["column_name"], f["cell_text"]) for f in row["faults"]] for row in rows] == [
        [("Last_L1_Rate", text)] if want is None else [] for text, want in TYPED_NUMBERS]


def test_dates_out_of_range_are_faults(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="wb-"), "t.xlsx")
    make_workbook(path, [HEADER, [1e12, *ROW[1:]]])
    (row,) = _read(spark, path)
    assert row["ts"] is None and row["faults"][0]["cell_text"] == "1000000000000"


def test_numbers_in_text_columns(spark):
    cases = {713001.0: "713001", 9.5: "9.5", 12345678.25: "12345678.25", 0.0005: "0.0005", -3.0: "-3"}
    path = os.path.join(tempfile.mkdtemp(prefix="wb-"), "t.xlsx")
    make_workbook(path, [HEADER, *([*ROW[:9], value] for value in cases)])
    rows = _read(spark, path)
    assert [row["truck_capacity"] for row in rows] == list(cases.values())
    assert all(row["faults"] == [] for row in rows)


def test_many_folders_are_listed_in_a_few_tasks(spark):
    folder = tempfile.mkdtemp(prefix="wb-")
    count = 4 * spark.sparkContext.defaultParallelism + 40
    for k in range(count):
        make_workbook(os.path.join(folder, str(k), "a.xlsx"), [HEADER, ROW])
    spark.sparkContext.setJobGroup("load of many folders", "")
    try:
        table = ingest_workbooks(spark, folder, os.path.join(tempfile.mkdtemp(prefix="tab-"), "t"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("load of many folders")
              for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert table.count() == count


@pytest.mark.parametrize("day_first", [True, False])
def test_usual_dates_keep_their_order_and_limits(spark, day_first):
    # Made-up dates for the test; the last three can't be read in either order.
    typed = ["05/04/2023 08:30:15", "29/02/2024 23:59:59", "02/29/2024 23:59:59", "31/04/2023 08:30:15",
             "05/04/2023 24:00:00", "05/04/2023 08:30:60"]
    path = os.path.join(tempfile.mkdtemp(prefix="wb-"), "a.xlsx")
    make_workbook(path, [HEADER, *([text, *ROW[1:]] for text in typed)])
    leap = dt.datetime(2024, 2, 29, 23, 59, 59)
    rows = _read(spark, path, day_first)
    assert [r["ts"] for r in rows] == [dt.datetime(2023, 4, 5, 8, 30, 15) if day_first else dt.datetime(2023, 5, 4, 8, 30, 15),
                                       leap if day_first else None, None if day_first else leap, None, None, None]
    assert [f["cell_text"] for r in rows for f in r["faults"]] == [typed[2 if day_first else 1], *typed[3:]]
