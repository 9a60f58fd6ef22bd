"""Bulk, resumable ingest of a folder of uploaded bid workbooks.

The folder is read as a Structured Streaming ``binaryFile`` source and the
parsed rows are written through the Parquet file sink:

* the source's checkpoint records which workbooks have been taken, so a
  restarted run loads only workbooks that were not loaded yet;
* the file sink commits each micro-batch atomically to its metadata log, and
  readers of the table see committed batches only, so a stop at any moment
  neither loses nor doubles a row;
* ``trigger(availableNow=True)`` turns the stream into a batch job that
  loads everything present and stops; ``maxFilesPerTrigger`` bounds a batch.

Workbooks are unpacked on executors by :mod:`lanerates.sources.xlsx`, one file
per call, so parallelism grows with the number of files, and
:mod:`lanerates.sources.cells` turns their cells into typed columns.  What can't be read is
stored with the rows, in the same commit: each row lists its unreadable cells,
and a workbook that can't be loaded gives one row with nothing but its faults.
So a bad workbook holds up no other.  :func:`read_bid_table` returns the bids,
:func:`read_faults` what their uploaders should mend.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from lanerates.session import shared_listing
from lanerates.sources import cells, plain_sheets, xlsx

cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(plain_sheets)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINARY_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

#: Which files are workbooks, in upper or lower case.
WORKBOOK_NAMES = "*.[xX][lL][sS][xX]"

#: Columns of the typed bid table made from workbooks.
SHEET_COLUMNS = ["source_path", "sheet_row", "ts", "rate", "km", "l1_bid", "l2_bid", "l3_bid",
                 "origin_state", "delivery_location", "delivery_pincode", "truck_capacity"]

#: The table as stored: bids with the faults of their cells, and workbooks set aside.
LOADED_SCHEMA = """
    source_path string, sheet_row int, ts timestamp_ntz, rate double, km double,
    l1_bid double, l2_bid double, l3_bid double, origin_state string,
    delivery_location string, delivery_pincode string, truck_capacity string,
    faults array<struct<reason: string, sheet_row: int, column_name: string, cell_text: string>>
"""

_CELL = pa.struct([("kind", pa.string()), ("text", pa.string())])
_FAULT = pa.struct([("reason", pa.string()), ("sheet_row", pa.int32()), ("column_name", pa.string()),
                    ("cell_text", pa.string())])
_CELLS_SCHEMA = pa.schema([("source_path", pa.string()), ("sheet_row", pa.int32()), ("date1904", pa.bool_()),
                           *((name, _CELL) for name in xlsx.HEADER_COLUMNS.values()), ("faults", pa.list_(_FAULT))])


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path``, as file listings report it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toString())


def relative_path(path: str, root: str) -> str:
    """``path`` relative to the folder ``root`` (both qualified), exactly as named."""
    root = root.rstrip("/") + "/"
    if path.startswith(root):
        return path[len(root):]
    marker = root.split(":", 1)[-1].lstrip("/")
    idx = path.find(marker)
    return path[idx + len(marker):] if idx >= 0 else path


def _batch(name: str, date1904: bool, numbers: pa.Array, columns: dict[str, pa.StructArray]) -> pa.RecordBatch:
    """Rows of one workbook from the cells of its columns."""
    known = {"source_path": pa.repeat(name, len(numbers)), "sheet_row": numbers,
             "date1904": pa.repeat(date1904, len(numbers)), **columns}
    return pa.RecordBatch.from_arrays([known.get(field.name, pa.nulls(len(numbers), field.type))
                                       for field in _CELLS_SCHEMA], schema=_CELLS_SCHEMA)


def _loaded(name: str, content: bytes, chunk_rows: int) -> list[pa.RecordBatch]:
    """The cells of one workbook, or its faults.

    They are held, as compact Arrow data, until the sheet's end is read, since
    a workbook damaged further on must give none.
    """
    try:
        plain = plain_sheets.read_plain_sheet(content, name)
        if plain is not None:
            return [_batch(name, *piece) for piece in plain]
        return [pa.RecordBatch.from_pylist([row | {"source_path": name} for row in chunk], _CELLS_SCHEMA)
                for chunk in xlsx.iter_sheet_rows(content, name, chunk_rows)]
    except xlsx.WorkbookError as error:
        return [pa.RecordBatch.from_pylist([{"source_path": name, "faults": error.faults}], _CELLS_SCHEMA)]


def workbook_rows(files: DataFrame, root: str, chunk_rows: int = 50_000, day_first: bool = True) -> DataFrame:
    """Bids and faults of the workbooks among ``files`` (path, content), named relative to the folder ``root``."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from _loaded(relative_path(path.as_py(), root), content.as_py(), chunk_rows)

    raw = files.select("path", "content").mapInArrow(unpack, from_arrow_schema(_CELLS_SCHEMA))
    return cells.typed_bids(raw, day_first).select(*SHEET_COLUMNS, "faults")


def workbook_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                    chunk_rows: int = 50_000, day_first: bool = True) -> DataFrame:
    """Bids and faults of every ``.xlsx`` workbook in ``folder`` (recursively), as a stream.

    A batch takes all new files, so that the whole cluster parses them, or at
    most ``max_files_per_trigger``.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_SCHEMA)
              .option("pathGlobFilter", WORKBOOK_NAMES).option("recursiveFileLookup", "true"))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return workbook_rows(reader.load(folder), qualified(spark, folder), chunk_rows, day_first)


def has_workbooks(spark: SparkSession, folder: str) -> bool:
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", WORKBOOK_NAMES)
               .option("recursiveFileLookup", "true").load(folder).select("path"))
    return bool(listing.take(1))


def ingest_workbooks(spark: SparkSession, folder: str, table_path: str,
                     checkpoint_path: str | None = None,
                     max_files_per_trigger: int | None = None, day_first: bool = True) -> DataFrame:
    """Load every workbook in ``folder`` not loaded before into ``table_path``.

    ``checkpoint_path`` (default: beside the table's data, in
    ``<table_path>/_ingest_checkpoint``) holds the progress; keep it with the
    table to resume.  ``day_first`` tells the order of day and month in dates
    typed as text.  Returns all bids of the table as it stands after the load;
    :func:`read_faults` names unreadable cells and the workbooks set aside.
    Raises ``FileNotFoundError`` when the folder holds no workbook.
    """
    with shared_listing(spark):
        try:
            present = has_workbooks(spark, folder)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            present = False
        if not present:
            raise FileNotFoundError(f"no .xlsx workbook found in {folder}")
        checkpoint = checkpoint_path or f"{table_path.rstrip('/')}/_ingest_checkpoint"
        rows = workbook_stream(spark, folder, max_files_per_trigger, day_first=day_first)
        query = (rows.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start(table_path))
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return read_bid_table(spark, table_path)


def read_bid_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed bids of an ingested table."""
    return spark.read.schema(LOADED_SCHEMA).parquet(table_path).where("sheet_row is not null").select(*SHEET_COLUMNS)


def read_faults(spark: SparkSession, table_path: str) -> DataFrame:
    """What the loads into a table could not read, one row per fault.

    Columns: source_path; ``reason``: unreadable cell, missing column or
    unreadable workbook; and, where they apply, ``sheet_row``, ``column_name``
    (the header) and ``cell_text`` as typed.
    """
    return spark.read.schema(LOADED_SCHEMA).parquet(table_path).select("source_path", F.inline("faults"))
