"""Writing whole binary files through Spark's own file committer.

Spark reads binary files but has no sink for them.  Its text sink, told to put
one row in each file, writes a binary value byte for byte and ends it with the
line separator.  Formats that close with fixed bytes therefore come out exact,
on any file system that Spark reaches, and a retried or speculative task leaves
no torn or doubled file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Zstandard's skippable frames begin with one of sixteen magic numbers from this one on.
SKIPPABLE_MAGIC = 0x184D2A50


def skippable_header(size: int, kind: int = 0) -> bytes:
    """The eight bytes before ``size`` bytes that Zstandard decoders pass over."""
    return (SKIPPABLE_MAGIC + kind).to_bytes(4, "little") + size.to_bytes(4, "little")


def write_files(files: DataFrame, path: str, closing: bytes) -> None:
    """Write each row of ``files`` (one binary column) as one file of the new folder ``path``.

    ``closing`` are the last bytes of every file; the rows come without them.
    """
    content = F.col(files.columns[0]).cast("string")
    (files.select(content).write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", closing.decode("latin-1")).text(path))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The files below ``path`` as rows of (path, content)."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
