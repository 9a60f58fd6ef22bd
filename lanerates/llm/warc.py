"""Web archives: one Zstandard frame per WARC record, with a shared dictionary.

An archive file starts with a skippable frame that holds the compression
dictionary, followed by one independent frame for each record.  Small pages
compress well that way and any record can be decoded alone.

:func:`write_archives` stores pages, keeping equal payloads once: the other
records of such a payload are revisits that refer to it.  :func:`read_archives`
reads any such archive and validates each record.  :func:`archive_pages` does
both for a table of pages.

Defined cases: a null page body is an empty payload; a page without a URL has
no target URI; repeated rows and other columns of the page table do no harm; an
empty table gives empty archives; a damaged record comes back as a row whose
``error`` says what is wrong.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanerates.llm.binary_files import SKIPPABLE_MAGIC, read_files, skippable_header, write_files
from lanerates.session import new_path
from lanerates.sources.tables import read_table

#: Kind of skippable frame that holds an archive's dictionary.
DICTIONARY_KIND = 13
DICTIONARY_BYTES = 32 << 10
#: Raw record bytes from which a task trains the dictionary of its files.
SAMPLE_BYTES = 2 << 20
#: Compressed size at which a new archive file is begun.
FILE_BYTES = 8 << 20
#: Rows handed back to Spark at once stay near this many bytes.
BATCH_BYTES = 4 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
RECORD_SCHEMA = ("archive string, frame_offset long, record_id string, record_type string, target_uri string, "
                 "payload_digest string, payload_bytes long, refers_to string, error string, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, kind: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record.  A revisit keeps the HTTP headers, and with them the payload's length, but not the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date)]
    if uri is not None:
        headers.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri)))
    headers.append(("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"))
    if kind == "revisit":
        headers += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{refers_to}>")]
    else:
        block += payload
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in headers)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary trained on the samples, or none where they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return None


def _archive_files(records: Iterator[bytes]) -> Iterator[bytes]:
    """Pack a task's records into archive files, each with the dictionary at its head."""
    samples, size = [], 0
    for record in records:
        samples.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not samples:
        return
    trained = _dictionary(samples)
    options = {"dict_data": trained} if trained else {}
    compressor = zstandard.ZstdCompressor(level=6, write_checksum=True, **options)
    head = b""
    if trained:
        head = skippable_header(len(trained.as_bytes()), DICTIONARY_KIND) + trained.as_bytes()
    # The byte that ends the file is the content of a skippable frame of one byte.
    tail = skippable_header(1)

    def every() -> Iterator[bytes]:
        yield from samples
        samples.clear()
        yield from records

    parts, size = [head], len(head)
    for record in every():
        parts.append(compressor.compress(record))
        size += len(parts[-1])
        if size >= FILE_BYTES:
            yield b"".join(parts) + tail
            parts, size = [head], len(head)
    if len(parts) > 1:
        yield b"".join(parts) + tail


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages with ``keeper``: the greatest page_id with the same payload, where that is another page.

    Payloads under ``min_bytes`` are never shared.  Only ids and digests are
    grouped, so a payload that a third of all pages share costs a few bytes a
    page; the bodies are then matched by page_id alone.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    ids = pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= min_bytes).select("page_id", F.sha1(body).alias("digest"))
    shared = (ids.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").drop("copies"))
    revisits = ids.join(shared, "digest").where("page_id <> keeper").select("page_id", "keeper").distinct()
    return pages.select("page_id", "url", "html").join(revisits, "page_id", "left")


def write_archives(pages: DataFrame, path: str, captured_at: dt.datetime, min_revisit_bytes: int = 0) -> None:
    """Store pages (page_id, url, html) as archives in the new folder ``path``."""
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for page, uri, html, keeper in zip(*(batch[c] for c in ("page_id", "url", "html", "keeper"))):
                    keeper, name = keeper.as_py(), "" if page.as_py() is None else page.as_py()
                    yield record_bytes(f"urn:page:{name}", "response" if keeper is None else "revisit", uri.as_py(), date,
                                       (html.as_py() or "").encode(), None if keeper is None else f"urn:page:{keeper}")
        for content in _archive_files(records()):
            yield pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

    write_files(with_revisits(pages, min_revisit_bytes).mapInArrow(pack, "content binary"), path, b"\n")


def _frames(content: bytes) -> Iterator[tuple[int, bytes | str]]:
    """Each frame's offset with its decoded bytes, or with the fault that ends the file."""
    decompressor, at, end = zstandard.ZstdDecompressor(), 0, len(content)
    while at < end:
        magic = int.from_bytes(content[at:at + 4], "little")
        if SKIPPABLE_MAGIC <= magic < SKIPPABLE_MAGIC + 16:
            size = int.from_bytes(content[at + 4:at + 8], "little")
            if at == 0 and magic == SKIPPABLE_MAGIC + DICTIONARY_KIND:
                held = content[8:8 + size]
                if held[:4] == zstandard.FRAME_HEADER:
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
            at += 8 + size
            continue
        frame, parts, start, step = decompressor.decompressobj(), [], at, 16 << 10
        try:
            while not frame.eof and at < end:
                piece = content[at:at + step]
                parts.append(frame.decompress(piece))
                at += len(piece) - len(frame.unused_data)
                step *= 2
        except zstandard.ZstdError as fault:
            yield start, f"damaged frame: {fault}"
            return
        if not frame.eof:
            yield start, "damaged frame: the file ends inside it"
            return
        yield start, b"".join(parts)


def parse_record(data: bytes) -> dict:
    """A record's fields; ``error`` names the first rule of the format that it breaks."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    out = {"record_id": headers.get("warc-record-id", "").strip("<>") or None, "record_type": headers.get("warc-type"),
           "target_uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
           "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    if not version.startswith("WARC/1."):
        return out | {"error": "not a WARC record"}
    if missing := [name for name in REQUIRED_HEADERS if name not in headers]:
        return out | {"error": f"missing header {missing[0]}"}
    length = headers["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"error": "the block is not as long as Content-Length says"}
    block = rest[:-4]
    if not headers.get("content-type", "").startswith("application/http"):
        return out | {"payload": block, "payload_bytes": len(block)}
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": int(stated[1]) if stated else None}
    out |= {"payload": payload, "payload_bytes": len(payload)}
    if stated and int(stated[1]) != len(payload):
        return out | {"error": "the payload is not as long as its HTTP headers say"}
    if out["payload_digest"] and out["payload_digest"] != payload_digest(payload):
        return out | {"error": "the payload does not match its digest"}
    return out


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives below ``path``, one row each (see ``RECORD_SCHEMA``).

    ``payload_bytes`` and ``payload_digest`` are of the full payload, also for
    revisits, which store none.  ``payloads=False`` leaves the bodies out after
    they are checked.
    """
    schema = RECORD_SCHEMA if payloads else RECORD_SCHEMA.rpartition(", ")[0]
    names = [field.split()[0] for field in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    kinds = pa.schema([(field.split()[0], types[field.split()[1]]) for field in schema.split(", ")])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for offset, data in _frames(content.as_py()):
                    found = {"error": data} if isinstance(data, str) else parse_record(data)
                    found |= {"archive": archive.as_py(), "frame_offset": offset}
                    rows.append({name: found.get(name) for name in names})
                    size += 200 + (len(data) if payloads else 0)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    return read_files(spark, path).mapInArrow(parse, schema)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages table and list what the archives hold, one row per page.

    ``refers_to`` is the page whose response holds a revisit's payload.
    """
    path = new_path(spark, "page-archives")
    write_archives(read_table(spark, folder, "pages"), path, dt.datetime.now(dt.timezone.utc))

    def page(name: str):
        return F.nullif(F.regexp_replace(name, "^urn:page:", ""), F.lit("")).cast("long")

    return read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "error")
