"""Token-id files for training: a Zstandard frame per document and a seek table.

File layout, all integers little-endian:

* one frame per document: its token ids, ``token_bytes`` bytes each;
* an index frame: JSON with ``task`` and ``file`` (the file's place in the
  corpus), ``token_bytes`` and ``doc_ids``;
* a skippable frame with the seek table of Zstandard's seekable format: of each
  frame the compressed size, the plain size and a checksum.

A reader takes the table from the end of the file and decompresses only the
documents it wants.  Files follow one another in ascending doc_id order, so the
position of a document in the whole corpus follows from the tables alone.

Defined cases: a null or empty text has only the end id; documents without a
doc_id come first; repeated rows each get their own place; an empty table gives
no documents; other columns are not read.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanerates.llm.binary_files import read_files, skippable_header, write_files
from lanerates.operators.lookup import join_lookup
from lanerates.session import new_path
from lanerates.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
FILE_BYTES = 8 << 20
BATCH_BYTES = 4 << 20
SEEK_MAGIC = (0x8F92EAB1).to_bytes(4, "little")
SEEK_KIND = 14
#: Descriptor of a seek table whose entries have checksums.
CHECKSUMS = 0x80
#: Distinct words and pieces whose ids a Python worker keeps; beyond them it starts anew.
CACHED_WORDS = 800_000


class WordEncoder:
    """Token ids of whole texts, asking the tokenizer about each distinct word once.

    The tokenizer drops white space and no token, merge or normal form reaches
    across a space, so a text's ids are those of its words one after another.
    Of new words in plain ASCII, each run of letters, digit and run of signs is a
    matter of its own, so the tokenizer's model is asked about distinct pieces.
    Other new words go through the whole tokenizer, many at a time, with a mark
    between them: a control character that is a token of its own.
    """

    MARK = "\x01"
    #: No apostrophes, which join endings to a word, and no "<", which begins special tokens.
    PLAIN = re.compile(r"[!-&(-;=-~]+")
    PIECE = re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+")

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.token_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.kind = np.dtype(f"<u{self.token_bytes}")
        self.mark = self._ids(self.MARK)
        if len(self.mark) != 1:
            raise ValueError(f"{path} has no token for the mark between words")
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)

    def _plain(self, word: str) -> bytes:
        found = []
        for piece in self.PIECE.findall(word.lower()):
            ids = self.pieces.get(piece)
            if ids is None:
                tokens = self.model.tokenize(piece)
                ids = self.pieces[piece] = struct.pack(f"<{len(tokens)}{'H' if self.token_bytes == 2 else 'I'}", *(token.id for token in tokens))
            found.append(ids)
        return b"".join(found)

    def _learn(self, words: list[str]) -> None:
        joined = self._ids(f" {self.MARK} ".join(words))
        ends = np.flatnonzero(joined == self.mark[0]) * self.token_bytes
        packed, at = joined.tobytes(), 0
        for word, end in zip(words, [*ends.tolist(), len(packed)], strict=True):
            self.known[word] = packed[at:end]
            at = end + self.token_bytes

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed integers of ``token_bytes`` bytes."""
        if len(self.known) + len(self.pieces) > CACHED_WORDS:
            self.known.clear()
            self.pieces.clear()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*split).difference(self.known))
        others = []
        for word in new:
            if self.PLAIN.fullmatch(word):
                self.known[word] = self._plain(word)
            elif self.MARK in word:
                self.known[word] = self._ids(word).tobytes()
            else:
                others.append(word)
        for at in range(0, len(others), 2000):
            self._learn(others[at:at + 2000])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    return WordEncoder(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _File:
    """Frames of one file under construction."""

    def __init__(self):
        self.frames: list[bytes] = []
        self.entries: list[bytes] = []
        self.doc_ids: list[int | None] = []
        self.size = 0

    def add(self, data: bytes, compressor: zstandard.ZstdCompressor) -> None:
        frame = compressor.compress(data)
        self.frames.append(frame)
        self.size += len(frame)
        check = xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
        self.entries.append(b"".join(n.to_bytes(4, "little") for n in (len(frame), len(data), check)))

    def content(self) -> bytes:
        """The whole file but for the magic number that ends it."""
        table = b"".join(self.entries) + len(self.entries).to_bytes(4, "little") + bytes([CHECKSUMS])
        return b"".join(self.frames) + skippable_header(len(table) + len(SEEK_MAGIC), SEEK_KIND) + table


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int | None = END_ID) -> None:
    """Encode documents (doc_id, text) and write them to the new folder ``path`` in doc_id order.

    The texts are put in order before they are encoded, so each is encoded once.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, compressor, task = encoder(tokenizer), zstandard.ZstdCompressor(level=3), TaskContext.get().partitionId()
        end = b"" if end_id is None else end_id.to_bytes(encode.token_bytes, "little")
        file, number = _File(), 0

        def closed() -> pa.RecordBatch:
            index = {"task": task, "file": number, "token_bytes": encode.token_bytes, "doc_ids": file.doc_ids}
            file.add(json.dumps(index).encode(), compressor)
            return pa.RecordBatch.from_arrays([pa.array([file.content()], pa.binary())], ["content"])

        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode.encode(part["text"].to_pylist())):
                    file.add(ids + end, compressor)
                    file.doc_ids.append(doc_id)
                    if file.size >= FILE_BYTES:
                        yield closed()
                        file, number = _File(), number + 1
        if file.doc_ids:
            yield closed()

    ordered = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    write_files(ordered.mapInArrow(pack, "content binary"), path, SEEK_MAGIC)


class TokenFile:
    """Random access to the documents of one file's bytes."""

    def __init__(self, content: bytes):
        if content[-4:] != SEEK_MAGIC:
            raise ValueError("not a seekable token file")
        count = int.from_bytes(content[-9:-5], "little")
        table = np.frombuffer(content, "<u4", 3 * count, len(content) - 9 - 12 * count).reshape(count, 3)
        self.content, self.table = content, table.astype(np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.table[:, 0])])
        self.decompressor = zstandard.ZstdDecompressor()
        index = json.loads(self._frame(count - 1))
        self.task, self.file, self.token_bytes, self.doc_ids = (index[k] for k in ("task", "file", "token_bytes", "doc_ids"))
        #: Tokens of the file before each document, and at last of all.
        self.starts = np.concatenate([[0], np.cumsum(self.table[:-1, 1] // self.token_bytes)])

    def _frame(self, k: int) -> bytes:
        data = self.decompressor.decompress(self.content[self.offsets[k]:self.offsets[k + 1]],
                                            max_output_size=int(self.table[k, 1]))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.table[k, 2]:
            raise ValueError(f"frame {k} does not match its checksum")
        return data

    def tokens(self, k: int) -> np.ndarray:
        """The ids of the file's ``k``-th document."""
        return np.frombuffer(self._frame(k), f"<u{self.token_bytes}")


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of the files below ``path``: doc_id, ``start`` (tokens of the corpus before it) and ``ids``.

    ``ids`` holds unsigned 32-bit little-endian integers.  With ``doc_ids``,
    only those documents are decompressed.
    """
    wanted = None if doc_ids is None else set(doc_ids)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = [TokenFile(x.as_py()) for x in batch["content"] if len(x.as_py())]
            yield pa.RecordBatch.from_pydict({"task": [f.task for f in files], "file": [f.file for f in files],
                                              "tokens": [int(f.starts[-1]) for f in files]})

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("task", pa.int64()), ("file", pa.int64()), ("doc_id", pa.int64()),
                           ("offset", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            for content in batch["content"]:
                if not len(content.as_py()):
                    continue
                held, rows, size = TokenFile(content.as_py()), [], 0
                for k, doc_id in enumerate(held.doc_ids):
                    if wanted is None or doc_id in wanted:
                        ids = held.tokens(k).astype("<u4").tobytes()
                        rows.append((held.task, held.file, doc_id, int(held.starts[k]), ids))
                        size += len(ids)
                    if rows and (size >= BATCH_BYTES or k + 1 == len(held.doc_ids)):
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds)
                        rows, size = [], 0

    files = read_files(spark, path)
    # One row per file: the running total needs a single order over all files, not over documents.
    before = Window.orderBy("task", "file").rowsBetween(Window.unboundedPreceding, -1)
    places = (files.mapInArrow(sizes, "task long, file long, tokens long")
              .select("task", "file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("file_start")))
    read = files.mapInArrow(documents, "task long, file long, doc_id long, offset long, ids binary")
    return (join_lookup(read, places, ["task", "file"])
            .select("doc_id", (F.col("file_start") + F.col("offset")).alias("start"), "ids"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents table as token files and list each document's place, length and checksum."""
    path = new_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, default_tokenizer())
    return read_token_files(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
