"""Finding benchmark passages in training documents by winnowed fingerprints.

A window is 13 consecutive words of a benchmark item, or the whole of a shorter
item.  Of the 5-word runs in every 13 words, the one with the least hash is a
fingerprint.  A document and an item that share a window share its fingerprint
too, so joining fingerprints finds every shared window.  A hit is then extended:
the 13-word windows around it are compared, and those equal on both sides count.

Fingerprints of documents are checked against a bitmap of the benchmark's
(512 KiB at any size of either table) before they leave the task, so the join
sees little more than true hits.

Defined cases: a null or empty text has no words and is clean; an item without
words matches nothing; an item without an item_id marks words but is not
counted or listed; repeated documents get a row each; empty tables are allowed;
other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanerates.llm.hashing import LETTER_WORDS, Words, delimited, hashed_words, run_hashes
from lanerates.session import cut_lineage
from lanerates.sources.tables import read_table

WINDOW = 13
GRAM = 5
#: A document is contaminated when at least one word in so many is hit.
HIT_SHARE = 20
BITMAP_BITS = 1 << 22

_FINGERPRINT = pa.struct([("size", pa.int32()), ("gram", pa.int64()), ("first", pa.int32()), ("windows", pa.list_(pa.int64()))])
_MARKED = "id {id}, n_words long, prints array<struct<size:int,gram:long,first:int,windows:array<long>>>"


def winnowed(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the runs that are least in some whole window, and their rows."""
    grams, last = np.arange(max(0, len(words.hashes) - GRAM + 1)), words.bounds[1:]
    rows = np.repeat(np.arange(words.rows), np.diff(words.bounds))
    starts = np.flatnonzero(np.arange(len(rows)) + WINDOW <= last[rows]) if len(rows) else grams[:0]
    hashes = run_hashes(words.hashes, grams, GRAM)
    best = starts.copy()
    for step in range(1, WINDOW - GRAM + 1):
        best = np.where(hashes[starts + step] <= hashes[best], starts + step, best)
    chosen = np.unique(best)
    return chosen, rows[chosen]


def fingerprints(words: Words, short_sizes: list[int], bitmap: np.ndarray | None) -> list[list[dict]]:
    """Each row's fingerprints that the bitmap knows, with the windows around them.

    ``short_sizes`` are the lengths of items shorter than a window; runs of
    those lengths are their own fingerprints and windows.
    """
    out: list[list[dict]] = [[] for _ in range(words.rows)]

    def known(hashes: np.ndarray) -> np.ndarray:
        if bitmap is None:
            return np.ones(len(hashes), dtype=bool)
        bit = hashes % np.uint64(BITMAP_BITS)
        return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)

    at, rows = winnowed(words)
    grams = run_hashes(words.hashes, at, GRAM)
    keep = known(grams)
    for start, row, gram in zip(at[keep], rows[keep], grams[keep].view(np.int64).tolist()):
        begin, end = words.bounds[row], words.bounds[row + 1]
        starts = np.arange(max(begin, start + GRAM - WINDOW), min(start, end - WINDOW) + 1)
        windows = run_hashes(words.hashes, starts, WINDOW).view(np.int64)
        out[row].append({"size": WINDOW, "gram": gram, "first": int(starts[0] - begin), "windows": windows.tolist()})
    counts = np.diff(words.bounds)
    for size in short_sizes:
        runs = np.maximum(counts - size + 1, 0)
        rows = np.repeat(np.arange(words.rows), runs)
        at = np.arange(len(rows)) + np.repeat(words.bounds[:-1] - np.cumsum(runs) + runs, runs)
        grams = run_hashes(words.hashes, at, size)
        keep = known(grams)
        for start, row, gram in zip(at[keep], rows[keep], grams[keep].view(np.int64).tolist()):
            out[row].append({"size": size, "gram": gram, "first": int(start - words.bounds[row]), "windows": [gram]})
    return out


def _marked(table: DataFrame, key: str, short_sizes: list[int] | None, bitmap: np.ndarray | None) -> DataFrame:
    """Each row's word count and fingerprints.  Without ``short_sizes``, short rows count as whole items."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch["text"], LETTER_WORDS):
                counts = np.diff(words.bounds)
                if short_sizes is None:
                    found = fingerprints(words, [], None)
                    for row in np.flatnonzero((counts > 0) & (counts < WINDOW)):
                        gram = int(run_hashes(words.hashes, words.bounds[row:row + 1], int(counts[row])).view(np.int64)[0])
                        found[row] = [{"size": int(counts[row]), "gram": gram, "first": 0, "windows": [gram]}]
                else:
                    found = fingerprints(words, short_sizes, bitmap)
                ids = batch[key].slice(words.first_row, words.rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(counts), pa.array(found, pa.list_(_FINGERPRINT))],
                                                 ["id", "n_words", "prints"])

    kind = table.schema[key].dataType.simpleString()
    return table.select(key, delimited("text").alias("text")).mapInArrow(mark, _MARKED.format(id=kind))


def _bitmap(prints: DataFrame) -> np.ndarray:
    """The bits of all fingerprints; at most 65,536 numbers reach the driver."""
    # The hash is an unsigned number held in a signed column; its low bits are the same.
    bit = F.col("gram").bitwiseAND(BITMAP_BITS - 1)
    rows = (prints.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, cast(gram & {BITMAP_BITS - 1} & 63 as int))").alias("bits"))
            .groupBy("word").agg(F.bit_or("bits").alias("bits")).collect())
    out = np.zeros(BITMAP_BITS // 64, dtype=np.int64)
    for row in rows:
        out[row.word] = row.bits
    return out.view(np.uint64)


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How far each document (doc_id, text) repeats benchmark items (item_id, text).

    Columns: doc_id; ``n_words``; ``n_hit``, its words inside any window;
    ``items``, the sorted ids (as text) of items with windows in it; and
    ``contaminated``, whether at least 5% of its words are hit.
    """
    items = cut_lineage(_marked(benchmark, "item_id", None, None)
                        .select(F.col("id").cast("string").alias("item_id"), F.inline("prints"))
                        .withColumnRenamed("windows", "item_windows").drop("first"))
    sizes = [row["size"] for row in items.where(F.col("size") < WINDOW).select("size").distinct().collect()]
    marked = cut_lineage(_marked(documents, "doc_id", sizes, _bitmap(items)))

    found = marked.where(F.size("prints") > 0).select("id", F.inline("prints")).join(items, ["size", "gram"])
    shared = F.filter(F.transform("windows", lambda h, i: F.struct((F.col("first") + i).alias("start"), h.alias("hash"))),
                      lambda w: F.array_contains("item_windows", w["hash"]))
    spans = found.select("id", "item_id", "size", F.explode(shared).alias("window")).select(
        "id", "item_id", F.struct(F.col("window.start").alias("start"), (F.col("window.start") + F.col("size")).alias("end")).alias("span"))
    # Sorted spans are joined up: each adds what lies beyond the furthest end so far.
    covered = F.aggregate(
        F.array_sort(F.collect_set("span")), F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
        lambda acc, s: F.struct((acc["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["upto"]))).alias("words"),
                                F.greatest(acc["upto"], s["end"]).alias("upto")), lambda acc: acc["words"])
    hits = spans.groupBy("id").agg(covered.cast("long").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return marked.select("id", "n_words").join(hits, "id", "left").select(
        F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * HIT_SHARE >= F.col("n_words"))).alias("contaminated"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of the documents table by the benchmark table, with a digest of the items found."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
