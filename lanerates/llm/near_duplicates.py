"""Grouping near-duplicate documents by SuperMinHash signatures.

A document is the set of its word shingles, and two documents are linked when
their sets' Jaccard similarity reaches a threshold.

1. Documents with equal sets form one class, of which one member goes on.
2. Each class gets a SuperMinHash signature.  An element has a random rank for
   every slot, and the ranks of one element are a permutation of 0, 1, 2...;
   estimates therefore vary less than with independent hashes.  Ranks are drawn
   in ascending order and a set stops as soon as all its slots are filled, for
   large sets after the first draw.
3. Runs of slots are banded into buckets.  A pair at the threshold shares none
   with a probability of about 5 in 100,000.
4. In each bucket the member that shares most buckets with others, usually the
   original of the copies, is compared with the rest, on full sets.  Buckets
   that still hold several groups compare other members, until that links
   hardly any more.  The work grows with a bucket's size, not with its square.
5. Members of buckets that then still hold several groups are joined on their
   rarest shingles, which every similar pair shares, and compared on full sets.
   So no similar pair of a bucket is left out, however many members it has.
6. Links are grouped by union-find.

Tables kept between these steps are read by as many tasks as their rows need,
however many partitions wrote them.  Every task that feeds a shuffle leaves
files of its own, and most of these tables are small.

Defined cases: null and empty texts have an empty set and are linked with
nothing; a text of fewer words than a shingle is one shingle; documents without
a doc_id are linked with nothing and kept; an empty table gives an empty result;
other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lanerates.llm.components import connected_components
from lanerates.llm.hashing import SPACED_WORDS, delimited, hashed_words, mix, run_hashes
from lanerates.operators.lookup import MAX_BROADCAST_ROWS
from lanerates.session import cut_lineage
from lanerates.sources.tables import read_table

#: Words per shingle and least similarity in percent, unless a caller says otherwise.
SHINGLE = 5
MIN_PERCENT = 80
#: Signature slots.  With a prime number of slots, a random start and step give
#: each element a permutation in which every two slots have independent ranks.
SLOTS = 127
BANDS, BAND_SLOTS = 25, 5
#: Rows that one task reads, if they hold a few numbers, a signature's bands, or a whole set.
TASK_ROWS, TASK_SIGNATURES, TASK_SETS = 1 << 15, 1 << 13, 1 << 10
#: A round of comparisons is followed by another one if it links at least this part of its pairs, in percent.
WORTHWHILE_PERCENT = 1


def super_min_hash(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Signatures of many sets at once; set ``i`` is ``elements[bounds[i]:bounds[i + 1]]``.

    The value in a slot is the least (rank, draw) of any element there.
    """
    sets = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    out = np.full(((len(bounds) - 1) * SLOTS), np.iinfo(np.uint64).max)
    start, step = elements % np.uint64(SLOTS), (elements >> np.uint64(20)) % np.uint64(SLOTS - 1) + np.uint64(1)
    for rank in range(SLOTS):
        slot = ((start + np.uint64(rank) * step) % np.uint64(SLOTS)).astype(np.int64)
        draw = mix(elements + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(8) | np.uint64(rank << 56)
        np.minimum.at(out, sets * SLOTS + slot, draw)
        unfilled = (out.reshape(-1, SLOTS) == np.iinfo(np.uint64).max).any(axis=1)[sets]
        if not unfilled.any():
            break
        elements, sets, start, step = (x[unfilled] for x in (elements, sets, start, step))
    return out.reshape(-1, SLOTS)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """A hash for each band of each signature; equal only for equal slots of the same band."""
    starts = np.arange(len(signatures))[:, None] * SLOTS + np.arange(BANDS) * BAND_SLOTS
    runs = run_hashes(signatures.ravel(), starts.ravel(), BAND_SLOTS).reshape(-1, BANDS)
    return mix(runs + np.arange(1, BANDS + 1, dtype=np.uint64))


def _sets(texts: pa.Array, shingle: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    for words in hashed_words(texts, SPACED_WORDS):
        shingles, ends = words.shingles(shingle)
        yield words.first_row, [np.unique(shingles[a:b]) for a, b in zip(ends[:-1], ends[1:])]


def _sketched(documents: DataFrame, shingle: int) -> DataFrame:
    """Each document's set size, a digest of its set (null: compare with nothing) and its band keys."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _sets(batch["text"], shingle):
                ids, sizes = batch["doc_id"].slice(first, len(sets)), np.array([len(s) for s in sets])
                keys = band_keys(super_min_hash(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])))
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) and i.is_valid else None for s, i in zip(sets, ids)]
                bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(digests, pa.binary()), bands],
                                                 ["doc_id", "n_shingles", "digest", "bands"])

    return (documents.select("doc_id", delimited("text").alias("text"))
            .mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, bands array<long>"))


def _tasks(rows: int, task_rows: int = TASK_ROWS) -> int:
    return max(1, -(-rows // task_rows))


def _stored(table: DataFrame, task_rows: int = TASK_ROWS) -> tuple[DataFrame, int]:
    """``table``, kept and read by a task for every ``task_rows`` rows, and how many rows it has."""
    seen = Observation()
    kept = cut_lineage(table.observe(seen, F.count(F.lit(1)).alias("rows")))
    rows = seen.get.get("rows", 0)
    return kept.coalesce(_tasks(rows, task_rows)), rows


def _few(table: DataFrame, rows: int) -> DataFrame:
    """``table`` of at most ``rows`` rows, sent whole to every task of a join if these are few."""
    return F.broadcast(table) if rows <= MAX_BROADCAST_ROWS else table


def _full_sets(documents: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """The shingle hashes of the documents whose ids are ``wanted`` (node)."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _sets(batch["text"], shingle):
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["node"].slice(first, len(sets)), lists], ["node", "shingles"])

    texts = documents.select(F.col("doc_id").alias("node"), delimited("text").alias("text"))
    return texts.join(wanted, "node").select("node", "text").mapInArrow(listed, "node long, shingles array<long>")


def _linked(pairs: DataFrame, rows: int, sets: DataFrame, min_percent: int) -> DataFrame:
    """Those of the ``rows`` pairs (a, b) whose full sets are similar enough."""
    def of(end: str) -> DataFrame:
        wanted = _few(pairs.select(F.col(end).alias("node")), rows)
        return sets.join(wanted, "node", "left_semi").select(F.col("node").alias(end), F.col("shingles").alias(f"of_{end}"))

    both = pairs.join(of("a"), "a").coalesce(_tasks(rows, TASK_SETS)).join(of("b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    return both.where(100 * shared >= min_percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _rooted(table: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``table`` (node, ...) with the root of each node, which is itself while nothing links it."""
    if roots is None:
        return table.withColumn("root", F.col("node"))
    return table.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _candidates(members: DataFrame, rows: int, sets: DataFrame, min_percent: int) -> DataFrame:
    """All pairs (a, b) of ``rows`` ``members`` (node, root) with different roots that may be similar enough.

    Shingles are put in one order, rare ones first.  From the first shingle that
    two sets share, either set has ``rest`` shingles left, and they can't share
    more than the lesser ``rest``.  So a pair is a candidate only if it meets at
    a shingle from which enough is left on both sides; for the smaller set that
    is a still shorter beginning.  Shingles found under one root only join nothing.
    """
    shingles = sets.join(_few(members, rows), "node").select("node", "root", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    common = (shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses"), F.min("root").alias("low"), F.max("root").alias("high"))
              .where("low < high").select("shingle", "uses"))
    ordered = (shingles.join(common, "shingle").groupBy("node", "root", "n").agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("common"))
               .where(100 * F.size("common") >= min_percent * F.col("n")))
    begins, meetings = _stored(ordered.select("node", "root", "n", F.size("common").alias("size"), F.posexplode("common.shingle").alias("at", "shingle"))
                         .withColumn("rest", F.col("size") - F.col("at")).where(100 * F.col("rest") >= min_percent * F.col("n"))
                         .select("shingle", "node", "root", "n", "rest"))
    # Most uses of a shingle may lie in one large group, whose members needn't meet each other.
    main = (begins.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("uses")).coalesce(_tasks(meetings)).groupBy("shingle")
            .agg(F.max_by("root", F.struct("uses", "root")).alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1").select("shingle", "main"))
    meeting, _ = _stored(begins.join(main, "shingle").withColumn("in_main", F.col("root") == F.col("main")).drop("main"))
    smaller = meeting.where((100 + min_percent) * F.col("rest") >= 2 * min_percent * F.col("n"))

    def met(one: DataFrame, other: DataFrame) -> DataFrame:
        a, b = one.alias("a"), other.alias("b")
        enough = (100 + min_percent) * F.least("a.rest", "b.rest") >= min_percent * (F.col("a.n") + F.col("b.n"))
        return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.root") != F.col("b.root")) & (F.col("a.n") <= F.col("b.n")) & enough)
                .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")))

    return met(smaller.where("not in_main"), meeting).union(met(smaller.where("in_main"), meeting.where("not in_main"))).distinct()


def _links(buckets: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame | None:
    """(node, root) of all classes linked through ``buckets`` (band, node, size, central)."""
    buckets, rows = _stored(buckets)
    links, roots, number, linking = None, None, 0, True
    while linking:
        held = _rooted(buckets if number == 0 else buckets.where("size > 2"), roots).coalesce(_tasks(rows))
        order = F.xxhash64("node", F.lit(number)) if number else -F.col("central")
        leaders = (held.groupBy("band").agg(F.min(F.struct(order.alias("order"), "node", "root")).alias("leader"),
                                            F.min("root").alias("low"), F.max("root").alias("high"))
                   .where("low < high").select("band", F.col("leader.node").alias("b"), F.col("leader.root").alias("b_root")))
        led = held.join(leaders, "band").where("root <> b_root").select(F.col("node").alias("a"), "b")
        pairs, compared = _stored(led.coalesce(_tasks(rows)).distinct())
        found, linked = _stored(_linked(pairs, compared, sets, min_percent))
        number += 1
        linking = linked > 0 and 100 * linked >= WORTHWHILE_PERCENT * compared
        if linked:
            links = found if links is None else links.union(found)
            roots = connected_components(links)

    held = _rooted(buckets.where("size > 2"), roots).coalesce(_tasks(rows))
    several = held.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    members, left = _stored(held.join(several, "band").select("node", "root").coalesce(_tasks(rows)).distinct())
    pairs, compared = _stored(_candidates(members, left, sets, min_percent))
    found, linked = _stored(_linked(pairs, compared, sets, min_percent))
    if not linked:
        return roots
    return connected_components(found if links is None else links.union(found))


def near_duplicate_groups(documents: DataFrame, shingle: int = SHINGLE, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The group of every document (doc_id, text).

    Columns: doc_id; ``n_shingles``, the size of its set; ``component_id``, the
    least doc_id that links lead to, itself included; and ``kept``, whether it
    is that document.
    """
    sketches = cut_lineage(_sketched(documents, shingle))
    classes = sketches.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))
    members, _ = _stored(sketches.join(classes, "digest", "left").select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node"),
                                                                        F.when(F.col("doc_id") == F.col("node"), F.col("bands")).alias("bands")), TASK_SIGNATURES)
    bands = members.select("node", F.explode("bands").alias("band"))
    sizes = bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared, _ = _stored(bands.join(sizes, "band"))
    central, nodes = _stored(shared.groupBy("node").agg(F.sum("size").alias("central")))
    sets = cut_lineage(_full_sets(documents, _few(central.select("node"), nodes), shingle))
    roots = _links(shared.join(_few(central, nodes), "node"), sets, min_percent)
    grouped = members.select("doc_id", "n_shingles", "node")
    if roots is not None:
        grouped = grouped.join(roots, "node", "left").withColumn("node", F.coalesce("root", "node"))
    return grouped.select("doc_id", "n_shingles", F.col("node").alias("component_id"),
                          F.coalesce(F.col("doc_id") == F.col("node"), F.lit(True)).alias("kept"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table by pairs of neighbouring words."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle=2)
