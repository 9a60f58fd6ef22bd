"""Mixing text sources to target shares, in an order that is even at every point.

Sources have weights and share the corpus's words by them.  A source that is too
small for its share is repeated, up to ``MAX_PASSES`` times; what it still lacks
goes to the others by their weights.

1. The documents of a source are shuffled and stand one after another, as often
   as the source is needed.  Its words are cut into blocks of equal length.
2. Each block gets a cell on a line on which a source owns as many neighbouring
   cells as it has blocks.  Slot ``i`` of the mix lies in the cell that the
   ``i``-th golden-ratio point hits.  The points are taken on a lattice of all
   cells, so each is hit once, and every stretch of the mix has all sources in
   nearly their shares.
3. A source's slots are ranked, and slot number ``r`` takes its ``r``-th block.

A source's words and slots are counted in parts, so that one source may hold
most of the corpus.  All of it is built-in Spark functions.

Defined cases: null and empty texts have no words, are in no block and are
listed with 0 taken words; documents without a source form one source, the last;
repeated rows are documents of their own; a very long text spreads over as many
blocks as it fills; an empty table gives an empty mix; other columns are not read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanerates.operators.lookup import join_lookup
from lanerates.session import cut_lineage
from lanerates.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names; further ones begin anew.
WEIGHTS = (5, 2, 1)
#: How often a source may be used at most.
MAX_PASSES = 3
#: Words in a block.
BLOCK_WORDS = 2048
#: About so many rows are put in order by one task.
PART_ROWS = 20_000


def with_starts(rows: DataFrame, group: str, part: Column, order: list[str | Column], amount: Column) -> DataFrame:
    """``rows`` with ``start``, the sum of ``amount`` over the earlier rows of the same ``group``.

    The order is by ``part`` first.  Only the rows of one part meet in a task;
    of the others it needs their sum alone.
    """
    rows = rows.withColumn("part", part).withColumn("amount", amount)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = (rows.groupBy(group, "part").agg(F.sum("amount").alias("held"))
            .select(group, "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("amount").over(within), F.lit(0))
    return rows.join(sums, [group, "part"]).withColumn("start", start).drop("part", "amount", "before")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source of ``sizes`` (source, size): its ``number``, ``source_size`` and ``target``, and ``documents``.

    Sources are filled in the order in which they reach their limits.  What is
    left for the others, by weight, grows with every source that gets less than
    its share, and no more after that; its greatest value is the common level.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    numbered = totals.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighed = (numbered.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("number") % len(weights)))
               .withColumn("limit", max_passes * F.col("source_size")))
    onwards = Window.orderBy(F.col("limit") / F.col("weight"), "number").rowsBetween(0, Window.unboundedFollowing)
    before = Window.orderBy(F.col("limit") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    shares = weighed.withColumn("share", left / F.sum("weight").over(onwards))
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.max("share").over(every))
    return shares.select("source", "number", "source_size", "documents", target.alias("target"))


def golden_step(cells: int) -> int:
    """The step nearest to ``cells`` over the golden ratio that visits every cell."""
    step = max(1, round(cells * (math.sqrt(5) - 1) / 2))
    while math.gcd(step, cells) > 1:
        step += 1
    return step


def _slots(sources: DataFrame, block_words: int) -> DataFrame:
    """(number, block, slot): when each block of each source (number, words) has its turn."""
    blocks = F.ceil(F.col("words") / block_words)
    earlier = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    owned = cut_lineage(sources.select("number", blocks.alias("blocks"), F.coalesce(F.sum(blocks).over(earlier), F.lit(0)).alias("first")))
    cells = int(owned.agg(F.sum("blocks")).first()[0] or 0) or 1
    # The i-th point lies in cell i * step; this finds i from the cell.
    turn = F.lit(pow(golden_step(cells), -1, cells) if cells > 1 else 0).cast("decimal(18,0)")
    spans = owned.where("blocks > 0").select("number", "first", "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1, F.lit(PART_ROWS).cast("long"))).alias("at"))
    each = spans.repartition("number", "at").select(
        "number", F.explode(F.sequence(F.col("first") + F.col("at"), F.col("first") + F.least(F.col("at") + PART_ROWS, "blocks") - 1)).alias("cell"))
    slots = each.select("number", (F.col("cell").cast("decimal(18,0)") * turn % F.lit(cells)).cast("long").alias("slot"))
    return with_starts(slots, "number", F.floor(F.col("slot") / PART_ROWS), ["slot"], F.lit(1)).select("number", F.col("start").alias("block"), "slot")


def _placed(documents: DataFrame, weights: tuple[int, ...], max_passes: int) -> tuple[DataFrame, DataFrame]:
    """Documents with their source's figures and their ``start`` in its shuffled words; and the sources."""
    sizes = cut_lineage(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = cut_lineage(source_targets(sizes, weights, max_passes).withColumn("words", F.round("target").cast("long")))
    # A key without nulls: documents without a source are one source, too.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    known = join_lookup(sizes.withColumn("source_key", key), sources.withColumn("source_key", key).drop("source"), "source_key")
    shuffled = known.drop("source_key").withColumn("random", F.xxhash64("doc_id", F.lit("mix")))
    part = F.pmod("random", F.greatest(F.lit(256), F.floor(F.col("documents") / PART_ROWS)))
    placed = with_starts(shuffled, "number", part, ["random", "doc_id", "size"], F.col("size"))
    return cut_lineage(placed.drop("random", "documents")), sources


def _schedule(placed: DataFrame, sources: DataFrame, block_words: int) -> DataFrame:
    """The pieces of documents in the mix, with their ``slot``."""
    used = placed.where("size > 0 and words > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.floor((F.col("words") - 1) / F.col("source_size")).cast("int"))))
    begin = F.col("pass") * F.col("source_size") + F.col("start")
    spans = used.select("*", begin.alias("begin"), F.least(begin + F.col("size"), "words").alias("end")).where("begin < end")
    pieces = spans.withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))))
    first = F.greatest("begin", F.col("block") * block_words)
    last = F.least("end", (F.col("block") + 1) * block_words)
    cut = pieces.select("number", "block", "doc_id", "source", "start", "pass", (first - F.col("begin")).alias("first_word"), (last - first).alias("words"))
    return cut.join(_slots(sources, block_words), ["number", "block"])


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix of ``documents`` (doc_id, text, source) as pieces: read in the order of ``slot`` and ``place``, they are the training text.

    Columns: slot; place, the piece's order in its slot; source; doc_id; pass,
    how often the source was used up before; first_word, counted from 0; words.
    """
    placed, sources = _placed(documents, weights, max_passes)
    return _schedule(placed, sources, block_words).select(
        "slot", F.struct("pass", "start").alias("place"), "source", "doc_id", "pass", "first_word", "words")


def taken_words(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words of each document the mix takes, repeats counted, with its own, its source's size and the source's target."""
    placed, sources = _placed(documents, weights, max_passes)
    # Documents with words begin at different places of their source, which tells repeated rows apart.
    taken = _schedule(placed, sources, block_words).groupBy("number", "start").agg(F.sum("words").alias("taken"))
    counted = placed.join(taken, ["number", "start"], "left")
    return counted.select("doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the documents table by its sources' weights."""
    return taken_words(read_table(spark, folder, "documents"))
