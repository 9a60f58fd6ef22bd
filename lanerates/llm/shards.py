"""Shuffling a corpus that fits in no memory into training shards, in two passes.

The first pass scatters documents over buckets by seeded hashes: a consistent
hash of the doc_id picks the shard, another hash one of the shard's buckets,
and there are enough buckets that each fits in a task's memory.  The second
pass puts every bucket in Fisher-Yates order and writes it.  A document's shard
depends on its doc_id and the number of shards alone; with one more shard,
documents move only into the new one.

Defined cases: a null text has size 1 like an empty one; documents without a
doc_id hash like the number -1; repeated rows each get a slot; an empty table
gives an empty result; other columns travel with their document, and where one
has the name of a result column, the result column takes its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanerates.session import new_path
from lanerates.sources.tables import read_table

SHARDS = 16
SEED = 42
#: Text bytes that a bucket holds on average.
BUCKET_BYTES = 16 << 20
RESULT_COLUMNS = ["size", "shard", "bucket", "place", "slot"]


def shard_of(doc_id: str | Column, shards: int, seed: int = SEED) -> Column:
    """The shard with the greatest hash of (seed, shard, doc_id): rendezvous hashing.

    A further shard wins only the documents for which its own hash is greatest.
    """
    doc_id = F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(-1))
    return F.greatest(*(F.struct(F.xxhash64(F.lit(seed), F.lit(s), doc_id).alias("draw"), F.lit(s).alias("shard"))
                        for s in range(shards)))["shard"] if shards > 1 else F.lit(0)


def shuffled(table: pa.Table, seed: list[int]) -> pa.Table:
    """The rows in Fisher-Yates order, whatever order they came in."""
    order = pc.sort_indices(table, [("doc_id", "ascending"), ("size", "ascending")]).to_numpy()
    return table.take(order[np.random.default_rng(seed).permutation(len(order))])


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED,
                 bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write documents as ``path/shard=<n>`` Parquet folders, with each row's ``slot`` in its shard.

    Slots run from 0 without gaps; reading a shard by slot gives its shuffled order.
    """
    rows = documents.drop(*RESULT_COLUMNS).withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
    total = rows.agg(F.sum("size")).first()[0] or 0
    buckets = -(-total // (shards * bucket_bytes)) or 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), F.coalesce("doc_id", F.lit(-1))), F.lit(buckets)).cast("int")
    placed = rows.withColumns({"shard": shard_of("doc_id", shards, seed), "bucket": bucket})

    # One row per bucket, from the ids alone: where in its shard each bucket begins.
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = (placed.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("docs"))
              .select("shard", "bucket", F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("begins")))

    def shuffle(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shuffled(pa.Table.from_batches(batches), [seed, *(k.as_py() for k in key)])
        yield from table.append_column("place", pa.array(np.arange(len(table)))).to_batches(max_chunksize=1000)

    schema = placed.withColumn("place", F.lit(0).cast("long")).schema
    (placed.groupBy("shard", "bucket").applyInArrow(shuffle, schema)
     .join(F.broadcast(begins) if shards * buckets <= 100_000 else begins, ["shard", "bucket"])
     .withColumn("slot", F.col("begins") + F.col("place")).drop("begins", "place", "bucket")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle the documents table into 16 shards and list every document's place.

    ``grown_shard`` is the shard it would have among 17.
    """
    path = new_path(spark, "shards")
    documents = read_table(spark, folder, "documents")
    write_shards(documents, path)
    stored = "doc_id long, text string, size long, slot long, shard int"
    return spark.read.schema(stored).parquet(path).select(
        "doc_id", "size", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of("doc_id", SHARDS + 1).alias("grown_shard"))
