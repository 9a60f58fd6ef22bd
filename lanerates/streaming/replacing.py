"""A live bid table in which a workbook that is sent again replaces its earlier version.

Arriving rows are appended; what is current is told by an index, which names for
each workbook the upload whose rows count and where they lie.  Every batch writes
its rows, then a new index, and commits that index last.  So whoever reads the
table sees the old version of a workbook or the new one, as a whole, and a batch
that is repeated after a stop replaces what it wrote before.  The index grows with
the number of workbooks, not of bids.

Replaced rows stay in their files until :func:`compact_bids` copies the current
ones together; readers and the running job may go on meanwhile.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanerates.operators.cleaning import normalize_missing
from lanerates.operators.uploads import VERSION_KEY
from lanerates.streaming.bids import _finish, _start
from lanerates.streaming.commits import commit, newest

INDEX_COLUMNS = [*VERSION_KEY, "uploaded_at", "file_id", "part"]


def _index(spark: SparkSession, table: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table}/index/{name}")


def _commit_index(index: DataFrame, table: str, version: int) -> None:
    name = uuid.uuid4().hex
    index.select(*INDEX_COLUMNS).write.parquet(f"{table}/index/{name}")
    commit(index.sparkSession, table, "index", version, name)


def _current(index: DataFrame) -> DataFrame:
    """Of each workbook the last upload, in all parts that hold its rows; files that no manifest lists stay."""
    latest = Window.partitionBy(*VERSION_KEY).orderBy(F.desc("uploaded_at"), F.desc("file_id"))
    listed = index.where("file_name is not null").withColumn("age", F.dense_rank().over(latest))
    return listed.where("age = 1").drop("age").unionByName(index.where("file_name is null"))


def replace_resent(rows: DataFrame, workbooks: DataFrame, table: str, checkpoint: str,
                   processing_time: str | None = None, wait: bool = True) -> StreamingQuery:
    """Keep the bid table at ``table`` current with the streamed ``rows``.

    ``workbooks`` is the upload manifest: uploads with the same file name, branch
    and period are versions of one workbook, and the last uploaded counts, in
    whatever order they arrive.  NaN becomes null; nothing else changes.
    A table belongs to one checkpoint.
    """
    table = table.rstrip("/")

    def take(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, f"p{uuid.uuid4().hex}"
        normalize_missing(batch).write.parquet(f"{table}/rows/part={part}")
        arrived = spark.read.parquet(f"{table}/rows/part={part}").select("file_id").distinct()
        index = (arrived.join(workbooks.select("file_id", "uploaded_at", *VERSION_KEY), "file_id", "left")
                 .withColumn("part", F.lit(part)).select(*INDEX_COLUMNS))
        held = newest(spark, table, "index", before=batch_id)
        if held is not None:
            index = index.unionByName(_index(spark, table, held[1]))
        _commit_index(_current(index), table, batch_id)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    return _finish(_start(writer, processing_time), wait)


def read_bids_now(spark: SparkSession, table: str) -> DataFrame:
    """The bids of the last version of every workbook, as of the newest finished batch."""
    table = table.rstrip("/")
    held = newest(spark, table, "index")
    if held is None:
        raise FileNotFoundError(f"no batch has been finished in {table}")
    current = _index(spark, table, held[1]).select("part", "file_id").distinct()
    rows = spark.read.parquet(f"{table}/rows")
    return rows.join(current, ["part", "file_id"], "left_semi").drop("part")


def compact_bids(spark: SparkSession, table: str) -> None:
    """Copy the current rows together, so that readers needn't pass over replaced ones."""
    table = table.rstrip("/")
    held = newest(spark, table, "index")
    if held is None:
        return
    part = f"p{uuid.uuid4().hex}"
    current = _index(spark, table, held[1])
    rows = spark.read.parquet(f"{table}/rows").join(current.select("part", "file_id").distinct(), ["part", "file_id"], "left_semi")
    rows.drop("part").write.parquet(f"{table}/rows/part={part}")
    _commit_index(current.withColumn("part", F.lit(part)).distinct(), table, held[0])
