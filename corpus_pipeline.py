"""From a crawled corpus to token ids: the order in which documents are cleaned.

Each stage takes (spark, documents, table folder) and returns the documents it
keeps, with all their columns; the last returns token ids.  ``run`` stores every
stage's result below the shared checkpoint folder and hands the stored table to
the next, so a stage is never computed twice and a lost executor costs only its
own tasks.

Toxic and poor documents go first, as cheap passes that leave less to compare.
Then one document of each near-duplicate group stays, those that repeat
benchmark items go, and the rest is encoded.

Defined cases: null and empty texts have too few words and go with the poor ones;
documents without a doc_id get a hash of their text for one, so that each is
judged by itself; of rows with one doc_id and one text one stays;
very long texts are read whole; empty tables pass through; other columns are
kept as they are, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanerates.llm import decontamination, near_duplicates, quality_rules, sentencepiece_codec, toxicity
from lanerates.operators.lookup import join_lookup
from lanerates.session import cut_lineage, new_path
from lanerates.sources.tables import read_table


def _identified(docs: DataFrame) -> DataFrame:
    """``docs`` with a doc_id for each."""
    return docs.withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("text")))


def _without(docs: DataFrame, verdicts: DataFrame, rejected: str) -> DataFrame:
    """The documents that ``verdicts`` (doc_id, ...) don't reject, with all their columns."""
    key = "rejected_doc_id"
    while key in docs.columns:
        key += "_"
    dropped = verdicts.where(rejected).select(F.col("doc_id").alias(key)).distinct()
    return join_lookup(docs.withColumn(key, F.col("doc_id")), dropped, key, "left_anti").select(*docs.columns)


def _once(docs: DataFrame) -> DataFrame:
    """``docs`` without rows that repeat another's doc_id and text; only texts of repeated ids are shuffled."""
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    stored = cut_lineage(repeated)
    if stored.isEmpty():
        return docs
    return join_lookup(docs, stored, "doc_id", "left_anti").select(*docs.columns).unionByName(
        join_lookup(docs, stored, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    docs = _identified(docs)
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return _without(docs, toxicity.score(docs, model), "score >= 0.5")


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    docs = _identified(docs)
    trusted = quality_rules.trusted_documents(read_table(spark, folder, "labels"))
    return _without(docs, quality_rules.judge(docs, trusted), "not kept")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    docs = _identified(docs)
    return _once(_without(docs, near_duplicates.near_duplicate_groups(docs), "not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    docs = _identified(docs)
    return _without(docs, decontamination.contamination(docs, read_table(spark, folder, "benchmark")), "contaminated")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, with their number and digests."""
    encoded = sentencepiece_codec.encode_documents(_identified(docs), sentencepiece_codec.default_model())
    return encoded.select("doc_id", "ids", *sentencepiece_codec.digests())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Pass the documents table through all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
