"""How far the sources of a corpus differ in their words, language by language.

Each language keeps the terms that enough of its documents contain.  A source's
share of a term is its smoothed frequency in parts per billion, and two sources
differ in a term by (p - q)^2 / (p + q), rounded down.  The audit lists

* ``pair``: for each source every other source of the language, the most
  different first, with the sum over all kept terms;
* ``term``: for each source the terms that it uses more than its language does,
  those that stand out most first.

Terms are counted in each task by sorting packed words, and only distinct terms
are shuffled.  Pairs are summed over slices of the vocabulary, so a large
language spreads over all tasks; a task holds one number for each pair of
sources, which the result lists too.  All arithmetic is in whole numbers.

Defined cases: null texts, languages and sources count as empty ones; a text
without terms, or a language that keeps none, differs from nothing (0) but is
listed; ties are in the order of their names; repeated rows are documents of
their own; very long terms count like others; an empty table gives no rows; other
columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanerates.llm.hashing import delimited
from lanerates.llm.packed_terms import count_terms
from lanerates.operators.lookup import MAX_BROADCAST_ROWS
from lanerates.session import cut_lineage
from lanerates.sources.tables import read_table

#: Documents of a language that must contain a term for it to be kept.
MIN_DOCUMENTS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: Shares that a task compares at once.
CELLS = 1 << 20


def _named(column: str) -> Column:
    return F.coalesce(column, F.lit("")).alias(column)


def source_terms(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): partial counts of each term and of the documents that contain it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = (batch[name].dictionary_encode() for name in ("lang", "source"))
            groups = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            for found in count_terms(batch["text"], np.unique(groups, return_inverse=True)[1]):
                row = pa.array(found.first_row)
                yield pa.RecordBatch.from_arrays([batch["lang"].take(row), batch["source"].take(row), found.terms, pa.array(found.count), pa.array(found.rows)],
                                                 ["lang", "source", "term", "n", "docs"])

    texts = documents.select(_named("lang"), _named("source"), delimited("text").alias("text"))
    return texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def kept_terms(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The vocabulary: lang, term, its ``total`` in the language and ``counts`` in those sources (source, n) that have it."""
    by_source = source_terms(documents).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts"))
            .where(F.col("docs") >= min_documents).drop("docs"))


def _share(count: str, total: str, terms: str = "terms") -> Column:
    """Smoothed parts per billion; in decimals, since a billion times a large count leaves 64 bits."""
    return F.expr(f"1 + (cast({count} + 2 as decimal(28,0)) * 1000000000BD) div cast(nullif({total} + 2 * {terms}, 0) as decimal(28,0))")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _measured_sources(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Every source of every language: its ``number`` there, its ``held`` kept terms and the language's (``terms``, ``lang_held``)."""
    named = documents.select(_named("lang"), _named("source")).distinct()
    held = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("held"))
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_held"))
    every = named.join(held, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["held", "terms", "lang_held"])
    return every.withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)


def _summed_pairs(terms: DataFrame, sources: DataFrame, small: bool) -> DataFrame:
    """(lang, a, b, value): the difference of the sources numbered a < b, summed over all kept terms."""
    listed = (sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("number", "source", "held", _share("0", "held").alias("unused")))).alias("sources"),
                                          F.first("terms").alias("terms")))
    joined = terms.join(F.broadcast(listed) if small else listed, "lang")
    # Where in the list a term's sources stand, and their shares of it.
    place = F.transform("counts", lambda c: F.struct(F.array_position("sources.source", c["source"]).cast("int").alias("at"), c["n"].alias("n")))
    used = joined.withColumn("place", place).select(
        "lang", F.col("sources.unused").alias("unused"), F.col("place.at").alias("at"),
        F.expr("transform(place, c -> 1 + (cast(c.n + 2 as decimal(28,0)) * 1000000000BD) div cast(sources[c.at - 1].held + 2 * terms as decimal(28,0)))").alias("shares"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                rows = batch.filter(pc.equal(batch["lang"], lang))
                unused = np.array(rows["unused"][0].as_py(), dtype=np.int64)
                total = sums.setdefault(lang, np.zeros((len(unused), len(unused)), dtype=np.int64))
                step = max(1, CELLS // len(unused))
                for part in (rows.slice(k, step) for k in range(0, len(rows), step)):
                    shares = np.tile(unused, (len(part), 1))
                    owner = np.repeat(np.arange(len(part)), pc.list_value_length(part["at"]).to_numpy())
                    shares[owner, part["at"].flatten().to_numpy() - 1] = part["shares"].flatten().to_numpy()
                    for a in range(len(unused) - 1):
                        apart = shares[:, a + 1:] - shares[:, a:a + 1]
                        total[a, a + 1:] += (apart * apart // (shares[:, a + 1:] + shares[:, a:a + 1])).sum(axis=0)
        for lang, total in sums.items():
            a, b = np.triu_indices(len(total), 1)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(a), pa.string()), "a": a, "b": b, "value": total[a, b]})

    return used.mapInArrow(compare, "lang string, a long, b long, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Differences between the sources of ``documents`` (text, lang, source).

    Columns: lang, source, part (``pair`` or ``term``), item (the other source,
    or the term), value and its rank for this source and part.
    """
    terms = cut_lineage(kept_terms(documents, min_documents))
    sources = cut_lineage(_measured_sources(documents, terms))
    small = sources.count() <= MAX_BROADCAST_ROWS

    ones, others = sources.select("lang", "source", "number"), sources.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    pairs = (ones.join(others, "lang").where("number <> other").withColumns({"a": F.least("number", "other"), "b": F.greatest("number", "other")})
             .join(_summed_pairs(terms, sources, small), ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    known = sources.select("lang", "source", "held", "lang_held", "terms")
    uses = (terms.select("lang", "term", "total", F.inline("counts")).join(F.broadcast(known) if small else known, ["lang", "source"])
            .select("lang", "source", "term", _share("n", "held").alias("p"), _share("total", "lang_held").alias("q")))
    telling = uses.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference("p", "q").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = telling.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the sources of the documents table."""
    return audit(read_table(spark, folder, "documents"))
